"""Data lake layout: all the data that ingestion writes and persists across runs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from replaylake.schemas import LONG, STRING, TIMESTAMP_NTZ, get_field_types, record
from replaylake.sources.archive import DocumentArchive
from replaylake.sources.keyed_table import KeyedTable, VersionedTable
from replaylake.sources.reports import Report
from replaylake.sources.silver import SAMPLE_IDS_PER_FILE, SilverStore
from replaylake.workspace import new_temp_path

# Config key for the maximum consecutive match ids per sample file, which bounds how much a one-match rebuild rewrites.
FILE_SPAN_SETTING = "spark.replaylake.sampleIdsPerFile"

REJECTED_PARSE_SCHEMA = record(
    requested_match_id=LONG,
    parse_id=LONG,
    parsed_at=TIMESTAMP_NTZ,
    reason=STRING,
    players_found=LONG,
    timeseries_rows=LONG,
    timeseries_players=LONG,
)
FINDING_SCHEMA = record(
    requested_match_id=LONG,
    parse_id=LONG,
    scope=STRING,
    rule=STRING,
    severity=STRING,
    n=LONG,
)
FAILED_MATCH_SCHEMA = record(match_id=LONG, outcome=STRING, detail=STRING)


class Lake:
    """Without a ``lake_dir`` the lake is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, lake_dir: str | None = None):
        self.spark = spark
        self.folder = str(lake_dir or new_temp_path(spark, "lake"))
        self.staging_dir = f"{self.folder}/staging/replays"

    def silver(self, origin_dir: str | None = None) -> SilverStore:
        ids_per_file = int(
            self.spark.conf.get(FILE_SPAN_SETTING, str(SAMPLE_IDS_PER_FILE))
        )
        return SilverStore(self.spark, self.folder, origin_dir, ids_per_file)

    def archive(self) -> DocumentArchive:
        return DocumentArchive(self.spark, self.folder)

    def rejected_parses(self) -> KeyedTable:
        """Return the quarantine table of parses excluded from Silver, with the rejection reason."""
        return self.table(
            "quarantine/parses", REJECTED_PARSE_SCHEMA, "requested_match_id", "parse_id"
        )

    def findings(self) -> KeyedTable:
        """Return the table of validation errors, warnings and notes for all parses considered for Silver."""
        return self.table(
            "logs/findings",
            FINDING_SCHEMA,
            "requested_match_id",
            "parse_id",
            "scope",
            "rule",
        )

    def failed_matches(self) -> KeyedTable:
        """Return the table of distinct ingestion failures per match."""
        return self.table(
            "logs/failed_matches", FAILED_MATCH_SCHEMA, *FAILED_MATCH_SCHEMA.names
        )

    def report(self, job: str) -> Report:
        return Report(self.spark, job, f"{self.folder}/reports")

    def table(
        self, relative_path: str, schema: StructType, *key: str, **options
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{relative_path}", schema, key, **options
        )

    def live_table(
        self, name: str, schema: StructType, *key: str, **options
    ) -> VersionedTable:
        """Return a table maintained by a streaming job, with the columns of ``schema`` plus ``batch_id``."""
        versioned_schema = record(**get_field_types(schema), batch_id=LONG)
        return VersionedTable(
            self.spark, f"{self.folder}/live/{name}", versioned_schema, key, **options
        )
