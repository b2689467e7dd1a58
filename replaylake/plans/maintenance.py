"""Silver maintenance jobs: compact small files, read files with inconsistent schemas and export matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replaylake.operators.audit import summarize_match_contents
from replaylake.sources.compaction import DEFAULT_FILE_BYTES, compact_samples
from replaylake.sources.loose_files import write_match_folders
from replaylake.sources.mixed_types import read_mixed_parquet
from replaylake.sources.reports import Report
from replaylake.sources.tables import (
    SILVER_VIEWS,
    MatchIds,
    read_silver,
    get_table_path,
)


def compact_silver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the ``player_timeseries`` table in place into files of about ``file_bytes``.

    Writes a ``summary`` with the file counts before and after. Returns each match's control totals and
    file count, read back from the compacted table.
    """
    counts, layout = compact_samples(
        spark, get_table_path(data_dir, "player_timeseries"), file_bytes
    )
    totals = counts.asDict()
    summary = spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in totals.items()]
    )
    Report(spark, "compact_silver", output_dir).write("summary", summary)
    return layout


def expose_mixed_folder(
    spark: SparkSession, folder: str, schema: StructType, view: str
) -> DataFrame:
    """Read Parquet files with conflicting column types into one schema and register the result as a temp view."""
    read_mixed_parquet(spark, folder, schema).createOrReplaceTempView(view)
    return spark.table(view)


def export_matches(
    spark: SparkSession, data_dir: str, output_dir: str, match_ids: MatchIds = None
) -> DataFrame:
    """Write matches to ``<output_dir>/silver/<table>/match_id=<id>/``, for tools that expect one partition per match.

    Returns the row counts and control totals of the exported matches.
    """
    tables = read_silver(spark, data_dir, match_ids)
    for name, df in zip(SILVER_VIEWS, tables):
        write_match_folders(df, output_dir, name)
    return summarize_match_contents(*tables)
