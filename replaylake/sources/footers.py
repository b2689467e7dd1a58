"""Persistent cache of the Parquet footer metadata in a directory, so that each footer is read only once."""

import hashlib
import time
import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from replaylake.schemas import LONG, STRING, TIMESTAMP_NTZ, record
from replaylake.sources import folders
from replaylake.sources.task_files import map_files, resolve, repartition_by_cores
from replaylake.workspace import checkpoint, get_shared_folder

# Config key for where footer caches persist across sessions. By default they are under ``spark.checkpoint.dir``.
FOOTER_DIR_SETTING = "spark.replaylake.footerDir"

# ``stored`` is the file's schema as JSON. ``copy`` identifies a compacted copy of ``copy_files`` source files.
FOOTER_SCHEMA = record(
    uri=STRING,
    size_bytes=LONG,
    modified_at=TIMESTAMP_NTZ,
    stored=STRING,
    copy=STRING,
    copy_files=LONG,
)

# A file is considered unchanged as long as these columns match.
_FILE_VERSION_KEY = ["uri", "size_bytes", "modified_at"]


class FooterCache:
    """Append-only cache of each file's stored types for the given columns. Each append writes a new subdirectory.

    The cache can be rebuilt from the source files, so it is safe to clear whenever no job is using it.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: Sequence[str]):
        self._spark, self._columns = spark, list(columns)
        cache_key = hashlib.sha256(
            repr((folders.qualify_path(spark, folder), self._columns)).encode()
        ).hexdigest()[:32]
        self._folder = f"{spark.conf.get(FOOTER_DIR_SETTING, None) or get_shared_folder(spark)}/footers-{cache_key}"

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Return the listed files with their ``stored`` schema and the compacted ``copy`` to read instead, if any.

        Executors read the footers of new and modified files only. Each file maps to its latest copy, which is used
        only if all its source files are listed and still map to it. This prevents reading duplicate or deleted rows.
        """
        cached_df = self._read()
        if not (
            uncached_df := files_df.join(
                cached_df, _FILE_VERSION_KEY, "left_anti"
            ).select(*_FILE_VERSION_KEY)
        ).isEmpty():
            cached_df = cached_df.union(
                self._add(
                    map_files(
                        repartition_by_cores(uncached_df, 1),
                        _make_footer_reader(self._columns),
                        FOOTER_SCHEMA,
                    )
                )
            )
        latest_entry = F.max(F.struct("copy", "copy_files", "stored")).alias("latest")
        footers_df = (
            cached_df.join(files_df, _FILE_VERSION_KEY, "left_semi")
            .groupBy(*_FILE_VERSION_KEY)
            .agg(latest_entry)
        )
        footers_df = checkpoint(footers_df.select(*_FILE_VERSION_KEY, "latest.*"))
        compacted_df = footers_df.where("copy IS NOT NULL")
        file_counts_df = compacted_df.groupBy("copy").agg(F.count("*").alias("members"))
        validated_df = compacted_df.join(file_counts_df, "copy").withColumn(
            "copy", F.expr("IF(members = copy_files, copy, NULL)")
        )
        return (
            footers_df.where("copy IS NULL")
            .unionByName(validated_df.drop("members"))
            .drop("copy_files")
        )

    def add_copy(self, df: DataFrame, files: Sequence[Row]) -> str:
        """Write a compacted copy of the rows of ``files`` (as returned by :meth:`describe`) and return its id."""
        copy_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/copies/{copy_id}")
        footers = [
            {**file.asDict(), "copy": copy_id, "copy_files": len(files)}
            for file in files
        ]
        self._add(
            self._spark.createDataFrame(
                pa.Table.from_pylist(footers, to_arrow_schema(FOOTER_SCHEMA)),
                FOOTER_SCHEMA,
            )
        )
        return copy_id

    def read_copies(self, copy_ids: Sequence[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[f"{self._folder}/copies/{copy_id}" for copy_id in copy_ids]
        )

    def _read(self) -> DataFrame:
        if not folders.exists(self._spark, table_dir := f"{self._folder}/table"):
            return folders.empty_dataframe(self._spark, FOOTER_SCHEMA)
        return (
            self._spark.read.schema(FOOTER_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(table_dir)
        )

    def _add(self, footers_df: DataFrame) -> DataFrame:
        part_dir = f"{self._folder}/table/{uuid.uuid4().hex}"
        footers_df.write.parquet(part_dir)
        return self._spark.read.schema(FOOTER_SCHEMA).parquet(part_dir)


def _make_footer_reader(columns: Sequence[str]):
    def read_footer(**file_info) -> dict:
        filesystem, path = resolve(file_info["uri"])
        arrow_types = {
            field.name: field.type
            for field in pq.read_schema(path, filesystem=filesystem)
        }
        spark_types = {
            name: from_arrow_type(arrow_types[name])
            for name in columns
            if arrow_types.get(name, pa.null()) != pa.null()
        }
        return {**file_info, "stored": record(**spark_types).json()}

    return read_footer
