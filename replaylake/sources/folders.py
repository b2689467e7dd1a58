"""File system utilities built on Spark's Hadoop FileSystem API, so they work with any URI Spark can read."""

import re
import secrets
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

READY_MARK = "_READY"

# Maximum number of file paths passed to a single scan, which also bounds how many are held on the driver.
MAX_FILES_PER_SCAN = 20_000


@lru_cache(maxsize=256)
def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for a path. Cached because creating them takes several JVM calls."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def has_files(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the path is a file, or a directory with entries matching the glob pattern."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path) or bool(
        filesystem.globStatus(_resolve(spark, f"{path}/{pattern}")[1])
    )


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the directory entries matching the glob pattern."""
    filesystem, glob_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in filesystem.globStatus(glob_path) or []
    ]


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    filesystem, glob_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return len(filesystem.globStatus(glob_path) or [])


def mkdirs(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, which resolves to the same location on every cluster node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def append_parquet(writer: DataFrameWriter, folder: str) -> None:
    """Append Parquet files to a directory. A random attempt id avoids committing files left by a killed write."""
    writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    ).mode("append").parquet(folder)


def mark_ready(spark: SparkSession, folder: str) -> None:
    """Mark a staging directory as complete, meaning it must be committed even after a crash."""
    filesystem, marker_path = _resolve(spark, f"{folder}/{READY_MARK}")
    filesystem.create(marker_path).close()


def is_ready(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{READY_MARK}")


def mark_applied(spark: SparkSession, folder: str) -> None:
    """Mark a ready staging directory as committed."""
    rename(spark, f"{folder}/{READY_MARK}", f"{folder}/_APPLIED-{uuid.uuid4().hex}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    filesystem, source_path = _resolve(spark, source)
    if exists(spark, target) or not filesystem.rename(
        source_path, _resolve(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")


def get_replacement_dir(table_dir: str) -> str:
    """Return the directory where a rewritten table is staged until it replaces the original."""
    return f"{table_dir}.successor"


def resolve_table_dir(spark: SparkSession, table_dir: str) -> str | None:
    """Return the table directory, its ready replacement if a swap was interrupted, or ``None`` if neither exists."""
    if exists(spark, table_dir):
        return table_dir
    return (
        get_replacement_dir(table_dir)
        if is_ready(spark, get_replacement_dir(table_dir))
        else None
    )


def promote_replacement(spark: SparkSession, table_dir: str) -> None:
    """Move the replacement directory into place if it is ready and the table directory is missing."""
    if resolve_table_dir(spark, table_dir) == get_replacement_dir(table_dir):
        rename(spark, get_replacement_dir(table_dir), table_dir)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty, e.g. for a missing directory."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
