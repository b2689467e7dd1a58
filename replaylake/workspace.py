"""Working folders under ``spark.checkpoint.dir``, the folder that all machines of the cluster share."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="replaylake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Scratch:
    """Context manager that provides a private directory for intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet, giving later steps an immutable snapshot with size statistics."""
        path = self.new_path()
        rows.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
