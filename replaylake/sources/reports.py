"""Report output: a directory with one Parquet table per report section."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from replaylake.session import run_concurrently
from replaylake.workspace import new_temp_path


class Report:
    """Writes a job's output tables to ``<output_dir>/<job>/``. Each run overwrites the job's previous report.

    Without an ``output_dir``, the report is written to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{output_dir}/{job}" if output_dir else new_temp_path(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and read it back, so that downstream steps do not recompute it."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))
