"""Read a table as a file stream and merge micro-batches into an output table with exactly-once semantics.

After a restart, Spark replays the last uncommitted batch with the same id and rows. Every batch handler in this
package is idempotent: it produces the same tables even if that batch was already partly or fully processed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from replaylake.schemas import TABLE_SCHEMAS
from replaylake.sources.keyed_table import VersionedTable
from replaylake.sources.lake import Lake
from replaylake.sources.tables import get_table_path
from replaylake.workspace import Scratch

BatchHandler = Callable[[DataFrame, int, Scratch], None]


@dataclass(frozen=True)
class Pace:
    """Streaming settings: files per micro-batch, trigger interval, and number of batches between compactions.

    Without ``poll_seconds``, a job processes the available files and then stops.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None
    compact_every: int = 100


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    pace: Pace,
    schema: StructType | None = None,
) -> DataFrame:
    """Read an input table as a file stream, with its declared schema or a narrower ``schema``.

    ``maxFileAge`` is effectively disabled because copied files keep their original modification time.
    """
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=pace.files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
    # Use a glob so that the path can be either a single file or a directory.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))


def run_stream(
    stream_df: DataFrame,
    lake: Lake,
    job_name: str,
    table: VersionedTable,
    process_batch: BatchHandler,
    pace: Pace,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch, resuming from the job's checkpoint, and return the current table."""

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % pace.compact_every == 0:
            table.compact(before_batch=batch_id)
        with Scratch(lake.spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.folder}/checkpoints/{job_name}")
        .trigger(**trigger)
        .foreachBatch(process_with_scratch)
        .start()
        .awaitTermination()
    )
    return table.current().drop("batch_id")


def merge_partial_aggregates(
    table: VersionedTable,
    partials_df: DataFrame,
    merge_exprs: Sequence[Column],
    batch_id: int,
    scratch: Scratch,
) -> None:
    """Merge a batch's partial aggregates, one row per key, into the aggregates from earlier batches.

    The table itself holds the state, so there is no growing state store and late data is never dropped.
    """
    partials_df = scratch.keep(partials_df)
    previous_df = table.current(partials_df, before_batch=batch_id).drop("batch_id")
    table.record(
        previous_df.unionByName(partials_df).groupBy(*table.key).agg(*merge_exprs),
        batch_id,
    )
