"""Small-file compaction for sample tables."""

import math
import uuid

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.numbers import content_checksum, sum_or_zero
from replaylake.operators.audit import summarize_sample_file_layout
from replaylake.schemas import LONG, PLAYER_KEY, PLAYER_TIMESERIES_SCHEMA, record
from replaylake.sources import folders
from replaylake.sources.file_swap import REDO_FOLDER
from replaylake.sources.listing import list_files
from replaylake.sources.task_files import map_files, resolve, repartition_by_cores
from replaylake.workspace import checkpoint

DEFAULT_FILE_BYTES = 256 * 1024 * 1024


def compact_samples(
    spark: SparkSession, table_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> tuple[Row, DataFrame]:
    """Compact a sample table in place.

    Returns a row with the row count and the file counts before and after compaction, and the
    :func:`summarize_sample_file_layout` result for the new files.

    The new files are written to a sibling staging directory, sorted by match, player and sample, and then read
    back for validation. They are swapped in with two renames, and only if their row count matches the old files
    and their checksum matches the rows passed to the writer. The old files are never deleted: they remain in the
    returned ``retired_dir`` until cleaned up manually. If the job is interrupted between the renames, readers
    use the new files and the next writer completes the swap. Concurrent writes to the table are not supported.
    """
    table_dir = table_dir.rstrip("/")
    staging_dir = folders.get_replacement_dir(table_dir)
    retired_dir = f"{table_dir}.retired-{uuid.uuid4().hex}"
    folders.promote_replacement(spark, table_dir)
    if folders.is_ready(spark, f"{table_dir}/{REDO_FOLDER}"):
        raise RuntimeError(
            f"a write to {table_dir} was stopped; run that job again before compacting"
        )

    old_files = _list_data_files(spark, table_dir)
    files_before, total_bytes = _get_file_count_and_size(old_files)
    samples = spark.read.schema(PLAYER_TIMESERIES_SCHEMA).parquet(table_dir)
    repartitioned = samples.repartitionByRange(
        max(1, math.ceil(total_bytes / file_bytes)), "match_id"
    )
    observation = Observation()
    checksum = content_checksum(PLAYER_TIMESERIES_SCHEMA.names)
    # Observe after the shuffle; otherwise the range partitioner's sampling pass would double-count every row.
    _rewrite(
        repartitioned.observe(
            observation, F.count("*").alias("rows"), checksum.alias("checksum")
        ),
        staging_dir,
    )

    compacted = spark.read.schema(PLAYER_TIMESERIES_SCHEMA).parquet(staging_dir)
    layout = checkpoint(summarize_sample_file_layout(compacted, checksum=checksum))
    fingerprint = _compute_fingerprint(layout)
    # Fall back to Spark's row count in case stray files make the listing differ from what Spark reads.
    row_counts_match = (
        fingerprint.rows == _count_rows_from_footers(old_files)
        or fingerprint.rows == samples.count()
    )
    source_unchanged = _get_file_count_and_size(_list_data_files(spark, table_dir)) == (
        files_before,
        total_bytes,
    )
    if not (
        row_counts_match
        and source_unchanged
        and fingerprint.asDict() == observation.get
    ):
        raise RuntimeError(
            f"the compacted copy differs from {table_dir}, which is left as it is"
        )

    folders.mark_ready(spark, staging_dir)
    folders.rename(spark, table_dir, retired_dir)
    folders.promote_replacement(spark, table_dir)
    files_after, _ = _get_file_count_and_size(_list_data_files(spark, table_dir))
    summary = Row(
        rows=fingerprint.rows,
        files_before=files_before,
        files_after=files_after,
        retired_dir=retired_dir,
    )
    return summary, layout.drop("checksum")


def _rewrite(samples: DataFrame, target_dir: str) -> None:
    """Write samples sorted within each task, preserving any partition columns, such as a lake table's ``block``."""
    partition_cols = [
        name for name in samples.columns if name not in PLAYER_TIMESERIES_SCHEMA.names
    ]
    (
        samples.sortWithinPartitions(*partition_cols, *PLAYER_KEY, "sample_index")
        .select(*PLAYER_TIMESERIES_SCHEMA.names, *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(target_dir, partitionBy=partition_cols)
    )


def _compute_fingerprint(layout: DataFrame) -> Row:
    return layout.agg(
        sum_or_zero("sample_rows").alias("rows"), F.sum("checksum").alias("checksum")
    ).first()


def _list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder, "*.parquet")


def _get_file_count_and_size(files: DataFrame) -> tuple[int, int]:
    return tuple(files.agg(F.count("*"), F.zeroifnull(F.sum("size_bytes"))).first())


def _count_rows_from_footers(files: DataFrame) -> int:
    """Count the rows in the listed files by reading their Parquet footers on the executors, without a data scan."""

    def read_footer(uri: str) -> dict:
        filesystem, path = resolve(uri)
        return {"rows": pq.read_metadata(path, filesystem=filesystem).num_rows}

    row_counts = map_files(
        repartition_by_cores(files.filter("size_bytes > 0").select("uri"), 1),
        read_footer,
        record(rows=LONG),
    )
    return row_counts.agg(sum_or_zero("rows")).first()[0]
