"""Crash-safe file replacement for partitioned tables: an interrupted write never loses or duplicates rows.

New files are staged in the table's ``_redo`` directory, along with a manifest of the files they replace. The write is
committed once that directory has a ready marker. Spark tasks then move the files; if they are interrupted, the next
writer finds the marker and completes the moves. Outside those tasks, a swap makes a constant number of filesystem
calls regardless of the file count.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from replaylake.schemas import LONG, STRING, record
from replaylake.session import run_concurrently
from replaylake.sources import folders
from replaylake.sources.task_files import (
    map_files,
    move_files,
    resolve,
    run_for_side_effects,
)

BLOCK = "block"
REDO_FOLDER = "_redo"
RETIRED_FOLDER = "_retired"

# SQL expression for a row's source file path, relative to the table root.
FILE_OF_ROW = f"concat('{BLOCK}=', {BLOCK}, '/', _metadata.file_name) AS _file"

_STALE_FOLDER = f"{REDO_FOLDER}/_stale"


def read_committed(
    spark: SparkSession, table_dir: str, schema: StructType
) -> DataFrame:
    """Read a table without modifying it. If a commit was interrupted mid-swap, return the post-commit state."""
    df = spark.read.schema(schema).parquet(table_dir)
    redo_dir = f"{table_dir}/{REDO_FOLDER}"
    if not folders.is_ready(spark, redo_dir):
        return df
    if (
        BLOCK in df.columns
        and (stale := _read_stale_file_list(spark, table_dir)) is not None
    ):
        df = df.selectExpr("*", FILE_OF_ROW).join(stale, "_file", "left_anti")
    return df.select(*schema.names).union(
        spark.read.schema(schema).parquet(redo_dir).select(*schema.names)
    )


def commit(spark: SparkSession, table_dir: str, stale: DataFrame | None = None) -> None:
    """Commit the files staged in the redo directory, replacing each ``_file`` listed in ``stale``."""
    if stale is not None:
        stale.write.parquet(f"{table_dir}/{_STALE_FOLDER}/files")
    folders.mark_ready(spark, f"{table_dir}/{REDO_FOLDER}")
    complete_pending_commit(spark, table_dir)


def complete_pending_commit(spark: SparkSession, table_dir: str) -> None:
    """Apply the remaining file moves of a pending commit, if there is one."""
    redo_dir = f"{table_dir}/{REDO_FOLDER}"
    if not folders.is_ready(spark, redo_dir):
        return
    install = partial(install_files, spark, redo_dir, table_dir)
    if (stale := _read_stale_file_list(spark, table_dir)) is None:
        install()
        folders.mark_applied(spark, redo_dir)
    else:
        run_concurrently(spark, [install, partial(retire_files, stale, table_dir)])
        folders.mkdirs(spark, f"{table_dir}/{RETIRED_FOLDER}")
        folders.rename(
            spark, redo_dir, f"{table_dir}/{RETIRED_FOLDER}/{uuid.uuid4().hex}"
        )


def install_files(spark: SparkSession, ready_dir: str, table_dir: str) -> None:
    """Move each ``<block>/<stripe>/<file>`` in ``ready_dir`` to ``<block>/<stripe>-<file>`` in the table.

    Each task lists and moves its own shard of the blocks, so retries are idempotent and only see the remaining files.
    """
    if not (num_blocks := folders.count_matching(spark, ready_dir, f"{BLOCK}=*")):
        return
    num_tasks = min(num_blocks, spark.sparkContext.defaultParallelism)
    filesystem, source_dir = resolve(folders.qualify_path(spark, ready_dir))
    target_dir = resolve(folders.qualify_path(spark, table_dir))[1]
    ready_marker = f"{source_dir}/{folders.READY_MARK}"

    def install_block(block: str) -> int:
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{source_dir}/{block}", recursive=True)
        )
        # A zombie task attempt that outlives its job must not install the next write's uncommitted files.
        if not filesystem.get_file_info(ready_marker).is_file:
            raise FileNotFoundError(ready_marker)
        filesystem.create_dir(f"{target_dir}/{block}")
        source_paths = [entry.path for entry in entries if entry.extension == "parquet"]
        target_names = [
            "-".join(path.split("/")[-2:]).replace("=", "-") for path in source_paths
        ]
        return move_files(
            filesystem,
            source_paths,
            [f"{target_dir}/{block}/{name}" for name in target_names],
        )

    def install_shard(share: int) -> dict:
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(source_dir))
        ]
        assigned_blocks = [
            name
            for name in names
            if name.startswith(f"{BLOCK}=")
            and _parse_block_number(name) % num_tasks == share
        ]
        return {"files": sum(map(install_block, assigned_blocks))}

    shards = spark.range(num_tasks, numPartitions=num_tasks).toDF("share")
    run_for_side_effects(map_files(shards, install_shard, record(files=LONG)))


def retire_files(stale: DataFrame, table_dir: str) -> None:
    """Move each ``_file`` listed in ``stale`` out of the table and into the current write's redo directory."""
    filesystem, table_path = resolve(
        folders.qualify_path(stale.sparkSession, table_dir)
    )

    def retire_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["_file"].to_pylist()
            target_paths = [
                f"{table_path}/{_STALE_FOLDER}/{name.replace('/', '-')}"
                for name in names
            ]
            yield pa.record_batch(
                {
                    "files": [
                        move_files(
                            filesystem,
                            [f"{table_path}/{name}" for name in names],
                            target_paths,
                        )
                    ]
                }
            )

    run_for_side_effects(stale.mapInArrow(retire_batches, record(files=LONG)))


def _parse_block_number(block_dir: str) -> int:
    partition_value = block_dir.partition("=")[2]
    return int(partition_value) if partition_value.isdigit() else 0


def _read_stale_file_list(spark: SparkSession, table_dir: str) -> DataFrame | None:
    manifest_dir = f"{table_dir}/{_STALE_FOLDER}/files"
    return (
        spark.read.schema(record(_file=STRING)).parquet(manifest_dir)
        if folders.exists(spark, manifest_dir)
        else None
    )
