"""Distributed listing and reading of directories of any size. Executors do the work, and listings are DataFrames."""

import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from replaylake.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, record
from replaylake.sources import folders
from replaylake.sources.task_files import open_input, resolve, repartition_by_cores
from replaylake.workspace import checkpoint

FILE_LISTING = record(
    path=STRING, uri=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ
)

# A null size marks a pending entry: either a directory, or a path whose stat call was deferred.
_ENTRY = record(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)

_PATHS_PER_TASK = 64
_ENTRIES_PER_BATCH = 4096
_CONTENT_BYTES_PER_BATCH = 16 << 20


def list_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    within: DataFrame | None = None,
) -> DataFrame:
    """Recursively list the non-hidden files whose names match the glob pattern, with ``path`` relative to ``folder``.

    ``within`` is a single-column DataFrame of relative file or subdirectory paths. If given, only those paths are
    accessed and ``folder`` itself is never listed. Missing paths and directories yield no rows.

    The traversal is breadth-first. Each level's entries are repartitioned across tasks and the results are
    checkpointed, so the listing is a snapshot that later changes to the directory do not affect.
    """
    if not folders.exists(spark, folder):
        return folders.empty_dataframe(spark, FILE_LISTING)
    root = folders.qualify_path(spark, folder)
    list_paths = _make_path_lister(root, pattern)
    start_paths_df = (
        spark.range(1, numPartitions=1).selectExpr("'' AS path")
        if within is None
        else _deduplicate_and_repartition(within)
    )
    levels = [checkpoint(start_paths_df.mapInArrow(list_paths, _ENTRY))]
    while num_pending := (
        pending_df := levels[-1].where("size_bytes IS NULL").select("path")
    ).count():
        num_partitions = min(
            -(-num_pending // _PATHS_PER_TASK),
            2 * spark.sparkContext.defaultParallelism,
        )
        levels.append(
            checkpoint(
                pending_df.repartition(num_partitions, "path").mapInArrow(
                    list_paths, _ENTRY
                )
            )
        )
    files = reduce(DataFrame.union, levels).where("size_bytes IS NOT NULL")
    uri = F.concat_ws("/", F.lit(root), F.nullif("path", F.lit("")))
    return files.withColumn("uri", uri).select(*FILE_LISTING.names)


def with_file_contents(files: DataFrame) -> DataFrame:
    """Repartition a file listing and add a ``content`` column, read lazily for only the rows and plans that use it."""
    return repartition_by_cores(files).withColumn("content", _read_file_content("uri"))


def _deduplicate_and_repartition(paths_df: DataFrame) -> DataFrame:
    num_partitions = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.toDF("path").dropna().distinct().repartition(num_partitions, "path")


def _is_visible(name: str) -> bool:
    """Apply Spark's hidden-file rules: skip dotfiles, in-progress copies and ``_`` names other than partitions."""
    return (
        not name.startswith(".")
        and not name.endswith("._COPYING_")
        and (not name.startswith("_") or "=" in name)
    )


def _make_path_lister(root: str, pattern: str):
    (filesystem, base_path), schema = resolve(root), to_arrow_schema(_ENTRY)

    def iter_children(folder: str) -> Iterator[fs.FileInfo]:
        if not isinstance(filesystem, fs.LocalFileSystem):
            yield from filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            return
        # On a mounted file system names are cheap but each size costs a stat call, so defer all but the first batch.
        with os.scandir(folder) as entries:
            file_infos = filesystem.get_file_info(
                [entry.path for entry in islice(entries, _ENTRIES_PER_BATCH)]
            )
            yield from (
                entry for entry in file_infos if entry.type != fs.FileType.NotFound
            )
            yield from (fs.FileInfo(entry.path) for entry in entries)

    def iter_entries(paths: list[str]) -> Iterator[dict]:
        for file_info in filesystem.get_file_info(
            [f"{base_path}/{path}".rstrip("/") for path in paths]
        ):
            is_directory = file_info.type == fs.FileType.Directory
            for entry in (
                iter_children(file_info.path)
                if is_directory
                else [file_info] * file_info.is_file
            ):
                path = entry.path[len(base_path) + 1 :]
                if not _is_visible(entry.base_name):
                    continue
                if not entry.is_file:
                    yield {"path": path}
                elif fnmatchcase(entry.base_name, pattern):
                    yield {
                        "path": path,
                        "size_bytes": entry.size,
                        "modified_at": entry.mtime_ns // 1000,
                    }

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for entry in iter_entries(batch["path"].to_pylist())
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return list_paths


def _read_file_content(uri: str) -> Column:
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for uris in batches:
            contents, buffered_bytes = [], 0
            for files_read, file_uri in enumerate(uris.to_pylist(), 1):
                with open_input(file_uri) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or files_read == len(
                    uris
                ):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return F.arrow_udf(read, BINARY)(uri)
