"""Helpers for reading, writing and moving whole files on shared storage from within Spark tasks."""

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Moves are I/O-bound, so each task runs several concurrently.
_MAX_CONCURRENT_MOVES = 16


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def open_input(uri: str, buffer_bytes: int = 1 << 20) -> io.BufferedReader:
    """Open a file's raw bytes, without inferring compression from its extension."""
    filesystem, path = resolve(uri)
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), buffer_bytes
    )


class OutputFolder:
    """An output directory with atomic writes: a file appears under its final name only once it is complete.

    Each attempt writes to a unique temporary file, so retried and speculative tasks cannot corrupt each other's output.
    """

    def __init__(self, uri: str):
        self.uri = uri
        self._system, self._path = resolve(uri)

    def holds(self, name: str) -> bool:
        return self._system.get_file_info(f"{self._path}/{name}").is_file

    def size_of(self, name: str) -> int:
        """Return the size of a completed file in bytes, or 0 if it does not exist."""
        return self._system.get_file_info(f"{self._path}/{name}").size or 0

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        final_path = f"{self._path}/{name}"
        parent_dir = final_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
        self._system.create_dir(parent_dir)
        output = self._system.open_output_stream(temp_path, compression=None)
        try:
            with output:
                yield output
            self._system.move(temp_path, final_path)
        except BaseException:
            self._system.delete_file(temp_path)
            raise


def move_files(
    system: fs.FileSystem, sources: Sequence[str], targets: Sequence[str]
) -> int:
    """Move files into existing directories and return the count. Tolerates files moved by an earlier attempt."""

    def get_checksum_path(path: str) -> str:
        parent_dir, _, name = path.rpartition("/")
        return f"{parent_dir}/.{name}.crc"

    def move_file(source: str, target: str) -> None:
        if isinstance(system, fs.LocalFileSystem):
            # On a local or mounted file system, Hadoop stores each file's checksum in a hidden sidecar file.
            with suppress(FileNotFoundError):
                system.move(get_checksum_path(source), get_checksum_path(target))
        try:
            system.move(source, target)
        except OSError:
            if (
                system.get_file_info(source).is_file
                or not system.get_file_info(target).is_file
            ):
                raise

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        return len(list(pool.map(move_file, sources, targets)))


def run_for_side_effects(df: DataFrame) -> None:
    """Evaluate every row to trigger its file operations, and discard the output."""
    df.write.format("noop").mode("append").save()


def repartition_by_cores(df: DataFrame, tasks_per_core: int = 2) -> DataFrame:
    """Spread file paths or URLs across all cores. The rows are tiny, so Spark underestimates their processing cost."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism * tasks_per_core
    )


def map_files(
    df: DataFrame,
    process_row: Callable[..., dict[str, Any]],
    output_schema: StructType,
    rows_per_batch: int = 512,
) -> DataFrame:
    """Call ``process_row`` on the executors with each row's columns as keyword arguments; it returns one output row.

    Rows are converted one at a time, so a task holds a single Python copy of a large value.
    """
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_batch):
                rows = batch.slice(start, rows_per_batch).to_struct_array()
                yield pa.RecordBatch.from_pylist(
                    [process_row(**row.as_py()) for row in rows], arrow_schema
                )

    return df.mapInArrow(process_batches, output_schema)
