"""Helpers for running vectorized Arrow and NumPy code over texts on executors, in slices of bounded size.

A text that exceeds the slice size gets its own slice, so task memory scales with the slice size or the longest text,
unless the caller splits that text into chunks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
SLICE_ROWS = 10_000


def _iter_slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def _make_table_builder(schema: str) -> Callable[[Sequence], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda arrays: pa.Table.from_arrays(list(arrays), schema=arrow_schema)


def make_text_udf(
    func: Callable[[pa.Array], Sequence], schema: str, max_rows: int = SLICE_ROWS
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps non-null texts to structs. ``func`` returns one array per field of ``schema``."""
    build_table = _make_table_builder(schema)

    def process_slices(texts: pa.Array) -> pa.Array:
        tables = [
            build_table(func(texts[span])) for span in _iter_slices(texts, max_rows)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    return F.arrow_udf(process_slices, StructType.fromDDL(schema))


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    split_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]] = lambda batch: [
        batch
    ],
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows``, whose ``text`` column must be non-null.

    ``split_fn`` splits each slice into chunks, which are passed to ``func`` in order. ``func`` returns any number of
    rows as one array per output column.
    """
    build_table = _make_table_builder(schema)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                chunk
                for span in _iter_slices(batch["text"])
                for chunk in split_fn(batch[span])
            ):
                yield from build_table(func(chunk)).to_batches()

    return rows.mapInArrow(process_slices, schema)


def map_groups(
    grouped: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns one array per output column, to each group. The caller must keep groups small."""
    build_table = _make_table_builder(schema)
    return grouped.applyInArrow(lambda group: build_table(func(group)), schema)


def reduce_groups(
    grouped: GroupedData,
    func: Callable[[Iterator[pa.RecordBatch]], Sequence],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but passes each group to ``func`` as an iterator of batches, so it can be any size."""
    build_table = _make_table_builder(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from build_table(func(batches)).to_batches()

    return grouped.applyInArrow(process_batches, schema)


def map_cogroups(
    cogrouped: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for cogrouped data. Keys present on only one side produce no rows."""
    build_table = _make_table_builder(schema)
    num_columns = len(StructType.fromDDL(schema))

    def process_cogroup(left, right):
        return build_table(
            func(left, right) if len(left) and len(right) else [[]] * num_columns
        )

    return cogrouped.applyInArrow(process_cogroup, schema)


def rebatch(batches: Iterable[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``block_rows`` rows each. The last table may be shorter."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        num_rows = num_rows + len(batch)
        while num_rows >= block_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:block_rows]
            buffer = table[block_rows:].to_batches()
            num_rows = num_rows - block_rows
    if num_rows:
        yield pa.Table.from_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and each value's offset into them."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and offsets. Inverse of :func:`to_binary_array`."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
