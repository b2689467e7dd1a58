"""Vectorized decoding of a replay's snapshot frames into one track per roster entry.

A snapshot is a sequence of contiguous records: a roster index, flags, and four bytes for each field whose flag is
set. An omitted field is forward-filled from the entry's previous record, and is null in the entry's first record.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type

from replaylake.schemas import (
    ALIGNED_SERIES,
    PLAYER_LOGS_SCHEMA,
    get_field_types,
    record,
)

TRACK_SCHEMA = record(**get_field_types(PLAYER_LOGS_SCHEMA, *ALIGNED_SERIES))

# On-disk dtypes of x, y, net worth and experience, in flag bit order.
_VALUE_DTYPES = ("<f4", "<f4", "<i4", "<i4")
_HEADER_BYTES, _VALUE_BYTES = 2, 4


def read_numbers_at(data: np.ndarray, offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at each byte offset. The offsets do not need to be aligned."""
    num_offsets = len(data) - np.dtype(dtype).itemsize + 1
    return np.ndarray(num_offsets, dtype, data, strides=(1,))[offsets]


def decode_tracks(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ticks: np.ndarray,
    roster_size: int,
) -> pa.Array:
    """Decode the snapshots ``data[start:end]``, in file order, into a :data:`TRACK_SCHEMA` struct per roster entry."""
    offsets = _find_record_offsets(data, starts, ends)
    ticks = np.repeat(ticks, np.diff(np.searchsorted(offsets, ends), prepend=0))
    sort_order = np.argsort(data[offsets], kind="stable")
    offsets, ticks = offsets[sort_order], ticks[sort_order]
    bounds = np.searchsorted(data[offsets], np.arange(roster_size + 1))
    x, y, net_worth, xp = (
        _decode_and_forward_fill(data, offsets, bounds, i)
        for i in range(len(_VALUE_DTYPES))
    )
    positions = pa.StructArray.from_arrays(
        [pa.array(ticks, pa.int64()), x, y], ["tick", "x", "y"]
    )
    series = [
        pa.ListArray.from_arrays(bounds, values)
        for values in (positions, net_worth, xp)
    ]
    return pa.StructArray.from_arrays(series, ALIGNED_SERIES).cast(
        to_arrow_type(TRACK_SCHEMA)
    )


def _compute_field_offsets(flags: np.ndarray, field_index: int) -> np.ndarray:
    """Return the byte offset within each record at which the given field would start."""
    return _HEADER_BYTES + _VALUE_BYTES * np.bitwise_count(
        flags & (1 << field_index) - 1
    )


def _find_record_offsets(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return all record offsets. Flags determine record length, so all snapshots advance one record per iteration."""
    offset_chunks = [starts[:0]]
    while (has_more := starts < ends).any():
        starts, ends = starts[has_more], ends[has_more]
        offset_chunks.append(starts)
        starts = starts + _compute_field_offsets(data[starts + 1], len(_VALUE_DTYPES))
    return np.sort(np.concatenate(offset_chunks))


def _decode_and_forward_fill(
    data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, field_index: int
) -> pa.Array:
    """Decode one field of every record, forward-filling within each roster entry. NaN and -1 become null."""
    flags = data[offsets + 1]
    is_present = flags & 1 << field_index > 0
    fill_idx = np.where(is_present, np.arange(len(offsets), dtype=np.int32), 0)
    first_idx = bounds[bounds < len(offsets)]
    fill_idx[first_idx] = first_idx
    fill_idx = np.maximum.accumulate(fill_idx)
    values = read_numbers_at(
        data,
        (offsets + _compute_field_offsets(flags, field_index))[fill_idx],
        _VALUE_DTYPES[field_index],
    )
    is_null = np.isnan(values) if values.dtype.kind == "f" else values == -1
    return pa.array(
        values.astype(f"{values.dtype.kind}8"), mask=is_null | ~is_present[fill_idx]
    )
