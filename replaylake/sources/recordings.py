"""Decode replays in the ``REPLAY01`` binary format. Tasks split each file into frames, and Spark parses their JSON.

A file consists of magic bytes, frames, and a CRC-32 of both. A frame has a type, a tick and a length-prefixed payload:
JSON for the match, a player or an event, or a snapshot (:mod:`replaylake.sources.snapshots`). Numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from replaylake import schemas
from replaylake.schemas import DOUBLE, LONG, STRING, get_field_types, record
from replaylake.sources.snapshots import TRACK_SCHEMA, decode_tracks, read_numbers_at

EVENT_SCHEMA = record(
    type=STRING, key=STRING, actor=LONG, target=LONG, handle=LONG, x=DOUBLE, y=DOUBLE
)

# Magic bytes, frame type codes, and the byte offsets of the tick, size and payload within a frame.
_MAGIC_BYTES = b"REPLAY01"
_MATCH, _PLAYER, _SNAPSHOT, _EVENT = 1, 2, 3, 4
_TICK_AT, _SIZE_AT, _PAYLOAD_AT = 1, 5, 9
_CHECKSUM_BYTES = 4

_MATCH_FRAME_SCHEMA = record(
    **{
        schemas.PARSER_FIELD_NAMES.get(name, name): data_type
        for name, data_type in get_field_types(schemas.MATCH_SCHEMA).items()
    }
)
_FRAMES_SCHEMA = record(
    requested_match_id=LONG,
    damage=STRING,
    match=STRING,
    players=ArrayType(STRING),
    events=ArrayType(record(tick=LONG, text=STRING)),
    tracks=ArrayType(TRACK_SCHEMA),
)


def decode_recordings(
    recordings_df: DataFrame, *, with_tracks: bool = True
) -> DataFrame:
    """Decode each file into one row with its ``match``, ``players``, ``events`` in file order and a track per player.

    ``problem`` is null for a valid file of the requested match, and otherwise ``too_short``, ``other_format``,
    ``bad_checksum`` or ``other_match``. If ``with_tracks`` is false, snapshots are skipped and the tracks are empty.

    Files are decoded without a shuffle and each row is emitted immediately, so a task holds one replay at a time.
    """
    schema = to_arrow_schema(_FRAMES_SCHEMA)

    def split_recordings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for match_id, content in zip(batch["requested_match_id"], batch["content"]):
                columns = {
                    "requested_match_id": [match_id],
                    **split_into_frames(content.as_buffer(), with_tracks),
                }
                yield pa.record_batch(
                    [columns.get(name, [None]) for name in schema.names], schema=schema
                )

    frames_df = recordings_df.select("requested_match_id", "content").mapInArrow(
        split_recordings, _FRAMES_SCHEMA
    )
    decoded_columns = {
        "match": F.from_json("match", _MATCH_FRAME_SCHEMA),
        "players": F.transform(
            "players",
            lambda player_json: F.from_json(player_json, schemas.PLAYER_RESULT_SCHEMA),
        ),
        "events": F.transform(
            "events",
            lambda event: F.from_json(event["text"], EVENT_SCHEMA).withField(
                "tick", event["tick"]
            ),
        ),
    }
    id_mismatch = F.when(
        ~F.col("match.match_id").eqNullSafe(F.col("requested_match_id")), "other_match"
    )
    return (
        frames_df.withColumns(decoded_columns)
        .withColumn("problem", F.coalesce("damage", id_mismatch))
        .drop("damage")
    )


def split_into_frames(content: bytes | pa.Buffer, with_tracks: bool = True) -> dict:
    """Split a file into the columns of a single row: ``damage`` if corrupt, otherwise its JSON payloads and tracks."""
    data = np.frombuffer(content, np.uint8)
    if corruption_reason := _detect_corruption(data):
        return {"damage": [corruption_reason]}
    frame_offsets = np.fromiter(_iter_frame_offsets(data.data), np.int64)
    frame_types = data[frame_offsets]
    ticks = read_numbers_at(data, frame_offsets + _TICK_AT, "<u4")
    payload_starts = frame_offsets + _PAYLOAD_AT
    payload_ends = np.append(frame_offsets[1:], len(data) - _CHECKSUM_BYTES)

    def read_payloads(frame_type: int) -> list[str]:
        return [
            str(data[payload_starts[i] : payload_ends[i]], "utf-8")
            for i in np.flatnonzero(frame_types == frame_type)
        ]

    players = read_payloads(_PLAYER)
    snapshot_indices = np.flatnonzero((frame_types == _SNAPSHOT) & with_tracks)
    tracks = decode_tracks(
        data,
        payload_starts[snapshot_indices],
        payload_ends[snapshot_indices],
        ticks[snapshot_indices],
        len(players),
    )
    return {
        "match": read_payloads(_MATCH)[:1] or [None],
        "players": [players],
        "events": [
            list(zip(ticks[frame_types == _EVENT].tolist(), read_payloads(_EVENT)))
        ],
        "tracks": pa.ListArray.from_arrays([0, len(tracks)], tracks),
    }


def _detect_corruption(data: np.ndarray) -> str | None:
    if len(data) < len(_MAGIC_BYTES) + _CHECKSUM_BYTES:
        return "too_short"
    if data[: len(_MAGIC_BYTES)].tobytes() != _MAGIC_BYTES:
        return "other_format"
    expected_checksum = int.from_bytes(data[-_CHECKSUM_BYTES:].tobytes(), "little")
    return (
        None
        if zlib.crc32(data[:-_CHECKSUM_BYTES]) == expected_checksum
        else "bad_checksum"
    )


def _iter_frame_offsets(content: memoryview) -> Iterator[int]:
    offset = len(_MAGIC_BYTES)
    end = len(content) - _CHECKSUM_BYTES
    read_size = struct.Struct("<I").unpack_from
    while offset < end:
        yield offset
        offset += _PAYLOAD_AT + read_size(content, offset + _SIZE_AT)[0]
