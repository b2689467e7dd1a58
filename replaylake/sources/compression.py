"""Streaming decompression of replays. The codec is detected from magic bytes, never from the file name."""

import bz2
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

# Magic bytes of the two compression formats used by replay servers.
MAGIC_BYTES = {"bzip2": b"BZh", "zstd": b"\x28\xb5\x2f\xfd"}
HEAD_BYTES = max(map(len, MAGIC_BYTES.values()))

# A bzip2 stream begins with its magic bytes and a block size from 1 to 9.
_BZIP2_HEADERS = [MAGIC_BYTES["bzip2"] + b"%d" % size for size in range(1, 10)]

CHUNK_BYTES = 1 << 20

# The zstd decompressor has no output limit and one byte may expand to 32 KiB, so keep reads small to bound memory.
_ZSTD_READ_BYTES = 1 << 11


class CorruptStreamError(ValueError):
    """Raised when compressed data is corrupt or truncated."""


def detect_codec(header: bytes) -> str | None:
    return next(
        (codec for codec, magic in MAGIC_BYTES.items() if header.startswith(magic)),
        None,
    )


def iter_decompressed_chunks(source: BinaryIO, codec: str) -> Iterator[bytes]:
    """Yield the decompressed content of all concatenated streams in order, in chunks of bounded size."""
    return _iter_bzip2_chunks(source) if codec == "bzip2" else _iter_zstd_chunks(source)


def _iter_bzip2_chunks(source: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks. Like the bzip2 CLI, ignore trailing bytes that do not start another stream."""
    buffer = source.read(CHUNK_BYTES)
    while buffer:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if (
                decompressor.needs_input
                and not buffer
                and not (buffer := source.read(CHUNK_BYTES))
            ):
                raise CorruptStreamError("the bzip2 stream is cut off")
            try:
                chunk, buffer = decompressor.decompress(buffer, CHUNK_BYTES), b""
            except OSError as error:
                raise CorruptStreamError(f"bzip2: {error}") from error
            yield chunk
        buffer = decompressor.unused_data + source.read(HEAD_BYTES)
        if not any(header.startswith(buffer[:HEAD_BYTES]) for header in _BZIP2_HEADERS):
            return


def _iter_zstd_chunks(source: BinaryIO) -> Iterator[bytes]:
    """Decompress frame by frame, because the zstandard streaming helpers silently accept truncated frames."""
    decompressor = zstandard.ZstdDecompressor(
        max_window_size=1 << zstandard.WINDOWLOG_MAX
    )
    buffer = source.read(_ZSTD_READ_BYTES)
    while buffer:
        frame_decompressor = decompressor.decompressobj()
        while not frame_decompressor.eof:
            if not buffer and not (buffer := source.read(_ZSTD_READ_BYTES)):
                raise CorruptStreamError("the zstd frame is cut off")
            try:
                chunk, buffer = frame_decompressor.decompress(buffer), b""
            except zstandard.ZstdError as error:
                raise CorruptStreamError(str(error)) from error
            yield chunk
        buffer = frame_decompressor.unused_data or source.read(_ZSTD_READ_BYTES)
