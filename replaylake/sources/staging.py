"""Byte-level operations on replay files: storing, decompressing into the staging directory, and hashing."""

import hashlib
import io
import shutil
import uuid
from contextlib import suppress
from urllib.parse import quote

from pyspark.sql import DataFrame

from replaylake.schemas import BINARY, BOOLEAN, LONG, STRING, get_field_types, record
from replaylake.sources import folders
from replaylake.sources.compression import (
    HEAD_BYTES,
    CorruptStreamError,
    iter_decompressed_chunks,
    detect_codec,
)
from replaylake.sources.task_files import (
    OutputFolder,
    map_files,
    open_input,
    resolve,
    run_for_side_effects,
    repartition_by_cores,
)
from replaylake.workspace import checkpoint

STAGING_RESULT_SCHEMA = record(
    path=STRING,
    match_id=LONG,
    codec=STRING,
    status=STRING,
    bytes_in=LONG,
    bytes_out=LONG,
    sha256=STRING,
    error=STRING,
)
_FILE_METADATA_FIELDS = {"size_bytes": LONG, "sha256": STRING}
_MAX_NAME_BYTES = 255


class EmptyReplayError(ValueError):
    """Raised when a download decompresses to zero bytes."""


def stage_replays(
    downloads_df: DataFrame, staging_dir: str, *, reuse: bool = False
) -> DataFrame:
    """Decompress each download to ``<staging_dir>/<match_id>.dem`` and return one status row per file.

    ``downloads_df`` has ``path``, ``match_id``, ``size_bytes`` and either a ``uri`` to stream the file from or
    its ``content``. An invalid file gets an ``error`` and leaves no output, whereas a storage failure fails
    the task so that Spark retries it. With ``reuse``, a file that is already staged gets the status
    ``reused`` and is not read. Every evaluation of the result writes the files, so materialize it only once.
    """
    staging_folder = OutputFolder(
        folders.qualify_path(downloads_df.sparkSession, staging_dir)
    )

    def stage_file(
        path: str, match_id: int, size_bytes: int, source: str | bytes
    ) -> dict:
        metadata = {"path": path, "match_id": match_id, "bytes_in": size_bytes}
        name = f"{match_id}.dem"
        if reuse and (staged_bytes := staging_folder.size_of(name)):
            return {**metadata, "status": "reused", "bytes_out": staged_bytes}
        with _open(source) as compressed:
            return {**metadata, **_decompress(compressed, staging_folder, name)}

    return map_files(
        _with_source_column(downloads_df, "path", "match_id", "size_bytes"),
        stage_file,
        STAGING_RESULT_SCHEMA,
    )


def compute_replay_digests(replays_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 of the decompressed replay in each raw or staged file, null if unreadable. Writes nothing."""

    def compute_digest(match_id: int, layer: str, source: str | bytes) -> dict:
        with _open(source) as stream:
            sha256 = (
                _replay_sha256(stream)
                if layer == "raw"
                else hashlib.file_digest(stream, "sha256").hexdigest()
            )
        return {"match_id": match_id, "layer": layer, "sha256": sha256}

    sources_df = _with_source_column(replays_df, "match_id", "layer")
    return map_files(
        sources_df, compute_digest, record(match_id=LONG, layer=STRING, sha256=STRING)
    )


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Return each file's ``match_id`` and ``size_bytes`` with the SHA-256 of its stored bytes."""

    def compute_digest(source: str | bytes, **row) -> dict:
        with _open(source) as stream:
            return {**row, "sha256": hashlib.file_digest(stream, "sha256").hexdigest()}

    return map_files(
        _with_source_column(files_df, "match_id", "size_bytes"),
        compute_digest,
        record(match_id=LONG, **_FILE_METADATA_FIELDS),
    )


def store_downloads(responses_df: DataFrame, raw_dir: str) -> DataFrame:
    """Write each ``body`` to ``<raw_dir>/<match_id>.dem.bz2`` and replace it with its ``size_bytes`` and ``sha256``.

    Null bodies are not written. Every evaluation of the result writes the files, so materialize it only once.
    """
    raw_folder = OutputFolder(folders.qualify_path(responses_df.sparkSession, raw_dir))

    def write_body(body: bytes | None, **row) -> dict:
        if body is None:
            return row
        if not raw_folder.size_of(name := f"{row['match_id']}.dem.bz2"):
            with raw_folder.create(name) as output:
                output.write(body)
        return {
            **row,
            "size_bytes": len(body),
            "sha256": hashlib.sha256(body).hexdigest(),
        }

    return map_files(
        responses_df,
        write_body,
        record(
            **get_field_types(responses_df.drop("body").schema), **_FILE_METADATA_FIELDS
        ),
    )


class StagingCopy:
    """A per-run copy of staged files, kept as hidden files in a staging directory until :meth:`settle` is called.

    The copies get generated temporary names, so cleanup can only delete files that this run wrote. Only the retained
    files are renamed to their original names.
    """

    def __init__(self, staged_df: DataFrame, staging_dir: str):
        self._folder = folder = OutputFolder(
            folders.qualify_path(staged_df.sparkSession, staging_dir)
        )
        run_id = uuid.uuid4().hex

        def copy_file(path: str, disposable: bool, source: str | bytes) -> dict:
            temp_name = f".{run_id}-{hashlib.sha256(path.encode()).hexdigest()}"
            with _open(source) as original, folder.create(temp_name) as output:
                shutil.copyfileobj(original, output)
            return {"path": path, "disposable": disposable, "own_name": temp_name}

        sources_df = _with_source_column(staged_df, "path", "disposable")
        self._written = checkpoint(
            map_files(
                sources_df,
                copy_file,
                record(path=STRING, disposable=BOOLEAN, own_name=STRING),
            )
        )

    def settle(self) -> None:
        """Delete the ``disposable`` copies and move the rest to their final names, keeping any existing file."""
        folder, (filesystem, base_path) = self._folder, resolve(self._folder.uri)

        def finalize_file(path: str, disposable: bool, own_name: str) -> dict:
            with suppress(FileNotFoundError):
                if disposable or folder.holds(_staged_file_name(path)):
                    filesystem.delete_file(f"{base_path}/{own_name}")
                else:
                    filesystem.move(
                        f"{base_path}/{own_name}",
                        f"{base_path}/{_staged_file_name(path)}",
                    )
            return {"path": path}

        run_for_side_effects(
            map_files(
                repartition_by_cores(self._written), finalize_file, record(path=STRING)
            )
        )


def with_file_presence(staged_df: DataFrame, staging_dir: str) -> DataFrame:
    """Add a ``present`` column indicating whether the file for each ``path`` exists in the staging directory."""
    staging_folder = OutputFolder(
        folders.qualify_path(staged_df.sparkSession, staging_dir)
    )

    def check_exists(**row) -> dict:
        return {**row, "present": staging_folder.holds(_staged_file_name(row["path"]))}

    return map_files(
        repartition_by_cores(staged_df),
        check_exists,
        record(**get_field_types(staged_df.schema), present=BOOLEAN),
    )


def _staged_file_name(path: str) -> str:
    """Return the staged file name, escaped or hashed to prevent path traversal and names that storage rejects."""
    name = quote(path.removeprefix("staging/replays/"), safe=" ()")
    return (
        name
        if name.strip(".") and len(name) <= _MAX_NAME_BYTES
        else hashlib.sha256(path.encode()).hexdigest()
    )


def with_leading_bytes(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``head``, its first four bytes. For loose files, only those bytes are read."""
    metadata_df = files_df.drop("content", "modified_at")
    if "uri" not in files_df.columns:
        return files_df.selectExpr(
            *metadata_df.columns, f"substring(content, 1, {HEAD_BYTES}) AS head"
        )

    def read_head(**row) -> dict:
        with open_input(row["uri"], buffer_bytes=HEAD_BYTES) as stream:
            return {**row, "head": stream.read(HEAD_BYTES)}

    return map_files(
        repartition_by_cores(metadata_df),
        read_head,
        record(**get_field_types(metadata_df.schema), head=BINARY),
    )


def _with_source_column(files_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus ``source``: either the URI, evenly repartitioned, or the content, never shuffled."""
    if "uri" in files_df.columns:
        return repartition_by_cores(files_df.selectExpr(*columns, "uri AS source"))
    return files_df.selectExpr(*columns, "content AS source")


def _open(source: str | bytes) -> io.BufferedReader:
    return (
        open_input(source)
        if isinstance(source, str)
        else io.BufferedReader(io.BytesIO(source))
    )


def _replay_sha256(stream: io.BufferedReader) -> str | None:
    digest = hashlib.sha256()
    codec = detect_codec(stream.peek(HEAD_BYTES))
    if codec is None:
        return None
    try:
        for chunk in iter_decompressed_chunks(stream, codec):
            digest.update(chunk)
    except CorruptStreamError:
        return None
    return digest.hexdigest()


def _decompress(
    stream: io.BufferedReader, staging_folder: OutputFolder, name: str
) -> dict:
    head = stream.peek(HEAD_BYTES)[:HEAD_BYTES]
    codec = detect_codec(head)
    if codec is None:
        return {
            "status": "unknown_format",
            "error": f"unknown leading bytes {head.hex(' ')}",
        }
    digest, size = hashlib.sha256(), 0
    try:
        with staging_folder.create(name) as output:
            for chunk in filter(None, iter_decompressed_chunks(stream, codec)):
                digest.update(chunk)
                size += output.write(chunk)
            if size == 0:
                raise EmptyReplayError("the replay decompresses to no bytes")
    except CorruptStreamError as error:
        return {"codec": codec, "status": "corrupt", "error": str(error)}
    except EmptyReplayError as error:
        return {"codec": codec, "status": "empty_output", "error": str(error)}
    return {
        "codec": codec,
        "status": "staged",
        "bytes_out": size,
        "sha256": digest.hexdigest(),
    }
