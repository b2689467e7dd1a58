"""Decompression and staging. The replay bytes, and the damage done to them, are made up for the tests."""

import bz2
import hashlib
import io

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from replaylake.plans.raw import (
    replay_file_inventory,
    replay_staging,
    staged_replay_audit,
)
from replaylake.sources.compression import (
    CorruptStreamError,
    iter_decompressed_chunks,
    detect_codec,
)
from tests import made_up
from tests.compare import assert_rows_equal

BODY = bytes(range(256)) * 40
BZIP2_BODY = bz2.compress(BODY)
ZSTD_BODY = zstandard.ZstdCompressor(
    write_checksum=True, write_content_size=False
).compress(BODY)

COMPRESSORS = st.sampled_from([bz2.compress, zstandard.compress])


def flip_middle_byte(content: bytes) -> bytes:
    middle = len(content) // 2
    return content[:middle] + bytes([content[middle] ^ 255]) + content[middle + 1 :]


# Match ID -> (downloaded bytes, expected codec, expected status, expected staged bytes).
DOWNLOAD_CASES = {
    1: (BZIP2_BODY, "bzip2", "staged", BODY),
    2: (ZSTD_BODY, "zstd", "staged", BODY),
    3: (BZIP2_BODY * 2, "bzip2", "staged", BODY * 2),
    4: (ZSTD_BODY + zstandard.compress(b"") + ZSTD_BODY, "zstd", "staged", BODY * 2),
    5: (BZIP2_BODY + b"padding", "bzip2", "staged", BODY),
    6: (ZSTD_BODY + b"padding", "zstd", "corrupt", None),
    7: (BZIP2_BODY[:-1], "bzip2", "corrupt", None),
    8: (ZSTD_BODY[:-1], "zstd", "corrupt", None),
    9: (BZIP2_BODY + flip_middle_byte(BZIP2_BODY), "bzip2", "corrupt", None),
    10: (flip_middle_byte(ZSTD_BODY), "zstd", "corrupt", None),
    11: (bz2.compress(b""), "bzip2", "empty_output", None),
    12: (b"\x1f\x8b", None, "unknown_format", None),
    21: (BZIP2_BODY + b"BZhello", "bzip2", "staged", BODY),
    22: (b"BZhello", "bzip2", "corrupt", None),
}


def decompress(content: bytes) -> bytes:
    return b"".join(
        iter_decompressed_chunks(io.BytesIO(content), detect_codec(content))
    )


@settings(deadline=None, database=None)
@given(COMPRESSORS, st.lists(st.binary(max_size=5000), min_size=1, max_size=4))
def test_concatenated_streams_decompress_in_order(compress, parts):
    assert decompress(b"".join(map(compress, parts))) == b"".join(parts)


@settings(deadline=None, database=None)
@given(COMPRESSORS, st.binary(max_size=5000), st.data())
def test_truncated_stream_raises_corrupt_stream_error(compress, body, data):
    stream = compress(body)
    with pytest.raises(CorruptStreamError):
        decompress(stream + stream[: data.draw(st.integers(1, len(stream) - 1))])


@pytest.mark.parametrize("compress", [bz2.compress, zstandard.compress])
def test_large_replay_decompresses_in_bounded_chunks(compress):
    content = compress(bytes(150 << 20)) * 2
    sizes = [
        len(chunk)
        for chunk in iter_decompressed_chunks(
            io.BytesIO(content), detect_codec(content)
        )
    ]
    assert sum(sizes) == 300 << 20 and max(sizes) <= 65 << 20


@pytest.fixture(params=["table", "loose files"])
def data_dir(request, tmp_path):
    files = [
        made_up.download(match_id, case[0]) for match_id, case in DOWNLOAD_CASES.items()
    ]
    files += [
        made_up.download(20, b""),
        made_up.make_replay_file("raw/replays/21.dem.bz2.part", BZIP2_BODY),
    ]
    folder = tmp_path / "data 100%"
    if request.param == "table":
        return made_up.land(folder, replay_files=files)
    (folder / "raw/replays").mkdir(parents=True)
    for file in files:
        (folder / file["path"]).write_bytes(file["content"])
    return str(folder)


def test_staging_writes_files_only_for_valid_downloads(spark, data_dir, tmp_path):
    expected = [
        (f"raw/replays/{match_id}.dem.bz2", match_id, codec, status, len(content))
        + (
            (len(staged), hashlib.sha256(staged).hexdigest())
            if staged
            else (None, None)
        )
        for match_id, (content, codec, status, staged) in DOWNLOAD_CASES.items()
    ]
    assert_rows_equal(replay_staging(spark, data_dir, f"{tmp_path}/my lake"), expected)

    staged_files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "my lake/staging/replays").iterdir()
    }
    assert staged_files == {
        f"{match_id}.dem": case[3]
        for match_id, case in DOWNLOAD_CASES.items()
        if case[3]
    }
    report_rows = spark.read.parquet(
        f"{tmp_path}/my lake/reports/replay_staging/files"
    ).collect()
    assert all(bool(row.error) == (row.status != "staged") for row in report_rows)


def test_inventory_detects_codec_from_magic_bytes(spark, data_dir):
    expected = [
        (match_id, case[0][:4].hex(" "), case[1] or "unknown")
        for match_id, case in DOWNLOAD_CASES.items()
    ]
    assert_rows_equal(
        replay_file_inventory(spark, data_dir).select("match_id", "magic", "codec"),
        expected,
    )


def test_staging_filters_by_match_id(spark, data_dir, tmp_path):
    assert_rows_equal(
        replay_staging(spark, data_dir, f"{tmp_path}/lake", [2, 99]).select("match_id"),
        [(2,)],
    )
    assert [path.name for path in (tmp_path / "lake/staging/replays").iterdir()] == [
        "2.dem"
    ]


def test_audit_verifies_staged_files_against_downloads(spark, tmp_path):
    staged_contents = {1: BODY, 2: BODY[:-1], 7: BODY, 12: BODY, 30: BODY, 3: b""}
    files = [
        made_up.make_replay_file(f"staging/replays/{match_id}.dem", content)
        for match_id, content in staged_contents.items()
    ]
    files += [
        made_up.download(match_id, case[0]) for match_id, case in DOWNLOAD_CASES.items()
    ]
    audit_df = staged_replay_audit(spark, made_up.land(tmp_path, replay_files=files))
    expected = [
        (1, "intact"),
        (2, "differs"),
        (7, "unverifiable"),
        (12, "unverifiable"),
        (30, "orphaned"),
    ]
    assert_rows_equal(audit_df.select("match_id", "status"), expected)
