"""Tests for fetching, downloading and parsing, using a file-backed fake API and a synthetic replay format."""

import io
import json
import os
from collections import namedtuple
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
import zstandard
from pyspark import TaskContext

from replaylake.plans import landing
from replaylake.sources import remote
from replaylake.sources.remote import HttpClient
from replaylake.sources.tables import read_table
from tests import made_up
from tests.compare import assert_rows_equal

FILE_CLIENT = HttpClient(connections=2, attempts=1, schemes=("file",))


@pytest.fixture
def parser():
    def read_replay(path: str):
        return json.loads(
            Path(path).read_text(), object_hook=lambda fields: SimpleNamespace(**fields)
        )

    return read_replay


@pytest.fixture
def api_url(tmp_path):
    """Build a fake API with five matches and return its URL.

    Match 1 is valid, 2 has an empty replay, 3 an unparsable replay, 4 a disallowed URL scheme, and 5 no document.
    """
    api_dir = tmp_path / "api"
    (api_dir / "leagues/70").mkdir(parents=True)
    (api_dir / "matches").mkdir()
    (api_dir / "leagues/70/matches").write_text(
        json.dumps([{"match_id": match_id} for match_id in range(1, 6)])
    )
    valid_replay = json.dumps(made_up.make_parse(0, 1), default=str).encode()
    for match_id, content in {
        1: zstandard.compress(valid_replay),
        2: b"",
        3: zstandard.compress(b"noise"),
    }.items():
        (api_dir / f"{match_id}.bin").write_bytes(content)
        (api_dir / f"matches/{match_id}").write_text(
            json.dumps({"replay_url": (api_dir / f"{match_id}.bin").as_uri()})
        )
    (api_dir / "matches/4").write_text(json.dumps({"replay_url": "data:,replay"}))
    return api_dir.as_uri()


def test_sync_publishes_league_to_silver_and_refetches_only_missing_data(
    spark, api_url, parser, tmp_path
):
    data_dir = f"{tmp_path}/data"
    outcomes_df = landing.sync_league(
        spark, data_dir, api_url, parser, 70, client=FILE_CLIENT
    )
    expected_failures = [
        (2, "no_replay", 0),
        (3, "unparsed", 0),
        (4, "no_replay", 0),
        (5, "no_url", 0),
    ]
    assert_rows_equal(outcomes_df, [(1, "published", 30), *expected_failures])
    replay_mtimes = {
        path.name: path.stat().st_mtime_ns
        for path in Path(data_dir, "raw/replays").iterdir()
    }
    assert set(replay_mtimes) == {"1.dem.bz2", "3.dem.bz2"}

    outcomes_df = landing.sync_matches(
        spark, data_dir, api_url, parser, [1, 5], FILE_CLIENT
    )
    assert_rows_equal(outcomes_df, [(1, "skipped", 1, 10, 30), (5, "no_url", 0, 0, 0)])
    fetches = sorted(
        read_table(spark, data_dir, "match_documents")
        .select("fetch_id", "match_id")
        .collect()
    )
    assert (
        len({row.fetch_id for row in fetches}) == len(fetches) == 6
        and fetches[-1].match_id == 5
    )
    assert {
        path.name: path.stat().st_mtime_ns
        for path in Path(data_dir, "raw/replays").iterdir()
    } == replay_mtimes
    assert read_table(spark, data_dir, "parsed_matches").count() == 1


def test_fetch_and_download_report_errors_per_match(spark, api_url, tmp_path):
    data_dir = f"{tmp_path}/data"
    fetched_df = landing.fetch_documents(
        spark, data_dir, api_url, [1, 2, 4, 5], FILE_CLIENT
    )
    assert_rows_equal(
        fetched_df.selectExpr("match_id", "error IS NULL"),
        [(1, True), (2, True), (4, True), (5, False)],
    )
    downloads_df = landing.download_replays(spark, data_dir, client=FILE_CLIENT).select(
        "match_id", "error"
    )
    errors = [
        (2, "ValueError: the download is empty"),
        (4, "ValueError: unsupported address 'data:,replay'"),
    ]
    assert_rows_equal(downloads_df, [(1, None), *errors])


def test_parse_coerces_nested_objects_to_schema_and_isolates_failures(spark, tmp_path):
    def read_replay(path: str):
        if path.endswith("2.dem"):
            return {"match_id": "not a number"}
        position_type = namedtuple("Place", "x y tick")
        player = SimpleNamespace(
            position_log=[(30, 1.5, 2), position_type(3.0, 4.0, 60)],
            item_uses={"ward": 2},
        )
        return {
            "match_id": 1,
            "players": [player],
            "roshans": [{"tick": 9}],
            "unknown": object(),
        }

    (tmp_path / "staging/replays").mkdir(parents=True)
    for name in ("1.dem", "2.dem", "3.dem.part"):
        (tmp_path / "staging/replays" / name).write_bytes(b"replay")
    results_df = landing.parse_staged_replays(spark, str(tmp_path), read_replay)
    assert_rows_equal(
        results_df.selectExpr("requested_match_id", "error IS NULL"),
        [(1, True), (2, False)],
    )

    (match_row,) = read_table(spark, str(tmp_path), "parsed_matches").collect()
    assert match_row.players[0].position_log == [(30, 1.5, 2.0), (60, 3.0, 4.0)]
    assert (match_row.players[0].item_uses, match_row.roshans, match_row.leagueid) == (
        {"ward": 2},
        ["{'tick': 9}"],
        None,
    )


def test_transient_storage_error_is_retried_and_not_reported_as_parse_error(
    spark, tmp_path
):
    def read_replay(path: str):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return {"match_id": 1}

    (tmp_path / "staging/replays").mkdir(parents=True)
    (tmp_path / "staging/replays/1.dem").write_bytes(b"replay")
    results_df = landing.parse_staged_replays(spark, str(tmp_path), read_replay)
    assert_rows_equal(results_df.select("match_id", "error"), [(1, None)])


def test_worker_crash_does_not_lose_or_duplicate_parses(spark, tmp_path):
    def read_replay(path: str):
        if path.endswith("/7.dem") and TaskContext.get().attemptNumber() == 0:
            Path(tmp_path, "died").touch()
            os._exit(1)
        return {"match_id": int(Path(path).stem)}

    (tmp_path / "staging/replays").mkdir(parents=True)
    for match_id in range(100):
        (tmp_path / f"staging/replays/{match_id}.dem").write_bytes(b"replay")
    landing.parse_staged_replays(spark, str(tmp_path), read_replay)

    parses = (
        read_table(spark, str(tmp_path), "parsed_matches")
        .select("parse_id", "match_id")
        .collect()
    )
    assert (tmp_path / "died").exists() and len({row.parse_id for row in parses}) == 100
    assert sorted(row.match_id for row in parses) == list(range(100))


@pytest.mark.parametrize(
    "statuses, succeeds, unused",
    [([429, 503, 200], True, 0), ([404, 200], False, 1), ([500] * 4, False, 1)],
)
def test_only_rate_limits_and_server_errors_are_retried(
    monkeypatch, statuses, succeeds, unused
):
    def fake_urlopen(request, timeout):
        if (status := statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "made up", None, None)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(remote, "urlopen", fake_urlopen)
    result = HttpClient(attempts=3, backoff_seconds=0).get(
        "https://api.invalid", lambda body: {"text": body.read()}
    )
    assert ("text" in result, "error" in result, len(statuses)) == (
        succeeds,
        not succeeds,
        unused,
    )
