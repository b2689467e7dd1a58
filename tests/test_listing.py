"""Listing loose folders in tasks. All files are made up for the tests."""

import bz2
import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyarrow import fs

from replaylake.functions.paths import SILVER_FOLDERS
from replaylake.plans import discovery, raw
from replaylake.plans.ingest import match_ingest
from replaylake.sources import listing
from replaylake.sources.listing import list_files
from replaylake.sources.tables import read_replay_files, read_table
from tests import made_up
from tests.compare import assert_rows_equal


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


@pytest.fixture
def touched(tmp_path_factory, monkeypatch):
    """Return a function that reports every path accessed by a task, with directory listings as ``<dir>/*``."""
    log_path = tmp_path_factory.mktemp("log") / "paths"
    resolve = listing.resolve

    class RecordingFileSystem:
        def get_file_info(self, paths_or_selector):
            paths = (
                paths_or_selector
                if isinstance(paths_or_selector, list)
                else [f"{paths_or_selector.base_dir}/*"]
            )
            with log_path.open("a") as log_file:
                log_file.writelines(f"{path}\n" for path in paths)
            return fs.LocalFileSystem().get_file_info(paths_or_selector)

    monkeypatch.setattr(
        listing, "resolve", lambda uri: (RecordingFileSystem(), resolve(uri)[1])
    )
    return lambda base_dir: {
        line.removeprefix(f"{base_dir}/") for line in log_path.read_text().splitlines()
    }


@pytest.mark.parametrize("is_mounted", [True, False])
def test_list_files_matches_native_spark_listing(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(listing, "_ENTRIES_PER_BATCH", 3)
    if not is_mounted:
        remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
        monkeypatch.setattr(listing, "resolve", lambda uri: (remote_fs, tmp_path.name))
    included = [
        "a/b/c/d.txt",
        "odd [name] 100%/é #1?.txt",
        "_key=1/e.txt",
        *[f"{i}.txt" for i in range(20)],
    ]
    excluded = ["_temporary/f.txt", "a/.g.txt", "a/_SUCCESS", "h.json"]
    base_dir = write_files(
        tmp_path, {name: name.encode() for name in included + excluded}
    )

    files_df = list_files(spark, base_dir, "*.txt")
    native_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.txt")
        .load(base_dir)
    )
    assert_rows_equal(
        files_df.select("uri", "size_bytes"),
        native_df.select("path", "length").collect(),
    )
    assert_rows_equal(files_df.select("path"), [(name,) for name in included])
    mtime = datetime.fromtimestamp(
        (tmp_path / included[0]).stat().st_mtime, UTC
    ).replace(tzinfo=None)
    assert (
        abs(
            files_df.where(f"path = '{included[0]}'").first().modified_at - mtime
        ).total_seconds()
        < 0.001
    )


def test_lists_ten_thousand_partitions_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    ids_by_table = {
        "match": range(4000),
        "player_match": range(1000, 4000),
        "player_timeseries": range(500, 3500),
    }
    paths = [
        f"silver/{table}/match_id={i}/part-00000.parquet"
        for table, ids in ids_by_table.items()
        for i in ids
    ]
    paths += [
        "silver/match/match_id=x/part-00000.parquet",
        "silver/match/match_id=9000/part-00000.parquet.tmp",
    ]
    files_dir = write_files(tmp_path / "loose", dict.fromkeys(paths, b"rows"))
    manifest = [
        {"path": path, "size_bytes": 4, "modified_at": made_up.LANDED_AT}
        for path in paths
    ]
    expected = discovery.silver_completeness(
        spark, made_up.land(tmp_path / "listed", silver_files=manifest)
    ).collect()

    with monkeypatch.context() as patch:
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                type(spark.range(1)),
                action,
                lambda *_: pytest.fail("rows left the tasks"),
            )
        actual_df = discovery.silver_completeness(spark, files_dir)
    assert actual_df.inputFiles() == [] and len(expected) == 4000
    assert_rows_equal(actual_df, expected)


def test_replay_inventory_is_the_same_from_files_and_table(spark, test_data, tmp_path):
    data_dir = f"{test_data}/sf0.01"
    files_dir = write_files(
        tmp_path,
        {
            row.path: row.content
            for row in read_table(spark, data_dir, "replay_files").collect()
        },
    )
    assert_rows_equal(
        raw.replay_file_inventory(spark, files_dir),
        raw.replay_file_inventory(spark, data_dir).collect(),
    )


def raw_paths(*match_ids: int) -> set[str]:
    templates = (
        "raw/api/matches/{}.json",
        "raw/replays/{}.dem.bz2",
        "staging/replays/{}.dem",
    )
    return {
        template.format(match_id) for template in templates for match_id in match_ids
    }


def test_match_ingest_accesses_only_requested_matches_without_listing(
    spark, tmp_path, touched
):
    document = json.dumps({"replay_url": "http://replays.invalid/7"}).encode()
    files = {
        "raw/api/matches/7.json": document,
        "raw/replays/7.dem.bz2": bz2.compress(b"replay"),
    }
    data_dir = write_files(
        tmp_path / "data", files | dict.fromkeys(raw_paths(8), b"other")
    )
    made_up.land(data_dir, parsed_matches=[made_up.make_parse(1, 7)])

    outcomes_df = match_ingest(spark, data_dir, f"{tmp_path}/lake", [7, 9])
    assert_rows_equal(
        outcomes_df, [(7, "published", 1, 10, 30), (9, "no_url", 0, 0, 0)]
    )
    assert_rows_equal(
        read_table(spark, data_dir, "match_documents", [7, 9]).select("payload"),
        [(document.decode(),)],
    )
    assert touched(data_dir) == {*raw_paths(7), "raw/api/matches/9.json"}
    assert read_replay_files(
        spark, data_dir
    ).count() == 3 and "raw/replays/*" in touched(data_dir)


def test_resume_plan_accesses_only_league_matches(spark, tmp_path, touched):
    files = {
        f"silver/{table}/match_id={i}/part-00000.parquet": b"rows"
        for table in SILVER_FOLDERS
        for i in (1, 8)
    }
    files |= {
        "raw/api/leagues/70.json": b'[{"match_id": 1}, {"match_id": 2}]',
        **dict.fromkeys(raw_paths(8), b"other"),
    }
    files |= {"raw/api/matches/2.json": b"{}", "raw/replays/2.dem.bz2": b""}
    plan_df = discovery.resume_plan(spark, write_files(tmp_path, files))

    assert_rows_equal(
        plan_df, [(1, True, True, True, False), (2, False, True, True, True)]
    )
    silver_paths = {
        f"silver/{table}/match_id={suffix}"
        for table in SILVER_FOLDERS
        for suffix in ("1", "1/*", "2")
    }
    assert touched(tmp_path) == {
        "raw/api/leagues",
        "raw/api/leagues/*",
        *raw_paths(1, 2),
        *silver_paths,
    }


def test_document_is_opened_only_when_payload_is_selected(spark, tmp_path):
    data_dir = write_files(
        tmp_path,
        {
            "raw/api/matches/1.json": b"{}",
            "elsewhere.json": b"{}",
            "raw/api/matches/3.json": b"",
        },
    )
    (link := tmp_path / "raw/api/matches/2.json").symlink_to(
        tmp_path / "elsewhere.json"
    )
    documents_df = read_table(spark, data_dir, "match_documents")
    link.unlink()
    assert_rows_equal(documents_df.select("match_id"), [(1,), (2,)])
    assert_rows_equal(documents_df.where("match_id < 2").select("payload"), [("{}",)])
