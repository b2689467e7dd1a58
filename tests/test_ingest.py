"""Ingestion tests on a synthetic dataset with a match for every outcome."""

import threading
from datetime import date
from pathlib import Path

import pytest

from replaylake.operators.audit import summarize_match_contents
from replaylake.plans.discovery import ingested_match_ids, pending_matches
from replaylake.plans.ingest import league_day_ingest, match_ingest
from replaylake.plans.players import dataset_summary
from replaylake.plans.playoffs import opening_day_ingest
from replaylake.plans.publishing import (
    build_player_timeseries,
    rebuild_preview,
    silver_incremental_ingest,
    silver_rebuild,
)
from replaylake.sources import folders, silver
from replaylake.sources.keyed_table import KeyedTable
from replaylake.sources.lake import Lake
from replaylake.sources.tables import read_samples
from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import (
    get_data_file_mtimes,
    download,
    make_fetch,
    land,
    make_parse,
    rows_written,
    make_stale_rows,
)
from tests.stops import is_table_named, stopped_at

NEW, PARTIAL, COMPLETE, COMPLETE_WITHOUT_URL, NO_DOCUMENT, LATE_URL = range(1, 7)
NO_REPLAY, BAD_REPLAY, ALREADY_STAGED, UNPARSED, INVALID, OTHER_DAY = range(7, 13)

PAYLOAD_WITH_REPLAY_URL = {"replay_url": "http://replays.invalid/r.dem.bz2"}
PUBLISHED_ROWS = (1, 10, 30)
STALE_ROWS = (1, 1, 1)
NO_ROWS = (0, 0, 0)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    valid_replay_ids = [NEW, PARTIAL, COMPLETE, UNPARSED, INVALID, OTHER_DAY]
    documents = [
        make_fetch(match_id, match_id, PAYLOAD_WITH_REPLAY_URL)
        for match_id in [*valid_replay_ids, NO_REPLAY, BAD_REPLAY, ALREADY_STAGED]
    ]
    documents += [
        make_fetch(20, COMPLETE_WITHOUT_URL, {}),
        make_fetch(21, NO_DOCUMENT, "<html>"),
    ]
    documents += [
        make_fetch(22, LATE_URL, {"replay_url": ""}),
        make_fetch(23, LATE_URL, PAYLOAD_WITH_REPLAY_URL),
    ]
    files = [
        *map(download, valid_replay_ids),
        download(NO_REPLAY, b""),
        download(BAD_REPLAY, b"BZh9"),
    ]
    files += [
        download(ALREADY_STAGED, b"BZh9"),
        made_up.make_replay_file(f"staging/replays/{ALREADY_STAGED}.dem", b"r"),
    ]
    parses = [
        make_parse(match_id, match_id)
        for match_id in range(1, 13)
        if match_id != UNPARSED
    ]
    listing = [
        {"match_id": match_id, "start_time": made_up.MATCH_DAY_START}
        for match_id in range(1, OTHER_DAY)
    ]
    other_league_listing = [
        {"match_id": OTHER_DAY, "start_time": made_up.MATCH_DAY_START - 1},
        listing[0],
    ]
    return land(
        tmp_path_factory.mktemp("ingest"),
        league_responses=[
            made_up.make_response(1, 70, listing),
            made_up.make_response(2, 71, other_league_listing),
        ],
        match_documents=documents * 2,
        replay_files=files,
        parsed_matches=[
            *parses,
            parses[0],
            make_parse(30, INVALID, game_start_tick=None),
        ],
        **make_stale_rows(
            match=[PARTIAL, COMPLETE, COMPLETE_WITHOUT_URL],
            players=[PARTIAL, COMPLETE, COMPLETE_WITHOUT_URL],
            samples=[COMPLETE, COMPLETE_WITHOUT_URL, INVALID],
        ),
    )


def test_ingest_assigns_first_applicable_outcome_and_is_idempotent(
    spark, data_dir, tmp_path
):
    input_mtimes = get_data_file_mtimes(data_dir)
    expected = [
        *[
            (match_id, "published", *PUBLISHED_ROWS)
            for match_id in (NEW, PARTIAL, ALREADY_STAGED, OTHER_DAY)
        ],
        (COMPLETE, "skipped", *STALE_ROWS),
        (COMPLETE_WITHOUT_URL, "no_url", *STALE_ROWS),
        (NO_DOCUMENT, "no_url", *NO_ROWS),
        (LATE_URL, "no_url", *NO_ROWS),
        (NO_REPLAY, "no_replay", *NO_ROWS),
        (BAD_REPLAY, "bad_replay", *NO_ROWS),
        (UNPARSED, "unparsed", *NO_ROWS),
        (INVALID, "rejected", 0, 0, 1),
    ]
    assert_rows_equal(match_ingest(spark, data_dir, str(tmp_path)), expected)
    failures_df = Lake(spark, tmp_path).failed_matches().read().dropna()
    assert_rows_equal(
        failures_df.select("match_id", "outcome"), [row[:2] for row in expected[5:]]
    )
    staged_ids = {int(path.stem) for path in (tmp_path / "staging/replays").iterdir()}
    assert staged_ids == {NEW, PARTIAL, COMPLETE, UNPARSED, INVALID, OTHER_DAY}

    output_mtimes = get_data_file_mtimes(tmp_path)
    expected_on_rerun = [
        (match_id, outcome.replace("published", "skipped"), *row_counts)
        for match_id, outcome, *row_counts in expected
    ]
    assert_rows_equal(match_ingest(spark, data_dir, str(tmp_path)), expected_on_rerun)
    assert (
        get_data_file_mtimes(tmp_path) == output_mtimes
        and get_data_file_mtimes(data_dir) == input_mtimes
    )


def test_ingest_reuses_completed_stages_after_crash(spark, data_dir, tmp_path):
    with stopped_at(KeyedTable, "write_merged", is_table_named("player_match.parquet")):
        match_ingest(spark, data_dir, str(tmp_path), NEW)
    completed_mtimes = get_data_file_mtimes(tmp_path / "raw") | get_data_file_mtimes(
        tmp_path / "staging"
    )
    assert len(completed_mtimes) == 2

    outcomes_df = match_ingest(spark, data_dir, str(tmp_path), [NEW, 99])
    assert_rows_equal(
        outcomes_df, [(NEW, "published", *PUBLISHED_ROWS), (99, "no_url", *NO_ROWS)]
    )
    assert completed_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    expected_df = build_player_timeseries(spark, data_dir).filter(f"match_id = {NEW}")
    assert_rows_equal(read_samples(spark, str(tmp_path), NEW), expected_df.collect())


def test_daily_ingest_skips_complete_matches_before_any_stage(
    spark, data_dir, tmp_path
):
    expected = [
        *[(match_id, "published", 30) for match_id in (NEW, PARTIAL, ALREADY_STAGED)],
        *[(match_id, "skipped", 1) for match_id in (COMPLETE, COMPLETE_WITHOUT_URL)],
        *[(match_id, "no_url", 0) for match_id in (NO_DOCUMENT, LATE_URL)],
        (NO_REPLAY, "no_replay", 0),
        (BAD_REPLAY, "bad_replay", 0),
        (UNPARSED, "unparsed", 0),
        (INVALID, "rejected", 1),
    ]
    assert_rows_equal(opening_day_ingest(spark, data_dir, str(tmp_path)), expected)
    assert not (tmp_path / f"staging/replays/{COMPLETE}.dem").exists()
    assert_rows_equal(dataset_summary(spark, str(tmp_path)), [(5, 32, 10)])


def test_daily_ingest_is_dry_run_without_ingest_flag(spark, data_dir, tmp_path):
    outcomes_df = league_day_ingest(
        spark, data_dir, str(tmp_path), 71, date(2026, 8, 19)
    )
    assert_rows_equal(outcomes_df, [(OTHER_DAY, "pending", 0)])
    assert not get_data_file_mtimes(tmp_path)


def test_pending_matches_falls_back_to_tables_without_storage_listing(
    spark, data_dir, tmp_path
):
    pending_ids = {row.match_id for row in pending_matches(spark, data_dir).collect()}
    assert pending_ids == set(range(1, 13)) - {COMPLETE, COMPLETE_WITHOUT_URL}
    no_silver_dir = land(
        tmp_path,
        league_responses=[made_up.make_response(1, 70, [{"match_id": COMPLETE}])],
    )
    assert_rows_equal(pending_matches(spark, no_silver_dir), [(70, COMPLETE, 0, 1)])


@pytest.fixture
def partial_lake(spark, tmp_path):
    """Create a lake where matches 1 to 6 are each missing from different tables, 7 is complete and 8 is absent."""
    stale_rows = make_stale_rows(
        match=[1, 3, 5, 7], players=[2, 3, 6, 7], samples=[4, 5, 6, 7]
    )
    Lake(spark, tmp_path).silver().publish(
        *[made_up.make_df(spark, name, rows) for name, rows in stale_rows.items()]
    )
    return land(
        tmp_path,
        parsed_matches=[make_parse(match_id, match_id) for match_id in range(1, 9)],
    )


@pytest.mark.parametrize(
    "table", ["silver_match", "player_match", "player_timeseries", "silver_ledger"]
)
def test_crash_between_table_writes_does_not_mark_stale_matches_complete(
    spark, partial_lake, table
):
    with stopped_at(KeyedTable, "replace", is_table_named(f"{table}.parquet")):
        silver_incremental_ingest(spark, partial_lake, partial_lake)
    assert_rows_equal(ingested_match_ids(spark, partial_lake), [(7,)])
    result_df = silver_incremental_ingest(spark, partial_lake, partial_lake).drop(
        "outcome"
    )

    repaired_ids = [1, 2, 3, 4, 5, 6, 8]
    assert_rows_equal(
        result_df,
        [
            (7, *STALE_ROWS, 777),
            *[(match_id, *PUBLISHED_ROWS, 10) for match_id in repaired_ids],
        ],
    )
    matches_df = (
        Lake(spark, partial_lake).silver().read()[0].select("match_id", "game_end_tick")
    )
    assert_rows_equal(
        matches_df, [(7, 7), *[(match_id, 2700) for match_id in repaired_ids]]
    )


def test_slow_table_write_does_not_block_totals_of_other_tables(
    spark, partial_lake, monkeypatch
):
    totals_ready = threading.Semaphore(0)
    original_checkpoint = silver.checkpoint
    original_replace = KeyedTable.replace

    def replace_samples_last(table, *args):
        if table.path.endswith("player_timeseries.parquet"):
            assert totals_ready.acquire(timeout=120) and totals_ready.acquire(
                timeout=120
            )
        original_replace(table, *args)

    monkeypatch.setattr(
        silver,
        "checkpoint",
        lambda totals_df: (original_checkpoint(totals_df), totals_ready.release())[0],
    )
    monkeypatch.setattr(KeyedTable, "replace", replace_samples_last)
    silver_incremental_ingest(spark, partial_lake, partial_lake)
    tables = Lake(spark, partial_lake).silver()
    assert_rows_equal(
        tables.contents(), summarize_match_contents(*tables.read()).collect()
    )


def test_rebuild_overwrites_complete_matches_and_recovers_from_crash(
    spark, partial_lake
):
    with stopped_at(KeyedTable, "replace", is_table_named("player_timeseries.parquet")):
        silver_rebuild(spark, partial_lake, partial_lake, 7)
    result_df = silver_rebuild(spark, partial_lake, partial_lake, 7).filter(
        "match_id >= 6"
    )
    assert_rows_equal(
        result_df,
        [(6, False, None, 1, 1, 777, None), (7, True, 2700, 10, 30, 10, 18_300)],
    )
    expected_changes = [
        ("silver_match", 6, 0, 1),
        ("player_match", 6, 1, 10),
        ("player_timeseries", 6, 1, 30),
    ]
    assert_rows_equal(rebuild_preview(spark, partial_lake, [6, 7]), expected_changes)


def test_crash_during_lake_initialization_loses_no_tables(spark, tmp_path):
    data_dir = land(
        tmp_path / "data",
        parsed_matches=[make_parse(1, 1)],
        **make_stale_rows([2], [1, 2], [1, 2]),
    )
    lake_dir = f"{tmp_path}/lake"
    with stopped_at(
        folders,
        "rename",
        lambda _, source, target: target.endswith(".parquet"),
        after=True,
    ):
        silver_incremental_ingest(spark, data_dir, lake_dir)
    assert len(list(Path(lake_dir).glob("*.parquet"))) == 1

    assert_rows_equal(
        silver_incremental_ingest(spark, data_dir, lake_dir).drop("outcome"),
        [(1, *PUBLISHED_ROWS, 10)],
    )
    assert [df.count() for df in Lake(spark, lake_dir).silver().read()] == [2, 11, 31]


def test_single_match_rebuild_has_low_write_amplification(spark, tmp_path):
    lake_dir = land(
        tmp_path,
        parsed_matches=[
            make_parse(match_id, match_id, samples=20)
            for match_id in range(0, 500_000, 10_000)
        ],
    )
    silver_incremental_ingest(spark, lake_dir, lake_dir)
    with rows_written(tmp_path / "player_timeseries.parquet") as row_counts:
        assert (
            silver_rebuild(spark, lake_dir, lake_dir, 10_000)
            .filter("sample_rows = 200")
            .count()
            == 50
        )
    assert row_counts == [2 * 200]


def test_run_without_new_data_does_not_scan_samples(spark, tmp_path):
    lake_dir = land(
        tmp_path, parsed_matches=[make_parse(1, 1), make_parse(2, 2, match_id=None)]
    )
    silver_incremental_ingest(spark, lake_dir, lake_dir)
    for file in get_data_file_mtimes(tmp_path / "player_timeseries.parquet"):
        Path(file).write_text("made up to be unreadable")
    expected = [(1, "skipped", *PUBLISHED_ROWS, 10), (2, "rejected", *NO_ROWS, None)]
    assert_rows_equal(silver_incremental_ingest(spark, lake_dir, lake_dir), expected)


@pytest.mark.parametrize("started", [False, True])
def test_crash_while_logging_findings_loses_no_warnings(spark, tmp_path, started):
    lake_dir = land(tmp_path, parsed_matches=[make_parse(1, 1)])
    if started:
        silver_incremental_ingest(spark, lake_dir, lake_dir)
    land(lake_dir, parsed_matches=[make_parse(2, 2, radiant_win=None)])
    with stopped_at(KeyedTable, "append", is_table_named("findings")):
        silver_incremental_ingest(spark, lake_dir, lake_dir)
    silver_incremental_ingest(spark, lake_dir, lake_dir)
    assert_rows_equal(
        Lake(spark, lake_dir).findings().read().select("parse_id", "rule"),
        [(2, "null_radiant_win")],
    )


def test_warnings_are_logged_and_published_unchanged_while_errors_are_quarantined(
    spark, tmp_path
):
    roster = [
        made_up.roster_entry(player_id, lane_efficiency_pct=111.0)
        for player_id in range(10)
    ]
    parses = [
        make_parse(1, 1, radiant_win=None, players=roster),
        make_parse(2, 2, match_id=3),
    ]
    lake = Lake(spark, tmp_path / "lake")
    silver_incremental_ingest(spark, land(tmp_path, parsed_matches=parses), lake.folder)

    expected_findings = [
        (1, "null_radiant_win", 1),
        (1, "lane_efficiency_range", 10),
        (2, "match_id_mismatch", 1),
    ]
    assert_rows_equal(
        lake.findings().read().select("parse_id", "rule", "n"), expected_findings
    )
    assert_rows_equal(
        lake.rejected_parses().read().select("parse_id", "reason"), [(2, "match_id")]
    )
    assert_rows_equal(
        lake.silver().read()[1].select("match_id", "lane_efficiency_pct"),
        [(1, 111.0)] * 10,
    )
