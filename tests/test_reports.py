"""Tests for the side outputs of report jobs and for the CLI that runs them."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from replaylake import cli
from replaylake.plans import (
    camps,
    camps_sql,
    discovery,
    economy,
    economy_sql,
    inspection,
    inspection_sql,
    players,
    players_sql,
    quality,
    spatial,
    spatial_sql,
)
from replaylake.schemas import (
    MATCH_LOGS_SCHEMA,
    PARSED_MATCHES_SCHEMA,
    PLAYER_LOGS_SCHEMA,
)
from replaylake.sources.tables import PlayerNotFound
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import MATCH_IDS

PLAYER_REPORTS = [
    economy.player_economy_report,
    spatial.spatial_growth_report,
    spatial.heatmap_report,
    camps.camp_economy_report,
]

SIDE_TABLES = {
    economy.player_economy_report: {
        "sample_spans": economy_sql.PLAYER_SAMPLE_SPANS,
        "best_minutes": economy_sql.BEST_ECONOMY_MINUTES,
    },
    spatial.spatial_growth_report: {
        "coordinate_ranges": spatial_sql.MAP_CALIBRATION,
        "delta_stats": economy_sql.DELTA_STATS,
        "concentration": spatial_sql.SPATIAL_CONCENTRATION,
    },
    spatial.heatmap_report: {
        "summary": spatial_sql.SPATIAL_SUMMARY,
        "top_efficiency_cells": spatial_sql.TOP_EFFICIENCY_CELLS,
    },
    camps.camp_economy_report: {"contribution": camps_sql.CAMP_CONTRIBUTION},
    players.leaderboard_report: {"summary": players_sql.DATASET_SUMMARY},
}


@pytest.mark.parametrize("job", SIDE_TABLES)
def test_side_tables_match_reference_sql(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    for table, statement in SIDE_TABLES[job].items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{job.__name__}/{table}"), statement, odd_dir
        )


def test_player_report_separates_players_with_same_name_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    samples = [
        made_up.sample(1, player_id, step, step * 60, net_worth=player_id * step)
        for player_id in (1, 2, 3)
        for step in (0, 1)
    ]
    named_samples = [
        {**row, "player_name": "Ann" if row["player_id"] < 3 else "ann"}
        for row in samples
    ]
    data_dir = made_up.land(tmp_path, player_timeseries=named_samples)
    economy.player_economy_report(spark, odd_dir, output_dir=data_dir)
    result_df = economy.player_economy_report(
        spark, data_dir, output_dir=data_dir, match_id=1, player_name="Ann"
    )
    assert_rows_equal(
        result_df.select("player_id", "net_worth_gained"),
        [(1, None), (1, 1), (2, None), (2, 2)],
    )


@pytest.mark.parametrize("job", PLAYER_REPORTS)
def test_unknown_player_raises_player_not_found(spark, odd_dir, job):
    with pytest.raises(PlayerNotFound, match="'nobody'"):
        job(spark, odd_dir, match_id=MATCH_IDS[0], player_name="nobody")


def test_league_discovery_writes_matches_sorted_by_start_time(spark, tmp_path):
    day_start = made_up.MATCH_DAY_START
    listing = [
        {"match_id": 1, "start_time": day_start + 9},
        {"match_id": 2},
        {"match_id": 3, "start_time": day_start},
    ]
    responses = [
        made_up.make_response(1, 70, listing),
        made_up.make_response(2, 70, None),
        made_up.make_response(3, 71, listing),
    ]
    data_dir = made_up.land(tmp_path, league_responses=responses)

    discovery.league_discovery(spark, data_dir, data_dir, league_id=70)
    assert pq.read_table(tmp_path / "league_discovery/matches")[
        "match_id"
    ].to_pylist() == [2, 3, 1]
    assert pq.read_table(tmp_path / "league_discovery/unreadable_responses")[
        "response_id"
    ].to_pylist() == [2]
    single_day_df = discovery.league_discovery(
        spark, data_dir, league_id=71, day=date(2026, 8, 20)
    )
    assert_rows_equal(
        single_day_df.select("match_id", "status"), [(1, "PENDING"), (3, "PENDING")]
    )


def test_rejected_parses_are_deduplicated_and_quarantined_with_all_columns(
    spark, tmp_path
):
    rejected = made_up.make_parse(2, 2, game_start_tick=None, combat_log=["hit"])
    data_dir = made_up.land(
        tmp_path, parsed_matches=[made_up.make_parse(1, 1), rejected, rejected]
    )
    quality.publish_gate(spark, data_dir, data_dir)

    quarantine = pq.read_table(tmp_path / "publish_gate/quarantine")
    assert quarantine["reason"].to_pylist() == ["null_tick"]
    original = made_up.make_arrow_table("parsed_matches", [rejected])
    assert (
        quarantine.select(PARSED_MATCHES_SCHEMA.names).to_pylist()
        == original.to_pylist()
    )


def test_every_request_is_matched_or_reported_as_unmatched(
    spark, odd_dir, odd_rows, tmp_path
):
    matched_ids = {
        row.request_id
        for row in economy.requested_player_samples(
            spark, odd_dir, str(tmp_path)
        ).collect()
    }
    unmatched_ids = pq.read_table(
        tmp_path / "requested_player_samples/unanswered_requests"
    )["request_id"].to_pylist()
    assert sorted([*matched_ids, *unmatched_ids]) == sorted(
        row["request_id"] for row in odd_rows["player_requests"]
    )


def test_inspection_report_writes_details_for_requested_player_only(spark, tmp_path):
    roster = [
        made_up.roster_entry(player_id, player_name=name)
        for player_id, name in enumerate([None, "Anna", "ANN"])
    ]
    data_dir = made_up.land(
        tmp_path,
        parsed_matches=[
            made_up.make_parse(1, 1, players=roster),
            made_up.make_parse(2, 2),
        ],
    )
    result_df = inspection.player_inspection_report(spark, data_dir, data_dir, 1, "ann")
    assert_rows_equal(result_df.select("status", "player_name"), [("exact", "ANN")])

    def read_output(table: str):
        return spark.read.parquet(f"{data_dir}/player_inspection_report/{table}")

    match_query = "FROM ({}) WHERE requested_match_id = 1"
    player_filter = " AND roster_index = 2"
    assert_matches_sql(
        read_output("series_profiles"),
        match_query.format(inspection_sql.SERIES_PROFILE) + player_filter,
        data_dir,
    )
    assert_matches_sql(
        read_output("match_context"),
        match_query.format(inspection_sql.MATCH_CONTEXT_TICK_RATE),
        data_dir,
    )
    assert (
        read_output("series_checkpoints").count(),
        read_output("log_profiles").count(),
    ) == (5, 5 + 17)


def test_log_profiles_cover_every_log_in_latest_parses(spark, odd_dir, odd_rows):
    sorted_parses = sorted(odd_rows["parsed_matches"], key=lambda row: row["parse_id"])
    latest_parses = {row["requested_match_id"]: row for row in sorted_parses}
    logs = {
        (match_id, None, name): row[name]
        for match_id, row in latest_parses.items()
        for name in MATCH_LOGS_SCHEMA.names
    }
    for match_id, row in latest_parses.items():
        for index, player in enumerate(row["players"] or []):
            logs |= {
                (match_id, index, name): player and player[name]
                for name in PLAYER_LOGS_SCHEMA.names
            }

    for *key, kind, entry_count, preview in inspection.nested_field_profile(
        spark, odd_dir
    ).collect():
        log = logs.pop(tuple(key))
        if log is None:
            assert (kind, entry_count, preview) == ("null", None, None)
            continue
        preview_entries = (
            list(json.loads(preview).items()) if kind == "map" else json.loads(preview)
        )
        assert entry_count == len(log) and len(preview_entries) == len(log[:3])
        assert key[2] == "position_log" or preview_entries == log[:3]
    assert not logs


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert (
        all(name in help_text for name in cli.discover_jobs())
        and "stream-silver-ingest" in help_text
    )


def test_cli_forwards_options_and_reports_not_found_error(
    spark, odd_dir, tmp_path, capsys
):
    statement = "SELECT count(*) AS n FROM matches"
    assert (
        cli.main(
            [
                "silver-sql",
                odd_dir,
                "--statement",
                statement,
                "--save",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [{"n": len(MATCH_IDS) - 2}]

    assert (
        cli.main(
            [
                "stream-player-totals",
                odd_dir,
                "--lake-dir",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert (
        Path(tmp_path, "live/player_totals").exists()
        and "best_net_worth" in capsys.readouterr().out
    )

    assert (
        cli.main(
            ["heatmap-report", odd_dir, "--match-id", "1", "--player-name", "nobody"]
        )
        == 1
    )
    assert "not found" in capsys.readouterr().err
