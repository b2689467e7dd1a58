"""Streaming job tests. The recovery test splits edge-case rows across three files out of order and fails on the second."""

import pytest

from replaylake import streaming
from replaylake.sources.keyed_table import VersionedTable
from replaylake.streaming import final_tables_sql
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import (
    SQUARE_MAP,
    get_data_file_mtimes,
    land,
    make_parse,
    make_response,
    rows_written,
    sample,
)
from tests.stops import is_table_named, stopped_at

ONE_FILE_PER_BATCH = streaming.Pace(files_per_batch=1, compact_every=1)


@pytest.mark.parametrize(
    "job, source, table, after",
    [
        (streaming.stream_match_discovery, "league_responses", "match_register", True),
        (streaming.stream_match_discovery, "league_responses", "match_register", False),
        (streaming.stream_silver_ingest, "parsed_matches", "published_parses", False),
        (streaming.stream_player_totals, "player_match", "player_totals", True),
        (
            streaming.stream_minute_snapshots,
            "player_timeseries",
            "minute_snapshots",
            True,
        ),
        (streaming.stream_spatial_growth, "player_timeseries", "growth_cells", False),
    ],
)
def test_final_table_is_unaffected_by_order_batching_and_restart(
    spark, odd_rows, tmp_path, job, source, table, after
):
    data_dir = land(tmp_path / "data", map_constants=[SQUARE_MAP])
    lake_dir = f"{tmp_path}/lake"
    first, second, third = ({source: odd_rows[source][start::3]} for start in range(3))

    job(spark, land(data_dir, **first), lake_dir)
    with stopped_at(VersionedTable, "record", is_table_named(table), after=after):
        job(spark, land(data_dir, **second), lake_dir)
    result = job(spark, land(data_dir, **third), lake_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        result, getattr(final_tables_sql, job.__name__.upper()), data_dir
    )

    mtimes_before = get_data_file_mtimes(lake_dir)
    job(spark, data_dir, lake_dir)
    assert get_data_file_mtimes(lake_dir) == mtimes_before


@pytest.mark.parametrize(
    "job, source, column",
    [
        (streaming.stream_match_discovery, "league_responses", "response_id"),
        (streaming.stream_silver_ingest, "parsed_matches", "parse_id"),
        (streaming.stream_player_totals, "player_match", "match_id"),
        (streaming.stream_minute_snapshots, "player_timeseries", "sample_index"),
        (streaming.stream_spatial_growth, "player_timeseries", "sample_index"),
    ],
)
def test_single_match_update_has_low_write_amplification(
    spark, tmp_path, job, source, column
):
    match_ids = range(0, 1_000_000, 20_000)
    history = {
        "league_responses": [
            make_response(match_id, match_id, [{"match_id": match_id}])
            for match_id in match_ids
        ],
        "parsed_matches": [
            make_parse(match_id, match_id, samples=20) for match_id in match_ids
        ],
        "player_match": [
            {"match_id": match_id, "account_id": match_id} for match_id in match_ids
        ],
        "player_timeseries": [
            sample(match_id, 0, 0, 0, x=5, y=5, net_worth=1) for match_id in match_ids
        ],
    }[source]
    data_dir = land(tmp_path / "data", map_constants=[SQUARE_MAP], **{source: history})
    lake_dir = f"{tmp_path}/lake"
    with rows_written(lake_dir) as initial_counts:
        job(spark, data_dir, lake_dir)
    with rows_written(lake_dir) as incremental_counts:
        job(spark, land(data_dir, **{source: [{**history[0], column: 1}]}), lake_dir)
    assert 0 < sum(incremental_counts) < 0.05 * sum(initial_counts)


def test_late_sample_can_retract_only_growth_cell(spark, tmp_path):
    on_time = [
        sample(1, 0, 0, 0, x=5, y=5, net_worth=100),
        sample(1, 0, 2, 2, x=5, y=5, net_worth=200),
    ]
    data_dir = land(tmp_path, map_constants=[SQUARE_MAP], player_timeseries=on_time)
    lake_dir = f"{tmp_path}/lake"
    assert_rows_equal(
        streaming.stream_spatial_growth(spark, data_dir, lake_dir),
        [(1, 0, 0, 0, 1, 100)],
    )

    land(data_dir, player_timeseries=[sample(1, 0, 1, 1, x=500, y=5, net_worth=300)])
    assert_rows_equal(streaming.stream_spatial_growth(spark, data_dir, lake_dir), [])


def test_malformed_responses_are_quarantined_once(spark, tmp_path):
    # The first response has a synthetic, truncated JSON body.
    responses = [
        make_response(1, 70, '[{"match_id": 5'),
        make_response(2, 70, [{"match_id": 6}]),
    ]
    data_dir = land(
        land(tmp_path, league_responses=responses), league_responses=responses
    )
    register_df = streaming.stream_match_discovery(
        spark, data_dir, f"{tmp_path}/lake", ONE_FILE_PER_BATCH
    )

    assert_rows_equal(register_df, [(6, 70, 2, 2, 1, None)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/lake/quarantine/responses")
    assert_rows_equal(
        quarantine_df.select("response_id", "body"), [(1, '[{"match_id": 5')]
    )
