"""Tests for shuffle volume, deduplication and filtering in jobs that group player samples by tick."""

import re

import pytest

from replaylake.operators.samples import get_last_sample_per_tick
from replaylake.plans import spatial, spatial_sql
from replaylake.sources.tables import read_samples
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.made_up import sample

JOBS = [
    pytest.param(
        spatial.map_control_timeline, spatial_sql.MAP_CONTROL_TIMELINE, id="map_control"
    ),
    pytest.param(
        spatial.player_proximity, spatial_sql.PLAYER_PROXIMITY, id="proximity"
    ),
]


@pytest.fixture
def land(tmp_path):
    return lambda samples: made_up.land(
        tmp_path, player_timeseries=samples, map_constants=[made_up.SQUARE_MAP]
    )


@pytest.fixture
def shuffled_rows(capsys):
    def count_shuffled_rows(executed_df) -> float:
        executed_df.explain("formatted")
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return sum(
            map(float, re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", final_plan))
        )

    return count_shuffled_rows


@pytest.fixture
def odd_samples():
    """Return edge-case samples that reduce to two positions: Radiant player -7 at x=0 and Dire player 133 at x=60."""
    latest = [sample(1, -7, 2**40, 0, x=0, y=50), sample(1, 133, 0, 0, x=60, y=50)]
    superseded = [
        sample(1, player_id, index, 0, x=99, y=99)
        for player_id, index in [(-7, 0), (-7, 2**39), (133, -1)]
    ]
    required_cols = [
        "match_id",
        "player_id",
        "sample_index",
        "tick",
        "game_time_seconds",
        "is_radiant",
        "x",
        "y",
    ]
    incomplete = [
        {**sample(1, 133, 5, 0, x=9, y=9), name: None} for name in required_cols
    ]
    return (
        2 * latest
        + superseded
        + incomplete
        + [sample(1, 133, 6, 0, x=float("nan"), y=9)]
    )


@pytest.mark.parametrize("job, statement", JOBS)
def test_samples_are_shuffled_once(spark, land, shuffled_rows, job, statement):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    samples = [
        sample(1, player, i, i, x=(player * i) % 97, y=player * 9)
        for player in range(10)
        for i in range(300)
    ]
    data_dir = land(samples)
    result_df = job(session, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    assert len(samples) <= shuffled_rows(result_df) < 1.1 * len(samples)


@pytest.mark.parametrize("job, statement", JOBS)
def test_skewed_tick_is_deduplicated_before_shuffle(
    spark, land, shuffled_rows, job, statement
):
    same_tick_samples = [
        sample(1, 0, index, 5, x=index % 97, y=50) for index in range(100_000)
    ]
    data_dir = land([*same_tick_samples, sample(1, 5, 0, 5, x=20, y=20)])
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, statement, data_dir)
    assert 0 < shuffled_rows(result_df) < 30_000


def test_last_sample_per_tick_prefers_non_null_sample_index(spark, land):
    samples_df = read_samples(
        spark,
        land([sample(1, 0, None, 0), sample(1, 0, 3, 0), sample(None, 0, None, 0)]),
    )
    assert_rows_equal(
        get_last_sample_per_tick(samples_df).select(
            "match_id", "player_id", "sample_index"
        ),
        [(1, 0, 3), (None, 0, None)],
    )


def test_map_control_drops_duplicate_and_incomplete_samples_with_extreme_ids(
    spark, land, odd_samples
):
    assert_rows_equal(
        spatial.map_control_timeline(spark, land(odd_samples)), [(1, 0, 1, 0.3, 0.7, 0)]
    )


def test_proximity_drops_duplicate_and_incomplete_samples_with_extreme_ids(
    spark, land, odd_samples
):
    expected = [(1, player_id, 1, 0, 1, 0, None) for player_id in (-7, 133)]
    assert_rows_equal(spatial.player_proximity(spark, land(odd_samples)), expected)


@pytest.mark.parametrize(
    "job", [spatial.map_control_timeline, spatial.player_proximity]
)
def test_empty_input_returns_no_rows(spark, land, job):
    assert_rows_equal(job(spark, land([])), [])
