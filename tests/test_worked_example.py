"""Boundary-condition tests on one player's recording, using hand-computed results instead of reference SQL."""

import pytest
from replaylake.operators import camps, economy, movement
from replaylake.operators import samples as sampling
from tests import made_up
from tests.compare import assert_rows_equal

# Each row is (seconds, x, y, net_worth, xp).
RECORDING = [
    (-10, 5, 5, 500, 0),  # pre-game
    (0, 15, 15, 600, 0),  # first gameplay sample, so no delta
    (30, 15, 15, 700, 50),
    (59, 20, 15, 740, 80),  # equidistant from two camps
    (60, 25, 18, 690, 80),  # new minute, negative delta, and on a camp boundary
    (90, 120, 50, 890, 200),  # outside the map bounds
    (180, 100, 100, 950, 260),  # upper corner of the map, after a missing minute
    (
        190,
        30,
        50,
        950,
        300,
    ),  # normalized x of exactly 0.3, in a camp with a zero radius
]


@pytest.fixture(scope="module")
def samples(spark):
    rows = [
        made_up.sample(1, 0, index, seconds, x=x, y=y, net_worth=net_worth, xp=xp)
        for index, (seconds, x, y, net_worth, xp) in enumerate(RECORDING)
    ]
    return made_up.make_df(spark, "player_timeseries", rows)


@pytest.fixture(scope="module")
def zones(spark):
    ellipses = [
        (7, "small", 15, 15, 6, 3),
        (3, "large", 25, 15, 5, 3),
        (9, "ancient", 30, 50, 0, 3),
    ]
    catalog = {
        "map_version": "test",
        "camps": [made_up.make_camp(*ellipse) for ellipse in ellipses],
    }
    return camps.build_camp_zones(made_up.make_df(spark, "camp_catalog", [catalog]))


def test_sample_span_includes_pre_game(samples):
    assert_rows_equal(
        sampling.sample_spans(samples).select("first_second", "last_second", "samples"),
        [(-10.0, 190.0, 8)],
    )


def test_deltas_exclude_pre_game_samples(samples):
    deltas_df = sampling.with_deltas(samples).select("sample_index", "net_worth_delta")
    assert_rows_equal(
        deltas_df, list(enumerate([None, 100, 40, -50, 200, 60, 0], start=1))
    )
    assert_rows_equal(sampling.delta_stats(samples), [(1, 0, 6, 4, 1, 1, 400)])


def test_null_net_worth_invalidates_both_adjacent_deltas(spark):
    rows = [
        made_up.sample(1, 0, index, index, net_worth=value)
        for index, value in enumerate([10, None, 30, 40])
    ]
    assert_rows_equal(
        sampling.delta_stats(made_up.make_df(spark, "player_timeseries", rows)),
        [(1, 0, 2, 1, 0, 0, 10)],
    )


def test_gains_are_computed_across_missing_minute(samples):
    minutes_df = economy.compute_minute_economy(samples).select(
        "minute", "net_worth", "net_worth_gained", "xp_gained"
    )
    assert_rows_equal(
        minutes_df, [(0, 740, None, None), (1, 890, 150, 120), (3, 950, 60, 100)]
    )


def test_camp_assignment_breaks_ties_by_catalog_order_and_includes_boundary(
    samples, zones
):
    assigned_df = camps.assign_camps(samples, zones).select("sample_index", "camp_id")
    assert_rows_equal(
        assigned_df, list(enumerate([7, 7, 7, 3, None, None, None], start=1))
    )
    expected_visits = [(1, 0, 1, 7, 3, 0.0, 59.0, 140), (1, 0, 2, 3, 1, 60.0, 60.0, 0)]
    assert_rows_equal(camps.camp_visits(samples, zones), expected_visits)


def test_camp_share_denominator_includes_out_of_bounds_growth(samples, zones):
    contribution_df = camps.compute_camp_contribution(
        camps.compute_camp_totals(samples, zones), zones
    )
    assert_rows_equal(contribution_df, [(1, 0, 3, 7, 4, 400, 140, 35.0)])


def test_steps_above_speed_threshold_count_as_jumps(samples):
    profile_df = movement.movement_profile(samples, jump_speed=0.2)
    assert_rows_equal(profile_df, [(1, 0, 6, 4, 5.0, 30.0, 5 / 59)])
