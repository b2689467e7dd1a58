"""Test jobs on small synthetic inputs against hand-computed results."""

import math
from functools import partial

import pytest

from replaylake.plans import (
    camps,
    discovery,
    economy,
    players,
    quality,
    spatial,
    strategy,
)
from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import make_fetch, sample


@pytest.fixture
def land(tmp_path):
    return partial(made_up.land, tmp_path, map_constants=[made_up.SQUARE_MAP])


def rows(names: str, *values: tuple, **shared) -> list[dict]:
    return [{**shared, **dict(zip(names.split(), row))} for row in values]


def test_career_leaderboards_split_renamed_accounts_and_rank_after_rounding_with_nulls_last(
    spark, land
):
    player_rows = rows(
        "account_id player_name kills kda teamfight_participation",
        (2, "old", 5, 0.125, 0.500049),
        (2, "new", 3, 1.0, 0.25),
        (2, "new", 2, 2.0, None),
        (1, "one", 5, None, 0.500001),
        (None, "guest", 5, 4.0, 0.9),
        (0, None, None, None, None),
        match_id=1,
        deaths=1,
    )
    data_dir = land(player_match=player_rows)
    expected_by_kills = [
        (1, 1, "one", 1, 5, 1, None, None),
        (2, 2, "new", 2, 5, 2, None, 1.5),
        (3, 2, "old", 1, 5, 1, None, 0.13),
        (4, None, "guest", 1, 5, 1, None, 4.0),
        (5, 0, None, 1, None, 1, None, None),
    ]
    assert_rows_equal(players.top_kills(spark, data_dir), expected_by_kills)
    expected_by_participation = [
        (1, None, "guest", 1, 90.0, 90.0, 90.0),
        (2, 1, "one", 1, 50.0, 50.0, 50.0),
        (3, 2, "old", 1, 50.0, 50.0, 50.0),
        (4, 2, "new", 2, 25.0, 25.0, 25.0),
        (5, 0, None, 1, None, None, None),
    ]
    assert_rows_equal(
        players.top_teamfight_participation(spark, data_dir), expected_by_participation
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            players.highest_net_worth,
            [
                (1, 1, 1000.0, 3001),
                (1, 0, 1000.0, 3000),
                (2, 0, 0.0, 500),
                (3, 0, 0.33, 0),
            ],
        ),
        (
            players.net_worth_per_minute,
            [
                (1, 0, 1000.0, 3000, 3.0),
                (1, 1, 1000.0, 3001, 3.0),
                (3, 0, 0.33, 0, 0.0),
                (2, 0, 0.0, 500, None),
            ],
        ),
        (
            players.damage_per_net_worth,
            [
                (4, 0, 900, 9000, 100.0),
                (1, 0, 3, 3000, 1.0),
                (1, 1, 3, 3001, 1.0),
                (2, 0, None, 500, None),
            ],
        ),
        (
            players.low_economy_impact,
            [
                (1, 0, 3000, 3, 50.0, 0.5),
                (1, 1, 3001, 3, 50.2, 0.5),
                (2, 0, 500, None, 100.0, None),
            ],
        ),
    ],
)
def test_single_game_leaderboards_handle_ties_zero_duration_and_unknown_match(
    spark, land, job, expected
):
    player_rows = rows(
        "match_id player_id net_worth hero_damage teamfight_participation",
        (1, 1, 3001, 3, 0.502),
        (1, 0, 3000, 3, 0.5),
        (2, 0, 500, None, 1.0),
        (3, 0, 0, 7, 1.0),
        (4, 0, 9000, 900, None),
        player_name="Ann",
        hero_name="npc_dota_hero_axe",
    )
    matches = rows("match_id duration_minutes", (1, 1000.0), (2, 0.0), (3, 1 / 3))
    expected_ranked = [
        (rank, *row[:2], "Ann", "axe", *row[2:]) for rank, row in enumerate(expected, 1)
    ]
    assert_rows_equal(
        job(spark, land(player_match=player_rows, silver_match=matches)),
        expected_ranked,
    )


def test_player_form_uses_ten_game_window_and_merges_duplicate_rows(spark, land):
    games = [
        (1, 1, 100.0, True),
        (1, 1, 12.0, None),
        (1, 2, None, None),
        (None, 3, 9.0, True),
    ]
    games += [(1, match_id, 1.0, True) for match_id in range(3, 13)]
    form_df = players.player_form(
        spark, land(player_match=rows("account_id match_id kda win", *games))
    )
    expected = [
        (1, 1, 1, 100.0, True, None, 1),
        (1, 2, 2, None, False, 100.0, 0),
        (1, 3, 3, 1.0, True, 100.0, 1),
        (1, 11, 11, 1.0, True, 12.0, 9),
        (1, 12, 12, 1.0, True, 1.0, 10),
    ]
    assert_rows_equal(form_df.filter("match_id NOT BETWEEN 4 AND 10"), expected)


def test_outlier_detection_requires_ten_games_per_hero(spark, land):
    games = [
        (hero_id, slot, 200 * (slot == 0))
        for hero_id, count in ((1, 10), (2, 9))
        for slot in range(count)
    ]
    player_rows = rows("hero_id player_id last_hits", *games, match_id=1, net_worth=5)
    data_dir = land(
        player_match=player_rows,
        silver_match=[{"match_id": 1, "duration_minutes": 2.0}],
    )
    assert_rows_equal(
        players.unusual_performances(spark, data_dir),
        [(1, 0, 1, "last_hits", 100.0, 10.0, 90 / 1000**0.5)],
    )


def test_hero_statistics(spark, land):
    player_rows = rows(
        "match_id hero_id is_radiant win kda net_worth lane_role",
        (1, 1, True, True, 4.0, 100, 1),
        (1, 2, True, True, None, None, None),
        (1, 3, False, False, 1.0, 50, 1),
        (2, 1, True, False, 2.0, 700, 1),
        (2, 3, False, True, 1.0, 30, 2),
        (3, 1, False, None, None, 999, 3),
    )
    teams = {"radiant_team_id": 8, "dire_team_id": 0}
    matches = rows(
        "match_id radiant_win duration_minutes",
        (1, True, 10.0),
        (2, False, 30.0),
        **teams
    )
    data_dir = land(player_match=player_rows, silver_match=matches)
    performances = [
        (1, 1, 2, 1, 0.5, 3.0, 20.0),
        (1, 3, 1, 0, None, None, None),
        (2, None, 1, 1, 1.0, None, None),
        (3, 1, 1, 0, 0.0, 1.0, 5.0),
        (3, 2, 1, 1, 1.0, 1.0, 1.0),
    ]
    assert_rows_equal(
        strategy.hero_performance(spark, data_dir).drop("hero"), performances
    )
    matchups = [
        (1, 2, "with", 1, 1, 1.0),
        (2, 1, "with", 1, 1, 1.0),
        (1, 3, "against", 2, 1, 0.5),
    ]
    matchups += [
        (3, 1, "against", 2, 1, 0.5),
        (2, 3, "against", 1, 1, 1.0),
        (3, 2, "against", 1, 0, 0.0),
    ]
    assert_rows_equal(strategy.hero_matchups(spark, data_dir), matchups)
    assert_rows_equal(
        strategy.team_hero_reliance(spark, data_dir),
        [(8, 1, 1, 2, 2, 0.5, None), (8, 2, 2, 2, 1, 1.0, 0.0)],
    )
    lineups = [
        (1, True, 1, 0, 1, 1, 1 / 4),
        (1, False, 1, 0, 3, 1, 1 / 4),
        (2, True, 1, 0, 1, 1, 2 / 5),
    ]
    lineups += [(2, False, 1, 1, 3, 2, 1 / 5), (3, False, 1, 1, 1, 3, 1 / 6)]
    surprisals = [2.0, 2.0, math.log2(2.5), math.log2(5), math.log2(6)]
    lineups = [
        (*row[:3], surprisal, *row[3:]) for row, surprisal in zip(lineups, surprisals)
    ]
    assert_rows_equal(strategy.unusual_lineups(spark, data_dir), lineups)


def test_lineup_anomaly_score_is_mean_surprisal_of_picks(spark, land):
    history = [(match_id, 1, 2) for match_id in range(1, 5)]
    player_rows = rows(
        "match_id hero_id lane_role", *history, (5, 1, 3), (5, 2, 1), is_radiant=True
    )
    latest_df = strategy.unusual_lineups(spark, land(player_match=player_rows)).filter(
        "match_id = 5"
    )
    assert_rows_equal(latest_df, [(5, True, 2, (3 + 2) / 2, 1, 1, 3, 1 / 8)])


def test_lane_efficiency_fit_requires_two_distinct_values_and_uses_max_efficiency_per_player(
    spark, land
):
    efficiencies = [
        (0, 40.0),
        (0, 10.0),
        (1, 80.0),
        (1, 80.0),
        (2, 120.0),
        (3, None),
        (4, 80.0),
    ]
    net_worths = [
        (0, 0, 10, 5),
        (0, 1, 59, 100),
        (1, 0, 0, 300),
        (2, 0, 0, 500),
        (3, 0, 0, 1),
        (4, 0, -1, 1),
    ]
    net_worths += [(1, 1, 60, 10), (4, 1, 60, 20), (2, 1, 60, None)]
    samples = [
        sample(1, *key, net_worth=net_worth, xp=7 if key[2] < 60 else None)
        for *key, net_worth in net_worths
    ]
    player_rows = rows(
        "player_id lane_efficiency_pct", *efficiencies, match_id=1, hero_id=1
    )
    expected = [
        ("net_worth", 0, 3, 0.2, 20.0, 1.0, 1, 120.0),
        ("xp", 0, 3, None, None, None, 1, None),
        ("net_worth", 1, 2, 0.0, 80.0, None, 0, None),
    ]
    assert_rows_equal(
        quality.lane_efficiency_fit(
            spark, land(player_match=player_rows, player_timeseries=samples)
        ),
        expected,
    )


def test_map_control_assigns_cells_to_nearest_team_and_leaves_ties_unassigned(
    spark, land
):
    radiant_path = [(0, 100, 50), (0, 0, 50), (30, 70, 50), (40, 0, 0), (60, 50, 50)]
    dire_path = [(0, 60, 50), (30, 0, 50), (40, 101, 0), (60, 50, 50)]
    samples = [
        sample(1, slot, index, seconds, x=x, y=y)
        for slot, path in ((0, radiant_path), (5, dire_path))
        for index, (seconds, x, y) in enumerate(path)
    ]
    # At 0s Radiant controls three grid columns and Dire seven; at 30s Radiant has six, Dire three and one is tied.
    expected = [(1, 0, 2, (0.3 + 0.6) / 2, (0.7 + 0.3) / 2, 90), (1, 1, 1, 0.0, 0.0, 0)]
    assert_rows_equal(
        spatial.map_control_timeline(spark, land(player_timeseries=samples)), expected
    )


def test_drafts_objectives_and_rematches_use_first_valid_document_per_match(
    spark, land
):
    make_draft = partial(rows, "is_pick hero_id team order")
    make_objectives = partial(rows, "time type team")
    first_doc = {
        "radiant_win": True,
        "picks_bans": make_draft(
            (True, 2, 0, 3),
            (False, 9, 1, 0),
            (True, 1, 0, 1),
            (True, 1, 0, 1),
            (True, 3, 0, 5),
        ),
        "objectives": make_objectives(
            (90, "tower", 1), (60, "tower", 1), (60, "tower", 0), (5, "boss", 2)
        ),
    }
    second_doc = {
        "radiant_win": False,
        "picks_bans": make_draft((False, 1, 0, 0), (True, 2, 0, 1), (True, 7, None, 2)),
        "objectives": make_objectives((30, "tower", 0), (30, "tower", 0)),
    }
    fetches = [
        make_fetch(1, 1, "{"),
        make_fetch(2, 1, first_doc),
        make_fetch(3, 1, second_doc),
        make_fetch(4, 2, second_doc),
        make_fetch(5, 3, {}),
    ]
    matches = rows(
        "match_id radiant_team_id dire_team_id radiant_win",
        (1, 5, 6, True),
        (2, 6, 5, False),
    )
    data_dir = land(match_documents=fetches, silver_match=matches)
    expected_patterns = [(1, 1, 1, 1, 1, 1.0, 1.0), (2, 2, 0, 1, 1, 1.0, 2.0)]
    expected_patterns += [(3, 1, 0, 0, 1, 0.5, 5.0), (9, 0, 1, 0, 0, 0.5, None)]
    assert_rows_equal(strategy.draft_patterns(spark, data_dir), expected_patterns)
    assert_rows_equal(
        strategy.objective_control(spark, data_dir), [("tower", 2, 4, 1, 0.5, 45.0)]
    )
    expected_responses = [
        (1, 1, 1, 0, 0, 1.0),
        (2, 1, 0, 1, 0, 1.0),
        (3, 1, 0, 0, 1, 0.0),
    ]
    assert_rows_equal(strategy.rematch_responses(spark, data_dir), expected_responses)


def test_ward_advantage_uses_buckets_of_five(spark, land):
    leads = {1: 5, 2: -1, 3: 6, 4: 0}
    ward_counts = [
        (match_id, slot < 5, 10 + lead * (slot == 0))
        for match_id, lead in leads.items()
        for slot in range(10)
    ]
    player_rows = rows("match_id is_radiant obs_placed", *ward_counts)
    data_dir = land(
        player_match=player_rows,
        silver_match=[
            {"match_id": match_id, "radiant_win": True} for match_id in leads
        ],
    )
    assert_rows_equal(
        strategy.ward_advantage(spark, data_dir),
        [("observer", 1, 2, 1, 0.5), ("observer", 6, 1, 1, 1.0)],
    )


def test_comeback_detection_skips_tied_and_incomplete_minutes(spark, land):
    first_player_net_worths = [110, 70, 100, 70, None, 105]
    samples = [
        sample(
            match_id, slot, minute, 60 * minute, net_worth=100 if slot else net_worth
        )
        for match_id, minutes in ((1, 6), (2, 1))
        for minute, net_worth in enumerate(first_player_net_worths[:minutes])
        for slot in range(10)
    ]
    data_dir = land(
        player_timeseries=samples,
        silver_match=rows("match_id", (1,), (2,), radiant_win=True),
    )
    assert_rows_equal(
        economy.comeback_matches(spark, data_dir), [(1, True, 30, 1, 2, 2)]
    )


def test_teamfight_intervals_are_inclusive_and_can_overlap(spark, land):
    net_worths = [
        (0, 49, 1),
        (0, 50, 100),
        (0, 60, None),
        (0, 70, 130),
        (0, 71, 999),
        (5, 55, 80),
        (5, 65, 60),
    ]
    samples = [
        sample(1, slot, index, second, net_worth=net_worth)
        for index, (slot, second, net_worth) in enumerate(net_worths)
    ]
    fights = rows("start end", (50, 70), (50, 70), (70, 70), (200, 300))
    data_dir = land(
        player_timeseries=samples,
        match_documents=[make_fetch(1, 1, {"teamfights": fights})],
    )
    assert_rows_equal(
        economy.teamfight_economy(spark, data_dir),
        [(1, 50, 70, 4, 2, 30, -20), (1, 70, 70, 1, 1, 0, 0)],
    )


def test_hero_baselines_handle_ties_even_count_and_single_game(spark, land):
    samples = [
        sample(match_id, 0, 1, 59, net_worth=net_worth)
        for match_id, net_worth in enumerate([10, 10, 21, 40, None])
    ]
    samples += [sample(4, 0, 0, 1, net_worth=999), sample(0, 0, 2, 60, net_worth=7)]
    expected = [
        (0, 0, 10, 4, 15.5, 0.0),
        (1, 0, 10, 4, 15.5, 0.0),
        (2, 0, 21, 4, 15.5, 2 / 3),
    ]
    expected += [(3, 0, 40, 4, 15.5, 1.0), (0, 1, 7, 1, 7.0, 0.0)]
    baselines_df = economy.economy_against_hero_norm(
        spark, land(player_timeseries=samples)
    )
    assert_rows_equal(baselines_df.drop("player_id", "hero_id"), expected)


def test_camp_routes_merge_consecutive_visits_to_same_camp_and_time_out_after_five_minutes(
    spark, land
):
    catalog = [
        {
            "camps": [
                made_up.make_camp(camp_id, "small", 10.0 * camp_id, 0.0, 1.0, 1.0)
                for camp_id in (1, 2, 3)
            ]
        }
    ]
    path = [(0, 10), (5, 50), (9, 10), (100, 20), (300, 10), (401, 30), (402, 20)]
    samples = [
        sample(match_id, 0, index, second, x=x, y=0)
        for match_id in (1, 2)
        for index, (second, x) in enumerate(path)
    ]
    routes_df = camps.camp_routes(
        spark, land(player_timeseries=samples, camp_catalog=catalog)
    )
    assert_rows_equal(routes_df, [(1, 1, 1, 2, 1, 2, 2), (1, 2, 1, 3, 2, 2, 2)])


def test_farming_regions_connect_cells_by_edges_but_not_diagonally(spark, land):
    path = [(1, 1, 0), (1, 1, 30), (3, 1, 60), (6, 3, 90), (8, 3, 100), (500, 1, 900)]
    samples = [
        sample(1, 0, index, index, x=x, y=y, net_worth=net_worth)
        for index, (x, y, net_worth) in enumerate(path)
    ]
    regions_df = spatial.farming_regions(spark, land(player_timeseries=samples))
    assert_rows_equal(regions_df, [(1, 0, 2, 60, 0.6), (1, 42, 1, 30, 0.3)])


def test_proximity_uses_latest_sample_per_tick_and_inclusive_threshold(spark, land):
    positions = [
        (0, 0, 9000),
        (0, 0, 0),
        (1, 0, 1200),
        (5, 0, 2401),
        (0, 1, 0),
        (1, 1, 5000),
        (5, 1, 100),
        (0, 2, 0),
    ]
    samples = [
        sample(1, slot, index, second, x=x, y=0)
        for index, (slot, second, x) in enumerate(positions)
    ]
    expected = [
        (1, 0, 3, 1, 1, 1, 3100.0),
        (1, 1, 2, 1, 0, 1, 3100.0),
        (1, 5, 2, 0, 1, 1, None),
    ]
    assert_rows_equal(
        spatial.player_proximity(spark, land(player_timeseries=samples)), expected
    )


def test_integrity_audit_reports_each_violation(spark, land):
    player_rows = rows(
        "match_id player_id net_worth", (1, 0, 5), (2, 0, 5), (2, 0, 6), (2, None, 5)
    )
    samples = [
        sample(match_id, slot, 1, 1, net_worth=5)
        for match_id, slot in [(1, 0), (2, 0), (2, 9), (4, 0)]
    ]
    samples.append(sample(1, 0, 0, 9, net_worth=99))
    data_dir = land(
        silver_match=rows("match_id", (1,), (2,), (3,)),
        player_match=player_rows,
        player_timeseries=samples,
    )
    violations = {
        2: [
            "null_player_id",
            "repeated_player_id",
            "unknown_player",
            "final_net_worth",
        ],
        3: ["missing_players", "missing_samples"],
        4: ["missing_match", "missing_players", "unknown_player"],
    }
    expected = [
        (match_id, rule, 1) for match_id, rules in violations.items() for rule in rules
    ]
    assert_rows_equal(quality.silver_integrity_audit(spark, data_dir), expected)


def test_timeseries_validation_counts_affected_samples(spark, land):
    make_entry = made_up.roster_entry
    roster = [
        make_entry(0),
        make_entry(0, 2),
        make_entry(1, xp_t=[1]),
        make_entry(2, player_id=None, net_worth_t=[None, 1, None]),
    ]
    parses = [made_up.make_parse(1, 7), made_up.make_parse(2, 7, players=None)]
    parses += [made_up.make_parse(3, 7, players=roster, match_id=None)] * 2
    errors = [
        (2, "no_samples", 0),
        (2, "sampled_players", 0),
        (3, "sampled_players", 1),
        (3, "null_match_id", 8),
    ]
    errors += [(3, "null_player_id", 3), (3, "duplicate_samples", 2)]
    expected = [(parse_id, rule, 7, "error", n) for parse_id, rule, n in errors] + [
        (3, "null_net_worth", 7, "warning", 2)
    ]
    assert_rows_equal(
        quality.timeseries_validation_findings(spark, land(parsed_matches=parses)),
        expected,
    )


def test_recording_health_counts_only_positive_time_deltas_as_intervals(spark, land):
    samples = [
        sample(1, 0, index, second, x=1, y=1, net_worth=1)
        for index, second in enumerate([-1, 0, 0, 5, 4])
    ]
    samples.append(sample(1, 0, 5, 7, x=1))
    data_dir = land(
        player_timeseries=samples,
        silver_match=[{"match_id": 1, "duration_seconds": 10.0}],
    )
    assert_rows_equal(
        quality.recording_health(spark, data_dir),
        [(1, 0, 6, 3.0, 5.0, 1, 1, 1, 1, 7.0, 3.0)],
    )


def test_listing_changes_skip_unparseable_responses(spark, land):
    before = rows("match_id start_time", (1, 5), (2, 5), (3, 5))
    after = rows("match_id start_time", (2, 5), (3, 9), (4, 0))
    polls = [(1, 70, before), (2, 70, None), (3, 70, after), (4, 71, before)]
    changes_df = discovery.listing_changes(
        spark, land(league_responses=[made_up.make_response(*poll) for poll in polls])
    )
    expected = [
        (70, 3, 1, "withdrawn", 5, None),
        (70, 3, 3, "rescheduled", 5, 9),
        (70, 3, 4, "added", None, None),
    ]
    assert_rows_equal(changes_df, expected)
