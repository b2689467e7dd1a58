"""Validate iterative and approximate jobs against brute-force reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from replaylake.operators import neighbours
from replaylake.operators.ratings import fit_team_strengths
from replaylake.plans import (
    economy,
    economy_sql,
    players,
    players_sql,
    spatial,
    spatial_sql,
    strategy,
)
from replaylake.sources.tables import read_map_bounds, read_samples
from tests.compare import assert_rows_equal, connect_duckdb

VECTOR_SCHEMA = (
    "match_id long, player_id long, cells array<byte>, weights array<double>"
)


def run_sql(data_dir, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, test_data):
    return odd_dir if request.param == "odd" else f"{test_data}/{request.param}"


def assert_ratings_balance(ratings: list, win_counts: Counter) -> None:
    """Assert that each team's expected wins equal its observed wins, including a prior of five wins and five losses."""
    strengths = {row.team_id: row.strength for row in ratings}
    assert set(strengths) == {team for pair in win_counts for team in pair}
    for team, games, wins, strength in ratings:
        opponent_games = [
            (sum(pair) - team, count)
            for pair, count in win_counts.items()
            if team in pair
        ]
        assert games == sum(count for _, count in opponent_games)
        assert wins == sum(
            count for (winner, _), count in win_counts.items() if winner == team
        )
        expected = 10 * strength / (strength + 1) + sum(
            count * strength / (strength + strengths[opponent])
            for opponent, count in opponent_games
        )
        assert expected == pytest.approx(wins + 5, abs=1e-6)


def test_ratings_satisfy_bradley_terry_equations(spark, odd_dir, odd_rows):
    decided_matches = [
        match for match in odd_rows["silver_match"] if match["radiant_win"] is not None
    ]
    winner_loser_cols = {
        True: ("radiant_team_id", "dire_team_id"),
        False: ("dire_team_id", "radiant_team_id"),
    }
    pairs = [
        tuple(match[column] for column in winner_loser_cols[match["radiant_win"]])
        for match in decided_matches
    ]
    win_counts = Counter(pair for pair in pairs if all(pair) and pair[0] != pair[1])
    assert win_counts
    assert_ratings_balance(
        strategy.team_strength_ratings(spark, odd_dir).collect(), win_counts
    )


def test_ratings_handle_skewed_pair_unbeaten_team_and_disconnected_leagues(spark):
    win_counts = Counter({(1, 2): 70_000, (2, 1): 30_000, (3, 1): 40, (8, 9): 1})
    win_counts_df = spark.createDataFrame(
        [(*pair, count) for pair, count in win_counts.items()],
        "won long, lost long, n int",
    )
    matches_df = win_counts_df.selectExpr(
        "won AS radiant_team_id",
        "lost AS dire_team_id",
        "explode(array_repeat(true, n)) AS radiant_win",
    )
    assert_ratings_balance(fit_team_strengths(matches_df).collect(), win_counts)


def test_movement_equilibrium_matches_pagerank_power_iteration(spark, data_dir):
    edges_by_hero = defaultdict(list)
    for hero, source, target in run_sql(data_dir, spatial_sql.CELL_STEPS):
        if source and target and source != target:
            edges_by_hero[hero].append((source, target))

    expected = []
    for hero, edges in edges_by_hero.items():
        cells = sorted({cell for edge in edges for cell in edge})
        sources, targets = np.array(
            [[cells.index(cell) for cell in edge] for edge in edges]
        ).T
        out_degrees, shares = np.bincount(sources, minlength=len(cells)), np.full(
            len(cells), 1 / len(cells)
        )
        for _ in range(200):
            inflow = np.bincount(
                targets, 0.85 * shares[sources] / out_degrees[sources], len(cells)
            )
            shares = inflow + (1 - inflow.sum()) / len(cells)
        expected += [
            (hero, *cell, degree, share)
            for cell, degree, share in zip(cells, out_degrees.tolist(), shares.tolist())
        ]
    assert_rows_equal(spatial.hero_movement_equilibrium(spark, data_dir), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = {
        row[:3]: row[3] for row in run_sql(data_dir, players_sql.EXACT_HEAD_COUNTS)
    }
    estimates = {
        row[:3]: row[3]
        for row in players.approx_unique_players(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    groups = {
        row[:2]: row[2] for row in run_sql(data_dir, economy_sql.NET_WORTHS_BY_PHASE)
    }
    for hero, phase, num_samples, *estimates in economy.approx_economy_percentiles(
        spark, data_dir
    ).collect():
        values = groups.pop((hero, phase))
        rank_tolerance = 0.01 * num_samples + 1
        assert num_samples == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * num_samples
                <= max_rank + rank_tolerance
            )
    assert not groups


def check_neighbour_recall(
    vectors_df, search_params: neighbours.AnnSearchParams, tolerance: float
) -> float:
    """Validate the ranks and cosine similarities of each neighbour list and return the recall.

    A neighbour counts as a hit if its similarity is at least the exact fifth-highest minus ``tolerance``.
    """
    rows = vectors_df.collect()
    dense = np.zeros((len(rows), 100))
    for i, row in enumerate(rows):
        dense[i, row.cells] = row.weights / np.linalg.norm(row.weights)
    match_ids = np.array([row.match_id for row in rows])
    index_by_key = {row[:2]: i for i, row in enumerate(rows)}

    results, hits = defaultdict(list), []
    for row in sorted(
        neighbours.find_similar_games(vectors_df, effort=search_params).collect()
    ):
        results[index_by_key[row[:2]]].append(row)
    for i in range(len(rows)):
        cosines = np.where(match_ids == match_ids[i], np.nan, dense @ dense[i])
        exact_top_k = np.sort(cosines[~np.isnan(cosines)])[-5:]
        neighbour_indices, similarities = [
            index_by_key[row[3:5]] for row in results[i]
        ], [row.similarity for row in results[i]]
        assert [row.rank for row in results[i]] == list(range(1, len(exact_top_k) + 1))
        assert len(set(neighbour_indices)) == len(
            exact_top_k
        ) and similarities == sorted(similarities, reverse=True)
        assert np.allclose(similarities, cosines[neighbour_indices], rtol=0, atol=1e-12)
        hits += [
            similarity >= exact_top_k[0] - tolerance for similarity in similarities
        ]
    return np.mean(hits)


@pytest.mark.parametrize(
    "effort, depth",
    [
        (neighbours.AnnSearchParams(), 1),
        (
            neighbours.AnnSearchParams(
                leaf_size=64, probes=8, max_children=16, block_rows=256
            ),
            2,
        ),
    ],
)
def test_ann_tree_search_has_high_recall(spark, test_data, effort, depth):
    data_dir = f"{test_data}/sf0.1"
    vectors_df = neighbours.build_movement_vectors(
        read_samples(spark, data_dir), read_map_bounds(spark, data_dir)
    )
    assert (
        effort.depth(vectors_df.count()) == depth
        and vectors_df.count() > effort.probes * effort.leaf_size
    )
    assert check_neighbour_recall(vectors_df, effort, tolerance=0.01) >= 0.95


def test_small_table_search_is_exact_regardless_of_sharding(spark, odd_dir):
    vectors_df = neighbours.build_movement_vectors(
        read_samples(spark, odd_dir), read_map_bounds(spark, odd_dir)
    )
    assert (
        check_neighbour_recall(
            vectors_df, neighbours.AnnSearchParams(block_rows=4), tolerance=1e-12
        )
        == 1
    )


def test_duplicate_vectors_and_isolated_match_get_full_neighbour_lists(spark):
    duplicates = [
        (match_id, player_id, [0], [9.0])
        for match_id in range(20)
        for player_id in range(10)
    ]
    isolated = [
        (99, player_id, [98, 99], [1.0, 50.0 + player_id]) for player_id in range(40)
    ]
    vectors_df = spark.createDataFrame(duplicates + isolated, VECTOR_SCHEMA)
    assert (
        check_neighbour_recall(
            vectors_df,
            neighbours.AnnSearchParams(leaf_size=5, probes=1),
            tolerance=1e-12,
        )
        == 1
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = spark.createDataFrame(
        [(1, 0, [0], [1.0]), (1, 1, [1], [1.0]), (2, 0, [0, 1], [3.0, 4.0])],
        VECTOR_SCHEMA,
    )
    expected = [
        (1, 0, 1, 2, 0, 0.6),
        (1, 1, 1, 2, 0, 0.8),
        (2, 0, 1, 1, 1, 0.8),
        (2, 0, 2, 1, 0, 0.6),
    ]
    assert_rows_equal(neighbours.find_similar_games(vectors_df), expected)
