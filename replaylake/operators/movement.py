"""Player movement: distance and speed, proximity to other players, and transitions between grid cells."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.grid import (
    CELL,
    GRID_SIZE,
    MapBounds,
    cell_coordinates,
    cell_number,
)
from replaylake.functions.numbers import sum_or_zero
from replaylake.operators.samples import (
    TICK_KEY,
    select_gameplay_samples,
    get_last_sample_per_tick,
    build_player_series,
)
from replaylake.schemas import PLAYER_KEY, TICKS_PER_SECOND


def movement_profile(samples: DataFrame, jump_speed: float = 1000.0) -> DataFrame:
    """Aggregate each player's steps between consecutive samples. Steps faster than ``jump_speed`` are teleports."""
    elapsed, dx, dy = (
        F.col(name) - F.col(f"previous_{name}") for name in ("tick", "x", "y")
    )
    steps = (
        build_player_series(samples)
        .with_previous(
            select_gameplay_samples(samples, "tick", "x", "y"), "tick", "x", "y"
        )
        .withColumns(
            {"ticks": elapsed, "length": F.when(elapsed > 0, F.sqrt(dx * dx + dy * dy))}
        )
    )
    length, ticks = F.col("length"), F.col("ticks")
    is_jump = length > jump_speed * (ticks / TICKS_PER_SECOND)
    walked_distance = F.when(~is_jump, length)
    return steps.groupBy(*PLAYER_KEY).agg(
        F.count(length).alias("steps"),
        F.count_if(is_jump).alias("jumps"),
        sum_or_zero(walked_distance).alias("distance"),
        (sum_or_zero(F.when(length == 0, ticks)) / TICKS_PER_SECOND).alias(
            "idle_seconds"
        ),
        (
            F.sum(walked_distance) / (F.sum(F.when(~is_jump, ticks)) / TICKS_PER_SECOND)
        ).alias("avg_speed"),
    )


def compute_player_proximity(
    samples: DataFrame, near_distance: float = 1200.0
) -> DataFrame:
    """Count the ticks on which each player was near an ally, near an enemy or alone.

    A single shuffle deduplicates samples and groups them by match and tick. Each group has one row per player, and
    validation allows at most ten. A sweep along the x axis then finds each player's nearest ally and enemy without
    materializing pairs of samples.
    """

    def compute_nearest_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["seats"].value_parent_indices().to_numpy()
            x, y, side, player_ids = (
                field.to_numpy(zero_copy_only=False)
                for field in batch["seats"].flatten().flatten()
            )
            nearest = [
                pa.array(dist, mask=np.isinf(dist))
                for dist in _sweep_nearest_distances(
                    group_ids, x, y, side, near_distance
                )
            ]
            yield pa.record_batch(
                [batch["match_id"].take(group_ids), player_ids, *nearest],
                [*PLAYER_KEY, "ally", "enemy"],
            )

    positions = select_gameplay_samples(
        samples, "tick", "is_radiant", "x", "y"
    ).dropna()
    ally_distance = F.col("ally")
    enemy_distance = F.col("enemy")
    return (
        get_last_sample_per_tick(positions)
        .groupBy(*TICK_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("x", "y", "is_radiant", "player_id"))
            ).alias("seats")
        )
        .mapInArrow(
            compute_nearest_distances,
            "match_id bigint, player_id bigint, ally double, enemy double",
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(ally_distance <= near_distance).alias("near_ally_ticks"),
            F.count_if(enemy_distance <= near_distance).alias("near_enemy_ticks"),
            (
                F.count("*")
                - F.count_if(F.least(ally_distance, enemy_distance) <= near_distance)
            ).alias("alone_ticks"),
            F.avg(ally_distance).alias("avg_nearest_ally"),
        )
    )


def _sweep_nearest_distances(
    group_ids: np.ndarray, x: np.ndarray, y: np.ndarray, side: np.ndarray, radius: float
) -> np.ndarray:
    """Return each point's distance to its nearest ally, and to its nearest enemy if that is within ``radius``.

    Points must be sorted by group and x. Each iteration advances every active point to its next candidate. A point
    stops at its group boundary or once the x distance alone rules out a closer neighbour.
    """
    nearest = np.full((2, len(x)), np.inf)
    for direction in (1, -1):
        active = candidate = np.arange(len(x))
        while len(active):
            candidate = candidate + direction
            in_group = (
                (candidate >= 0)
                & (candidate < len(x))
                & (group_ids.take(candidate, mode="clip") == group_ids[active])
            )
            active = active[in_group]
            candidate = candidate[in_group]
            dx = x[active] - x[candidate]
            dy = y[active] - y[candidate]
            is_enemy = (side[active] != side[candidate]).astype(int)
            nearest[is_enemy, active] = np.fmin(
                nearest[is_enemy, active], np.sqrt(dx * dx + dy * dy)
            )
            keep_searching = (np.abs(dx) < nearest[0, active]) | (
                (np.abs(dx) <= radius) & (nearest[1, active] > radius)
            )
            active = active[keep_searching]
            candidate = candidate[keep_searching]
    return nearest


def count_cell_transitions(
    samples: DataFrame, bounds: MapBounds, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Count each hero's transitions from one grid cell to another between consecutive samples."""
    binned_samples = (
        select_gameplay_samples(samples, "hero_id", "x", "y")
        .withColumns(bounds.floor_cell(grid_size))
        .select(
            *PLAYER_KEY, "sample_index", "hero_id", cell_number(grid_size).alias("cell")
        )
    )
    return (
        build_player_series(samples)
        .with_previous(binned_samples, "hero_id", "cell")
        .where(F.col("previous_cell") != F.col("cell"))
        .groupBy(
            F.col("previous_hero_id").alias("hero_id"),
            F.col("previous_cell").alias("from_cell"),
            F.col("cell").alias("to_cell"),
        )
        .agg(F.count("*").alias("moves"))
    )


def compute_cell_pagerank(
    transitions: DataFrame, grid_size: int = GRID_SIZE, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of every cell in each hero's graph from :func:`count_cell_transitions`.

    The grid bounds the size of each graph, so its stationary distribution is solved directly as a linear system
    instead of by distributed iteration.
    """

    def solve_pagerank(edges: pd.DataFrame) -> pd.DataFrame:
        cells, node_indices = np.unique(
            edges[["from_cell", "to_cell"]].to_numpy(), return_inverse=True
        )
        num_nodes = len(cells)
        counts = np.zeros((num_nodes, num_nodes), dtype=np.int64)
        counts[tuple(node_indices.reshape(-1, 2).T)] = edges["moves"].to_numpy()
        out_degree = counts.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_degree > 0, counts / np.maximum(out_degree, 1), 1 / num_nodes
        )
        scores = np.linalg.solve(
            np.eye(num_nodes) - damping * transition_matrix.T,
            np.full(num_nodes, (1 - damping) / num_nodes),
        )
        return pd.DataFrame(
            {
                "hero_id": edges["hero_id"].iat[0],
                "cell": cells,
                "moves_out": out_degree.ravel(),
                "share": scores,
            }
        )

    return (
        transitions.groupBy("hero_id")
        .applyInPandas(
            solve_pagerank, "hero_id bigint, cell int, moves_out bigint, share double"
        )
        .withColumns(cell_coordinates("cell", grid_size))
        .select("hero_id", *CELL, "moves_out", "share")
    )
