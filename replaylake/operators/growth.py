"""Net worth growth by map location, per player and per hero."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.functions.grid import CELL, GRID_SIZE, MapBounds, cell_number
from replaylake.functions.numbers import round_half_up
from replaylake.operators.ranking import ranking_order, top_n_per_group
from replaylake.operators.samples import (
    delta_count_aggregates,
    is_gameplay,
    with_deltas,
)
from replaylake.schemas import PLAYER_KEY


def coordinate_ranges(samples: DataFrame, bounds: MapBounds) -> DataFrame:
    """Return each player's min and max gameplay coordinates. Normalized values outside [0, 1] indicate wrong bounds."""
    world_cols, normalized_cols = [], []
    for axis, normalize in (("x", bounds.normalized_x), ("y", bounds.normalized_y)):
        for prefix, agg_fn in (("min", F.min), ("max", F.max)):
            extreme = agg_fn(F.when(is_gameplay(), F.col(axis)))
            world_cols.append(round_half_up(extreme).alias(f"{prefix}_{axis}"))
            normalized_cols.append(
                round_half_up(normalize(extreme), 4).alias(
                    f"{prefix}_normalized_{axis}"
                )
            )
    return samples.groupBy(*PLAYER_KEY).agg(*world_cols, *normalized_cols)


def aggregate_cell_deltas(
    samples: DataFrame, bounds: MapBounds, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Aggregate net worth deltas by player and grid cell. Out-of-bounds samples are grouped under a null cell."""
    has_gain = F.col("gain") > 0
    return (
        with_deltas(samples, "x", "y")
        .withColumns(bounds.floor_cell(grid_size))
        .groupBy(*PLAYER_KEY, *CELL)
        .agg(
            *delta_count_aggregates(),
            F.max("gain").alias("max_gain"),
            F.avg(F.when(has_gain, F.col("x"))).alias("mean_gain_x"),
            F.avg(F.when(has_gain, F.col("y"))).alias("mean_gain_y"),
        )
    )


def growth_cells(deltas: DataFrame, bounds: MapBounds) -> DataFrame:
    """Filter :func:`aggregate_cell_deltas` to cells with gains and add their share of the player's on-map growth."""
    event_count = F.col("positive_snapshots")
    growth = F.col("total_positive_growth")
    on_map_growth = F.sum(growth).over(Window.partitionBy(*PLAYER_KEY))
    return deltas.where(F.col("grid_x").isNotNull() & (event_count > 0)).select(
        *PLAYER_KEY,
        *CELL,
        event_count.alias("growth_events"),
        growth.alias("total_nw_growth"),
        round_half_up(100.0 * growth / on_map_growth).alias("growth_share_pct"),
        round_half_up(growth / event_count).alias("avg_nw_growth"),
        F.col("max_gain").alias("max_nw_growth"),
        round_half_up(bounds.normalized_x("mean_gain_x"), 4).alias("avg_normalized_x"),
        round_half_up(bounds.normalized_y("mean_gain_y"), 4).alias("avg_normalized_y"),
    )


def _growth_desc_order() -> list[Column]:
    return ranking_order("total_nw_growth", "grid_y", "grid_x")


def rank_growth_cells(cells: DataFrame, limit: int = 20) -> DataFrame:
    """Return each player's top cells from :func:`growth_cells`, ranked by total growth."""
    value_cols = [name for name in cells.columns if name not in PLAYER_KEY]
    return top_n_per_group(cells, PLAYER_KEY, _growth_desc_order(), limit).select(
        *PLAYER_KEY, "rank", *value_cols
    )


def compute_growth_concentration(cells: DataFrame) -> DataFrame:
    """Sum the already rounded growth shares of each player's top five cells from :func:`growth_cells`."""
    rank = F.row_number().over(
        Window.partitionBy(*PLAYER_KEY).orderBy(*_growth_desc_order())
    )
    top_five_share = F.sum(F.when(F.col("rank") <= 5, F.col("growth_share_pct")))
    return (
        cells.withColumn("rank", rank)
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("growth_cells"),
            round_half_up(top_five_share).alias("top_five_share_pct"),
        )
    )


def find_farming_regions(
    samples: DataFrame, bounds: MapBounds, grid_size: int = 40
) -> DataFrame:
    """Find each hero's farming regions: 4-connected cells whose growth is at least the hero's per-cell mean.

    Samples are aggregated by cell first, so connected-component labelling sees at most ``grid_size ** 2`` rows
    per hero.
    """

    def label_regions(cells: pd.DataFrame) -> pd.DataFrame:
        return cells.assign(
            cell=cells["cell"].map(
                _label_connected_components(cells["cell"].tolist(), grid_size)
            )
        )

    hero_window = Window.partitionBy("hero_id")
    binned_samples = samples.withColumns(bounds.floor_cell(grid_size)).withColumn(
        "cell", cell_number(grid_size)
    )
    high_growth_cells = (
        with_deltas(binned_samples, "hero_id", "cell")
        .where(F.col("cell").isNotNull() & (F.col("gain") > 0))
        .groupBy("hero_id", "cell")
        .agg(F.sum("gain").alias("nw_growth"))
        .withColumns(
            {
                "hero_growth": F.sum("nw_growth").over(hero_window),
                "hero_cells": F.count("*").over(hero_window),
            }
        )
        .where(
            F.col("nw_growth").cast("decimal(20)") * F.col("hero_cells")
            >= F.col("hero_growth")
        )
    )
    return (
        high_growth_cells.groupBy("hero_id")
        .applyInPandas(label_regions, high_growth_cells.schema)
        .groupBy("hero_id", F.col("cell").alias("region_cell"))
        .agg(
            F.count("*").alias("cells"),
            F.sum("nw_growth").alias("nw_growth"),
            (F.sum("nw_growth") / F.max("hero_growth")).alias("growth_share"),
        )
    )


def _label_connected_components(cells: list[int], grid_size: int) -> dict[int, int]:
    """Map each cell to the smallest cell number in its 4-connected component."""
    unvisited, labels = set(cells), {}
    for seed in sorted(cells):
        stack = [seed]
        while stack:
            cell = stack.pop()
            if cell in unvisited:
                unvisited.remove(cell)
                labels[cell] = seed
                stack += [cell - grid_size, cell + grid_size]
                stack += [
                    adjacent
                    for adjacent in (cell - 1, cell + 1)
                    if adjacent // grid_size == cell // grid_size
                ]
    return labels
