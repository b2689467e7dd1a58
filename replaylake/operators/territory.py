"""Map control: assign each grid cell to the side with the nearest player."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.grid import GRID_SIZE, MapBounds
from replaylake.operators.economy import game_minute
from replaylake.operators.samples import (
    TICK_KEY,
    select_gameplay_samples,
    get_last_sample_per_tick,
)

_CELLS_PER_WORD = 64
_TICKS_PER_BATCH = 256


def compute_control_timeline(
    samples: DataFrame, bounds: MapBounds, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Compute each side's mean share of grid cells and the number of contested cells, per match and minute.

    Only ticks with on-map samples from both sides count (``moments``), using each player's last sample. At each tick,
    a cell belongs to the side with the player nearest its centre, or to neither on a tie. A cell is contested if both
    sides control it at some point in the minute.

    Each tick is encoded as one bitset per side in the task that aggregates it. Bit counts and bitwise ORs are then
    partially aggregated by minute before the second shuffle, so per-cell rows are never materialized.
    """
    on_map = F.col("x").between(bounds.xmin, bounds.xmax) & F.col("y").between(
        bounds.ymin, bounds.ymax
    )
    positions = (
        select_gameplay_samples(
            samples, "tick", "game_time_seconds", "is_radiant", "x", "y"
        )
        .filter(on_map)
        .dropna()
    )
    positions_by_tick = (
        get_last_sample_per_tick(positions)
        .groupBy(*TICK_KEY)
        .agg(
            F.min("game_time_seconds").alias("game_time_seconds"),
            F.collect_list(F.when(F.col("is_radiant"), F.struct("x", "y"))).alias(
                "radiant"
            ),
            F.collect_list(F.when(~F.col("is_radiant"), F.struct("x", "y"))).alias(
                "dire"
            ),
        )
        .filter("size(radiant) > 0 AND size(dire) > 0")
    )
    centres = [
        low + (np.arange(grid_size) + 0.5) * (high - low) / grid_size
        for low, high in ((bounds.xmin, bounds.xmax), (bounds.ymin, bounds.ymax))
    ]
    num_words = -(-(grid_size**2) // _CELLS_PER_WORD)

    def encode_control(radiant: pa.Array, dire: pa.Array) -> pa.Array:
        batches = [
            slice(start, start + _TICKS_PER_BATCH)
            for start in range(0, len(radiant), _TICKS_PER_BATCH)
        ]
        bitsets = np.concatenate(
            [
                _build_control_bitsets(centres, num_words, radiant[batch], dire[batch])
                for batch in batches
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(bitsets) + 1) * 2 * num_words, bitsets.ravel()
        )

    radiant_words, dire_words = (
        [F.col("held")[side * num_words + i] for i in range(num_words)]
        for side in range(2)
    )
    radiant_share, dire_share = (
        F.avg(sum(map(F.bit_count, words))) / grid_size**2
        for words in (radiant_words, dire_words)
    )
    contested_cells = sum(
        F.bit_count(F.bit_or(r).bitwiseAND(F.bit_or(d)))
        for r, d in zip(radiant_words, dire_words)
    )
    return (
        positions_by_tick.withColumn(
            "held", F.arrow_udf(encode_control, "array<long>")("radiant", "dire")
        )
        .groupBy("match_id", game_minute().alias("minute"))
        .agg(
            F.count("*").alias("moments"),
            radiant_share.alias("radiant_share"),
            dire_share.alias("dire_share"),
            contested_cells.alias("contested_cells"),
        )
    )


def _build_control_bitsets(
    centres: list[np.ndarray], num_words: int, radiant: pa.Array, dire: pa.Array
) -> np.ndarray:
    """Return one row of 64-bit words per tick: the bitset of Radiant's controlled cells, followed by Dire's."""
    radiant_dist, dire_dist = map(
        partial(_min_squared_distances, centres), (radiant, dire)
    )
    control_mask = np.zeros((len(radiant), 2, num_words * _CELLS_PER_WORD), bool)
    control_mask[:, :, : radiant_dist.shape[1]] = np.stack(
        [radiant_dist < dire_dist, dire_dist < radiant_dist], axis=1
    )
    return np.packbits(control_mask, axis=2).view(np.int64).reshape(len(radiant), -1)


def _min_squared_distances(centres: list[np.ndarray], side: pa.Array) -> np.ndarray:
    """Return the squared distance from each cell's centre to the side's nearest player, for every tick."""
    dx, dy = (
        coords.to_numpy()[:, None] - axis_centres
        for coords, axis_centres in zip(side.flatten().flatten(), centres)
    )
    distances = ((dx * dx)[:, None, :] + (dy * dy)[:, :, None]).reshape(len(dx), -1)
    offsets = side.offsets.to_numpy()
    return np.minimum.reduceat(distances, offsets[:-1] - offsets[0])
