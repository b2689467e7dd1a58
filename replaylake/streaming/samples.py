"""Streaming tables maintained from player samples that may arrive out of order and arbitrarily late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.functions.grid import CELL
from replaylake.operators.economy import game_minute
from replaylake.operators.growth import aggregate_cell_deltas
from replaylake.operators.samples import select_gameplay_samples
from replaylake.schemas import (
    DOUBLE,
    INT,
    LONG,
    PLAYER_KEY,
    PLAYER_TIMESERIES_SCHEMA,
    get_field_types,
    record,
)
from replaylake.sources.lake import Lake
from replaylake.sources.tables import read_map_bounds
from replaylake.streaming.runner import (
    Pace,
    merge_partial_aggregates,
    read_stream,
    run_stream,
)
from replaylake.workspace import Scratch

_STATE_COLUMNS = ("net_worth", "xp", "x", "y")
_TRACK_COLUMNS = ("game_time_seconds", "net_worth", "x", "y")

MINUTES = record(
    **get_field_types(PLAYER_TIMESERIES_SCHEMA, *PLAYER_KEY),
    minute=INT,
    samples=LONG,
    game_second=DOUBLE,
    **get_field_types(PLAYER_TIMESERIES_SCHEMA, *_STATE_COLUMNS, "sample_index"),
)
TRACKS = record(
    **get_field_types(
        PLAYER_TIMESERIES_SCHEMA, *PLAYER_KEY, "sample_index", *_TRACK_COLUMNS
    )
)
CELLS = record(
    **get_field_types(PLAYER_TIMESERIES_SCHEMA, *PLAYER_KEY),
    grid_x=INT,
    grid_y=INT,
    growth_events=LONG,
    total_nw_growth=LONG,
)


def _minute_merge_exprs() -> list[Column]:
    fields = ("game_second", "sample_index", *_STATE_COLUMNS)
    latest = F.max(F.struct(*fields))
    return [
        F.sum("samples").alias("samples"),
        *[latest[name].alias(name) for name in fields],
    ]


def stream_minute_snapshots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each player's end-of-minute net worth, experience and position, including late-data corrections."""
    lake = Lake(spark, lake_dir)
    snapshots_table = lake.live_table(
        "minute_snapshots", MINUTES, *PLAYER_KEY, "minute"
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        partials_df = (
            batch_df.withColumns(
                {"samples": F.lit(1), "game_second": F.col("game_time_seconds")}
            )
            .groupBy(*PLAYER_KEY, game_minute().alias("minute"))
            .agg(*_minute_merge_exprs())
        )
        merge_partial_aggregates(
            snapshots_table, partials_df, _minute_merge_exprs(), batch_id, scratch
        )

    samples_df = select_gameplay_samples(
        read_stream(spark, data_dir, "player_timeseries", pace),
        "game_time_seconds",
        *_STATE_COLUMNS,
    )
    return run_stream(
        samples_df, lake, "minute_snapshots", snapshots_table, process_batch, pace
    ).drop("sample_index")


def stream_spatial_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each player's net-worth growth per map cell.

    A late sample changes the next sample's delta, so growth cannot be summed incrementally. Instead, the lake
    stores each player's sample history, and each micro-batch recomputes cells only for the players it contains.
    Visited cells with no growth are also stored, so that a correction can reset a cell to zero.
    """
    lake = Lake(spark, lake_dir)
    bounds = read_map_bounds(spark, data_dir)
    tracks_table = lake.table(
        "live/tracks", TRACKS, *PLAYER_KEY, sort_by=["sample_index"]
    )
    cells_table = lake.live_table("growth_cells", CELLS, *PLAYER_KEY, *CELL)

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        incoming_df = scratch.keep(batch_df)
        existing_df = scratch.keep(tracks_table.lookup(incoming_df))
        new_df = incoming_df.join(
            existing_df, [*PLAYER_KEY, "sample_index"], "left_anti"
        )
        tracks_table.append(new_df)
        recomputed_df = aggregate_cell_deltas(
            existing_df.unionByName(new_df), bounds
        ).select(
            *PLAYER_KEY,
            *CELL,
            F.col("positive_snapshots").alias("growth_events"),
            F.col("total_positive_growth").alias("total_nw_growth"),
        )
        cells_table.record(recomputed_df, batch_id)

    samples_df = select_gameplay_samples(
        read_stream(spark, data_dir, "player_timeseries", pace), *_TRACK_COLUMNS
    )
    visited_cells_df = run_stream(
        samples_df, lake, "spatial_growth", cells_table, process_batch, pace
    )
    return visited_cells_df.filter(
        F.col("grid_x").isNotNull() & (F.col("growth_events") > 0)
    )
