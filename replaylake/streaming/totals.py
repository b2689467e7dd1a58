"""Running leaderboard totals."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.operators.leaderboards import CAREER_KEY, aggregate_careers
from replaylake.sources.lake import Lake
from replaylake.streaming.runner import Pace, read_stream, run_stream
from replaylake.workspace import Scratch

TOTALS_BLOCKS = 8


def stream_player_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain running totals per account and name as player results arrive.

    The state store holds one small row per career. Each micro-batch emits the full totals of the careers it
    updated, so writes are idempotent.
    """
    lake = Lake(spark, lake_dir)
    results_df = read_stream(spark, data_dir, "player_match", pace)
    totals_df = aggregate_careers(results_df).drop(
        "min_teamfight_participation", "max_teamfight_participation"
    )
    totals_table = lake.live_table(
        "player_totals", totals_df.schema, *CAREER_KEY, hash_blocks=TOTALS_BLOCKS
    )

    def process_batch(updates_df: DataFrame, batch_id: int, _: Scratch) -> None:
        totals_table.record(updates_df, batch_id)

    return run_stream(
        totals_df,
        lake,
        "player_totals",
        totals_table,
        process_batch,
        pace,
        output_mode="update",
    )
