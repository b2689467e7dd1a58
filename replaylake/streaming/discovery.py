"""Streaming job that maintains a registry of every match ever listed by a league poll."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import listings
from replaylake.schemas import LEAGUE_RESPONSES_SCHEMA, LONG, record
from replaylake.session import run_concurrently
from replaylake.sources.lake import Lake
from replaylake.streaming.runner import (
    Pace,
    merge_partial_aggregates,
    read_stream,
    run_stream,
)
from replaylake.workspace import Scratch

MATCH_REGISTRY = record(
    match_id=LONG,
    league_id=LONG,
    first_response_id=LONG,
    last_response_id=LONG,
    responses=LONG,
    start_time=LONG,
)
SEEN_RESPONSES = record(response_id=LONG, batch_id=LONG)


def _registry_merge_exprs() -> list[Column]:
    return [
        F.max_by("league_id", "last_response_id").alias("league_id"),
        F.min("first_response_id").alias("first_response_id"),
        F.max("last_response_id").alias("last_response_id"),
        F.sum("responses").alias("responses"),
        F.max_by("start_time", "last_response_id").alias("start_time"),
    ]


def _build_registry(decoded_df: DataFrame) -> DataFrame:
    """Build a partial registry from the given responses. Duplicate responses and records are counted once."""
    return (
        listings.explode_listing_records(decoded_df)
        .filter(F.col("match_id").isNotNull())
        .groupBy(
            "match_id", "league_id", F.col("response_id").alias("last_response_id")
        )
        .agg(F.max(F.nullifzero("start_time")).alias("start_time"))
        .withColumns(
            {"first_response_id": F.col("last_response_id"), "responses": F.lit(1)}
        )
        .groupBy("match_id")
        .agg(*_registry_merge_exprs())
    )


def stream_match_discovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Stream league poll responses into a registry with one row per match, including withdrawn matches.

    Unreadable responses are written to the lake's quarantine table.
    """
    lake = Lake(spark, lake_dir)
    registry_table = lake.live_table("match_register", MATCH_REGISTRY, "match_id")
    seen_table = lake.table("live/seen_responses", SEEN_RESPONSES, "response_id")
    quarantine_table = lake.table(
        "quarantine/responses", LEAGUE_RESPONSES_SCHEMA, "response_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        decoded_df = scratch.keep(listings.decode_responses(batch_df))
        processed_df = seen_table.around(decoded_df).filter(
            F.col("batch_id") < batch_id
        )
        updates_df = _build_registry(
            decoded_df.join(processed_df, "response_id", "left_anti")
        )
        response_ids_df = decoded_df.select(
            "response_id", F.lit(batch_id).cast("long").alias("batch_id")
        ).distinct()
        writes = [
            lambda: merge_partial_aggregates(
                registry_table, updates_df, _registry_merge_exprs(), batch_id, scratch
            ),
            lambda: seen_table.insert_missing(response_ids_df),
            lambda: quarantine_table.insert_missing(
                listings.filter_unreadable_responses(decoded_df)
            ),
        ]
        run_concurrently(spark, writes)

    responses_df = read_stream(spark, data_dir, "league_responses", pace)
    return run_stream(
        responses_df, lake, "match_discovery", registry_table, process_batch, pace
    )
