"""Streaming validation and publishing of parsed matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators.parses import build_silver_rows
from replaylake.operators.ranking import first_per_group
from replaylake.operators.validation import with_validation_result
from replaylake.plans.publishing import (
    accepted,
    write_quality_findings,
    with_control_totals,
)
from replaylake.schemas import LONG, STORED_PARSES_SCHEMA, record
from replaylake.sources.lake import Lake
from replaylake.streaming.runner import Pace, read_stream, run_stream
from replaylake.workspace import Scratch

PUBLISHED_PARSES = record(match_id=LONG, stored_parse_id=LONG)


def stream_silver_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert parses into Silver as they arrive, keeping the latest valid parse for each match.

    Invalid parses are quarantined and leave Silver unchanged. Returns one row per match with the stored parse id,
    the number of rejected parses, and control totals read back from the tables.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver()
    published_table = lake.live_table("published_parses", PUBLISHED_PARSES, "match_id")

    def process_batch(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Mark parses as published only after all three tables are written, so an interrupted write is retried."""
        validated_df = scratch.keep(
            with_validation_result(first_per_group(batch_df, ["parse_id"], "parsed_at"))
        )
        valid_df = accepted(validated_df)
        latest_df = valid_df.groupBy("match_id").agg(
            F.max("parse_id").alias("parse_id")
        )
        updates_df = scratch.keep(
            latest_df.join(
                published_table.current(valid_df), "match_id", "left"
            ).filter(
                F.isnull("stored_parse_id")
                | (F.col("parse_id") > F.col("stored_parse_id"))
            )
        )
        silver_dfs = build_silver_rows(
            valid_df.join(updates_df, "parse_id", "left_semi")
        )
        silver.publish(
            *silver_dfs, prerequisite=lambda: write_quality_findings(lake, validated_df)
        )
        published_table.record(
            updates_df.withColumn("stored_parse_id", F.col("parse_id")), batch_id
        )

    parses_df = read_stream(
        spark, data_dir, "parsed_matches", pace, STORED_PARSES_SCHEMA
    )
    published_df = run_stream(
        parses_df, lake, "silver_ingest", published_table, process_batch, pace
    )

    rejected_df = (
        lake.rejected_parses()
        .read()
        .select(F.col("requested_match_id").alias("match_id"), "parse_id")
    )
    summary_df = (
        published_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("match_id")
        .agg(
            F.max("stored_parse_id").alias("stored_parse_id"),
            F.count("parse_id").alias("rejected_parses"),
        )
    )
    return with_control_totals(summary_df, silver).select(
        *summary_df.columns, "player_rows", "sample_rows", "tower_damage"
    )
