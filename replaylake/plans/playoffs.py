"""Preconfigured jobs for the opening day of the playoffs. For other dates, pass ``day`` to the general jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from replaylake.plans import discovery, ingest

OPENING_DAY = date(2026, 8, 20)


def opening_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each league's listed matches, opening-day matches and pending opening-day matches."""
    return discovery.discovery_counts(spark, data_dir, day=OPENING_DAY)


def opening_day_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the opening-day matches that are missing or incomplete in Silver."""
    return ingest.league_day_ingest(
        spark, data_dir, lake_dir, day=OPENING_DAY, ingest=True
    )
