"""Neutral camp jobs: net worth gains, visits and farming routes."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.operators import camps
from replaylake.schemas import PLAYER_KEY
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_samples, read_table


def _read_camp_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return camps.build_camp_zones(read_table(spark, data_dir, "camp_catalog"))


def camp_economy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Report each player's top 20 neutral camps by net worth gained.

    Writes ``camp_totals`` and two outputs derived from it: ``top_camps`` and ``contribution``. The latter has
    each player's in-camp and total sample counts, and the share of their net worth growth gained in camps.
    """
    samples_df = read_samples(spark, data_dir, match_id, player_name)
    zones = _read_camp_zones(spark, data_dir)
    report = Report(spark, "camp_economy_report", output_dir)
    totals = report.write("camp_totals", camps.compute_camp_totals(samples_df, zones))
    return report.write_all(
        top_camps=camps.get_top_camps(totals),
        contribution=camps.compute_camp_contribution(totals, zones),
    )["top_camps"]


def assign_camps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every gameplay sample with its net worth delta and the neutral camp that contains it."""
    return camps.assign_camps(
        read_samples(spark, data_dir), _read_camp_zones(spark, data_dir)
    ).select(
        *PLAYER_KEY,
        "sample_index",
        "game_time_seconds",
        "x",
        "y",
        "net_worth",
        "net_worth_delta",
        *camps.CAMP_KEYS
    )


def camp_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's in-camp sample count and the share of their net worth growth gained in camps."""
    zones = _read_camp_zones(spark, data_dir)
    return camps.compute_camp_contribution(
        camps.compute_camp_totals(read_samples(spark, data_dir), zones), zones
    )


def camp_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each player's in-camp samples into visits, with their duration and net worth gain."""
    return camps.camp_visits(
        read_samples(spark, data_dir), _read_camp_zones(spark, data_dir)
    )


def camp_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hero's ten most common routes through three camps within five minutes."""
    return camps.camp_routes(
        read_samples(spark, data_dir), _read_camp_zones(spark, data_dir)
    )
