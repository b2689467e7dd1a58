"""Player analytics across all stored matches: leaderboards, recent form, outliers and distinct counts."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.operators import leaderboards, players
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_results, read_table, register_silver_views

KILLS_BY_NAME_STATEMENT = """
    SELECT player_name, sum(kills) AS kills
    FROM player_matches
    GROUP BY player_name
    ORDER BY kills DESC
"""


def leaderboard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dataset ``summary`` and all six ``boards``, and register the Silver views for follow-up queries."""
    register_silver_views(spark, data_dir)
    player_results, matches = read_results(spark, data_dir)
    return Report(spark, "leaderboard_report", output_dir).write_all(
        summary=leaderboards.summarize_dataset(player_results, matches),
        boards=leaderboards.build_all_leaderboards(player_results, matches),
    )["boards"]


def silver_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run ad-hoc SQL over the views ``matches``, ``player_matches`` and ``player_timeseries``."""
    register_silver_views(spark, data_dir)
    return spark.sql(statement)


def kills_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum kills by player name, combining accounts that share a name."""
    return silver_sql(spark, data_dir, KILLS_BY_NAME_STATEMENT)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored matches, player rows and distinct accounts."""
    return leaderboards.summarize_dataset(*read_results(spark, data_dir))


def top_kills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten players with the most kills across all matches."""
    return leaderboards.rank_by_kills(read_table(spark, data_dir, "player_match"))


def top_teamfight_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten players with the highest mean teamfight participation."""
    return leaderboards.rank_by_teamfight_participation(
        read_table(spark, data_dir, "player_match")
    )


def highest_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten games with the highest final net worth."""
    return leaderboards.rank_by_net_worth(*read_results(spark, data_dir))


def net_worth_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten games with the highest net worth per minute, which normalizes for match duration."""
    return leaderboards.rank_by_net_worth_per_minute(*read_results(spark, data_dir))


def damage_per_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten games with the most hero damage per 1,000 net worth."""
    return leaderboards.rank_by_damage_per_net_worth(
        read_table(spark, data_dir, "player_match")
    )


def low_economy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten games with the most teamfight-weighted damage per 1,000 net worth."""
    return leaderboards.rank_by_low_economy_impact(
        read_table(spark, data_dir, "player_match")
    )


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win streak and the rolling mean KDA over the previous ten games, per account and match."""
    return players.player_form(read_table(spark, data_dir, "player_match"))


def unusual_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find performances more than 2.5 standard deviations from the hero's mean."""
    return players.find_performance_outliers(*read_results(spark, data_dir))


def approx_unique_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts overall, per hero and per league."""
    return players.estimate_distinct_accounts(*read_results(spark, data_dir))
