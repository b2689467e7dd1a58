"""Strategy jobs: match outcomes by side, hero, draft, objective and team."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.operators import documents, heroes, ratings, teams
from replaylake.operators.parses import get_latest_parses, explode_roster
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_results, read_table


def side_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the radiant side wins more than half of its games, per league and overall."""
    return teams.compute_side_advantage(read_table(spark, data_dir, "silver_match"))


def hero_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pick count, win rate, KDA and net worth per minute for each hero and lane role."""
    return heroes.compute_hero_performance(*read_results(spark, data_dir))


def hero_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hero's win rate with and against every other hero."""
    return heroes.compute_hero_matchups(*read_results(spark, data_dir))


def team_hero_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five most played heroes and its win rate with and without each of them."""
    return teams.compute_team_hero_reliance(*read_results(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team ratings from match results, adjusted for opponent strength. An average team is rated 1."""
    return ratings.fit_team_strengths(read_table(spark, data_dir, "silver_match"))


def hero_ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five abilities, items and damage sources for each hero."""
    parses = get_latest_parses(
        read_table(spark, data_dir, "parsed_matches"), "hero_id", *heroes.USAGE_SOURCES
    )
    return heroes.rank_hero_usage(explode_roster(parses))


def draft_patterns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract picks and bans to the ``drafts`` table and compute pick, ban and contest statistics per hero."""
    entries = documents.extract_draft_entries(
        read_table(spark, data_dir, "match_documents")
    )
    return documents.compute_draft_patterns(
        Report(spark, "draft_patterns", output_dir).write("drafts", entries)
    )


def objective_control(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the ``objectives`` table and compute the win rate of the side that takes each objective type first."""
    entries = documents.extract_objective_entries(
        read_table(spark, data_dir, "match_documents")
    )
    report = Report(spark, "objective_control", output_dir)
    return documents.compute_objective_control(report.write("objectives", entries))


def rematch_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count how often the losing team bans, picks or ignores each of the winner's heroes in their next rematch."""
    entries = documents.extract_draft_entries(
        read_table(spark, data_dir, "match_documents")
    )
    drafts = Report(spark, "rematch_responses", output_dir).write("drafts", entries)
    return teams.compute_rematch_responses(
        drafts, read_table(spark, data_dir, "silver_match")
    )


def ward_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate of the side that places more observer or sentry wards, by lead in buckets of five."""
    return teams.compute_ward_advantage(*read_results(spark, data_dir))


def unusual_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each side's hero-to-lane assignment is relative to all earlier matches."""
    return heroes.unusual_lineups(read_table(spark, data_dir, "player_match"))
