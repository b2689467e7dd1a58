"""Economy jobs: net worth and experience over time, by player, team, teamfight and hero."""

from pyspark.sql import DataFrame, SparkSession

from replaylake.operators import documents, economy, samples
from replaylake.operators.lookup import filter_by_ids
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_samples, read_table


def player_economy_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_id: int | None = None,
    player_name: str | None = None,
) -> DataFrame:
    """Report each player's net worth, experience, position and gains per minute.

    Writes ``sample_spans``, ``minutes`` and ``best_minutes``, and returns ``minutes``.
    """
    samples_df = read_samples(spark, data_dir, match_id, player_name)
    report = Report(spark, "player_economy_report", output_dir)
    outputs = report.write_all(
        sample_spans=samples.sample_spans(samples_df),
        minutes=economy.compute_minute_economy(samples_df),
    )
    report.write("best_minutes", economy.best_minutes(outputs["minutes"]))
    return outputs["minutes"]


def best_economy_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's top ten minutes by net worth gain, with their position at the end of each minute."""
    return economy.best_minutes(
        economy.compute_minute_economy(read_samples(spark, data_dir))
    )


def player_sample_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sampled time range and sample count for each player in each match."""
    return samples.sample_spans(read_samples(spark, data_dir))


def requested_player_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the gameplay samples for analyst requests, joined on match ID and exact player name.

    Requests with no matching samples are written to ``unanswered_requests``.
    """
    requests = read_table(spark, data_dir, "player_requests")
    samples_df = filter_by_ids(read_samples(spark, data_dir), requests)
    report = Report(spark, "requested_player_samples", output_dir)
    report.write(
        "unanswered_requests", samples.find_unmatched_requests(samples_df, requests)
    )
    return samples.select_requested_samples(samples_df, requests)


def delta_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's positive, zero and negative net worth deltas between consecutive samples."""
    return samples.delta_stats(read_samples(spark, data_dir))


def team_advantage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Radiant's net worth and experience lead per match and minute."""
    return economy.build_advantage_timeline(read_samples(spark, data_dir))


def comeback_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the matches in which the winner trailed in net worth at some point."""
    return economy.find_comebacks(
        read_samples(spark, data_dir), read_table(spark, data_dir, "silver_match")
    )


def teamfight_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join teamfights from the raw match documents to the samples to compute each side's net worth gain per fight."""
    fights = documents.extract_teamfights(
        read_table(spark, data_dir, "match_documents")
    )
    return economy.compute_teamfight_gains(read_samples(spark, data_dir), fights)


def economy_against_hero_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's net worth at every minute with the baseline from all games on the same hero."""
    return economy.compare_to_hero_baseline(read_samples(spark, data_dir))


def approx_economy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate net worth percentiles per hero and five-minute game phase."""
    return economy.estimate_net_worth_percentiles(read_samples(spark, data_dir))
