"""Model training jobs.

Supervised jobs hold out every fifth match. Each writes its ``examples``, the ``predictions`` of the
saved and reloaded model, and holdout metrics as ``quality``. Every run saves its model under ``models``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from replaylake.models import draft, lane_role, playstyles, win_probability
from replaylake.models.training import win_quality
from replaylake.sources.reports import Report
from replaylake.sources.tables import read_results, read_samples, read_table


def _train_and_evaluate(
    report: Report, examples: DataFrame, fit_and_score, evaluate
) -> DataFrame:
    model_dir = report.path(f"models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
    predictions = report.write(
        "predictions", fit_and_score(report.write("examples", examples), model_dir)
    )
    report.write("quality", evaluate(predictions))
    return predictions


def win_probability_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model that predicts Radiant's win probability from the match state at 10, 20 and 30 minutes."""
    matches = read_table(spark, data_dir, "silver_match")
    states = win_probability.build_match_states(read_samples(spark, data_dir), matches)
    report = Report(spark, "win_probability_model", output_dir)
    return _train_and_evaluate(report, states, win_probability.estimate, win_quality)


def draft_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model that predicts the winner from the drafted heroes alone."""
    drafts = draft.build_draft_examples(*read_results(spark, data_dir))
    return _train_and_evaluate(
        Report(spark, "draft_win_model", output_dir),
        drafts,
        draft.estimate,
        win_quality,
    )


def lane_role_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a lane role classifier on early movement, to impute missing roles and cross-check the parser's labels."""
    players = read_table(spark, data_dir, "player_match")
    features = lane_role.build_early_movement_features(
        read_samples(spark, data_dir), players
    )
    report = Report(spark, "lane_role_model", output_dir)
    return _train_and_evaluate(
        report, features, lane_role.predict, lane_role.role_quality
    )


def playstyle_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster accounts with at least three games into five playstyles by their average stats.

    Writes per-account ``averages`` and ``assignments``, and each cluster's size and feature means as ``clusters``.
    """
    report = Report(spark, "playstyle_clusters", output_dir)
    averages = report.write(
        "averages",
        playstyles.compute_account_averages(
            read_table(spark, data_dir, "player_match")
        ),
    )
    assignments = report.write("assignments", playstyles.assign_styles(averages))
    return playstyles.compute_centroid_distances(
        assignments, report.write("clusters", playstyles.summarize_styles(assignments))
    )
