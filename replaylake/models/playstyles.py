"""Cluster accounts into playstyles by running k-means on their average match statistics."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.session import run_concurrently

MEASURES = ("kills", "deaths", "assists", "last_hits", "hero_damage", "obs_placed")


def compute_account_averages(players: DataFrame, min_games: int = 3) -> DataFrame:
    """Average each measure per account, excluding games in which any measure is missing."""
    return (
        players.dropna(subset=["account_id", *MEASURES])
        .groupBy("account_id")
        .agg(
            F.count("*").alias("games"), *[F.avg(name).alias(name) for name in MEASURES]
        )
        .filter(F.col("games") >= min_games)
    )


def _standardize(averages: DataFrame) -> DataFrame:
    """Add ``profile``, an array of the measures' z-scores. A constant measure gets a z-score of 0."""
    moments = [
        F.when(F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name)))
        for name in MEASURES
    ]
    z_scores = [
        (F.col(name) - mean_std[0]) / mean_std[1] if mean_std else F.lit(0.0)
        for name, mean_std in zip(MEASURES, averages.agg(*moments).first())
    ]
    return averages.withColumn("profile", F.array(*z_scores))


def assign_styles(averages: DataFrame, styles: int = 5, restarts: int = 4) -> DataFrame:
    """Add each account's ``profile`` and ``cluster``, using the k-means restart with the lowest training cost."""
    accounts = _standardize(averages)
    if accounts.filter(F.exists("profile", lambda z_score: z_score != 0)).isEmpty():
        # MLlib's k-means needs at least two distinct points.
        return accounts.withColumn("cluster", F.lit(0))
    features_df = accounts.withColumn("features", array_to_vector(F.col("profile")))
    estimators = [
        KMeans(k=styles, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster")
        for seed in range(restarts)
    ]
    models = run_concurrently(
        averages.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def summarize_styles(assignments: DataFrame) -> DataFrame:
    """Return each cluster's size, mean measures and centroid (``center``, the mean profile)."""
    return assignments.groupBy("cluster").agg(
        F.count("*").alias("accounts"),
        *[F.avg(name).alias(f"mean_{name}") for name in MEASURES],
        F.array(*[F.avg(F.col("profile")[dim]) for dim in range(len(MEASURES))]).alias(
            "center"
        ),
    )


def compute_centroid_distances(assignments: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute each account's Euclidean distance from its cluster centroid.

    The summary has one row per cluster, so it is small enough to broadcast.
    """
    squared_diffs = [
        (F.col("profile")[dim] - F.col("center")[dim]) ** 2
        for dim in range(len(MEASURES))
    ]
    with_centroids = assignments.join(
        F.broadcast(summary.select("cluster", "center")), "cluster"
    )
    return with_centroids.select(
        "account_id", "games", "cluster", F.sqrt(sum(squared_diffs)).alias("distance")
    )
