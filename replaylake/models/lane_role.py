"""Predict lane roles from player positions in the first ten minutes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.arrays import densify
from replaylake.functions.slots import CyclicBins
from replaylake.models.training import fit_and_reload, held_out
from replaylake.operators.samples import is_gameplay
from replaylake.schemas import PLAYER_KEY

LANING_SECONDS = 600

# Roles 1 to 4 are safe lane, mid, off lane and jungle; the parser writes 0 when the role is unknown.
FIRST_ROLE, LAST_ROLE = 1, 4

# Each bin is about one lane wide. Together they span more than the map, so the map bounds are not needed.
_AREA_BINS = CyclicBins(width=2560.0, count=8)

# Radiant's safe lane is Dire's off lane, so Radiant, Dire and unknown sides each get their own areas.
_NUM_SIDES = 3


def build_early_movement_features(samples: DataFrame, players: DataFrame) -> DataFrame:
    """Count each player's laning-phase position samples per area, and attach the parser's role label if present."""
    side = F.coalesce(F.col("is_radiant").cast("int"), F.lit(_NUM_SIDES - 1))
    area = (
        side * _AREA_BINS.count + _AREA_BINS.of("y")
    ) * _AREA_BINS.count + _AREA_BINS.of("x")
    labels = (
        players.filter(F.col("lane_role").between(FIRST_ROLE, LAST_ROLE))
        .groupBy(*PLAYER_KEY)
        .agg(F.min("lane_role").alias("lane_role"))
    )
    return (
        samples.filter(is_gameplay() & (F.col("game_time_seconds") < LANING_SECONDS))
        .dropna(subset=["x", "y"])
        .groupBy(*PLAYER_KEY, area.cast("int").alias("area"))
        .agg(F.count("*").alias("samples"))
        .groupBy(*PLAYER_KEY)
        .agg(
            F.sum("samples").alias("samples"),
            F.sort_array(F.collect_list(F.struct("area", "samples"))).alias("areas"),
        )
        .join(labels, list(PLAYER_KEY), "left")
        .select("*", held_out())
    )


def _area_shares() -> Column:
    shares = F.transform(
        "areas.samples", lambda area_count: area_count / F.col("samples")
    )
    return array_to_vector(
        densify(
            F.col("areas.area"), shares, _NUM_SIDES * _AREA_BINS.count**2, F.lit(0.0)
        )
    )


def predict(movement: DataFrame, model_dir: str) -> DataFrame:
    """Return a ``predicted_role`` for every player in the output of :func:`build_early_movement_features`.

    Falls back to ``FIRST_ROLE`` when there are no training labels.
    """
    examples = movement.withColumn("features", _area_shares())
    train_df = examples.filter(~F.col("held_out") & F.col("lane_role").isNotNull())
    if num_rows := train_df.count():
        classifier = LogisticRegression(
            family="multinomial", regParam=0.01 + 10 / num_rows, maxIter=20, tol=1e-3
        )
        labelled_df = train_df.withColumn(
            "label", (F.col("lane_role") - FIRST_ROLE).cast("double")
        )
        scored = fit_and_reload(classifier, labelled_df, model_dir).transform(examples)
    else:
        scored = examples.withColumn("prediction", F.lit(0))
    predicted_role = (F.col("prediction").cast("long") + FIRST_ROLE).alias(
        "predicted_role"
    )
    return scored.select(*PLAYER_KEY, "held_out", "lane_role", predicted_role)


def role_quality(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy per role. The rollup row with a null role holds the overall accuracy."""
    is_correct = (F.col("predicted_role") == F.col("lane_role")).cast("double")
    holdout_df = predictions.filter(
        F.col("held_out") & F.col("lane_role").isNotNull()
    ).withColumn("right", is_correct)
    return holdout_df.rollup("lane_role").agg(
        F.count("*").alias("held_out_rows"), F.avg("right").alias("accuracy")
    )
