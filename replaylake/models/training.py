"""Shared utilities for the supervised models: holdout split, model persistence and evaluation metrics."""

from collections.abc import Callable

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Flag rows in the holdout set. Splitting by match prevents leakage between rows of the same match."""
    return (F.col("match_id") % HOLDOUT_MODULUS == 0).alias("held_out")


def fit_and_reload(estimator: Estimator, train_df: DataFrame, model_dir: str) -> Model:
    """Fit, save and reload a model, so that scores come from the same artifact that consumers will load."""
    model = estimator.fit(train_df)
    model.save(model_dir)
    return type(model).load(model_dir)


def with_win_probability(
    examples: DataFrame, fit: Callable[[DataFrame, int], Model]
) -> DataFrame:
    """Add Radiant's ``win_probability``, using the model returned by ``fit(train_df, num_rows)``.

    Unless the training set contains both classes, no model is fitted and every probability is 0.5.
    """
    train_df = examples.filter(~F.col("held_out"))
    num_rows, num_wins = train_df.agg(F.count("*"), F.count_if("radiant_win")).first()
    if not 0 < num_wins < num_rows:
        return examples.withColumn("win_probability", F.lit(0.5))
    model = fit(
        train_df.withColumn("label", F.col("radiant_win").cast("double")), num_rows
    )
    return model.transform(examples).withColumn(
        "win_probability", vector_to_array(F.col("probability"))[1]
    )


def win_quality(scored: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: row count, log loss, accuracy and area under the ROC curve."""
    radiant_win = F.col("radiant_win")
    probability = F.col("win_probability")
    holdout_df = scored.filter("held_out").withColumn(
        "label", radiant_win.cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability").evaluate(
        holdout_df
    )
    likelihood = F.greatest(
        F.when(radiant_win, probability).otherwise(1 - probability), F.lit(1e-15)
    )
    return holdout_df.agg(
        F.count("*").alias("held_out_rows"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
        F.avg(((probability >= 0.5) == radiant_win).cast("double")).alias("accuracy"),
        F.when(F.bool_or(radiant_win) & F.bool_or(~radiant_win), auc).alias(
            "area_under_roc"
        ),
    )
