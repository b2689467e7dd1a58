"""Predict Radiant's win probability from the hero draft alone."""

from pyspark.ml import Model, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.models.training import fit_and_reload, held_out, with_win_probability
from replaylake.operators.teams import build_lineups

# Prior standard deviation of a hero's effect on the log-odds: a typical hero wins 45% to 55% of its games.
HERO_EFFECT_SPREAD = 0.2


def build_draft_examples(players: DataFrame, matches: DataFrame) -> DataFrame:
    return build_lineups(players, matches).select(
        "match_id", held_out(), "radiant_win", "radiant_heroes", "dire_heroes"
    )


def _draft_tokens(side: str, opponent: str) -> Column:
    """Encode a draft as tokens from the perspective of ``side``."""

    def hero_tokens(heroes_col: str, prefix: str) -> Column:
        return F.transform(
            heroes_col, lambda hero: F.concat(F.lit(prefix), hero.cast("string"))
        )

    return F.concat(
        F.array(F.lit(side)),
        hero_tokens(f"{side}_heroes", "ally "),
        hero_tokens(f"{opponent}_heroes", "enemy "),
    )


def estimate(examples: DataFrame, model_dir: str) -> DataFrame:
    """Score the output of :func:`build_draft_examples` using logistic regression with one effect per hero.

    Unseen heroes have no effect. Each training match is also mirrored, so a hero's games on either side contribute
    to the same effect.
    """

    def fit(train_df: DataFrame, num_rows: int) -> Model:
        mirrored_df = train_df.withColumns(
            {"draft": _draft_tokens("dire", "radiant"), "label": 1 - F.col("label")}
        )
        reg_param = 1 / (2 * num_rows * HERO_EFFECT_SPREAD**2)
        stages = [
            CountVectorizer(inputCol="draft", outputCol="features"),
            LogisticRegression(
                regParam=reg_param, standardization=False, fitIntercept=False
            ),
        ]
        return fit_and_reload(
            Pipeline(stages=stages), train_df.union(mirrored_df), model_dir
        )

    scored = with_win_probability(
        examples.withColumn("draft", _draft_tokens("radiant", "dire")), fit
    )
    return scored.select("match_id", "held_out", "radiant_win", "win_probability")
