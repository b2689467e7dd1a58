"""Predict Radiant's win probability from both teams' net worth and XP at fixed game-time checkpoints."""

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.models.training import fit_and_reload, held_out, with_win_probability
from replaylake.operators.teams import filter_decided_matches
from replaylake.schemas import PLAYER_KEY

CHECKPOINT_MINUTES = (10, 20, 30)
MEASURES = ("net_worth", "xp")


def build_match_states(samples: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per decided match and checkpoint reached, with Radiant's relative ``leads`` as of that minute.

    Leads compare team means, so a player without samples does not bias them.
    """
    seconds = F.col("game_time_seconds")
    is_radiant = F.col("is_radiant")

    def latest_value(measure: str, minute: int) -> Column:
        is_available = (seconds <= minute * 60) & F.col(measure).isNotNull()
        return F.max_by(measure, F.when(is_available, F.col("sample_index"))).alias(
            f"{measure}_{minute}"
        )

    def relative_lead(measure: str, minute: int) -> Column:
        radiant, dire = (
            F.avg(F.when(on_team, F.col(f"{measure}_{minute}")))
            for on_team in (is_radiant, ~is_radiant)
        )
        return F.zeroifnull(F.try_divide(radiant - dire, F.abs(radiant) + F.abs(dire)))

    def build_state(minute: int) -> Column:
        leads = F.array(*[relative_lead(measure, minute) for measure in MEASURES])
        return F.struct(F.lit(minute).alias("minute"), leads.alias("leads"))

    checkpoint_values = [
        latest_value(measure, minute)
        for measure in MEASURES
        for minute in CHECKPOINT_MINUTES
    ]
    return (
        samples.groupBy(*PLAYER_KEY, is_radiant)
        .agg(F.max(seconds).alias("last_second"), *checkpoint_values)
        .groupBy("match_id")
        .agg(
            F.max("last_second").alias("last_second"),
            F.array(*map(build_state, CHECKPOINT_MINUTES)).alias("states"),
        )
        .join(filter_decided_matches(matches), "match_id")
        .select(
            "match_id", held_out(), "radiant_win", "last_second", F.inline("states")
        )
        .filter(F.col("last_second") >= F.col("minute") * 60)
        .drop("last_second")
    )


def estimate(states: DataFrame, model_dir: str) -> DataFrame:
    """Score the output of :func:`build_match_states` using logistic regression with lead-by-time interaction terms."""

    def fit(train_df: DataFrame, num_rows: int) -> Model:
        return fit_and_reload(
            LogisticRegression(regParam=2 / num_rows, tol=1e-4), train_df, model_dir
        )

    time_interactions = F.transform("leads", lambda lead: lead * F.col("minute"))
    examples = states.withColumn(
        "features", array_to_vector(F.concat("leads", time_interactions))
    )
    scored = with_win_probability(examples, fit)
    return scored.select(
        "match_id", "minute", "held_out", "radiant_win", "win_probability"
    )
