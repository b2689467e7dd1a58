"""Bradley-Terry strength ratings, fitted by iterating over a table of head-to-head records.

The basic step is Newman's fixed-point iteration ("Efficient computation of rankings from pairwise
comparisons", 2023) on log strengths. Anderson mixing of the last few steps cuts hundreds of iterations to a
few dozen. Ratings and their history stay distributed; only a few aggregates per iteration reach the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from replaylake.functions.sides import has_two_teams
from replaylake.operators.teams import filter_decided_matches
from replaylake.workspace import Scratch, checkpoint

HISTORY_SIZE = 20

# Anderson mixing can overshoot far from the solution, so clip each log-strength update to this size.
_MAX_STEP = 2.0

# Steps below this threshold are treated as floating-point noise.
_EPSILON = 1e-12

# Unexpected wins raise a rating and unexpected losses lower it; the two terms are equal at convergence.
_ITERATION_SQL = f"""
    WITH pulls AS (
        SELECT team_id, own.rating,
            sum(won / (1 + exp(own.rating - other.rating))) + :prior / (1 + exp(own.rating)) AS up,
            sum(lost / (1 + exp(other.rating - own.rating))) + :prior / (1 + exp(-own.rating)) AS down
        FROM {{records}}
        JOIN {{ratings}} AS other (opponent_id, rating) USING (opponent_id)
        JOIN {{ratings}} AS own USING (team_id)
        GROUP BY team_id, own.rating
    )
    SELECT team_id, games, wins, ln(up / down) AS step, up - down AS surplus_wins,
        slice(array_prepend(points, rating), 1, {HISTORY_SIZE}) AS points,
        slice(array_prepend(steps, step), 1, {HISTORY_SIZE}) AS steps
    FROM pulls JOIN {{teams}} USING (team_id)
"""


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Count the games ``won`` and ``lost`` by each team against each opponent it has played."""
    radiant = F.col("radiant_team_id")
    dire = F.col("dire_team_id")
    radiant_win = F.col("radiant_win")
    results = [
        F.struct(team.alias("team_id"), opponent.alias("opponent_id"), won.alias("won"))
        for team, opponent, won in (
            (radiant, dire, radiant_win),
            (dire, radiant, ~radiant_win),
        )
    ]
    return (
        filter_decided_matches(matches)
        .filter(has_two_teams())
        .select(F.inline(F.array(*results)))
        .groupBy("team_id", "opponent_id")
        .agg(F.count_if("won").alias("won"), F.count_if(~F.col("won")).alias("lost"))
    )


def fit_team_strengths(
    matches: DataFrame,
    prior_games: int = 5,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each team's games, wins and ``strength``, fitted to a relative error of about ``tolerance``.

    As a prior, every team gets ``prior_games`` wins and as many losses against a team of strength 1. This keeps
    the strength of unbeaten teams finite and puts disconnected leagues on a common scale.

    Each iteration materializes the teams' recent ``points`` (iterates) and ``steps``, newest first. This truncates
    the lineage and gives Spark accurate size statistics, so it broadcasts the ratings only while they are small.
    """
    spark = matches.sparkSession
    error = F.expr(
        f"max(greatest(abs(step), abs(surplus_wins) / {prior_games}) * int(abs(step) > {_EPSILON}))"
    )
    weighted_step = f"(games + {2 * prior_games}) * step"
    inner_products = F.array(
        *[
            F.expr(f"sum({weighted_step} * get(steps, {lag}))")
            for lag in range(HISTORY_SIZE)
        ]
    )
    with Scratch(spark) as scratch:
        records = scratch.keep(compute_head_to_head(matches))
        teams = records.groupBy("team_id").agg(
            F.sum(F.col("won") + F.col("lost")).alias("games"),
            F.sum("won").alias("wins"),
            *[
                F.array().cast("array<double>").alias(history_col)
                for history_col in ("points", "steps")
            ],
        )
        teams, rating, gram_matrix = scratch.keep(teams), F.lit(0.0), np.empty((0, 0))
        for _ in range(max_iterations):
            ratings, observation = (
                teams.select("team_id", rating.alias("rating")),
                Observation(),
            )
            updated = spark.sql(
                _ITERATION_SQL,
                {"prior": prior_games},
                records=records,
                ratings=ratings,
                teams=teams,
            )
            observed = updated.observe(
                observation, error.alias("error"), inner_products.alias("products")
            )
            teams = scratch.keep(observed.drop("step", "surplus_wins"))
            metrics = observation.get
            if (metrics["error"] or 0) <= tolerance:
                return checkpoint(
                    teams.selectExpr(
                        "team_id", "games", "wins", "exp(points[0]) AS strength"
                    )
                )
            gram_matrix = np.pad(gram_matrix, (1, 0))[:HISTORY_SIZE, :HISTORY_SIZE]
            gram_matrix[0, :] = gram_matrix[:, 0] = metrics["products"][
                : len(gram_matrix)
            ]
            rating = _anderson_update(gram_matrix)
    raise RuntimeError(f"the ratings did not converge in {max_iterations} passes")


def _anderson_update(gram_matrix: np.ndarray) -> Column:
    """Return the next log strengths: the weighted average of recent fixed-point results that minimizes the residual."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    coefficients = np.linalg.solve(cosines, 1 / norms) / norms
    weights_sql = ", ".join(
        f"{weight:.17e}" for weight in coefficients / coefficients.sum()
    )
    terms_sql = f"transform(array({weights_sql}), (share, age) -> share * (points[age] - points[0] + steps[age]))"
    update_sql = f"aggregate({terms_sql}, 0d, (total, part) -> total + part)"
    return F.expr(
        f"points[0] + greatest(least({update_sql}, {_MAX_STEP}), -{_MAX_STEP})"
    )
