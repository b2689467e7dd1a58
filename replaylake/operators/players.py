"""Cross-match player statistics: recent form, performance outliers and distinct account counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.numbers import sum_or_zero
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.operators.series import SeriesSpec, SeriesSet

PACE_METRICS = ("net_worth", "hero_damage", "tower_damage", "last_hits")


def player_form(players: DataFrame, recent_games: int = 10) -> DataFrame:
    """Number each account's games in match order and add the trailing mean KDA of prior games and the win streak."""

    def compute_form(games: DataFrame, series: SeriesSpec) -> DataFrame:
        game_number = F.col("game_number")
        games = series.with_running_sums(games, game_number=F.lit(1))
        games = series.with_running_max(
            games, "last_loss", F.when(~F.col("won"), game_number)
        )
        games = series.looking_back(
            games,
            recent_games,
            lambda window: {
                "previous_avg_kda": F.avg("kda").over(
                    window.rowsBetween(-recent_games, -1)
                )
            },
        )
        win_streak = (game_number - F.zeroifnull("last_loss")).alias("win_streak")
        return games.select(
            "account_id",
            "match_id",
            game_number,
            "kda",
            "won",
            "previous_avg_kda",
            win_streak,
        )

    known_players = players.filter(F.col("account_id").isNotNull())
    games = known_players.groupBy("account_id", "match_id").agg(
        F.max("kda").alias("kda"),
        F.coalesce(F.bool_or("win"), F.lit(False)).alias("won"),
    )
    return SeriesSet.by_count(known_players, ["account_id"], "match_id").apply(
        games, compute_form
    )


def find_performance_outliers(
    players: DataFrame,
    matches: DataFrame,
    min_games: int = 10,
    min_z_score: float = 2.5,
) -> DataFrame:
    """Find per-minute metrics whose absolute z-score, across all games of the same hero, exceeds ``min_z_score``."""
    minutes = F.col("duration_minutes")
    rates = players.join(
        matches.filter(minutes > 0).select("match_id", minutes), "match_id"
    ).select(
        "match_id",
        "player_id",
        "hero_id",
        *[F.try_divide(name, minutes).alias(name) for name in PACE_METRICS],
    )

    def baseline_stats(metric: str) -> Column:
        has_baseline = (F.count(metric) >= min_games) & (F.min(metric) < F.max(metric))
        return F.when(
            has_baseline,
            F.struct(
                F.avg(metric).alias("mean"), F.stddev_samp(metric).alias("spread")
            ),
        )

    def score_metric(metric: str) -> Column:
        baseline = F.col(f"usual_{metric}")
        return F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric).alias("per_minute"),
            baseline["mean"].alias("hero_mean"),
            F.try_divide(F.col(metric) - baseline["mean"], baseline["spread"]).alias(
                "z_score"
            ),
        )

    hero_baselines = rates.groupBy("hero_id").agg(
        *[baseline_stats(name).alias(f"usual_{name}") for name in PACE_METRICS]
    )
    return (
        rates.join(prepare_for_skew_join(hero_baselines), "hero_id")
        .select(
            "match_id",
            "player_id",
            "hero_id",
            F.inline(F.array(*map(score_metric, PACE_METRICS))),
        )
        .filter(F.abs("z_score") > min_z_score)
    )


def estimate_distinct_accounts(
    players: DataFrame, matches: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct accounts overall, per hero and per league using theta sketches.

    A sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that many accounts, within about 1%
    beyond, and independent of row order. Only sketches are shuffled; the overall one is the union of the hero sketches.
    """

    def build_sketches(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("scope_id")).agg(
            F.count("*").alias("player_rows"),
            F.theta_sketch_agg("account_id", precision).alias("accounts"),
        )

    def estimate_counts(scope: str, sketches: DataFrame) -> DataFrame:
        estimate = F.zeroifnull(F.theta_sketch_estimate("accounts")).alias(
            "unique_players"
        )
        return sketches.select(
            F.lit(scope).alias("scope"), "scope_id", "player_rows", estimate
        )

    by_hero = build_sketches(players, "hero_id")
    by_league = build_sketches(
        players.join(matches.select("match_id", "league_id"), "match_id", "left"),
        "league_id",
    )
    overall = by_hero.agg(
        F.lit(None).cast("long").alias("scope_id"),
        sum_or_zero("player_rows").alias("player_rows"),
        F.theta_union_agg("accounts", precision).alias("accounts"),
    )
    return (
        estimate_counts("all", overall)
        .union(estimate_counts("hero", by_hero))
        .union(estimate_counts("league", by_league))
    )
