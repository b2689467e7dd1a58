"""Player leaderboards over all stored matches. Ratios are rounded to display precision before ranking."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.display import hero_label
from replaylake.functions.numbers import round_half_up
from replaylake.operators.ranking import ranking_order, top_n
from replaylake.schemas import PLAYER_KEY

LEADERBOARD_SIZE = 10

# Careers are keyed by account and player name, so a renamed account appears once per name.
CAREER_KEY = ("account_id", "player_name")


def summarize_dataset(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a single row with the counts of stored matches, player rows and distinct accounts."""
    counts = players.agg(
        F.count("*").alias("player_rows"),
        F.count_distinct("account_id").alias("unique_players"),
    )
    return counts.select(matches.select(F.count("*")).scalar().alias("matches"), "*")


def aggregate_careers(players: DataFrame) -> DataFrame:
    """Aggregate player statistics by career. Supports both batch and streaming DataFrames."""
    participation = F.col("teamfight_participation")
    return players.groupBy(*CAREER_KEY).agg(
        F.count("*").alias("games"),
        *[F.sum(name).alias(name) for name in ("kills", "deaths", "assists")],
        F.avg("kda").alias("avg_kda"),
        F.avg(participation).alias("avg_teamfight_participation"),
        F.min(participation).alias("min_teamfight_participation"),
        F.max(participation).alias("max_teamfight_participation"),
        F.max("net_worth").alias("best_net_worth"),
    )


def _to_percent(fraction_col: str) -> Column:
    return round_half_up(F.col(fraction_col) * 100)


def rank_by_kills(players: DataFrame, limit: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top careers by total kills."""
    careers = aggregate_careers(players).select(
        *CAREER_KEY,
        "games",
        "kills",
        "deaths",
        "assists",
        round_half_up("avg_kda").alias("avg_kda"),
    )
    return top_n(careers, ranking_order("kills", *CAREER_KEY), limit)


def rank_by_teamfight_participation(
    players: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top careers by mean teamfight participation. Null values count only toward ``games``."""
    careers = aggregate_careers(players).select(
        *CAREER_KEY,
        "games",
        _to_percent("avg_teamfight_participation").alias(
            "avg_teamfight_participation_pct"
        ),
        _to_percent("min_teamfight_participation").alias("lowest_game_pct"),
        _to_percent("max_teamfight_participation").alias("highest_game_pct"),
    )
    return top_n(
        careers, ranking_order("avg_teamfight_participation_pct", *CAREER_KEY), limit
    )


def with_match_duration(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner join player rows to stored matches, adding match duration and net worth per minute."""
    return players.join(
        matches.select("match_id", "duration_minutes"), "match_id"
    ).withColumns(
        {
            "match_minutes": round_half_up("duration_minutes"),
            "net_worth_per_min": round_half_up(
                F.try_divide("net_worth", "duration_minutes")
            ),
        }
    )


def _with_per_1k_net_worth(
    players: DataFrame, output_col: str, numerator: Column
) -> DataFrame:
    ratio = round_half_up(F.try_divide(numerator, "net_worth") * 1000)
    return players.filter(F.col("net_worth") > 0).withColumn(output_col, ratio)


def _with_damage_efficiency(players: DataFrame) -> DataFrame:
    return _with_per_1k_net_worth(
        players, "hero_damage_per_1k_net_worth", F.col("hero_damage")
    )


def _with_impact_score(players: DataFrame) -> DataFrame:
    participation = F.col("teamfight_participation")
    return _with_per_1k_net_worth(
        players.filter(participation.isNotNull()),
        "impact_score",
        F.col("hero_damage") * participation,
    ).withColumn("teamfight_participation_pct", _to_percent("teamfight_participation"))


def _rank_games(
    games: DataFrame, detail_cols: list[str], metric_col: str, limit: int
) -> DataFrame:
    """Return the top single-match performances. All displayed columns break ties, so the order is deterministic."""
    display_cols = [*PLAYER_KEY, "player_name", "hero", *detail_cols]
    performances = games.withColumn("hero", hero_label("hero_name")).select(
        *display_cols, metric_col
    )
    return top_n(performances, ranking_order(metric_col, *display_cols), limit)


def rank_by_net_worth(
    players: DataFrame, matches: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top games by final net worth."""
    return _rank_games(
        with_match_duration(players, matches), ["match_minutes"], "net_worth", limit
    )


def rank_by_net_worth_per_minute(
    players: DataFrame, matches: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top games by net worth per minute, which is null for zero-duration matches."""
    detail_cols = ["match_minutes", "net_worth"]
    return _rank_games(
        with_match_duration(players, matches), detail_cols, "net_worth_per_min", limit
    )


def rank_by_damage_per_net_worth(
    players: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top games by hero damage per 1,000 net worth."""
    detail_cols = ["hero_damage", "net_worth"]
    return _rank_games(
        _with_damage_efficiency(players),
        detail_cols,
        "hero_damage_per_1k_net_worth",
        limit,
    )


def rank_by_low_economy_impact(
    players: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top games by hero damage per 1,000 net worth, weighted by teamfight participation."""
    detail_cols = ["net_worth", "hero_damage", "teamfight_participation_pct"]
    return _rank_games(_with_impact_score(players), detail_cols, "impact_score", limit)


def build_all_leaderboards(
    players: DataFrame, matches: DataFrame, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Union all six leaderboards under one schema: ``board``, ``rank``, the player and career keys, and ``value``."""
    key_cols = [*PLAYER_KEY, *CAREER_KEY]
    careers = aggregate_careers(players).withColumns(
        {name: F.lit(None).cast("long") for name in PLAYER_KEY}
    )
    players_with_duration = with_match_duration(players, matches)
    board_specs = {
        "top_kills": (careers, F.col("kills")),
        "teamfight_participation": (
            careers,
            _to_percent("avg_teamfight_participation"),
        ),
        "highest_net_worth": (players_with_duration, F.col("net_worth")),
        "net_worth_per_minute": (players_with_duration, F.col("net_worth_per_min")),
        "damage_per_net_worth": (
            _with_damage_efficiency(players),
            F.col("hero_damage_per_1k_net_worth"),
        ),
        "low_economy_impact": (_with_impact_score(players), F.col("impact_score")),
    }

    def build_leaderboard(name: str, df: DataFrame, metric: Column) -> DataFrame:
        entries = df.select(*key_cols, metric.cast("double").alias("value"))
        return top_n(entries, ranking_order("value", *key_cols), limit).select(
            F.lit(name).alias("board"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        [build_leaderboard(name, *spec) for name, spec in board_specs.items()],
    )
