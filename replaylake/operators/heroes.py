"""Hero statistics across all matches: performance, matchups, ability and item usage, and lineup anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.functions.display import hero_label
from replaylake.operators.ranking import ranking_order, top_n_per_group
from replaylake.operators.series import SeriesSpec, SeriesSet
from replaylake.operators.teams import explode_lineup_sides

USAGE_SOURCES = ("ability_uses", "item_uses", "damage_inflictor")

# Safe lane, mid lane, off lane and jungle.
LANE_ROLES = (1, 2, 3, 4)


def compute_hero_performance(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute picks, win rate, KDA and net worth per minute by hero and lane role."""
    minutes = F.col("duration_minutes")
    net_worth = F.col("net_worth")
    has_rate_inputs = minutes.isNotNull() & net_worth.isNotNull()
    return (
        players.join(
            matches.filter(minutes > 0).select("match_id", minutes), "match_id", "left"
        )
        .groupBy("hero_id", "lane_role", "hero_name")
        .agg(
            F.count("*").alias("picks"),
            F.count_if("win").alias("wins"),
            F.count("win").alias("results"),
            F.sum("kda").alias("kda"),
            F.count("kda").alias("rated"),
            F.sum(F.when(has_rate_inputs, net_worth)).alias("earned"),
            F.sum(F.when(has_rate_inputs, minutes)).alias("played"),
        )
        # Take min(hero_name) in a second aggregation: a string aggregate would force a SortAggregate over all rows.
        .groupBy("hero_id", "lane_role")
        .agg(
            hero_label(F.min("hero_name")).alias("hero"),
            F.sum("picks").alias("picks"),
            F.sum("wins").alias("wins"),
            F.try_divide(F.sum("wins"), F.sum("results")).alias("win_rate"),
            F.try_divide(F.sum("kda"), F.sum("rated")).alias("avg_kda"),
            F.try_divide(F.sum("earned"), F.sum("played")).alias("net_worth_per_min"),
        )
    )


def compute_hero_matchups(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each hero's games, wins and win rate with and against every other hero.

    Pairs are exploded from each side's small hero and opponent arrays and partially aggregated in the same task,
    so there is no self-join and only counts per hero pair are shuffled.
    """
    heroes_by_relation = F.create_map(
        F.lit("with"), F.col("heroes"), F.lit("against"), F.col("opponents")
    )
    games, wins = F.count("*"), F.count_if("won")
    return (
        explode_lineup_sides(players, matches)
        .select(
            "won", "heroes", F.explode(heroes_by_relation).alias("relation", "others")
        )
        .withColumn("hero_id", F.explode("heroes"))
        .withColumn("other_hero_id", F.explode("others"))
        .filter(F.col("hero_id") != F.col("other_hero_id"))
        .groupBy("hero_id", "other_hero_id", "relation")
        .agg(games.alias("games"), wins.alias("wins"), (wins / games).alias("win_rate"))
    )


def rank_hero_usage(entries: DataFrame, limit: int = 5) -> DataFrame:
    """Return each hero's top abilities, items and damage sources from parsed roster entries."""
    hero_entries = entries.filter(F.col("hero_id").isNotNull())
    sources = [
        F.struct(F.lit(name).alias("source"), F.col(name).alias("uses"))
        for name in USAGE_SOURCES
    ]
    totals = (
        hero_entries.select("hero_id", F.inline(F.array(*sources)))
        .select("hero_id", "source", F.explode("uses").alias("name", "amount"))
        .filter(F.col("amount").isNotNull())
        .groupBy("hero_id", "source", "name")
        .agg(F.sum("amount").alias("total"), F.count("*").alias("games_used"))
    )
    per_game = (F.col("total") / F.col("games")).alias("per_game")
    return (
        top_n_per_group(
            totals, ["hero_id", "source"], ranking_order("total", "name"), limit
        )
        .join(
            hero_entries.groupBy("hero_id").agg(F.count("*").alias("games")), "hero_id"
        )
        .select("hero_id", "source", "rank", "name", "total", "games_used", per_game)
    )


def unusual_lineups(players: DataFrame) -> DataFrame:
    """Score each side's lane roles by mean surprisal, given its heroes' roles in earlier matches.

    A hero's history is a running count per role, which avoids a self-join against earlier matches.
    """
    role = F.col("lane_role")

    def with_prior_counts(counts: DataFrame, spec: SeriesSpec) -> DataFrame:
        counts = spec.with_running_sums(
            counts, **{f"through_{lane}": F.col(f"now_{lane}") for lane in LANE_ROLES}
        )
        prior_counts = F.array(
            *[F.col(f"through_{lane}") - F.col(f"now_{lane}") for lane in LANE_ROLES]
        )
        return counts.select(
            "hero_id", "match_id", prior_counts.alias("earlier"), F.inline("picks")
        )

    valid_players = players.filter(F.isnotnull("is_radiant") & role.isin(*LANE_ROLES))
    games = valid_players.groupBy("hero_id", "match_id").agg(
        F.collect_set(F.struct("is_radiant", role)).alias("picks")
    )
    role_counts = {
        f"now_{lane}": F.expr(f"size(filter(picks, pick -> pick.lane_role = {lane}))")
        for lane in LANE_ROLES
    }
    picks = SeriesSet.by_count(valid_players, ["hero_id"], "match_id").apply(
        games.withColumns(role_counts), with_prior_counts
    )

    prior_in_role = F.element_at("earlier", role.cast("int"))
    prior_total = sum(F.element_at("earlier", lane) for lane in LANE_ROLES)
    probability = (prior_in_role + 1) / (prior_total + len(LANE_ROLES))
    least_likely_pick = F.min(F.struct(probability.alias("chance"), "hero_id", role))
    return picks.groupBy("match_id", "is_radiant").agg(
        F.count("*").alias("picks"),
        F.avg(-F.log2(probability)).alias("surprise"),
        F.count_if((prior_total > 0) & (prior_in_role == 0)).alias("new_roles"),
        *[
            least_likely_pick[name].alias(f"oddest_{name}")
            for name in ("hero_id", "lane_role", "chance")
        ],
    )
