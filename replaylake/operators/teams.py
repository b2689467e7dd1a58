"""Side and team analytics: win rates by side, hero reliance, draft responses and ward advantage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaylake.functions.sides import has_two_teams, radiant_lead
from replaylake.operators.documents import DIRE, RADIANT
from replaylake.operators.ranking import ranking_order, top_n_per_group
from replaylake.operators.series import with_previous_id


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Return the matches with a known winner."""
    return matches.filter(F.col("radiant_win").isNotNull())


def build_lineups(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return decided matches with each side's distinct heroes as ``radiant_heroes`` and ``dire_heroes``.

    The collected sets are bounded by the size of the hero pool, even if a match has many duplicate rows.
    """
    is_radiant = F.col("is_radiant")
    hero_id = F.col("hero_id")
    heroes_by_match = (
        players.filter(is_radiant.isNotNull())
        .groupBy("match_id")
        .agg(
            F.sort_array(F.collect_set(F.when(is_radiant, hero_id))).alias(
                "radiant_heroes"
            ),
            F.sort_array(F.collect_set(F.when(~is_radiant, hero_id))).alias(
                "dire_heroes"
            ),
        )
    )
    return heroes_by_match.join(filter_decided_matches(matches), "match_id")


def explode_lineup_sides(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Explode :func:`build_lineups` into one row per non-empty side, with its team, heroes, opponents and result."""
    side_structs = [
        F.struct(
            F.col(f"{side}_team_id").alias("team_id"),
            F.col(f"{side}_heroes").alias("heroes"),
            F.col(f"{opponent}_heroes").alias("opponents"),
            (F.col("radiant_win") == (side == "radiant")).alias("won"),
        )
        for side, opponent in (("radiant", "dire"), ("dire", "radiant"))
    ]
    return (
        build_lineups(players, matches)
        .select(F.inline(F.array(*side_structs)))
        .filter(F.array_size("heroes") > 0)
    )


def compute_side_advantage(matches: DataFrame) -> DataFrame:
    """Compute Radiant's win rate per league and overall, with its z-score against a 50% win rate."""
    games = F.count("*")
    wins = F.count_if("radiant_win")
    return (
        filter_decided_matches(matches)
        .rollup("league_id")
        .agg(
            F.when(F.grouping("league_id") == 1, "all")
            .otherwise("league")
            .alias("scope"),
            games.alias("games"),
            wins.alias("radiant_wins"),
            (wins / games).alias("radiant_win_rate"),
            ((2 * wins - games) / F.sqrt(games)).alias("z_score"),
        )
        .select(
            "scope", "league_id", "games", "radiant_wins", "radiant_win_rate", "z_score"
        )
    )


def compute_team_hero_reliance(
    players: DataFrame, matches: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each team's most played heroes, with the team's win rate with and without each hero."""
    hero_id = F.col("hero_id")
    games = F.col("games_with")
    wins = F.col("wins_with")
    team_window = Window.partitionBy("team_id")
    # Append a null hero to every game so that the same aggregation also produces the team's totals.
    hero_counts = (
        explode_lineup_sides(players, matches)
        .filter(F.col("team_id") != 0)
        .select(
            "team_id",
            "won",
            F.explode(F.array_append("heroes", F.lit(None))).alias("hero_id"),
        )
        .groupBy("team_id", "hero_id")
        .agg(F.count("*").alias("games_with"), F.count_if("won").alias("wins_with"))
        .withColumns(
            {
                "team_games": F.max(games).over(team_window),
                "team_wins": F.max(wins).over(team_window),
            }
        )
        .filter(hero_id.isNotNull())
    )
    return top_n_per_group(
        hero_counts, ["team_id"], ranking_order(games, "hero_id"), top_n
    ).select(
        "team_id",
        "rank",
        hero_id,
        "team_games",
        games,
        (wins / games).alias("win_rate_with"),
        F.try_divide(F.col("team_wins") - wins, F.col("team_games") - games).alias(
            "win_rate_without"
        ),
    )


def compute_rematch_responses(drafts: DataFrame, matches: DataFrame) -> DataFrame:
    """Count, per winning hero, how often the losing team banned, picked or ignored it in the next rematch."""
    radiant_id = F.col("radiant_team_id")
    dire_id = F.col("dire_team_id")
    pair_key = ["low_team_id", "high_team_id"]
    games = (
        matches.filter(has_two_teams())
        .join(drafts.select("match_id").distinct(), "match_id", "left_semi")
        .select("match_id", "radiant_win", radiant_id, dire_id)
    )
    matchups = games.select(
        "match_id", F.least(radiant_id, dire_id), F.greatest(radiant_id, dire_id)
    ).toDF("match_id", *pair_key)
    rematches = with_previous_id(matchups, pair_key, "match_id")

    is_radiant = F.col("team") == RADIANT
    draft_actions = (
        drafts.drop("radiant_win")
        .filter(F.col("team").isin(RADIANT, DIRE))
        .join(games, "match_id")
    )
    winning_picks = draft_actions.filter(
        F.col("is_pick") & (is_radiant == F.col("radiant_win"))
    ).select(
        F.col("match_id").alias("previous_match_id"),
        "hero_id",
        F.when(is_radiant, dire_id).otherwise(radiant_id).alias("team_id"),
    )
    responses = draft_actions.groupBy(
        "match_id",
        "hero_id",
        F.when(is_radiant, radiant_id).otherwise(dire_id).alias("team_id"),
    ).agg(F.bool_and("is_pick").alias("taken"))
    is_picked = F.col("taken")
    return (
        winning_picks.distinct()
        .join(rematches, "previous_match_id")
        .join(responses, ["match_id", "hero_id", "team_id"], "left")
        .groupBy("hero_id")
        .agg(
            F.count("*").alias("rematches"),
            F.count_if(~is_picked).alias("banned"),
            F.count_if(is_picked).alias("taken"),
            F.count_if(is_picked.isNull()).alias("ignored"),
            (F.count(is_picked) / F.count("*")).alias("response_rate"),
        )
    )


def compute_ward_advantage(
    players: DataFrame, matches: DataFrame, bin_width: int = 5
) -> DataFrame:
    """Compute the win rate of the side that placed more wards, by ward type and binned lead size."""
    ward_columns = {"observer": "obs_placed", "sentry": "sen_placed"}
    lead = F.col("lead")
    games = F.count("*")
    wins = F.count_if((lead > 0) == F.col("radiant_win"))
    return (
        players.groupBy("match_id")
        .agg(
            *[
                radiant_lead(column).alias(ward_type)
                for ward_type, column in ward_columns.items()
            ]
        )
        .join(filter_decided_matches(matches), "match_id")
        .unpivot("radiant_win", list(ward_columns), "ward", "lead")
        .filter(lead != 0)
        .groupBy(
            "ward",
            (F.floor((F.abs(lead) - 1) / bin_width) * bin_width + 1).alias(
                "least_lead"
            ),
        )
        .agg(
            games.alias("games"),
            wins.alias("leader_wins"),
            (wins / games).alias("leader_win_rate"),
        )
    )
