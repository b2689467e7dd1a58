"""DuckDB SQL reference queries for the player jobs. DuckDB sorts nulls last by default."""

from replaylake.plans.common_sql import rounded

_TIMED = "player_match JOIN silver_match USING (match_id)"
_FUNDED = "player_match WHERE net_worth > 0"
_FIGHTING = f"{_FUNDED} AND teamfight_participation NOTNULL"
_GAME = (
    "match_id, player_id, player_name, replace(hero_name, 'npc_dota_hero_', '') AS hero"
)
_MINUTES = f"{rounded('duration_minutes')} AS match_minutes"
_PARTICIPATION = rounded("avg(teamfight_participation) * 100")
_INCOME = rounded("net_worth / nullif(duration_minutes, 0)")
_DAMAGE = rounded("hero_damage / net_worth * 1000")
_IMPACT = rounded("hero_damage * teamfight_participation / net_worth * 1000")


def _top_ten_sql(rows: str, metric: str) -> str:
    """Build a query for the top ten rows by ``metric``, breaking ties on all columns in order."""
    rank_expr = f"row_number() OVER (ORDER BY {metric} DESC, entry)::INT AS rank"
    return f"SELECT {rank_expr}, * FROM ({rows}) entry QUALIFY rank <= 10"


def _career_leaderboard_sql(name: str, value_expr: str) -> str:
    subquery = f"""
    SELECT NULL::BIGINT AS match_id, NULL::BIGINT AS player_id, account_id, player_name, {value_expr} AS value
    FROM player_match GROUP BY account_id, player_name"""
    return f"SELECT '{name}' AS board, * FROM ({_top_ten_sql(subquery, 'value')})"


def _game_leaderboard_sql(name: str, value_expr: str, games: str) -> str:
    subquery = f"SELECT match_id, player_id, account_id, player_name, {value_expr} AS value FROM {games}"
    return f"SELECT '{name}' AS board, * FROM ({_top_ten_sql(subquery, 'value')})"


LEADERBOARD_REPORT = "\nUNION ALL\n".join(
    [
        _career_leaderboard_sql("top_kills", "sum(kills)::DOUBLE"),
        _career_leaderboard_sql("teamfight_participation", _PARTICIPATION),
        _game_leaderboard_sql("highest_net_worth", "net_worth::DOUBLE", _TIMED),
        _game_leaderboard_sql("net_worth_per_minute", _INCOME, _TIMED),
        _game_leaderboard_sql("damage_per_net_worth", _DAMAGE, _FUNDED),
        _game_leaderboard_sql("low_economy_impact", _IMPACT, _FIGHTING),
    ]
)

KILLS_BY_NAME = (
    "SELECT player_name, sum(kills)::BIGINT AS kills FROM player_match GROUP BY 1"
)

DATASET_SUMMARY = """
SELECT (SELECT count(*) FROM silver_match) AS matches, count(*) AS player_rows,
    count(DISTINCT account_id) AS unique_players
FROM player_match
"""

TOP_KILLS = _top_ten_sql(
    f"""
    SELECT account_id, player_name, count(*) AS games, sum(kills)::BIGINT AS kills,
        sum(deaths)::BIGINT AS deaths, sum(assists)::BIGINT AS assists, {rounded("avg(kda)")} AS avg_kda
    FROM player_match GROUP BY 1, 2""",
    "kills",
)

TOP_TEAMFIGHT_PARTICIPATION = _top_ten_sql(
    f"""
    SELECT account_id, player_name, count(*) AS games, {_PARTICIPATION} AS avg_teamfight_participation_pct,
        {rounded("min(teamfight_participation) * 100")} AS lowest_game_pct,
        {rounded("max(teamfight_participation) * 100")} AS highest_game_pct
    FROM player_match GROUP BY 1, 2""",
    "avg_teamfight_participation_pct",
)

HIGHEST_NET_WORTH = _top_ten_sql(
    f"SELECT {_GAME}, {_MINUTES}, net_worth FROM {_TIMED}", "net_worth"
)

NET_WORTH_PER_MINUTE = _top_ten_sql(
    f"SELECT {_GAME}, {_MINUTES}, net_worth, {_INCOME} AS net_worth_per_min FROM {_TIMED}",
    "net_worth_per_min",
)

DAMAGE_PER_NET_WORTH = _top_ten_sql(
    f"SELECT {_GAME}, hero_damage, net_worth, {_DAMAGE} AS hero_damage_per_1k_net_worth FROM {_FUNDED}",
    "hero_damage_per_1k_net_worth",
)

LOW_ECONOMY_IMPACT = _top_ten_sql(
    f"""
    SELECT {_GAME}, net_worth, hero_damage,
        {rounded("teamfight_participation * 100")} AS teamfight_participation_pct, {_IMPACT} AS impact_score
    FROM {_FIGHTING}""",
    "impact_score",
)

PLAYER_FORM = """
WITH games AS (
    SELECT account_id, match_id, row_number() OVER (PARTITION BY account_id ORDER BY match_id) AS game_number,
        max(kda) AS kda, bool_or(win IS TRUE) AS won
    FROM player_match WHERE account_id NOTNULL GROUP BY 1, 2
),
form AS (
    SELECT *, avg(kda) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS previous_avg_kda,
        count(*) FILTER (NOT won) OVER career AS losses
    FROM games WINDOW career AS (PARTITION BY account_id ORDER BY match_id)
)
SELECT * EXCLUDE (losses),
    count(*) FILTER (won) OVER (PARTITION BY account_id, losses ORDER BY match_id) AS win_streak
FROM form
"""

UNUSUAL_PERFORMANCES = f"""
WITH paces AS (
    SELECT match_id, player_id, hero_id,
        unnest(['net_worth', 'hero_damage', 'tower_damage', 'last_hits']) AS metric,
        unnest([net_worth, hero_damage, tower_damage, last_hits]) / duration_minutes AS per_minute
    FROM {_TIMED} WHERE duration_minutes > 0
),
norms AS (
    SELECT hero_id, metric, avg(per_minute) AS hero_mean, stddev_samp(per_minute) AS spread
    FROM paces GROUP BY 1, 2 HAVING count(per_minute) >= 10 AND count(DISTINCT per_minute) > 1
)
SELECT paces.*, hero_mean, (per_minute - hero_mean) / spread AS z_score
FROM paces JOIN norms USING (hero_id, metric) WHERE abs(z_score) > 2.5
"""

EXACT_HEAD_COUNTS = """
SELECT scope, scope_id, count(*), count(DISTINCT account_id) FROM (
    SELECT unnest(['all', 'hero', 'league']) AS scope, unnest([NULL, hero_id, league_id]) AS scope_id,
        account_id
    FROM player_match LEFT JOIN silver_match USING (match_id)
) GROUP BY ALL
"""
