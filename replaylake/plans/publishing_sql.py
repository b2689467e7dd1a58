"""DuckDB SQL equivalents of the publishing jobs."""

from replaylake.plans.common_sql import PARSES_CTE, STORED_CTE, nan_to_null


def _table_changes_sql(table: str, rebuild_sql: str) -> str:
    return f"""(
    WITH {PARSES_CTE},
    published AS (SELECT match_id FROM valid_parses WHERE is_latest),
    built AS (
        SELECT COLUMNS(lambda name: name NOT IN ('requested_match_id', 'roster_index'))
        FROM ({rebuild_sql}) SEMI JOIN published USING (match_id)
    ),
    held AS (FROM {table} SEMI JOIN published USING (match_id))
    SELECT DISTINCT '{table}' AS table_name, match_id,
        (SELECT count(*) FROM held WHERE held.match_id = changed.match_id) AS stored_rows,
        (SELECT count(*) FROM built WHERE built.match_id = changed.match_id) AS rebuilt_rows
    FROM ((FROM built EXCEPT ALL FROM held) UNION ALL (FROM held EXCEPT ALL FROM built)) changed)"""


BUILD_MATCH = f"""
WITH {PARSES_CTE}
SELECT requested_match_id, match_id, leagueid AS league_id,
    {nan_to_null("duration_seconds")} AS duration_seconds, {nan_to_null("duration_minutes")} AS duration_minutes,
    pre_game_duration, radiant_team_id, radiant_team_name, radiant_team_tag, dire_team_id, dire_team_name,
    dire_team_tag, radiant_score, dire_score, radiant_win, first_blood_time, game_mode, game_start_tick,
    game_end_tick, tower_status_radiant, tower_status_dire, barracks_status_radiant, barracks_status_dire
FROM parses WHERE is_latest
"""

BUILD_PLAYER_MATCH = f"""
WITH {PARSES_CTE}
SELECT requested_match_id, roster_index, match_id, player_id, account_id, steam_id, player_name, team,
    is_radiant, hero_id, hero_name, win, kills, deaths, assists, {nan_to_null("kda")} AS kda, last_hits, denies,
    net_worth, level, hero_damage, hero_healing, tower_damage, buyback_count, rune_pickups, obs_placed,
    sen_placed, lane_role, {nan_to_null("lane_efficiency_pct")} AS lane_efficiency_pct,
    {nan_to_null("teamfight_participation")} AS teamfight_participation
FROM entries WHERE is_latest
"""

BUILD_PLAYER_TIMESERIES = f"""
WITH {PARSES_CTE}
SELECT match_id, player_id, account_id, player_name, hero_id, hero_name, is_radiant, sample_index, place.tick,
    (place.tick - game_start_tick) / 30 AS game_time_seconds, game_time_seconds / 60 AS game_time_minutes,
    {nan_to_null("place.x")} AS x, {nan_to_null("place.y")} AS y, net_worth, xp
FROM parsed_samples SEMI JOIN valid_parses USING (parse_id)
WHERE is_latest
"""

SILVER_INCREMENTAL_INGEST = f"""
WITH {PARSES_CTE}, {STORED_CTE}
SELECT p.requested_match_id AS match_id,
    CASE WHEN s.complete THEN 'skipped' WHEN v.parse_id ISNULL THEN 'rejected'
        WHEN s.match_id NOTNULL THEN 'repaired' ELSE 'inserted' END AS outcome,
    if(outcome IN ('skipped', 'rejected'), coalesce(s.match_rows, 0), 1) AS match_rows,
    if(outcome IN ('skipped', 'rejected'), coalesce(s.player_rows, 0), 10) AS player_rows,
    if(outcome IN ('skipped', 'rejected'), coalesce(s.sample_rows, 0), v.sample_rows) AS sample_rows,
    if(outcome IN ('skipped', 'rejected'), s.tower_damage, v.tower_damage) AS tower_damage
FROM parses p
LEFT JOIN valid_parses v ON v.parse_id = p.parse_id
LEFT JOIN stored s ON s.match_id = p.requested_match_id
WHERE p.is_latest
"""

SILVER_REBUILD = f"""
WITH {PARSES_CTE}, {STORED_CTE},
written AS (
    SELECT v.match_id, true AS rebuilt, game_end_tick, 10::BIGINT AS player_rows, sample_rows, tower_damage,
        sample_net_worth
    FROM valid_parses v JOIN parses USING (parse_id) WHERE v.is_latest
)
FROM written
UNION ALL
SELECT match_id, false, game_end_tick, player_rows, sample_rows, tower_damage, sample_net_worth
FROM stored ANTI JOIN written USING (match_id)
"""

REBUILD_PREVIEW = "\nUNION ALL\n".join(
    [
        _table_changes_sql(
            "silver_match", f"{BUILD_MATCH} AND match_id = requested_match_id"
        ),
        _table_changes_sql(
            "player_match", f"{BUILD_PLAYER_MATCH} AND match_id = requested_match_id"
        ),
        _table_changes_sql("player_timeseries", BUILD_PLAYER_TIMESERIES),
    ]
)
