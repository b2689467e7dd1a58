"""DuckDB SQL reference queries for the inspection jobs."""

from replaylake.plans.common_sql import PARSES_CTE, nan_to_null, rounded

PLAYER_INSPECTION_REPORT = f"""
WITH {PARSES_CTE},
hits AS (
    SELECT request_id, lower(e.player_name) = lower(r.player_name) AS equal, e.*
    FROM player_requests r JOIN entries e
        ON e.is_latest AND e.requested_match_id = r.match_id AND e.match_id = r.match_id
    WHERE e.player_name <> '' AND contains(lower(e.player_name), lower(r.player_name))
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY equal DESC, roster_index) = 1
)
SELECT request_id,
    CASE WHEN p.parse_id ISNULL THEN 'no_parse' WHEN p.match_id IS DISTINCT FROM r.match_id THEN 'id_mismatch'
        WHEN equal THEN 'exact' WHEN NOT equal THEN 'partial' ELSE 'not_found' END AS status,
    CASE WHEN status = 'not_found'
        THEN coalesce(array_to_string([coalesce(e.player_name, '') FOR e IN players], ', '), '')
    END AS available_players,
    player_id, h.player_name, account_id, steam_id, hero_name, team, is_radiant, win, kills, deaths, assists,
    {nan_to_null("kda")} AS kda, last_hits, denies, net_worth, level, hero_damage, hero_healing, tower_damage,
    {nan_to_null("teamfight_participation")} AS teamfight_participation, lane_role,
    {nan_to_null("lane_efficiency_pct")} AS lane_efficiency_pct, buyback_count, rune_pickups, obs_placed,
    sen_placed
FROM player_requests r
LEFT JOIN parses p ON p.is_latest AND p.requested_match_id = r.match_id
LEFT JOIN hits h USING (request_id)
"""

SERIES_PROFILE = f"""
WITH {PARSES_CTE},
lists AS (
    SELECT requested_match_id, roster_index, unnest(['gold_t', 'xp_t', 'net_worth_t']) AS series, player_id,
        unnest([gold_t, xp_t, net_worth_t]) AS items
    FROM entries WHERE is_latest
)
SELECT * EXCLUDE (items), len(items)::INT AS entries, list_min(items) AS min_value,
    list_max(items) AS max_value, items[1] AS first_value, items[len(items) // 2 + 1] AS middle_value,
    items[-1] AS last_value
FROM lists
"""

SERIES_CHECKPOINTS = f"""
WITH {PARSES_CTE},
points AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS step, unnest([0, n // 4, n // 2, 3 * n // 4, n - 1]) + 1 AS i
    FROM (SELECT *, aligned_length AS n FROM entries WHERE is_latest AND aligned_length > 0)
)
SELECT requested_match_id, roster_index, step AS checkpoint, player_id, i - 1 AS sample_index,
    position_log[i].tick AS tick, position_log[i].tick - game_start_tick AS relative_tick,
    {rounded(nan_to_null("position_log[i].x"))} AS x, {rounded(nan_to_null("position_log[i].y"))} AS y,
    net_worth_t[i] AS net_worth, xp_t[i] AS xp
FROM points
"""

MATCH_CONTEXT_TICK_RATE = f"""
WITH {PARSES_CTE}
SELECT requested_match_id, {rounded(nan_to_null("duration_minutes"))} AS match_minutes, radiant_team_name,
    dire_team_name, radiant_score || ' - ' || dire_score AS score, radiant_win,
    game_end_tick - game_start_tick AS tick_span,
    CASE WHEN {nan_to_null("duration_seconds")} > 0 THEN {rounded("tick_span / duration_seconds", 4)} END
        AS estimated_ticks_per_second
FROM parses WHERE is_latest
"""
