"""DuckDB SQL reference queries for the rows each supervised model must score, with their labels."""

MATCH_CHECKPOINTS_SQL = """
SELECT DISTINCT match_id, minute, match_id % 5 = 0 AS held_out, radiant_win
FROM player_timeseries JOIN silver_match USING (match_id), (VALUES (10), (20), (30)) marks (minute)
WHERE radiant_win NOTNULL AND game_time_seconds >= minute * 60
"""

DRAFTED_MATCHES_SQL = """
SELECT DISTINCT match_id, match_id % 5 = 0 AS held_out, radiant_win
FROM player_match JOIN silver_match USING (match_id) WHERE radiant_win NOTNULL AND is_radiant NOTNULL
"""

LANING_PLAYERS_SQL = """
SELECT match_id, player_id, match_id % 5 = 0 AS held_out,
    min(lane_role) FILTER (lane_role BETWEEN 1 AND 4) AS lane_role
FROM player_timeseries LEFT JOIN player_match USING (match_id, player_id)
WHERE game_time_seconds >= 0 AND game_time_seconds < 600 AND x NOTNULL AND y NOTNULL GROUP BY 1, 2
"""
