"""DuckDB reference queries for each stream's expected output once all input has been processed."""

from replaylake.plans.common_sql import PARSES_CTE, RESPONSES_CTE, SNAPSHOTS_CTE
from replaylake.plans.spatial_sql import SPATIAL_GROWTH

STREAM_MATCH_DISCOVERY = f"""
WITH {RESPONSES_CTE}
SELECT match_id, arg_max(league_id, response_id) AS league_id, min(response_id) AS first_response_id,
    max(response_id) AS last_response_id, count(DISTINCT response_id) AS responses,
    first(nullif(start_time, 0) ORDER BY response_id DESC, nullif(start_time, 0) DESC) AS start_time
FROM records WHERE match_id NOTNULL GROUP BY 1
"""

STREAM_SILVER_INGEST = f"""
WITH {PARSES_CTE},
verdicts AS (
    SELECT requested_match_id AS match_id, max(v.parse_id) AS stored_parse_id,
        count(*) - count(v.parse_id) AS rejected_parses
    FROM parses p LEFT JOIN valid_parses v ON v.parse_id = p.parse_id GROUP BY 1
)
SELECT verdicts.*, if(parse_id ISNULL, 0, 10)::BIGINT AS player_rows, coalesce(sample_rows, 0) AS sample_rows,
    tower_damage
FROM verdicts LEFT JOIN valid_parses ON parse_id = stored_parse_id
"""

STREAM_PLAYER_TOTALS = """
SELECT account_id, player_name, count(*) AS games, sum(kills)::BIGINT AS kills, sum(deaths)::BIGINT AS deaths,
    sum(assists)::BIGINT AS assists, avg(kda) AS avg_kda,
    avg(teamfight_participation) AS avg_teamfight_participation, max(net_worth) AS best_net_worth
FROM player_match GROUP BY 1, 2
"""

STREAM_MINUTE_SNAPSHOTS = f"""
WITH {SNAPSHOTS_CTE}
SELECT match_id, player_id, minute, samples, game_time_seconds AS game_second, net_worth, xp, x, y
FROM snapshots
"""

STREAM_SPATIAL_GROWTH = f"""
SELECT match_id, player_id, grid_x, grid_y, growth_events, total_nw_growth FROM ({SPATIAL_GROWTH})
"""
