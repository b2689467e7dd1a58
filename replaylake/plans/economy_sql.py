"""DuckDB reference queries for the economy jobs."""

from replaylake.plans.common_sql import (
    DOCUMENTS_CTE,
    GAMEPLAY_CTE,
    SNAPSHOTS_CTE,
    rounded,
)


def _radiant_lead_sql(measure: str) -> str:
    return f"""
    CASE WHEN count({measure}) FILTER (is_radiant) = 5 AND count({measure}) FILTER (NOT is_radiant) = 5
        THEN sum({measure}) FILTER (is_radiant) - sum({measure}) FILTER (NOT is_radiant) END::BIGINT"""


PLAYER_ECONOMY_REPORT = f"""
WITH {SNAPSHOTS_CTE}
SELECT match_id, player_id, minute, {rounded("game_time_seconds")} AS game_second,
    net_worth, net_worth - lag(net_worth) OVER player AS net_worth_gained,
    xp, xp - lag(xp) OVER player AS xp_gained, {rounded("x")} AS x, {rounded("y")} AS y
FROM snapshots WINDOW player AS (PARTITION BY match_id, player_id ORDER BY minute)
"""

BEST_ECONOMY_MINUTES = f"""
SELECT match_id, player_id,
    row_number() OVER (PARTITION BY match_id, player_id ORDER BY net_worth_gained DESC, minute)::INT AS rank,
    minute, net_worth_gained, net_worth, x, y
FROM ({PLAYER_ECONOMY_REPORT}) WHERE net_worth_gained NOTNULL QUALIFY rank <= 10
"""

PLAYER_SAMPLE_SPANS = """
SELECT match_id, player_id, account_id, player_name, hero_name, is_radiant,
    min(game_time_seconds) AS first_second, max(game_time_seconds) AS last_second, count(*) AS samples
FROM player_timeseries GROUP BY ALL
"""

REQUESTED_PLAYER_SAMPLES = """
SELECT request_id, player_id, sample_index, match_id, game_time_seconds, x, y, net_worth,
    net_worth - lag(net_worth) OVER (PARTITION BY request_id, player_id ORDER BY sample_index)
        AS net_worth_delta
FROM player_requests JOIN player_timeseries USING (match_id, player_name)
WHERE game_time_seconds >= 0
"""

DELTA_STATS = f"""
WITH {GAMEPLAY_CTE},
counts AS (
    SELECT match_id, player_id, count(*) AS snapshots, count(*) FILTER (delta > 0) AS positive_snapshots,
        count(*) FILTER (delta = 0) AS zero_snapshots, count(*) FILTER (delta < 0) AS negative_snapshots,
        sum(greatest(delta, 0))::BIGINT AS total_positive_growth
    FROM gameplay WHERE previous NOTNULL GROUP BY ALL
)
SELECT * REPLACE (coalesce(snapshots, 0) AS snapshots)
FROM (SELECT DISTINCT match_id, player_id FROM player_timeseries) LEFT JOIN counts USING (match_id, player_id)
"""

TEAM_ADVANTAGE_TIMELINE = f"""
WITH {SNAPSHOTS_CTE},
leads AS (
    SELECT match_id, minute, count(*) FILTER (is_radiant) AS radiant_players,
        count(*) FILTER (NOT is_radiant) AS dire_players, {_radiant_lead_sql("net_worth")} AS net_worth_lead,
        {_radiant_lead_sql("xp")} AS xp_lead
    FROM snapshots GROUP BY 1, 2
)
SELECT leads.*, leads.net_worth_lead - earlier.net_worth_lead AS lead_change
FROM leads LEFT JOIN leads earlier ON earlier.match_id = leads.match_id AND earlier.minute = leads.minute - 1
"""

COMEBACK_MATCHES = f"""
WITH margins AS (
    SELECT match_id, radiant_win, minute, if(radiant_win, net_worth_lead, -net_worth_lead) AS margin,
        sign(margin) <> lag(sign(margin)) OVER (PARTITION BY match_id ORDER BY minute) AS flipped
    FROM ({TEAM_ADVANTAGE_TIMELINE}) JOIN silver_match USING (match_id)
    WHERE radiant_win NOTNULL AND net_worth_lead <> 0
)
SELECT match_id, radiant_win, -min(margin) AS max_deficit,
    first(minute ORDER BY margin, minute) AS deficit_minute, count(*) FILTER (margin < 0) AS minutes_behind,
    count(*) FILTER (flipped) AS lead_changes
FROM margins GROUP BY ALL HAVING min(margin) < 0
"""

TEAMFIGHT_ECONOMY = f"""
WITH {DOCUMENTS_CTE},
fights AS (
    SELECT DISTINCT match_id, (fight ->> 'start')::BIGINT AS fight_start, (fight ->> 'end')::BIGINT AS fight_end
    FROM (SELECT match_id, unnest(json_extract(payload, '$.teamfights[*]')) AS fight FROM first_documents)
),
fighters AS (
    SELECT match_id, fight_start, fight_end, player_id, count(*) AS samples,
        last(net_worth ORDER BY sample_index) - first(net_worth ORDER BY sample_index) AS gain,
        last(is_radiant ORDER BY sample_index) AS radiant
    FROM fights JOIN player_timeseries USING (match_id)
    WHERE net_worth NOTNULL AND game_time_seconds BETWEEN fight_start AND fight_end
    GROUP BY ALL
)
SELECT match_id, fight_start, fight_end, sum(samples)::BIGINT AS samples, count(*) AS players,
    sum(if(radiant, gain, 0))::BIGINT AS radiant_gain, sum(if(NOT radiant, gain, 0))::BIGINT AS dire_gain
FROM fighters GROUP BY ALL
"""

ECONOMY_AGAINST_HERO_NORM = f"""
WITH {SNAPSHOTS_CTE}
SELECT match_id, player_id, minute, hero_id, net_worth, count(*) OVER same AS peers,
    median(net_worth) OVER same AS median_net_worth,
    percent_rank() OVER (same ORDER BY net_worth) AS percentile
FROM snapshots WHERE net_worth NOTNULL WINDOW same AS (PARTITION BY hero_id, minute)
"""

NET_WORTHS_BY_PHASE = """
SELECT hero_id, floor(game_time_seconds / 300), list(net_worth ORDER BY net_worth)
FROM player_timeseries WHERE game_time_seconds >= 0 AND net_worth NOTNULL GROUP BY ALL
"""
