"""DuckDB reference queries for the camp jobs, using a cross join of samples and camps."""

from replaylake.plans.common_sql import GAMEPLAY_CTE, rounded


def _round_half_even(value: str) -> str:
    return f"round_even(({value}) * 100, 0) / 100"


_CAMPED = f"""{GAMEPLAY_CTE},
zones AS (SELECT unnest(camps) AS camp, generate_subscripts(camps, 1) AS place FROM camp_catalog),
offsets AS (
    SELECT match_id, player_id, sample_index, camp.id AS camp_id, camp.type AS camp_type, place,
        x - camp.center.x AS dx, y - camp.center.y AS dy, camp.zone.rx AS rx, camp.zone.ry AS ry
    FROM gameplay, zones WHERE rx > 0 AND ry > 0
),
hits AS (
    SELECT match_id, player_id, sample_index, camp_id, camp_type FROM offsets
    WHERE (dx / rx) * (dx / rx) + (dy / ry) * (dy / ry) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY match_id, player_id, sample_index ORDER BY sqrt(dx * dx + dy * dy), place) = 1
),
camped AS (
    SELECT *, greatest(delta, 0) AS gain, camp_id NOTNULL AND camp_type NOTNULL AS described
    FROM gameplay LEFT JOIN hits USING (match_id, player_id, sample_index)
)"""

_RECORDING = (
    "WINDOW recording AS (PARTITION BY match_id, player_id ORDER BY sample_index)"
)

ASSIGN_CAMPS = f"""
WITH {_CAMPED}
SELECT match_id, player_id, sample_index, game_time_seconds, x, y, net_worth, delta AS net_worth_delta,
    camp_id, camp_type
FROM camped
"""

CAMP_ECONOMY_REPORT = f"""
WITH {_CAMPED}
SELECT match_id, player_id,
    row_number() OVER (PARTITION BY match_id, player_id ORDER BY sum(gain) DESC, camp_id, camp_type)::INT
        AS rank,
    camp_id, camp_type, count(*) AS seconds_near_camp, sum(gain)::BIGINT AS positive_nw_growth,
    {_round_half_even("sum(gain) / count(*)")} AS nw_growth_per_second, max(gain) AS max_positive_delta,
    {_round_half_even("min(game_time_seconds) / 60")} AS first_minute,
    {_round_half_even("max(game_time_seconds) / 60")} AS last_minute
FROM camped WHERE described GROUP BY match_id, player_id, camp_id, camp_type QUALIFY rank <= 20
"""

CAMP_CONTRIBUTION = f"""
WITH {_CAMPED},
totals AS (
    SELECT match_id, player_id, (SELECT len(camps) FROM camp_catalog) AS camps_loaded,
        count(*) AS gameplay_snapshots, count(camp_id) AS snapshots_near_camp,
        CASE WHEN bool_or(described) THEN sum(gain) END::BIGINT AS total_positive_growth,
        (sum(gain) FILTER (described))::BIGINT AS camp_positive_growth
    FROM camped GROUP BY 1, 2
)
SELECT *, if(total_positive_growth = 0, 0, {rounded("camp_positive_growth / total_positive_growth * 100")})
    AS camp_share_pct
FROM totals
"""

CAMP_VISITS = f"""
WITH {_CAMPED},
runs AS (
    SELECT *, row_number() OVER recording
        - row_number() OVER (PARTITION BY match_id, player_id, camp_id ORDER BY sample_index) AS run
    FROM camped {_RECORDING}
)
SELECT match_id, player_id,
    row_number() OVER (PARTITION BY match_id, player_id ORDER BY min(sample_index))::INT AS visit_number,
    camp_id, count(*) AS samples, min(game_time_seconds) AS first_second,
    max(game_time_seconds) AS last_second, sum(gain)::BIGINT AS positive_nw_growth
FROM runs WHERE camp_id NOTNULL GROUP BY match_id, player_id, camp_id, run
"""

CAMP_ROUTES = f"""
WITH {_CAMPED},
stops AS (
    FROM camped WHERE camp_id NOTNULL {_RECORDING} QUALIFY camp_id IS DISTINCT FROM lag(camp_id) OVER recording
),
walks AS (
    SELECT hero_id, match_id, camp_id AS first_camp_id, lead(camp_id) OVER recording AS second_camp_id,
        lead(camp_id, 2) OVER recording AS third_camp_id
    FROM stops {_RECORDING} QUALIFY lead(game_time_seconds, 2) OVER recording - game_time_seconds <= 300
)
SELECT hero_id,
    row_number() OVER (
        PARTITION BY hero_id ORDER BY count(*) DESC, first_camp_id, second_camp_id, third_camp_id
    )::INT AS rank,
    first_camp_id, second_camp_id, third_camp_id, count(*) AS routes, count(DISTINCT match_id) AS games
FROM walks GROUP BY hero_id, first_camp_id, second_camp_id, third_camp_id QUALIFY rank <= 10
"""
