"""DuckDB SQL equivalents of the data quality jobs."""

from replaylake.plans.common_sql import (
    DOCUMENTS_CTE,
    PARSES_CTE,
    STORED_CTE,
    nan_to_null,
)

MATCH_VALIDATION_FINDINGS = f"""
WITH {PARSES_CTE},
offences (parse_id, rule, severity, n) AS (
    SELECT parse_id, 'match_id_mismatch', 'error', 1
        FROM parses WHERE match_id IS DISTINCT FROM requested_match_id
    UNION ALL SELECT parse_id, 'null_match_id', 'error', 1 FROM parses WHERE match_id ISNULL
    UNION ALL SELECT parse_id, 'player_count', 'error', coalesce(len(players), 0) AS n FROM parses WHERE n <> 10
    UNION ALL SELECT parse_id, 'null_hero_id', 'error', 1 FROM entries WHERE hero_id ISNULL
    UNION ALL SELECT parse_id, 'null_radiant_win', 'warning', 1 FROM parses WHERE radiant_win ISNULL
    UNION ALL SELECT parse_id, 'null_duration_seconds', 'warning', 1
        FROM parses WHERE {nan_to_null("duration_seconds")} ISNULL
    UNION ALL SELECT parse_id, 'null_account_id', 'warning', 1 FROM entries WHERE account_id ISNULL
    UNION ALL SELECT parse_id, 'lane_efficiency_range', 'note', 1
        FROM entries WHERE {nan_to_null("lane_efficiency_pct")} NOT BETWEEN 0 AND 100
)
SELECT parse_id, rule, requested_match_id, severity, sum(n)::BIGINT AS n
FROM offences JOIN parses USING (parse_id) GROUP BY ALL
"""

TIMESERIES_VALIDATION_FINDINGS = f"""
WITH {PARSES_CTE},
offences (parse_id, rule, severity, n) AS (
    SELECT parse_id, 'no_samples', 'error', 0 FROM parses ANTI JOIN parsed_samples USING (parse_id)
    UNION ALL SELECT parse_id, 'sampled_players', 'error', count(DISTINCT player_id) AS n
        FROM parses LEFT JOIN parsed_samples USING (parse_id) GROUP BY 1 HAVING n <> 10
    UNION ALL SELECT parse_id, 'null_match_id', 'error', 1 FROM parsed_samples WHERE match_id ISNULL
    UNION ALL SELECT parse_id, 'null_game_start_tick', 'error', 1
        FROM parsed_samples WHERE game_start_tick ISNULL
    UNION ALL SELECT parse_id, 'null_player_id', 'error', 1 FROM parsed_samples WHERE player_id ISNULL
    UNION ALL SELECT parse_id, 'null_tick', 'error', 1 FROM parsed_samples WHERE place.tick ISNULL
    UNION ALL SELECT parse_id, 'duplicate_samples', 'error', count(*) - 1
        FROM parsed_samples GROUP BY parse_id, player_id, sample_index HAVING count(*) > 1
    UNION ALL SELECT parse_id, 'null_net_worth', 'warning', 1 FROM parsed_samples WHERE net_worth ISNULL
    UNION ALL SELECT parse_id, 'null_xp', 'warning', 1 FROM parsed_samples WHERE xp ISNULL
)
SELECT parse_id, rule, requested_match_id, severity, sum(n)::BIGINT AS n
FROM offences JOIN parses USING (parse_id) GROUP BY ALL
"""

SERIES_LENGTH_MISMATCHES = f"""
WITH {PARSES_CTE}
SELECT parse_id, roster_index, requested_match_id, player_id, player_name,
    len(position_log)::INT AS position_entries, len(net_worth_t)::INT AS net_worth_entries,
    len(xp_t)::INT AS xp_entries
FROM entries WHERE aligned_length ISNULL
"""

PUBLISH_GATE = f"""
WITH {PARSES_CTE},
verdicts AS (
    SELECT parse_id, requested_match_id, coalesce(len(players), 0) AS players_found,
        coalesce(sample_rows, 0) AS timeseries_rows, coalesce(sampled, 0) AS timeseries_players,
        CASE WHEN match_id IS DISTINCT FROM requested_match_id THEN 'match_id'
            WHEN parse_id IN (SELECT parse_id FROM entries WHERE aligned_length ISNULL) THEN 'series_length'
            WHEN game_start_tick ISNULL OR ticks < sample_rows THEN 'null_tick'
            WHEN players_found <> 10 THEN 'player_count'
            WHEN parse_id IN (SELECT parse_id FROM entries WHERE hero_id ISNULL) THEN 'null_hero_id'
            WHEN timeseries_players <> 10 THEN 'sampled_players' END AS reason
    FROM parses LEFT JOIN (
        SELECT parse_id, count(*) AS sample_rows, count(DISTINCT player_id) AS sampled,
            count(place.tick) AS ticks
        FROM parsed_samples GROUP BY 1
    ) USING (parse_id)
)
SELECT parse_id, requested_match_id, reason ISNULL AS accepted, reason, players_found, timeseries_rows,
    timeseries_players
FROM verdicts
"""

LANE_EFFICIENCY_OUTLIERS = f"""
SELECT match_id, player_id, player_name, hero_name, lane_efficiency_pct
FROM player_match WHERE {nan_to_null("lane_efficiency_pct")} NOT BETWEEN 0 AND 100
"""

SILVER_INTEGRITY_AUDIT = f"""
WITH {STORED_CTE},
last_samples AS (
    FROM player_timeseries QUALIFY sample_index = max(sample_index) OVER (PARTITION BY match_id, player_id)
),
offences (match_id, rule) AS (
    SELECT match_id, 'missing_match' FROM stored WHERE match_rows = 0
    UNION ALL SELECT match_id, 'missing_players' FROM stored WHERE player_rows = 0
    UNION ALL SELECT match_id, 'missing_samples' FROM stored WHERE sample_rows = 0
    UNION ALL SELECT match_id, 'null_player_id' FROM player_match WHERE player_id ISNULL
    UNION ALL SELECT match_id, 'repeated_player_id' FROM player_match WHERE player_id NOTNULL
        QUALIFY row_number() OVER (PARTITION BY match_id, player_id) > 1
    UNION ALL SELECT match_id, 'unknown_player'
        FROM last_samples ANTI JOIN player_match USING (match_id, player_id)
    UNION ALL SELECT match_id, 'final_net_worth' FROM last_samples s SEMI JOIN player_match p
        ON p.match_id = s.match_id AND p.player_id = s.player_id AND p.net_worth <> s.net_worth
)
SELECT match_id, rule, count(*) AS n FROM offences GROUP BY ALL
"""

DOCUMENT_SILVER_RECONCILIATION = f"""
WITH {DOCUMENTS_CTE},
pairs AS (
    SELECT match_id,
        unnest(['league_id', 'radiant_score', 'dire_score', 'radiant_win', 'duration_seconds']) AS field,
        unnest([(payload ->> 'leagueid')::DOUBLE, (payload ->> 'radiant_score')::DOUBLE,
            (payload ->> 'dire_score')::DOUBLE, (payload ->> 'radiant_win')::BOOLEAN::DOUBLE,
            (payload ->> 'duration')::DOUBLE]) AS document_value,
        unnest([league_id, radiant_score, dire_score, radiant_win::DOUBLE, duration_seconds]) AS silver_value
    FROM first_documents JOIN silver_match USING (match_id)
)
SELECT match_id, field, if(document_value + silver_value ISNULL, 'missing', 'different') AS finding,
    document_value, silver_value
FROM pairs
WHERE (document_value ISNULL) <> (silver_value ISNULL)
    OR abs(document_value - silver_value) > if(field = 'duration_seconds', 1, 0)
"""

TIMESERIES_PREVIEW = """
SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY player_id, sample_index)::INT AS position,
    player_id, player_name, hero_name, sample_index, tick, game_time_seconds, x, y, net_worth, xp
FROM player_timeseries QUALIFY position <= 10
"""

RECORDING_HEALTH = """
WITH steps AS (
    SELECT *, (tick - lag(tick) OVER (PARTITION BY match_id, player_id ORDER BY sample_index)) / 30 AS seconds
    FROM player_timeseries
)
SELECT match_id, player_id, count(*) AS samples, avg(seconds) FILTER (seconds > 0) AS seconds_per_sample,
    max(seconds) FILTER (seconds > 0) AS longest_gap_seconds, count(*) FILTER (seconds = 0) AS repeated_ticks,
    count(*) FILTER (seconds < 0) AS backward_ticks, count(*) - count(x + y) AS missing_positions,
    count(*) - count(net_worth) AS missing_net_worths, max(game_time_seconds) AS last_second,
    min(duration_seconds - game_time_seconds) AS seconds_before_match_end
FROM steps LEFT JOIN silver_match USING (match_id) GROUP BY 1, 2
"""

LANE_EFFICIENCY_FIT = """
WITH efficiencies AS (
    SELECT match_id, player_id, max(lane_efficiency_pct) AS efficiency FROM player_match
    WHERE lane_efficiency_pct NOTNULL GROUP BY ALL
),
snapshots AS (
    SELECT match_id, player_id, floor(game_time_seconds / 60)::INT AS minute, net_worth, xp FROM player_timeseries
    WHERE game_time_seconds >= 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, player_id, minute ORDER BY game_time_seconds DESC, sample_index DESC)
),
points AS (
    SELECT measure, minute, value, efficiency
    FROM (UNPIVOT snapshots ON net_worth, xp INTO NAME measure VALUE value)
    JOIN efficiencies USING (match_id, player_id)
),
lines AS (
    SELECT measure, minute, regr_slope(efficiency, value) AS slope, regr_intercept(efficiency, value) AS intercept,
        CASE WHEN count(DISTINCT efficiency) > 1 THEN corr(efficiency, value) END AS correlation
    FROM points GROUP BY measure, minute HAVING count(DISTINCT value) > 1
)
SELECT measure, minute, count(*) AS players, slope, intercept, correlation,
    count(*) FILTER (efficiency > 100) AS above_100,
    avg(intercept + slope * value) FILTER (efficiency > 100) AS above_100_predicted
FROM points LEFT JOIN lines USING (measure, minute) GROUP BY ALL
"""
