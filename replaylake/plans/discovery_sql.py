"""DuckDB reference queries for the discovery jobs."""

from replaylake.plans.common_sql import DOCUMENTS_CTE, RESPONSES_CTE
from replaylake.plans.playoffs import OPENING_DAY

SILVER_COMPLETENESS = r"""
SELECT split_part(split_part(path, '/', 3), '=', 2)::BIGINT AS match_id,
    bool_or(split_part(path, '/', 2) = 'match') AS has_match,
    bool_or(split_part(path, '/', 2) = 'player_match') AS has_player_match,
    bool_or(split_part(path, '/', 2) = 'player_timeseries') AS has_player_timeseries,
    count(*) = 3 AS ingested, sum(size_bytes)::BIGINT AS size_bytes
FROM silver_files
WHERE regexp_full_match(
    path, 'silver/(match|player_match|player_timeseries)/match_id=(0|[1-9][0-9]{0,17})/part-00000\.parquet')
GROUP BY 1
"""

INGESTED_MATCH_IDS = f"SELECT match_id FROM ({SILVER_COMPLETENESS}) WHERE ingested"

LEAGUE_DISCOVERY = f"""
WITH {RESPONSES_CTE}
SELECT league_id, match_id, started::DATE AS match_date,
    coalesce(strftime(started, '%Y-%m-%d %H:%M UTC'), 'Unknown') AS match_time,
    coalesce(nullif(radiant_team_name, ''), 'Team ' || nullif(radiant_team_id, 0), 'Unknown') AS radiant,
    coalesce(nullif(dire_team_name, ''), 'Team ' || nullif(dire_team_id, 0), 'Unknown') AS dire,
    if(match_id IN ({INGESTED_MATCH_IDS}), 'INGESTED', 'PENDING') AS status
FROM listed WHERE match_id NOTNULL
"""

LEAGUE_LISTING_SCAN = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, league_id,
    CASE WHEN body ISNULL THEN 'unreadable' WHEN position ISNULL THEN 'empty' ELSE 'ok' END AS status,
    match_id, start_time, radiant_team_id, radiant_team_name, dire_team_id, dire_team_name
FROM responses LEFT JOIN records USING (response_id, league_id)
"""

LEAGUE_FIELD_PROFILE = f"""
WITH {RESPONSES_CTE},
fields AS (
    SELECT league_id, records, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY league_id) AS records FROM listed)
)
SELECT league_id, field.key AS field, records, count(*) AS records_with_field,
    count(field.value) AS records_with_value
FROM fields GROUP BY 1, 2, 3
"""

DISCOVERY_COUNTS = f"""
WITH {RESPONSES_CTE}
SELECT league_id, count(position) AS total_matches,
    count(*) FILTER (started::DATE = '{OPENING_DAY}') AS selected_matches,
    count(match_id) FILTER (started::DATE = '{OPENING_DAY}' AND match_id NOT IN ({INGESTED_MATCH_IDS}))
        AS pending_matches
FROM listings LEFT JOIN listed USING (league_id)
GROUP BY 1
"""

PENDING_MATCHES = f"""
WITH {RESPONSES_CTE}
SELECT league_id, match_id, min(coalesce(start_time, 0)) AS start_time,
    row_number() OVER (PARTITION BY league_id ORDER BY min(coalesce(start_time, 0)), min(position))::INT
        AS queue_position
FROM listed
WHERE match_id NOTNULL AND match_id NOT IN ({INGESTED_MATCH_IDS})
GROUP BY 1, 2
"""

RESUME_PLAN = f"""
WITH {RESPONSES_CTE}, {DOCUMENTS_CTE}, files AS (SELECT path FROM replay_files WHERE octet_length(content) > 0)
SELECT DISTINCT match_id,
    match_id NOT IN (SELECT match_id FROM first_documents) AS need_metadata,
    'raw/replays/' || match_id || '.dem.bz2' NOT IN (FROM files) AS need_download,
    'staging/replays/' || match_id || '.dem' NOT IN (FROM files) AS need_decompress,
    match_id NOT IN ({INGESTED_MATCH_IDS}) AS need_silver
FROM listed WHERE match_id NOTNULL
"""

LISTING_CHANGES = f"""
WITH {RESPONSES_CTE},
polls AS (
    SELECT league_id, response_id, lag(response_id) OVER (PARTITION BY league_id ORDER BY response_id) AS previous
    FROM responses WHERE body NOTNULL QUALIFY previous NOTNULL
),
schedules AS (
    SELECT response_id AS listing, match_id, min(nullif(start_time, 0)) AS start_time
    FROM records WHERE match_id NOTNULL GROUP BY 1, 2
)
SELECT league_id, response_id, match_id,
    CASE WHEN earlier.listing ISNULL THEN 'added' WHEN later.listing ISNULL THEN 'withdrawn'
        WHEN earlier.start_time IS DISTINCT FROM later.start_time THEN 'rescheduled' END AS change,
    earlier.start_time AS previous_start_time, later.start_time
FROM (FROM polls JOIN schedules ON listing = previous) earlier
FULL JOIN (FROM polls JOIN schedules ON listing = response_id) later USING (league_id, response_id, match_id)
WHERE change NOTNULL
"""
