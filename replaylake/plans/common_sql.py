"""Shared CTEs and SQL expression helpers for the DuckDB reference queries."""


def rounded(value: str, places: int = 2) -> str:
    return f"round(({value})::DOUBLE * {10**places}) / {10**places}"


def nan_to_null(value: str) -> str:
    """Return a SQL expression that converts NaN to null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def safe_json_type(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) ELSE 'INVALID' END"


GAMEPLAY_CTE = """
gameplay AS (
    SELECT *, lag(net_worth) OVER recording AS previous, net_worth - lag(net_worth) OVER recording AS delta
    FROM player_timeseries
    WHERE game_time_seconds >= 0
    WINDOW recording AS (PARTITION BY match_id, player_id ORDER BY sample_index)
)"""

LOCATED_CTE = f"""{GAMEPLAY_CTE},
bounds AS (SELECT unnest(world_bounds) FROM map_constants),
located AS (
    SELECT *, (x - xmin) / (xmax - xmin) AS nx, (y - ymin) / (ymax - ymin) AS ny,
        coalesce(nx BETWEEN 0 AND 1 AND ny BETWEEN 0 AND 1, false) AS on_map
    FROM gameplay, bounds
)"""

SNAPSHOTS_CTE = """
snapshots AS (
    SELECT *, floor(game_time_seconds / 60)::INT AS minute,
        count(*) OVER (PARTITION BY match_id, player_id, minute) AS samples
    FROM player_timeseries
    WHERE game_time_seconds >= 0
    QUALIFY row_number() OVER (
        PARTITION BY match_id, player_id, minute ORDER BY game_time_seconds DESC, sample_index DESC) = 1
)"""

RESPONSES_CTE = f"""
responses AS (
    SELECT DISTINCT response_id, league_id, CASE WHEN {safe_json_type("body")} = 'ARRAY' THEN body END AS body
    FROM league_responses
),
records AS (
    SELECT response_id, league_id, position::INT AS position, record,
        (record ->> 'match_id')::BIGINT AS match_id, (record ->> 'start_time')::BIGINT AS start_time,
        (record ->> 'radiant_team_id')::BIGINT AS radiant_team_id,
        record ->> 'radiant_team_name' AS radiant_team_name,
        (record ->> 'dire_team_id')::BIGINT AS dire_team_id, record ->> 'dire_team_name' AS dire_team_name
    FROM (
        SELECT response_id, league_id, unnest(json_extract(body, '$[*]')) AS record,
            unnest(range(json_array_length(body)::BIGINT)) AS position
        FROM responses
    )
),
listings AS (SELECT league_id, max(response_id) AS response_id FROM responses WHERE body NOTNULL GROUP BY 1),
listed AS (
    SELECT *, make_timestamp(nullif(start_time, 0) * 1000000) AS started
    FROM records SEMI JOIN listings USING (response_id)
)"""

DOCUMENTS_CTE = f"""
fetches AS (
    SELECT DISTINCT fetch_id, match_id, CASE WHEN {safe_json_type("payload")} = 'OBJECT' THEN payload END AS payload
    FROM match_documents
),
first_documents AS (
    SELECT *, nullif(payload ->> 'replay_url', '') AS replay_url
    FROM fetches WHERE payload NOTNULL
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY match_id)
)"""

PARSES_CTE = """
parses AS (
    SELECT *, parse_id = max(parse_id) OVER (PARTITION BY requested_match_id) AS is_latest
    FROM parsed_matches
    QUALIFY row_number() OVER (PARTITION BY parse_id) = 1
),
entries AS (
    SELECT * EXCLUDE (entry), unnest(entry),
        CASE WHEN len(entry.position_log) = len(entry.net_worth_t) AND len(entry.net_worth_t) = len(entry.xp_t)
            THEN len(entry.xp_t) END AS aligned_length
    FROM (
        SELECT parse_id, requested_match_id, match_id, game_start_tick, is_latest, unnest(players) AS entry,
            (generate_subscripts(players, 1) - 1)::INT AS roster_index
        FROM parses
    )
),
parsed_samples AS (
    SELECT parse_id, requested_match_id, is_latest, match_id, game_start_tick, player_id, account_id,
        player_name, hero_id, hero_name, is_radiant, unnest(range(aligned_length)) AS sample_index,
        unnest(position_log) AS place, unnest(net_worth_t) AS net_worth, unnest(xp_t) AS xp
    FROM entries WHERE aligned_length NOTNULL
),
valid_parses AS (
    SELECT parse_id, match_id, is_latest, sum(aligned_length)::BIGINT AS sample_rows,
        sum(tower_damage)::BIGINT AS tower_damage, sum(list_sum(net_worth_t))::BIGINT AS sample_net_worth
    FROM entries
    WHERE match_id = requested_match_id AND game_start_tick NOTNULL
        AND parse_id NOT IN (SELECT parse_id FROM parsed_samples WHERE place.tick ISNULL)
    GROUP BY ALL
    HAVING count(*) = 10 AND count(DISTINCT player_id) = 10 AND count(hero_id) = 10
        AND count(*) FILTER (aligned_length > 0) = 10
)"""

STORED_CTE = """
stored AS (
    SELECT match_id, coalesce(match_rows, 0) AS match_rows, coalesce(player_rows, 0) AS player_rows,
        coalesce(sample_rows, 0) AS sample_rows, game_end_tick, tower_damage, sample_net_worth,
        match_rows * player_rows * sample_rows NOTNULL AS complete
    FROM (SELECT match_id, 1::BIGINT AS match_rows, game_end_tick FROM silver_match)
    FULL JOIN (
        SELECT match_id, count(*) AS player_rows, sum(tower_damage)::BIGINT AS tower_damage
        FROM player_match GROUP BY 1
    ) USING (match_id)
    FULL JOIN (
        SELECT match_id, count(*) AS sample_rows, sum(net_worth)::BIGINT AS sample_net_worth
        FROM player_timeseries GROUP BY 1
    ) USING (match_id)
)"""
