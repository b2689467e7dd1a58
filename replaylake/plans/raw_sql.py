"""DuckDB SQL equivalents of the raw layer jobs."""

from replaylake.plans.common_sql import DOCUMENTS_CTE

RAW_MATCH_ARCHIVE = f"""
WITH {DOCUMENTS_CTE}
SELECT match_id, min(fetch_id) FILTER (payload NOTNULL) AS stored_fetch_id,
    sha256(arg_min(payload, fetch_id)) AS payload_sha256,
    greatest(count(payload) - 1, 0) AS ignored_fetches, count(*) - count(payload) AS failed_fetches
FROM fetches GROUP BY 1
"""

RAW_MATCH_REFRESH = f"""
WITH {DOCUMENTS_CTE},
history AS (
    SELECT match_id, max(fetch_id) AS stored_fetch_id, count(*) AS usable,
        arg_min(payload, fetch_id) AS earliest, arg_max(payload, fetch_id) AS latest
    FROM fetches WHERE payload NOTNULL GROUP BY 1
)
SELECT match_id, stored_fetch_id, nullif(latest ->> 'replay_url', '') AS replay_url,
    CASE WHEN usable = 1 THEN 'kept' WHEN earliest = latest THEN 'unchanged' ELSE 'replaced' END AS action,
    replay_url NOTNULL AND nullif(earliest ->> 'replay_url', '') ISNULL AS url_gained
FROM history
"""

REPLAY_URLS = f"""
WITH {DOCUMENTS_CTE}
SELECT match_id, fetch_id, replay_url,
    CASE WHEN fetch_id ISNULL THEN 'no_document' WHEN replay_url ISNULL THEN 'no_url' END AS error
FROM (SELECT DISTINCT match_id FROM fetches) LEFT JOIN first_documents USING (match_id)
"""

REPLAY_FILE_INVENTORY = r"""
SELECT path, split_part(path, '/', 1) AS layer, regexp_extract(path, '[0-9]+')::BIGINT AS match_id,
    octet_length(content) AS size_bytes, printf('%.2f MB', size_bytes / 1048576) AS size_text,
    array_to_string(regexp_extract_all(lower(hex(content))[:8], '..'), ' ') AS magic,
    CASE WHEN layer = 'staging' THEN NULL WHEN magic LIKE '42 5a 68%' THEN 'bzip2'
        WHEN magic = '28 b5 2f fd' THEN 'zstd' ELSE 'unknown' END AS codec
FROM replay_files
WHERE octet_length(content) > 0 AND (
    regexp_full_match(path, 'raw/replays/(0|[1-9][0-9]{0,17})\.dem\.bz2')
    OR regexp_full_match(path, 'staging/replays/(0|[1-9][0-9]{0,17})\.dem'))
"""

REPLAY_DOWNLOAD = f"""
WITH RECURSIVE answers AS (
    SELECT *, status IN (301, 302, 303, 307, 308) AND location <> '' AS redirects
    FROM replay_answers WHERE status NOTNULL AND (wait_seconds > 120 AND NOT isnan(wait_seconds)) IS NOT TRUE
),
wanted AS (
    SELECT match_id, replay_url, content FROM ({REPLAY_URLS})
    LEFT JOIN replay_files ON path = 'raw/replays/' || match_id || '.dem.bz2' AND octet_length(content) > 0
),
requests AS (
    SELECT match_id, replay_url AS url, 0 AS hops FROM wanted WHERE replay_url NOTNULL AND content ISNULL
    UNION ALL
    SELECT match_id, location, hops + 1 FROM requests JOIN answers USING (url) WHERE redirects AND hops < 30
),
judged AS (
    SELECT *, CASE
        WHEN replay_url ISNULL THEN 'no_url' WHEN content NOTNULL THEN 'present' WHEN status ISNULL THEN 'no_answer'
        WHEN redirects THEN 'too_many_redirects' WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN coalesce(octet_length(body), 0) < content_length THEN 'cut_off'
        WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty' ELSE 'downloaded' END AS outcome,
        CASE outcome WHEN 'present' THEN content WHEN 'downloaded' THEN body END AS file
    FROM wanted LEFT JOIN (SELECT match_id, arg_max(url, hops) AS url FROM requests GROUP BY match_id) USING (match_id)
    LEFT JOIN answers USING (url)
)
SELECT match_id, replay_url, outcome, url AS final_url, status AS http_status, octet_length(file) AS size_bytes,
    sha256(file) AS sha256
FROM judged
"""
