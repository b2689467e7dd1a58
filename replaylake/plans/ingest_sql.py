"""DuckDB SQL reference queries for the ingest jobs.

SQL cannot decompress replays, so these queries use an ``is_intact(content)`` UDF that the caller must register.
"""

from replaylake.plans.common_sql import (
    DOCUMENTS_CTE,
    PARSES_CTE,
    RESPONSES_CTE,
    STORED_CTE,
)
from replaylake.plans.playoffs import OPENING_DAY


def _outcomes_sql(wanted: str, skip_first: bool) -> str:
    return f"""
    WITH {RESPONSES_CTE}, {DOCUMENTS_CTE}, {PARSES_CTE}, {STORED_CTE},
    files AS (FROM replay_files WHERE octet_length(content) > 0)
    SELECT w.match_id,
        CASE WHEN {skip_first} AND s.complete THEN 'skipped' WHEN replay_url ISNULL THEN 'no_url'
            WHEN download.path ISNULL THEN 'no_replay'
            WHEN staged.path ISNULL AND NOT is_intact(download.content) THEN 'bad_replay'
            WHEN s.complete THEN 'skipped' WHEN p.parse_id ISNULL THEN 'unparsed'
            WHEN v.parse_id ISNULL THEN 'rejected' ELSE 'published' END AS outcome,
        if(outcome = 'published', 1, coalesce(s.match_rows, 0)) AS match_rows,
        if(outcome = 'published', 10, coalesce(s.player_rows, 0)) AS player_rows,
        if(outcome = 'published', v.sample_rows, coalesce(s.sample_rows, 0)) AS sample_rows
    FROM (SELECT DISTINCT match_id FROM {wanted}) w
    LEFT JOIN stored s ON s.match_id = w.match_id
    LEFT JOIN first_documents d ON d.match_id = w.match_id
    LEFT JOIN files download ON download.path = 'raw/replays/' || w.match_id || '.dem.bz2'
    LEFT JOIN files staged ON staged.path = 'staging/replays/' || w.match_id || '.dem'
    LEFT JOIN parses p ON p.is_latest AND p.requested_match_id = w.match_id
    LEFT JOIN valid_parses v ON v.parse_id = p.parse_id"""


_LISTED_ON_THE_DAY = (
    f"listed WHERE match_id NOTNULL AND started::DATE = '{OPENING_DAY}'"
)

MATCH_INGEST = _outcomes_sql("match_documents", skip_first=False)

LEAGUE_DAY_INGEST = f"SELECT match_id, outcome, sample_rows FROM ({_outcomes_sql(_LISTED_ON_THE_DAY, skip_first=True)})"
