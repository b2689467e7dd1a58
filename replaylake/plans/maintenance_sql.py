"""DuckDB SQL reference query for the control totals that compaction must preserve."""

SAMPLE_TOTALS_SQL = """
SELECT match_id, count(*) AS sample_rows, count(DISTINCT player_id) AS players, min(tick) AS first_tick,
    max(tick) AS last_tick, sum(net_worth)::BIGINT AS net_worth_sum
FROM player_timeseries GROUP BY 1
"""
