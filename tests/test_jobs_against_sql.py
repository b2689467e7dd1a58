"""Check that every job with a DuckDB reference query returns exactly the same rows as that query."""

from functools import partial

import pytest

from replaylake import streaming
from replaylake.operators import series
from replaylake.plans import (
    camps,
    camps_sql,
    discovery,
    discovery_sql,
    economy,
    economy_sql,
    ingest,
    ingest_sql,
    inspection,
    inspection_sql,
    players,
    players_sql,
    playoffs,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    raw,
    raw_sql,
    spatial,
    spatial_sql,
    strategy,
    strategy_sql,
)
from replaylake.session import run_concurrently
from replaylake.streaming import final_tables_sql
from tests.compare import assert_matches_sql

MODULES = [
    (camps, camps_sql),
    (discovery, discovery_sql),
    (economy, economy_sql),
    (ingest, ingest_sql),
    (inspection, inspection_sql),
    (players, players_sql),
    (publishing, publishing_sql),
    (quality, quality_sql),
    (raw, raw_sql),
    (spatial, spatial_sql),
    (strategy, strategy_sql),
    (streaming, final_tables_sql),
]

# The reference queries for these jobs are hard-coded to a single day.
SINGLE_DAY_JOBS = {
    "DISCOVERY_COUNTS": playoffs.opening_day_counts,
    "LEAGUE_DAY_INGEST": playoffs.opening_day_ingest,
}

JOBS = [
    pytest.param(
        SINGLE_DAY_JOBS.get(name, getattr(job_module, name.lower())),
        statement,
        id=name.lower(),
    )
    for job_module, sql_module in MODULES
    for name, statement in vars(sql_module).items()
    if name.isupper() and callable(getattr(job_module, name.lower(), None))
]

ORDERED_JOBS = {
    "best_economy_minutes",
    "camp_routes",
    "camp_visits",
    "comeback_matches",
    "delta_stats",
    "economy_against_hero_norm",
    "listing_changes",
    "movement_profile",
    "player_form",
    "requested_player_samples",
    "spatial_growth",
    "team_advantage_timeline",
    "unusual_lineups",
}


@pytest.mark.parametrize("job, statement", JOBS)
def test_job_matches_sql_on_shared_and_edge_case_data(
    spark, test_data, odd_dir, job, statement
):
    def check_job(data_dir: str) -> None:
        # Use a separate session per dataset so that their temp views do not collide.
        assert_matches_sql(job(spark.newSession(), data_dir), statement, data_dir)

    run_concurrently(
        spark, [partial(check_job, f"{test_data}/sf0.01"), partial(check_job, odd_dir)]
    )


@pytest.mark.parametrize(
    "job, statement", [job for job in JOBS if job.id in ORDERED_JOBS]
)
def test_job_matches_sql_when_series_exceed_max_window_rows(
    spark, odd_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 4)
    assert_matches_sql(job(spark, odd_dir), statement, odd_dir)
