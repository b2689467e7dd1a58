"""Tests for physical plan properties that affect performance only at scale."""

import re

import pytest

from replaylake.operators import downloads, lookup, series
from replaylake.plans import (
    camps,
    camps_sql,
    economy,
    inspection,
    players,
    publishing,
    quality,
    spatial,
    strategy,
)
from replaylake.sources.tables import (
    create_match_ids_df,
    read_replay_files,
    read_samples,
    read_table,
)
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import MATCH_IDS


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "job",
    [
        spatial.spatial_growth,
        spatial.spatial_concentration,
        spatial.top_efficiency_cells,
        spatial.movement_profile,
    ],
)
def test_per_player_jobs_shuffle_once_and_push_down_gameplay_filter(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "GreaterThanOrEqual(game_time_seconds,0.0)" in plan
    assert not get_scanned_columns(plan) & {"player_name", "hero_name", "xp"}


@pytest.mark.parametrize(
    "job, unread",
    [
        (publishing.build_match, {"players", "combat_log"}),
        (publishing.build_player_match, {"position_log", "xp_t", "item_uses"}),
        (publishing.build_player_timeseries, {"gold_t", "kills", "combat_log"}),
        (quality.match_validation_findings, {"position_log", "net_worth_t"}),
        (quality.timeseries_validation_findings, {"x", "y", "gold_t"}),
        (quality.series_length_mismatches, {"x", "y", "gold_t"}),
        (inspection.series_profile, {"position_log", "kills_log"}),
        (strategy.hero_ability_usage, {"position_log", "damage_taken"}),
    ],
)
def test_unused_nested_columns_are_pruned(spark, odd_dir, plan_of, job, unread):
    assert not get_scanned_columns(plan_of(job(spark, odd_dir))) & unread


@pytest.mark.parametrize(
    "job",
    [
        camps.camp_contribution,
        economy.teamfight_economy,
        players.dataset_summary,
        spatial.player_proximity,
        spatial.similar_movement_search,
        strategy.draft_patterns,
        strategy.hero_matchups,
    ],
)
def test_all_joins_are_equi_joins(spark, odd_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(job(spark, odd_dir))
    )


@pytest.mark.parametrize(
    "job",
    [publishing.build_match, quality.timeseries_preview, economy.best_economy_minutes],
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, odd_dir)))


def test_ticks_are_deduplicated_before_first_shuffle(spark, odd_dir, plan_of):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(spatial.player_proximity(spark, odd_dir)),
        re.MULTILINE,
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job, table",
    [
        (publishing.rebuild_preview, "parsed_matches"),
        (economy.economy_against_hero_norm, "player_timeseries"),
    ],
)
def test_reused_inputs_are_materialized_instead_of_rescanned(
    spark, odd_dir, job, table
):
    assert not any(table in file for file in job(spark, odd_dir).inputFiles())


def test_oversized_recording_does_not_add_shuffles_for_other_recordings(
    spark, odd_rows, tmp_path, plan_of
):
    oversized = [
        made_up.sample(1, 0, index, index, x=5, y=5, net_worth=index)
        for index in (0, 300_000)
    ]
    tables = {
        "player_timeseries": odd_rows["player_timeseries"] + oversized,
        "camp_catalog": odd_rows["camp_catalog"],
    }
    visits_df = camps.camp_visits(spark, made_up.land(tmp_path, **tables))
    plan = plan_of(visits_df)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
        and "_chunk" not in plan
    )
    assert_matches_sql(visits_df, camps_sql.CAMP_VISITS, tmp_path)


def test_chunked_running_sums_share_one_join(spark, odd_dir, plan_of, monkeypatch):
    plans, original_checkpoint = [], series.checkpoint
    monkeypatch.setattr(series, "MAX_WINDOW_ROWS", 4)
    monkeypatch.setattr(
        series,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    strategy.unusual_lineups(spark, odd_dir)
    assert (
        "_chunk" in plans[-1]
        and len(re.findall(r"^\(\d+\) \w*Join", plans[-1], re.MULTILINE)) == 1
    )


@pytest.mark.parametrize(
    "limit, parts, pushed", [(9, 1, "In(url"), (0, 2, "GreaterThanOrEqual(url")]
)
def test_response_bodies_are_not_shuffled_or_broadcast(
    spark, tmp_path, plan_of, monkeypatch, limit, parts, pushed
):
    monkeypatch.setattr(lookup, "MAX_LITERAL_IDS", limit)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", limit + 5)
    response_rows = [
        {"url": str(i), "status": 200, "body": b"made up"} for i in range(20)
    ]
    responses_df = read_table(
        spark, made_up.land(tmp_path, replay_answers=response_rows), "replay_answers"
    )
    resolved_df = spark.range(8).selectExpr(
        "id AS match_id", "string(id) AS final_url", "string(NULL) AS outcome"
    )
    result_dfs = list(downloads.iter_download_results(resolved_df, responses_df))
    assert len(result_dfs) == parts and sum(df.count() for df in result_dfs) == 8
    for plan in map(plan_of, result_dfs):
        assert pushed in plan and not re.search(r"Exchange.*\nInput.*body", plan)


def test_replay_path_filter_is_pushed_down(spark, odd_dir, plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        plan_of(read_replay_files(spark, odd_dir, create_match_ids_df(spark, [7, 8]))),
    )
    assert (
        "In(path, [raw/replays/7.dem.bz2,raw/replays/8.dem.bz2])" in pushed_filters[0]
    )
    assert (
        "In(path, [staging/replays/7.dem,staging/replays/8.dem])" in pushed_filters[1]
    )


def test_match_and_player_filters_are_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(read_samples(spark, odd_dir, MATCH_IDS[0], "ann"))
    assert (
        f"EqualTo(match_id,{MATCH_IDS[0]})" in plan
        and "EqualTo(player_name,ann)" in plan
    )


def test_single_match_read_uses_partition_pruning(spark, tmp_path, plan_of):
    lake_dir = made_up.land(
        tmp_path,
        parsed_matches=[
            made_up.make_parse(1, 7_999_999),
            made_up.make_parse(2, 8_000_000),
        ],
    )
    publishing.silver_incremental_ingest(spark, lake_dir, lake_dir)
    samples_df = read_samples(spark, lake_dir, 7_999_999)
    assert samples_df.count() == 30 and re.search(
        r"PartitionFilters: .*\(block#\d+ = 7\)", plan_of(samples_df)
    )


@pytest.mark.parametrize(
    "literal_ids, broadcast_ids, pushed",
    [
        (9, 9, "In(parse_id"),
        (0, 9, "LessThanOrEqual(parse_id,7)"),
        (0, 0, "LessThanOrEqual(parse_id,7)"),
    ],
)
def test_id_filter_is_pushed_down_for_any_lookup_size(
    spark, odd_dir, odd_rows, plan_of, monkeypatch, literal_ids, broadcast_ids, pushed
):
    monkeypatch.setattr(lookup, "MAX_LITERAL_IDS", literal_ids)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_ids)
    ids_df = spark.sql("SELECT explode(array(3L, 7L, 7L, NULL)) AS parse_id")
    matched_df = lookup.filter_by_ids(
        read_table(spark, odd_dir, "parsed_matches"), ids_df, "parse_id"
    ).select("parse_id")
    assert pushed in plan_of(matched_df)
    assert_rows_equal(
        matched_df,
        [
            (row["parse_id"],)
            for row in odd_rows["parsed_matches"]
            if row["parse_id"] in (3, 7)
        ],
    )


def test_skew_join_is_used_when_aggregate_is_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = session.range(0, 20_000, numPartitions=4).selectExpr(
        "id", "if(id % 20 = 0, id, 0) AS key"
    )
    joined_df = skewed_df.join(
        lookup.prepare_for_skew_join(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 20_000 and "skew=true" in plan_of(joined_df)
