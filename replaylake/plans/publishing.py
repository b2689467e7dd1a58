"""Publishing parsed matches to Silver: flattening, incremental ingestion and rebuilds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import parses as flatten
from replaylake.operators import validation
from replaylake.operators.audit import find_differing_matches
from replaylake.operators.lookup import filter_by_ids
from replaylake.schemas import (
    ALIGNED_SERIES,
    MATCH_LOGS_SCHEMA,
    PLAYER_RESULT_SCHEMA,
    STORED_ENTRY_SCHEMA,
    STORED_PARSES_SCHEMA,
)
from replaylake.session import run_concurrently
from replaylake.sources.lake import Lake
from replaylake.sources.silver import ROW_COUNTS, SilverStore
from replaylake.sources.tables import SILVER_VIEWS, MatchIds, read_silver, read_table
from replaylake.workspace import Scratch, checkpoint


def build_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each match's latest parse into a row of the match table, without validating it."""
    return flatten.build_match_rows(
        flatten.get_latest_parses(read_table(spark, data_dir, "parsed_matches"))
    )


def build_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the roster of each match's latest parse into player results, without validating it."""
    parses = read_table(spark, data_dir, "parsed_matches")
    return flatten.build_player_rows(
        flatten.get_latest_parses(parses, *PLAYER_RESULT_SCHEMA.names)
    )


def build_player_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays of each match's latest parse, if it is valid, into one row per sample."""
    parses = read_table(spark, data_dir, "parsed_matches")
    latest = flatten.get_latest_parses(
        parses, *flatten.SAMPLE_PLAYER_COLUMNS, *ALIGNED_SERIES
    )
    return flatten.sample_rows(accepted(validation.with_validation_result(latest)))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def write_quality_findings(lake: Lake, validated: DataFrame) -> None:
    """Log all findings, including warnings. Quarantine is written last because quarantined parses are not revalidated."""
    if validated.isEmpty():
        return
    lake.findings().insert_missing(validation.check_all_rules(validated))
    lake.rejected_parses().insert_missing(validated.filter(F.col("reason").isNotNull()))


def publish_latest(
    lake: Lake,
    silver: SilverStore,
    parses: DataFrame,
    scratch: Scratch,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Validate the latest parse of every match, or of the given ``matches``, and publish the valid ones.

    The latest parses are identified from the ID columns alone. Only those not rejected by an earlier run are
    then read in full, so the cost scales with new input rather than the full history. Validation results are
    materialized before any table is modified, and findings are written before any match counts as ingested.

    Returns ``match_id`` and the rejection ``reason``, which is null for published matches.
    """
    return _validate_and_publish(
        lake,
        silver,
        parses,
        scratch.keep(_get_latest_parse_ids(lake, parses, matches)),
        scratch,
    )


def _get_latest_parse_ids(
    lake: Lake, parses: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Return each match's highest ``parse_id``, with the ``reason`` if an earlier run rejected that parse."""
    latest_ids = parses.groupBy("requested_match_id").agg(
        F.max("parse_id").alias("parse_id")
    )
    latest_ids = (
        latest_ids if matches is None else _filter_by_matches(latest_ids, matches)
    )
    return latest_ids.join(
        lake.rejected_parses().around(latest_ids).select(*latest_ids.columns, "reason"),
        latest_ids.columns,
        "left",
    )


def _filter_by_matches(parses: DataFrame, matches: DataFrame) -> DataFrame:
    return parses.join(
        matches, F.col("requested_match_id") == F.col("match_id"), "left_semi"
    )


def _validate_and_publish(
    lake: Lake,
    silver: SilverStore,
    parses: DataFrame,
    latest_ids: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    unvalidated = filter_by_ids(
        parses.drop(*MATCH_LOGS_SCHEMA.names),
        latest_ids.filter(F.isnull("reason")),
        "parse_id",
    )
    validated = scratch.keep(
        validation.with_validation_result(
            flatten.get_latest_parses(unvalidated, *STORED_ENTRY_SCHEMA.names)
        )
    )
    new_rows = flatten.build_silver_rows(accepted(validated))
    silver.publish(
        *new_rows, prerequisite=lambda: write_quality_findings(lake, validated)
    )

    validation_results = latest_ids.filter(F.isnotnull("reason")).union(
        validated.select(*latest_ids.columns)
    )
    return validation_results.select(
        F.col("requested_match_id").alias("match_id"), "reason"
    )


def with_control_totals(outcomes: DataFrame, silver: SilverStore) -> DataFrame:
    """Add each match's row counts and control totals, as read back from the written tables."""
    return outcomes.join(silver.contents(around=outcomes), "match_id", "left").fillna(
        0, list(ROW_COUNTS.values())
    )


def silver_incremental_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally load parsed matches into the lake's Silver tables, which are seeded from those in ``data_dir``.

    A match present in all three tables is ``skipped`` and an invalid one is ``rejected``. The rest are ``inserted``,
    or, if partially present, ``repaired`` by rewriting them in all three tables. The job is idempotent.
    """
    lake = Lake(spark, lake_dir)
    parses = read_table(spark, data_dir, "parsed_matches")
    silver = lake.silver(data_dir)
    outcome = (
        F.when(F.col("complete"), "skipped")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.greatest(*silver.tables), "repaired")
        .otherwise("inserted")
    )
    parsed_match_ids = parses.select(F.col("requested_match_id").alias("match_id"))
    with Scratch(spark) as scratch:
        presence, latest_ids = run_concurrently(
            spark,
            [
                lambda: scratch.keep(silver.presence(parsed_match_ids)),
                lambda: scratch.keep(_get_latest_parse_ids(lake, parses)),
            ],
        )
        validation_results = _validate_and_publish(
            lake,
            silver,
            parses,
            _filter_by_matches(latest_ids, presence.filter(~F.col("complete"))),
            scratch,
        )
        outcomes = presence.join(validation_results, "match_id", "left").select(
            "match_id", outcome.alias("outcome"), "reason"
        )
        outcomes = lake.report("silver_incremental_ingest").write("outcomes", outcomes)
    return with_control_totals(outcomes, silver).select(
        "match_id", "outcome", *ROW_COUNTS.values(), "tower_damage"
    )


def silver_rebuild(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Rewrite every match whose latest parse is valid, even if already complete, e.g. after a parser upgrade.

    The lake's tables are seeded from those in ``data_dir``, and other matches are left unchanged. Returns
    the row counts and control totals of all stored matches, read back from the tables.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver(data_dir)
    parses = read_table(spark, data_dir, "parsed_matches", match_ids)
    with Scratch(spark) as scratch:
        outcomes = publish_latest(lake, silver, parses, scratch).withColumn(
            "rebuilt", F.col("reason").isNull()
        )
        outcomes = lake.report("silver_rebuild").write("outcomes", outcomes)
    control_total_cols = (
        "game_end_tick",
        "player_rows",
        "sample_rows",
        "tower_damage",
        "sample_net_worth",
    )
    return (
        silver.contents()
        .join(outcomes, "match_id", "left")
        .fillna({"rebuilt": False})
        .select("match_id", "rebuilt", *control_total_cols)
    )


def rebuild_preview(
    spark: SparkSession, data_dir: str, match_ids: MatchIds = None
) -> DataFrame:
    """Dry-run a rebuild: report which tables would change for which matches, without modifying them."""
    parses = read_table(
        spark, data_dir, "parsed_matches", match_ids, schema=STORED_PARSES_SCHEMA
    )
    valid_parses = accepted(
        checkpoint(
            validation.with_validation_result(
                flatten.get_latest_parses(parses, *STORED_ENTRY_SCHEMA.names)
            )
        )
    )
    tables = zip(
        SILVER_VIEWS,
        read_silver(spark, data_dir, match_ids),
        flatten.build_silver_rows(valid_parses),
    )
    changes = [
        find_differing_matches(stored, rebuilt).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, stored, rebuilt in tables
    ]
    return reduce(DataFrame.union, changes)
