"""Replay jobs: parse and publish replays, and extract their events, kills, teamfights and wards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import events, parses, validation
from replaylake.plans.publishing import accepted, with_control_totals
from replaylake.schemas import MATCH_LOGS_SCHEMA
from replaylake.sources.lake import Lake
from replaylake.sources.recordings import decode_recordings
from replaylake.sources.reports import Report
from replaylake.sources.silver import ROW_COUNTS
from replaylake.sources.tables import MatchIds, create_match_ids_df, read_table
from replaylake.workspace import Scratch, checkpoint


def replay_parse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Fully parse each recorded replay into a nested match record with its events, roster and time series.

    Writes one row per file to ``records``. Files with status ``unreadable`` or ``id_mismatch``, and requested matches
    whose replay is ``not_found``, are listed in ``problems``. Returns the records read back and exploded to one row
    per sample; entries without samples produce a single row.
    """
    report = Report(spark, "replay_parse", output_dir)
    replays = decode_recordings(
        read_table(spark, data_dir, "replay_recordings", match_ids)
    )
    records = report.write("records", events.build_match_records(replays))
    if match_ids is not None:
        missing_ids = (
            create_match_ids_df(spark, match_ids)
            .toDF("requested_match_id")
            .join(records, "requested_match_id", "left_anti")
        )
        records = records.unionByName(
            missing_ids.withColumn("status", F.lit("not_found")),
            allowMissingColumns=True,
        )
    report.write(
        "problems",
        records.filter("status != 'parsed'").select(
            "requested_match_id", "status", "problem"
        ),
    )
    return events.explode_record_samples(records)


def replay_silver_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Ingest recorded replays into the lake's Silver tables, which are seeded from those in ``data_dir``.

    Matches already in all three tables are ``skipped`` without reading their replays. Matches with the outcome
    ``unreadable``, ``id_mismatch``, ``rejected`` (failed validation) or ``not_found`` leave the tables unchanged
    and are logged with the reason. All others are ``published`` as is, and their warnings are logged.

    Returns each match's outcome, with its row counts and control totals read back from the tables.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver(data_dir)
    recordings = read_table(spark, data_dir, "replay_recordings")
    requested_ids = (
        recordings.selectExpr("requested_match_id AS match_id")
        if match_ids is None
        else create_match_ids_df(spark, match_ids)
    )
    outcome = (
        F.when(F.col("complete"), "skipped")
        .when(
            ~F.col("status").eqNullSafe("parsed"),
            F.coalesce("status", F.lit("not_found")),
        )
        .when(F.isnotnull("detail"), "rejected")
        .otherwise("published")
    )
    with Scratch(spark) as scratch:
        initial_state = scratch.keep(silver.presence(requested_ids))
        pending = read_table(
            spark, data_dir, "replay_recordings", initial_state.filter("NOT complete")
        )
        records = events.build_match_records(decode_recordings(pending)).drop(
            "events", *MATCH_LOGS_SCHEMA.names
        )
        validated = scratch.keep(validation.with_validation_result(records))
        statuses = validated.selectExpr(
            "requested_match_id AS match_id",
            "status",
            "coalesce(problem, reason) AS detail",
        )
        outcomes = initial_state.join(statuses, "match_id", "left").select(
            "match_id", outcome.alias("outcome"), "detail"
        )

        def log_findings_and_failures() -> None:
            readable = validated.filter("status != 'unreadable'").withColumn(
                "parse_id", F.lit(None).cast("long")
            )
            lake.findings().insert_missing(validation.check_all_rules(readable))
            lake.failed_matches().insert_missing(
                outcomes.filter("outcome NOT IN ('skipped', 'published')")
            )

        silver.publish(
            *parses.build_silver_rows(accepted(validated)),
            prerequisite=log_findings_and_failures,
        )
        outcomes = lake.report("replay_silver_ingest").write("outcomes", outcomes)
    _, players_df, samples_df = silver.read(around=outcomes)
    return (
        with_control_totals(outcomes, silver)
        .join(
            players_df.groupBy("match_id").agg(F.sum("kills").alias("kills")),
            "match_id",
            "left",
        )
        .join(
            samples_df.groupBy("match_id").agg(
                F.max("game_time_seconds").alias("last_second")
            ),
            "match_id",
            "left",
        )
        .select(
            "match_id",
            "outcome",
            *ROW_COUNTS.values(),
            "kills",
            "sample_net_worth",
            "last_second",
        )
    )


def kill_context(
    spark: SparkSession, data_dir: str, match_ids: MatchIds = None
) -> DataFrame:
    """Enrich each kill with the players within 1,200 units and the victim's net worth, to tell pick-offs from even fights."""
    replays = decode_recordings(
        read_table(spark, data_dir, "replay_recordings", match_ids)
    )
    return events.compute_kill_context(replays.filter(F.isnull("problem")))


def replay_event_table(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Extract kill, objective, ward, buyback and rune events from the replays, and count them by match and type.

    Writes the lake's ``replay_events`` and ``replay_event_counts`` tables. Rerunning a match overwrites only that
    match's rows. The ``skipped`` report lists each skipped replay with the reason.
    """
    lake = Lake(spark, lake_dir)
    with Scratch(spark) as scratch:
        replays, matches = _decode_valid_replays(
            lake, "replay_event_table", data_dir, match_ids, scratch
        )
        stored_events = _write_and_read_back(
            lake, "replay_events", events.extract_event_rows(replays), matches
        )
    event_counts = stored_events.groupBy("match_id", "event_type").agg(
        F.count("*").alias("events")
    )
    _write_and_read_back(lake, "replay_event_counts", event_counts, matches)
    return stored_events


def teamfight_detection(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Write each chain of three or more kills within 15 seconds and 3,000 units to the lake's ``teamfights`` table."""
    lake = Lake(spark, lake_dir)
    with Scratch(spark) as scratch:
        replays, matches = _decode_valid_replays(
            lake, "teamfight_detection", data_dir, match_ids, scratch
        )
        return _write_and_read_back(
            lake, "teamfights", events.detect_teamfights(replays), matches
        )


def ward_vision(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Write each ward's position, lifetime and coverage of enemy movement to the lake's ``wards`` table."""
    lake = Lake(spark, lake_dir)
    with Scratch(spark) as scratch:
        replays, matches = _decode_valid_replays(
            lake, "ward_vision", data_dir, match_ids, scratch, with_tracks=True
        )
        return _write_and_read_back(
            lake, "wards", events.compute_ward_coverage(replays), matches
        )


def _decode_valid_replays(
    lake: Lake,
    job: str,
    data_dir: str,
    match_ids: MatchIds,
    scratch: Scratch,
    with_tracks: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Decode the replays once and report invalid ones as skipped. Returns the valid replays and their match IDs."""
    recordings = read_table(lake.spark, data_dir, "replay_recordings", match_ids)
    decoded = scratch.keep(decode_recordings(recordings, with_tracks=with_tracks))
    lake.report(job).write(
        "skipped", decoded.select("requested_match_id", "problem").dropna()
    )
    valid_replays = decoded.filter(F.isnull("problem"))
    return valid_replays, checkpoint(valid_replays.select("match.match_id"))


def _write_and_read_back(
    lake: Lake, name: str, rows: DataFrame, matches: DataFrame
) -> DataFrame:
    table = lake.table(
        f"{name}.parquet", rows.schema, "match_id", sort_by=rows.columns[1:2]
    )
    table.replace(rows, matches)
    return table.lookup(matches)
