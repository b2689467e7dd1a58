"""End-to-end ingestion of landed documents, replays and parses into the three Silver tables.

All matches move through the stages as one batch, tracked in a DataFrame with one row per match. A match that
fails a stage is assigned its ``outcome`` there, while the others continue. Each stage reuses the output of
earlier runs, so an interrupted job can be resumed by rerunning it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators.documents import replay_url
from replaylake.operators.storage import filter_complete_replays
from replaylake.plans.discovery import read_listed_matches
from replaylake.plans.publishing import publish_latest, with_control_totals
from replaylake.sources.lake import Lake
from replaylake.sources.silver import ROW_COUNTS
from replaylake.sources.staging import stage_replays
from replaylake.sources.tables import (
    MatchIds,
    create_match_ids_df,
    read_replay_files,
    read_table,
)
from replaylake.workspace import Scratch

FAILURES = ("no_url", "no_replay", "bad_replay", "unparsed", "rejected")


def match_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    match_ids: MatchIds = None,
) -> DataFrame:
    """Run all ingest stages for the given matches, defaulting to every fetched match.

    Raw and staged files are created even if the match is already in Silver. Returns each match's
    outcome and its row counts in the three tables after the run.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver(data_dir)
    requested = (
        read_table(spark, data_dir, "match_documents")
        if match_ids is None
        else create_match_ids_df(spark, match_ids)
    )
    with Scratch(spark) as scratch:
        progress = _init_progress(scratch.keep(silver.presence(requested)))
        outcomes = _write_outcomes(
            lake, "match_ingest", _run_stages(lake, data_dir, progress, scratch)
        )
    return with_control_totals(outcomes, silver).select(
        "match_id", "outcome", *ROW_COUNTS.values()
    )


def league_day_ingest(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    league_id: int | None = None,
    day: date | None = None,
    ingest: bool = False,
) -> DataFrame:
    """Discover listed matches, optionally for one UTC day, and ingest those missing or incomplete in Silver.

    If ``ingest`` is false, they are only reported as ``pending``. Returns each match's outcome and its
    sample count after the run.
    """
    lake = Lake(spark, lake_dir)
    silver = lake.silver(data_dir)
    with Scratch(spark) as scratch:
        listed = scratch.keep(
            read_listed_matches(spark, data_dir, league_id, day).select("match_id")
        )
        progress = _assign_outcome(
            _init_progress(scratch.keep(silver.presence(listed))),
            "skipped",
            F.col("complete"),
        )
        progress = (
            _run_stages(lake, data_dir, progress, scratch)
            if ingest
            else _assign_outcome(progress, "pending")
        )
        outcomes = _write_outcomes(lake, "league_day_ingest", progress)
    return with_control_totals(outcomes, silver).select(
        "match_id", "outcome", "sample_rows"
    )


def _run_stages(
    lake: Lake, data_dir: str, progress: DataFrame, scratch: Scratch
) -> DataFrame:
    """Archive documents, locate and decompress replays, and publish. Every match ends up with an outcome."""
    progress = scratch.keep(_archive_documents(lake, data_dir, progress))
    progress = scratch.keep(_find_downloads(lake, data_dir, progress))
    progress = _assign_outcome(
        _stage_downloads(lake, data_dir, progress, scratch),
        "skipped",
        F.col("complete"),
    )
    return _publish(lake, data_dir, progress, scratch)


def _archive_documents(lake: Lake, data_dir: str, progress: DataFrame) -> DataFrame:
    archive = lake.archive()
    matches = _get_pending_matches(progress)
    archive.add(
        archive.screen(
            read_table(
                lake.spark, data_dir, "match_documents", matches, missing_ok=True
            )
        )
    )
    url_flags = archive.documents.lookup(matches).select(
        "match_id", replay_url().isNotNull().alias("has_url")
    )
    detail = F.when(F.isnull("has_url"), "no usable document").otherwise(
        "the document has no replay_url"
    )
    return _assign_outcome(
        progress.join(url_flags, "match_id", "left"),
        "no_url",
        ~F.col("has_url").eqNullSafe(True),
        detail,
    )


def _find_downloads(lake: Lake, data_dir: str, progress: DataFrame) -> DataFrame:
    layer = F.col("layer")
    replay_status = (
        filter_complete_replays(
            read_replay_files(lake.spark, data_dir, _get_pending_matches(progress))
        )
        .groupBy("match_id")
        .agg(
            F.bool_or(layer == "raw").alias("downloaded"),
            F.bool_or(layer == "staging").alias("staged"),
        )
    )
    progress = progress.join(replay_status, "match_id", "left").fillna(
        False, ["downloaded", "staged"]
    )
    return _assign_outcome(
        progress, "no_replay", ~F.col("downloaded"), "no finished download"
    )


def _stage_downloads(
    lake: Lake, data_dir: str, progress: DataFrame, scratch: Scratch
) -> DataFrame:
    unstaged = _get_pending_matches(progress.filter(~F.col("staged")))
    downloads = filter_complete_replays(
        read_replay_files(lake.spark, data_dir, unstaged, "raw")
    )
    errors = scratch.keep(
        stage_replays(downloads, lake.staging_dir, reuse=True)
    ).select("match_id", "error")
    return _assign_outcome(
        progress.join(errors, "match_id", "left"),
        "bad_replay",
        F.isnotnull("error"),
        F.col("error"),
    )


def _publish(
    lake: Lake, data_dir: str, progress: DataFrame, scratch: Scratch
) -> DataFrame:
    parses = read_table(lake.spark, data_dir, "parsed_matches", missing_ok=True)
    validation_results = publish_latest(
        lake, lake.silver(data_dir), parses, scratch, _get_pending_matches(progress)
    )
    progress = progress.join(
        validation_results.withColumn("parsed", F.lit(True)), "match_id", "left"
    )
    progress = _assign_outcome(
        progress, "unparsed", F.isnull("parsed"), "the parser has delivered no record"
    )
    return _assign_outcome(
        _assign_outcome(progress, "rejected", F.isnotnull("reason"), F.col("reason")),
        "published",
    )


def _init_progress(presence: DataFrame) -> DataFrame:
    """Create the progress DataFrame: one row per match, with its Silver ``complete`` flag and a null ``result``."""
    null_result = F.lit(None).cast("struct<outcome: string, detail: string>")
    return presence.select("match_id", "complete", null_result.alias("result"))


def _get_pending_matches(progress: DataFrame) -> DataFrame:
    return progress.filter(F.isnull("result")).select("match_id")


def _assign_outcome(
    progress: DataFrame,
    outcome: str,
    condition: Column | bool = True,
    detail: Column | str | None = None,
) -> DataFrame:
    """Assign ``outcome`` to every match that satisfies ``condition`` and has no outcome yet."""
    result = F.struct(
        F.lit(outcome).alias("outcome"), F.lit(detail).cast("string").alias("detail")
    )
    return progress.withColumn(
        "result", F.coalesce("result", F.when(F.lit(condition), result))
    )


def _write_outcomes(lake: Lake, job: str, progress: DataFrame) -> DataFrame:
    """Write this run's outcomes and append any new failures to the lake's failure log."""
    outcomes = lake.report(job).write(
        "outcomes", progress.select("match_id", "result.*")
    )
    lake.failed_matches().insert_missing(
        outcomes.filter(F.col("outcome").isin(*FAILURES))
    )
    return outcomes
