"""Discovery jobs: list each league's matches, check their ingestion status and plan the remaining work."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylake.operators import listings, storage
from replaylake.operators.documents import is_valid_payload
from replaylake.sources.reports import Report
from replaylake.sources.silver import LEDGER, LEDGER_TABLE, ROW_COUNTS
from replaylake.sources.tables import (
    is_parquet_table,
    read_replay_files,
    read_silver,
    read_silver_listing,
    read_table,
)
from replaylake.workspace import Scratch, checkpoint


def league_responses(
    spark: SparkSession, data_dir: str, league_id: int | None = None
) -> DataFrame:
    """Read the raw league responses, optionally filtered to one league."""
    responses = read_table(spark, data_dir, "league_responses")
    return (
        responses
        if league_id is None
        else responses.filter(F.col("league_id") == league_id)
    )


def read_listed_matches(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Read the match records from each league's latest listing."""
    return listings.get_listed_matches(
        listings.decode_responses(league_responses(spark, data_dir, league_id)), day
    )


def ingested_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the matches present in all three Silver tables.

    Uses the lake's ledger if there is one, or the file listing if the tables have one directory per match. A missing
    Silver directory is treated as empty. For any other layout, intersects the match IDs of the three tables.
    """
    return read_ingested_ids_for(None, spark, data_dir)


def read_ingested_ids_for(
    matches: DataFrame | None, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read ingested match IDs, listing only the Silver directories of ``matches``. May also return other IDs."""
    if is_parquet_table(spark, data_dir, LEDGER_TABLE):
        ledger = read_table(spark, data_dir, LEDGER_TABLE, schema=LEDGER)
        return ledger.filter(F.least(*ROW_COUNTS.values()) > 0).select("match_id")
    if is_parquet_table(spark, data_dir, "silver_files") or not is_parquet_table(
        spark, data_dir, "silver_match"
    ):
        return storage.get_ingested_match_ids(
            read_silver_listing(spark, data_dir, matches)
        )
    ids_per_table = [
        table.select("match_id").distinct() for table in read_silver(spark, data_dir)
    ]
    return reduce(DataFrame.intersect, ids_per_table)


def league_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """List each league's matches with their start time, teams and ingestion status.

    Writes ``matches`` ordered by start time, and quarantines ``unreadable_responses`` with their raw text.
    """
    with Scratch(spark) as scratch:
        decoded = scratch.keep(
            listings.decode_responses(league_responses(spark, data_dir, league_id))
        )
        matches = listings.get_listed_matches(decoded, day)
        return Report(spark, "league_discovery", output_dir).write_all(
            matches=listings.compute_discovery_status(
                matches, read_ingested_ids_for(matches, spark, data_dir)
            ),
            unreadable_responses=listings.filter_unreadable_responses(decoded),
        )["matches"]


def league_listing_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten every raw response into typed records, with one status row for each empty or unreadable response.

    Writes ``records``, and quarantines ``unreadable_responses`` with their raw text.
    """
    with Scratch(spark) as scratch:
        decoded = scratch.keep(
            listings.decode_responses(league_responses(spark, data_dir))
        )
        return Report(spark, "league_listing_scan", output_dir).write_all(
            records=listings.explode_listing_records(
                listings.deduplicate_responses(decoded)
            ),
            unreadable_responses=listings.filter_unreadable_responses(decoded),
        )["records"]


def listing_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    league_id: int | None = None,
) -> DataFrame:
    """Detect matches added, withdrawn or rescheduled between consecutive polls, and write them to ``changes``.

    Discovery only uses the latest listing, so use this job to find matches that were withdrawn after ingestion.
    """
    with Scratch(spark) as scratch:
        decoded = scratch.keep(
            listings.decode_responses(league_responses(spark, data_dir, league_id))
        )
        return Report(spark, "listing_changes", output_dir).write(
            "changes", listings.listing_changes(decoded)
        )


def league_field_profile(
    spark: SparkSession, data_dir: str, league_id: int | None = None
) -> DataFrame:
    """Count field occurrences in each league's listing to detect schema drift in the source."""
    return listings.profile_listing_fields(league_responses(spark, data_dir, league_id))


def discovery_counts(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Count each league's listed matches: in total, on the given UTC day, and still pending for that day."""
    decoded = listings.decode_responses(league_responses(spark, data_dir, league_id))
    return listings.compute_discovery_counts(
        decoded, ingested_match_ids(spark, data_dir), day
    )


def pending_matches(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Queue each league's matches that are not fully ingested, oldest first."""
    matches = read_listed_matches(spark, data_dir, league_id, day)
    return listings.build_pending_queue(
        matches, read_ingested_ids_for(matches, spark, data_dir)
    )


def silver_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which Silver tables contain each match and its size in bytes, using only the file listing."""
    return storage.check_silver_completeness(read_silver_listing(spark, data_dir))


def resume_plan(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build a resume plan that flags the ingestion stages with missing output for every listed match."""
    listed_ids = checkpoint(
        read_listed_matches(spark, data_dir, league_id, day).select("match_id")
    )
    fetches = read_table(
        spark, data_dir, "match_documents", listed_ids, missing_ok=True
    )
    return storage.build_resume_plan(
        wanted=listed_ids,
        documented=fetches.filter(is_valid_payload()),
        replays=storage.filter_complete_replays(
            read_replay_files(spark, data_dir, listed_ids)
        ),
        ingested=read_ingested_ids_for(listed_ids, spark, data_dir),
    )
