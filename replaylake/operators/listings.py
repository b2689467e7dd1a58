"""League listings: decode landed poll responses and identify the matches pending ingestion.

A league's listing is its latest readable response. Each listing arrives as a single row, so a window partitioned
by league never holds more data than that row did.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from replaylake.functions.display import team_label, utc_date, utc_time_label
from replaylake.functions.json_text import prevent_inlining, parse_json_strict
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.operators.ranking import first_per_group
from replaylake.operators.series import with_previous_id
from replaylake.schemas import LISTING_RECORD_SCHEMA, STRING


def decode_responses(
    responses: DataFrame, record_schema: DataType = LISTING_RECORD_SCHEMA
) -> DataFrame:
    """Parse each response body into ``records``, which is null unless the body is a complete JSON array.
    The raw ``body`` is retained only when parsing fails."""
    decoded = responses.withColumn(
        "records", prevent_inlining(parse_json_strict("body", ArrayType(record_schema)))
    )
    return decoded.withColumn("body", F.when(F.col("records").isNull(), F.col("body")))


def deduplicate_responses(decoded: DataFrame) -> DataFrame:
    """Keep one row per ``response_id``, since a response may be landed more than once."""
    return first_per_group(decoded, ["response_id"], "league_id")


def filter_unreadable_responses(decoded: DataFrame) -> DataFrame:
    """Return the deduplicated responses that :func:`decode_responses` could not parse, with their raw body."""
    return deduplicate_responses(
        decoded.filter(F.col("records").isNull()).drop("records")
    )


def get_latest_listings(decoded: DataFrame) -> DataFrame:
    """Return the latest readable response for each league."""
    readable = decoded.filter(F.col("records").isNotNull()).select(
        "league_id", "response_id", "records"
    )
    return first_per_group(readable, ["league_id"], F.desc("response_id"))


def explode_listing_records(listings: DataFrame) -> DataFrame:
    """Explode listings to one row per record. An empty or unreadable listing yields one row with null ``position``."""
    records = F.col("records")
    status = (
        F.when(records.isNull(), "unreadable")
        .when(F.array_size(records) == 0, "empty")
        .otherwise("ok")
    )
    return (
        listings.withColumn("status", status)
        .select(
            "response_id",
            "league_id",
            "status",
            F.posexplode_outer(records).alias("position", "record"),
        )
        .select("response_id", "position", "league_id", "status", "record.*")
    )


def starts_on(day: date | None) -> Column:
    """Return a predicate for records starting on a UTC date. ``None`` matches all records, including undated ones."""
    return (
        F.col("position").isNotNull()
        if day is None
        else utc_date("start_time") == F.lit(day)
    )


def get_listed_matches(decoded: DataFrame, day: date | None = None) -> DataFrame:
    """Return the latest listings' records that have a ``match_id``, optionally filtered to one day."""
    return explode_listing_records(get_latest_listings(decoded)).filter(
        F.col("match_id").isNotNull() & starts_on(day)
    )


def _with_ingested_flag(records: DataFrame, ingested: DataFrame) -> DataFrame:
    flags = ingested.select("match_id", F.lit(True).alias("ingested"))
    return records.join(flags, "match_id", "left").fillna({"ingested": False})


def compute_discovery_status(matches: DataFrame, ingested: DataFrame) -> DataFrame:
    """Format :func:`get_listed_matches` as a schedule, oldest first, with status ``INGESTED`` or ``PENDING``."""
    return (
        _with_ingested_flag(matches, prepare_for_skew_join(ingested))
        .orderBy(F.zeroifnull("start_time"), "league_id", "position")
        .select(
            "league_id",
            "match_id",
            utc_date("start_time").alias("match_date"),
            utc_time_label("start_time").alias("match_time"),
            team_label("radiant").alias("radiant"),
            team_label("dire").alias("dire"),
            F.when(F.col("ingested"), "INGESTED").otherwise("PENDING").alias("status"),
        )
    )


def compute_discovery_counts(
    decoded: DataFrame, ingested: DataFrame, day: date | None = None
) -> DataFrame:
    """Count each league's total records, those selected by the date filter, and the selected ones not yet ingested."""
    match_counts = (
        explode_listing_records(get_latest_listings(decoded))
        .groupBy("league_id", "match_id")
        .agg(
            F.count("position").alias("listed"),
            F.count_if(starts_on(day)).alias("selected"),
        )
    )
    is_pending = F.col("match_id").isNotNull() & ~F.col("ingested")
    return (
        _with_ingested_flag(match_counts, ingested)
        .groupBy("league_id")
        .agg(
            F.sum("listed").alias("total_matches"),
            F.sum("selected").alias("selected_matches"),
            F.sum(F.when(is_pending, F.col("selected")).otherwise(0)).alias(
                "pending_matches"
            ),
        )
    )


def build_pending_queue(matches: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return the matches from :func:`get_listed_matches` not yet ingested, numbered oldest first per league."""
    queue_window = Window.partitionBy("league_id").orderBy("start_time", "position")
    return (
        matches.groupBy("league_id", "match_id")
        .agg(
            F.min(F.zeroifnull("start_time")).alias("start_time"),
            F.min("position").alias("position"),
        )
        .join(ingested, "match_id", "left_anti")
        .select(
            "league_id",
            "match_id",
            "start_time",
            F.row_number().over(queue_window).alias("queue_position"),
        )
    )


def profile_listing_fields(responses: DataFrame) -> DataFrame:
    """For each league's listing, count the records in which each top-level field is present and non-null."""
    return (
        get_latest_listings(decode_responses(responses, MapType(STRING, STRING)))
        .withColumn("size", F.array_size("records").cast("long"))
        .select("league_id", "size", F.explode("records").alias("record"))
        .select("league_id", "size", F.explode("record").alias("field", "value"))
        .groupBy("league_id", "field", F.col("size").alias("records"))
        .agg(
            F.count("*").alias("records_with_field"),
            F.count("value").alias("records_with_value"),
        )
    )


def listing_changes(decoded: DataFrame) -> DataFrame:
    """Detect the matches added, withdrawn or rescheduled between a league's consecutive readable polls.

    Each record is joined to its own poll and the next one, so a single aggregation diffs all consecutive polls.
    """
    readable = decoded.filter(F.col("records").isNotNull())
    polls = readable.select("league_id", "response_id").distinct()
    poll_pairs = with_previous_id(polls, ["league_id"], "response_id")
    poll_responses = poll_pairs.dropna().select(
        F.col("response_id").alias("poll_id"),
        F.explode(F.array("previous_response_id", "response_id")).alias("response_id"),
    )
    is_current = F.col("response_id") == F.col("poll_id")
    start_time = F.nullifzero("start_time")
    old_start, new_start = (
        F.min(F.when(condition, start_time)) for condition in (~is_current, is_current)
    )
    change_type = (
        F.when(F.bool_and(is_current), "added")
        .when(~F.bool_or(is_current), "withdrawn")
        .when(~old_start.eqNullSafe(new_start), "rescheduled")
    )
    return (
        explode_listing_records(deduplicate_responses(readable))
        .filter(F.col("match_id").isNotNull())
        .join(poll_responses, "response_id")
        .groupBy("league_id", "poll_id", "match_id")
        .agg(
            change_type.alias("change"),
            old_start.alias("previous_start_time"),
            new_start.alias("start_time"),
        )
        .filter(F.col("change").isNotNull())
        .withColumnRenamed("poll_id", "response_id")
    )
