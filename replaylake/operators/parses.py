"""Flatten the parser's nested records into the three Silver tables. Invalid values are never corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from replaylake.functions.numbers import nan_as_null
from replaylake.functions.roster import project_roster
from replaylake.operators.ranking import first_per_group
from replaylake.schemas import (
    ALIGNED_SERIES,
    DOUBLE,
    MATCH_SCHEMA,
    PARSER_FIELD_NAMES,
    PLAYER_RESULT_SCHEMA,
    TICKS_PER_SECOND,
)

# Roster fields denormalized onto every sample row.
SAMPLE_PLAYER_COLUMNS = (
    "player_id",
    "account_id",
    "player_name",
    "hero_id",
    "hero_name",
    "is_radiant",
)


def get_latest_parses(parses: DataFrame, *roster_fields: str) -> DataFrame:
    """Deduplicate to the latest parse per requested match, with the roster pruned to the given fields.

    Rosters account for nearly all of a parse's size, so pruning avoids reading and shuffling the
    unused fields.
    """
    pruned = (
        parses.withColumn("players", project_roster(*roster_fields))
        if roster_fields
        else parses.drop("players")
    )
    return first_per_group(pruned, ["requested_match_id"], F.desc("parse_id"))


def explode_roster(parses: DataFrame, *columns: str) -> DataFrame:
    """Return one row per roster entry, with the given parse columns, ``roster_index`` and the entry's fields."""
    entries = parses.select(
        *columns, F.posexplode("players").alias("roster_index", "entry")
    )
    return entries.select(*columns, "roster_index", "entry.*")


def stored_value(field: StructField) -> str:
    """Return the SQL expression that maps a parser column to the Silver ``field``, converting NaN to null."""
    source_name = PARSER_FIELD_NAMES.get(field.name, field.name)
    return (
        f"nanvl({source_name}, NULL) AS {field.name}"
        if field.dataType == DOUBLE
        else f"{source_name} AS {field.name}"
    )


def build_match_rows(parses: DataFrame) -> DataFrame:
    """Build one match row per parse, with ``requested_match_id`` as the first column."""
    return parses.selectExpr("requested_match_id", *map(stored_value, MATCH_SCHEMA))


def build_player_rows(parses: DataFrame) -> DataFrame:
    """Build one result row per roster entry, with ``requested_match_id`` and ``roster_index`` as the first columns."""
    results = parses.withColumn("players", project_roster(*PLAYER_RESULT_SCHEMA.names))
    return explode_roster(results, "requested_match_id", "match_id").selectExpr(
        "requested_match_id",
        "roster_index",
        "match_id",
        *map(stored_value, PLAYER_RESULT_SCHEMA),
    )


def sample_rows(
    parses: DataFrame, ticks_per_second: float = TICKS_PER_SECOND
) -> DataFrame:
    """Explode validated parses into one row per player and sample index. Pre-game times are negative."""
    players = parses.select(
        "match_id",
        "game_start_tick",
        F.inline(project_roster(*SAMPLE_PLAYER_COLUMNS, *ALIGNED_SERIES)),
    )
    exploded_samples = F.posexplode(F.arrays_zip(*ALIGNED_SERIES)).alias(
        "sample_index", "sample"
    )
    seconds = (
        F.col("sample.position_log.tick") - F.col("game_start_tick")
    ) / ticks_per_second
    return players.select(
        "match_id", "game_start_tick", *SAMPLE_PLAYER_COLUMNS, exploded_samples
    ).select(
        "match_id",
        *SAMPLE_PLAYER_COLUMNS,
        F.col("sample_index").cast("long"),
        "sample.position_log.tick",
        seconds.alias("game_time_seconds"),
        (seconds / 60).alias("game_time_minutes"),
        nan_as_null("sample.position_log.x").alias("x"),
        nan_as_null("sample.position_log.y").alias("y"),
        F.col("sample.net_worth_t").alias("net_worth"),
        F.col("sample.xp_t").alias("xp"),
    )


def build_silver_rows(
    valid_parses: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the match, player and sample rows from valid parses."""
    return (
        build_match_rows(valid_parses),
        build_player_rows(valid_parses),
        sample_rows(valid_parses),
    )
