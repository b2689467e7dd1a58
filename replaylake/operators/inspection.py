"""Inspection of parsed matches: player lookup and data profiling to sanity-check parser output."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField

from replaylake.functions.numbers import nan_as_null, round_half_up
from replaylake.functions.roster import aligned_length, project_roster
from replaylake.operators.parses import get_latest_parses, stored_value
from replaylake.schemas import (
    ALIGNED_SERIES,
    MATCH_LOGS_SCHEMA,
    PLAYER_LOGS_SCHEMA,
    PLAYER_RESULT_SCHEMA,
)

ROSTER_ENTRY_KEY = ("requested_match_id", "roster_index")

PROFILED_SERIES = ("gold_t", "xp_t", "net_worth_t")

# Player summary fields, in display order.
SUMMARY_FIELDS = (
    *(
        "player_id",
        "player_name",
        "account_id",
        "steam_id",
        "hero_name",
        "team",
        "is_radiant",
        "win",
    ),
    *("kills", "deaths", "assists", "kda", "last_hits", "denies", "net_worth", "level"),
    *("hero_damage", "hero_healing", "tower_damage", "teamfight_participation"),
    *(
        "lane_role",
        "lane_efficiency_pct",
        "buyback_count",
        "rune_pickups",
        "obs_placed",
        "sen_placed",
    ),
)


def find_players(requests: DataFrame, parses: DataFrame) -> DataFrame:
    """Look up each requested player in the match's parse and return a ``status``, ``roster_index`` and summary.

    Name matching is case-insensitive and uses the first exact match, falling back to the first substring match.
    If no name matches, ``available_players`` lists the roster instead.
    """
    rosters = parses.select(
        F.col("requested_match_id").alias("match_id"),
        F.col("match_id").eqNullSafe(F.col("requested_match_id")).alias("genuine"),
        "players",
    )
    requested_name = F.lower("player_name")
    roster_names = F.transform(
        "players.player_name", lambda name: F.when(name != "", F.lower(name))
    )

    def find_first_index(predicate) -> Column:
        position = F.array_position(F.transform("names", predicate), True)
        return F.when(F.col("genuine"), F.nullifzero(position) - 1).cast("int")

    status = (
        F.when(F.col("genuine").isNull(), "no_parse")
        .when(~F.col("genuine"), "id_mismatch")
        .when(F.col("exact").isNotNull(), "exact")
        .when(F.col("partial").isNotNull(), "partial")
        .otherwise("not_found")
    )
    available_players = F.when(
        F.col("status") == "not_found", F.array_join("players.player_name", ", ", "")
    )
    summary_exprs = [
        stored_value(PLAYER_RESULT_SCHEMA[name]) for name in SUMMARY_FIELDS
    ]
    return (
        requests.join(rosters, "match_id", "left")
        .withColumn("names", roster_names)
        .withColumn("exact", find_first_index(lambda name: name == requested_name))
        .withColumn(
            "partial", find_first_index(lambda name: name.contains(requested_name))
        )
        .withColumns({"status": status, "roster_index": F.coalesce("exact", "partial")})
        .withColumn("player", F.get("players", "roster_index"))
        .select(
            "request_id",
            F.col("match_id").alias("requested_match_id"),
            "roster_index",
            "status",
            available_players.alias("available_players"),
            "player.*",
        )
        .selectExpr(
            "request_id",
            *ROSTER_ENTRY_KEY,
            "status",
            "available_players",
            *summary_exprs,
        )
    )


def _literal_struct(**fields: Column | str | int) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _flat_map_roster(
    fields: Sequence[str], build_rows: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``build_rows`` to each roster entry and its index, and flatten the results into one array."""
    return F.flatten(F.transform(project_roster(*fields), build_rows))


def _explode_for_latest_parses(parses: DataFrame, rows: Column) -> DataFrame:
    """Explode ``rows`` for each match's latest parse. The array is projected first, so logs are never shuffled."""
    projected = parses.select("requested_match_id", "parse_id", rows.alias("rows"))
    return get_latest_parses(projected).select("requested_match_id", F.inline("rows"))


def series_profiles(parses: DataFrame) -> DataFrame:
    """Return the length, min, max and first, middle and last values for each roster entry and series."""

    def build_profile(entry: Column, index: Column, series: str) -> Column:
        values = entry[series]
        length = F.array_size(entry[series])
        return _literal_struct(
            roster_index=index,
            series=series,
            player_id=entry["player_id"],
            entries=length,
            min_value=F.array_min(values),
            max_value=F.array_max(values),
            first_value=F.get(values, 0),
            middle_value=F.get(values, (length / 2).cast("int")),
            last_value=F.get(values, length - 1),
        )

    def build_entry_profiles(entry: Column, index: Column) -> Column:
        return F.array(
            *[build_profile(entry, index, series) for series in PROFILED_SERIES]
        )

    return _explode_for_latest_parses(
        parses, _flat_map_roster(["player_id", *PROFILED_SERIES], build_entry_profiles)
    )


def series_checkpoints(parses: DataFrame) -> DataFrame:
    """Extract five samples per aligned roster entry, at 0%, 25%, 50%, 75% and 100% of its series."""

    def build_checkpoints(entry: Column, index: Column) -> Column:
        length = aligned_length(entry)

        def sample_at(quarter: Column) -> Column:
            sample_index = F.least((quarter / 4 * length).cast("int"), length - 1)
            position = F.get(entry["position_log"], sample_index)
            return _literal_struct(
                roster_index=index,
                checkpoint=quarter,
                player_id=entry["player_id"],
                sample_index=sample_index.cast("long"),
                tick=position["tick"],
                relative_tick=position["tick"] - F.col("game_start_tick"),
                x=round_half_up(nan_as_null(position["x"])),
                y=round_half_up(nan_as_null(position["y"])),
                net_worth=F.get(entry["net_worth_t"], sample_index),
                xp=F.get(entry["xp_t"], sample_index),
            )

        return F.when(
            length > 0, F.transform(F.sequence(F.lit(0), F.lit(4)), sample_at)
        ).otherwise(F.array())

    return _explode_for_latest_parses(
        parses, _flat_map_roster(["player_id", *ALIGNED_SERIES], build_checkpoints)
    )


def match_context(parses: DataFrame) -> DataFrame:
    """Return each latest parse's teams, result and tick rate, estimated from its tick span and duration."""
    seconds = nan_as_null("duration_seconds")
    tick_span = F.col("game_end_tick") - F.col("game_start_tick")
    radiant_score, dire_score = (
        F.col(f"{side}_score").cast("string") for side in ("radiant", "dire")
    )
    return get_latest_parses(parses).select(
        "requested_match_id",
        round_half_up(nan_as_null("duration_minutes")).alias("match_minutes"),
        "radiant_team_name",
        "dire_team_name",
        F.concat(radiant_score, F.lit(" - "), dire_score).alias("score"),
        "radiant_win",
        tick_span.alias("tick_span"),
        F.when(seconds > 0, round_half_up(tick_span / seconds, 4)).alias(
            "estimated_ticks_per_second"
        ),
    )


def _log_profile_sql(
    prefix: str, index_sql: str, log_field: StructField, preview_entries: int
) -> str:
    """Build the SQL struct expression that profiles one log, referenced as ``prefix`` plus the field name."""
    column = f"{prefix}{log_field.name}"
    if isinstance(log_field.dataType, MapType):
        kind = "map"
        preview = (
            f"map_from_entries(slice(map_entries({column}), 1, {preview_entries}))"
        )
    else:
        kind = "list"
        preview = f"slice({column}, 1, {preview_entries})"
    return f"""struct(
        {index_sql} AS roster_index, '{log_field.name}' AS field, nvl2({column}, '{kind}', 'null') AS kind,
        nvl2({column}, size({column}), NULL) AS entries, to_json({preview}, map('ignoreNullFields', 'false')) AS preview)"""


def log_profiles(parses: DataFrame, preview_entries: int = 3) -> DataFrame:
    """Return the type, size and a JSON preview of every match log and every roster entry's logs."""
    match_sql = ", ".join(
        _log_profile_sql("", "int(NULL)", log, preview_entries)
        for log in MATCH_LOGS_SCHEMA
    )
    entry_sql = ", ".join(
        _log_profile_sql("entry.", "place", log, preview_entries)
        for log in PLAYER_LOGS_SCHEMA
    )
    rows = F.expr(
        f"concat(array({match_sql}), flatten(transform(players, (entry, place) -> array({entry_sql}))))"
    )
    return _explode_for_latest_parses(
        parses.withColumn("players", project_roster(*PLAYER_LOGS_SCHEMA.names)), rows
    )
