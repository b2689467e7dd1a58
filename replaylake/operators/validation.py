"""Data quality rules for parsed matches.

Every rule is evaluated within a single parse row, so validation never explodes or shuffles samples. An error
blocks the whole match from being published; warnings and notes are only reported.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.arrays import count_distinct, count_nulls, count_where, sum_by
from replaylake.functions.json_text import prevent_inlining
from replaylake.functions.numbers import nan_as_null
from replaylake.functions.roster import aligned_length, project_roster
from replaylake.schemas import ALIGNED_SERIES, PLAYERS_PER_MATCH


class ValidationRule(NamedTuple):
    """A rule with a reported count ``n`` and a violation condition ``broken``, which defaults to ``n > 0``."""

    name: str
    severity: str
    n: Column
    broken: Column | None = None


def _has_match_id_mismatch() -> Column:
    return ~F.col("match_id").eqNullSafe(F.col("requested_match_id"))


def _roster_values(field: str) -> Column:
    return F.coalesce(F.col("players")[field], F.array())


def _roster_size() -> Column:
    return F.array_size(_roster_values("hero_id")).cast("long")


def unusual_lane_efficiency(percent: Column) -> Column:
    return ~nan_as_null(percent).between(0, 100)


def _with_sample_counts(parses: DataFrame) -> DataFrame:
    """Add the roster entries that produce samples, with their total row count and distinct player count."""
    sampled = F.filter(
        project_roster("player_id", *ALIGNED_SERIES),
        lambda entry: aligned_length(entry) > 0,
    )
    return parses.withColumn("sampled", sampled).withColumns(
        {
            "timeseries_rows": sum_by(F.col("sampled"), aligned_length),
            "timeseries_players": count_distinct(F.col("sampled.player_id")),
        }
    )


def _count_null_ticks() -> Column:
    return sum_by(
        F.col("sampled"), lambda entry: count_nulls(entry["position_log"]["tick"])
    )


def with_validation_result(
    parses: DataFrame, expected_players: int = PLAYERS_PER_MATCH
) -> DataFrame:
    """Add each parse's first rejection ``reason`` (null if it is valid) and its row counts."""
    is_misaligned = F.exists(
        project_roster(*ALIGNED_SERIES), lambda entry: aligned_length(entry).isNull()
    )
    reason = (
        F.when(_has_match_id_mismatch(), "match_id")
        .when(is_misaligned, "series_length")
        .when(
            F.col("game_start_tick").isNull() | (_count_null_ticks() > 0), "null_tick"
        )
        .when(_roster_size() != expected_players, "player_count")
        .when(count_nulls(_roster_values("hero_id")) > 0, "null_hero_id")
        .when(F.col("timeseries_players") != expected_players, "sampled_players")
    )
    return (
        _with_sample_counts(parses)
        .withColumns({"reason": reason, "players_found": _roster_size()})
        .drop("sampled")
        .withColumn("reason", prevent_inlining(F.col("reason")))
    )


def build_validation_summary(parses: DataFrame) -> DataFrame:
    """Return one row per parse with its acceptance flag, rejection reason and row counts."""
    results = with_validation_result(parses).withColumn(
        "accepted", F.col("reason").isNull()
    )
    count_cols = ("players_found", "timeseries_rows", "timeseries_players")
    return results.select(
        "parse_id", "requested_match_id", "accepted", "reason", *count_cols
    ).distinct()


def _evaluate_rules(parses: DataFrame, rules: list[ValidationRule]) -> DataFrame:
    def build_result_struct(rule: ValidationRule) -> Column:
        n = F.col(rule.name)
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.col("requested_match_id"),
            F.lit(rule.severity).alias("severity"),
            n.alias("n"),
            (n > 0 if rule.broken is None else rule.broken).alias("broken"),
        )

    return (
        parses.withColumns({rule.name: rule.n.cast("long") for rule in rules})
        .select("parse_id", F.inline(F.array(*map(build_result_struct, rules))))
        .filter("broken")
        .drop("broken")
        .distinct()
    )


def check_match_rules(
    parses: DataFrame, expected_players: int = PLAYERS_PER_MATCH
) -> DataFrame:
    """Validate the match ID, match columns and roster, returning one row per parse and violated rule."""
    lane_outlier_count = count_where(
        _roster_values("lane_efficiency_pct"), unusual_lane_efficiency
    )
    rules = [
        ValidationRule("match_id_mismatch", "error", _has_match_id_mismatch()),
        ValidationRule("null_match_id", "error", F.isnull("match_id")),
        ValidationRule(
            "player_count",
            "error",
            _roster_size(),
            broken=_roster_size() != expected_players,
        ),
        ValidationRule("null_hero_id", "error", count_nulls(_roster_values("hero_id"))),
        ValidationRule("null_radiant_win", "warning", F.isnull("radiant_win")),
        ValidationRule(
            "null_duration_seconds",
            "warning",
            F.isnull(nan_as_null("duration_seconds")),
        ),
        ValidationRule(
            "null_account_id", "warning", count_nulls(_roster_values("account_id"))
        ),
        ValidationRule("lane_efficiency_range", "note", lane_outlier_count),
    ]
    return _evaluate_rules(parses, rules)


def check_sample_rules(
    parses: DataFrame, expected_players: int = PLAYERS_PER_MATCH
) -> DataFrame:
    """Validate the samples each parse would produce, returning one row per parse and violated rule."""
    sampled = F.col("sampled")
    row_count = F.col("timeseries_rows")
    player_count = F.col("timeseries_players")

    def get_series_lengths(player_id: Column) -> Column:
        entries = F.filter(
            sampled, lambda entry: entry["player_id"].eqNullSafe(player_id)
        )
        return F.transform(entries, aligned_length)

    def count_series_nulls(series: str) -> Column:
        return sum_by(sampled[series], count_nulls)

    # Entries with the same player ID all start at index 0, so the longest one gives the distinct row count.
    distinct_row_count = sum_by(
        F.array_distinct(sampled["player_id"]),
        lambda player_id: F.array_max(get_series_lengths(player_id)),
    )
    rules = [
        ValidationRule("no_samples", "error", row_count, broken=row_count == 0),
        ValidationRule(
            "sampled_players",
            "error",
            player_count,
            broken=player_count != expected_players,
        ),
        ValidationRule(
            "null_match_id", "error", F.when(F.isnull("match_id"), row_count)
        ),
        ValidationRule(
            "null_game_start_tick",
            "error",
            F.when(F.isnull("game_start_tick"), row_count),
        ),
        ValidationRule(
            "null_player_id", "error", sum_by(get_series_lengths(F.lit(None)))
        ),
        ValidationRule("null_tick", "error", _count_null_ticks()),
        ValidationRule("duplicate_samples", "error", row_count - distinct_row_count),
        ValidationRule("null_net_worth", "warning", count_series_nulls("net_worth_t")),
        ValidationRule("null_xp", "warning", count_series_nulls("xp_t")),
    ]
    return _evaluate_rules(_with_sample_counts(parses), rules)


def check_all_rules(parses: DataFrame) -> DataFrame:
    """Union the match and sample rule violations, with ``scope`` set to ``match`` or ``samples``."""
    match_violations = check_match_rules(parses).withColumn("scope", F.lit("match"))
    return match_violations.union(
        check_sample_rules(parses).withColumn("scope", F.lit("samples"))
    )


def find_length_mismatches(parses: DataFrame) -> DataFrame:
    """Return the roster entries whose three series cannot be aligned, with the length of each series."""
    entries = F.posexplode(
        project_roster("player_id", "player_name", *ALIGNED_SERIES)
    ).alias("roster_index", "entry")
    aliases = ("position_entries", "net_worth_entries", "xp_entries")
    lengths = [
        F.array_size(f"entry.{series}").alias(name)
        for series, name in zip(ALIGNED_SERIES, aliases)
    ]
    return (
        parses.select("parse_id", "requested_match_id", entries)
        .filter(aligned_length(F.col("entry")).isNull())
        .select(
            "parse_id",
            "roster_index",
            "requested_match_id",
            "entry.player_id",
            "entry.player_name",
            *lengths,
        )
        .distinct()
    )
