"""Data quality checks and control totals for the Silver tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.numbers import content_checksum, sum_or_zero
from replaylake.operators.economy import minute_snapshots
from replaylake.operators.samples import build_player_series
from replaylake.operators.validation import unusual_lane_efficiency
from replaylake.schemas import PLAYER_KEY, TICKS_PER_SECOND

# Silver table -> (row count column, control total column, control total SQL expression), computed per match.
_CONTROL_TOTALS = {
    "silver_match": ("match_rows", "game_end_tick", "max(game_end_tick)"),
    "player_match": ("player_rows", "tower_damage", "sum(tower_damage)"),
    "player_timeseries": ("sample_rows", "sample_net_worth", "sum(net_worth)"),
}


def find_lane_efficiency_outliers(players: DataFrame) -> DataFrame:
    """Return player results with a lane efficiency outside 0 to 100, leaving the values unchanged."""
    outliers = players.filter(unusual_lane_efficiency(F.col("lane_efficiency_pct")))
    return outliers.select(
        *PLAYER_KEY, "player_name", "hero_name", "lane_efficiency_pct"
    )


def fit_lane_efficiency(players: DataFrame, samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of lane efficiency on the end-of-minute value, per measure and minute.

    Duplicate player results are reduced to their maximum efficiency. ``above_100_predicted`` is the mean prediction
    for players above 100: if it also exceeds 100, those values follow the same trend and are not data errors.
    """
    measures = ["net_worth", "xp"]
    value = F.col("value")
    efficiency = F.col("efficiency")
    efficiencies = (
        players.groupBy(*PLAYER_KEY)
        .agg(F.max("lane_efficiency_pct").alias("efficiency"))
        .dropna()
    )
    points = (
        minute_snapshots(samples, *measures)
        .join(efficiencies, list(PLAYER_KEY))
        .unpivot(["minute", "efficiency"], measures, "measure", "value")
        .dropna()
    )
    # Detect constant columns with min and max, since floating-point error can make their variance nonzero.
    value_var, efficiency_var = (
        F.when(F.min(col) < F.max(col), F.var_pop(col)) for col in (value, efficiency)
    )
    slope = F.try_divide(F.covar_pop(value, efficiency), value_var)
    intercept = F.avg(efficiency) - slope * F.avg(value)
    return points.groupBy("measure", "minute").agg(
        F.count("*").alias("players"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.try_divide(
            F.covar_pop(value, efficiency), F.sqrt(value_var * efficiency_var)
        ).alias("correlation"),
        F.count_if(efficiency > 100).alias("above_100"),
        (intercept + slope * F.avg(F.when(efficiency > 100, value))).alias(
            "above_100_predicted"
        ),
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name. Aggregating the result replaces a chain of full outer joins."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def table_totals(table: str, rows: DataFrame) -> DataFrame:
    """Compute the row count and control total per match for one Silver table."""
    count_name, total_name, total_expr = _CONTROL_TOTALS[table]
    return rows.groupBy("match_id").agg(
        F.expr(f"count(*) AS {count_name}"), F.expr(f"{total_expr} AS {total_name}")
    )


def combine_table_totals(*totals: DataFrame) -> DataFrame:
    """Combine the three :func:`table_totals` results into one row per match. Missing row counts default to 0."""
    count_names, total_names, _ = zip(*_CONTROL_TOTALS.values())
    agg_exprs = [f"coalesce(max({name}), 0L) AS {name}" for name in count_names]
    agg_exprs += [f"max({name}) AS {name}" for name in total_names]
    return _union_all(*totals).groupBy("match_id").agg(*map(F.expr, agg_exprs))


def summarize_match_contents(
    matches: DataFrame, players: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return row counts and control totals for every match present in any of the three tables."""
    return combine_table_totals(
        *map(table_totals, _CONTROL_TOTALS, (matches, players, samples))
    )


def find_integrity_violations(
    matches: DataFrame, players: DataFrame, samples: DataFrame
) -> DataFrame:
    """Check integrity across the three tables and return one row per match and violated rule."""
    results = players.select(*PLAYER_KEY, F.lit(1).alias("result"), "net_worth")
    recordings = samples.groupBy(*PLAYER_KEY).agg(
        F.lit(1).alias("recording"),
        F.max_by("net_worth", "sample_index").alias("final"),
    )
    final_net_worth = F.max("final")
    per_player = (
        _union_all(
            matches.select("match_id", F.lit(1).alias("match")), results, recordings
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            *[F.count(name).alias(name) for name in ("match", "result", "recording")],
            (
                (final_net_worth != F.min("net_worth"))
                | (final_net_worth != F.max("net_worth"))
            ).alias("contradicted"),
        )
    )
    has_player_id = F.col("player_id").isNotNull()
    result_count = F.col("result")
    rules = {
        "missing_match": F.sum("match") == 0,
        "missing_players": F.sum(result_count) == 0,
        "missing_samples": F.sum("recording") == 0,
        "null_player_id": sum_or_zero(F.when(~has_player_id, result_count)),
        "repeated_player_id": sum_or_zero(
            F.when(has_player_id & (result_count > 1), result_count - 1)
        ),
        "unknown_player": F.count_if((F.col("recording") > 0) & (result_count == 0)),
        "final_net_worth": F.count_if("contradicted"),
    }
    return (
        per_player.groupBy("match_id")
        .agg(
            *[violations.cast("long").alias(rule) for rule, violations in rules.items()]
        )
        .unpivot("match_id", list(rules), "rule", "n")
        .filter(F.col("n") > 0)
    )


def compute_recording_health(samples: DataFrame, matches: DataFrame) -> DataFrame:
    """Report sampling intervals, missing values and the gap before match end for each sampled player."""
    tick_delta = F.col("tick") - F.col("previous_tick")
    interval = F.when(tick_delta > 0, tick_delta)
    flagged = samples.select(
        *(*PLAYER_KEY, "sample_index", "tick", "game_time_seconds"),
        (F.isnull("x") | F.isnull("y")).alias("unplaced"),
        F.isnull("net_worth").alias("unvalued"),
    )
    health = (
        build_player_series(samples)
        .with_previous(flagged, "tick")
        .groupBy(*PLAYER_KEY)
        .agg(
            F.count("*").alias("samples"),
            (F.avg(interval) / TICKS_PER_SECOND).alias("seconds_per_sample"),
            (F.max(interval) / TICKS_PER_SECOND).alias("longest_gap_seconds"),
            F.count_if(tick_delta == 0).alias("repeated_ticks"),
            F.count_if(tick_delta < 0).alias("backward_ticks"),
            F.count_if("unplaced").alias("missing_positions"),
            F.count_if("unvalued").alias("missing_net_worths"),
            F.max("game_time_seconds").alias("last_second"),
        )
    )
    end_gap = (F.col("duration_seconds") - F.col("last_second")).alias(
        "seconds_before_match_end"
    )
    return health.join(matches, "match_id", "left").select(*health.columns, end_gap)


def find_differing_matches(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the matches in ``rebuilt`` whose rows differ from ``stored``. Only checksums are shuffled."""

    def compute_checksums(df: DataFrame, side: str) -> DataFrame:
        checksum = content_checksum(stored.columns)
        return df.groupBy("match_id").agg(
            F.count("*").alias(f"{side}_rows"), checksum.alias(side)
        )

    return (
        compute_checksums(rebuilt, "rebuilt")
        .join(compute_checksums(stored, "stored"), "match_id", "left")
        .filter(~F.col("stored").eqNullSafe(F.col("rebuilt")))
        .select(
            "match_id", F.zeroifnull("stored_rows").alias("stored_rows"), "rebuilt_rows"
        )
    )


def summarize_sample_file_layout(samples: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the control totals and file count per match for a file-backed sample table.

    ``extra_aggs`` are computed in the same scan. They must be additive across any grouping of the samples.
    """
    per_file = samples.groupBy(
        *PLAYER_KEY, F.col("_metadata.file_path").alias("file")
    ).agg(
        F.count("*").alias("rows"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.sum("net_worth").alias("net_worth"),
        *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
    )
    return per_file.groupBy("match_id").agg(
        F.sum("rows").alias("sample_rows"),
        F.count_distinct("player_id").alias("players"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.sum("net_worth").alias("net_worth_sum"),
        F.count_distinct("file").alias("files"),
        *[F.sum(name).alias(name) for name in extra_aggs],
    )
