"""Spatial join of samples to neutral camps, with camp earnings, visits and routes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from replaylake.functions.numbers import (
    nan_as_null,
    round_half_up,
    round_half_even,
    sum_or_zero,
)
from replaylake.functions.slots import CyclicBins
from replaylake.operators.ranking import ranking_order, top_n_per_group
from replaylake.operators.samples import (
    delta_columns,
    select_gameplay_samples,
    build_player_series,
    with_deltas,
)
from replaylake.operators.series import SeriesSpec
from replaylake.schemas import PLAYER_KEY

CAMP_KEYS = ("camp_id", "camp_type")

_TILE_BINS = CyclicBins(width=256.0, count=128)

# Padding in world units added to a zone when tiling it, so rounding cannot exclude a point on the boundary.
_BOUNDARY_MARGIN = 1.0


def build_camp_zones(catalog: DataFrame) -> DataFrame:
    """Explode the catalog into one elliptical zone per row. ``camp_order`` keeps the list order as a tiebreaker."""
    return catalog.select(F.posexplode("camps").alias("camp_order", "camp")).select(
        "camp_order",
        F.col("camp.id").alias("camp_id"),
        F.col("camp.type").alias("camp_type"),
        nan_as_null("camp.center.x").alias("center_x"),
        nan_as_null("camp.center.y").alias("center_y"),
        nan_as_null("camp.zone.rx").alias("radius_x"),
        nan_as_null("camp.zone.ry").alias("radius_y"),
    )


def _tile_id(column: Column, row: Column) -> Column:
    return row * _TILE_BINS.count + column


def _build_tile_index(zones: DataFrame) -> DataFrame:
    """Return one row per ``zone`` and overlapping ``tile``. The map bounds its size, so it is safe to broadcast."""

    def explode_tiles(axis: str) -> Column:
        center = F.col(f"center_{axis}")
        radius = F.col(f"radius_{axis}") + _BOUNDARY_MARGIN
        return F.explode(_TILE_BINS.covering(center - radius, center + radius))

    return (
        zones.dropna(subset=["center_x", "center_y"])
        .filter((F.col("radius_x") > 0) & (F.col("radius_y") > 0))
        .withColumn("column", explode_tiles("x"))
        .withColumn("row", explode_tiles("y"))
        .select(
            _tile_id(F.col("column"), F.col("row")).alias("tile"),
            F.struct(*zones.columns).alias("zone"),
        )
    )


def _offsets(zone: str) -> tuple[Column, Column]:
    return F.col("x") - F.col(f"{zone}.center_x"), F.col("y") - F.col(
        f"{zone}.center_y"
    )


def _contains_point(zone: str) -> Column:
    dx, dy = _offsets(zone)
    norm_x = F.try_divide(dx, f"{zone}.radius_x")
    norm_y = F.try_divide(dy, f"{zone}.radius_y")
    return norm_x * norm_x + norm_y * norm_y <= 1


def _zone_priority(zone: str) -> Column:
    dx, dy = _offsets(zone)
    return F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), f"{zone}.camp_order")


def with_camps(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``camp_id`` and ``camp_type`` of the zone containing ``x`` and ``y``, keeping each row exactly once.

    Boundaries are inclusive. Overlaps are resolved by nearest centre, then by catalog order. A left join on the tile
    finds candidate zones, and an anti join drops the lower-priority ones. Both are broadcast joins, so neither shuffles.
    """
    tile_index = F.broadcast(_build_tile_index(zones))
    in_zone = (
        F.col("tile") == _tile_id(_TILE_BINS.of("x"), _TILE_BINS.of("y"))
    ) & _contains_point("zone")
    is_outranked = (
        (F.col("rival_tile") == F.col("tile"))
        & _contains_point("rival")
        & (_zone_priority("rival") < _zone_priority("zone"))
    )
    return (
        points.join(tile_index, in_zone, "left")
        .join(tile_index.toDF("rival_tile", "rival"), is_outranked, "left_anti")
        .select(*points.columns, "zone.camp_id", "zone.camp_type")
    )


def assign_camps(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each gameplay sample with its net worth delta and its camp, if any."""
    return with_camps(with_deltas(samples, "game_time_seconds", "x", "y"), zones)


def compute_camp_totals(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate sample count, gains and time span per player and camp. Samples outside all camps have a null camp."""
    return (
        assign_camps(samples, zones)
        .groupBy(*PLAYER_KEY, *CAMP_KEYS)
        .agg(
            F.count("*").alias("seconds_near_camp"),
            F.sum("gain").alias("positive_nw_growth"),
            F.max("gain").alias("max_positive_delta"),
            F.min("game_time_seconds").alias("first_second"),
            F.max("game_time_seconds").alias("last_second"),
        )
    )


def _has_camp_id_and_type() -> Column:
    """Check that the camp has both an id and a type, which is required for its earnings to count."""
    return F.col("camp_id").isNotNull() & F.col("camp_type").isNotNull()


def get_top_camps(totals: DataFrame, size: int = 20) -> DataFrame:
    """Return each player's top camps by net worth growth, given the output of :func:`compute_camp_totals`."""
    growth = F.col("positive_nw_growth")
    seconds = F.col("seconds_near_camp")
    return top_n_per_group(
        totals.filter(_has_camp_id_and_type()),
        PLAYER_KEY,
        ranking_order(growth, *CAMP_KEYS),
        size,
    ).select(
        *PLAYER_KEY,
        "rank",
        *CAMP_KEYS,
        seconds,
        growth,
        round_half_even(growth / seconds).alias("nw_growth_per_second"),
        "max_positive_delta",
        round_half_even(F.col("first_second") / 60).alias("first_minute"),
        round_half_even(F.col("last_second") / 60).alias("last_minute"),
    )


def compute_camp_contribution(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each player's sample count and share of net worth growth inside camps."""
    growth = F.col("positive_nw_growth")
    seconds = F.col("seconds_near_camp")
    camp_growth = F.sum(F.when(_has_camp_id_and_type(), growth))
    total_growth = F.when(camp_growth.isNotNull(), F.sum(growth))
    share_pct = F.when(total_growth == 0, 0.0).otherwise(
        round_half_up(F.try_divide(camp_growth, total_growth) * 100)
    )
    per_player = totals.groupBy(*PLAYER_KEY).agg(
        F.sum(seconds).alias("gameplay_snapshots"),
        sum_or_zero(F.when(F.col("camp_id").isNotNull(), seconds)).alias(
            "snapshots_near_camp"
        ),
        total_growth.alias("total_positive_growth"),
        camp_growth.alias("camp_positive_growth"),
        share_pct.alias("camp_share_pct"),
    )
    camps_loaded = zones.select(F.count("*")).scalar().alias("camps_loaded")
    return per_player.select(
        *PLAYER_KEY, camps_loaded, *per_player.columns[len(PLAYER_KEY) :]
    )


def _is_camp_change() -> Column:
    return ~F.col("camp_id").eqNullSafe(F.col("previous_camp_id"))


def camp_visits(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Group a player's consecutive samples in the same camp into visits, with their length and earnings."""

    def aggregate_visits(df: DataFrame, series: SeriesSpec) -> DataFrame:
        camp_samples = series.with_previous(df, "net_worth", "camp_id").filter(
            F.col("camp_id").isNotNull()
        )
        return (
            series.with_running_sums(
                camp_samples.withColumns(delta_columns()),
                arrivals=_is_camp_change().cast("long"),
            )
            .groupBy(
                *PLAYER_KEY,
                F.col("arrivals").cast("int").alias("visit_number"),
                "camp_id",
            )
            .agg(
                F.count("*").alias("samples"),
                F.min("game_time_seconds").alias("first_second"),
                F.max("game_time_seconds").alias("last_second"),
                F.sum("gain").alias("positive_nw_growth"),
            )
        )

    samples_with_camps = with_camps(
        select_gameplay_samples(samples, "game_time_seconds", "net_worth", "x", "y"),
        zones,
    )
    return build_player_series(samples).apply(
        samples_with_camps.drop("x", "y", "camp_type"), aggregate_visits
    )


def camp_routes(
    samples: DataFrame, zones: DataFrame, max_seconds: float = 300, size: int = 10
) -> DataFrame:
    """Return each hero's most frequent three-camp sequences completed within ``max_seconds``."""

    def build_route_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "route_hero_id": F.lag("hero_id", 2).over(window),
            "first_camp_id": F.lag("camp_id", 2).over(window),
            "second_camp_id": F.lag("camp_id", 1).over(window),
            "third_camp_id": F.col("camp_id"),
            "seconds": F.col("game_time_seconds")
            - F.lag("game_time_seconds", 2).over(window),
        }

    def extract_routes(camp_samples: DataFrame, series: SeriesSpec) -> DataFrame:
        camp_changes = (
            series.with_previous(camp_samples, "camp_id")
            .filter(_is_camp_change())
            .drop("previous_camp_id")
        )
        return series.looking_back(camp_changes, 2, build_route_columns)

    samples_with_camps = with_camps(
        select_gameplay_samples(samples, "hero_id", "game_time_seconds", "x", "y"),
        zones,
    )
    route_keys = ["first_camp_id", "second_camp_id", "third_camp_id"]
    route_counts = (
        build_player_series(samples)
        .apply(
            samples_with_camps.filter(F.col("camp_id").isNotNull()).drop(
                "x", "y", "camp_type"
            ),
            extract_routes,
        )
        .filter(F.col("seconds") <= max_seconds)
        .groupBy(F.col("route_hero_id").alias("hero_id"), *route_keys)
        .agg(F.count("*").alias("routes"), F.count_distinct("match_id").alias("games"))
    )
    return top_n_per_group(
        route_counts, ["hero_id"], ranking_order("routes", *route_keys), size
    ).select("hero_id", "rank", *route_keys, "routes", "games")
