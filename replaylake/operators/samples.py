"""Shared operators for the sample table: gameplay filtering, net-worth deltas and per-player coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.numbers import sum_or_zero
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.operators.ranking import first_per_group, top_n_per_group
from replaylake.operators.series import MAX_WINDOW_ROWS, SeriesSet
from replaylake.schemas import PLAYER_KEY, PLAYERS_PER_MATCH
from replaylake.session import get_shuffle_partitions

TICK_KEY = ("match_id", "tick")

_REQUEST_KEY = ["match_id", "player_name"]


def is_gameplay() -> Column:
    """Return whether a sample was taken at or after the start of the game."""
    return F.col("game_time_seconds") >= 0


def select_gameplay_samples(samples: DataFrame, *columns: str) -> DataFrame:
    """Select the sample key and the given columns, excluding pre-game samples."""
    return samples.filter(is_gameplay()).select(*PLAYER_KEY, "sample_index", *columns)


def build_player_series(samples: DataFrame) -> SeriesSet:
    """Build one series per player, ordered by ``sample_index``."""
    return SeriesSet.by_range(samples, PLAYER_KEY, "sample_index")


def get_last_sample_per_tick(samples: DataFrame) -> DataFrame:
    """Return each player's last sample per tick, partitioned so that grouping by ``TICK_KEY`` needs no further shuffle.

    A stalled clock can produce any number of samples on one tick. Sample indexes are unique per player, so rows with
    a low index always fit in one window. The rest, found only in oversized recordings, are deduplicated before the
    shuffle. Parquet statistics let the scan for those rows skip normal row groups.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_group(df, [*TICK_KEY, "player_id"], F.desc("sample_index"))

    fits_window = F.col("sample_index").between(
        0, MAX_WINDOW_ROWS // PLAYERS_PER_MATCH - 1
    )
    overflow = samples.filter(~fits_window | F.isnull("sample_index"))
    # Downstream tasks both sort and aggregate, so halve the partition size to leave enough memory for both.
    num_partitions = 2 * get_shuffle_partitions(samples.sparkSession)
    return deduplicate(
        deduplicate(overflow)
        .unionByName(samples.filter(fits_window))
        .repartition(num_partitions, *TICK_KEY)
    )


def delta_columns() -> dict[str, Column]:
    """Return ``net_worth_delta``, the change from ``previous_net_worth``, and ``gain``, the delta if positive, else 0."""
    delta = F.col("net_worth") - F.col("previous_net_worth")
    return {"net_worth_delta": delta, "gain": F.greatest(delta, F.lit(0))}


def with_deltas(samples: DataFrame, *columns: str) -> DataFrame:
    """Return gameplay samples with the given columns and the net-worth change since the previous sample.

    A change is attributed to the position where it is observed. Filter on position only afterwards, because
    an out-of-bounds sample is still needed to compute the next sample's delta.
    """
    gameplay = select_gameplay_samples(samples, "net_worth", *columns)
    return (
        build_player_series(samples)
        .with_previous(gameplay, "net_worth")
        .withColumns(delta_columns())
    )


def delta_count_aggregates() -> list[Column]:
    """Return aggregates over :func:`with_deltas` that are additive across any grouping of a player's samples."""
    delta = F.col("net_worth_delta")
    return [
        F.count("previous_net_worth").alias("snapshots"),
        F.count_if(delta > 0).alias("positive_snapshots"),
        F.count_if(delta == 0).alias("zero_snapshots"),
        F.count_if(delta < 0).alias("negative_snapshots"),
        F.sum("gain").alias("total_positive_growth"),
    ]


def sum_delta_counts(counts: DataFrame, players: DataFrame) -> DataFrame:
    """Sum :func:`delta_count_aggregates` per player. Everyone in ``players`` gets a row, even without counts."""
    has_deltas = F.sum("snapshots") > 0
    detail_columns = (
        "positive_snapshots",
        "zero_snapshots",
        "negative_snapshots",
        "total_positive_growth",
    )
    return (
        counts.unionByName(players.select(*PLAYER_KEY), allowMissingColumns=True)
        .groupBy(*PLAYER_KEY)
        .agg(
            sum_or_zero("snapshots").alias("snapshots"),
            *[F.when(has_deltas, F.sum(name)).alias(name) for name in detail_columns],
        )
    )


def delta_stats(samples: DataFrame) -> DataFrame:
    """Count each player's positive, zero and negative net-worth deltas between gameplay samples."""
    counts = with_deltas(samples).groupBy(*PLAYER_KEY).agg(*delta_count_aggregates())
    return sum_delta_counts(counts, samples.filter(~is_gameplay()))


def sample_spans(samples: DataFrame) -> DataFrame:
    """Compute each player's first and last sample time and sample count, including pre-game samples."""
    return samples.groupBy(
        *PLAYER_KEY, "account_id", "player_name", "hero_name", "is_radiant"
    ).agg(
        F.min("game_time_seconds").alias("first_second"),
        F.max("game_time_seconds").alias("last_second"),
        F.count("*").alias("samples"),
    )


def preview_samples(samples: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` samples of each match, ordered by ``player_id`` and ``sample_index``."""
    return top_n_per_group(
        samples, ["match_id"], ["player_id", "sample_index"], n
    ).select(
        "match_id",
        F.col("rank").alias("position"),
        *(
            "player_id",
            "player_name",
            "hero_name",
            "sample_index",
            "tick",
            "game_time_seconds",
        ),
        *("x", "y", "net_worth", "xp"),
    )


def select_requested_samples(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the gameplay samples, with deltas, for each request, joined on match id and exact player name.

    Deltas are computed once per player, even if multiple requests refer to the same player.
    """
    measures = ("game_time_seconds", "x", "y", "net_worth")
    request_keys = prepare_for_skew_join(requests.select(*_REQUEST_KEY).distinct())
    selected = select_gameplay_samples(samples, "player_name", *measures).join(
        request_keys, _REQUEST_KEY, "left_semi"
    )
    series = SeriesSet.by_range(samples, [*_REQUEST_KEY, "player_id"], "sample_index")
    return (
        series.with_previous(selected, "net_worth")
        .withColumns(delta_columns())
        .join(requests, _REQUEST_KEY)
        .select(
            "request_id",
            "player_id",
            "sample_index",
            "match_id",
            *measures,
            "net_worth_delta",
        )
    )


def find_unmatched_requests(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests for which :func:`select_requested_samples` yields no rows."""
    sampled_keys = samples.filter(is_gameplay()).select(*_REQUEST_KEY).distinct()
    unmatched_keys = (
        requests.select(*_REQUEST_KEY)
        .distinct()
        .join(sampled_keys, _REQUEST_KEY, "left_anti")
    )
    return requests.join(
        prepare_for_skew_join(unmatched_keys), _REQUEST_KEY, "left_semi"
    ).select(*requests.columns)
