"""Per-minute net worth and experience metrics by player, by team and relative to hero baselines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.functions.numbers import round_half_up, sum_or_zero
from replaylake.functions.sides import radiant_lead
from replaylake.functions.slots import CyclicBins
from replaylake.operators.ranking import ranking_order, first_per_group, top_n_per_group
from replaylake.operators.samples import select_gameplay_samples, is_gameplay
from replaylake.operators.series import SeriesSpec, SeriesSet
from replaylake.schemas import PLAYER_KEY
from replaylake.workspace import checkpoint

_FIGHT_TIME_BINS = CyclicBins(width=60.0, count=128)


def game_minute() -> Column:
    return F.floor(F.col("game_time_seconds") / 60).cast("int")


def minute_snapshots(samples: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each player's last sample in every sampled minute."""
    gameplay = select_gameplay_samples(
        samples, "game_time_seconds", *columns
    ).withColumn("minute", game_minute())
    return first_per_group(
        gameplay,
        [*PLAYER_KEY, "minute"],
        F.desc("game_time_seconds"),
        F.desc("sample_index"),
    )


def _build_minute_series(samples: DataFrame, keys: Sequence[str]) -> SeriesSet:
    return SeriesSet.by_range(samples, keys, "minute", by="game_time_seconds", step=60)


def compute_minute_economy(samples: DataFrame) -> DataFrame:
    """Return each player's end-of-minute state and the gains since the previous observed minute.

    Missing minutes are not filled and losses stay negative.
    """
    snapshots = minute_snapshots(samples, "net_worth", "xp", "x", "y")
    return (
        _build_minute_series(samples, PLAYER_KEY)
        .with_previous(snapshots, "net_worth", "xp")
        .select(
            *PLAYER_KEY,
            "minute",
            round_half_up("game_time_seconds").alias("game_second"),
            "net_worth",
            (F.col("net_worth") - F.col("previous_net_worth")).alias(
                "net_worth_gained"
            ),
            "xp",
            (F.col("xp") - F.col("previous_xp")).alias("xp_gained"),
            round_half_up("x").alias("x"),
            round_half_up("y").alias("y"),
        )
    )


def best_minutes(economy: DataFrame, size: int = 10) -> DataFrame:
    """Return each player's top minutes by non-null net worth gain from :func:`compute_minute_economy`."""
    non_null_gains = economy.filter(F.col("net_worth_gained").isNotNull())
    return top_n_per_group(
        non_null_gains, PLAYER_KEY, ranking_order("net_worth_gained", "minute"), size
    ).select(*PLAYER_KEY, "rank", "minute", "net_worth_gained", "net_worth", "x", "y")


def compute_team_leads(samples: DataFrame) -> DataFrame:
    """Compute Radiant's net worth and experience lead per match and sampled minute."""
    return (
        minute_snapshots(samples, "is_radiant", "net_worth", "xp")
        .groupBy("match_id", "minute")
        .agg(
            F.count_if(F.col("is_radiant")).alias("radiant_players"),
            F.count_if(~F.col("is_radiant")).alias("dire_players"),
            radiant_lead("net_worth").alias("net_worth_lead"),
            radiant_lead("xp").alias("xp_lead"),
        )
    )


def build_advantage_timeline(samples: DataFrame) -> DataFrame:
    """Extend :func:`compute_team_leads` with the change in net worth lead since exactly one minute earlier."""
    leads = compute_team_leads(samples)
    is_consecutive = F.col("previous_minute") == F.col("minute") - 1
    lead_change = F.when(
        is_consecutive, F.col("net_worth_lead") - F.col("previous_net_worth_lead")
    )
    return (
        _build_minute_series(samples, ["match_id"])
        .with_previous(leads, "minute", "net_worth_lead")
        .select(*leads.columns, lead_change.alias("lead_change"))
    )


def find_comebacks(samples: DataFrame, matches: DataFrame) -> DataFrame:
    """Find matches whose winner trailed in net worth, with the maximum deficit, minutes behind and lead changes."""
    lead = F.col("net_worth_lead")
    nonzero_leads = (
        compute_team_leads(samples)
        .filter(lead != 0)
        .select("match_id", "minute", "net_worth_lead")
    )
    deficit = F.when(F.col("radiant_win"), -lead).otherwise(lead)
    min_margin = F.min(F.struct((-deficit).alias("margin"), "minute"))
    return (
        _build_minute_series(samples, ["match_id"])
        .with_previous(nonzero_leads, "net_worth_lead")
        .join(matches.select("match_id", "radiant_win").dropna(), "match_id")
        .groupBy("match_id", "radiant_win")
        .agg(
            (-min_margin["margin"]).alias("max_deficit"),
            min_margin["minute"].alias("deficit_minute"),
            F.count_if(deficit > 0).alias("minutes_behind"),
            F.count_if((lead > 0) != (F.col("previous_net_worth_lead") > 0)).alias(
                "lead_changes"
            ),
        )
        .filter(F.col("minutes_behind") > 0)
    )


def compute_teamfight_gains(samples: DataFrame, fights: DataFrame) -> DataFrame:
    """Compute each team's net worth gain between the first and last sample of every fight.

    The range join is binned by match and minute, so each sample is only compared with nearby fights.
    """
    fight_keys = ["match_id", "fight_start", "fight_end"]
    start = F.col("fight_start")
    end = F.col("fight_end")
    is_radiant = F.col("is_radiant")
    binned_fights = fights.filter(start <= end).withColumn(
        "slot", F.explode(_FIGHT_TIME_BINS.covering(start, end))
    )
    return (
        samples.filter(F.col("net_worth").isNotNull())
        .withColumn("slot", _FIGHT_TIME_BINS.of("game_time_seconds"))
        .join(binned_fights, ["match_id", "slot"])
        .filter(F.col("game_time_seconds").between(start, end))
        .groupBy(*fight_keys, "player_id")
        .agg(
            F.count("*").alias("samples"),
            (
                F.max_by("net_worth", "sample_index")
                - F.min_by("net_worth", "sample_index")
            ).alias("gain"),
            F.max_by(is_radiant, "sample_index").alias("is_radiant"),
        )
        .groupBy(*fight_keys)
        .agg(
            F.sum("samples").alias("samples"),
            F.count("*").alias("players"),
            sum_or_zero(F.when(is_radiant, F.col("gain"))).alias("radiant_gain"),
            sum_or_zero(F.when(~is_radiant, F.col("gain"))).alias("dire_gain"),
        )
    )


def compare_to_hero_baseline(samples: DataFrame) -> DataFrame:
    """Return each minute's net worth with the exact median and percentile rank across all games of that hero.

    A popular hero's peer group grows with the table, so its rows are never sorted in one partition. Ranks are
    computed on a histogram with one row per distinct net worth, which is then joined back.
    """
    peer_keys = ["hero_id", "minute"]
    net_worth = F.col("net_worth")
    peer_count = F.col("peers")
    cumulative_count = F.col("up_to")

    def compute_baselines(histogram: DataFrame, series: SeriesSpec) -> DataFrame:
        histogram = series.with_running_sums(histogram, up_to=F.col("equal"))
        histogram = series.with_totals(histogram, peers=F.max("up_to"))
        histogram = series.with_totals(
            histogram,
            lower_middle=F.min(F.when(2 * cumulative_count >= peer_count, net_worth)),
            upper_middle=F.min(F.when(2 * cumulative_count > peer_count, net_worth)),
        )
        return histogram.select(
            *peer_keys,
            "net_worth",
            "peers",
            (F.col("lower_middle") / 2 + F.col("upper_middle") / 2).alias(
                "median_net_worth"
            ),
            F.coalesce(
                F.try_divide(cumulative_count - F.col("equal"), peer_count - 1),
                F.lit(0.0),
            ).alias("percentile"),
        )

    snapshots = minute_snapshots(samples, "hero_id", "net_worth").filter(
        net_worth.isNotNull()
    )
    snapshots = checkpoint(snapshots.select(*PLAYER_KEY, *peer_keys, "net_worth"))
    value_counts = snapshots.groupBy(*peer_keys, "net_worth").agg(
        F.count("*").alias("equal")
    )
    baselines = SeriesSet.by_range(snapshots, peer_keys, "net_worth").apply(
        value_counts, compute_baselines
    )
    return snapshots.join(baselines, [*peer_keys, "net_worth"]).select(
        *PLAYER_KEY,
        "minute",
        "hero_id",
        "net_worth",
        "peers",
        "median_net_worth",
        "percentile",
    )


def estimate_net_worth_percentiles(
    samples: DataFrame, phase_seconds: int = 300, accuracy: int = 1000
) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of net worth per hero and game phase.

    Each estimate is an observed value, with a rank error of at most ``1 / accuracy`` of the group size.
    """
    percentiles = (10, 50, 90)
    estimates = F.percentile_approx(
        "net_worth", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        samples.filter(is_gameplay() & F.col("net_worth").isNotNull())
        .groupBy(
            "hero_id",
            F.floor(F.col("game_time_seconds") / phase_seconds)
            .cast("int")
            .alias("phase"),
        )
        .agg(
            F.count("*").alias("samples"),
            *[estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )
