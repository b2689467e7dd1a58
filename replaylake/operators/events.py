"""Derive match records, events, kill context, teamfights and ward coverage from decoded replays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.functions.arrays import binary_search_floor
from replaylake.functions.numbers import nan_as_null
from replaylake.functions.roster import project_roster
from replaylake.functions.slots import CyclicBins
from replaylake.schemas import (
    ALIGNED_SERIES,
    MATCH_LOGS_SCHEMA,
    PLAYER_RESULT_SCHEMA,
    ROSTER_ENTRY_SCHEMA,
    TICKS_PER_SECOND,
)

# Log field -> event types it contains, for match records and roster entries respectively.
_MATCH_LOG_TYPES = {
    "combat_log": ["hero_kill"],
    "roshans": ["boss"],
    "objectives": ["tower", "barracks", "boss"],
}
_PLAYER_LOG_TYPES = {
    "kills_log": ["hero_kill"],
    "buyback_log": ["buyback"],
    "runes_log": ["rune"],
}


def build_match_records(replays: DataFrame) -> DataFrame:
    """Convert each replay to the nested record expected by ingestion, including all its ``events``.

    ``status`` is ``parsed``, ``id_mismatch`` if the replay contains a different match, or ``unreadable``, in which case
    all record fields are null. Logs that cannot be derived from a replay are null.
    """

    def build_log(event_types: list[str], actor: Column | None = None) -> Column:
        def matches_filter(event: Column) -> Column:
            return event["type"].isin(event_types) & F.lit(
                actor is None or event["actor"] == actor
            )

        return F.transform(
            F.filter("events", matches_filter), lambda event: F.to_json(event)
        )

    def build_roster_entry(player: Column, index: Column) -> Column:
        fields = {name: player[name] for name in PLAYER_RESULT_SCHEMA.names}
        fields |= {name: F.get("tracks", index)[name] for name in ALIGNED_SERIES}
        fields |= {
            name: build_log(event_types, index)
            for name, event_types in _PLAYER_LOG_TYPES.items()
        }
        return F.struct(
            *[F.lit(fields.get(name)).alias(name) for name in ROSTER_ENTRY_SCHEMA.names]
        ).cast(ROSTER_ENTRY_SCHEMA)

    logs = {
        name: build_log(event_types) for name, event_types in _MATCH_LOG_TYPES.items()
    }
    status = F.when(F.isnull("problem"), "parsed").when(
        F.col("problem") == "other_match", "id_mismatch"
    )
    return replays.select(
        "requested_match_id",
        status.otherwise("unreadable").alias("status"),
        "problem",
        "match.*",
        *[
            F.lit(logs.get(field.name)).cast(field.dataType).alias(field.name)
            for field in MATCH_LOGS_SCHEMA
        ],
        "events",
        F.transform("players", build_roster_entry).alias("players"),
    )


def explode_record_samples(records: DataFrame) -> DataFrame:
    """Explode :func:`build_match_records` to one row per sample. Records or roster entries with none keep one row."""
    match_cols = [
        "status",
        "match_id",
        "leagueid",
        "duration_seconds",
        "radiant_win",
        "game_start_tick",
        "events",
    ]
    player_cols = ["player_id", "steam_id", "player_name", "hero_id"]
    entries = F.posexplode_outer(project_roster(*player_cols, *ALIGNED_SERIES)).alias(
        "roster_index", "entry"
    )
    zipped_samples = F.posexplode_outer(F.arrays_zip(*ALIGNED_SERIES)).alias(
        "sample_index", "sample"
    )
    return (
        records.withColumn("events", F.array_size("events").cast("long"))
        .select("requested_match_id", *match_cols, entries)
        .select("requested_match_id", "roster_index", *match_cols, "entry.*")
        .select(
            "requested_match_id",
            "roster_index",
            *match_cols,
            *player_cols,
            zipped_samples,
        )
        .selectExpr(
            *(
                "requested_match_id",
                "roster_index",
                "bigint(sample_index) AS sample_index",
                *match_cols,
                *player_cols,
            ),
            *(
                "sample.position_log.*",
                "sample.net_worth_t AS net_worth",
                "sample.xp_t AS xp",
            ),
        )
    )


def extract_event_rows(replays: DataFrame) -> DataFrame:
    """Return one row per event, with its actor and target looked up in the roster."""
    return _explode_events(replays).select(
        "match_id",
        F.col("event_index").cast("long"),
        "tick",
        ((F.col("tick") - F.col("game_start_tick")) / TICKS_PER_SECOND).alias(
            "game_time_seconds"
        ),
        F.col("type").alias("event_type"),
        F.col("key").alias("event_key"),
        *(
            "handle",
            "x",
            "y",
            "acting.player_id",
            "acting.hero_id",
            "acting.is_radiant",
        ),
        F.col("targeted.player_id").alias("target_player_id"),
        F.col("targeted.hero_id").alias("target_hero_id"),
    )


def compute_kill_context(
    replays: DataFrame, near_distance: float = 1200.0
) -> DataFrame:
    """Compute the victim's net worth and the number of nearby allies and enemies for every hero kill.

    Player state is an as-of lookup: the latest sample at or before the kill's tick, with ties going to the last in the
    file. Each track is sorted once and binary searched within its own row, so samples are never exploded or shuffled.
    """

    def enrich_kill(kill: Column) -> Column:
        killer, victim = (
            F.get("players", kill[role].try_cast("int")) for role in ("actor", "target")
        )
        return F.struct(
            *[kill[name].alias(name) for name in ("tick", "x", "y", "target")],
            killer["player_id"].alias("killer_player_id"),
            victim["player_id"].alias("victim_player_id"),
            victim["is_radiant"].alias("victim_side"),
        )

    def sort_by_tick(track: Column) -> Column:
        positions = track["position_log"]
        indices = F.slice(F.sequence(F.lit(0), F.size(positions)), 1, F.size(positions))
        samples = F.arrays_zip(
            positions["tick"],
            indices,
            positions["x"],
            positions["y"],
            track["net_worth_t"],
        )
        return F.sort_array(
            samples.cast(
                "array<struct<tick: long, place: int, x: double, y: double, worth: long>>"
            )
        )

    def with_state(kill: Column) -> Column:
        return F.struct(
            kill.alias("kill"),
            binary_search_floor(F.col("track"), "tick", kill["tick"]).alias("state"),
        )

    kills = F.transform(
        F.filter("events", lambda event: event["type"] == "hero_kill"), enrich_kill
    )
    tracks = F.posexplode_outer(F.transform("tracks", sort_by_tick)).alias(
        "entry", "track"
    )
    player_states = (
        replays.select(
            "match.match_id", kills.alias("kills"), "players.is_radiant", "tracks"
        )
        .select("match_id", "kills", "is_radiant", tracks)
        .withColumn("side", F.get("is_radiant", "entry"))
        .select(
            "match_id", "entry", "side", F.posexplode(F.transform("kills", with_state))
        )
        .selectExpr(
            "match_id",
            "pos + 1 AS kill_number",
            "entry",
            "side",
            "col.kill.*",
            "col.state",
        )
    )
    dx = F.expr("state.x - x")
    dy = F.expr("state.y - y")
    is_victim = F.expr("entry = target")
    distance = nan_as_null(F.sqrt(dx * dx + dy * dy))
    ally_distance = F.when(F.expr("side = victim_side") & ~is_victim, distance)
    enemy_distance = F.when(F.expr("side != victim_side"), distance)
    has_victim_side = F.count("victim_side") > 0
    return player_states.groupBy(
        "match_id", "kill_number", "tick", "killer_player_id", "victim_player_id"
    ).agg(
        F.max(F.when(is_victim, F.col("state.worth"))).alias("victim_net_worth"),
        F.when(has_victim_side, F.count_if(ally_distance <= near_distance)).alias(
            "defenders"
        ),
        F.when(has_victim_side, F.count_if(enemy_distance <= near_distance)).alias(
            "attackers"
        ),
        F.min(ally_distance).alias("nearest_ally"),
    )


def detect_teamfights(
    replays: DataFrame,
    max_ticks: int = 450,
    max_distance: float = 3000.0,
    min_kills: int = 3,
) -> DataFrame:
    """Detect teamfights by single-linkage clustering of hero kills that are close in both time and position.

    Each replay is a single row, so clustering runs within that row and only the labelled kills are shuffled.
    """

    def assign_clusters(kills_per_match: pa.Array) -> pa.Array:
        cluster_ids = [
            _cluster_kills(kills.values, max_ticks, max_distance)
            for kills in kills_per_match
        ]
        return pa.array(cluster_ids, pa.list_(pa.int64()))

    def is_kill_with_position(event: Column) -> Column:
        return (event["type"] == "hero_kill") & nan_as_null(
            event["x"] + event["y"]
        ).isNotNull()

    cluster_ids = F.arrow_udf(assign_clusters, "array<long>")("events")
    labelled = F.zip_with(
        "events",
        cluster_ids,
        lambda kill, cluster_id: kill.withField("first_kill", cluster_id),
    )
    kills = _explode_events(
        replays.withColumn(
            "events", F.filter("events", is_kill_with_position)
        ).withColumn("events", labelled)
    )
    kill_participants = F.expr(
        "array(IF(isnull(acting), NULL, actor), IF(isnull(targeted), NULL, target))"
    )
    fight_participants = F.array_distinct(
        F.array_compact(F.flatten(F.collect_set(kill_participants)))
    )
    fights = kills.groupBy("match_id", "first_kill").agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.count("*").alias("kills"),
        F.avg("x").alias("center_x"),
        F.avg("y").alias("center_y"),
        F.count_if("targeted.is_radiant").alias("radiant_deaths"),
        F.count_if(~F.col("targeted.is_radiant")).alias("dire_deaths"),
        F.size(fight_participants).cast("long").alias("participants"),
    )
    fight_number = (
        F.row_number()
        .over(Window.partitionBy("match_id").orderBy("first_kill"))
        .alias("fight_number")
    )
    return fights.filter(F.col("kills") >= min_kills).select(
        "match_id", fight_number, *fights.columns[2:]
    )


def compute_ward_coverage(
    replays: DataFrame, vision_radius: float = 1600.0
) -> DataFrame:
    """Return each placed ward with its removal and the enemy samples within ``vision_radius`` during its lifetime.

    The spatial join is keyed on match and map tile, so each sample is only compared with nearby wards.
    """
    wards = _compute_ward_lifetimes(replays)
    tile_bins = CyclicBins(width=vision_radius, count=64)
    ward_tiles = wards.withColumn(
        "is_radiant", ~F.col("is_radiant")
    ).withColumnsRenamed({"x": "ward_x", "y": "ward_y"})
    samples = _explode_positions(replays)
    for axis in "xy":
        center = F.col(f"ward_{axis}")
        ward_tiles = ward_tiles.filter(center.isNotNull())
        ward_tiles = ward_tiles.withColumn(
            f"tile_{axis}",
            F.explode(
                tile_bins.covering(
                    center - vision_radius - 1, center + vision_radius + 1
                )
            ),
        )
        samples = samples.withColumn(f"tile_{axis}", tile_bins.of(axis))
    dx = F.col("x") - F.col("ward_x")
    dy = F.col("y") - F.col("ward_y")
    enemy_counts = (
        samples.join(ward_tiles, ["match_id", "is_radiant", "tile_x", "tile_y"])
        .filter(
            F.expr("tick >= placed_tick AND coalesce(tick < removed_tick, true)")
            & (dx * dx + dy * dy <= vision_radius**2)
        )
        .groupBy("match_id", "ward_number")
        .agg(
            F.count("*").alias("enemy_samples"),
            F.count_distinct("entry").alias("enemies"),
        )
    )
    return wards.join(enemy_counts, ["match_id", "ward_number"], "left").fillna(
        0, ["enemy_samples", "enemies"]
    )


def _explode_events(replays: DataFrame) -> DataFrame:
    """Return one row per event with its fields and the ``acting`` and ``targeted`` roster entries."""

    def with_roster_entries(event: Column) -> Column:
        for name, role in (("acting", "actor"), ("targeted", "target")):
            entry = F.get("players", event[role].try_cast("int"))
            player_info = F.struct(
                *[
                    entry[field].alias(field)
                    for field in ("player_id", "hero_id", "is_radiant")
                ]
            )
            event = event.withField(name, F.when(entry.isNotNull(), player_info))
        return event

    exploded = F.posexplode(F.transform("events", with_roster_entries)).alias(
        "event_index", "event"
    )
    return (
        replays.select("match.match_id", "match.game_start_tick", exploded)
        .select("match_id", "game_start_tick", "event_index", "event.*")
        .withColumns({axis: nan_as_null(axis) for axis in "xy"})
    )


def _cluster_kills(
    kills: pa.StructArray, max_ticks: int, max_distance: float
) -> np.ndarray:
    """Label each kill in a match with the lowest kill index in its cluster, using a ``max_ticks`` sliding window."""
    tick, x, y = (kills.field(name).to_numpy() for name in ("tick", "x", "y"))
    order = np.argsort(tick)
    labels = np.arange(len(kills))
    for i, window_start in enumerate(
        np.searchsorted(tick[order], tick[order] - max_ticks)
    ):
        kill = order[i]
        window = order[window_start : i + 1]
        neighbor_labels = labels[
            window[
                (x[window] - x[kill]) ** 2 + (y[window] - y[kill]) ** 2
                <= max_distance**2
            ]
        ]
        labels[np.isin(labels, neighbor_labels)] = neighbor_labels.min(
            initial=labels[kill]
        )
    return labels


def _compute_ward_lifetimes(replays: DataFrame) -> DataFrame:
    removal = F.when(
        (F.col("type") == "ward_removed") & F.isnotnull("handle"),
        F.struct("tick", "actor"),
    )
    descending_window = Window.partitionBy("match_id", "handle").orderBy(
        F.desc("event_index")
    )
    return (
        _explode_events(replays)
        .filter(F.col("type").isin("ward_placed", "ward_removed"))
        .repartition("match_id")
        .withColumn(
            "removal", F.last(removal, ignorenulls=True).over(descending_window)
        )
        .filter(F.col("type") == "ward_placed")
        .select(
            "match_id",
            F.row_number()
            .over(Window.partitionBy("match_id").orderBy("event_index"))
            .alias("ward_number"),
            F.col("key").alias("ward_type"),
            *("acting.player_id", "acting.is_radiant", "x", "y"),
            F.col("tick").alias("placed_tick"),
            F.col("removal.tick").alias("removed_tick"),
            ((F.col("removal.tick") - F.col("tick")) / TICKS_PER_SECOND).alias(
                "lifetime_seconds"
            ),
            F.isnotnull("removal.actor").alias("destroyed"),
        )
    )


def _explode_positions(replays: DataFrame) -> DataFrame:
    tracks = replays.select(
        "match.match_id", "players.is_radiant", "tracks.position_log"
    )
    entries = tracks.select(
        "match_id",
        F.posexplode(F.arrays_zip("is_radiant", "position_log")).alias(
            "entry", "track"
        ),
    )
    return entries.select(
        "match_id", "entry", "track.is_radiant", F.inline("track.position_log")
    )
