"""Explicit schemas for every table the library reads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP_NTZ = TimestampNTZType()

# A player is keyed by match and player slot; names and account IDs are not reliable identifiers.
PLAYER_KEY = ("match_id", "player_id")

TICKS_PER_SECOND = 30.0
PLAYERS_PER_SIDE = 5
PLAYERS_PER_MATCH = 2 * PLAYERS_PER_SIDE


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def get_field_types(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return a name-to-type mapping of the given fields (all by default), for use with :func:`record`."""
    return {name: schema[name].dataType for name in names or schema.names}


MATCH_SCHEMA = record(
    match_id=LONG,
    league_id=LONG,
    duration_seconds=DOUBLE,
    duration_minutes=DOUBLE,
    pre_game_duration=LONG,
    radiant_team_id=LONG,
    radiant_team_name=STRING,
    radiant_team_tag=STRING,
    dire_team_id=LONG,
    dire_team_name=STRING,
    dire_team_tag=STRING,
    radiant_score=LONG,
    dire_score=LONG,
    radiant_win=BOOLEAN,
    first_blood_time=LONG,
    game_mode=LONG,
    game_start_tick=LONG,
    game_end_tick=LONG,
    tower_status_radiant=LONG,
    tower_status_dire=LONG,
    barracks_status_radiant=LONG,
    barracks_status_dire=LONG,
)

PLAYER_RESULT_SCHEMA = record(
    player_id=LONG,
    account_id=LONG,
    steam_id=LONG,
    player_name=STRING,
    team=LONG,
    is_radiant=BOOLEAN,
    hero_id=LONG,
    hero_name=STRING,
    win=BOOLEAN,
    kills=LONG,
    deaths=LONG,
    assists=LONG,
    kda=DOUBLE,
    last_hits=LONG,
    denies=LONG,
    net_worth=LONG,
    level=LONG,
    hero_damage=LONG,
    hero_healing=LONG,
    tower_damage=LONG,
    buyback_count=LONG,
    rune_pickups=LONG,
    obs_placed=LONG,
    sen_placed=LONG,
    lane_role=LONG,
    lane_efficiency_pct=DOUBLE,
    teamfight_participation=DOUBLE,
)

PLAYER_MATCH_SCHEMA = record(match_id=LONG, **get_field_types(PLAYER_RESULT_SCHEMA))

PLAYER_TIMESERIES_SCHEMA = record(
    match_id=LONG,
    player_id=LONG,
    account_id=LONG,
    player_name=STRING,
    hero_id=LONG,
    hero_name=STRING,
    is_radiant=BOOLEAN,
    sample_index=LONG,
    tick=LONG,
    game_time_seconds=DOUBLE,
    game_time_minutes=DOUBLE,
    x=DOUBLE,
    y=DOUBLE,
    net_worth=LONG,
    xp=LONG,
)

_SERIES_TYPE = ArrayType(LONG)
_EVENTS_TYPE = ArrayType(STRING)
_COUNTERS_TYPE = MapType(STRING, LONG)

PLAYER_LOGS_SCHEMA = record(
    position_log=ArrayType(record(tick=LONG, x=DOUBLE, y=DOUBLE)),
    net_worth_t=_SERIES_TYPE,
    xp_t=_SERIES_TYPE,
    gold_t=_SERIES_TYPE,
    lh_t=_SERIES_TYPE,
    dn_t=_SERIES_TYPE,
    kills_log=_EVENTS_TYPE,
    purchase_log=_EVENTS_TYPE,
    buyback_log=_EVENTS_TYPE,
    runes_log=_EVENTS_TYPE,
    damage_targets=_COUNTERS_TYPE,
    damage_inflictor=_COUNTERS_TYPE,
    damage_inflictor_received=_COUNTERS_TYPE,
    damage_taken=_COUNTERS_TYPE,
    ability_uses=_COUNTERS_TYPE,
    ability_targets=_COUNTERS_TYPE,
    item_uses=_COUNTERS_TYPE,
)

MATCH_LOGS_SCHEMA = record(
    teamfights=_EVENTS_TYPE,
    opendota_teamfights=_EVENTS_TYPE,
    combat_log=_EVENTS_TYPE,
    roshans=_EVENTS_TYPE,
    objectives=_EVENTS_TYPE,
)

ROSTER_ENTRY_SCHEMA = record(
    **get_field_types(PLAYER_RESULT_SCHEMA), **get_field_types(PLAYER_LOGS_SCHEMA)
)

# Maps match columns to the replay parser's field names where the two differ.
PARSER_FIELD_NAMES = {"league_id": "leagueid"}

REPLAY_RECORD_SCHEMA = record(
    **{
        PARSER_FIELD_NAMES.get(name, name): dtype
        for name, dtype in get_field_types(MATCH_SCHEMA).items()
    },
    **get_field_types(MATCH_LOGS_SCHEMA),
    players=ArrayType(ROSTER_ENTRY_SCHEMA),
)

PARSED_MATCHES_SCHEMA = record(
    parse_id=LONG,
    requested_match_id=LONG,
    parsed_at=TIMESTAMP_NTZ,
    **get_field_types(REPLAY_RECORD_SCHEMA),
)

# The three index-aligned arrays of a roster entry, with one element per sample.
ALIGNED_SERIES = ("position_log", "net_worth_t", "xp_t")


def _prune_parse_schema(**entry_fields: DataType) -> StructType:
    fields = {
        name: dtype
        for name, dtype in get_field_types(PARSED_MATCHES_SCHEMA).items()
        if name not in MATCH_LOGS_SCHEMA.names
    }
    return record(**{**fields, "players": ArrayType(record(**entry_fields))})


# The subset of parsed fields that is written to the Silver tables.
STORED_ENTRY_SCHEMA = record(
    **get_field_types(PLAYER_RESULT_SCHEMA),
    **get_field_types(PLAYER_LOGS_SCHEMA, *ALIGNED_SERIES),
)
STORED_PARSES_SCHEMA = _prune_parse_schema(**get_field_types(STORED_ENTRY_SCHEMA))

# Validation needs the ticks but not the coordinates, and Spark's schema pruning does not handle nested arrays.
PARSES_WITHOUT_POSITIONS_SCHEMA = _prune_parse_schema(
    **{
        **get_field_types(STORED_ENTRY_SCHEMA),
        "position_log": ArrayType(record(tick=LONG)),
    }
)

LEAGUE_RESPONSES_SCHEMA = record(
    response_id=LONG, league_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING
)

LISTING_RECORD_SCHEMA = record(
    match_id=LONG,
    start_time=LONG,
    radiant_team_id=LONG,
    radiant_team_name=STRING,
    dire_team_id=LONG,
    dire_team_name=STRING,
)

MATCH_DOCUMENTS_SCHEMA = record(
    fetch_id=LONG, match_id=LONG, fetched_at=TIMESTAMP_NTZ, payload=STRING
)

DOCUMENT_SCHEMA = record(
    match_id=LONG,
    leagueid=LONG,
    start_time=LONG,
    duration=LONG,
    radiant_score=LONG,
    dire_score=LONG,
    radiant_win=BOOLEAN,
    replay_url=STRING,
    picks_bans=ArrayType(record(is_pick=BOOLEAN, hero_id=LONG, team=LONG, order=LONG)),
    objectives=ArrayType(record(time=LONG, type=STRING, team=LONG)),
    teamfights=ArrayType(record(start=LONG, end=LONG)),
)

REPLAY_FILES_SCHEMA = record(path=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY)

SILVER_FILES_SCHEMA = record(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)

PLAYER_REQUESTS_SCHEMA = record(request_id=LONG, match_id=LONG, player_name=STRING)

MAP_CONSTANTS_SCHEMA = record(
    map_version=STRING,
    world_bounds=record(xmin=DOUBLE, xmax=DOUBLE, ymin=DOUBLE, ymax=DOUBLE),
)

CAMP_CATALOG_SCHEMA = record(
    map_version=STRING,
    camps=ArrayType(
        record(
            id=LONG,
            type=STRING,
            center=record(x=DOUBLE, y=DOUBLE),
            zone=record(rx=DOUBLE, ry=DOUBLE),
        )
    ),
)

MAP_IMAGE_SCHEMA = record(map_version=STRING, content=BINARY)

REPLAY_RECORDINGS_SCHEMA = record(
    requested_match_id=LONG, staged_at=TIMESTAMP_NTZ, content=BINARY
)

REPLAY_RESPONSES_SCHEMA = record(
    url=STRING,
    status=LONG,
    location=STRING,
    wait_seconds=DOUBLE,
    content_length=LONG,
    body=BINARY,
)

TABLE_SCHEMAS = {
    "league_responses": LEAGUE_RESPONSES_SCHEMA,
    "match_documents": MATCH_DOCUMENTS_SCHEMA,
    "replay_files": REPLAY_FILES_SCHEMA,
    "parsed_matches": PARSED_MATCHES_SCHEMA,
    "silver_match": MATCH_SCHEMA,
    "player_match": PLAYER_MATCH_SCHEMA,
    "player_timeseries": PLAYER_TIMESERIES_SCHEMA,
    "silver_files": SILVER_FILES_SCHEMA,
    "player_requests": PLAYER_REQUESTS_SCHEMA,
    "map_constants": MAP_CONSTANTS_SCHEMA,
    "camp_catalog": CAMP_CATALOG_SCHEMA,
    "map_picture": MAP_IMAGE_SCHEMA,
    "replay_recordings": REPLAY_RECORDINGS_SCHEMA,
    "replay_answers": REPLAY_RESPONSES_SCHEMA,
}
