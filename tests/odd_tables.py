"""A small data folder in which nearly every row is odd. Everything in it is made up for the tests."""

import bz2
import json
import math
import random

import zstandard
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from replaylake import schemas
from tests import made_up

PLAYER_NAMES = ["ann", "ANN", "Anna", " ann ", "", "a/b\\c d", "50%", ".*", "<&>"]
PLAYER_NAMES += [
    "Ёж",
    "ёж",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{CAT}",
    "\N{FULLWIDTH TILDE}",
]

# These ids span the boundary between two match id blocks of a lake.
MATCH_IDS = [8_999_999_990 + offset for offset in range(24)]


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            name: self.shuffled(getattr(self, name)())
            for name in schemas.TABLE_SCHEMAS
            if hasattr(self, name)
        }

    def replay_answers(self) -> list[dict]:
        """Return no replay host responses; the download tests build their own."""
        return []

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def one_of(self, *options):
        return self.random.choice(options)

    def rarely(self, probability: float = 0.12) -> bool:
        return self.random.random() < probability

    def or_null(self, value, probability: float = 0.12):
        return None if self.rarely(probability) else value

    def with_repeats(self, rows: list) -> list:
        return rows + [row for row in rows if self.rarely(0.2)]

    def value(self, data_type: DataType, nan: bool = True):
        """Return a random nullable value of the given type, with low cardinality so that ties are common."""
        if self.rarely():
            return None
        if isinstance(data_type, StructType):
            return self.row(data_type, nan)
        if isinstance(data_type, ArrayType):
            return self.with_repeats(
                [
                    self.value(data_type.elementType)
                    for _ in range(self.random.randrange(7))
                ]
            )
        if isinstance(data_type, MapType):
            return [
                (name, self.value(data_type.valueType))
                for name in self.random.sample(PLAYER_NAMES, self.one_of(0, 2, 7))
            ]
        if data_type == schemas.DOUBLE:
            return self.one_of(
                -1.0,
                0.0,
                0.125,
                0.375,
                2.5,
                3.0,
                100.0,
                111.0,
                math.nan if nan else 1.0,
            )
        return self.random.choice(
            {schemas.STRING: PLAYER_NAMES, schemas.BOOLEAN: [True, False]}.get(
                data_type, [0, 0, 1, 1, 2, 5]
            )
        )

    def row(self, schema: StructType, nan: bool = True) -> dict:
        return {field.name: self.value(field.dataType, nan) for field in schema}

    def as_json(self, value) -> str | None:
        """Serialize a value to JSON, occasionally returning null or malformed text on purpose."""
        text = json.dumps(
            value, indent=self.one_of(None, 2), ensure_ascii=self.rarely(0.5)
        )
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            text + "x",
            text + text,
            f"[{text}",
            "<html>502</html>",
            "{'a': 1}",
        ]
        return (
            self.random.choice(malformed)
            if self.rarely(0.3)
            else self.one_of(text, f" {text}\n")
        )

    def thinned(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if not self.rarely()}

    def league_responses(self) -> list[dict]:
        day_start = made_up.MATCH_DAY_START
        dst_gap_time = 1_772_937_000

        def make_listing_record() -> dict:
            start_time = self.one_of(
                None,
                0,
                -61,
                day_start - 1,
                day_start,
                day_start + 86_399,
                day_start + 86_400,
                dst_gap_time,
            )
            extra_fields = {
                "Match_Id": 1,
                "series": {"match_id": 2, "games": [None]},
                "": None,
            }
            overrides = {
                "match_id": self.or_null(self.random.choice(MATCH_IDS)),
                "start_time": start_time,
            }
            return self.thinned(
                {**self.row(schemas.LISTING_RECORD_SCHEMA), **overrides, **extra_fields}
            )

        bodies = [
            self.as_json([make_listing_record() for _ in range(self.one_of(0, 3, 14))])
            for _ in range(40)
        ]
        rows = [
            made_up.make_response(response_id, response_id % 13, body)
            for response_id, body in enumerate(bodies)
        ]
        return self.with_repeats(
            [*rows, made_up.make_response(99, 1, '{"error": "slow down"}')]
        )

    def match_documents(self) -> list[dict]:
        pick_ban_type = schemas.DOCUMENT_SCHEMA["picks_bans"].dataType.elementType

        def make_document() -> dict:
            seconds = (None, -(2**62), -30, 0, 59, 60, 61, 200, 8000, 2**62)
            fights = [
                {"start": self.one_of(*seconds), "end": self.one_of(*seconds)}
                for _ in range(9)
            ]
            url = self.one_of(None, "", " ", "http://replays.invalid/é.dem.bz2")
            overrides = {
                "teamfights": fights,
                "replay_url": url,
                "mirror": {"replay_url": "http://mirror.invalid"},
            }
            draft = [
                self.value(pick_ban_type) for _ in range(self.one_of(0, 3, 16, 16))
            ]
            return self.thinned(
                {
                    **self.row(schemas.DOCUMENT_SCHEMA),
                    **overrides,
                    "picks_bans": self.with_repeats(draft),
                }
            )

        rows = [
            made_up.make_fetch(
                fetch_id, self.random.choice(MATCH_IDS), self.as_json(make_document())
            )
            for fetch_id in range(50)
        ]
        refetches = [{**row, "fetch_id": row["fetch_id"] + 100} for row in rows[:6]]
        return self.with_repeats(
            [
                *rows,
                *refetches,
                made_up.make_fetch(200, 1, "[{}]"),
                made_up.make_fetch(201, 2, "{}"),
            ]
        )

    def replay_files(self) -> list[dict]:
        contents = [
            b"",
            b"B",
            b"BZh",
            b"\0\1\2\3\4",
            bz2.compress(b"r"),
            zstandard.compress(b"r"),
            bytes(131_072),
        ]
        patterns = [
            "raw/replays/{}.dem.bz2",
            "staging/replays/{}.dem",
            "raw/replays/0{}.dem.bz2",
        ]
        patterns += [
            "raw/replays/{}.dem.bz2.part",
            "raw/replays/{}.dem",
            "staging/replays/{}.dem\n",
        ]
        paths = [
            pattern.format(match_id)
            for pattern in patterns
            for match_id in [*MATCH_IDS, 10**18, "٣"]
        ]
        return [
            made_up.make_replay_file(path, self.random.choice(contents))
            for path in paths
            if not self.rarely(0.3)
        ]

    def silver_files(self) -> list[dict]:
        paths = [
            f"silver/{table}/match_id={match_id}/{name}"
            for table in ("match", "player_match", "player_timeseries", "Match")
            for match_id in [*MATCH_IDS, "abc", "007", 10**19]
            for name in (
                "part-00000.parquet",
                "part-00000.parquet.tmp",
                "_temporary/part-00000.parquet",
                "",
            )
        ]
        listing = [
            {
                "path": path,
                "size_bytes": self.one_of(0, 9),
                "modified_at": made_up.LANDED_AT,
            }
            for path in paths
        ]
        return [entry for entry in listing if not self.rarely(0.2)]

    def roster_entry(self, player_id: int) -> dict:
        num_samples = self.one_of(1, 2, 5, 8)
        position_schema = schemas.PLAYER_LOGS_SCHEMA[
            "position_log"
        ].dataType.elementType
        return {
            **self.row(schemas.ROSTER_ENTRY_SCHEMA),
            "player_id": player_id,
            "hero_id": self.one_of(1, 2, 3),
            "position_log": [
                {**self.row(position_schema), "tick": self.random.randrange(99)}
                for _ in range(num_samples)
            ],
            "net_worth_t": [self.value(schemas.LONG) for _ in range(num_samples)],
            "xp_t": [self.value(schemas.LONG) for _ in range(num_samples)],
        }

    def parsed_matches(self) -> list[dict]:
        no_samples = {"position_log": [], "net_worth_t": [], "xp_t": []}
        null_position = {"position_log": [None], "net_worth_t": [1], "xp_t": [1]}
        entry_faults = [
            {"player_id": None},
            {"player_id": 3},
            {"hero_id": None},
            {"xp_t": None},
            {"xp_t": []},
        ]
        rows = []
        for parse_id in range(64):
            requested_id = MATCH_IDS[parse_id % 20] if parse_id < 40 else parse_id
            roster = [self.roster_entry(player_id) for player_id in range(10)]
            faults = [{"match_id": None}, {"match_id": 5}, {"game_start_tick": None}]
            faults += [
                {"players": players}
                for players in (None, [], roster[1:], roster * 2, [None, *roster[1:]])
            ]
            faults += [
                {
                    "players": [
                        {**roster[0], **fault},
                        {**roster[1], **fault},
                        *roster[2:],
                    ]
                }
                for fault in (*entry_faults, no_samples, null_position)
            ]
            valid_fields = {
                "match_id": requested_id,
                "game_start_tick": 40,
                "players": self.shuffled(roster),
            }
            fault = (
                faults[parse_id % len(faults)]
                if parse_id >= 49 or self.rarely(0.3)
                else {}
            )
            metadata = {
                "parse_id": parse_id,
                "requested_match_id": requested_id,
                "parsed_at": made_up.LANDED_AT,
            }
            rows.append(
                {
                    **self.row(schemas.REPLAY_RECORD_SCHEMA),
                    **metadata,
                    **valid_fields,
                    **fault,
                }
            )
        return self.with_repeats(rows)

    def silver_match(self) -> list[dict]:
        matchups = [
            {},
            {"radiant_team_id": 1, "dire_team_id": 2},
            {"radiant_team_id": 2, "dire_team_id": 1},
            {},
        ]
        return [
            {
                **self.row(schemas.MATCH_SCHEMA, nan=False),
                "match_id": match_id,
                **self.random.choice(matchups),
            }
            for match_id in MATCH_IDS[2:]
        ]

    def player_match(self) -> list[dict]:
        return self.with_repeats(
            [
                {
                    **self.row(schemas.PLAYER_MATCH_SCHEMA, nan=False),
                    "match_id": match_id,
                    "player_id": self.or_null(player_id),
                    "hero_id": self.random.randrange(8),
                    "hero_name": self.one_of(
                        None, "npc_dota_hero_b", "npc_dota_hero_npc_dota_hero_a", "c"
                    ),
                }
                for match_id in MATCH_IDS[1:5] + MATCH_IDS[6:-2]
                for player_id in range(10)
            ]
        )

    def player_timeseries(self) -> list[dict]:
        coordinates = (
            -0.125,
            0.0,
            10.0,
            15.0,
            18.0,
            20.0,
            25.0,
            30.0,
            60.0,
            70.0,
            99.875,
            100.0,
            1215.0,
            40_000.0,
        )
        rows = []
        for match_id, error_rate in zip(MATCH_IDS, (0.0, 0.15, 0.0, 0.02, 0.0) * 2):
            match_times = [-40.0]
            while len(match_times) < 45:
                match_times.append(
                    match_times[-1] + self.one_of(-50, 0, 0.5, 1, 20, 20, 20, 60, 130)
                )
            for player_id in range(10):
                net_worth, sample_index = 600, 0
                player_times = (
                    match_times[: self.one_of(1, 4, 9)]
                    if self.rarely(error_rate)
                    else match_times
                )
                stationary_times = (
                    [match_times[-1]] * (59 + player_id % 3)
                    if match_id == MATCH_IDS[0]
                    else []
                )
                for step, seconds in enumerate(player_times + stationary_times):
                    net_worth += self.one_of(-90, 0, 0, 1, 45, 200) * (player_id != 9)
                    x, y = (
                        self.random.choices(coordinates, k=2)
                        if step < len(player_times)
                        else (45.0, 45.0)
                    )
                    values = {
                        "x": x,
                        "y": y,
                        "net_worth": net_worth,
                        "xp": step,
                        "is_radiant": player_id < 5,
                    }
                    values |= {
                        "player_name": PLAYER_NAMES[player_id % 8],
                        "account_id": player_id,
                    }
                    values = {
                        name: self.or_null(value, error_rate)
                        for name, value in values.items()
                    }
                    hero_id = 9 if self.rarely(error_rate) else player_id % 3
                    rows.append(
                        made_up.sample(
                            match_id,
                            player_id,
                            sample_index,
                            seconds,
                            hero_id=hero_id,
                            **values,
                        )
                    )
                    sample_index += self.one_of(1, 1, 1, 1, 2, 30)
        return rows

    def player_requests(self) -> list[dict]:
        requests = [
            (self.random.choice(MATCH_IDS), self.one_of(*PLAYER_NAMES, "n", "nobody"))
            for _ in range(200)
        ]
        requests += [(match_id, "ann") for match_id in range(40, 64)]
        return [
            {"request_id": request_id, "match_id": match_id, "player_name": name}
            for request_id, (match_id, name) in enumerate(requests)
        ]

    def map_constants(self) -> list[dict]:
        return [made_up.SQUARE_MAP]

    def camp_catalog(self) -> list[dict]:
        camps = [
            made_up.make_camp(7, "small", 15, 15, 6, 3),
            made_up.make_camp(3, "large", 25, 15, 5, 3),
            made_up.make_camp(9, "ancient", 30, 30, 0, 3),
            made_up.make_camp(8, "ancient", 20, 20, -50, -50),
            made_up.make_camp(None, "small", 60, 60, 10, 10),
            made_up.make_camp(4, None, 100, 100, 30, 40),
            made_up.make_camp(3, "medium", 70, 20, 12, 12),
            made_up.make_camp(5, "wide", 20_000, 25, 1e9, 1),
            made_up.make_camp(6, "small", 10, 10, math.nan, 9),
            made_up.make_camp(2, "small", None, 10, 9, 9),
            made_up.make_camp(1, "small", 10, 70, 25, 35),
            {"id": 11, "type": "small"},
            None,
        ]
        return [{"map_version": "test", "camps": camps}]
