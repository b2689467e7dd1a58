"""Builders for small input tables. All names, ids, addresses and damaged texts are made up for the tests."""

import bz2
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from replaylake.schemas import TABLE_SCHEMAS

LANDED_AT = datetime(2026, 8, 21, 12)
MATCH_DAY_START = 1_787_184_000
SQUARE_MAP = {
    "map_version": "test",
    "world_bounds": {"xmin": 0.0, "xmax": 100.0, "ymin": 0.0, "ymax": 100.0},
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def land(data_dir, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table; columns missing from a row are null."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def get_data_file_mtimes(folder) -> dict[str, int]:
    """Return the modification time of each Parquet and replay file in a lake, excluding reports."""
    paths = [
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.suffix in (".parquet", ".dem")
    ]
    return {
        str(path): path.stat().st_mtime_ns
        for path in paths
        if "reports" not in path.parts
    }


def corrupt_data_pages(parquet_file) -> None:
    """Corrupt a file's data pages, leaving its footer and Bloom filters intact, to prove that a scan skips them."""
    path = Path(parquet_file)
    row_group = pq.read_metadata(path).row_group(0)
    with path.open("r+b") as file:
        file.seek(len(b"PAR1"))
        file.write(
            b"\xff"
            * sum(
                row_group.column(i).total_compressed_size
                for i in range(row_group.num_columns)
            )
        )
    path.with_name(f".{path.name}.crc").write_bytes(b"")


@contextmanager
def rows_written(folder) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the row count of each table file the block created, even if moved."""

    def snapshot_files() -> dict[tuple, Path]:
        paths = [
            Path(name)
            for name in get_data_file_mtimes(folder)
            if "/_stale/files/" not in name
        ]
        return {(path.stat().st_ino, path.stat().st_mtime_ns): path for path in paths}

    before, row_counts = snapshot_files(), []
    yield row_counts
    row_counts += [
        pq.read_metadata(path).num_rows
        for file_id, path in snapshot_files().items()
        if file_id not in before
    ]


def make_response(response_id: int, league_id: int, body) -> dict:
    text = json.dumps(body) if isinstance(body, list) else body
    return {
        "response_id": response_id,
        "league_id": league_id,
        "fetched_at": LANDED_AT,
        "body": text,
    }


def make_fetch(fetch_id: int, match_id: int, payload) -> dict:
    text = json.dumps(payload, indent=2) if isinstance(payload, dict) else payload
    return {
        "fetch_id": fetch_id,
        "match_id": match_id,
        "fetched_at": LANDED_AT,
        "payload": text,
    }


def make_replay_file(path: str, content: bytes) -> dict:
    return {"path": path, "modified_at": LANDED_AT, "content": content}


def download(match_id: int, content: bytes = bz2.compress(b"replay")) -> dict:
    return make_replay_file(f"raw/replays/{match_id}.dem.bz2", content)


def roster_entry(seat: int, samples: int = 3, **changes) -> dict:
    return {
        "player_id": seat,
        "account_id": 100 + seat,
        "player_name": f"Player {seat}",
        "is_radiant": seat < 5,
        "hero_id": seat + 1,
        "tower_damage": 1,
        "position_log": [
            {"tick": 870 + 30 * index, "x": 10.0 * seat, "y": 5.0}
            for index in range(samples)
        ],
        "net_worth_t": [600 + 10 * index for index in range(samples)],
        "xp_t": [5 * index for index in range(samples)],
        **changes,
    }


def make_parse(
    parse_id: int, requested_id: int, samples: int = 3, tower_damage: int = 1, **changes
) -> dict:
    """Build a ``parsed_matches`` row that is valid by default; ``changes`` overrides individual fields."""
    return {
        "parse_id": parse_id,
        "requested_match_id": requested_id,
        "parsed_at": LANDED_AT,
        "match_id": requested_id,
        "radiant_win": True,
        "duration_seconds": 60.0,
        "game_start_tick": 900,
        "game_end_tick": 2700,
        "players": [
            roster_entry(seat, samples, tower_damage=tower_damage) for seat in range(10)
        ],
        **changes,
    }


def sample(
    match_id: int, player_id: int, sample_index: int, seconds: float, **values
) -> dict:
    return {
        "match_id": match_id,
        "player_id": player_id,
        "player_name": f"Player {player_id}",
        "hero_id": player_id + 1,
        "is_radiant": player_id < 5,
        "sample_index": sample_index,
        "tick": 900 + round(seconds * 30),
        "game_time_seconds": float(seconds),
        "game_time_minutes": seconds / 60,
        **values,
    }


def make_camp(camp_id, camp_type, x, y, rx, ry) -> dict:
    return {
        "id": camp_id,
        "type": camp_type,
        "center": {"x": x, "y": y},
        "zone": {"rx": rx, "ry": ry},
    }


def make_stale_rows(match=(), players=(), samples=()) -> dict[str, list[dict]]:
    """Build silver rows for the given match ids that differ from any derived from :func:`make_parse`."""
    return {
        "silver_match": [
            {"match_id": match_id, "game_end_tick": 7} for match_id in match
        ],
        "player_match": [
            {"match_id": match_id, "hero_id": 1, "tower_damage": 777}
            for match_id in players
        ],
        "player_timeseries": [sample(match_id, 0, 99, 0) for match_id in samples],
    }
