"""Replay contents and downloads. All files, addresses and damaged bytes are made up for the tests."""

import bz2
import hashlib
import json
import math
import random
import struct
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replaylake.operators import parses, validation
from replaylake.plans import raw, replays
from replaylake.sources.keyed_table import KeyedTable
from replaylake.sources.lake import Lake
from replaylake.sources.recordings import split_into_frames, decode_recordings
from replaylake.sources.tables import read_table
from tests import made_up
from tests.compare import assert_rows_equal
from tests.stops import is_table_named, stopped_at

ROSTER = [
    {"player_id": 7, "hero_id": 1, "is_radiant": True},
    {"player_id": 3, "hero_id": 2, "is_radiant": False},
    {},
]


def encode_frame(kind: int, tick: int, payload: bytes | dict) -> bytes:
    payload = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return struct.pack("<BII", kind, tick, len(payload)) + payload


def encode_event(tick: int, kind: str, **fields) -> bytes:
    return encode_frame(4, tick, {"type": kind, **fields})


def make_recording(requested_id: int, *frames: bytes, roster=ROSTER, **match) -> dict:
    match = encode_frame(
        1, 0, {"match_id": requested_id, "leagueid": 70, "game_start_tick": 60, **match}
    )
    body = b"".join(
        [b"REPLAY01", *frames, *(encode_frame(2, 0, entry) for entry in roster), match]
    )
    content = body + struct.pack("<I", zlib.crc32(body))
    return {
        "requested_match_id": requested_id,
        "staged_at": made_up.LANDED_AT,
        "content": content,
    }


def read_output_records(spark, data_dir: str, output_dir):
    replays.replay_parse(spark, data_dir, str(output_dir))
    return spark.read.parquet(f"{output_dir}/replay_parse/records")


# Snapshot record: (roster index, x, y, net worth, XP). None marks a field omitted from the record.
RECORDS = st.tuples(
    st.integers(0, 2),
    *[st.none() | st.floats(width=32)] * 2,
    *[st.none() | st.integers(-2, 2)] * 2,
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2**32 - 1), st.lists(RECORDS, max_size=5)), max_size=6
    )
)
def test_tracks_match_naive_forward_fill(snapshots):
    frames, latest = [], [[None] * 4 for _ in ROSTER]
    expected = [{"position_log": [], "net_worth_t": [], "xp_t": []} for _ in ROSTER]
    for tick, records in snapshots:
        payload = b""
        for roster_index, *values in records:
            present_fields = {
                field: value for field, value in enumerate(values) if value is not None
            }
            payload += bytes(
                [roster_index, sum(1 << field for field in present_fields)]
            )
            for field, value in present_fields.items():
                payload += struct.pack("<f" if field < 2 else "<i", value)
                latest[roster_index][field] = (
                    None if (math.isnan(value) if field < 2 else value == -1) else value
                )
            x, y, net_worth, xp = latest[roster_index]
            for series, value in zip(
                expected[roster_index].values(),
                ({"tick": tick, "x": x, "y": y}, net_worth, xp),
            ):
                series.append(value)
        frames.append(encode_frame(3, tick, payload))
    assert split_into_frames(make_recording(1, *frames)["content"])[
        "tracks"
    ].to_pylist() == [expected]


def test_decoding_200_mb_of_snapshots_uses_under_1_gb_of_memory():
    snapshot = encode_frame(
        3,
        30,
        b"".join(struct.pack("<BBffii", i % 3, 15, 1, 2, 3, i) for i in range(10)),
    )
    content = make_recording(
        1, snapshot * (num_snapshots := 200_000_000 // len(snapshot))
    )["content"]
    tracemalloc.start()
    try:
        tracks = split_into_frames(content)["tracks"].flatten()
        assert tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() < 2**30
    finally:
        tracemalloc.stop()
    assert np.array_equal(
        tracks.field("xp_t")[1].values, np.tile([1, 4, 7], num_snapshots)
    )


def test_downloads_and_parses_300_mb_replay(spark, tmp_path):
    snapshots = [
        encode_frame(3, tick, struct.pack("<BBi", 0, 4, tick)) for tick in range(50_000)
    ]
    recording = make_recording(1, encode_frame(9, 0, bytes(300 << 20)), *snapshots)
    responses = [{"url": "large", "status": 200, "body": recording["content"]}]
    fetches = [made_up.make_fetch(1, 1, {"replay_url": "large"})]
    data_dir = made_up.land(
        tmp_path,
        match_documents=fetches,
        replay_answers=responses,
        replay_recordings=[recording],
    )

    assert (
        raw.replay_download(spark, data_dir, f"{tmp_path}/lake").first().outcome
        == "downloaded"
    )
    assert (tmp_path / "lake/raw/replays/1.dem.bz2").read_bytes() == recording[
        "content"
    ]
    assert_rows_equal(
        replays.replay_parse(spark, data_dir).selectExpr("sum(net_worth)"),
        [(sum(range(50_000)),)],
    )


def test_parse_returns_all_samples_and_keeps_players_and_matches_without_samples(
    spark, tmp_path
):
    with_samples = make_recording(
        1,
        encode_frame(3, 30, struct.pack("<BBi", 1, 4, 9) * 2),
        encode_event(5, "rune"),
        roster=ROSTER[:2],
    )
    files = [
        with_samples,
        make_recording(2, roster=[], match_id=5),
        {**make_recording(3), "content": b""},
        make_recording(9),
    ]
    result_df = replays.replay_parse(
        spark,
        made_up.land(tmp_path, replay_recordings=files),
        str(tmp_path),
        [1, 2, 3, 4],
    )
    expected = [
        (1, 0, None, "parsed", 1, 1, 7, None),
        *[(1, 1, index, "parsed", 1, 1, 3, 9) for index in (0, 1)],
        (2, None, None, "id_mismatch", 5, 0, None, None),
        (3, None, None, "unreadable", *[None] * 4),
        (4, None, None, "not_found", *[None] * 4),
    ]
    assert_rows_equal(
        result_df.select(*result_df.columns[:5], "events", "player_id", "net_worth"),
        expected,
    )
    problems = [
        (2, "id_mismatch", "other_match"),
        (3, "unreadable", "too_short"),
        (4, "not_found", None),
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/replay_parse/problems"), problems)


def make_full_match_recording(requested_id: int, sampled: int = 10, **match) -> dict:
    roster = [
        {"player_id": 9 - i, "account_id": i, "hero_id": 1, "kills": 2}
        for i in range(10)
    ]
    initial_snapshot = b"".join(
        struct.pack("<BBii", i, 12, 5, 0) for i in range(sampled)
    )
    unchanged_snapshot = b"".join(struct.pack("<BB", i, 0) for i in range(sampled))
    match = {"radiant_win": True, "duration_seconds": 60.0, **match}
    return make_recording(
        requested_id,
        encode_frame(3, 30, initial_snapshot),
        encode_frame(3, 105, unchanged_snapshot),
        roster=roster,
        **match,
    )


def test_replay_ingest_is_idempotent_and_resumes_after_interruption(spark, tmp_path):
    files = [
        make_full_match_recording(1, radiant_win=None),
        make_full_match_recording(2),
        make_full_match_recording(4, sampled=9),
        make_full_match_recording(5, match_id=1),
    ]
    files += [{**make_recording(match_id), "content": b"cut"} for match_id in (3, 6)]
    data_dir = made_up.land(
        tmp_path,
        replay_recordings=files,
        **made_up.make_stale_rows([2, 3], [3], [2, 3, 4]),
    )
    lake = Lake(spark, tmp_path / "lake")
    published_stats = (1, 10, 20, 20, 100, 1.5)
    empty_stats = (0, 0, 0, None, None, None)
    first_run_df = replays.replay_silver_ingest(spark, data_dir, lake.folder, [1, 7])
    assert_rows_equal(
        first_run_df,
        [(1, "published", *published_stats), (7, "not_found", *empty_stats)],
    )

    with stopped_at(KeyedTable, "replace", is_table_named("player_timeseries.parquet")):
        replays.replay_silver_ingest(spark, data_dir, lake.folder)
    expected = [
        (1, "skipped", *published_stats),
        (2, "published", *published_stats),
        (3, "skipped", 1, 1, 1, None, None, 0.0),
        (4, "rejected", 0, 0, 1, None, None, 0.0),
        (5, "id_mismatch", *empty_stats),
        (6, "unreadable", *empty_stats),
    ]
    assert_rows_equal(
        replays.replay_silver_ingest(spark, data_dir, lake.folder), expected
    )
    reasons = [(4, "sampled_players"), (5, "other_match"), (6, "too_short"), (7, None)]
    assert_rows_equal(
        lake.failed_matches().read().select("match_id", "detail"), reasons
    )
    findings = [
        (1, "null_radiant_win"),
        (4, "sampled_players"),
        (5, "match_id_mismatch"),
    ]
    assert_rows_equal(
        lake.findings().read().select("requested_match_id", "rule"), findings
    )


def brute_force_contexts(replay) -> list[tuple]:
    players = dict(enumerate(replay.players))
    rows = []
    for kill_number, kill in enumerate(
        (event for event in replay.events if event.type == "hero_kill"), 1
    ):
        net_worths, ally_distances, enemy_distances = {}, [], []
        victim_side = (
            players[kill.target].is_radiant if kill.target in players else None
        )
        for roster_index, track in enumerate(replay.tracks):
            if prior_samples := [
                (tick, i)
                for i, (tick, _, _) in enumerate(track.position_log)
                if tick <= kill.tick
            ]:
                (_, x, y), net_worths[roster_index] = (
                    track.position_log[max(prior_samples)[1]],
                    track.net_worth_t[max(prior_samples)[1]],
                )
                if roster_index != kill.target and None not in (
                    x,
                    y,
                    kill.x,
                    kill.y,
                    players[roster_index].is_radiant,
                ):
                    distances = (
                        ally_distances
                        if players[roster_index].is_radiant == victim_side
                        else enemy_distances
                    )
                    distances.append(math.dist((x, y), (kill.x, kill.y)))
        player_ids = [
            players[index].player_id if index in players else None
            for index in (kill.actor, kill.target)
        ]
        nearby_counts = [
            sum(distance <= 1200 for distance in distances)
            for distances in (ally_distances, enemy_distances)
        ]
        proximity_stats = (
            [None] * 3
            if victim_side is None
            else [*nearby_counts, min(ally_distances, default=None)]
        )
        rows.append(
            (
                replay.requested_match_id,
                kill_number,
                kill.tick,
                *player_ids,
                net_worths.get(kill.target),
                *proximity_stats,
            )
        )
    return rows


def test_kill_context_matches_brute_force(spark, test_data, tmp_path):
    choice = random.Random(2).choice
    x_values = [0, 1200, 1201]
    indexes = [*range(-1, 8), None, 2**40]
    roster = [
        {"player_id": 10 + i, "is_radiant": side}
        for i, side in enumerate([True, False] * 3 + [None])
    ]
    records = [
        struct.pack(
            "<BBffi", choice([0, 1, 2, 3, 4, 6]), 7, choice([*x_values, math.nan]), 0, i
        )
        for i in range(60)
    ]
    frames = [encode_frame(3, choice([10, 20, 30]), record) for record in records]
    for _ in range(200):
        kill = {
            "actor": choice(indexes),
            "target": choice(indexes),
            "x": choice([*x_values, None]),
            "y": 0,
        }
        frames.append(encode_event(choice([9, 10, 25, 99]), "hero_kill", **kill))
    files = [
        make_recording(1, *frames, roster=roster),
        make_recording(2, frames[-1], roster=[]),
        make_recording(3),
    ]

    for data_dir in (
        made_up.land(tmp_path, replay_recordings=files),
        f"{test_data}/sf0.01",
    ):
        valid_replays = (
            decode_recordings(read_table(spark, data_dir, "replay_recordings"))
            .filter("problem IS NULL")
            .collect()
        )
        expected = [
            row for replay in valid_replays for row in brute_force_contexts(replay)
        ]
        assert_rows_equal(replays.kill_context(spark, data_dir), expected)


def test_parsed_record_has_full_series_with_omitted_values_forward_filled(
    spark, tmp_path
):
    snapshots = [
        encode_frame(
            3, 30, struct.pack("<BBffi", 0, 7, -1, 2.5, 600) + struct.pack("<BB", 1, 0)
        ),
        encode_frame(9, 0, encode_event(1, "inside an opaque frame")),
        encode_frame(3, 60, struct.pack("<BBfii", 0, 14, math.nan, -1, 9)),
        encode_frame(3, 90, struct.pack("<BB", 0, 0)),
    ]
    data_dir = made_up.land(
        tmp_path,
        replay_recordings=[
            make_recording(1, *snapshots, encode_event(5, "rune", actor=1))
        ],
    )
    (parsed,) = read_output_records(spark, data_dir, tmp_path).collect()
    first, second, third = parsed.players
    assert (parsed.problem, parsed.match_id, parsed.leagueid, parsed.objectives) == (
        None,
        1,
        70,
        [],
    )
    assert first.position_log == [(30, -1.0, 2.5), (60, -1.0, None), (90, -1.0, None)]
    assert (first.player_id, first.net_worth_t, first.xp_t, first.runes_log) == (
        7,
        [600, None, None],
        [None, 9, 9],
        [],
    )
    assert (second.position_log, third.position_log) == ([(30, None, None)], [])
    assert list(map(json.loads, second.runes_log)) == [
        {"type": "rune", "actor": 1, "tick": 5}
    ]


def test_most_shared_dataset_replays_pass_ingest_validation(spark, test_data, tmp_path):
    records_df = read_output_records(spark, f"{test_data}/sf0.1", tmp_path)
    valid_df = validation.with_validation_result(records_df).filter("reason IS NULL")
    assert (
        valid_df.count() > records_df.count() / 2
        and valid_df.filter("problem IS NOT NULL").isEmpty()
    )
    assert (
        parses.sample_rows(valid_df).select("match_id", "player_id").distinct().count()
        == 10 * valid_df.count()
    )


def test_event_table_resolves_players_and_rerun_overwrites_only_requested_match(
    spark, tmp_path
):
    kill = encode_event(30, "hero_kill", key=" k", actor=0, target=1, x=1, y=2.5)
    valid_recording = make_recording(
        1, kill, encode_event(15, "odd", actor=-1, target=2**40, handle=4), kill
    )
    corrupt_contents = [
        b"REPLAY01",
        b"X" + valid_recording["content"][1:],
        valid_recording["content"][:-1],
    ]
    files = [
        {**make_recording(match_id), "content": content}
        for match_id, content in enumerate(corrupt_contents, 3)
    ]
    files += [
        valid_recording,
        make_recording(2, kill, game_start_tick=None),
        make_recording(6, kill, match_id=None),
    ]
    lake_dir = f"{tmp_path}/lake"
    events_df = replays.replay_event_table(
        spark, made_up.land(tmp_path / "first", replay_recordings=files), lake_dir
    )

    kill_fields = ("hero_kill", " k", None, 1.0, 2.5, 7, 1, True, 3, 2)
    null_time_row = (2, 0, 30, None, *kill_fields)
    null_players_row = (1, 1, 15, -1.5, "odd", None, 4, *[None] * 7)
    assert_rows_equal(
        events_df,
        [
            (1, 0, 30, -1.0, *kill_fields),
            null_players_row,
            (1, 2, 30, -1.0, *kill_fields),
            null_time_row,
        ],
    )
    problems = enumerate(
        ["too_short", "other_format", "bad_checksum", "other_match"], 3
    )
    assert_rows_equal(
        spark.read.parquet(f"{lake_dir}/reports/replay_event_table/skipped"),
        list(problems),
    )

    no_events_dir = made_up.land(
        tmp_path / "second", replay_recordings=[make_recording(1), make_recording(2)]
    )
    replays.replay_event_table(spark, no_events_dir, lake_dir, match_ids=1)
    assert_rows_equal(
        spark.read.parquet(f"{lake_dir}/replay_events.parquet").drop("block"),
        [null_time_row],
    )
    assert_rows_equal(
        spark.read.parquet(f"{lake_dir}/replay_event_counts.parquet").drop("block"),
        [(2, "hero_kill", 1)],
    )


def test_teamfights_cluster_kills_within_inclusive_thresholds_and_are_numbered_in_file_order(
    spark, tmp_path
):
    late_fight = [(2000, 0, 0, 0, 1), (2900, 0, 6000, 1, 0), (2450, 0, 3000, 9, 2)]
    early_fight = [(100, 5, 5, None, 1)] * 3
    other_kills = [
        (3351, 0, 6000, 0, 1),
        (2000, 0, -3001, 0, 1),
        (2000, 0, -3002, 0, 1),
        (100, 5, None, 0, 1),
    ]
    kills = [
        encode_event(tick, "hero_kill", x=x, y=y, actor=actor, target=target)
        for tick, x, y, actor, target in late_fight + early_fight + other_kills
    ]
    files = [
        make_recording(1, *kills, encode_event(100, "tower", x=5, y=5)),
        make_recording(2),
    ]
    data_dir = made_up.land(tmp_path, replay_recordings=files)
    expected = [
        (1, 1, 2000, 2900, 3, 0.0, 3000.0, 1, 1, 3),
        (1, 2, 100, 100, 3, 5.0, 5.0, 0, 3, 1),
    ]
    assert_rows_equal(replays.teamfight_detection(spark, data_dir), expected)


def test_ward_vision_counts_enemies_within_inclusive_radius_from_placement_until_removal(
    spark, tmp_path
):
    positions = [(0, 0), (30, 1600), (30, 0), (60, 1601), (90, 0), (120, -1600)]
    snapshots = [
        encode_frame(3, tick, struct.pack("<BBff", roster_index, 3, x, 0))
        for tick, x in positions
        for roster_index in range(3)
    ]
    events = [
        encode_event(10, "ward_removed", handle=1),
        encode_event(30, "ward_placed", key="observer", actor=0, handle=1, x=0, y=0),
        encode_event(60, "ward_placed", key="sentry", actor=0, handle=1),
        encode_event(90, "ward_removed", handle=1, actor=99),
        encode_event(90, "ward_placed", actor=1, x=0, y=0),
        encode_event(95, "ward_removed"),
        encode_event(0, "ward_placed", actor=2, handle=1, x=0, y=0),
        encode_event(150, "ward_removed", handle=1),
    ]
    data_dir = made_up.land(
        tmp_path, replay_recordings=[make_recording(1, *snapshots, *events)]
    )
    expected = [
        (1, 1, "observer", 7, True, 0.0, 0.0, 30, 90, 2.0, True, 2, 1),
        (1, 2, "sentry", 7, True, None, None, 60, 90, 1.0, True, 0, 0),
        (1, 3, None, 3, False, 0.0, 0.0, 90, None, None, False, 2, 1),
        (1, 4, None, None, None, 0.0, 0.0, 0, 150, 5.0, False, 0, 0),
    ]
    assert_rows_equal(replays.ward_vision(spark, data_dir), expected)


def test_teamfights_and_ward_vision_match_brute_force_on_shared_dataset(
    spark, test_data
):
    data_dir = f"{test_data}/sf0.01"
    expected_fights = []
    expected_wards = []
    for replay in (
        decode_recordings(read_table(spark, data_dir, "replay_recordings"))
        .filter("problem IS NULL")
        .collect()
    ):
        kills = [
            event
            for event in replay.events
            if event.type == "hero_kill" and None not in (event.x, event.y)
        ]
        clusters = []
        for i, kill in enumerate(kills):
            neighbors = {
                j
                for j, prior_kill in enumerate(kills[:i])
                if abs(prior_kill.tick - kill.tick) <= 450
                and math.dist((prior_kill.x, prior_kill.y), (kill.x, kill.y)) <= 3000
            }
            merged = {i}.union(
                *(cluster for cluster in clusters if cluster & neighbors)
            )
            clusters = [
                *(cluster for cluster in clusters if not cluster & neighbors),
                merged,
            ]
        sizes = [
            len(cluster) for cluster in sorted(clusters, key=min) if len(cluster) >= 3
        ]
        expected_fights += [
            (replay.requested_match_id, *fight) for fight in enumerate(sizes, 1)
        ]
        placement_indexes = [
            i for i, event in enumerate(replay.events) if event.type == "ward_placed"
        ]
        expected_wards += [
            (replay.requested_match_id, ward_number, *count_sightings(replay, i))
            for ward_number, i in enumerate(placement_indexes, 1)
        ]
    assert_rows_equal(
        replays.teamfight_detection(spark, data_dir).select(
            "match_id", "fight_number", "kills"
        ),
        expected_fights,
    )
    assert_rows_equal(
        replays.ward_vision(spark, data_dir).select(
            "match_id", "ward_number", "enemy_samples", "enemies"
        ),
        expected_wards,
    )


def count_sightings(replay, placement_index: int) -> tuple[int, int]:
    ward = replay.events[placement_index]
    sides = dict(enumerate(player.is_radiant for player in replay.players))
    removals = [
        event
        for event in replay.events[placement_index:]
        if event.type == "ward_removed" and event.handle is not None
    ]
    removal_tick = next(
        (event.tick for event in removals if event.handle == ward.handle), math.inf
    )
    sightings = [
        roster_index
        for roster_index, track in enumerate(replay.tracks)
        if {sides[roster_index], sides.get(ward.actor)} == {True, False}
        for tick, x, y in track.position_log
        if ward.tick <= tick < removal_tick and None not in (x, y, ward.x, ward.y)
        if math.dist((x, y), (ward.x, ward.y)) <= 1600
    ]
    return len(sightings), len(set(sightings))


@pytest.fixture
def hosts(tmp_path):
    redirects = [
        {"url": f"hop/{hop}", "status": 302, "location": f"hop/{hop - 1}"}
        for hop in range(1, 32)
    ]
    final_responses = [
        {"url": "hop/0", "status": 200, "body": b"replay", "wait_seconds": 120.0},
        {"url": "slow", "status": 200, "body": b"replay", "wait_seconds": 120.5},
        {"url": "gone", "status": 404, "body": b"page"},
        {"url": "short", "status": 200, "content_length": 1},
        {"url": "aimless", "status": 301, "location": ""},
    ]
    urls = [
        "hop/30",
        "hop/31",
        "slow",
        "unknown",
        "gone",
        "short",
        "aimless",
        "",
        "hop/0",
    ]
    fetches = [
        made_up.make_fetch(match_id, match_id, {"replay_url": url})
        for match_id, url in enumerate(urls, 1)
    ]
    files = [made_up.download(1, b""), made_up.download(9, b"old")]
    return made_up.land(
        tmp_path,
        match_documents=fetches,
        replay_answers=redirects + final_responses,
        replay_files=files,
    )


def test_download_reports_each_outcome_and_rerun_requests_only_missing_replays(
    spark, hosts, tmp_path
):
    lake_dir = tmp_path / "lake"
    new_sha256, old_sha256 = (
        hashlib.sha256(content).hexdigest() for content in (b"replay", b"old")
    )
    expected = [
        (1, "downloaded", "hop/0", 200, 6, new_sha256),
        (2, "too_many_redirects", "hop/1", 302, None, None),
        (3, "no_answer", "slow", None, None, None),
        (4, "no_answer", "unknown", None, None, None),
        (5, "http_error", "gone", 404, None, None),
        (6, "cut_off", "short", 200, None, None),
        (7, "empty", "aimless", 301, None, None),
        (8, "no_url", None, None, None, None),
        (9, "present", None, None, 3, old_sha256),
    ]
    assert_rows_equal(
        raw.replay_download(spark, hosts, str(lake_dir)).drop("replay_url"), expected
    )
    assert {
        path.name: path.read_bytes() for path in (lake_dir / "raw/replays").iterdir()
    } == {"1.dem.bz2": b"replay"}

    rerun_df = raw.replay_download(spark, hosts, str(lake_dir), [1, 5]).drop(
        "replay_url"
    )
    assert_rows_equal(
        rerun_df, [(1, "present", None, None, 6, new_sha256), expected[4]]
    )
    assert_rows_equal(
        spark.read.parquet(f"{lake_dir}/reports/replay_download/work_list"),
        [(5, "gone")],
    )


# File name -> (content, match ID, reason to keep or delete, whether it is safe to delete).
STAGED_FILE_CASES = {
    "1.dem": (b"any", 1, "recreatable", True),
    "1.dem.part": (b"an", 1, "leftover", True),
    "01.dem": (b"any", None, "foreign", False),
    "../../1.dem": (b"elsewhere", None, "foreign", False),
    "2.dem": (b"", 2, "leftover", True),
    **{
        f"{match_id}.dem": (b"any", match_id, "only_copy", False)
        for match_id in (3, 4, 5)
    },
    "6.dem.part": (b"", 6, "pending", False),
}


@pytest.fixture
def staged_dir(tmp_path):
    files = [
        made_up.make_replay_file(f"staging/replays/{name}", content)
        for name, (content, *_) in STAGED_FILE_CASES.items()
    ]
    files += [
        made_up.download(1),
        made_up.download(3, b"BZh9"),
        made_up.download(4, bz2.compress(b"")),
    ]
    return made_up.land(
        tmp_path / "data",
        replay_files=files,
        **made_up.make_stale_rows(range(7), range(7), range(6)),
    )


def test_only_leftover_and_recreatable_files_of_ingested_matches_are_disposable(
    spark, staged_dir
):
    expected = [
        (f"staging/replays/{name}", *fields, len(content))
        for name, (content, *fields) in STAGED_FILE_CASES.items()
    ]
    assert_rows_equal(raw.disposable_staged_replays(spark, staged_dir), expected)


def read_folder_contents(folder: str | Path) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_cleanup_deletes_only_from_lake_copy_and_is_idempotent(
    spark, staged_dir, tmp_path
):
    source_before = read_folder_contents(staged_dir)
    lake_dir = f"{tmp_path}/lake"
    lake_staging_dir = tmp_path / "lake/staging/replays"
    expected = [
        (f"staging/replays/{name}", *fields, len(content) * fields[-1])
        for name, (content, *fields) in STAGED_FILE_CASES.items()
    ]
    retained_files = {
        lake_staging_dir / name.replace("/", "%2F"): content
        for name, (content, *fields) in STAGED_FILE_CASES.items()
        if not fields[-1]
    }
    assert_rows_equal(raw.staging_cleanup(spark, staged_dir, lake_dir), expected)
    assert read_folder_contents(lake_staging_dir) == retained_files

    mtime_before = lake_staging_dir.stat().st_mtime_ns
    assert_rows_equal(raw.staging_cleanup(spark, staged_dir, lake_dir), expected)
    assert (
        lake_staging_dir.stat().st_mtime_ns == mtime_before
        and read_folder_contents(staged_dir) == source_before
    )


def test_cleanup_preserves_existing_lake_files(spark, staged_dir, tmp_path):
    (lake_staging_dir := tmp_path / "lake/staging/replays").mkdir(parents=True)
    for name in ("1.dem", "3.dem"):
        (lake_staging_dir / name).write_bytes(b"earlier")
    outcomes_df = raw.staging_cleanup(spark, staged_dir, f"{tmp_path}/lake").filter(
        "reason = 'recreatable'"
    )
    assert_rows_equal(
        outcomes_df, [("staging/replays/1.dem", 1, "recreatable", False, 0)]
    )
    assert (
        (lake_staging_dir / "1.dem").read_bytes()
        == (lake_staging_dir / "3.dem").read_bytes()
        == b"earlier"
    )
