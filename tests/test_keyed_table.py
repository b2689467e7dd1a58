import os
import shutil
from pathlib import Path

import pytest

from replaylake.schemas import LONG, STRING, record
from replaylake.sources import file_swap, folders, keyed_table
from replaylake.sources.file_swap import read_committed
from replaylake.sources.keyed_table import KeyedTable, VersionedTable
from tests.compare import assert_rows_equal
from tests.made_up import get_data_file_mtimes, rows_written
from tests.stops import stopped_at

SCHEMA = record(id=LONG, text=STRING)
DISTANT_ID = 7_000_000


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["id"])
    table.append(rows((1, "old"), (1, "older"), (2, "neighbour"), (DISTANT_ID, "far")))
    return table


def test_upsert_preserves_other_keys_and_partitions(table, rows):
    other_partition_mtimes = get_data_file_mtimes(f"{table.path}/block=7")
    table.replace(rows((1, "new"), (3, "added")))
    assert_rows_equal(
        table.read(), [(1, "new"), (2, "neighbour"), (3, "added"), (DISTANT_ID, "far")]
    )
    assert (
        other_partition_mtimes
        and get_data_file_mtimes(f"{table.path}/block=7") == other_partition_mtimes
    )


def test_inserting_new_keys_does_not_rewrite_files(table, rows):
    mtimes_before = get_data_file_mtimes(table.path)
    table.replace(rows((3, "added")))
    table.insert_missing(rows((2, "ignored"), (4, "added")))
    assert mtimes_before.items() < get_data_file_mtimes(table.path).items()
    assert_rows_equal(
        table.lookup(rows((2, ""), (3, ""), (4, ""))),
        [(2, "neighbour"), (3, "added"), (4, "added")],
    )


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    table.append(rows(*[(200_000 * stripe, "same block") for stripe in range(1, 5)]))
    with rows_written(table.path) as written_counts:
        table.replace(rows((1, "new")))
    assert written_counts == [2]


@pytest.mark.parametrize(
    "owner, step, after",
    [
        (folders, "mark_ready", True),
        (file_swap, "install_files", False),
        (file_swap, "retire_files", False),
        (file_swap, "install_files", True),
        (folders, "rename", True),
    ],
)
def test_interrupted_file_swap_is_atomic_and_recoverable(
    spark, table, rows, owner, step, after
):
    with stopped_at(owner, step, after=after):
        table.replace(rows((1, "new"), (DISTANT_ID, "far")))
    committed_rows = [(1, "new"), (2, "neighbour"), (DISTANT_ID, "far")]
    assert_rows_equal(
        read_committed(spark, table.path, SCHEMA).select(*SCHEMA.names), committed_rows
    )

    reopened_table = KeyedTable(spark, table.path, SCHEMA, ["id"])
    reopened_table.append(rows((5, "later")))
    assert_rows_equal(
        KeyedTable(spark, table.path, SCHEMA, ["id"]).read(),
        [*committed_rows, (5, "later")],
    )


def test_driver_jvm_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    # Py4J commands starting with "c" call a JVM method. The others only release objects.
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: calls.append(cmd[0] == "c") or send(cmd, **kwargs),
    )

    def count_jvm_calls(num_files: int) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        table = KeyedTable(session, f"{tmp_path}/{num_files}", SCHEMA, ["id"])
        keys_df = session.range(0, num_files * 131_072, 131_072)
        calls.clear()
        table.append(keys_df.selectExpr("id", "'old' AS text"))
        table.replace(keys_df.selectExpr("id", "'new' AS text"))
        call_count = sum(calls)
        assert_rows_equal(table.read().groupBy("text").count(), [("new", num_files)])
        for pattern in (
            "block=*/*.parquet",
            "block=*/.*.crc",
            "_retired/*/_stale/*.parquet",
        ):
            assert len(list(Path(table.path).glob(pattern))) == num_files
        return call_count

    assert count_jvm_calls(10) >= count_jvm_calls(1000)


def test_file_moves_are_idempotent_on_task_retry(table, rows, tmp_path, monkeypatch):
    move_files = file_swap.move_files
    crash_marker = tmp_path / "first attempt"

    def move_files_crashing_once(filesystem, sources, targets):
        if (
            len(sources) > 1
            and "_redo/block" in sources[0]
            and not crash_marker.exists()
        ):
            crash_marker.touch()
            move_files(filesystem, sources[:1], targets[:1])
            os._exit(1)
        return move_files(filesystem, sources, targets) and move_files(
            filesystem, sources, targets
        )

    monkeypatch.setattr(file_swap, "move_files", move_files_crashing_once)
    table.replace(rows((1, "new"), (500_000, "added")))
    assert crash_marker.exists()
    assert_rows_equal(
        table.read(),
        [(1, "new"), (2, "neighbour"), (500_000, "added"), (DISTANT_ID, "far")],
    )


def test_replaced_files_are_read_in_batches(table, rows, monkeypatch):
    monkeypatch.setattr(folders, "MAX_FILES_PER_SCAN", 2)
    monkeypatch.setattr(keyed_table, "_MAX_PUSHED_IDS", 2)
    updated, unchanged = (
        [(200_000 * stripe + offset, "added") for stripe in range(1, 5)]
        for offset in (0, 1)
    )
    table.append(rows(*updated, *unchanged))
    updated = [(key, "new") for key, _ in [*updated, (1, "")]]
    table.replace(rows(*updated))
    assert_rows_equal(
        table.read(), [*updated, *unchanged, (2, "neighbour"), (DISTANT_ID, "far")]
    )


def test_orphaned_task_output_is_never_committed(table, rows):
    orphan_dir = Path(
        table.path,
        "_temporary/0/task_202608210000000000000000001_0001_m_000000/block=7",
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.path, "block=7").glob("*.parquet")),
        orphan_dir / "part-killed.parquet",
    )
    table.append(rows((DISTANT_ID + 1, "added")))
    assert table.read().count() == 5


def test_hash_partitioned_table_supports_null_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["text"], hash_blocks=2)
    table.replace(rows((1, None), (2, "")))
    table.replace(rows((3, None)))
    assert_rows_equal(table.read(), [(3, None), (2, "")])


def test_compaction_retains_versions_needed_for_batch_retry(spark, tmp_path, rows):
    table = VersionedTable(
        spark, f"{tmp_path}/table", record(id=LONG, text=STRING, batch_id=LONG), ["id"]
    )
    table.record(rows((1, "first"), (2, "only")), 0)
    for batch_id, text in [(1, "second"), (1, "second"), (2, "unfinished")]:
        table.record(rows((1, text)), batch_id)
    table.compact(before_batch=2)
    assert_rows_equal(
        table.read(), [(1, "second", 1), (1, "unfinished", 2), (2, "only", 0)]
    )
    assert_rows_equal(table.current(before_batch=2), [(1, "second", 1), (2, "only", 0)])


def test_rejects_existing_unpartitioned_directory(spark, tmp_path, rows):
    rows((1, "plain")).write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="not partitioned"):
        KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["id"])
