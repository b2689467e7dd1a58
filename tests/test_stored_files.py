"""Tests for per-match files, mixed-schema Parquet directories and compaction."""

import json
import math
import os
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from replaylake.plans import (
    camps,
    camps_sql,
    discovery,
    maintenance_sql,
    raw,
    spatial,
    spatial_sql,
)
from replaylake.plans.maintenance import (
    compact_silver,
    export_matches,
    expose_mixed_folder,
)
from replaylake.plans.publishing import silver_incremental_ingest
from replaylake.schemas import DOUBLE, LONG, STRING, record
from replaylake.sources import compaction, folders
from replaylake.sources.mixed_types import read_mixed_parquet
from replaylake.sources.tables import read_samples, read_table
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.odd_tables import MATCH_IDS
from tests.stops import stopped_at

READ_SCHEMA = record(account_id=LONG, name=STRING, kda=DOUBLE)


def write_parquet_file(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_reads_mixed_schema_files_as_one_table(spark, tmp_path):
    write_parquet_file(
        tmp_path / "match_id=1/a.parquet",
        account_id=[2**62 + 1] * 2,
        name=["a"] * 2,
        kda=[3, 3],
    )
    write_parquet_file(
        tmp_path / "match_id=2/a.parquet",
        name=[None] * 3,
        account_id=[2.0**53, None, math.nan],
    )
    write_parquet_file(
        tmp_path / "odd [name] 100%/b.parquet",
        kda=[0.5],
        other=[1],
        account_id=pa.array([7], pa.int32()),
    )
    write_parquet_file(tmp_path / "match_id=2/_temporary/a.parquet", account_id=[99])
    write_parquet_file(tmp_path / "match_id=2/a.parquet.tmp", account_id=[99])

    df = read_mixed_parquet(spark, str(tmp_path), READ_SCHEMA)
    assert df.dtypes == [
        ("account_id", "bigint"),
        ("name", "string"),
        ("kda", "double"),
    ]
    assert_rows_equal(
        df,
        [(2**62 + 1, "a", 3.0), (None, None, None)] * 2
        + [(2**53, None, None), (7, None, 0.5)],
    )


def test_fractional_value_in_integer_column_fails_only_when_column_is_read(
    spark, tmp_path
):
    write_parquet_file(tmp_path / "a.parquet", account_id=[1.5], name=["a"])
    df = read_mixed_parquet(spark, str(tmp_path), READ_SCHEMA)
    assert_rows_equal(df.select("name"), [("a",)])
    with pytest.raises(Exception, match="fraction"):
        df.collect()


def test_match_filter_prunes_other_partitions(spark, tmp_path):
    write_parquet_file(
        tmp_path / "silver/player_match/match_id=1/a.parquet", kills=[3.0]
    )
    (tmp_path / "silver/player_match/match_id=2").mkdir()
    (tmp_path / "silver/player_match/match_id=2/a.parquet").write_text(
        "made up to be unreadable"
    )
    assert_rows_equal(
        read_table(spark, str(tmp_path), "player_match", [1, 3]).select(
            "match_id", "kills"
        ),
        [(1, 3)],
    )


def corrupt_preserving_metadata(path: Path) -> None:
    """Overwrite a file with invalid bytes, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_second_read_loads_footers_only_for_new_and_modified_files(spark, tmp_path):
    for name in ("same", "changed"):
        write_parquet_file(tmp_path / f"{name}.parquet", account_id=[1])
    read_mixed_parquet(spark, str(tmp_path), READ_SCHEMA)
    original_bytes = (tmp_path / "same.parquet").read_bytes()
    corrupt_preserving_metadata(tmp_path / "same.parquet")
    write_parquet_file(tmp_path / "changed.parquet", account_id=[2.0, None])
    write_parquet_file(tmp_path / "new.parquet", account_id=pa.array([3], pa.int16()))

    df = read_mixed_parquet(spark.newSession(), str(tmp_path), READ_SCHEMA)
    (tmp_path / "same.parquet").write_bytes(original_bytes)
    assert_rows_equal(df.select("account_id"), [(1,), (2,), (None,), (3,)])


def test_full_file_batches_are_merged_once_and_refreshed_when_files_change(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_FILES_PER_SCAN", 4)
    schema = record(match_id=LONG, account_id=LONG, level=LONG)
    expected = {}

    def write_match(match_id: int, account_id: float) -> None:
        write_parquet_file(
            tmp_path / f"match_id={match_id}/a.parquet",
            account_id=[account_id],
            level=[0.5],
        )
        expected[match_id] = account_id

    def check_rows_and_list_unmerged_files() -> list[str]:
        df = read_mixed_parquet(spark, str(tmp_path), schema)
        assert_rows_equal(
            df.drop("level"),
            [(match_id, int(account_id)) for match_id, account_id in expected.items()],
        )
        return [file for file in df.inputFiles() if str(tmp_path) in file]

    for match_id in range(10):
        write_match(match_id, 100.0 + match_id if match_id % 2 else 100 + match_id)
    assert len(check_rows_and_list_unmerged_files()) == 2

    write_match(1, 7)
    (tmp_path / "match_id=3/a.parquet").write_bytes(b"")
    del expected[3]
    assert len(unmerged_files := check_rows_and_list_unmerged_files()) < 4

    for file in tmp_path.glob("*/a.parquet"):
        if (
            not any(f"/{file.parent.name}/" in name for name in unmerged_files)
            and file.stat().st_size
        ):
            corrupt_preserving_metadata(file)
    assert sorted(check_rows_and_list_unmerged_files()) == sorted(unmerged_files)


def test_mixed_schema_directory_is_queryable_with_sql(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", account_id=[1])
    write_parquet_file(tmp_path / "b.parquet", account_id=[2.0, None])
    expose_mixed_folder(spark, str(tmp_path), READ_SCHEMA, "mixed")
    assert_rows_equal(
        spark.sql("SELECT sum(account_id), count(*) FROM mixed"), [(3, 3)]
    )


def test_jobs_read_per_match_files_and_migrate_them_to_lake_tables(spark, tmp_path):
    json_files = {
        "raw/api/leagues/70.json": [{"match_id": 1}, {"match_id": 2}],
        "raw/api/matches/notes.json": {},
    }
    for name, value in {
        **json_files,
        "raw/api/matches/2.json": {"replay_url": "http://replays.invalid/é"},
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps(value, indent=2, ensure_ascii=False))
    partitions = [
        ("match", 1, 0),
        ("player_timeseries", 1, 5),
        ("player_match", 1, 5),
        ("player_match", 2, None),
    ]
    for table, match_id, account_id in partitions:
        partition_dir = tmp_path / f"silver/{table}/match_id={match_id}"
        partition_dir.mkdir(parents=True)
        pd.DataFrame({"match_id": match_id, "account_id": [6, account_id]}).to_parquet(
            partition_dir / "part-00000.parquet"
        )

    data_dir = str(tmp_path)
    assert_rows_equal(
        discovery.resume_plan(spark, data_dir),
        [(1, True, True, True, False), (2, False, True, True, True)],
    )
    assert_rows_equal(
        raw.replay_urls(spark, data_dir).drop("fetch_id"),
        [(2, "http://replays.invalid/é", None)],
    )
    accounts_df = read_table(spark, data_dir, "player_match").select(
        "match_id", "account_id"
    )
    assert_rows_equal(accounts_df, [(1, 6), (1, 5), (2, 6), (2, None)])

    made_up.land(
        data_dir,
        parsed_matches=[made_up.make_parse(1, 2)],
        match_documents=[made_up.make_fetch(1, 1, {})],
    )
    silver_incremental_ingest(spark, data_dir, data_dir)
    assert_rows_equal(
        discovery.resume_plan(spark, data_dir),
        [(1, False, True, True, False), (2, False, True, True, False)],
    )


def test_exported_matches_and_json_catalogs_produce_same_results_as_source_tables(
    spark, odd_dir, odd_rows, tmp_path
):
    export_matches(spark, odd_dir, str(tmp_path))
    export_matches(spark, odd_dir, str(tmp_path), MATCH_IDS[3])
    for catalog in ("map_constants", "camp_catalog"):
        (tmp_path / f"{catalog}.json").write_text(
            json.dumps(odd_rows[catalog][0], indent=2)
        )

    assert_matches_sql(
        spatial.spatial_summary(spark, str(tmp_path)),
        spatial_sql.SPATIAL_SUMMARY,
        odd_dir,
    )
    assert_matches_sql(
        camps.camp_contribution(spark, str(tmp_path)),
        camps_sql.CAMP_CONTRIBUTION,
        odd_dir,
    )


@pytest.fixture
def scattered(odd_rows, tmp_path):
    for offset in range(12):
        made_up.land(
            tmp_path, player_timeseries=odd_rows["player_timeseries"][offset::12]
        )
    return str(tmp_path)


def test_compaction_preserves_rows_and_colocates_each_match_in_one_file(
    spark, odd_dir, scattered
):
    layout_df = compact_silver(spark, scattered, scattered, file_bytes=60_000)
    assert_matches_sql(
        layout_df.drop("files"), maintenance_sql.SAMPLE_TOTALS_SQL, odd_dir
    )
    assert {row.files for row in layout_df.collect()} == {1}
    assert_rows_equal(
        read_samples(spark, scattered), read_samples(spark, odd_dir).collect()
    )

    summary = spark.read.parquet(f"{scattered}/compact_silver/summary").first()
    assert summary.files_before == 12 and 1 < summary.files_after <= 4
    assert len(list(Path(summary.retired_dir).iterdir())) == 12


@pytest.mark.parametrize("step", ["mark_ready", "rename"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, odd_dir, scattered, step
):
    with stopped_at(folders, step, after=True):
        compact_silver(spark, scattered)
    compact_silver(spark, scattered)
    assert_rows_equal(
        read_samples(spark, scattered), read_samples(spark, odd_dir).collect()
    )


def test_compaction_aborts_when_rewritten_data_differs(spark, scattered, monkeypatch):
    mtimes_before = made_up.get_data_file_mtimes(
        f"{scattered}/player_timeseries.parquet"
    )
    original_rewrite = compaction._rewrite
    monkeypatch.setattr(
        compaction,
        "_rewrite",
        lambda samples_df, *args: original_rewrite(
            samples_df.fillna({"xp": -1}), *args
        ),
    )
    with pytest.raises(RuntimeError, match="differs"):
        compact_silver(spark, scattered)
    assert (
        made_up.get_data_file_mtimes(f"{scattered}/player_timeseries.parquet")
        == mtimes_before
    )


def test_compaction_scans_source_twice_and_output_once(
    spark, odd_rows, scattered, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_parquet = DataFrameReader.parquet
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, path: original_parquet(reader, path).where(count_row_udf()),
    )
    compact_silver(spark, scattered, file_bytes=60_000).collect()
    assert rows_read.value == 3 * len(odd_rows["player_timeseries"])


def test_compaction_aborts_when_shuffle_drops_rows(spark, scattered, monkeypatch):
    mtimes_before = made_up.get_data_file_mtimes(
        f"{scattered}/player_timeseries.parquet"
    )
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionByRange",
        lambda *args: original_repartition(*args).where("sample_index > 0"),
    )
    with pytest.raises(RuntimeError, match="differs"):
        compact_silver(spark, scattered)
    assert (
        made_up.get_data_file_mtimes(f"{scattered}/player_timeseries.parquet")
        == mtimes_before
    )


@pytest.mark.parametrize(
    "samples, expected",
    [
        ([], []),
        (
            [made_up.sample(1, 0, 0, 0, net_worth=5), {}] * 2,
            [(1, 2, 1, 900, 900, 10, 1), (None, 2, 0, *[None] * 3, 1)],
        ),
    ],
)
def test_compaction_preserves_empty_tables_duplicates_and_null_keys(
    spark, tmp_path, samples, expected
):
    data_dir = made_up.land(tmp_path, player_timeseries=samples)
    assert_rows_equal(
        compact_silver(spark, data_dir, data_dir, file_bytes=1_000), expected
    )
    assert spark.read.parquet(f"{data_dir}/compact_silver/summary").first().rows == len(
        samples
    )


def test_compaction_reads_same_files_as_table_reader(spark, tmp_path):
    table_dir = tmp_path / "player_timeseries.parquet"
    write_parquet_file(table_dir / "without_suffix", match_id=[1])
    write_parquet_file(table_dir / "backup" / "old.parquet", match_id=[2, 2])
    (table_dir / "empty.parquet").touch()
    assert_rows_equal(
        compact_silver(spark, str(tmp_path)).select("match_id", "sample_rows"), [(1, 1)]
    )


def test_ingest_recovers_from_compaction_interrupted_between_renames(spark, tmp_path):
    lake_dir = made_up.land(
        tmp_path,
        parsed_matches=[made_up.make_parse(1, 1), made_up.make_parse(2, 5_000_000)],
    )
    silver_incremental_ingest(spark, lake_dir, lake_dir)
    with stopped_at(folders, "rename", after=True):
        compact_silver(spark, lake_dir)

    result_df = silver_incremental_ingest(
        spark,
        made_up.land(lake_dir, parsed_matches=[made_up.make_parse(3, 2)]),
        lake_dir,
    )
    expected = [(1, "skipped", 30), (5_000_000, "skipped", 30), (2, "inserted", 30)]
    assert_rows_equal(result_df.select("match_id", "outcome", "sample_rows"), expected)
