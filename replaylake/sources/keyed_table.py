"""Copy-on-write upserts for partitioned Parquet tables, rewriting only the files that contain changed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from replaylake.operators.lookup import collect_in_batches
from replaylake.operators.ranking import first_per_group
from replaylake.schemas import INT, get_field_types, record
from replaylake.sources import file_swap, folders
from replaylake.sources.file_swap import BLOCK, FILE_OF_ROW, REDO_FOLDER
from replaylake.workspace import checkpoint

# Number of consecutive ids in each block partition.
IDS_PER_BLOCK = 1_000_000

# Caps file size at a few tens of MB, regardless of id density.
MAX_ROWS_PER_FILE = 4_000_000

# Block numbers wrap around at this value, which bounds both the partition count and any list of blocks.
MAX_BLOCKS = 2**16

# Up to this many block partitions are read by explicit path, which avoids listing the files of all the others.
_MAX_NAMED_BLOCKS = 1000

# Up to this many ids are pushed down to the scan as an IN filter. Larger sets use a min/max range filter.
_MAX_PUSHED_IDS = 2000

_STRIPE = "stripe"


def prune_block_partitions(rows: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Prune a block-partitioned scan to the partitions of the given ids. Other scans are returned unchanged."""
    if BLOCK not in rows.columns:
        return rows
    return rows.filter(
        F.col(BLOCK).isin({abs(key_id) // IDS_PER_BLOCK % MAX_BLOCKS for key_id in ids})
    )


class KeyedTable:
    """A Parquet table that supports lookups and upserts by key. Assumes a single writer at a time.

    The table is range-partitioned into blocks on the first key column, and each file spans at most ``ids_per_file``
    ids. Files are the unit of replacement: updating a key rewrites the files that contain it, once. Unordered keys are
    hash-partitioned into ``hash_blocks`` blocks instead. Key comparisons are null-safe.

    Writes are committed through :mod:`replaylake.sources.file_swap`. Replaced files are never deleted: they remain in
    ``_retired`` until it is cleaned up manually.

    Files appended by successive runs have overlapping id ranges. With ``bloom_filter``, each row group also gets
    a Bloom filter on its ids, so lookups can still skip row groups that do not contain the requested ids.

    Methods evaluate their input more than once, so pass a table scan or an equally cheap, deterministic DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        *,
        sort_by: Sequence[str] = (),
        ids_per_file: int = 131_072,
        hash_blocks: int | None = None,
        bloom_filter: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._sort_by = [*key, *sort_by]
        self._redo = f"{path}/{REDO_FOLDER}"
        partition_expr = (
            f"pmod(xxhash64({', '.join(key)}), {hash_blocks}) * {IDS_PER_BLOCK}"
            if hash_blocks
            else key[0]
        )
        self._block = (
            f"int(abs({partition_expr} DIV {IDS_PER_BLOCK}) % {MAX_BLOCKS}) AS {BLOCK}"
        )
        self._stripe = f"{partition_expr} DIV {ids_per_file} AS {_STRIPE}"
        self._is_hashed = bool(hash_blocks)
        self._write_options = _write_options(key[0] if bloom_filter else None)
        folders.promote_replacement(spark, path)
        if folders.has_files(spark, path, "*.parquet"):
            raise ValueError(
                f"{path} is not partitioned by {BLOCK}; start a lake in another folder from it"
            )
        file_swap.complete_pending_commit(spark, path)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table has never been written."""
        return self._rows_of(self._scan(None))

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a pruned scan to join ``keys`` against. It contains all rows with their ids, and possibly others."""
        return self._rows_of(self._scan_around(keys))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows with the given keys, reading only the relevant block partitions."""
        return self._matching(self.around(keys), keys, "left_semi")

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        return (
            self._matching(rows, self.around(rows), "left_anti")
            if self.exists()
            else rows
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows with new keys, without modifying existing files."""
        self._write_aside(rows, self._redo)
        file_swap.commit(self.spark, self.path)

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not in the table yet, so that reruns are idempotent."""
        self.append(self.missing(rows))

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows that match ``keys`` (by default, the keys of ``rows``)."""
        keys = rows if keys is None else keys
        if (stored := self._scan_around(keys)) is None or (
            stale_files_df := self._files_holding(stored, keys)
        ).isEmpty():
            self.append(rows)
            return
        for batch_index, batch in enumerate(
            collect_in_batches(stale_files_df, ["_file"], folders.MAX_FILES_PER_SCAN)
        ):
            new_rows, mode = (
                (rows.limit(0), "append") if batch_index else (rows, "overwrite")
            )
            self._write_aside(
                self._merged(self._rows_in(batch), new_rows, keys), self._redo, mode
            )
        file_swap.commit(self.spark, self.path, stale_files_df.select("_file"))

    def write_merged(
        self,
        old_rows: DataFrame,
        new_rows: DataFrame,
        keys: DataFrame,
        staging_dir: str,
    ) -> DataFrame:
        """Write the new rows, plus the old rows not matching ``keys``, to a staging directory in this table's layout.

        Returns a DataFrame over the staged rows.
        """
        self._write_aside(
            self._merged(old_rows, new_rows, keys),
            striped_dir := f"{staging_dir}.striped",
        )
        folders.mark_ready(self.spark, striped_dir)
        folders.mkdirs(self.spark, staging_dir)
        file_swap.install_files(self.spark, striped_dir, staging_dir)
        return self.spark.read.schema(self.schema).parquet(staging_dir)

    def _files_holding(self, stored: DataFrame, keys: DataFrame) -> DataFrame:
        key_locations_df = stored.selectExpr(*self.key, BLOCK, FILE_OF_ROW).distinct()
        return checkpoint(
            self._matching(key_locations_df, keys, "left_semi")
            .select(BLOCK, "_file")
            .distinct()
        )

    def _rows_in(self, files: Sequence[Row]) -> DataFrame:
        """Read the given files. A file name filter prunes Spark's listing; explicit paths would each be checked."""
        quoted_paths = [repr(path) for _, path in files]
        quoted_names = [repr(path.partition("/")[2]) for _, path in files]
        rows = self._scan({block for block, _ in files}).filter(
            f"_metadata.file_name IN ({', '.join(quoted_names)})"
        )
        return (
            rows.selectExpr(*self.schema.names, FILE_OF_ROW)
            .filter(f"_file IN ({', '.join(quoted_paths)})")
            .drop("_file")
        )

    def _rows_of(self, scan_df: DataFrame | None) -> DataFrame:
        return (
            folders.empty_dataframe(self.spark, self.schema)
            if scan_df is None
            else scan_df.drop(BLOCK)
        )

    def _scan_around(self, keys: DataFrame) -> DataFrame | None:
        """Scan the keys' block partitions, pushing an id predicate down to row group statistics and Bloom filters."""
        if not self.exists():
            return None
        if self._is_hashed:
            return self._scan(
                {
                    block
                    for (block,) in keys.selectExpr(self._block).distinct().collect()
                }
            )
        id_column = self.key[0]
        ids_df = keys.selectExpr(self._block, id_column).dropna()
        if (
            len(block_ids := ids_df.distinct().take(_MAX_PUSHED_IDS + 1))
            <= _MAX_PUSHED_IDS
        ):
            predicate = (
                f"{id_column} IN ({', '.join(f'{key_id}L' for _, key_id in block_ids)})"
            )
        else:
            block_ids = (
                ids_df.groupBy(BLOCK).agg(F.min(id_column), F.max(id_column)).collect()
            )
            predicate = f"{id_column} >= {min(row[1] for row in block_ids)}L AND {id_column} <= {max(row[2] for row in block_ids)}L"
        rows = self._scan({row[BLOCK] for row in block_ids}) if block_ids else None
        return None if rows is None else rows.filter(predicate)

    def _scan(self, blocks: set[int] | None) -> DataFrame | None:
        use_explicit_paths = blocks is not None and len(blocks) <= _MAX_NAMED_BLOCKS
        pattern = (
            f"{BLOCK}={{{','.join(map(str, blocks))}}}"
            if use_explicit_paths
            else f"{BLOCK}=*"
        )
        if not folders.has_files(self.spark, self.path, pattern):
            return None
        reader = self.spark.read.schema(
            record(**get_field_types(self.schema), **{BLOCK: INT})
        ).option("basePath", self.path)
        rows = reader.parquet(
            f"{self.path}/{pattern}" if use_explicit_paths else self.path
        )
        return (
            rows
            if use_explicit_paths or blocks is None
            else rows.filter(F.col(BLOCK).isin(blocks))
        )

    def _matching(self, rows: DataFrame, keys: DataFrame, join_type: str) -> DataFrame:
        join_keys_df = keys.selectExpr(
            *[f"{name} AS _{name}" for name in self.key]
        ).distinct()
        return rows.join(
            join_keys_df,
            F.expr(" AND ".join(f"{name} <=> _{name}" for name in self.key)),
            join_type,
        )

    def _merged(
        self, old_rows: DataFrame, new_rows: DataFrame, keys: DataFrame
    ) -> DataFrame:
        return self._matching(old_rows, keys, "left_anti").unionByName(
            new_rows.selectExpr(*self.schema.names)
        )

    def _write_aside(
        self, rows: DataFrame, staging_dir: str, mode: str = "overwrite"
    ) -> None:
        """Write rows to a staging directory. Rebalancing coalesces small stripes and splits skewed ones over tasks."""
        (
            rows.selectExpr(*self.schema.names, self._block, self._stripe)
            .hint("rebalance", _STRIPE)
            .sortWithinPartitions(BLOCK, _STRIPE, *self._sort_by)
            .write.partitionBy(BLOCK, _STRIPE)
            .options(**self._write_options)
            .parquet(staging_dir, mode)
        )


def _write_options(bloom_column: str | None) -> dict[str, object]:
    options = {
        "partitionOverwriteMode": "static",
        "maxRecordsPerFile": MAX_ROWS_PER_FILE,
        # Each task commits its own files. This is safe because the staging directory is ignored until marked ready.
        "mapreduce.fileoutputcommitter.algorithm.version": 2,
    }
    if bloom_column:
        # Parquet picks the smallest of ten candidate sizes (1 MB down to 2 KB) that fits the row group's id count.
        options["parquet.bloom.filter.adaptive.enabled"] = True
        bloom_settings = {"enabled": True, "candidates.number": 10, "fpp": 0.0001}
        options |= {
            f"parquet.bloom.filter.{name}#{bloom_column}": value
            for name, value in bloom_settings.items()
        }
    return options


class VersionedTable(KeyedTable):
    """A merge-on-read table for streaming: changed rows are appended, and the latest ``batch_id`` per key is current.

    Each micro-batch writes only the rows it changes. A retried batch appends duplicates, which is harmless.
    """

    def current(
        self, keys: DataFrame | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to ``keys`` and to batches before ``before_batch``."""
        rows = self.read() if keys is None else self.lookup(keys)
        rows = (
            rows
            if before_batch is None
            else rows.filter(F.col("batch_id") < before_batch)
        )
        return first_per_group(rows, self.key, F.desc("batch_id"))

    def record(self, rows: DataFrame, batch_id: int) -> None:
        self.append(rows.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def compact(self, before_batch: int) -> None:
        """Remove row versions that were superseded before the given batch by rewriting the files that contain them."""
        stale_keys_df = (
            self.read()
            .filter(F.col("batch_id") < before_batch)
            .groupBy(*self.key)
            .count()
            .filter("count > 1")
        )
        stale_keys_df = checkpoint(stale_keys_df)
        newer_versions_df = self.lookup(stale_keys_df).filter(
            F.col("batch_id") >= before_batch
        )
        self.replace(
            self.current(stale_keys_df, before_batch).union(newer_versions_df),
            stale_keys_df,
        )
