"""Exact deduplication by a tree merge of sorted digest runs.

Every partition sorts its digests into runs. Each of ``fan_in ** rounds`` reducers (the ``holder`` column) owns a hash
partition of the digests and is the root of a binomial tree for that partition. In each round, a reducer exchanges runs
with the reducers whose id differs in one base-``fan_in`` digit and merges the runs it receives. No reducer collects
more than its share of the data, and a text takes one entry per run however many duplicates it has.
"""

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replaylake.llm.batches import map_groups, map_slices
from replaylake.llm.rows import (
    KEY_TYPE,
    apply_dedup_decisions,
    select_keyed_texts,
    get_shuffle_partitions,
)
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import checkpoint

_RUNS_SCHEMA = "holder long, run array<struct<digest: binary, witness: binary, rank: long, size: long>>"
_DEDUP_KEY = itemgetter("digest", "witness")


def _sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep_largest_id: bool = False,
    fold_case: bool = False,
    fan_in: int = 4,
    entries_per_holder: int = 100_000,
    digest: Callable[[bytes], bytes] = _sha256,
) -> DataFrame:
    """Group identical texts and mark the row to keep in each group: the one with the smallest or largest id.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the text's ``digest`` and the
    row's ``key``. ``fold_case`` lowercases ASCII letters first. To guard against hash collisions, entries with equal
    digests are merged only if their ``witness`` also matches: the text's length plus an independent 128-bit hash.

    A null text is treated as an empty string, and null ids rank last. Tied rows, which share the retained id and the
    same text, are all marked as kept and each counts toward ``group_size``. Other columns are ignored, texts may have
    any length, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    schema = f"key {KEY_TYPE}, digest binary, witness binary"
    rows = checkpoint(
        map_slices(
            select_keyed_texts(docs),
            partial(_compute_digests, digest, fold_case),
            schema,
        )
    )
    # Bitwise NOT reverses the id order, so that the merge can always keep the smallest rank.
    rank_fn = F.bitwise_not if keep_largest_id else F.col
    num_reducers = fan_in
    min_reducers = max(get_shuffle_partitions(docs), rows.count() / entries_per_holder)
    while num_reducers < min_reducers:
        num_reducers *= fan_in
    entries = rows.select(
        "digest",
        "witness",
        rank_fn("key.id").alias("rank"),
        F.lit(1).cast("long").alias("size"),
    )
    groups = prepare_for_skew_join(
        _tree_merge(entries, num_reducers, fan_in).where("size > 1")
    )
    keep_id = F.when(F.col("size").isNull(), F.col("key.id")).otherwise(rank_fn("rank"))
    return rows.join(groups, ["digest", "witness"], "left").select(
        F.col("key.id").alias("doc_id"),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("key.id")).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one unchanged row per group found by :func:`find_exact_duplicates`, even if several rows tie."""
    duplicates = find_exact_duplicates(docs, **options).where("group_size > 1")
    survivors = (
        duplicates.where("kept")
        .groupBy("digest", "doc_id", "kept")
        .agg(F.min("key").alias("key"))
    )
    return apply_dedup_decisions(
        docs,
        duplicates.select("key").join(survivors, "key", "left").fillna({"kept": False}),
    )


def _compute_digests(
    digest: Callable[[bytes], bytes], fold_case: bool, batch: pa.RecordBatch
) -> tuple:
    texts = (
        (pc.ascii_lower(batch["text"]) if fold_case else batch["text"])
        .cast(pa.binary())
        .to_pylist()
    )
    checksums = [len(text).to_bytes(4) + xxhash.xxh3_128_digest(text) for text in texts]
    return batch["key"], list(map(digest, texts)), checksums


def _tree_merge(entries: DataFrame, num_reducers: int, fan_in: int) -> DataFrame:
    """Reduce to one entry per distinct text. ``entries`` must be materialized so that task retries emit the same runs."""
    schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def build_initial_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch_idx, batch in enumerate(batches):
            reducer_id = (
                partition_id + xxhash.xxh32_intdigest(batch_idx.to_bytes(8))
            ) % num_reducers
            run = _merge_sorted_runs([sorted(batch.to_pylist(), key=_DEDUP_KEY)])
            yield pa.RecordBatch.from_arrays(
                _partition_run(run, reducer_id, 1, fan_in), schema=schema
            )

    def merge_round(stride: int, received: pa.Table) -> list:
        reducer_id = received["holder"][0].as_py()
        run = _merge_sorted_runs(received["run"].to_pylist())
        return (
            _partition_run(run, reducer_id, stride, fan_in)
            if stride < num_reducers
            else [[reducer_id], [list(run)]]
        )

    runs, stride = entries.mapInArrow(build_initial_runs, _RUNS_SCHEMA), 1
    while stride < num_reducers:
        stride *= fan_in
        runs = map_groups(
            runs.groupBy("holder"), partial(merge_round, stride), _RUNS_SCHEMA
        )
    return runs.select(F.inline("run"))


def _merge_sorted_runs(runs: Iterable[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs into one entry per deduplication key, with the minimum rank and the total size."""
    for _, group in groupby(heapq.merge(*runs, key=_DEDUP_KEY), _DEDUP_KEY):
        entry, *duplicates = group
        for duplicate in duplicates:
            entry["rank"] = min(
                {entry["rank"], duplicate["rank"]} - {None}, default=None
            )
            entry["size"] += duplicate["size"]
        yield entry


def _partition_run(
    run: Iterable[dict], reducer_id: int, stride: int, fan_in: int
) -> list:
    """Partition a run among the reducer's peers by each digest's base-``fan_in`` digit with place value ``stride``."""
    first_peer = reducer_id - reducer_id // stride % fan_in * stride
    partitions = {}
    for entry in run:
        digit = int.from_bytes(entry["digest"][:8]) // stride % fan_in
        partitions.setdefault(first_peer + digit * stride, []).append(entry)
    return [list(partitions), list(partitions.values())]
