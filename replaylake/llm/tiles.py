"""Exact comparison of near-duplicate candidates in bounded-size tiles, without materializing candidate pairs.

Rows with identical content are collapsed into one *item*. Candidate items are hash-partitioned into *blocks*, and two
blocks that share candidates form a *tile*, which one task compares as a similarity matrix. A tile returns one row per
item: its link count and one edge that preserves connectivity. A large group of near duplicates is therefore processed
as many small tiles across the cluster, and no task or table ever holds all of its pairs.

A bucket too large for one block is first compared with a pivot item. Items within half the distance threshold of the
pivot form its *core*. By the triangle inequality they all link to each other, so they need no tiles among themselves,
and a tight cluster of any size takes a single pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import map_groups
from replaylake.llm.components import spanning_edges
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import Scratch, checkpoint

# Safety margin so that floating-point error cannot violate an exact bound.
MARGIN = 1e-9

_COMPARED = ("item", "copies", "content")


@dataclass(frozen=True)
class SimilarityMetric:
    """A similarity function and its thresholds.

    ``similarity`` takes a content array and two index arrays, and returns their pairwise similarity matrix.
    Items are linked at or above ``threshold``. ``halfway`` is the similarity at half the corresponding distance.
    """

    similarity: Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
    threshold: float
    halfway: float


def deduplicate_by_digest(rows: DataFrame, *carried: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its ``copies`` count, minimum ``key`` and an ``item`` ID.

    The IDs are non-deterministic, so materialize the result immediately.
    """
    return (
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("key").alias("key"),
            *[F.first(name).alias(name) for name in carried]
        )
        .withColumn("item", F.monotonically_increasing_id())
    )


def compare_in_tiles(
    items: DataFrame, candidates: DataFrame, metric: SimilarityMetric, scratch: Scratch
) -> DataFrame:
    """Compare each pair of blocks that share candidates exactly once.

    ``items`` has ``item``, ``copies``, ``content``, ``home`` (the bucket that is split into blocks) and ``load`` (the
    fraction of a block the item takes up). ``candidates`` has a row per ``item`` and blocking key, ``place``; two items
    with the same key are a candidate pair if ``leads`` is true for at least one of them. The result has ``item``,
    ``other`` and ``links``, the number of linked rows.
    """
    items = scratch.keep(items)
    bucket = F.struct(
        F.col("home").alias("number"), F.isnotnull("pivot").alias("is_core")
    )
    bucketed = checkpoint(
        items.drop("content")
        .join(_find_core_items(items, metric), "item", "left")
        .withColumn("home", bucket)
    )
    block = F.struct(
        "home", F.pmod(F.xxhash64("item"), F.coalesce("blocks", F.lit(1))).alias("part")
    )
    item_blocks = bucketed.join(
        _find_oversized_buckets(bucketed), "home", "left"
    ).select("item", block.alias("block"))
    block_keys = (
        candidates.join(item_blocks, "item")
        .groupBy("place", "block")
        .agg(F.bool_or("leads").alias("leads"))
    )
    tiles = _tiles(
        checkpoint(block_keys.select("place", "block.home", "block", "leads"))
    )
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    rows = items.join(item_blocks, "item").join(tile_blocks, "block")
    rows = rows.selectExpr(
        "low", "high", "block = low AS on_left", "block = high AS on_right", *_COMPARED
    )
    links = map_groups(
        rows.groupBy("low", "high"),
        partial(_compare_tile, metric),
        "item long, other long, links long",
    )
    core_sizes = prepare_for_skew_join(
        bucketed.filter("home.is_core")
        .groupBy("pivot")
        .agg(F.sum("copies").alias("total"))
    )
    return scratch.keep(
        links.union(
            bucketed.join(core_sizes, "pivot").selectExpr(
                "item", "pivot", "total - copies"
            )
        )
    )


def _find_oversized_buckets(items: DataFrame) -> DataFrame:
    """Return the buckets that need multiple ``blocks``, each with its most duplicated item, the likely original."""
    original = F.max_by("item", F.struct("copies", "item")).alias("original")
    buckets = items.groupBy("home").agg(F.ceil(F.sum("load")).alias("blocks"), original)
    return prepare_for_skew_join(buckets.filter("blocks > 1"))


def _find_core_items(items: DataFrame, metric: SimilarityMetric) -> DataFrame:
    """Return each ``item`` of an oversized bucket within half the distance threshold of that bucket's ``pivot``."""

    def find_near_pivot(block: pa.Table) -> tuple:
        block = block.sort_by([("is_pivot", "descending")])
        item_ids = block["item"].to_numpy()
        contents = block["content"].combine_chunks()
        is_near = (
            metric.similarity(contents, np.arange(1), np.arange(1, len(block)))[0]
            >= metric.halfway + MARGIN
        )
        return item_ids[1:][is_near], item_ids[:1].repeat(is_near.sum())

    oversized = items.join(_find_oversized_buckets(items), "home")
    members = oversized.selectExpr(
        "home", "pmod(xxhash64(item), blocks) AS part", "false AS is_pivot", *_COMPARED
    )
    pivots = oversized.filter("item = original").selectExpr(
        "home", "explode(sequence(0L, blocks - 1))", "true", *_COMPARED
    )
    return map_groups(
        members.union(pivots).groupBy("home", "part"),
        find_near_pivot,
        "item long, pivot long",
    )


def _tiles(present: DataFrame) -> DataFrame:
    """Return the distinct block pairs to compare.

    Buckets are paired before their blocks, so that the blocks of a core are never paired with each other.
    """
    buckets = present.select("place", "home").distinct()
    return (
        buckets.toDF("place", "one")
        .join(buckets.toDF("place", "another"), "place")
        .filter("one < another OR (one = another AND NOT one.is_core)")
        .join(present.toDF("place", "one", "low", "low_leads"), ["place", "one"])
        .join(
            present.toDF("place", "another", "high", "high_leads"), ["place", "another"]
        )
        .filter("low <= high AND (low_leads OR high_leads)")
        .select("low", "high")
        .distinct()
    )


def _compare_tile(metric: SimilarityMetric, tile: pa.Table) -> tuple:
    tile = tile.sort_by("item")
    item_ids = tile["item"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    adjacency = (
        metric.similarity(tile["content"].combine_chunks(), left, right)
        >= metric.threshold
    )
    src, dst = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(left, right) else adjacency
    )
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(item_ids)) + np.bincount(
        dst, copies[src], len(item_ids)
    )
    nodes, roots = spanning_edges(src, dst)
    return item_ids[nodes], item_ids[roots], link_counts[nodes].astype(np.int64)


def assign_duplicate_classes(
    rows: DataFrame, items: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each row's ``key``, link count (``n_links``) and the minimum key of its duplicate class (``head``)."""
    linked_items = checkpoint(
        items.join(
            links.groupBy("item").agg(F.sum("links").alias("links")), "item", "left"
        )
        .withColumn("n_links", F.expr("copies - 1 + coalesce(links, 0)"))
        .filter("n_links > 0")
        .join(components, "item", "left")
        .select(
            "digest",
            "key",
            "n_links",
            F.coalesce("component", "item").alias("component"),
        )
    )
    canonical_keys = prepare_for_skew_join(
        linked_items.groupBy("component").agg(F.min("key").alias("head"))
    )
    classes = prepare_for_skew_join(
        linked_items.join(canonical_keys, "component").select(
            "digest", "n_links", "head"
        )
    )
    return rows.join(classes, "digest", "left").selectExpr(
        "key", "coalesce(n_links, 0L) AS n_links", "coalesce(head, key) AS head"
    )
