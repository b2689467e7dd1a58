"""A Jaccard similarity self-join on word shingles, using a MinHash LSH forest (Bawa et al., 2005).

Each distinct shingle set has a path of MinHash values in every tree. Each tree is a prefix trie stored as
range-partitioned, sorted paths, so the leaves under a node are contiguous and a leaf's longest common prefix is with
an adjacent leaf. The prefix that candidates must share is shortened until the expected recall reaches its target for
the corpus's similarity distribution. Candidate pairs are then verified on their full shingle sets.

Texts that only share a template fall into the same nodes without being near duplicates. The leaves of an oversized
node are therefore compared only if they also share one of their rarest shingles. This prefix filter adds no false
negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.llm import tiles
from replaylake.llm.batches import (
    to_binary_array,
    from_binary_array,
    map_slices,
    lengths_to_offsets,
)
from replaylake.llm.components import connected_components
from replaylake.llm.rows import KEY_TYPE, apply_dedup_decisions, select_keyed_texts
from replaylake.llm.words import Words, extend_fingerprints, mix64
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import Scratch, checkpoint

_LABEL_BYTES = 2
_CROWD_LEAVES = 32
_SHINGLES_PER_BLOCK = 1 << 19
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LshForestConfig:
    """Near-duplicate criteria and LSH forest dimensions."""

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    height: int = 8

    def miss_rate(self, similarity, depth: int):
        """Return the probability that two sets share no prefix of ``depth`` hash values in any tree."""
        return (1 - similarity**depth) ** self.trees

    @property
    def safe_depth(self) -> int:
        """The longest prefix that meets the target recall even if every matching pair is exactly at the threshold."""
        for depth in range(self.height, 0, -1):
            if self.miss_rate(self.threshold, depth) <= 1 - self.target_recall:
                return depth
        raise ValueError("too few trees for this threshold and recall")


def find_near_duplicates(
    docs: DataFrame,
    forest: LshForestConfig = LshForestConfig(),
    *,
    block_items: int = 512,
) -> DataFrame:
    """Find documents whose shingle sets have a Jaccard similarity of at least the threshold.

    Returns one row per input row: ``doc_id``, ``n_links`` (the number of other rows it matches), ``class_id`` (the
    smallest id in its connected component), ``kept`` (whether it is the class representative) and the row's ``key``.
    Texts are split on ASCII whitespace, with A to Z lower-cased, and shingles are compared as 64-bit fingerprints.
    ``block_items`` controls the amount of work per task.

    A text with fewer words than the shingle size forms a single shingle. Null and blank texts match nothing. A null id
    represents a class only if all ids in the class are null. Duplicate rows match each other and get the same result.
    Other columns are ignored, texts may have any length, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        schema = f"key {KEY_TYPE}, digest binary, shingles long, signature binary"
        signatures_df = scratch.keep(
            map_slices(texts, partial(_compute_signatures, forest), schema)
        )
        items = scratch.keep(
            tiles.deduplicate_by_digest(signatures_df, "shingles", "signature")
        )
        leaves = scratch.keep(_find_matching_leaves(items, forest))
        nodes_df = scratch.keep(
            _find_shared_nodes(leaves, prefix_length(leaves, items, forest))
        )
        candidates_df = _build_candidate_buckets(
            nodes_df, items, texts, forest, scratch
        )
        # Items with no ``leads`` flag in any bucket get separate ``home`` keys, as they need no comparing with each other.
        home_key = F.when(F.bool_or("leads"), F.min("first")).otherwise(
            F.bitwise_not(F.min("first"))
        )
        assignments_df = (
            candidates_df.groupBy("item")
            .agg(home_key.alias("home"))
            .join(items, "item")
        )
        load = F.greatest(
            F.col("shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / block_items)
        ).alias("load")
        assignments_df = prepare_for_skew_join(
            assignments_df.select("item", "home", "key", "copies", load)
        )
        members_df = (
            texts.withColumnRenamed("text", "content")
            .join(assignments_df, "key")
            .dropDuplicates(["key"])
            .drop("key")
        )
        metric = tiles.SimilarityMetric(
            partial(_jaccard, forest.shingle_words),
            forest.threshold,
            (1 + forest.threshold) / 2,
        )
        edges_df = tiles.compare_in_tiles(members_df, candidates_df, metric, scratch)
        classes_df = checkpoint(
            tiles.assign_duplicate_classes(
                signatures_df, items, edges_df, connected_components(edges_df)
            )
        )
    return classes_df.selectExpr(
        "key.id AS doc_id",
        "head.id AS class_id",
        "n_links",
        "key = head AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = LshForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each class found by :func:`find_near_duplicates`."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, forest))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text."""
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still form a shingle and no shingle spans two texts.
    padded = np.insert(
        words.fingerprints(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    shingles = padded[: len(padded) - shingle_words + 1]
    for shift in range(1, shingle_words):
        shingles = extend_fingerprints(shingles, padded[shift : shift + len(shingles)])
    starts = words.bounds[:-1] + np.arange(len(texts)) * (shingle_words - 1)
    ends = starts + np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in zip(starts, ends))
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_shingles
    ]


def _compute_signatures(forest: LshForestConfig, batch: pa.RecordBatch) -> tuple:
    shingle_sets = compute_shingle_sets(batch["text"], forest.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    num_hashes = forest.trees * forest.height
    values = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permutations = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.stack(
        [np.minimum.reduceat(values * factor, starts) for factor in permutations],
        axis=1,
    )
    signatures = mix64(min_hashes.ravel().astype(np.uint64)).astype(np.uint16)
    digests = [
        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        for shingles in shingle_sets
    ]
    return (
        batch["key"],
        digests,
        sizes,
        to_binary_array(signatures, lengths_to_offsets(num_hashes * (sizes > 0))),
    )


def _find_matching_leaves(items: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Sort the tries and keep the leaves that share a prefix of at least ``safe_depth`` with an adjacent leaf.

    ``matched`` is that prefix's length. ``previous`` is the preceding leaf if it matches to ``safe_depth``, else null.
    """
    path_bytes = forest.height * _LABEL_BYTES
    safe_depth = forest.safe_depth

    def match_adjacent_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = from_binary_array(batch["path"], np.uint16)[0].reshape(
                -1, forest.height
            )
            prefix_lengths = np.logical_and.accumulate(
                paths[1:] == paths[:-1], axis=1
            ).sum(axis=1)
            prefix_lengths[np.diff(batch["tree"].to_numpy()) != 0] = 0
            # Neighbours outside the batch are unknown, so assume a full match for its first and last leaf.
            padded_lengths = np.concatenate(
                [[forest.height], prefix_lengths, [forest.height]]
            )
            match_lengths = np.maximum(padded_lengths[:-1], padded_lengths[1:])
            previous = pa.array(
                np.roll(batch["item"].to_numpy(), 1),
                mask=np.append(0, prefix_lengths) < safe_depth,
            )
            annotated = batch.append_column(
                "matched", pa.array(match_lengths)
            ).append_column("previous", previous)
            yield annotated.filter(pa.array(match_lengths >= safe_depth))

    paths = F.array(
        *[
            F.substring("signature", tree * path_bytes + 1, path_bytes)
            for tree in range(forest.trees)
        ]
    )
    tries_df = items.select(F.posexplode(paths).alias("tree", "path"), "item")
    tries_df = tries_df.repartitionByRange("tree", "path", "item").sortWithinPartitions(
        "tree", "path", "item"
    )
    return tries_df.mapInArrow(
        match_adjacent_leaves,
        "tree int, path binary, item long, matched long, previous long",
    )


def prefix_length(leaves: DataFrame, items: DataFrame, forest: LshForestConfig) -> int:
    """Return the longest prefix length, up to the tree height, whose expected recall meets the target.

    The similarity distribution of matching pairs is estimated from adjacent leaves in the first tree. Each pair is
    weighted by the inverse of its collision probability, and one pair exactly at the threshold is always assumed.
    """
    num_hashes = forest.trees * forest.height
    safe_depth = forest.safe_depth
    positions = F.sequence(
        F.lit(1), F.lit(num_hashes * _LABEL_BYTES), F.lit(_LABEL_BYTES)
    )
    matching_positions = F.filter(
        positions,
        lambda pos: F.substring("signature", pos, _LABEL_BYTES)
        == F.substring("beside", pos, _LABEL_BYTES),
    )
    histogram = (
        _join_neighbour_signatures(leaves, items)
        .groupBy(F.size(matching_positions) / num_hashes)
        .count()
        .collect()
    )
    error_margin = 2 * math.sqrt(forest.threshold * (1 - forest.threshold) / num_hashes)
    observed = [
        (max(estimate, forest.threshold), count)
        for estimate, count in histogram
        if estimate >= forest.threshold - error_margin
    ]
    similarity, count = np.array([(forest.threshold, 1), *observed]).T
    for depth in range(forest.height, safe_depth, -1):
        expected_miss_rate = np.average(
            forest.miss_rate(similarity, depth), weights=count / similarity**safe_depth
        )
        if 1 - expected_miss_rate >= forest.target_recall:
            return depth
    return safe_depth


def _join_neighbour_signatures(leaves: DataFrame, items: DataFrame) -> DataFrame:
    """For each first-tree leaf that matches its predecessor, return its ``signature`` and the predecessor's (``beside``).

    Both sides of a pair are fetched in one join, since a leaf is in at most two pairs and most leaves are in none.
    """
    pairs_df = leaves.filter("tree = 0 AND previous IS NOT NULL")
    endpoints_df = prepare_for_skew_join(
        pairs_df.selectExpr("item AS pair", "explode(array(item, previous)) AS item")
    )
    signature, previous_signature = (
        F.max(F.when(F.expr(condition), F.col("signature")))
        for condition in ("item = pair", "item != pair")
    )
    return (
        items.join(endpoints_df, "item")
        .groupBy("pair")
        .agg(signature.alias("signature"), previous_signature.alias("beside"))
    )


def _find_shared_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    """Return each ``item`` under a multi-leaf node at ``depth``, with the node's id (``place``) and ``first`` item."""
    node_id = F.xxhash64("tree", F.substring("path", 1, depth * _LABEL_BYTES)).alias(
        "place"
    )
    node_items_df = leaves.filter(F.col("matched") >= depth).select(node_id, "item")
    nodes_df = node_items_df.groupBy("place").agg(
        F.min("item").alias("first"), F.count("*").alias("leaves")
    )
    nodes_df = nodes_df.filter("leaves > 1").select(
        "place", "first", (F.col("leaves") > _CROWD_LEAVES).alias("is_crowded")
    )
    return node_items_df.join(prepare_for_skew_join(nodes_df), "place")


def _build_candidate_buckets(
    nodes_df: DataFrame,
    items: DataFrame,
    texts: DataFrame,
    forest: LshForestConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return a row per ``item`` and shared bucket (``place``), with its ``leads`` flag and the bucket's ``first`` item.

    Two items that each belong to an oversized node are paired only by their rare shingles, and all others by node.
    """
    if (oversized_nodes_df := nodes_df.filter("is_crowded")).isEmpty():
        return nodes_df.withColumn("leads", F.lit(True))
    hot_items_df = prepare_for_skew_join(
        items.join(oversized_nodes_df, "item", "left_semi").select("item", "key")
    )
    node_buckets_df = (
        nodes_df.filter("NOT is_crowded")
        .join(hot_items_df, "item", "left")
        .select("place", "item", F.isnull("key"))
    )
    shingle_buckets_df = _prefix_filter_buckets(
        texts.join(hot_items_df, "key").dropDuplicates(["item"]), forest, scratch
    )
    buckets_df = scratch.keep(shingle_buckets_df.union(node_buckets_df))
    first_item = F.when(F.bool_or("leads") & (F.count("*") > 1), F.min("item")).alias(
        "first"
    )
    return scratch.keep(
        buckets_df.join(
            prepare_for_skew_join(buckets_df.groupBy("place").agg(first_item).dropna()),
            "place",
        )
    )


def _prefix_filter_buckets(
    hot_items_df: DataFrame, forest: LshForestConfig, scratch: Scratch
) -> DataFrame:
    """Assign texts to candidate buckets by prefix filtering (Xiao et al., 2008). Each ``place`` is a shingle.

    With every set ordered from rare to common, the overlap of two texts lies at or after their first shared shingle.
    To match at threshold ``t``, the overlap must cover a fraction ``t`` of each set and ``2t / (1 + t)`` of the smaller
    one. A text is therefore bucketed only under shingles with at least the first fraction remaining (its probing
    prefix), and ``leads`` is set for those with at least the second remaining (its indexing prefix).
    """

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        shingle_sets = compute_shingle_sets(batch["text"], forest.shingle_words)
        sizes = np.array(list(map(len, shingle_sets)))
        return (
            batch["item"].to_numpy().repeat(sizes),
            sizes.repeat(sizes),
            np.concatenate(shingle_sets).view(np.int64),
        )

    def has_remaining_fraction(fraction: float) -> Column:
        return F.col("rest") >= fraction * F.col("size") - tiles.MARGIN

    shingles_df = scratch.keep(
        map_slices(hot_items_df, explode_shingles, "item long, size long, place long")
    )
    shared_shingles_df = prepare_for_skew_join(
        shingles_df.groupBy("place").count().filter("count > 1")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("count"), "place")
    )
    prefixes_df = (
        shingles_df.join(shared_shingles_df, "place")
        .withColumn("rest", suffix_length)
        .filter(has_remaining_fraction(forest.threshold))
    )
    in_index_prefix = has_remaining_fraction(
        2 * forest.threshold / (1 + forest.threshold)
    ).alias("leads")
    return prefixes_df.select("place", "item", in_index_prefix)


def _jaccard(
    shingle_words: int, texts: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities by multiplying incidence matrices of the shingles that occur more than once."""
    shingle_sets = compute_shingle_sets(texts, shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    text_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(shingle_ids) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(shingle_ids[np.isin(text_ids, side)], minlength=len(is_shared))
            > 0
        )
    text_ids = text_ids[is_shared[shingle_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersections = np.zeros((len(left), len(right)))
    num_columns = int(is_shared.sum())
    for start in range(0, num_columns, _SHINGLES_PER_PRODUCT):
        in_block = (column_ids >= start) & (column_ids < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_PRODUCT, num_columns - start)),
            np.float32,
        )
        incidence[text_ids[in_block], column_ids[in_block] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)
