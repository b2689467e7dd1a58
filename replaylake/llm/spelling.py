"""Group the spelling variants in a corpus under their canonical form.

The vocabulary is indexed in a single frequency-vector trie (:mod:`replaylake.llm.frequency_trie`), which is
range-partitioned into shards. Each word traverses the top of the trie to find the shards its search can reach, and is
routed only to those. A task holds one shard in memory and streams the query words against it. It returns one row per
word, with its neighbour count and its most frequent neighbour, so pairs are never materialized.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import map_slices
from replaylake.llm.frequency_trie import (
    Spellings,
    Trie,
    to_code_points,
    assign_letter_groups,
    find_near_pairs,
    find_reachable_shards,
)
from replaylake.llm.rows import ascii_lower, get_shuffle_partitions, text_or_empty
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import Scratch, checkpoint

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Shorter words that are one edit apart are mostly different words.
MIN_LETTERS = 7

# Number of keys sampled per shard to estimate the shard bounds.
_SAMPLES_PER_SHARD = 32

_NEIGHBOUR_STATS_SCHEMA = "word string, n_near long, nearest string, nearest_n long"


def extract_words(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_letters`` Latin-1 letters.

    Only A to Z are lowercased. A null text yields no words, and duplicate rows yield duplicate words.
    """
    matches = F.explode(
        F.regexp_extract_all(
            text_or_empty(), F.lit(f"{LETTER_PATTERN}{{{min_letters},}}"), 0
        )
    )
    return docs.select("doc_id", matches.alias("word")).withColumn(
        "word", ascii_lower(F.col("word"))
    )


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_letters: int = MIN_LETTERS,
    min_count: int = 2,
    dominance: float = 10,
    shard_words: int = 100_000,
) -> DataFrame:
    """Group the words that meet ``min_letters`` and ``min_count``, given one ``word`` row per occurrence.

    Two words are *neighbours* if their Levenshtein distance over code points is 1. Returns each ``word`` with its count
    ``n`` and its neighbour count ``n_near``. ``form`` and ``form_n`` hold its most frequent neighbour and that word's
    count, if it is at least ``dominance`` times as frequent; otherwise both are null. ``root`` is the end of the chain
    of forms, or the word itself. ``shard_words`` controls the trie size per task and does not affect the result.

    Ties between equally frequent neighbours go to the smallest by code point. Null words and other columns are ignored,
    and duplicate rows are all counted. Words may have any length, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    grouped = occurrences.filter(F.length("word") >= min_letters).groupBy(
        F.col("word").alias("text")
    )
    with Scratch(occurrences.sparkSession) as scratch:
        words = scratch.keep(
            grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
        )
        best_neighbour = F.min(
            F.struct((-F.col("nearest_n")).alias("rank"), "nearest", "nearest_n")
        ).alias("best")
        neighbour_stats = (
            _find_near_words(words, shard_words)
            .groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best_neighbour)
        )
        dominant_form = F.when(
            F.col("best.nearest_n") >= dominance * F.col("n"), F.col("best")
        )
        variants = checkpoint(
            words.withColumnRenamed("text", "word")
            .join(neighbour_stats, "word", "left")
            .select(
                "word",
                dominant_form["nearest"].alias("form"),
                "n",
                "n_near",
                dominant_form["nearest_n"].alias("form_n"),
            )
        )
    return variants.join(_resolve_roots(variants), "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0L) AS n_near",
        "form_n",
    )


def _find_near_words(words: DataFrame, shard_words: int) -> DataFrame:
    """Return partial neighbour statistics for the words that have neighbours. A word may span several rows."""
    groups = _compute_letter_groups(words)
    bounds = _compute_shard_bounds(words, groups, shard_words)
    routed_df = map_slices(
        words,
        partial(_route_to_shards, groups, Trie(bounds)),
        "shard int, key long, text string, n long",
    )
    partitioned_df = routed_df.repartitionById(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions(F.asc_nulls_last("key"))
    return partitioned_df.drop("shard").mapInArrow(
        partial(_search_shard, groups), _NEIGHBOUR_STATS_SCHEMA
    )


def _compute_letter_groups(words: DataFrame) -> np.ndarray:
    """Group letters using their frequencies. The data collected to the driver is bounded by the alphabet size."""
    counts = map_slices(
        words,
        lambda batch: np.unique_counts(to_code_points(batch["text"])),
        "letter long, uses long",
    )
    return assign_letter_groups(
        {
            chr(code_point): count
            for code_point, count in counts.groupBy("letter").sum("uses").collect()
        }
    )


def _compute_shard_bounds(
    words: DataFrame, groups: np.ndarray, shard_words: int
) -> np.ndarray:
    """Return split keys for roughly equal shards. A bound may fall inside a leaf, so skewed leaves are split too."""
    vocab_size = words.count()
    num_shards = max(-(-vocab_size // shard_words), get_shuffle_partitions(words))
    sample_df = words.filter(
        F.xxhash64("text") / 2.0**64 + 0.5
        <= num_shards * _SAMPLES_PER_SHARD / max(2 * vocab_size, 1)
    )
    keys = map_slices(
        sample_df,
        lambda batch: [Spellings.of(batch["text"], groups).keys().ravel()],
        "key long",
    )
    keys = np.sort(keys.toArrow()["key"].to_numpy())
    return (
        np.unique(keys[np.arange(1, num_shards) * len(keys) // num_shards])
        if len(keys)
        else keys
    )


def _route_to_shards(groups: np.ndarray, bounds: Trie, batch: pa.RecordBatch) -> tuple:
    """Emit an index row for each of a word's two keys, and a null-key query row for each shard it must search."""
    spellings = Spellings.of(batch["text"], groups)
    keys, (query_indices, query_shards) = (
        spellings.keys().ravel(),
        find_reachable_shards(bounds, spellings),
    )
    rows = batch.take(
        np.concatenate([np.tile(np.arange(len(batch)), 2), query_indices])
    )
    shards = np.concatenate([np.searchsorted(bounds.keys, keys, "right"), query_shards])
    return (
        shards,
        pa.concat_arrays([pa.array(keys), pa.nulls(len(query_indices), pa.int64())]),
        rows["text"],
        rows["n"],
    )


def _search_shard(
    groups: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find neighbours within one shard. Expects the index rows first, sorted by key, followed by the query rows."""
    index_batches, trie = [], None
    for batch in batches:
        first_query = len(batch) - batch["key"].null_count
        index_batches += [batch[:first_query]] if first_query else []
        if index_batches and len(queries := batch[first_query:]):
            if trie is None:
                index_words = pa.concat_batches(index_batches)
                trie = Trie(index_words["key"].to_numpy())
                index_spellings = Spellings.of(index_words["text"], groups)
                index_order = _argsort_by_frequency(index_words)
            query_stats = _NeighbourStats(queries, index_words, index_order)
            index_stats = _NeighbourStats(
                index_words, queries, _argsort_by_frequency(queries)
            )
            for query_idx, word_idx, is_mutual in find_near_pairs(
                trie, index_spellings, Spellings.of(queries["text"], groups)
            ):
                query_stats.add(query_idx, word_idx)
                if not is_mutual:
                    index_stats.add(word_idx, query_idx)
            yield from (query_stats.rows(), index_stats.rows())


def _argsort_by_frequency(words: pa.RecordBatch) -> np.ndarray:
    return (
        pc.sort_indices(words, [("n", "descending"), ("text", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )


class _NeighbourStats:
    """Accumulates each word's neighbour count among ``candidates``, and its top-ranked neighbour by ``order``."""

    def __init__(
        self, words: pa.RecordBatch, candidates: pa.RecordBatch, order: np.ndarray
    ):
        self._words = words
        self._others = candidates
        self._order = order
        self._ranks = np.empty_like(order)
        self._ranks[order] = np.arange(len(order))
        self._counts = np.zeros(len(words), np.int64)
        self._best = np.full(len(words), len(candidates))

    def add(self, word_idx: np.ndarray, neighbour_idx: np.ndarray) -> None:
        np.add.at(self._counts, word_idx, 1)
        np.minimum.at(self._best, word_idx, self._ranks[neighbour_idx])

    def rows(self) -> pa.RecordBatch:
        matched = np.flatnonzero(self._counts)
        best_neighbours = self._others.take(self._order[self._best[matched]])
        columns = (
            self._words["text"].take(matched),
            self._counts[matched],
            best_neighbours["text"],
            best_neighbours["n"],
        )
        return pa.record_batch(
            list(columns), ["word", "n_near", "nearest", "nearest_n"]
        )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form by pointer jumping, doubling the distance each pass."""
    links = variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = links.toDF("root", "onward")
        next_hops = prepare_for_skew_join(
            next_hops.join(links.select("root").distinct(), "root", "left_semi")
        )
        if next_hops.isEmpty():
            return links
        links = checkpoint(
            links.join(next_hops, "root", "left").selectExpr(
                "word", "coalesce(onward, root) AS root"
            )
        )
