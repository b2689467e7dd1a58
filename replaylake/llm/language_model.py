"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A to Z lower-cased, and each gets one end token. Tokens are identified by
64-bit fingerprints. Every n-gram in the training texts is counted, with no pruning: the number of shards and bits
scales with the corpus, so the filter's error rate is independent of corpus size.

Scoring also uses the same plan at every scale. Shards are broadcast in groups of bounded size. Each serialized batch
of texts (a ``parcel``) sends a lookup request for every distinct n-gram to the matching shard group and gets one byte
back. Long texts are processed in chunks throughout.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm import bloom
from replaylake.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    reduce_groups,
    from_binary_array,
    map_cogroups,
    map_slices,
    lengths_to_offsets,
    positions_within_runs,
)
from replaylake.llm.rows import (
    KEY_TYPE,
    select_keyed_texts,
    get_shuffle_partitions,
    text_or_empty,
)
from replaylake.llm.words import Words, count_per_text, extend_fingerprints
from replaylake.session import run_concurrently
from replaylake.workspace import Scratch, checkpoint

# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_SINGLE = np.uint64(1)

# The end token uses the key of the empty word, which never occurs in a text.
_END = _SINGLE

_MIN_SHARDS = 256
_TEXT_BYTES_PER_SHARD = 8 << 20
_KEYS_PER_ROW = 1024
_GROUPS_AT_ONCE = 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``table`` has one row per shard: filter ``cells`` and exact ``counts`` of unigram ``tokens``."""

    table: DataFrame
    shards: int
    order: int
    train_tokens: int
    vocabulary: int
    largest_shard_bytes: int


def train_language_model(
    docs: DataFrame, *, order: int = 2, bits_per_entry: int = 10
) -> LanguageModel:
    """Count all n-grams up to ``order`` in all texts. Ten bits per entry give a 2% false positive rate per probe.

    A null text is treated as empty and adds only its end token. Duplicate rows all count, and only ``text`` is read.
    """
    texts = docs.select(text_or_empty().alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = _MIN_SHARDS + order * text_bytes // _TEXT_BYTES_PER_SHARD
    count_ngrams = partial(_count_ngrams, order, shards)
    counts_df = map_slices(
        texts,
        count_ngrams,
        "shard int, keys binary, counts binary",
        partial(_split_into_chunks, order),
    )
    # Shards are equal in size, so round-robin assignment balances the tasks better than hash partitioning.
    counts_df = counts_df.repartitionById(get_shuffle_partitions(docs), "shard")
    schema = (
        "shard long, cells binary, tokens array<long>, counts array<long>, total long"
    )
    table = checkpoint(
        shards_df := reduce_groups(
            counts_df.groupBy("shard"), partial(_build_shard, bits_per_entry), schema
        )
    )
    # The shuffle files are many times larger than the filter and are not needed once it is checkpointed.
    shards_df.rdd.cleanShuffleDependencies(blocking=True)
    totals = table.agg(
        F.sum("total"), F.sum(F.size("tokens")), F.max(F.length("cells"))
    ).first()
    return LanguageModel(table, shards, order, *[total or 0 for total in totals])


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    prior_strength: float = 1000.0,
    max_broadcast_bytes: int = 16 << 20,
    common_tokens: int = 500_000,
) -> DataFrame:
    """Compute the log10 probability of each full text under the model and under an exact add-one unigram baseline.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and
    ``score``. Each order is smoothed with a Dirichlet prior of ``prior_strength`` pseudocounts on the next lower order.

    Each broadcast holds as many filter shards as fit in ``max_broadcast_bytes``, and at least one. The baseline
    broadcasts up to ``common_tokens`` of the most frequent tokens and joins the rest. Neither limit affects the scores.

    A null text is treated as empty and scored as one end token. Null and duplicate ids are passed through, other
    columns are ignored, texts may have any length, and empty input gives empty output. A model trained on no texts
    scores everything 0.
    """
    texts = select_keyed_texts(docs)
    score_batch = partial(
        _score_batch,
        model.order,
        model.train_tokens + model.vocabulary + 1,
        prior_strength,
    )
    with Scratch(docs.sparkSession) as scratch:
        batches_df = scratch.keep(
            map_slices(
                texts,
                _pack_batch,
                "parcel binary, text binary",
                partial(_split_into_chunks, model.order),
            )
        )
        responses_df = _probe_shards(
            batches_df,
            model,
            max(1, max_broadcast_bytes // max(model.largest_shard_bytes, 1)),
            scratch,
        )
        cogrouped = batches_df.groupBy("parcel").cogroup(responses_df.groupBy("parcel"))
        chunk_scores_df = checkpoint(
            map_cogroups(
                cogrouped, score_batch, f"key {KEY_TYPE}, is_last boolean, score double"
            )
        )
    # Duplicate rows share a key, so divide the sum of the key's chunk scores by its row count.
    scores_df = chunk_scores_df.groupBy("key").agg(
        (F.sum("score") / F.count_if("is_last")).alias("score")
    )
    key_scores_df = scores_df.join(
        _score_unigram_baseline(texts, model, common_tokens), "key"
    )
    scored_df = (
        chunk_scores_df.filter("is_last").select("key").join(key_scores_df, "key")
    )
    return scored_df.selectExpr(
        "key.id AS doc_id", "n_tokens", "n_known", "base_score", "score"
    )


def _split_into_chunks(order: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the batch unsplit or, if it holds a single long text, in chunks split at word boundaries.

    Each chunk repeats the preceding ``lead`` words as context, and ``is_last`` flags the final chunk of a text.
    """

    def add_chunk_metadata(
        rows: pa.RecordBatch, overlap: int, is_last: bool
    ) -> pa.RecordBatch:
        rows = rows.append_column("lead", pa.repeat(overlap, len(rows)))
        return rows.append_column("is_last", pa.repeat(is_last, len(rows)))

    text = memoryview(batch["text"][0].as_buffer())
    start = 0
    context = []
    if len(batch) > 1 or len(text) <= SLICE_BYTES:
        yield add_chunk_metadata(batch, 0, True)
        return
    while start < len(text):
        space_match = re.compile(rb"\s").search(text, start + SLICE_BYTES)
        end = space_match.start() if space_match else len(text)
        chunk = b" ".join(context) + text[start:end]
        chunk_batch = batch.drop_columns("text").append_column(
            "text", pa.array([chunk], pa.string())
        )
        yield add_chunk_metadata(chunk_batch, len(context), end == len(text))
        start = end
        context = chunk.rsplit(None, order - 1)[1 - order :] if order > 1 else []


def _tokenize_chunks(
    pieces: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token keys, a mask of the tokens that count toward their chunk, and the chunk lengths."""
    words = Words.of(pc.ascii_lower(pieces["text"]))
    lengths = words.counts + 1
    token_mask = positions_within_runs(lengths) >= pieces["lead"].to_numpy().repeat(
        lengths
    )
    token_mask[np.cumsum(lengths) - 1] = pieces["is_last"].to_numpy(
        zero_copy_only=False
    )
    return (
        np.insert(words.fingerprints() | _SINGLE, words.bounds[1:], _END),
        token_mask,
        lengths,
    )


def _compute_ngram_keys(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each order and token, return the key of the n-gram ending there and whether it lies within its chunk.

    The previous chunk's end token doubles as the start token.
    """
    keys = [tokens]
    while len(keys) < order:
        keys.append(extend_fingerprints(np.roll(keys[-1], 1), tokens) & ~_SINGLE)
    return (
        np.stack(keys),
        positions_within_runs(lengths) >= np.arange(order)[:, None] - 1,
    )


def _count_ngrams(order: int, shards: int, pieces: pa.RecordBatch) -> tuple:
    tokens, token_mask, lengths = _tokenize_chunks(pieces)
    keys, in_bounds = _compute_ngram_keys(tokens, lengths, order)
    keys, counts = np.unique(keys[in_bounds & token_mask], return_counts=True)
    shard_ids, sizes = np.unique(bloom.get_shard_ids(keys, shards), return_counts=True)
    return (
        shard_ids,
        to_binary_array(keys, lengths_to_offsets(sizes)),
        to_binary_array(counts.astype(np.uint32), lengths_to_offsets(sizes)),
    )


def _sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    encoded = pa.array(np.concatenate(keys)).dictionary_encode()
    sums = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
    return [encoded.dictionary.to_numpy()], [sums.astype(np.int64)]


def _build_shard(bits_per_entry: int, parts: Iterator[pa.RecordBatch]) -> tuple:
    """Build one filter shard. Frequent n-grams recur in every slice, so merge counts whenever the buffer doubles."""
    keys, counts = [], []
    for part in parts:
        keys.append(from_binary_array(part["keys"], np.uint64)[0])
        counts.append(from_binary_array(part["counts"], np.uint32)[0])
        if sum(map(len, keys)) > 2 * len(keys[0]):
            keys, counts = _sum_counts_by_key(keys, counts)
    (keys,), (counts,) = _sum_counts_by_key(keys, counts)
    cells = bloom.build_shard(keys, counts, bits_per_entry)
    is_unigram = keys & _SINGLE > 0
    tokens = keys[is_unigram].view(np.int64)
    counts = counts[is_unigram]
    return part["shard"][:1], [cells.tobytes()], [tokens], [counts], [counts.sum()]


def _deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated keys and the inverse index that maps each input key to its position among them.

    Each key's low bits are replaced by its index, so a plain sort can be used instead of a slower argsort. Keys that
    differ only in those bits may not be fully deduplicated, which costs an extra lookup but does not affect results.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    sort_order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys[sort_order]
    inverse = np.empty_like(sort_order)
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse[sort_order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def _pack_batch(pieces: pa.RecordBatch) -> tuple:
    """Serialize a batch into a single row, so that lookup and scoring see the same chunks in the same order."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, pieces.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(pieces)
    return [uuid.uuid4().bytes], [sink.getvalue().to_pybytes()]


def _unpack_batch(order: int, parcel: pa.RecordBatch | pa.Table) -> tuple:
    chunks = pa.ipc.open_stream(parcel["text"][0].as_buffer()).read_next_batch()
    tokens, token_mask, lengths = _tokenize_chunks(chunks)
    return chunks, token_mask, lengths, *_compute_ngram_keys(tokens, lengths, order)


def _build_lookup_requests(
    order: int, shards: int, group_shards: int, parcel: pa.RecordBatch
) -> tuple:
    """Split a batch's distinct keys into short runs, each with its shard ``group`` and start offset (``first``)."""
    *_, keys, in_bounds = _unpack_batch(order, parcel)
    lookup_keys, _ = _deduplicate_keys(keys[in_bounds])
    group_ids = bloom.get_shard_ids(lookup_keys, shards) // group_shards
    starts = np.union1d(
        np.flatnonzero(np.diff(group_ids)) + 1,
        np.arange(0, len(lookup_keys), _KEYS_PER_ROW),
    )
    runs = list(map(_delta_encode, np.split(lookup_keys, starts[1:])))
    return pa.repeat(parcel["parcel"][0], len(starts)), starts, runs, group_ids[starts]


def _delta_encode(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys and split them into byte planes. The high bytes are zero, so they compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _delta_decode(run: bytes) -> np.ndarray:
    return np.cumsum(
        np.frombuffer(run, np.uint8).reshape(8, -1).T.copy().view(np.uint64)
    )


def _probe_shards(
    batches_df: DataFrame, model: LanguageModel, group_shards: int, scratch: Scratch
) -> DataFrame:
    """Look up the ``levels`` for every run of keys. Each shard group is broadcast to the tasks that query it."""
    spark = batches_df.sparkSession
    shards = model.shards
    build_requests = partial(_build_lookup_requests, model.order, shards, group_shards)

    def probe_group(group_id: int) -> DataFrame:
        cells_by_shard = dict(
            filters_df.filter(F.col("group") == group_id)
            .select("shard", "cells")
            .collect()
        )
        shard_range = range(shards)[group_id * group_shards :][:group_shards]
        cells = pa.array(
            [cells_by_shard.get(shard, bytes(8)) for shard in shard_range],
            pa.large_binary(),
        )
        broadcast_cells = spark.sparkContext.broadcast(
            from_binary_array(cells, np.uint64)
        )

        def lookup_batch(requests: pa.RecordBatch) -> tuple:
            key_runs = list(map(_delta_decode, requests["text"].to_pylist()))
            keys = np.concatenate(key_runs)
            offsets = lengths_to_offsets(list(map(len, key_runs)))
            levels = bloom.lookup_levels(
                keys,
                bloom.get_shard_ids(keys, shards) - shard_range.start,
                *broadcast_cells.value,
            )
            return (
                requests["parcel"],
                requests["first"],
                to_binary_array(levels, offsets),
            )

        group_requests_df = requests_df.filter(
            F.col("group") == group_id
        ).withColumnRenamed("keys", "text")
        levels_df = scratch.keep(
            map_slices(
                group_requests_df,
                lookup_batch,
                "parcel binary, first long, levels binary",
            )
        )
        broadcast_cells.destroy()
        return levels_df

    def split_into_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch.slice(i, 1) for i in range(len(batch)))

    with Scratch(spark) as local_scratch:
        requests_df = map_slices(
            batches_df,
            build_requests,
            "parcel binary, first long, keys binary, group long",
            split_into_rows,
        )
        filters_df = model.table.selectExpr(
            "shard", "cells", f"shard DIV {group_shards} AS group"
        )
        requests_df, filters_df = local_scratch.keep(
            requests_df, "group"
        ), local_scratch.keep(filters_df, "group")
        jobs, response_dfs = [
            partial(probe_group, group_id)
            for group_id in range(-(-shards // group_shards))
        ], []
        for start in range(0, len(jobs), _GROUPS_AT_ONCE):
            response_dfs += run_concurrently(
                spark, jobs[start : start + _GROUPS_AT_ONCE]
            )
    return reduce(DataFrame.union, response_dfs)


def _score_batch(
    order: int, outcomes: int, strength: float, parcel: pa.Table, answers: pa.Table
) -> tuple:
    chunks, token_mask, lengths, keys, in_bounds = _unpack_batch(order, parcel)
    levels = from_binary_array(answers.sort_by("first")["levels"], np.uint8)[0]
    counts = np.zeros(keys.shape)
    counts[in_bounds] = bloom.levels_to_counts(levels)[
        _deduplicate_keys(keys[in_bounds])[1]
    ]
    probability = (counts[0] + 1) / outcomes
    for i in range(1, order):
        context_counts = np.roll(counts[i - 1], 1) * in_bounds[i]
        # An n-gram cannot be more frequent than its prefix or suffix, which rules out many false positives.
        counts[i] = np.minimum(counts[i], np.minimum(context_counts, counts[i - 1]))
        probability = (counts[i] + strength * probability) / (context_counts + strength)
    scores = np.add.reduceat(
        np.log10(np.minimum(probability, 1)) * token_mask,
        lengths_to_offsets(lengths)[:-1],
    )
    return chunks["key"], chunks["is_last"], scores


def _score_unigram_baseline(
    texts: DataFrame, model: LanguageModel, common_tokens: int
) -> DataFrame:
    """Return one baseline score per distinct key. Frequent tokens are broadcast to avoid hot keys in the join."""
    unigrams_df = model.table.select(F.inline(F.arrays_zip("tokens", "counts"))).toDF(
        "token", "count"
    )
    histogram_df = (
        unigrams_df.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(F.desc("count"))
    )
    min_common_count = float("inf")
    remaining = common_tokens
    for count, num_tokens in histogram_df.take(common_tokens):
        if (remaining := remaining - num_tokens) >= 0:
            min_common_count = count
    common_table = (
        unigrams_df.filter(F.col("count") >= min_common_count)
        .toArrow()
        .sort_by("token")
    )
    broadcast_common = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common_table.columns]
    )
    schema = (
        f"key {KEY_TYPE}, token long, times long, known long, gain double, rows long"
    )
    partials_df = map_slices(
        texts,
        lambda batch: _compute_baseline_partials(batch, *broadcast_common.value),
        schema,
        partial(_split_into_chunks, 1),
    )
    rare_count = F.when(F.isnull("rows"), F.col("count"))
    totals_df = (
        partials_df.join(
            unigrams_df.filter(F.col("count") < min_common_count), "token", "left"
        )
        .groupBy("key")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("times").alias("times"),
            F.sum(
                F.when(rare_count > 0, F.col("times")).otherwise(F.col("known"))
            ).alias("known"),
            F.sum(F.coalesce(F.col("times") * F.log10(rare_count + 1), "gain")).alias(
                "gain"
            ),
        )
    )
    return totals_df.selectExpr(
        "key",
        "times DIV rows AS n_tokens",
        "known DIV rows AS n_known",
        f"(gain - times * log10({model.train_tokens + model.vocabulary + 1})) / rows AS base_score",
    )


def _compute_baseline_partials(
    batch: pa.RecordBatch, common_keys: np.ndarray, common_counts: np.ndarray
) -> tuple:
    """Return one summary row per chunk for its common tokens, then one row for each of its other distinct tokens."""
    tokens, token_mask, lengths = _tokenize_chunks(batch)
    distinct_tokens, inverse = _deduplicate_keys(tokens)
    distinct_tokens = distinct_tokens.view(np.int64)
    positions = np.searchsorted(common_keys, distinct_tokens)
    counts = np.where(
        np.append(common_keys, 0)[positions] == distinct_tokens,
        np.append(common_counts, 0)[positions],
        0,
    )
    starts = lengths_to_offsets(lengths)[:-1]
    is_common = (counts > 0)[inverse]
    num_common, num_rare = (
        np.add.reduceat(mask & token_mask, starts, dtype=np.int64)
        for mask in (is_common, ~is_common)
    )
    log_count_sums = np.add.reduceat(np.log10(counts + 1)[inverse] * token_mask, starts)
    chunk_ids, rare_tokens, occurrences = count_per_text(
        tokens[~is_common & token_mask].view(np.int64), num_rare
    )
    # Summary rows go through the join but ignore its result, so give them a salt as their join key to avoid skew.
    salt = (
        batch["key"].field("content").to_numpy()
        + batch["key"].field("id").fill_null(0).to_numpy()
    )
    summary_columns = (
        np.arange(len(batch)),
        salt,
        num_common,
        num_common,
        log_count_sums,
    )
    rare_columns = (
        chunk_ids,
        rare_tokens,
        occurrences,
        *[np.zeros_like(occurrences)] * 2,
    )
    row_indices, *columns = map(np.concatenate, zip(summary_columns, rare_columns))
    row_counts = pa.concat_arrays(
        [batch["is_last"].cast(pa.int64()), pa.nulls(len(occurrences), pa.int64())]
    )
    return batch["key"].take(row_indices), *columns, row_counts
