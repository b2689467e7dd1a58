"""Exact substring deduplication: remove long repeated strings using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is the start of its minimizer, the substring with the
smallest hash, so equal windows have their anchors at the same offset. Consecutive windows that share an anchor form a
*segment*. Only the suffixes at anchors are sorted, about one in 128:

1. Count anchors by hash (the ``core`` column). A segment whose anchor occurs once cannot repeat and is never sorted.
2. Extract each remaining segment as a *chunk*: the bytes from its anchor onward, and the bytes before its anchor
   in reverse. Identical chunks are merged before the shuffle, and skewed anchors are split.
3. Build a forward and a backward suffix array for each bucket of chunks. A window repeats if and only if two chunks
   match on its bytes before the anchor in one array and on its bytes from the anchor onward in the other.

Hashes are used only for partitioning. Duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import flatten_bytes, map_groups, map_slices
from replaylake.llm.rows import KEY_TYPE, select_keyed_texts, get_shuffle_partitions
from replaylake.llm.suffix_sort import build_suffix_array
from replaylake.llm.words import GOLDEN_RATIO_64
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import Scratch, checkpoint

_MAX_ANCHOR_OFFSETS = 256
_SPLIT_FACTOR = 8
_WINDOWS_PER_STEP = 1 << 16
_SEGMENT_SCHEMA = (
    f"key {KEY_TYPE}, core long, anchor long, first long, windows long, copies long"
)
_CHUNK_SCHEMA = f"key {KEY_TYPE}, core long, anchor long, copies long, backward binary, forward binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame, *, min_bytes: int = 400, bucket_pieces: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as half-open ranges of UTF-8
    bytes, and the ``kept`` bytes, which may be cut mid-character. All occurrences are removed, and occurrences may
    overlap. ``bucket_pieces`` controls the amount of sorting per task and does not affect the result.

    A null text is treated as empty. Rows with a null or duplicate id are treated as ordinary documents, so duplicate
    rows count as repeats of each other. Other columns are ignored, texts may have any length, and empty input produces
    empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    offsets = min(_MAX_ANCHOR_OFFSETS, 1 << max(2 * min_bytes // 3, 1).bit_length() - 1)
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with Scratch(docs.sparkSession) as scratch:
        segments = scratch.keep(
            map_slices(
                texts,
                partial(_find_anchor_segments, min_bytes, offsets),
                _SEGMENT_SCHEMA,
            )
        )
        repeated_hashes = (
            segments.groupBy("core")
            .agg(F.sum("copies").alias("copies"))
            .filter("copies > 1")
            .select("core")
        )
        candidates = scratch.keep(
            segments.join(prepare_for_skew_join(repeated_hashes), "core", "left_semi")
            .groupBy("key")
            .agg(
                F.collect_set(
                    F.struct("core", "anchor", "first", "windows", "copies")
                ).alias("stretches")
            )
        )
        chunks = map_slices(
            texts.join(candidates, "key"),
            partial(_extract_chunks, min_bytes),
            _CHUNK_SCHEMA,
        )
        chunks = _split_skewed_buckets(
            chunks, min_bytes, offsets, bucket_pieces, scratch
        )
        num_buckets = max(
            4 * get_shuffle_partitions(docs), chunks.count() // bucket_pieces
        )
        unique_boundaries = map_groups(
            chunks.withColumn(
                "bucket", F.pmod(F.xxhash64("core"), num_buckets)
            ).groupBy("bucket"),
            partial(_find_unique_window_boundaries, min_bytes, offsets),
            f"key {KEY_TYPE}, edge long",
        )
        boundaries = checkpoint(_find_repeat_boundaries(candidates, unique_boundaries))
    return map_slices(
        texts.join(boundaries, "key", "left"),
        partial(_remove_spans, min_bytes),
        _RESULT_SCHEMA,
    )


def _find_anchor_segments(min_bytes: int, offsets: int, batch: pa.RecordBatch) -> tuple:
    segment_blocks = [
        np.zeros((6, 0), np.int64),
        *_scan(*flatten_bytes(batch["text"]), min_bytes, offsets),
    ]
    text_idx, *columns = np.hstack(segment_blocks)
    return batch["key"].take(text_idx), *columns


def _scan(
    data: np.ndarray, text_bounds: np.ndarray, min_bytes: int, offsets: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per segment: text index, hash, anchor, first window, window count and copies."""
    ngram_bytes = min_bytes - offsets + 1
    block_bytes = min(len(data), _WINDOWS_PER_STEP + min_bytes - 1)
    powers = np.cumprod(np.full(block_bytes, GOLDEN_RATIO_64)) * GOLDEN_RATIO_64
    inverses = np.cumprod(
        np.full(block_bytes, np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64)))
    )
    for base in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
        block = data[base : base + block_bytes]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        hashes = (
            (prefix_sums[ngram_bytes:] - prefix_sums[:-ngram_bytes])
            * inverses[: len(prefix_sums) - ngram_bytes]
        ).view(np.int64)
        anchors = _find_minimizers(hashes, offsets)
        forced_starts = (
            np.concatenate([text_bounds, text_bounds - min_bytes + 1]) - base
        )
        is_start = np.diff(anchors, prepend=-1) != 0
        is_start[
            forced_starts[(forced_starts >= 0) & (forced_starts < len(is_start))]
        ] = True
        starts = np.flatnonzero(is_start)
        window_counts = np.diff(starts, append=len(is_start))
        text_idx = np.searchsorted(text_bounds, base + starts, "right") - 1
        in_bounds = base + starts + min_bytes <= text_bounds[text_idx + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_idx = text_idx[in_bounds]
        anchor = anchors[starts]
        shift = base - text_bounds[text_idx]
        copies = _collapse_repeated_segments(
            block.tobytes(),
            starts,
            starts + window_counts + min_bytes - 1,
            hashes[anchor],
            text_idx,
        )
        yield np.stack(
            [
                text_idx,
                hashes[anchor],
                anchor + shift,
                starts + shift,
                window_counts,
                copies,
            ]
        )[:, copies > 0]


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin, by upper 32 bits, of each sliding window of ``width`` (a power of two) hashes."""
    packed = (hashes & ~0xFFFFFFFF) | np.arange(len(hashes))
    stride = 1
    while stride < width:
        packed = np.minimum(packed[:-stride], packed[stride:])
        stride = 2 * stride
    return packed & 0xFFFFFFFF


def _collapse_repeated_segments(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray,
    text_idx: np.ndarray,
) -> np.ndarray:
    """Run-length encode consecutive identical segments, which periodic text produces once per period.

    Returns the run length for the first segment of each run and zero for the rest.
    """
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[1:] = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    for i in np.flatnonzero(is_duplicate):
        is_duplicate[i] = data[starts[i] : ends[i]] == data[starts[i - 1] : ends[i - 1]]
    copies = np.zeros(len(starts), np.int64)
    copies[~is_duplicate] = np.diff(np.flatnonzero(~is_duplicate), append=len(starts))
    return copies


def _extract_chunks(min_bytes: int, batch: pa.RecordBatch) -> tuple:
    texts = batch["text"].to_pylist()
    row_indices = batch["stretches"].value_parent_indices()
    core, anchor, starts, window_counts, copies = batch["stretches"].flatten().flatten()
    segments = list(
        zip(
            row_indices.to_pylist(),
            anchor.to_pylist(),
            starts.to_pylist(),
            window_counts.to_pylist(),
        )
    )
    backward = [
        texts[row][start:anchor_pos][::-1] for row, anchor_pos, start, _ in segments
    ]
    forward = [
        texts[row][anchor_pos : start + count + min_bytes - 1]
        for row, anchor_pos, start, count in segments
    ]
    return batch["key"].take(row_indices), core, anchor, copies, backward, forward


def _split_skewed_buckets(
    chunks: DataFrame, min_bytes: int, offsets: int, max_chunks: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate chunks and split skewed keys until at most ``max_chunks`` chunks share a ``core`` hash.

    The chunks of a skewed key are split by the offset of the anchor within their windows. A smaller group of windows
    has more bytes in common, and those bytes are hashed into the new ``core``. With one window per chunk the hash
    covers the whole chunk, so the loop terminates.
    """
    balanced_dfs = []
    while True:
        # A chunk's source location only matters if it has no duplicates, so an arbitrary one is enough.
        source_aggs = [F.first(name).alias(name) for name in ("key", "anchor")]
        deduplicated = chunks.groupBy("core", "backward", "forward").agg(
            F.sum("copies").alias("copies"), *source_aggs
        )
        chunks = scratch.keep(deduplicated)
        skewed_keys = prepare_for_skew_join(
            chunks.groupBy("core").count().filter(F.col("count") > max_chunks)
        )
        if offsets == 1 or not skewed_keys.count():
            return reduce(DataFrame.union, balanced_dfs, chunks)
        balanced_dfs.append(chunks.join(skewed_keys, "core", "left_anti"))
        offsets = max(offsets // _SPLIT_FACTOR, 1)
        chunks = _split_by_anchor_offset(
            chunks.join(skewed_keys, "core", "left_semi"), min_bytes, offsets
        )


def _split_by_anchor_offset(
    chunks: DataFrame, min_bytes: int, offsets: int
) -> DataFrame:
    offset_bins = F.expr(
        f"sequence(({min_bytes} - length(forward)) DIV {offsets}, length(backward) DIV {offsets})"
    )
    min_offset = (F.col("strip") * offsets).cast("int")
    max_offset = min_offset + offsets - 1
    core_hash = F.xxhash64(
        min_offset,
        F.substring("backward", 1, min_offset),
        F.substring("forward", 1, min_bytes - max_offset),
    )
    return chunks.withColumn("strip", F.explode(offset_bins)).select(
        "key",
        "anchor",
        "copies",
        core_hash.alias("core"),
        F.substring("backward", 1, max_offset).alias("backward"),
        F.substring("forward", 1, min_bytes - min_offset).alias("forward"),
    )


def _find_unique_window_boundaries(
    min_bytes: int, offsets: int, bucket: pa.Table
) -> tuple:
    """Return the start and end positions of each run of windows that occur only once."""
    backward = bucket["backward"].to_pylist()
    forward = bucket["forward"].to_pylist()
    (bwd_order, bwd_lcp), (fwd_order, fwd_lcp) = build_suffix_array(
        backward
    ), build_suffix_array(forward)
    bwd_rank = np.argsort(bwd_order)
    fwd_rank = np.argsort(fwd_order)
    min_offsets = min_bytes - np.array(list(map(len, forward)))
    max_offsets = np.array(list(map(len, backward)))
    is_unique = np.zeros((len(bucket), offsets), bool)
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        active_chunks = np.flatnonzero(
            (min_offsets <= offset) & (offset <= max_offsets)
        )
        bwd_interval = np.cumsum(bwd_lcp < offset)[bwd_rank[active_chunks]]
        fwd_interval = np.cumsum(fwd_lcp < min_bytes - offset)[fwd_rank[active_chunks]]
        _, window_ids, counts = np.unique(
            bwd_interval << 32 | fwd_interval, return_inverse=True, return_counts=True
        )
        is_unique[active_chunks, offset] = counts[window_ids] == 1
    is_unique[bucket["copies"].to_numpy() > 1] = False
    chunk_idx, offset = np.nonzero(np.diff(is_unique, prepend=False, append=False))
    return (
        bucket["key"].take(chunk_idx),
        bucket["anchor"].to_numpy()[chunk_idx] - offset + 1,
    )


def _find_repeat_boundaries(
    candidates: DataFrame, unique_boundaries: DataFrame
) -> DataFrame:
    """Subtract the unique windows from the candidate windows and return the remaining boundaries per document.

    Runs of the same kind never overlap, so coinciding boundaries cancel in pairs.
    """
    candidate_boundaries = candidates.select("key", F.inline("stretches")).selectExpr(
        "key", "explode(array(first, first + windows * copies)) AS edge"
    )
    boundaries = (
        candidate_boundaries.union(unique_boundaries)
        .groupBy("key", "edge")
        .count()
        .filter("count % 2 = 1")
    )
    return boundaries.groupBy("key").agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )


def _remove_spans(min_bytes: int, batch: pa.RecordBatch) -> tuple:
    texts = batch["text"].to_pylist()
    spans = []
    cleaned_texts = []
    for text, boundaries in zip(texts, batch["edges"].fill_null([]).to_pylist()):
        span_bounds = []
        for run_start, run_end in zip(boundaries[0::2], boundaries[1::2]):
            if span_bounds and run_start <= span_bounds[-1]:
                span_bounds[-1] = run_end + min_bytes - 1
            else:
                span_bounds += [run_start, run_end + min_bytes - 1]
        spans.append(list(zip(span_bounds[0::2], span_bounds[1::2])))
        cleaned_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *span_bounds[1::2]], [*span_bounds[0::2], None]
                )
            )
        )
    return batch["key"].field("id"), list(map(len, texts)), spans, cleaned_texts
