"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import (
    to_binary_array,
    map_groups,
    map_slices,
    lengths_to_offsets,
    positions_within_runs,
)
from replaylake.llm.rows import zip_with_index, get_shuffle_partitions, text_or_empty
from replaylake.llm.tokenization import Encoder

SEQUENCE_TOKENS = 4096


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split documents over ``capacity`` into chunks of that size.

    Returns one row per chunk: ``doc_id``, the pass-through columns in ``carried``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length``, and ``ids`` (little-endian uint32 token ids). The tokenizer
    file is read on the driver and broadcast to the executors.

    A null or empty text yields only the EOS token. Every row is treated as a document, even with a null or duplicate
    id. Other columns are ignored, texts may be any length, and empty input yields empty output.
    """
    # Workers reuse their copy of a broadcast value across tasks, so the encoder's word cache is reused as well.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        (Path(tokenizer_file).read_text("utf-8"), {})
    )

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        ids, counts = Encoder(*encoder_broadcast.value).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id).astype("<u4", copy=False)
        num_chunks = counts // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), num_chunks)
        chunk_idx = positions_within_runs(num_chunks)
        lengths = np.minimum(counts[doc_idx] + 1 - chunk_idx * capacity, capacity)
        doc_columns = batch.drop_columns("text").take(doc_idx).columns
        return (
            *doc_columns,
            chunk_idx,
            chunk_idx * capacity,
            lengths,
            to_binary_array(ids, lengths_to_offsets(lengths)),
        )

    texts = docs.select(
        "doc_id", *carried, F.make_valid_utf8(text_or_empty()).alias("text")
    )
    doc_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in texts.drop("text").dtypes
    )
    return map_slices(
        texts,
        tokenize_batch,
        f"{doc_schema}, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, *, window: int = 8192
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each chunk, whose ``length`` must be 1 to ``capacity``.

    Runs of at most ``window`` consecutive chunks are packed independently. This bounds the work per task and preserves
    input order to within one window, but wastes about half a sequence per run. Only lengths are sent to the packing
    tasks. Chunks of equal length are placed in input order. Existing ``sequence_id`` and ``offset`` columns are
    overwritten, and all other columns pass through.
    """
    indexed, num_chunks = zip_with_index(chunks)
    num_runs = max(-(-num_chunks // window), 1)
    run_size = max(-(-num_chunks // num_runs), 1)
    lengths = indexed.selectExpr(
        f"number DIV {run_size} AS run", "number", "row.length"
    )
    # Set the partition count explicitly: runs are small but slow to pack, and Spark would coalesce them by size.
    by_run = lengths.repartition(
        min(num_runs, get_shuffle_partitions(chunks)), "run"
    ).groupBy("run")
    assignments = map_groups(
        by_run,
        partial(_pack_run, capacity),
        "number long, sequence_id long, offset long",
    )
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    ]
    return indexed.join(assignments, "number").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``offsets`` at which attention must reset."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: Sequence[int], capacity: int, target_bins: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the items in input order and return the bin and offset of each.

    Each item goes to the bin that minimizes the sum, over all gap (free space) sizes, of the squared number of open
    bins with that gap. Ties go to the tightest fit. A new bin is a candidate until ``target_bins`` bins are in use;
    after that, one is opened only when the item fits nowhere else.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for length in lengths:
        if not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} cannot be packed into sequences of {capacity}"
            )
        gaps = length + np.flatnonzero(gap_counts[length:] > 0)
        if num_bins < target_bins or not len(gaps):
            gaps = np.append(gaps, capacity)
        cost_added = np.where(gaps > length, 2 * gap_counts[gaps - length] + 1, 0)
        cost_removed = np.where(gaps < capacity, 2 * gap_counts[gaps] - 1, 0)
        gap = int(gaps[(cost_added - cost_removed).argmin()])
        if gap < capacity:
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            bin_id, num_bins = num_bins, num_bins + 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_run(capacity: int, run: pa.Table) -> tuple:
    """Pack one run, longest chunk first.

    Tries packing with and without opening the minimum required number of sequences early, and keeps the result with
    fewer sequences. Sequence ids start at the run's first row index, which makes them unique across runs because a run
    never has more sequences than chunks.
    """
    run = run.sort_by([("length", "descending"), ("number", "ascending")])
    lengths = run["length"].to_pylist()
    packings = [
        pack_sum_of_squares(lengths, capacity, target)
        for target in (-(-sum(lengths) // capacity), 0)
    ]
    bins, offsets = min(packings, key=lambda packing: packing[0].max())
    return run["number"], run["number"].to_numpy().min() + bins, offsets
