import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from replaylake.llm import jobs, tokenization
from replaylake.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    pack_sum_of_squares,
)
from replaylake.llm.rows import read_corpus_table
from replaylake.llm.tokenization import Encoder
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZ.,'!s 9\n\x00\x1c\x85\xa0İΣé́漢", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
)


def vocabulary(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def brute_force_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary())
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes())
            )
    return chunks


def sequence_lengths(packed_rows: list, capacity: int) -> list[int]:
    lengths = defaultdict(int)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_IDS", 300)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    cache = {}
    encoder = Encoder(Path(vocabulary(name)).read_text(), cache)
    assert (cache["words"] is not None) == by_word

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )

    assert_encodings_match()


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(0, 60))
def test_each_placement_minimizes_sum_of_squares(lengths, min_bins):
    def sum_of_squares(gaps: list[int], chosen_bin: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (i == chosen_bin) for i, gap in enumerate([*gaps, 12])
        )
        return sum(count**2 for gap, count in gap_counts.items() if 0 < gap < 12)

    gaps = []
    for length, chosen_bin, offset in zip(
        lengths, *pack_sum_of_squares(lengths, 12, min_bins)
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        candidates += [len(gaps)] * (len(gaps) < min_bins or not candidates)
        assert chosen_bin in candidates and sum_of_squares(
            gaps, chosen_bin, length
        ) == min(sum_of_squares(gaps, i, length) for i in candidates)
        if chosen_bin == len(gaps):
            gaps.append(12)
        assert offset == 12 - gaps[chosen_bin]
        gaps[chosen_bin] -= length


def test_edge_case_chunks_round_trip_through_sequences(spark):
    rows = [
        (1, "a " * 511),
        (2, "a " * 512),
        *((i, generate_text(i, 3 * i)) for i in range(3, 60)),
        *edge_case_documents(),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), vocabulary(), 1, 512
    ).selectExpr("*", "'stale' AS offset")
    packed_df = pack_chunks(chunks_df, 512, window=100)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    sequence_lengths(packed_rows := packed_df.collect(), 512)
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert_rows_equal(unpacked, brute_force_pieces(rows, 512))


def test_skewed_lengths_pack_within_one_sequence_per_window_of_first_fit_decreasing(
    spark,
):
    chunks_df = with_conflicting_columns(spark.range(6000)).drop("length")
    chunks_df = chunks_df.selectExpr(
        "*", "IF(id % 3 = 0, 1500, 1 + pmod(xxhash64(id), 1800)) AS length"
    )
    packed_rows = pack_chunks(chunks_df, window=2000).collect()
    gaps = np.full(6000, 4096)
    for length in sorted((chunk.length for chunk in packed_rows), reverse=True):
        gaps[np.argmax(gaps >= length)] -= length
    assert len(sequence_lengths(packed_rows, 4096)) <= (gaps < 4096).sum() + 3


def test_job_matches_brute_force_and_packs_near_optimally(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    packed_rows = jobs.sequence_packing(spark, data_dir).collect()
    expected = brute_force_pieces(
        read_corpus_table(spark, data_dir).select("doc_id", "text").collect(), 4096
    )
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected],
    )
    lengths = sequence_lengths(packed_rows, 4096)
    assert len(lengths) <= sum(lengths) // 4096 + 2


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(jobs.build_checksummed_chunks(documents(spark, []))).collect() == []
    )
