import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from replaylake.llm import jobs
from replaylake.llm.repeated_spans import remove_repeated_spans
from replaylake.llm.rows import read_corpus_table
from replaylake.llm.suffix_sort import build_suffix_array
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text


def brute_force_repeated_spans(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        results.append(
            (
                row[0],
                len(text),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_bytes: int, **options
) -> None:
    actual = remove_repeated_spans(
        documents(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert_rows_equal(actual, brute_force_repeated_spans(rows, min_bytes))


@given(st.text("ab\x00", max_size=120), st.sampled_from([0, 8, 32]))
def test_suffix_array_and_lcp_are_correct_for_any_shallow_sort_depth(
    text, shallow_bytes
):
    suffixes = [text.encode()[i:] for i in range(len(text) + 1)] * 2
    order, lcp = build_suffix_array(suffixes, shallow_bytes)
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[i] for i in order] == sorted_suffixes and len(set(order)) == len(
        suffixes
    )
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


def test_handles_min_length_repeats_overlaps_boundaries_and_edge_cases(spark):
    passage = generate_text(1, 200)
    texts = [
        f"<{passage[:400]}>",
        f"{generate_text(2, 70)}[{passage[:400]}]{passage[450:849]}",
        f"({passage[450:849]})",
        "a" * 400,
        "b" * 401,
        "é" * 3000 + generate_text(3, 100) + "xyz" * 40_000,
        generate_text(4, 30) * 9,
        generate_text(5, 200)[:300],
        generate_text(5, 200)[300:600],
        generate_text(5, 200)[:600],
        generate_text(908, 450_000)[65_000:66_500],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_documents()], 400)


@pytest.mark.parametrize("size", [1, 13, 24])
def test_random_texts_with_many_repeats(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices(["ab", "b", "aaa"], k=rng.randrange(90))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), size)


def test_splitting_skewed_buckets_does_not_change_result(spark):
    passage = generate_text(0, 130)
    texts = [
        f"{generate_text(seed, 60)} {passage[: 200 + 7 * seed]} {generate_text(-seed - 99, 60)}"
        for seed in range(1, 80)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 400, bucket_pieces=3)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [], 400)


def test_job_returns_deduplicated_text_and_checksum(spark, test_data):
    data_dir = f"{test_data}/sf0.001"
    expected = brute_force_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text").collect(), 400
    )
    summaries = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected
    ]
    texts = [
        (bool(spans), bytes(kept_bytes).decode(errors="replace"))
        for _, _, spans, kept_bytes in expected
    ]
    assert_rows_equal(
        jobs.repeated_span_removal(spark, data_dir),
        [summary + text for summary, text in zip(summaries, texts)],
    )
