import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from replaylake.llm import batches, bloom, jobs, jobs_sql, language_model
from replaylake.llm.language_model import score_documents, train_language_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text, run_sql


def brute_force_scores(
    training_rows: list[tuple], rows: list[tuple], order: int, prior_strength: float
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[list[tuple]]:
        tokens = ["end", *(text or "").encode().lower().split(), "end"]
        return [
            [
                tuple(tokens[i - context_len : i + 1])
                for context_len in range(min(order, i + 1))
            ]
            for i in range(1, len(tokens))
        ]

    counts = Counter(
        ngram
        for row in training_rows
        for ngrams in extract_ngrams(row[1])
        for ngram in ngrams
    )
    quantized_counts = Counter(
        {ngram: 0.75 * 2 ** count.bit_length() - 0.5 for ngram, count in counts.items()}
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )
    results = []
    for doc_id, text, *_ in rows:
        token_ngrams, base_scores, scores = extract_ngrams(text), [], []
        for unigram, *higher_order_ngrams in token_ngrams:
            prob = (quantized_counts[unigram] + 1) / smoothed_total
            for ngram in higher_order_ngrams:
                prob = (quantized_counts[ngram] + prior_strength * prob) / (
                    quantized_counts[ngram[:-1]] + prior_strength
                )
            base_scores.append(math.log10((counts[unigram] + 1) / smoothed_total))
            scores.append(math.log10(min(prob, 1)))
        in_vocab_count = sum(ngrams[0] in counts for ngrams in token_ngrams)
        results.append(
            (
                doc_id,
                len(token_ngrams),
                in_vocab_count,
                math.fsum(base_scores),
                math.fsum(scores),
            )
        )
    return results


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(1.7, 20_000)
    shard = bloom.build_shard(keys[:20_000], counts, 10)
    estimates = bloom.levels_to_counts(
        bloom.lookup_levels(
            keys, bloom.get_shard_ids(keys, 1), shard, np.array([0, len(shard)])
        )
    )
    quantized_counts = np.append(
        0.75 * 2.0 ** np.frexp(counts)[1] - 0.5, np.zeros(20_000)
    )
    assert (estimates >= quantized_counts).all() and (
        estimates > quantized_counts
    ).mean() < 0.025


@pytest.mark.parametrize(
    "order, limit, common_tokens", [(2, 1 << 30, 500_000), (3, 16 << 20, 20)]
)
def test_large_bloom_filter_matches_quantized_counts_with_single_or_multiple_broadcasts(
    spark, monkeypatch, order, limit, common_tokens
):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(value[0].nbytes)
        or original_broadcast(value),
    )
    training_rows = [(seed, generate_text(seed, 80)) for seed in range(30)] + [
        (30, None),
        (31, "KA ka Ka"),
    ] * 2
    rows = training_rows[:5] + edge_case_documents()
    model = train_language_model(
        documents(spark, training_rows), order=order, bits_per_entry=40_000
    )
    limits = {"max_broadcast_bytes": limit, "common_tokens": common_tokens}
    scored_df = score_documents(
        documents(spark, rows), model, prior_strength=5, **limits
    )
    assert_rows_equal(scored_df, brute_force_scores(training_rows, rows, order, 5))
    assert max(broadcast_sizes) <= limit and (len(broadcast_sizes) > 2) == (order == 3)


@pytest.mark.parametrize("order", [1, 4])
def test_chunking_does_not_change_counts_or_scores(spark, monkeypatch, order):
    for module in (batches, language_model):
        monkeypatch.setattr(module, "SLICE_BYTES", 20)
    rows = [
        (1, generate_text(1, 40, "ka lo")),
        (2, f"{' ' * 50}{'é' * 30} ka\t\n{' ' * 50}lo ka "),
        (3, "ka lo"),
    ] * 2
    model = train_language_model(
        documents(spark, rows), order=order, bits_per_entry=40_000
    )
    scored_df = score_documents(
        documents(spark, rows), model, prior_strength=5, common_tokens=3
    )
    assert_rows_equal(scored_df, brute_force_scores(rows, rows, order, 5))


def test_job_baseline_matches_sql_and_model_beats_it_on_held_out_text(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    scored_df = jobs.language_model_scores(spark, data_dir)
    assert_rows_equal(
        scored_df.drop("score"), run_sql(jobs_sql.UNIGRAM_BASELINE, data_dir)
    )
    score, base_score = (
        scored_df.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(documents(spark, []))
    assert_rows_equal(
        score_documents(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark, []), model).collect() == []
