import math

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from replaylake.llm import jobs
from replaylake.llm.rows import read_corpus_table
from replaylake.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from replaylake.llm.words import Words
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text

# Nonsense words used as a placeholder for toxic language.
TOXIC_PHRASE = "grumph snarf"


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, best_start, best_end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores, start, best_start),
        (best_start, best_end, score),
        *brute_force_segments(scores, best_end, end),
    ]


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 50)} {TOXIC_PHRASE * (i % 5 == 0)} {generate_text(i + 500, 50)}",
        )
        for i in range(200)
    ]
    near_duplicates = [
        (i, f"harmless {generate_text(0, 400)} {TOXIC_PHRASE} copy{i}")
        for i in range(200, 800, 5)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(800)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (901, 1),
        (905, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows + near_duplicates + edge_case_documents()),
        make_labels_df(spark, labels),
    )


@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_segments(scores, 0, len(scores))


def test_locates_all_toxic_passages_in_long_document(spark, model):
    text = f"{generate_text(1, 10)} {TOXIC_PHRASE.upper()}! {generate_text(2, 60_000)} ({TOXIC_PHRASE}, {TOXIC_PHRASE})"
    result = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [(passage.first_word, passage.words) for passage in result.passages] == [
        (10, 2),
        (60_012, 4),
    ]
    assert result.score > 0.5 and all(
        passage.p_value < 0.05 for passage in result.passages
    )


def test_model_keeps_all_terms_and_scores_clean_words_negatively(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 400, ' '.join('abcdefghijklmnopqrstuvwxyz0123456789'))} ",
        )
        for i in range(100)
    ]
    rows = [(i, text + (TOXIC_PHRASE if i % 2 else "kindly")) for i, text in rows]
    model = train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, [(i, i % 2) for i in range(100)])
    )
    assert (
        len(model.terms)
        == 3 * len({word for _, text in rows for word in text.split()})
        > 20_000
    )
    toxic_score, clean_score, neutral_score = model.token_scores(
        Words.of(pa.array(["grumph kindly a"]))
    )
    assert (toxic_score, clean_score, neutral_score) == pytest.approx(
        (math.log(50.5 / 0.5), math.log(0.5 / 50.5), 0), abs=0.02
    )


def test_scores_match_reference_implementation(spark, model):
    term_stats = dict(
        zip(model.terms.tolist(), zip(model.log_odds.tolist(), model.belief.tolist()))
    )

    def score_token(word: str) -> float:
        score = math.log(1 - model.share)
        for stem_length in (4, 6, 0):
            term = (
                int(
                    Words.of(pa.array([word[: stem_length or None]]))
                    .fingerprints()
                    .view(int)[0]
                )
                + stem_length
            )
            log_odds, confidence = term_stats.get(term, (0, 0))
            score = confidence * log_odds + (1 - confidence) * score
        return score

    def score_document(text: str) -> float:
        scores = list(map(score_token, text.split()))
        chance_baseline = math.log(1 + model.share * len(scores))
        excess_scores = [
            total - chance_baseline
            for _, _, total in brute_force_segments(scores, 0, len(scores))
        ]
        evidence = sum(
            excess for excess in excess_scores if excess >= math.log(20)
        ) or max([0, *excess_scores])
        gumbel_cdf = math.exp(-math.exp((model.location - evidence) / model.scale))
        return 0.98 * gumbel_cdf + 0.02 * (evidence + 1) / (evidence + 2)

    rows = list(
        enumerate(
            [
                "",
                generate_text(1, 30),
                f"grumpy {generate_text(2, 20)}",
                f"{TOXIC_PHRASE} {generate_text(3, 40)} snarfs",
            ]
        )
    )
    result_df = score_toxicity(documents(spark, rows), model).select("doc_id", "score")
    assert_rows_equal(
        result_df, [(doc_id, score_document(text)) for doc_id, text in rows]
    )


def test_drop_toxic_preserves_clean_and_edge_case_rows(spark, model):
    clean_rows = [(1, "harmless harmless harmless"), *edge_case_documents()]
    docs_df = documents(spark, [(2, f"ka {TOXIC_PHRASE} lo"), *clean_rows])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [row[:2] for row in clean_rows]
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


@pytest.mark.parametrize(
    "rows, marks",
    [
        ([], []),
        ([(1, TOXIC_PHRASE)], []),
        ([(1, TOXIC_PHRASE), (2, "")], [(1, 1), (2, 1)]),
    ],
)
def test_drops_nothing_unless_trained_on_both_classes(spark, rows, marks):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df, train_toxicity_model(docs_df, make_labels_df(spark, marks))
    ).count() == len(rows)


def test_job_precision_and_recall_on_held_out_labels(spark, test_data):
    data_dir = f"{test_data}/sf0.1"
    predictions_df = jobs.toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = [
        (row.toxic, row.predicted)
        for row in predictions_df.filter("held_out").collect()
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
