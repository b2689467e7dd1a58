from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from replaylake.llm import jobs, language_id
from replaylake.llm.language_id import (
    LanguageClassifier,
    identify_languages,
    train_language_classifier,
)
from replaylake.llm.rows import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, generate_text

# Synthetic languages. The three in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk ol be ha ne øj",
    "no": "sk ol be ha ne øy",
    "sv": "sk ol be ha ne ök",
    "it": "zi one gli tto che la",
    "xx": "жу ко ли щи ва",
}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, generate_text(i, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(60)
    ]
    edge_cases = [
        (1, None, "it"),
        (2, "123", "fi"),
        (3, "no label", None),
        *[rows[0]] * 200,
    ]
    return train_language_classifier(
        documents(spark, rows + edge_cases), rows_per_language=40
    )


def test_trains_pairwise_classifiers_between_and_within_families(classifier):
    assert classifier.families == [("da", "no", "sv"), ("it",), ("xx",)]
    assert len(classifier.machines) == 3 + 3


def test_distinguishes_related_languages_using_full_text(spark, classifier):
    texts = [
        (lang, generate_text(1000 + i, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(10)
    ]
    texts.append(
        (
            "sv",
            f"{generate_text(1, 2000, SYLLABLES['it'])} {generate_text(2, 300_000, SYLLABLES['sv']).upper()}",
        )
    )
    docs_df = documents(
        spark, [(i, text, "misleading") for i, (_, text) in enumerate(texts)]
    )
    predictions_df = identify_languages(docs_df, classifier).filter(
        "score > 0.5 AND score <= 1"
    )
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        [(i, lang) for i, (lang, _) in enumerate(texts)],
    )


def test_clusters_100_unlisted_languages_by_similarity(spark):
    scripts = [
        [chr(0x4E00 + 700 * family + 70 * i) for i in range(10)] for family in range(20)
    ]
    syllables = {
        f"x{variant}-{family}": " ".join([*letters[:5], letters[5 + variant]])
        for family, letters in enumerate(scripts)
        for variant in range(5)
    }
    rows = [
        (i, generate_text(i, 40, syllables[lang]), lang)
        for lang in syllables
        for i in range(8)
    ]
    model = train_language_classifier(documents(spark, rows), rows_per_language=40)
    assert all(
        len(family) == 5 * len({lang[3:] for lang in family}) <= 10
        for family in model.families
    )
    predictions, _ = model.predict(
        pa.array(
            [
                generate_text(99, 40, lang_syllables)
                for lang_syllables in syllables.values()
            ]
        )
    )
    assert predictions.tolist() == list(syllables)


def test_predictions_match_naive_ngram_counting_and_one_vs_one_voting(
    classifier, monkeypatch
):
    def vote_one_vs_one(
        features: np.ndarray, classes: list[tuple]
    ) -> tuple[tuple, float]:
        probs = {label: [] for label in classes}
        for left, right in combinations(classes, 2):
            probs[left].append(
                1 / (1 + np.exp(-4 * features @ classifier.machines[left, right]))
            )
            probs[right].append(1 - probs[left][-1])
        best = max(
            classes,
            key=lambda label: (
                sum(prob > 0.5 for prob in probs[label]),
                min(probs[label], default=1),
            ),
        )
        return best, min(probs[best], default=1)

    monkeypatch.setattr(language_id, "SLICE_BYTES", 7)
    texts = [
        generate_text(i, 1 + i % 9, " ".join(pair))
        for i, pair in enumerate(combinations(SYLLABLES.values(), 2))
    ]
    for text, lang, score in zip(texts, *classifier.predict(pa.array(texts))):
        padded, features = f" {text} ".encode(), np.zeros(1 << 14)
        ngram_counts = Counter(
            padded[i : i + size]
            for size in range(1, 5)
            for i in range(len(padded) - size + 1)
        )
        for ngram, count in ngram_counts.items():
            features[int.from_bytes(ngram, "little") * 2654435761 % 2**32 >> 18] += (
                count / ngram_counts.total()
            )
        family, family_confidence = vote_one_vs_one(
            np.sqrt(features), classifier.families
        )
        (expected,), lang_confidence = vote_one_vs_one(
            np.sqrt(features), [(member,) for member in family]
        )
        assert (lang, score) == (
            expected,
            pytest.approx(family_confidence * lang_confidence, abs=1e-4),
        )


def test_tie_resolves_to_first_language():
    class_pairs = [(("da", "no"), ("it",)), (("da",), ("no",))]
    zero_weight_model = LanguageClassifier(
        [("da", "no"), ("it",)], dict.fromkeys(class_pairs, np.zeros(1 << 14))
    )
    assert [
        column.tolist() for column in zero_weight_model.predict(pa.array(["any"]))
    ] == [["da"], [0.25]]


def test_only_texts_without_letters_are_undetermined(spark, classifier):
    rows = [(1, "12 + 3 🙂"), (2, "ß"), *edge_case_documents()]
    predictions_df = identify_languages(documents(spark, rows), classifier)
    predictions_df = predictions_df.selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    assert_rows_equal(
        predictions_df,
        [(row[0], *[not any(map(str.isalpha, row[1] or ""))] * 2) for row in rows],
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "ka", "en")], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    classifier = train_language_classifier(documents(spark, rows))
    assert_rows_equal(
        identify_languages(documents(spark, [(7, "lo")]), classifier), [(7, *expected)]
    )
    assert identify_languages(documents(spark, []), classifier).collect() == []


def test_job_accuracy_on_held_out_documents(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    predictions_df = jobs.language_predictions(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert (
        predictions_df.filter("held_out AND lang_pred != 'und'")
        .agg(accuracy)
        .first()[0]
        > 0.97
    )
