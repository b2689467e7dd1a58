"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use majority voting over one-vs-one linear SVMs on hashed byte n-grams. The SVM for a pair of related
languages is trained on only those two, so all its weights go to the features that distinguish them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylake.llm.batches import (
    SLICE_BYTES,
    flatten_bytes,
    from_binary_array,
    map_groups,
    make_text_udf,
)
from replaylake.llm.rows import text_or_empty
from replaylake.workspace import checkpoint

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Training labels not listed here are clustered by text similarity.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 14
_LONGEST_NGRAM = 4
_TEXTS_PER_MATRIX = 128

# Training data is augmented with excerpts of these word counts, so that the SVMs also handle short texts.
_EXCERPT_WORDS = (1, 2, 4, 12)
_EXCERPT_SPAN = 400

# Slope of the sigmoid that maps an SVM margin to a confidence: a margin of 1 gives 98%.
_CONFIDENCE_SLOPE = 4.0

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageClassifier:
    """Trained languages grouped by family, with SVM weights for each family pair and within-family language pair."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            family_ids, scores = self._vote(features, self.families)
            for family_id in np.unique(family_ids):
                languages, mask = self.families[family_id], family_ids == family_id
                lang_ids, confidence = self._vote(
                    features[mask], [(lang,) for lang in languages]
                )
                labels[mask], scores[mask] = (
                    np.array(languages, object)[lang_ids],
                    scores[mask] * confidence,
                )
        return labels, scores

    def _vote(
        self, features: np.ndarray, classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most one-vs-one votes and its lowest pairwise probability, which breaks ties."""
        votes = np.zeros((len(features), len(classes)))
        min_probs = np.ones((len(features), len(classes)))
        for i, j in combinations(range(len(classes)), 2):
            margin = np.einsum(
                "ij,j->i", features, self.machines[classes[i], classes[j]]
            ).astype(float)
            prob = (1 + np.tanh(_CONFIDENCE_SLOPE * margin / 2)) / 2
            for class_id, class_prob in ((i, prob), (j, 1 - prob)):
                votes[:, class_id] += class_prob > 0.5
                min_probs[:, class_id] = np.minimum(min_probs[:, class_id], class_prob)
        winner = np.argmax(votes + min_probs / 2, axis=1)
        return winner, min_probs[np.arange(len(features)), winner]


def train_language_classifier(
    docs: DataFrame,
    *,
    rows_per_language: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageClassifier:
    """Train on ``text`` and ``lang``, using a hash sample of at most ``rows_per_language`` distinct texts per language.

    Languages not listed in ``families`` are clustered by their n-gram centroids. Each SVM is fitted independently on
    about ``rows_per_language`` texts per class and takes 64 KB, so model size grows with the number of labels, not the
    number of rows. Rows with a null ``lang`` or no letters are ignored.
    """
    labelled_df = docs.select("lang", F.make_valid_utf8(text_or_empty()).alias("text"))
    labelled_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    distinct_count = F.approx_count_distinct(F.xxhash64("text"))
    lang_counts = dict(labelled_df.groupBy("lang").agg(distinct_count).collect())
    if len(lang_counts) < 2:
        return LanguageClassifier([tuple(lang_counts)] * len(lang_counts), {})
    examples = checkpoint(
        _sample_training_examples(labelled_df, lang_counts, rows_per_language)
    )
    groups = _group_by_family(sorted(lang_counts), families, examples)
    class_pairs = [
        *combinations(groups, 2),
        *(((a,), (b,)) for family in groups for a, b in combinations(family, 2)),
    ]
    assignments = [
        {
            "machine": svm_id,
            "lang": lang,
            "sign": sign,
            "quota": -(-rows_per_language // len(group)),
        }
        for svm_id, pair in enumerate(class_pairs)
        for group, sign in zip(pair, (1, -1))
        for lang in group
    ]
    assignments = F.broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    num_partitions = 4 * min(
        len(class_pairs), docs.sparkSession.sparkContext.defaultParallelism
    )
    training_df = (
        examples.join(assignments, "lang")
        .filter("rank <= quota")
        .repartition(num_partitions, "machine")
    )
    weights_df = map_groups(
        training_df.groupBy("machine"), _fit_svm, "machine long, weights binary"
    )
    svm_weights = {
        class_pairs[svm_id]: np.frombuffer(weights, np.float32)
        for svm_id, weights in weights_df.collect()
    }
    return LanguageClassifier(groups, svm_weights)


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row, using all n-grams of its text.

    Null texts, texts with no letters, and all texts under an empty classifier get ``und`` with score 0. Exact ties go
    to the first language in code point order. Null and duplicate ids are passed through, other columns are ignored,
    texts may have any length, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (classifier.families, classifier.machines)
    )
    predict_udf = make_text_udf(
        lambda texts: LanguageClassifier(*broadcast_model.value).predict(texts),
        "lang string, score double",
        _TEXTS_PER_MATRIX,
    )
    prediction = predict_udf(F.make_valid_utf8(text_or_empty())).alias("found")
    return docs.select(
        "doc_id", _has_letter().alias("readable"), prediction
    ).selectExpr(
        "doc_id",
        f"IF(readable, found.lang, '{UNDETERMINED}') AS lang_pred",
        "IF(readable, found.score, 0D) AS score",
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]], examples: DataFrame
) -> list[LanguageGroup]:
    family_by_lang = {code: name for name, codes in families.items() for code in codes}
    groups = {}
    for language in languages:
        groups.setdefault(family_by_lang.get(language), []).append(language)
    if not (unlisted := groups.pop(None, [])):
        return sorted(map(tuple, groups.values()))
    full_texts_by_lang = examples.filter(
        F.col("lang").isin(unlisted) & (F.col("view") == 0)
    ).groupBy("lang")
    centroids = dict.fromkeys(unlisted, np.zeros(1 << _FEATURE_BITS, np.float32))
    for language, centroid in map_groups(
        full_texts_by_lang, _compute_centroid, "lang string, profile binary"
    ).collect():
        centroids[language] = np.frombuffer(centroid, np.float32)
    # Clusters of about sqrt(n) languages keep the number of SVMs low, both between and within families.
    return sorted(
        map(
            tuple,
            [
                *groups.values(),
                *_cluster_similar_languages(
                    unlisted, centroids, max(3, math.isqrt(len(unlisted)))
                ),
            ],
        )
    )


def _compute_centroid(examples: pa.Table) -> tuple:
    """Return the mean feature vector of one language's examples."""
    examples = examples.sort_by("rank")
    indices = from_binary_array(examples["cells"], np.uint16)[0]
    values = from_binary_array(examples["values"], np.float32)[0]
    mean = np.bincount(indices, values, 1 << _FEATURE_BITS) / len(examples)
    return examples["lang"][:1], [mean.astype(np.float32).tobytes()]


def _cluster_similar_languages(
    languages: list[str], centroids: Mapping[str, np.ndarray], max_size: int
) -> set[LanguageGroup]:
    """Run single-linkage clustering on cosine similarity, skipping merges that would exceed ``max_size``."""
    vectors = np.array([centroids[language] for language in languages])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    cluster_by_lang, pairs = {
        language: (language,) for language in languages
    }, np.triu_indices(len(languages), 1)
    for pair in np.transpose(pairs)[
        np.argsort(-(vectors @ vectors.T)[pairs], kind="stable")
    ]:
        if (
            len(
                merged := {
                    member for i in pair for member in cluster_by_lang[languages[i]]
                }
            )
            <= max_size
        ):
            cluster_by_lang |= dict.fromkeys(merged, tuple(sorted(merged)))
    return set(cluster_by_lang.values())


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative n-gram frequencies, counted in chunks."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    byte_windows = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(3, np.uint8)), strides=(1,)
    )
    counts = np.zeros((size := len(texts) << _FEATURE_BITS) + 1, np.int32)
    for start in range(0, len(data), SLICE_BYTES):
        chunk = byte_windows[start : start + SLICE_BYTES].copy()
        row_offsets = np.repeat(
            np.arange(len(texts)) << _FEATURE_BITS,
            np.diff(np.clip(offsets - start, 0, len(chunk))),
        )
        for length in range(1, _LONGEST_NGRAM + 1):
            # Knuth's multiplicative hash.
            indices = row_offsets + (
                (chunk & (1 << 8 * length) - 1) * np.uint32(2654435761)
                >> 32 - _FEATURE_BITS
            )
            cross_boundary = offsets[1:, None] - np.arange(1, length) - start
            indices[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(indices))]
            ] = size
            np.add.at(counts, indices, np.int32(1))
    counts = counts[:size].reshape(len(texts), -1).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _extract_sparse_features(texts: pa.Array) -> tuple[list[bytes], list[bytes]]:
    features = _extract_features(texts)
    nonzero = [np.flatnonzero(row > 0).astype(np.uint16) for row in features]
    return [indices.tobytes() for indices in nonzero], [
        row[indices].tobytes() for row, indices in zip(features, nonzero)
    ]


def _sample_training_examples(
    labelled_df: DataFrame, lang_counts: Mapping[str, int], rows_per_language: int
) -> DataFrame:
    """Return feature vectors for each language's sampled texts and excerpts. Rows are downsampled before ranking."""
    fractions = F.create_map(
        *[
            F.lit(x)
            for lang, count in lang_counts.items()
            for x in (lang, 1.3 * rows_per_language / count)
        ]
    )
    downsampled_df = labelled_df.withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    ).filter(F.col("draw") <= fractions[F.col("lang")])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = (
        downsampled_df.distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= rows_per_language)
    )

    def extract_excerpt(num_words: int) -> Column:
        start = (
            F.pmod(
                F.hash("draw", F.lit(num_words)),
                F.greatest(F.length("text") - _EXCERPT_SPAN, F.lit(1)),
            )
            + 1
        )
        words = F.split(F.substring("text", start, _EXCERPT_SPAN), r"\s+")
        return F.array_join(
            F.slice(
                words,
                F.pmod(F.hash(F.lit(num_words), "draw"), F.size(words)) + 1,
                num_words,
            ),
            " ",
        )

    augmented = F.posexplode(
        F.array("text", *map(extract_excerpt, _EXCERPT_WORDS))
    ).alias("view", "text")
    augmented = sample_df.repartition("lang", "rank").select("lang", "rank", augmented)
    vector = make_text_udf(
        _extract_sparse_features, "cells binary, values binary", _TEXTS_PER_MATRIX
    )("text")
    return augmented.withColumn("vector", vector).select(
        "lang", "rank", "view", "vector.*"
    )


def _fit_svm(examples: pa.Table, cost: float = 1.0, epochs: int = 8) -> tuple:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by(
        [(name, "ascending") for name in ("lang", "rank", "view")]
    )
    indices, offsets = from_binary_array(examples["cells"], np.uint16)
    values = from_binary_array(examples["values"], np.float32)[0]
    labels = examples["sign"].to_pylist()
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            row_indices = indices[row_slice].astype(np.intp)
            row_values = values[row_slice]
            gradient = (
                labels[row] * float(weights[row_indices] @ row_values)
                - 1
                + ridge * duals[row]
            )
            if step := max(-gradient / (1 + ridge), -duals[row]):
                duals[row] += step
                weights[row_indices] += step * labels[row] * row_values
    return examples["machine"][:1], [weights.tobytes()]
