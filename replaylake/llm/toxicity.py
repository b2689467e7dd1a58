"""Toxic passage detection using maximal-scoring segments of token log-odds.

Training estimates each term's log-odds of toxic versus clean text under Dirichlet priors, and the posterior
probability that the difference is real. A linear-time scan (Ruzzo and Tompa, 1999) finds all maximal segments of a
text. In clean text the top segment score follows an extreme-value distribution (Karlin and Altschul, 1990), which
determines which segments are significant for a text of that length. Their evidence is summed, and a Gumbel curve
fitted to the labels calibrates the sum into a probability.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaylake.llm.batches import map_slices, make_text_udf
from replaylake.llm.lsh_forest import compute_shingle_sets
from replaylake.llm.rows import text_or_empty
from replaylake.llm.words import WHITE_SPACE, Words, count_per_text
from replaylake.workspace import Scratch

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()

# Prefix lengths of a token's terms, from most general to most specific: 4 bytes, 6 bytes and the whole token (0).
_STEM_BYTES = (4, 6, 0)

# A passage is significant if clean text of the same length would contain one scoring as high with p < 0.05.
_SIGNIFICANCE_THRESHOLD = math.log(20)

# Priors: about 1 term in 20,000 is discriminative, and topic or language alone shifts log-odds by about this spread.
_PRIOR_LOG_ODDS, _TOPIC_SPREAD = -10.0, 0.3

# Cap on one text's contribution to a term's likelihood-ratio statistic, however often the text uses the term.
_SUPPORT_PER_TEXT = 8.0

_RESULT_SCHEMA = "score double, passages array<struct<first_word: long, words: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the learned ``terms``, with their ``log_odds`` and the posterior ``belief`` that each is real.

    ``share`` is the fraction of toxic text made up of toxic terms. ``location`` and ``scale`` are the parameters of
    the Gumbel calibration curve.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    belief: np.ndarray
    share: float
    location: float = _SIGNIFICANCE_THRESHOLD
    scale: float = 1.0

    def token_scores(self, words: Words) -> np.ndarray:
        """Score each token by interpolating its terms' log-odds from general to specific, weighted by ``belief``."""
        unique_words, inverse = words.distinct()
        scores = np.full(len(unique_words.starts), math.log1p(-self.share))
        for stem_bytes in _STEM_BYTES if len(self.terms) else ():
            order = np.argsort(terms := _hash_terms(unique_words, stem_bytes))
            positions = np.minimum(
                np.searchsorted(self.terms, terms[order]), len(self.terms) - 1
            )
            weights = self.belief[positions] * (self.terms[positions] == terms[order])
            scores[order] += weights * (self.log_odds[positions] - scores[order])
        return scores[inverse]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's evidence score and its significant passages."""
        scores = self.token_scores(words := Words.of(pc.utf8_lower(texts), _SEPARATORS))
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for text_idx in np.unique(
            np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1
        ):
            text_scores = scores[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            # Clean text is expected to contain at most exp(baseline - s) segments of score s.
            baseline, segments = math.log1p(
                self.share * len(text_scores)
            ), find_maximal_segments(text_scores)
            passages[text_idx] = [
                (start, end - start, score, -math.expm1(-math.exp(baseline - score)))
                for start, end, score in segments
                if score - baseline >= _SIGNIFICANCE_THRESHOLD
            ]
            top_scores = [passage[2] for passage in passages[text_idx]] or [
                max(score for _, _, score in segments)
            ]
            evidence[text_idx] = max(0.0, sum(top_scores) - baseline * len(top_scores))
        return evidence, passages

    def verdict(self) -> Column:
        """Return a struct column of ``score`` and ``passages``, computed from the ``text`` column."""

        def score_batch(texts: pa.Array) -> tuple:
            evidence, passages = self.scan(texts)
            return _chance(evidence, self.location, self.scale), passages

        return make_text_udf(score_batch, _RESULT_SCHEMA)(
            F.make_valid_utf8(text_or_empty())
        )


def find_maximal_segments(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for all maximal-scoring segments, in a single pass."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    # Each entry holds start, end, the prefix sums at both, and the nearest earlier segment with a lower starting sum.
    segments: list[tuple[int, int, float, float, int]] = []
    for pos in np.flatnonzero(np.asarray(scores) > 0).tolist():
        start, start_sum, end_sum, prev_idx = (
            pos,
            prefix_sums[pos],
            prefix_sums[pos + 1],
            len(segments) - 1,
        )
        while True:
            while prev_idx >= 0 and segments[prev_idx][2] >= start_sum:
                prev_idx = segments[prev_idx][4]
            if prev_idx < 0 or segments[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            start, _, start_sum, _, prev_idx = segments[merge_idx]
            del segments[merge_idx:]
        segments.append((start, pos + 1, start_sum, end_sum, prev_idx))
    return [
        (start, end, float(end_sum - start_sum))
        for start, end, start_sum, end_sum, _ in segments
    ]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled_rows: int = 100_000,
    prior_count: float = 0.5,
) -> ToxicityModel:
    """Train on a hash-based sample of at most ``max_labelled_rows`` documents, labelled ``toxic`` 0 or 1 in ``labels``.

    The model stores every term in the sample at 16 bytes each, so the sample size also bounds the data sent to tasks.
    ``prior_count`` is the Dirichlet prior's pseudocount per word.

    Null labels and IDs are ignored, and an ID with conflicting labels is treated as toxic. Exact duplicates and most
    near duplicates count once. Without examples of both classes the model flags nothing as toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled_rows
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(doc_labels), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        keyed_docs = map_slices(
            labelled,
            _with_near_duplicate_key,
            "family long, toxic boolean, text string",
        )
        sample = keyed_docs.groupBy("family", "toxic").agg(
            F.make_valid_utf8(F.min("text")).alias("text")
        )
        sample = scratch.keep(sample)
        lexicon = _compute_term_weights(sample, prior_count, scratch)
        shares = (
            lexicon.filter("log_odds > 0")
            .groupBy("stem")
            .agg(F.sum(F.col("belief") * F.col("rate")))
            .collect()
        )
        table = (
            lexicon.selectExpr("term", "float(log_odds)", "float(belief)")
            .toArrow()
            .sort_by("term")
        )
        share = min(max((total for _, total in shares), default=0.0), 0.5)
        model = ToxicityModel(*[column.to_numpy() for column in table.columns], share)
        evidence = make_text_udf(
            lambda texts: model.scan(texts)[:1], "evidence double"
        )("text")["evidence"]
        histogram = (
            sample.groupBy(F.round(F.least(evidence, F.lit(100)), 1), "toxic")
            .count()
            .collect()
        )
    return _calibrate_model(model, *np.array(histogram, float).reshape(-1, 3).T)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row with ``doc_id``, a ``score`` from 0 to 1 and all significant passages.

    Words are split on ASCII whitespace and punctuation and matched case-insensitively. A null or empty text gets no
    passages and the lowest score. Ties between overlapping segments go to the shortest. Null and duplicate IDs are
    passed through, other columns are ignored, texts may have any length, and empty input produces empty output.
    """
    return docs.select("doc_id", model.verdict().alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score strictly below the threshold, unchanged."""
    return docs.filter(model.verdict()["score"] < threshold)


def _hash_terms(words: Words, stem_bytes: int) -> np.ndarray:
    return words.fingerprints(stem_bytes).view(np.int64) + stem_bytes


def _with_near_duplicate_key(batch: pa.RecordBatch) -> tuple:
    """Key each text by its minimum shingle hash, which near duplicates usually share.

    If counted separately, near duplicates of a toxic text would make all of its words look toxic.
    """
    min_shingles = [
        shingles[:1].view(np.int64).sum()
        for shingles in compute_shingle_sets(batch["text"], 5)
    ]
    return min_shingles, batch["toxic"], batch["text"]


def _count_terms(batch: pa.RecordBatch) -> list:
    """Count per term and label: total occurrences (``*_uses``) and distinct text-word pairs (``*_sightings``)."""
    words = Words.of(pc.utf8_lower(batch["text"]), _SEPARATORS)
    toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    unique_words, inverse = words.distinct()
    text_idx, word_idx, frequency = count_per_text(inverse, words.counts)
    stem_counts = []
    for stem_bytes in _STEM_BYTES:
        terms, term_idx = np.unique(
            _hash_terms(unique_words, stem_bytes), return_inverse=True
        )
        weights = (
            toxic[text_idx],
            ~toxic[text_idx],
            frequency * toxic[text_idx],
            frequency * ~toxic[text_idx],
        )
        sums = [
            np.bincount(term_idx[word_idx], weight).astype(np.int64)
            for weight in weights
        ]
        toxic_term_idx = np.unique(
            (term_idx[word_idx] * len(batch) + text_idx)[toxic[text_idx]]
        ) // len(batch)
        stem_counts.append(
            [
                terms,
                np.full(len(terms), stem_bytes),
                np.bincount(toxic_term_idx, minlength=len(terms)),
                *sums,
            ]
        )
    return list(map(np.concatenate, zip(*stem_counts)))


def _compute_term_weights(
    sample: DataFrame, prior_count: float, scratch: Scratch
) -> DataFrame:
    """Compute each term's ``rate`` in toxic text, its ``log_odds`` and the posterior ``belief`` that those are real.

    A term's log-odds may reflect a real difference, sampling noise or the sample's topic mix. The posterior weighs
    the effect size against both sources of noise.
    """
    count_cols = [
        "toxic_texts",
        "toxic_sightings",
        "clean_sightings",
        "toxic_uses",
        "clean_uses",
    ]
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    counts = map_slices(
        sample,
        _count_terms,
        ", ".join(f"{name} long" for name in ["term", "stem", *count_cols]),
    )
    counts = scratch.keep(counts.groupBy("term", "stem").agg(*sums))
    totals = counts.filter("stem = 0").agg(F.count("*").alias("words"), *sums).first()

    def smoothed_rate(count_col: str) -> Column:
        return (F.col(count_col) + prior_count) / (
            totals[count_col] + prior_count * (totals.words + 1)
        )

    def g_test_term(count_col: str) -> Column:
        class_share = (totals[count_col] + 1) / (
            totals.toxic_sightings + totals.clean_sightings + 2
        )
        expected = (F.col("toxic_sightings") + F.col("clean_sightings")) * class_share
        return F.zeroifnull(F.col(count_col) * F.log(F.col(count_col) / expected))

    log_odds = F.log(smoothed_rate("toxic_uses") / smoothed_rate("clean_uses"))
    support = F.col("support")
    g_statistic = 2 * (g_test_term("toxic_sightings") + g_test_term("clean_sightings"))
    support_cap = F.when(log_odds > 0, _SUPPORT_PER_TEXT * F.col("toxic_texts"))
    log_odds_sq = F.col("log_odds") * F.col("log_odds")
    z_squared = F.zeroifnull(
        F.try_divide(support * log_odds_sq, log_odds_sq + support * _TOPIC_SPREAD**2)
    )
    term_stats = {
        "rate": smoothed_rate("toxic_uses"),
        "log_odds": log_odds,
        "support": F.abs(F.least(g_statistic, support_cap)),
    }
    return counts.withColumns(term_stats).withColumn(
        "belief", 1 / (1 + F.exp(-_PRIOR_LOG_ODDS - z_squared / 2))
    )


def _chance(evidence, location, scale):
    """Convert evidence to a probability using the Gumbel CDF.

    A flatter curve is mixed in at 2% to allow for label noise. This also preserves the ranking in the tails.
    """
    gumbel = np.exp(-np.exp(np.minimum((location - evidence) / scale, 6)))
    return 0.98 * gumbel + 0.02 * (evidence + 1) / (evidence + 2)


def _calibrate_model(
    model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> ToxicityModel:
    """Grid-search the maximum a posteriori Gumbel parameters, under a prior centred on the theoretical values."""
    locations, scales = (
        grid.ravel()
        for grid in np.meshgrid(np.arange(0.25, 30, 0.25), np.geomspace(0.25, 8, 11))
    )
    probabilities = _chance(evidence, locations[:, None], scales[:, None])
    log_likelihood = (
        np.log(np.where(toxic > 0, probabilities, 1 - probabilities)) @ counts
    )
    best_idx = np.argmax(
        log_likelihood
        - (locations - _SIGNIFICANCE_THRESHOLD) ** 2 / 8
        - np.log(scales) ** 2
    )
    return replace(
        model, location=float(locations[best_idx]), scale=float(scales[best_idx])
    )
