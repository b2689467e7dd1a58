"""Spelling variants. The words and their misspellings are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replaylake.llm import frequency_trie, jobs
from replaylake.llm.frequency_trie import (
    Spellings,
    Trie,
    assign_letter_groups,
    find_near_pairs,
)
from replaylake.llm.rows import read_corpus_table
from replaylake.llm.spelling import extract_words, group_spelling_variants
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_documents, with_conflicting_columns


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def brute_force_corrections(counts: Counter, min_letters: int = 7) -> list[tuple]:
    """Compute the expected corrections by checking every single-character deletion and substitution of each word."""
    counts = {
        word: n for word, n in counts.items() if n >= 2 and len(word) >= min_letters
    }
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(list)
    for word in counts:
        for i in range(len(word)):
            pattern = word[:i], word[i + 1 :]
            for candidate in [*words_by_pattern[pattern], "".join(pattern)]:
                if candidate in counts:
                    neighbours[word].add(candidate)
                    neighbours[candidate].add(word)
            words_by_pattern[pattern].append(word)
    top_neighbours = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def runs_of(text: str | None) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())


def make_occurrences_df(spark, counts: Counter):
    words_df = spark.createDataFrame(
        pa.table({"word": pa.array(counts.elements(), pa.string())})
    )
    return with_conflicting_columns(words_df.repartition(3)).selectExpr(
        "*", "1 AS text", "2 AS n", "3 AS root"
    )


def single_trie_pairs(words: list[str]) -> list[tuple[str, str]]:
    groups = assign_letter_groups(Counter("".join(words)))
    queries = Spellings.of(pa.array(words), groups)
    order = np.argsort(keys := queries.keys().ravel())
    indexed_words = [words[i % len(words)] for i in order]
    pairs = []
    for query_indices, word_indices, is_mutual in find_near_pairs(
        Trie(keys[order]), Spellings.of(pa.array(indexed_words), groups), queries
    ):
        matches = [
            (words[i], indexed_words[j]) for i, j in zip(query_indices, word_indices)
        ]
        pairs += matches if is_mutual else matches + [pair[::-1] for pair in matches]
    return pairs


@settings(deadline=None)
@given(
    st.sets(
        st.text("ab🙂", max_size=4) | st.text("a", max_size=18), min_size=1, max_size=40
    )
)
def test_finds_each_pair_at_edit_distance_one_exactly_once(words):
    words = [*words, "cdefghijklmnopqrstuvwxyz"]
    expected = [pair for pair in permutations(words, 2) if edit_distance(*pair) == 1]
    assert sorted(single_trie_pairs(words)) == sorted(expected)


def test_anagrams_in_one_leaf_avoid_all_pairs_comparison(monkeypatch):
    comparison_counts = []
    original_verified = frequency_trie._verified
    monkeypatch.setattr(
        frequency_trie,
        "_verified",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_verified(*args),
    )
    anagrams = list(map("".join, permutations("abcdefg")))
    assert single_trie_pairs(anagrams) == [] and sum(comparison_counts) < 40 * len(
        anagrams
    )


def test_matches_hand_computed_chains_ties_and_thresholds(spark):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "speeling": 20,
        "speelink": 2,
        "spellink": 201,
        "speelin": 1,
    }
    counts |= {
        "tiedupz": 20,
        "tiedupé": 20,
        "tiedupa": 2,
        "tiedup": 500,
        "lonesome": 2,
        None: 5,
    }
    expected = [
        ("spelling", None, "spelling", 2000, 3, None),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("speeling", "spelling", "spelling", 20, 3, 2000),
        ("spellink", None, "spellink", 201, 2, None),
        ("speelink", "spellink", "spellink", 2, 2, 201),
        ("tiedupa", "tiedupz", "tiedupz", 2, 2, 20),
        *[(word, None, word, 20, 2, None) for word in ("tiedupz", "tiedupé")],
        ("lonesome", None, "lonesome", 2, 0, None),
    ]
    assert_rows_equal(
        group_spelling_variants(make_occurrences_df(spark, Counter(counts))), expected
    )


def test_handles_dense_vocabulary_long_chain_and_long_words_across_shards(spark):
    rng = random.Random(3)
    dense_words = [
        "".join(rng.choices("abcé", k=rng.randint(5, 7))) for _ in range(4000)
    ]
    counts = Counter({word: rng.choice([2, 3, 25]) for word in dense_words})
    counts.update({"chain" + "x" * steps: 2 * 10**steps for steps in range(6)})
    long_word = "".join(rng.choices("defghijklmnopqrstuvwxyz", k=3000))
    counts.update(
        {long_word: 20, long_word[1:]: 2, long_word[:2000] + "a" + long_word[2001:]: 3}
    )
    result_df = group_spelling_variants(
        make_occurrences_df(spark, counts), min_letters=5, shard_words=150
    )
    assert_rows_equal(result_df, brute_force_corrections(counts, min_letters=5))


def test_extracts_words_from_edge_case_documents(spark):
    rows = [
        (1, "ÉCOLE×d'Été 42Ok Ābc"),
        *edge_case_documents()[:-1],
        (2, "Z" * 1_000_000),
    ]
    assert_rows_equal(
        extract_words(documents(spark, rows)),
        [(row[0], word) for row in rows for word in runs_of(row[1])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "tiny tiny solitary")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert (
        group_spelling_variants(extract_words(documents(spark, rows))).collect() == []
    )


def test_job_matches_brute_force(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    counts = Counter(
        word
        for row in read_corpus_table(spark, data_dir).collect()
        for word in runs_of(row.text)
    )
    assert_rows_equal(
        jobs.spelling_groups(spark, data_dir), brute_force_corrections(counts)
    )
