import random

import pytest

from replaylake.llm import jobs, lsh_forest, tiles
from replaylake.llm.lsh_forest import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from replaylake.llm.rows import read_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    brute_force_components,
    documents,
    edge_case_documents,
    generate_text,
)

RESULT_COLUMNS = "doc_id", "class_id", "n_links"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    doc_words = [(row[1] or "").encode().lower().split() for row in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in doc_words
    ]

    def is_near_duplicate(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    return brute_force_components([row[0] for row in rows], is_near_duplicate)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}-{number}" for number in range(start, stop))


def test_matches_brute_force_on_clusters_chains_and_edge_cases(spark):
    cluster = [
        apply_random_edits(generate_text(1, 150), seed, seed % 4) for seed in range(90)
    ]
    chain = [numbered_words("chain", 8 * step, 8 * step + 104) for step in range(12)]
    threshold_cases = [
        numbered_words(prefix, 0, size)
        for prefix, size in [("a", 104), ("a", 84), ("b", 104), ("b", 83)]
    ]
    shared_prefix = [
        f"{generate_text(2, 60)} {generate_text(seed, 12)}" for seed in range(10, 50)
    ]
    rows = [
        *enumerate(
            [
                *cluster,
                *chain,
                *threshold_cases,
                *shared_prefix,
                "Two words",
                "two  WORDS",
                "two",
            ]
        ),
        *edge_case_documents(),
    ]
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), block_items=16).select(
            *RESULT_COLUMNS
        ),
        brute_force_dedup(rows),
    )


def test_dense_cluster_links_are_counted_without_tiles(spark, monkeypatch):
    tile_dfs, original_tiles = [], tiles._tiles
    monkeypatch.setattr(
        tiles, "_tiles", lambda df: tile_dfs.append(original_tiles(df)) or tile_dfs[-1]
    )
    rows = [(i, f"{generate_text(1, 100)} page{i % 300}") for i in range(400)]
    result_df = find_near_duplicates(documents(spark, rows), block_items=16)
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), [(i, 0, 399) for i in range(400)]
    )
    assert tile_dfs[0].isEmpty()


def test_comparisons_scale_linearly_for_templated_texts(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_jaccard = lsh_forest._jaccard

    def jaccard_spy(shingle_words, texts, left, right):
        comparison_count.add(len(left) * len(right))
        return original_jaccard(shingle_words, texts, left, right)

    def count_comparisons(num_pages: int) -> int:
        template, comparison_count.value = numbered_words("template", 0, 150), 0
        texts = [
            f"{template} {numbered_words(str(i), 0, (50, 25)[i % 2])}"
            for i in range(num_pages)
        ]
        near_duplicates = [
            (num_pages + i, f"{texts[i]} more") for i in range(0, num_pages, 25)
        ]
        result_df = find_near_duplicates(
            documents(spark, [*enumerate(texts), *near_duplicates])
        ).filter("n_links > 0")
        assert_rows_equal(
            result_df.select(*RESULT_COLUMNS),
            [
                (doc_id, i, 1)
                for i in range(0, num_pages, 25)
                for doc_id in (i, num_pages + i)
            ],
        )
        return comparison_count.value

    monkeypatch.setattr(lsh_forest, "_jaccard", jaccard_spy)
    small_count = count_comparisons(2000)
    large_count = count_comparisons(4000)
    assert 0 < large_count <= 2.2 * small_count < 20 * 4000


def test_finds_all_links_when_many_pairs_are_near_the_threshold(spark):
    randrange = random.Random(5).randrange
    templates = [
        numbered_words("t", randrange(6), 104 - randrange(6)) for _ in range(300)
    ]
    texts = [
        f"{template} {numbered_words(str(i), 0, randrange(30))}"
        for i, template in enumerate(templates)
    ]
    rows = list(
        enumerate([*texts, *(numbered_words("t", 0, size) for size in (84, 104, 129))])
    )
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows), block_items=16).select(
            *RESULT_COLUMNS
        ),
        brute_force_dedup(rows),
    )


def test_job_matches_brute_force(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    rows = read_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, data_dir).select(*RESULT_COLUMNS),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("shorter, depth", [(103, 8), (84, 6)])
def test_selects_longest_prefix_that_meets_target_recall(
    spark, monkeypatch, shorter, depth
):
    prefix_lengths = []
    original_prefix_length = lsh_forest.prefix_length
    monkeypatch.setattr(
        lsh_forest,
        "prefix_length",
        lambda *args: prefix_lengths.append(original_prefix_length(*args))
        or prefix_lengths[-1],
    )
    texts = [
        numbered_words(str(pair), 0, size)
        for pair in range(150)
        for size in (104, shorter)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    deduplicated_df = drop_near_duplicates(
        docs_df, LshForestConfig(target_recall=0.9999)
    )
    assert prefix_lengths == [depth] and deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(2 * pair,) for pair in range(150)]
    )


def test_joins_signatures_only_for_neighbours_in_first_tree(spark):
    items_df = spark.createDataFrame(
        [(item, bytes([9 - item])) for item in range(6)], "item long, signature binary"
    )
    leaves = [(0, 2, None), (0, 0, 2), (0, 3, 0), (0, 4, None), (1, 5, 4)]
    result_df = lsh_forest._join_neighbour_signatures(
        spark.createDataFrame(leaves, "tree int, item long, previous long"), items_df
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, bytes([9]), bytes([7])),
        (3, bytes([6]), bytes([9])),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)).select(*RESULT_COLUMNS),
        brute_force_dedup(rows),
    )
