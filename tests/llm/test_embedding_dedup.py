import numpy as np
import pytest

from replaylake.llm import embedding_dedup, jobs
from replaylake.llm.embedding_dedup import (
    EmbeddingSearchConfig,
    audited_beam,
    find_embedding_duplicates,
    search_all_shards,
)
from replaylake.llm.rows import read_corpus_table
from replaylake.llm.small_world import SmallWorld
from replaylake.workspace import Scratch
from tests.compare import assert_rows_equal
from tests.llm.corpus import brute_force_components, with_conflicting_columns

RESULT_COLUMNS = "vec_id", "component_id", "n_links"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    vectors = [np.array(row[1] or [], float) for row in rows]
    vectors = [
        normalize(vector) if np.isfinite(vector).all() and vector.any() else np.zeros(0)
        for vector in vectors
    ]

    def is_linked(i: int, j: int) -> bool:
        return len(vectors[i]) == len(vectors[j]) and vectors[i] @ vectors[j] >= 0.95

    return brute_force_components([row[0] for row in rows], is_linked)


def make_embeddings_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def test_beam_widens_until_recall_generalizes_to_other_queries():
    rng = np.random.default_rng(1)
    vectors = normalize(rng.standard_normal((4000, 48))).astype(np.float32)
    queries = normalize(vectors[:1000] + 0.04 * rng.standard_normal((1000, 48))).astype(
        np.float32
    )
    graph = SmallWorld.build(vectors, 0.95, degree=8, beam=24)
    beam_width, recall = audited_beam(
        graph, queries, EmbeddingSearchConfig(first_beam=1)
    )
    assert [len(layer) for layer in graph.layers] == [7, 62, 500, 4000]
    assert 1 < beam_width < 200 and recall >= 0.99
    assert (
        graph.search(queries, beam_width)[:, 0] == (queries @ vectors.T).argmax(axis=1)
    ).mean() > 0.98


def test_recall_stays_high_when_a_third_of_vectors_are_near_duplicates():
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 48))
    vectors[::3] = vectors[0] + 0.1 * rng.standard_normal((1000, 48))
    graph = SmallWorld.build(
        normalize(vectors).astype(np.float32), 0.95, degree=16, beam=48
    )
    beam_width, _ = audited_beam(graph, graph.vectors, EmbeddingSearchConfig())
    assert (
        beam_width <= 36
        and (graph.search(graph.vectors, beam_width)[:, 0] == np.arange(3000)).mean()
        > 0.99
    )


def test_matches_brute_force_on_pairs_large_cluster_chain_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((300, 24))
    near_duplicates = base_vectors[:100] + 0.3 * rng.standard_normal((100, 24))
    cluster = base_vectors[200] + 0.18 * rng.standard_normal((250, 24))
    chain = [[np.cos(0.3 * step), np.sin(0.3 * step)] for step in range(15)]
    rows = [
        (i, list(map(float, vector)))
        for i, vector in enumerate([*base_vectors, *near_duplicates, *cluster, *chain])
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows += [
        *enumerate(invalid_vectors, 1000),
        rows[5],
        rows[5],
        (None, rows[250][1]),
        (None, [7.0]),
        (-1, [9.0]),
    ]
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, rows),
        EmbeddingSearchConfig(shard_vectors=150),
        block_items=64,
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows))
    assert all(
        row.kept == (row.vec_id == row.component_id) for row in result_df.collect()
    )


def test_cross_shard_search_audits_each_shard_once_with_constant_job_count(
    spark, monkeypatch
):
    sc = spark.sparkContext
    original_audited_beam = embedding_dedup.audited_beam
    audit_count = sc.accumulator(0)
    rng = np.random.default_rng(5)
    monkeypatch.setattr(
        embedding_dedup,
        "audited_beam",
        lambda *args: audit_count.add(1) or original_audited_beam(*args),
    )
    vectors = rng.standard_normal((1000, 32)).repeat(
        2, axis=0
    ) + 0.05 * rng.standard_normal((2000, 32))
    items_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    items_df = items_df.selectExpr(
        "vec_id AS item", "md5(string(vec_id)) AS digest", "embedding AS content"
    )

    def count_spark_jobs(num_shards: int) -> int:
        audit_count.value = 0
        sc.setJobGroup(f"{num_shards} shards", "")
        with Scratch(spark) as scratch:
            edges_df = search_all_shards(
                items_df,
                EmbeddingSearchConfig(shard_vectors=2000 // num_shards),
                scratch,
            ).distinct()
            assert_rows_equal(edges_df, [(i + 1, i, False) for i in range(0, 2000, 2)])
        assert audit_count.value == num_shards
        return len(sc.statusTracker().getJobIdsForGroup(f"{num_shards} shards"))

    assert count_spark_jobs(4) == count_spark_jobs(16)


def random_walk(length: int, step_angle: float, seed: int) -> np.ndarray:
    """Generate unit vectors, each ``step_angle`` radians from the previous one."""
    walk = [normalize(np.ones(32))]
    for direction in np.random.default_rng(seed).standard_normal((length - 1, 32)):
        walk.append(
            np.cos(step_angle) * walk[-1]
            + np.sin(step_angle)
            * normalize(direction - walk[-1] * (direction @ walk[-1]))
        )
    return np.array(walk)


def assert_all_links_are_found(spark, vectors: np.ndarray, *dedup_args) -> None:
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), *dedup_args
    )
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.95).tolist()
    expected = brute_force_components(
        list(range(len(vectors))), lambda i, j: adjacency[i][j]
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), expected)


def test_long_chain_through_dense_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_cosines = embedding_dedup._cosines

    def counting_cosines(contents, left, right):
        comparison_count.add(len(left) * len(right))
        return original_cosines(contents, left, right)

    monkeypatch.setattr(embedding_dedup, "_cosines", counting_cosines)
    chain = random_walk(3000, 0.28, seed=6)
    cluster = chain[1500] + 0.03 * np.random.default_rng(7).standard_normal((100, 32))
    assert_all_links_are_found(
        spark, np.vstack([chain, cluster, chain[::100], cluster[:5]])
    )
    assert 100**2 <= comparison_count.value < 120**2


@pytest.mark.parametrize(
    "search",
    [
        EmbeddingSearchConfig(),
        EmbeddingSearchConfig(listed_links=0),
        EmbeddingSearchConfig(shard_vectors=100, listed_links=1000),
    ],
)
def test_edges_match_whether_enumerated_or_counted_in_dense_clusters(spark, search):
    walks = [
        random_walk(300, step_angle, seed)
        for seed, step_angle in enumerate((0.3, 0.2, 0.1, 0.06))
    ]
    assert_all_links_are_found(spark, np.vstack(walks), search)


def test_does_not_enumerate_all_pairs_in_large_cluster(spark):
    cluster = normalize(np.ones(32)) + 0.02 * np.random.default_rng(8).standard_normal(
        (2000, 32)
    )
    items_df = make_embeddings_df(spark, list(enumerate(cluster.tolist())))
    items_df = items_df.selectExpr(
        "vec_id AS item", "md5(string(vec_id)) AS digest", "embedding AS content"
    )
    with Scratch(spark) as scratch:
        edges = search_all_shards(items_df, EmbeddingSearchConfig(), scratch).collect()
    assert all(row.in_crowd for row in edges) and len(edges) < 8 * len(cluster)


def test_cosine_threshold_is_inclusive(spark):
    # The second vector has norm 20, so its cosine similarity with the first is 19 / 20.
    rows = [
        (1, [1.0, 0, 0, 0, 0]),
        (2, [19.0, 6, 1, 1, 1]),
        (3, [19.0, -6, -1, -1, -1.000001]),
    ]
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in rows]
    assert_rows_equal(
        find_embedding_duplicates(make_embeddings_df(spark, rows)).select(
            *RESULT_COLUMNS
        ),
        [(1, 1, 1), (2, 1, 1), (3, 3, 0)],
    )


def test_handles_high_dimensional_vectors_across_many_shards(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.standard_normal((60, 512))
    rows = list(
        enumerate(
            np.vstack(
                [
                    base_vectors,
                    base_vectors + 0.32 * rng.standard_normal(base_vectors.shape),
                ]
            ).tolist()
        )
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, rows), EmbeddingSearchConfig(shard_numbers=10_000)
    )
    assert_rows_equal(result_df.select(*RESULT_COLUMNS), brute_force_dedup(rows))


def test_job_matches_brute_force(spark, test_data):
    data_dir = f"{test_data}/sf0.01"
    rows = read_corpus_table(spark, data_dir, "embeddings").collect()
    assert_rows_equal(
        jobs.embedding_components(spark, data_dir).select(*RESULT_COLUMNS),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_rows_equal(
        find_embedding_duplicates(make_embeddings_df(spark, rows)).select(
            *RESULT_COLUMNS
        ),
        brute_force_dedup(rows),
    )
