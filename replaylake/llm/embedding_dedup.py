"""Near-duplicate detection for embeddings, using one navigable small-world graph index per shard.

Distinct vectors are hash-partitioned into shards and stored as one row per shard. Each task indexes one shard, widens
the search beam until recall against brute force meets the target, and keeps the index in memory while streaming all
stored shards through it as queries, so no index is ever shuffled. Candidates are verified in double precision and
merged into connected components.

A vector with few neighbors emits its edges directly. One with more, which may not fit in the beam, only emits enough
edges to connect it to a *dense cluster* (``in_crowd``), whose edges are then counted exactly by tiled comparison. The
cost of a chain is therefore linear in its edges, and the pairs of a large cluster are never materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replaylake.llm import tiles
from replaylake.llm.batches import map_groups
from replaylake.llm.components import connected_components, spanning_edges
from replaylake.llm.rows import row_key
from replaylake.llm.small_world import SmallWorld
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.sources import folders
from replaylake.sources.task_files import resolve
from replaylake.workspace import Scratch, checkpoint

_MIN_SHARDS = 4
_BEAM_ENTRIES_AT_ONCE = 1 << 14
_SHARD = "shard int, dimensions int, items binary, vectors binary"
_FOUND = "item long, other long, in_crowd boolean"


@dataclass(frozen=True)
class EmbeddingSearchConfig:
    """Similarity threshold and settings for index construction, search and recall calibration.

    A shard holds about ``shard_vectors`` vectors, or fewer if they would exceed ``shard_numbers`` values in total,
    which bounds task memory. ``listed_links`` is the budget of direct edges per vector, split evenly across shards
    with a minimum of one each. Where a vector exceeds it, its edges are counted by tiled comparison instead.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    audit_queries: int = 300
    shard_vectors: int = 32_768
    shard_numbers: int = 1 << 23
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    listed_links: int = 32


def find_embedding_duplicates(
    embeddings: DataFrame,
    search: EmbeddingSearchConfig = EmbeddingSearchConfig(),
    *,
    block_items: int = 1024,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least the threshold, with no false positives.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of linked rows), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (true for the component's representative).

    The threshold is inclusive. Vectors that are null, empty or zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. A null id represents a component only if all of its ids are null.
    Duplicate rows link to each other and get the same result. Other columns are ignored, and empty input produces
    empty output.
    """
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    digest = F.when(
        is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    ).alias("digest")
    with Scratch(embeddings.sparkSession) as scratch:
        content = F.col("embedding").alias("content")
        rows = scratch.keep(
            embeddings.select(row_key("vec_id", "embedding"), digest, content)
        )
        items = scratch.keep(tiles.deduplicate_by_digest(rows, "content"))
        matches = search_all_shards(items, search, scratch)
        clusters = _assign_dense_clusters(matches)
        members = clusters.join(items.drop("digest", "key"), "item").withColumn(
            "load", F.lit(1 / block_items)
        )
        metric = tiles.SimilarityMetric(
            _cosines, search.threshold, np.cos(np.arccos(search.threshold) / 2)
        )
        bucket_assignments = clusters.selectExpr(
            "item", "home AS place", "true AS leads"
        )
        cluster_edges = tiles.compare_in_tiles(
            members, bucket_assignments, metric, scratch
        )
        edges = cluster_edges.union(
            scratch.keep(_get_direct_edges(matches, clusters, items))
        )
        classes = checkpoint(
            tiles.assign_duplicate_classes(
                rows, items, edges, connected_components(edges)
            )
        )
    return classes.selectExpr(
        "key.id AS vec_id", "n_links", "head.id AS component_id", "key = head AS kept"
    )


def _assign_dense_clusters(matches: DataFrame) -> DataFrame:
    """Map each ``item`` in a dense cluster to its cluster id, ``home``, which is the cluster's smallest item."""
    components = connected_components(matches.filter("in_crowd"))
    return checkpoint(
        components.selectExpr(
            "explode(array(item, component)) AS item", "component AS home"
        ).distinct()
    )


def _get_direct_edges(
    matches: DataFrame, clusters: DataFrame, items: DataFrame
) -> DataFrame:
    """Return both directions of each edge not counted in a dense cluster, with the neighbor's row count as ``links``."""
    return (
        matches.filter("NOT in_crowd")
        .selectExpr("stack(2, item, other, other, item) AS (item, other)")
        .distinct()
        .join(clusters, "item", "left")
        .join(clusters.toDF("other", "other_home"), "other", "left")
        .filter("(home = other_home) IS NOT TRUE")
        .join(
            prepare_for_skew_join(
                items.filter("copies > 1").selectExpr("item AS other", "copies")
            ),
            "other",
            "left",
        )
        .selectExpr("item", "other", "coalesce(copies, 1L) AS links")
    )


def search_all_shards(
    items: DataFrame, search: EmbeddingSearchConfig, scratch: Scratch
) -> DataFrame:
    """Search every shard and return verified pairs of an ``item`` and a smaller ``other``, possibly with duplicates.

    A pair is a direct edge unless ``in_crowd`` is set, which only means that both belong to the same dense cluster.
    """
    num_vectors, num_values = items.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("content")))
    ).first()
    shards = max(
        _MIN_SHARDS,
        -(-num_vectors // search.shard_vectors),
        -(-num_values // search.shard_numbers),
    )
    sharded = items.selectExpr(
        f"int(pmod(xxhash64(digest), {shards})) AS shard",
        "size(content) AS dimensions",
        "digest",
        "item",
        "content",
    )
    stored_dir = folders.qualify_path(items.sparkSession, scratch.new_path())
    by_shard = sharded.repartitionById(shards, "shard").groupBy("shard", "dimensions")
    map_groups(by_shard, _serialize_shard, _SHARD).write.parquet(stored_dir)
    tasks = items.sparkSession.range(shards, numPartitions=shards)
    return scratch.keep(
        tasks.mapInArrow(partial(_search_shards, search, stored_dir, shards), _FOUND)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix, keeping float32 input as is and casting other types to float64."""
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(
        np.float32 if values.dtype == np.float32 else np.float64
    ).reshape(len(embeddings), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length, in double precision and without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _serialize_shard(shard: pa.Table) -> tuple:
    """Serialize a shard's vectors of one dimension into a single row, sorted by digest for a pseudorandom order."""
    shard = shard.sort_by("digest")
    items = shard["item"].to_numpy()
    vectors = _to_matrix(shard["content"])
    return (
        shard["shard"][:1],
        shard["dimensions"][:1],
        [items.tobytes()],
        [vectors.tobytes()],
    )


@dataclass(frozen=True)
class _Shard:
    items: np.ndarray
    vectors: np.ndarray


def _read_shards(stored: ds.Dataset, wanted: ds.Expression) -> Iterator[_Shard]:
    """Yield matching shards one at a time, so that a task holds at most its own shard and one other in memory."""
    for fragment in stored.get_fragments():
        for row in fragment.to_table(filter=wanted, use_threads=False).to_pylist():
            items = np.frombuffer(row["items"], np.int64)
            itemsize = len(row["vectors"]) // len(items) // row["dimensions"]
            yield _Shard(
                items,
                _l2_normalize(
                    np.frombuffer(row["vectors"], f"f{itemsize}").reshape(
                        len(items), -1
                    )
                ),
            )


def _search_shards(
    search: EmbeddingSearchConfig,
    stored_dir: str,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve(stored_dir)
    dataset = ds.dataset(path, filesystem=filesystem)
    build_beam = max(search.build_beam, search.degree)
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for target in _read_shards(dataset, ds.field("shard") == shard_id):
            graph = SmallWorld.build(
                target.vectors.astype(np.float32),
                search.threshold,
                search.degree,
                build_beam,
            )
            other_shards_filter = (ds.field("shard") != shard_id) & (
                ds.field("dimensions") == target.vectors.shape[1]
            )
            beam = None
            for query_shard in chain(
                _read_shards(dataset, other_shards_filter), [target]
            ):
                beam = beam or audited_beam(graph, query_shard.vectors, search)[0]
                # A beam filled with matches may have been truncated, so never treat it as the full neighbor list.
                max_direct_edges = min(max(search.listed_links // shards, 1), beam - 1)
                yield from _query_shard(
                    target, graph, beam, query_shard, max_direct_edges
                )


def _query_shard(
    target: _Shard,
    graph: SmallWorld,
    beam: int,
    query_shard: _Shard,
    max_direct_edges: int,
) -> Iterator[pa.RecordBatch]:
    """Yield direct edges for queries with few matches in the target shard, and a spanning forest for the rest."""
    is_in_large_group = np.bincount(graph.hubs)[graph.hubs] > max_direct_edges + 1
    forest_edges = []
    for rows in _split_query_batches(len(query_shard.items), beam):
        query_ids, nodes = _find_verified_pairs(
            target, graph, beam, query_shard, rows, is_in_large_group
        )
        src = query_shard.items[query_ids]
        dst = target.items[nodes]
        weights = np.where(is_in_large_group[nodes], max_direct_edges + 1, src != dst)
        is_dense = np.bincount(query_ids, weights)[query_ids] > max_direct_edges
        forest_edges.append(spanning_edges(src[is_dense], dst[is_dense]))
        yield _to_edge_batch(src[~is_dense], dst[~is_dense], in_crowd=False)
    yield _to_edge_batch(
        *spanning_edges(*map(np.concatenate, zip(*forest_edges))), in_crowd=True
    )


def _find_verified_pairs(
    target: _Shard,
    graph: SmallWorld,
    beam: int,
    query_shard: _Shard,
    rows: np.ndarray,
    is_in_large_group: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (query, target node) index pairs for ``rows`` that meet the threshold in double precision.

    A search returns only the nearest member of each *hub group*, which is a hub and the nodes attached to it. That
    member represents a large group, while a small group is compared exhaustively.
    """
    # Within its own shard, a query uses its own node as the entry point and is also compared with its hub.
    is_same_shard = query_shard is target
    queries = query_shard.vectors
    candidates = graph.search(
        queries[rows].astype(np.float32), beam, rows if is_same_shard else None
    )
    candidates = (
        np.column_stack([candidates, graph.hubs[rows]]) if is_same_shard else candidates
    )
    cosines = (target.vectors.take(candidates, axis=0) @ queries[rows, :, None])[
        :, :, 0
    ]
    query_idx, rank = np.nonzero((candidates >= 0) & (cosines >= graph.threshold))
    query_ids = rows[query_idx]
    nodes = candidates[query_idx, rank]
    hit_idx, group_members = graph.relatives(nodes[~is_in_large_group[nodes]])
    expanded_pairs = np.stack(
        [query_ids[~is_in_large_group[nodes]][hit_idx], group_members]
    )
    pairs = [np.stack([query_ids, nodes])]
    for chunk in np.array_split(
        expanded_pairs, len(hit_idx) // _BEAM_ENTRIES_AT_ONCE + 1, axis=1
    ):
        pairs.append(
            chunk[
                :,
                (queries[chunk[0]] * target.vectors[chunk[1]]).sum(axis=1)
                >= graph.threshold,
            ]
        )
    query_ids, nodes = np.hstack(pairs)
    return np.divmod(
        np.unique(query_ids * len(target.items) + nodes), len(target.items)
    )


def _to_edge_batch(
    src: np.ndarray, dst: np.ndarray, *, in_crowd: bool
) -> pa.RecordBatch:
    endpoints = np.sort(np.stack([src, dst])[:, src != dst], axis=0)
    return pa.record_batch(
        {
            "item": endpoints[1],
            "other": endpoints[0],
            "in_crowd": np.full(endpoints.shape[1], in_crowd),
        }
    )


def _split_query_batches(queries: int, beam: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(queries), min(queries, -(-queries * beam // _BEAM_ENTRIES_AT_ONCE))
    )


def audited_beam(
    graph: SmallWorld, queries: np.ndarray, search: EmbeddingSearchConfig
) -> tuple[int, float]:
    """Grow the beam by 50% at a time until recall against brute force meets the target, and return (beam, recall).

    Real matches may be too rare to measure recall. The probes therefore include, besides a sample of the queries,
    indexed vectors perturbed to just within the threshold, which are the hardest matches to find. Recall is measured
    per hub group: a hub and its attached nodes are already linked, so one hit among them finds them all.
    """
    rng = np.random.default_rng(0)
    sources = graph.vectors[rng.permutation(len(graph.vectors))[: search.audit_queries]]
    orthogonal = rng.standard_normal(sources.shape)
    orthogonal -= sources * (orthogonal * sources).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    angle = 0.99 * np.arccos(search.threshold)
    sample = queries[rng.permutation(len(queries))[: search.audit_queries]]
    probes = np.vstack(
        [sample, np.cos(angle) * sources + np.sin(angle) * orthogonal]
    ).astype(np.float32)
    ground_truth = np.vstack(
        [
            chunk @ graph.vectors.T >= search.threshold
            for chunk in np.array_split(probes, 8)
        ]
    )
    probes, ground_truth = (
        probes[ground_truth.any(axis=1)],
        ground_truth[ground_truth.any(axis=1)],
    )
    expected_hits = np.array(
        [len(np.unique(graph.hubs[is_match])) for is_match in ground_truth]
    )
    beam, recall = search.first_beam, 1.0
    while len(probes):
        candidates = np.vstack(
            [
                graph.search(probes[rows], beam)
                for rows in _split_query_batches(len(probes), beam)
            ]
        )
        hits = (
            np.take_along_axis(ground_truth, candidates, axis=1) & (candidates >= 0)
        ).sum(axis=1)
        recall = float(np.mean(np.minimum(hits / expected_hits, 1)))
        if recall >= search.target_recall or beam >= len(graph.vectors):
            break
        beam += (beam + 1) // 2
    return beam, recall


def _cosines(embeddings: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    vectors = _l2_normalize(_to_matrix(embeddings))
    return vectors[left] @ vectors[right].T
