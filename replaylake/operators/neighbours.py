"""Approximate nearest neighbours among movement heatmaps, by cosine similarity.

The heatmaps are indexed in a k-means tree, whose depth is logarithmic in the number of heatmaps. Each
query runs a beam search down the tree and is compared exactly with the members of the leaves it
reaches. Scoring a node's centroids and scoring a leaf's members are the same operation: a matrix
product over fixed-size blocks that emits only the top-k results per row.
No heatmap or centroid is broadcast, and no task's input grows with the table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from replaylake.functions.grid import GRID_SIZE, MapBounds, cell_number
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.operators.ranking import ranking_order, top_n_per_group
from replaylake.operators.samples import select_gameplay_samples
from replaylake.schemas import PLAYER_KEY
from replaylake.workspace import checkpoint

NEIGHBOUR_KEY = ("other_match_id", "other_player_id")

_VECTOR_COLUMNS = ("cells", "weights")
_BLOCK_KEY = ("node", "probe_shard", "candidate_shard")
_DIMENSIONS = GRID_SIZE**2
_PROBE_BATCH_ROWS = 256


@dataclass(frozen=True)
class AnnSearchParams:
    """Search parameters. Each query scans about ``probes * leaf_size`` vectors; raising either improves recall."""

    leaf_size: int = 256
    probes: int = 12
    max_children: int = 1000
    training_passes: int = 3
    block_rows: int = 16_384

    def depth(self, members: int) -> int:
        """Return the number of tree levels below the root, which is always at least one."""
        return math.ceil(math.log(max(members / self.leaf_size, 2), self.max_children))


def build_movement_vectors(samples: DataFrame, bounds: MapBounds) -> DataFrame:
    """Build each player's heatmap as a sparse vector of visited ``cells``, with sample counts as ``weights``."""
    binned = (
        select_gameplay_samples(samples, "x", "y")
        .where(bounds.contains())
        .withColumns(bounds.histogram_cell())
    )
    return _to_sparse_vectors(
        binned.withColumn("cell", cell_number().cast("byte")),
        PLAYER_KEY,
        F.count("*").cast("double"),
    )


def _to_sparse_vectors(df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("cell", "weight")))
    by_cell = df.groupBy(*keys, "cell").agg(weight.alias("weight"))
    return by_cell.groupBy(*keys).agg(
        entries["cell"].alias("cells"), entries["weight"].alias("weights")
    )


def find_similar_games(
    vectors: DataFrame, k: int = 5, effort: AnnSearchParams = AnnSearchParams()
) -> DataFrame:
    """Rank the ``k`` approximate nearest neighbours in other matches for each :func:`build_movement_vectors` row."""
    vectors = checkpoint(vectors.withColumn("node", F.lit(0).cast("long")))
    indexed = checkpoint(_cap_duplicate_vectors(vectors, k))
    levels = []
    for levels_left in range(effort.depth(indexed.count()), 0, -1):
        levels.append(_fit_child_centroids(indexed, levels_left, effort))
        indexed = _descend(indexed, levels[-1:], 1, effort)

    # Retry queries that have fewer than k neighbours with more probes, until every leaf is searched.
    results = []
    queries = vectors
    num_probes = effort.probes
    num_leaves = levels[-1].count()
    while True:
        neighbours = checkpoint(
            _find_top_candidates(
                _descend(queries, levels, num_probes, effort), indexed, k, effort
            )
        )
        completed = neighbours.where(F.col("rank") == k).select(*PLAYER_KEY)
        if (
            num_probes >= num_leaves
            or (
                queries := checkpoint(
                    queries.join(completed, list(PLAYER_KEY), "left_anti")
                )
            ).isEmpty()
        ):
            return reduce(DataFrame.unionByName, results, neighbours).select(
                *PLAYER_KEY, "rank", *NEIGHBOUR_KEY, "similarity"
            )
        results.append(neighbours.join(completed, list(PLAYER_KEY), "left_semi"))
        num_probes *= 8


def _descend(
    vectors: DataFrame,
    levels: list[DataFrame],
    beam_width: int,
    effort: AnnSearchParams,
) -> DataFrame:
    """Beam-search the given centroid levels and return one row per vector and node reached."""
    assigned = vectors
    for centroids in levels:
        nearest_nodes = _find_top_candidates(
            assigned, centroids, beam_width, effort
        ).selectExpr(*PLAYER_KEY, "other_player_id AS node")
        assigned = checkpoint(
            vectors.drop("node").join(nearest_nodes, list(PLAYER_KEY))
        )
    return assigned


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Cap duplicate vectors, keeping enough for any query to find ``k`` from other matches if that many exist.

    Duplicates have the same similarity to every query, so the dropped rows could only tie with the retained ones.
    """
    per_match = top_n_per_group(vectors, [*_VECTOR_COLUMNS, "match_id"], PLAYER_KEY, k)
    return top_n_per_group(per_match, _VECTOR_COLUMNS, PLAYER_KEY, 2 * k).drop("rank")


def _fit_child_centroids(
    indexed: DataFrame, levels_left: int, effort: AnnSearchParams
) -> DataFrame:
    """Fit each node's child centroids as candidate rows, with a null ``match_id`` and the child id as ``player_id``.

    Centroids are seeded from random members. Each k-means iteration then sums all members, block by block.
    """
    num_children = F.least(
        F.ceil(F.pow(F.col("rows") / effort.leaf_size, 1 / levels_left)),
        F.lit(effort.max_children),
    )
    node_sizes = indexed.groupBy("node").agg(F.count("*").alias("rows"))
    shard_counts = {
        "probe_shard": F.ceil(F.col("rows") / effort.block_rows),
        "candidate_shard": F.lit(1).cast("long"),
    }
    node_sizes = prepare_for_skew_join(node_sizes.withColumns(shard_counts))
    seeds = top_n_per_group(
        indexed, ["node"], [F.xxhash64("node", *PLAYER_KEY)], effort.max_children
    ).join(node_sizes, "node")
    child_id = (F.col("node") * effort.max_children + F.col("rank") - 1).alias(
        "player_id"
    )
    centroids = seeds.where(F.col("rank") <= num_children).select(
        "node", child_id, *_VECTOR_COLUMNS
    )
    for _ in range(effort.training_passes):
        blocks = _cogroup_by_block(indexed, centroids, node_sizes)
        sums = blocks.applyInArrow(
            _sum_by_nearest_centroid,
            "node long, player_id long, cell byte, weight double",
        )
        centroids = _to_sparse_vectors(sums, ("node", "player_id"), F.sum("weight"))
    return checkpoint(centroids.withColumn("match_id", F.lit(None).cast("long")))


def _cogroup_by_block(
    probes: DataFrame, candidates: DataFrame, shard_counts: DataFrame
) -> PandasCogroupedOps:
    """Shard both sides of each node according to ``shard_counts`` and cogroup every pair of shards as one block."""

    def group_by_block(
        df: DataFrame, shard_col: str, other_shard_col: str
    ) -> GroupedData:
        blocks = (
            df.join(shard_counts, "node")
            .withColumn(
                shard_col,
                F.pmod(F.xxhash64(*df.drop(*_VECTOR_COLUMNS).columns), shard_col),
            )
            .withColumn(
                other_shard_col,
                F.explode(F.sequence(F.lit(0), F.col(other_shard_col) - 1)),
            )
        )
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return blocks.toDF(*blocks.columns).groupBy(*_BLOCK_KEY)

    grouped_probes = group_by_block(probes, "probe_shard", "candidate_shard")
    return grouped_probes.cogroup(
        group_by_block(candidates, "candidate_shard", "probe_shard")
    )


def _find_top_candidates(
    probes: DataFrame, candidates: DataFrame, k: int, effort: AnnSearchParams
) -> DataFrame:
    """Return each player's top ``k`` candidates from other matches, across all the nodes it probes.

    A skewed node is split into multiple blocks without dropping any candidates.
    """

    def count_shards(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("node").agg(
            F.ceil(F.count("*") / effort.block_rows).alias(name)
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, min(k, len(right)))

    shard_counts = prepare_for_skew_join(
        count_shards(probes, "probe_shard").join(
            count_shards(candidates, "candidate_shard"), "node"
        )
    )
    schema = (
        ", ".join(f"{name} long" for name in PLAYER_KEY + NEIGHBOUR_KEY)
        + ", similarity double"
    )
    scored_pairs = _cogroup_by_block(probes, candidates, shard_counts).applyInArrow(
        search, schema
    )
    return top_n_per_group(
        scored_pairs, PLAYER_KEY, ranking_order("similarity", *NEIGHBOUR_KEY), k
    )


def _to_normalized_matrix(vectors: pa.Table) -> np.ndarray:
    cells, weights = (vectors[name].combine_chunks() for name in _VECTOR_COLUMNS)
    dense = np.zeros((len(vectors), _DIMENSIONS))
    dense[cells.value_parent_indices().to_numpy(), cells.flatten().to_numpy()] = (
        weights.flatten().to_numpy()
    )
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def _sum_by_nearest_centroid(members: pa.Table, centroids: pa.Table) -> pa.Table:
    """Sum the unit vectors assigned to each centroid. Empty clusters are dropped."""
    member_matrix = _to_normalized_matrix(members)
    centroids = centroids.sort_by("player_id")
    centroid_matrix = _to_normalized_matrix(centroids)
    batches = np.array_split(member_matrix, len(member_matrix) // _PROBE_BATCH_ROWS + 1)
    sums = np.zeros_like(centroid_matrix)
    np.add.at(
        sums,
        np.concatenate(
            [(batch @ centroid_matrix.T).argmax(axis=1) for batch in batches]
        ),
        member_matrix,
    )
    centroid_idx, cell_idx = sums.nonzero()
    centroid_keys = centroids.select(["node", "player_id"]).take(centroid_idx)
    return centroid_keys.append_column(
        "cell", pa.array(cell_idx, pa.int8())
    ).append_column("weight", pa.array(sums[centroid_idx, cell_idx]))


def _search_block(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    left = _to_normalized_matrix(probes)
    right = _to_normalized_matrix(candidates)
    match_ids = probes["match_id"].to_numpy()
    other_match_ids = candidates["match_id"].to_numpy()
    top_idx = np.empty((len(left), k), dtype=np.int64)
    similarities = np.empty((len(left), k))
    for start in range(0, len(left), _PROBE_BATCH_ROWS):
        batch = slice(start, start + _PROBE_BATCH_ROWS)
        scores = left[batch] @ right.T
        scores[match_ids[batch, None] == other_match_ids] = -np.inf
        row_idx = np.arange(len(scores))
        for rank in range(k):
            best_idx = scores.argmax(axis=1)
            top_idx[batch, rank], similarities[batch, rank] = (
                best_idx,
                scores[row_idx, best_idx],
            )
            scores[row_idx, best_idx] = -np.inf
    is_valid = np.isfinite(similarities)
    probe_keys = probes.select(PLAYER_KEY).take(is_valid.nonzero()[0])
    neighbour_keys = candidates.select(PLAYER_KEY).take(top_idx[is_valid])
    columns = [
        *probe_keys.columns,
        *neighbour_keys.columns,
        np.minimum(similarities[is_valid], 1.0),
    ]
    return pa.table(columns, names=[*PLAYER_KEY, *NEIGHBOUR_KEY, "similarity"])
