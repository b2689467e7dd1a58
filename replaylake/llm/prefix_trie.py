"""Build the prefix trie of a set of conversations bottom-up, by repeated truncation.

The reduction starts at the maximum depth. At each depth, the conversations that end there are combined with the nodes
carried up from below, equal prefixes are merged into one node, and every node is truncated by one turn. A single pass
thus finds the nodes and aggregates their subtrees.

One shuffle per depth would make the number of jobs depend on the longest conversation. Instead, conversations are
range-partitioned and sorted by their *path* of turn digests. This makes every subtree a contiguous range of rows and
spreads a common prefix or a heavily duplicated conversation over as many tasks as needed. Each block of rows is reduced
independently. Only the nodes on a block's first and last path can have members in other blocks: these stay *open*, and
are sorted and reduced in the next pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from replaylake.llm.batches import (
    to_binary_array,
    from_binary_array,
    rebatch,
    lengths_to_offsets,
    positions_within_runs,
)
from replaylake.llm.rows import text_or_empty
from replaylake.llm.words import WORD_PATTERN, extend_fingerprints
from replaylake.operators.lookup import prepare_for_skew_join
from replaylake.workspace import checkpoint

_DIGEST_BYTES = 16

# Values that a row contributes to the node at its path. The first is aggregated with min, the others with sum.
_AGGREGATE_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_FIRST, _CONVS, _CHILDREN, _LEAVES, _SAVED = range(len(_AGGREGATE_COLUMNS))

# A pass emits three kinds of rows: "node" (finalized), "open" (partial aggregates) and "ends" (conversation ids).
_REDUCED_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **dict.fromkeys(["node", "parent", "path"], pa.binary()),
        **dict.fromkeys(
            ["depth", "parent_conv_id", "n_tokens", *_AGGREGATE_COLUMNS], pa.int64()
        ),
        "tokens": pa.list_(pa.int32()),
        "conv_ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row per distinct prefix in ``nodes``, and each conversation's terminal ``node`` in ``ends``.

    A node has an id (``node``), a ``parent``, a ``depth`` and the token count of its last turn (``n_tokens``). Its
    members are the ``n_convs`` conversations with that prefix. ``conv_id`` is the smallest member id, and
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts direct children. ``n_leaves`` and
    ``saved_tokens`` cover the subtree, including the node itself; ``saved_tokens`` is the number of tokens saved by
    computing each node once for all its members.

    Each row of ``ends`` holds a bounded, ascending list of ``conv_ids``. The id ranges of one node do not overlap.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    block_rows: int = 10_000,
) -> PrefixTrie:
    """Build the prefix trie of conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are compared by 128 bits of the SHA-256 of role and text, and tokens are words split on ASCII whitespace. A
    ``conv_id`` that appears only in ``conversations`` has no turns and ends at the root. ``block_rows`` controls the
    amount of work per task and does not affect the result.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by digest, so
    a duplicate row counts as an extra turn. Rows with a null ``conv_id`` are dropped. Other columns are ignored, texts
    may have any length, and an input with no conversations produces an empty trie with no root.
    """
    rows = _build_paths(turns, conversations)
    passes = []
    while not passes or rows.count() > block_rows:
        sorted_df = rows.repartitionByRange("path", "conv_id").sortWithinPartitions(
            "path", "conv_id"
        )
        passes.append(_reduce_trie_blocks(sorted_df, block_rows, with_ends=not passes))
        # All rows of a block may lie on its first path and stay open. Doubling the block size guarantees termination.
        rows = passes[-1].where("kind = 'open'").select(*rows.columns)
        block_rows = 2 * block_rows
    passes.append(
        _reduce_trie_blocks(
            rows.coalesce(1).sortWithinPartitions("path"), block_rows, is_last=True
        )
    )

    def select_nodes(dfs: list[DataFrame]) -> DataFrame:
        node_df = reduce(DataFrame.union, dfs).where("kind = 'node'")
        return node_df.select(
            "node", "parent", "depth", "parent_conv_id", "n_tokens", *_AGGREGATE_COLUMNS
        )

    nodes = select_nodes(passes)
    parent_was_open = F.expr("depth > 0 AND parent_conv_id IS NULL")
    parent_lookup = prepare_for_skew_join(
        select_nodes(passes[1:]).selectExpr(
            "node AS parent", "conv_id AS parent_conv_id"
        )
    )
    resolved_nodes = (
        nodes.where(parent_was_open)
        .drop("parent_conv_id")
        .join(parent_lookup, "parent")
    )
    ends = passes[0].where("kind = 'ends'").select("node", "conv_ids")
    return PrefixTrie(nodes.where(~parent_was_open).unionByName(resolved_nodes), ends)


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation, with ``path`` and ``tokens`` led by a blank root turn. No text is shuffled."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role = text_or_empty("role")
    text = text_or_empty()
    digest = F.substring(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
        1,
        2 * _DIGEST_BYTES,
    )
    step = F.struct(
        "turn",
        digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).alias("tokens"),
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            F.unhex(F.concat_ws("", F.lit("00" * _DIGEST_BYTES), "steps.digest")).alias(
                "path"
            ),
            F.array_prepend("steps.tokens", 0).alias("tokens"),
            "conv_id",
            *[
                F.lit(int(name == "n_convs")).cast("long").alias(name)
                for name in _AGGREGATE_COLUMNS[1:]
            ],
        )
    )


def _reduce_trie_blocks(
    rows: DataFrame, block_rows: int, *, with_ends: bool = False, is_last: bool = False
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_TrieBlock, rebatch(batches, block_rows)):
            yield from block.peel(is_last)
            if with_ends:
                yield block.ends()

    return checkpoint(
        rows.mapInArrow(reduce_partition, from_arrow_schema(_REDUCED_SCHEMA))
    )


class _TrieBlock:
    """A block of path-sorted rows with their turns flattened into arrays. Each array position refers to a node."""

    def __init__(self, rows: pa.Table):
        digests, bounds = from_binary_array(rows["path"], np.uint64)
        self.digests = digests.reshape(-1, 2)
        self.bounds = bounds // 2
        self.tokens = rows["tokens"].combine_chunks().flatten().to_numpy()
        self.tallies = np.stack(
            [rows[name].to_numpy() for name in _AGGREGATE_COLUMNS], axis=1
        )
        self.depths = positions_within_runs(np.diff(self.bounds))
        # A node's id is the sum of the digests on its path, each hashed with its depth. The root's id is zero.
        prefix_sums = np.cumsum(
            extend_fingerprints(self.depths.view(np.uint64)[:, None], self.digests),
            axis=0,
        )
        self.ids = prefix_sums - prefix_sums[np.arange(len(prefix_sums)) - self.depths]

    def peel(self, is_last: bool) -> Iterator[pa.RecordBatch]:
        """Yield the finalized nodes, then the partial aggregates of open nodes. The last pass leaves none open."""
        end_positions = self.bounds[1:] - 1
        end_depths = self.depths[end_positions]
        boundary_rows = [] if is_last else [0, len(end_positions) - 1]
        carry_positions = end_positions[:0]
        carry_aggs = self.tallies[:0]
        finalized, parents, open_nodes = [], [], []
        for depth in range(end_depths.max(), -1, -1):
            ends_here = end_depths == depth
            positions, aggs, group_ids = self._regroup(
                np.concatenate([carry_positions, end_positions[ends_here]]),
                np.concatenate([carry_aggs, self.tallies[ends_here]]),
            )
            boundary_positions = [
                self.bounds[row] + depth
                for row in boundary_rows
                if depth <= end_depths[row]
            ]
            is_open = (
                (self.ids[positions, None] == self.ids[boundary_positions])
                .all(axis=2)
                .any(axis=1)
            )
            parent_groups = group_ids[: len(carry_positions)]
            parents.append((aggs[parent_groups, _FIRST], is_open[parent_groups]))
            open_nodes.append((positions[is_open], aggs[is_open]))

            positions = positions[~is_open]
            aggs = aggs[~is_open]
            aggs[:, _LEAVES] += aggs[:, _CHILDREN] == 0
            aggs[:, _SAVED] += (aggs[:, _CONVS] - 1) * self.tokens[positions]
            finalized.append((positions, aggs))
            carry_positions = positions - 1
            carry_aggs = aggs.copy()
            carry_aggs[:, _CHILDREN] = 1
        parents.append((carry_positions, np.ones(len(carry_positions), bool)))
        yield self._nodes(
            *map(np.concatenate, zip(*finalized)), *map(np.concatenate, zip(*parents))
        )
        yield self._open_nodes(*map(np.concatenate, zip(*open_nodes)))

    def ends(self) -> pa.RecordBatch:
        end_positions = self.bounds[1:] - 1
        starts = np.flatnonzero(self._begins_node(end_positions))
        conv_ids = pa.ListArray.from_arrays(
            np.append(starts, len(end_positions)), self.tallies[:, _FIRST]
        )
        return _make_record_batch(
            "ends", node=self._names(end_positions[starts]), conv_ids=conv_ids
        )

    def _regroup(
        self, positions: np.ndarray, aggs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group by node. Return one position and merged aggregate row per node, and the group index of each input."""
        order = np.argsort(positions, kind="stable")
        group_ids = np.empty_like(positions)
        is_group_start = self._begins_node(positions[order])
        starts, group_ids[order] = (
            np.flatnonzero(is_group_start),
            np.cumsum(is_group_start) - 1,
        )
        merged = np.add.reduceat(aggs[order], starts)
        merged[:, _FIRST] = np.minimum.reduceat(aggs[order, _FIRST], starts)
        return positions[order[starts]], merged, group_ids

    def _begins_node(self, positions: np.ndarray) -> np.ndarray:
        ids = self.ids[positions]
        return np.append(True, (ids[1:] != ids[:-1]).any(axis=1))[: len(positions)]

    def _names(self, positions: np.ndarray) -> pa.Array:
        return to_binary_array(self.ids[positions], 2 * np.arange(len(positions) + 1))

    def _nodes(
        self,
        positions: np.ndarray,
        aggs: np.ndarray,
        parent_conv_ids: np.ndarray,
        parent_null_mask: np.ndarray,
    ) -> pa.RecordBatch:
        return _make_record_batch(
            "node",
            node=self._names(positions),
            parent=pc.if_else(
                self.depths[positions] > 0, self._names(positions - 1), None
            ),
            depth=self.depths[positions],
            parent_conv_id=pa.array(parent_conv_ids, mask=parent_null_mask),
            n_tokens=self.tokens[positions],
            **dict(zip(_AGGREGATE_COLUMNS, aggs.T)),
        )

    def _open_nodes(self, positions: np.ndarray, aggs: np.ndarray) -> pa.RecordBatch:
        lengths = self.depths[positions] + 1
        path_positions = np.repeat(
            positions - lengths + 1, lengths
        ) + positions_within_runs(lengths)
        offsets = lengths_to_offsets(lengths)
        return _make_record_batch(
            "open",
            path=to_binary_array(self.digests[path_positions], 2 * offsets),
            tokens=pa.ListArray.from_arrays(offsets, self.tokens[path_positions]),
            **dict(zip(_AGGREGATE_COLUMNS, aggs.T)),
        )


def _make_record_batch(kind: str, **columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {
        field.name: pa.nulls(num_rows, field.type) for field in _REDUCED_SCHEMA
    }
    return pa.record_batch(
        {**null_columns, "kind": pa.repeat(kind, num_rows), **columns}
    ).cast(_REDUCED_SCHEMA)
