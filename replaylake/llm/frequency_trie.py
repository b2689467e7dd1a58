"""A trie over the letter frequency vectors of words, used to find word pairs at edit distance 1.

Letters are partitioned into groups, and level ``g`` of the trie branches on a word's count of letters in group ``g``.
A single edit decrements at most one count and increments at most one other, so a depth-first search may deviate from
the word's own path twice: once for a *deficit* (-1) and once for a *surplus* (+1). A surplus for one word of a pair is
a deficit for the other, so requiring the deficit to come first finds every pair exactly once.

Words in the same leaf have the same group counts. A single edit also leaves one half of a word unchanged, so a leaf
indexes each word by a fingerprint of each half, and a search verifies only candidates with a matching fingerprint.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replaylake.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
)
from replaylake.llm.words import extend_fingerprints

GROUPS = 15

# Key layout: the trie path (each count modulo 8), one bit selecting the half, then that half's fingerprint.
_COUNT_BITS, _MARK_BITS = 3, 17
_BRANCHES = 1 << _COUNT_BITS
_LEAF_BITS = _MARK_BITS + 1
_HEAD, _TAIL = range(2)

# Search states (the deviations used so far) and the (count delta, next state) transitions allowed from each.
_NOTHING, _DEFICIT, _BOTH = range(3)
_MOVES = {
    _NOTHING: ((0, _NOTHING), (-1, _DEFICIT)),
    _DEFICIT: ((0, _DEFICIT), (1, _BOTH)),
    _BOTH: ((0, _BOTH),),
}

_LETTERS_PER_STEP = 1 << 19


def assign_letter_groups(frequencies: Mapping[str, int]) -> np.ndarray:
    """Map each code point to a group, greedily choosing the least loaded one to keep the trie's fan-out high."""
    groups = np.zeros(max(map(ord, frequencies), default=0) + 1, np.uint8)
    loads = [0] * GROUPS
    for letter in sorted(
        frequencies, key=lambda letter: (-frequencies[letter], letter)
    ):
        groups[ord(letter)] = least_loaded = loads.index(min(loads))
        loads[least_loaded] += frequencies[letter]
    return groups


def to_code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        str(flatten_bytes(words)[0], "utf-8").encode("utf-32-le"), np.uint32
    )


@dataclass(frozen=True)
class Spellings:
    """Words stored as concatenated ``letters`` with offsets in ``starts`` and frequency vectors in ``counts[group]``."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array | pa.ChunkedArray, groups: np.ndarray) -> "Spellings":
        letters = to_code_points(words)
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        flat_idx = groups[letters].astype(np.int64) * len(words) + np.repeat(
            np.arange(len(words)), lengths
        )
        counts = (
            np.bincount(flat_idx, minlength=GROUPS * len(words)).reshape(GROUPS, -1)
            % _BRANCHES
        )
        return cls(
            letters, lengths_to_offsets(lengths)[:-1], lengths, counts.astype(np.int8)
        )

    def keys(self) -> np.ndarray:
        """Return the words' trie keys: one row for their first halves and one for their second halves."""
        paths = _BRANCHES ** np.arange(GROUPS - 1, -1, -1) @ self.counts
        return paths << _LEAF_BITS | self.marks(shorter_by=0)

    def marks(self, shorter_by: int) -> np.ndarray:
        """Return each word's prefix and suffix fingerprints, sized as halves of a word ``shorter_by`` letters shorter."""
        lengths = np.maximum(self.lengths - shorter_by, 0)
        head_lengths = lengths // 2
        tail_lengths = lengths - lengths // 2
        fingerprints = []
        for half, starts, sizes in (
            (_HEAD, self.starts, head_lengths),
            (_TAIL, self.starts + self.lengths - tail_lengths, tail_lengths),
        ):
            positions = positions_within_runs(sizes)
            hashes = extend_fingerprints(
                positions.view(np.uint64),
                self.letters[np.repeat(starts, sizes) + positions].astype(np.uint64),
            )
            sums = np.diff(
                np.append(np.uint64(0), np.cumsum(hashes))[lengths_to_offsets(sizes)]
            )
            fingerprints.append(
                half << _MARK_BITS | (sums >> 64 - _MARK_BITS).view(np.int64)
            )
        return np.stack(fingerprints)


class Trie:
    """A trie built from sorted keys. Node ``n`` of a level has path ``paths[level][n]``; missing children are -1."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.paths = [np.zeros(1, np.int64)]
        self.children = []
        for level in range(GROUPS):
            paths = keys >> _bits_below(level)
            paths = paths[np.append(True, paths[1:] != paths[:-1])[: len(paths)]]
            children = np.full(len(self.paths[-1]) * _BRANCHES, -1, np.int32)
            parents = np.searchsorted(self.paths[-1], paths >> _COUNT_BITS)
            children[parents * _BRANCHES + paths % _BRANCHES] = np.arange(len(paths))
            self.paths.append(paths)
            self.children.append(children)

    def search(
        self,
        queries: Spellings,
        on_exit: Callable[[np.ndarray, np.ndarray], None] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Run a depth-first search, vectorized over all queries that take the same transitions.

        Yields the queries that reach a leaf, their lookup keys, the half those keys refer to and the search state.
        ``on_exit`` is called with the queries that step to a missing child and the lowest key in that child's subtree.
        """
        fingerprints = [queries.marks(shorter_by) for shorter_by in (0, 1)]
        all_query_ids = np.arange(len(queries.lengths))
        stack = [(0, _NOTHING, all_query_ids, np.zeros_like(all_query_ids))]
        while stack:
            level, state, query_ids, nodes = stack.pop()
            if level == GROUPS:
                for half in (_HEAD, _TAIL):
                    keys = (
                        self.paths[level][nodes] << _LEAF_BITS
                        | fingerprints[state == _DEFICIT][half, query_ids]
                    )
                    yield query_ids, keys, half, state
                continue
            counts = queries.counts[level].take(query_ids)
            first_child = nodes * _BRANCHES
            for delta, next_state in _MOVES[state]:
                branches = counts + delta & _BRANCHES - 1
                children = self.children[level].take(first_child + branches)
                if len(present := np.flatnonzero(children >= 0)):
                    stack.append(
                        (
                            level + 1,
                            next_state,
                            query_ids.take(present),
                            children.take(present),
                        )
                    )
                if on_exit and len(missing := np.flatnonzero(children < 0)):
                    paths = (
                        self.paths[level][nodes[missing]] << _COUNT_BITS
                        | branches[missing]
                    )
                    on_exit(query_ids[missing], paths << _bits_below(level))


def find_reachable_shards(
    bounds: Trie, queries: Spellings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, shard) pairs that a search visits, given shards range-partitioned by the keys of ``bounds``.

    A subtree that contains no boundary key lies within one shard, so only the top of the full trie is traversed.
    """
    num_shards = len(bounds.keys) + 1
    visits = [np.zeros(0, np.int64)]

    def record_visits(query_ids: np.ndarray, keys: np.ndarray) -> None:
        visits.append(
            query_ids * num_shards + np.searchsorted(bounds.keys, keys, "right")
        )

    for query_ids, keys, _, _ in bounds.search(queries, on_exit=record_visits):
        record_visits(query_ids, keys)
    return np.divmod(np.unique(np.concatenate(visits)), num_shards)


def find_near_pairs(
    trie: Trie, listed: Spellings, queries: Spellings
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield bounded batches of (query, indexed word) pairs at edit distance 1. ``listed`` holds one word per trie key.

    The flag is true if the indexed word's own search finds the same pair, which happens when both are in the same leaf.
    """
    for query_ids, keys, half, state in trie.search(queries):
        starts = np.searchsorted(trie.keys, keys)
        matched = np.flatnonzero(trie.keys.take(starts, mode="clip") == keys)
        query_ids = query_ids[matched]
        starts = starts[matched]
        sizes = np.searchsorted(trie.keys, keys[matched], "right") - starts
        batch_ids = (
            lengths_to_offsets(sizes * queries.lengths[query_ids])[:-1]
            // _LETTERS_PER_STEP
        )
        for batch in np.split(
            np.arange(len(matched)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            query = np.repeat(query_ids[batch], sizes[batch])
            word = np.repeat(starts[batch], sizes[batch]) + positions_within_runs(
                sizes[batch]
            )
            has_expected_length = queries.lengths[query] - listed.lengths[word] == (
                state == _DEFICIT
            )
            query = query[has_expected_length]
            word = word[has_expected_length]
            is_match = _verified(queries, query, listed, word, half)
            yield query[is_match], word[is_match], state == _NOTHING


def _bits_below(level: int) -> int:
    return _LEAF_BITS + _COUNT_BITS * (GROUPS - 1 - level)


def _verified(
    queries: Spellings,
    query: np.ndarray,
    listed: Spellings,
    word: np.ndarray,
    half: int,
) -> np.ndarray:
    """Return a mask of the pairs whose common prefix and suffix cover all but one letter of the query.

    To avoid duplicates, a pair that matches on both halves is reported only for the first half.
    """
    lengths = listed.lengths[word]
    length_diff = queries.lengths[query] - listed.lengths[word]
    pair_ids = np.repeat(np.arange(len(word)), lengths)
    positions = positions_within_runs(lengths)
    letters = listed.letters[listed.starts[word][pair_ids] + positions]
    query_offsets = queries.starts[query][pair_ids] + positions
    prefix_len = lengths.copy()
    suffix_len = lengths.copy()
    mismatches = np.flatnonzero(queries.letters[query_offsets] != letters)
    np.minimum.at(prefix_len, pair_ids[mismatches], positions[mismatches])
    mismatches = np.flatnonzero(
        queries.letters[query_offsets + length_diff[pair_ids]] != letters
    )
    np.minimum.at(
        suffix_len,
        pair_ids[mismatches],
        lengths[pair_ids[mismatches]] - 1 - positions[mismatches],
    )
    covered_len = prefix_len + suffix_len
    is_one_edit = np.where(
        length_diff > 0, covered_len >= lengths, covered_len == lengths - 1
    )
    return is_one_edit & ((prefix_len >= lengths // 2) == (half == _HEAD))
