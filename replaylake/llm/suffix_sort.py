"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for a single task's bucket of suffixes."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

SHALLOW_BYTES = 32
_DIGIT_BYTES = 8


def build_suffix_array(
    suffixes: Sequence[bytes], shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix indices in sorted order, and each one's longest common prefix (LCP) length with the previous.

    Multikey quicksort orders the first ``shallow_bytes``. Groups that are still tied probably share a much longer
    prefix, so they are sorted with a blind trie, which skips the common bytes.
    """
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1:
            order += group
        elif depth >= shallow_bytes:
            order += _blind_trie_sort(suffixes, group)
        else:
            digits = [suffixes[idx][depth : depth + _DIGIT_BYTES] for idx in group]
            pivot = sorted((digits[0], digits[len(digits) // 2], digits[-1]))[1]
            smaller, equal, larger = [], [], []
            for idx, digit in zip(group, digits):
                (
                    smaller if digit < pivot else larger if digit > pivot else equal
                ).append(idx)
            stack += [(larger, depth), (equal, depth + _DIGIT_BYTES), (smaller, depth)]
    lcp = [
        0,
        *(
            _common_prefix_length(suffixes[prev], suffixes[curr])
            for prev, curr in zip(order, order[1:])
        ),
    ]
    return np.array(order, np.int64), np.array(lcp[: len(order)], np.int64)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8


@dataclass
class _BlindTrieNode:
    """A leaf holds the indices of equal suffixes. An internal node stores only the depth where its children differ."""

    members: list[int]
    depth: int = -1
    children: dict = field(default_factory=dict)


def _blind_trie_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    root = _BlindTrieNode([group[0]])
    for idx in group[1:]:
        suffix, path = suffixes[idx], [root]
        while (node := path[-1]).children:
            path.append(
                node.children.get(suffix[node.depth : node.depth + 1])
                or next(iter(node.children.values()))
            )
        closest = suffixes[node.members[0]]
        if closest == suffix:
            node.members.append(idx)
            continue
        depth = _common_prefix_length(suffix, closest)
        branch_node = next(
            (ancestor for ancestor in path if ancestor.depth >= depth), node
        )
        if branch_node.depth != depth:
            subtree = _BlindTrieNode(
                branch_node.members, branch_node.depth, branch_node.children
            )
            branch_node.members, branch_node.depth, branch_node.children = (
                [],
                depth,
                {closest[depth : depth + 1]: subtree},
            )
        branch_node.children[suffix[depth : depth + 1]] = _BlindTrieNode([idx])
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order += node.members
        stack += [
            node.children[symbol] for symbol in sorted(node.children, reverse=True)
        ]
    return order
