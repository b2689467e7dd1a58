"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007). Shards are built and sized independently.

Each count is quantised to its bit length, and its key is inserted once per level up to that length. A lookup probes
successive levels until the first miss, so underestimates are bounded by the quantisation error and the probability
of an overestimate decays geometrically. All bits of an entry share one 64-bit block, so a probe is one memory access.
"""

import numpy as np

from replaylake.llm.batches import positions_within_runs
from replaylake.llm.words import extend_fingerprints

_BITS_SET_PER_ENTRY = 4
_MAX_LEVEL = 63

# Midpoint of the count range that each level represents.
_EXPECTED_COUNT = np.append(0, 1.5 * 2.0 ** np.arange(_MAX_LEVEL) - 0.5)


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys are grouped by shard."""
    return _scale_to_range(keys, np.uint64(num_shards))


def build_shard(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's 64-bit blocks from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    hashes = extend_fingerprints(
        np.repeat(keys, levels), positions_within_runs(levels).view(np.uint64)
    )
    blocks = np.zeros(len(hashes) * bits_per_entry // 64 + 1, np.uint64)
    np.bitwise_or.at(
        blocks, _scale_to_range(hashes, np.uint64(len(blocks))), _bit_masks(hashes)
    )
    return blocks


def lookup_levels(
    keys: np.ndarray, shard_ids: np.ndarray, blocks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each key's quantised count, or 0 if absent. ``blocks`` holds all shards, concatenated at ``offsets``."""
    shard_starts = offsets[shard_ids]
    shard_sizes = np.diff(offsets).view(np.uint64)[shard_ids]
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(_MAX_LEVEL):
        hashes = extend_fingerprints(keys[active], np.uint64(level))
        masks = _bit_masks(hashes)
        active = active[
            blocks[shard_starts[active] + _scale_to_range(hashes, shard_sizes[active])]
            & masks
            == masks
        ]
        if not len(active):
            break
        levels[active] = level + 1
    return levels


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    return _EXPECTED_COUNT[levels]


def _scale_to_range(hashes: np.ndarray, size) -> np.ndarray:
    return ((hashes >> 32) * size >> 32).view(np.int64)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return masks
