"""Vectorized word splitting and fingerprinting for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replaylake.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def extend_fingerprints(
    sequence_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the fingerprint of each word sequence after appending one more word."""
    return mix64(sequence_hashes * GOLDEN_RATIO_64 + word_hashes)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into one byte buffer.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on the ``separators`` bytes, which must include the space character."""
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        boundaries = np.flatnonzero(
            np.diff(byte_lookup_table(separators).take(data), prepend=True)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            np.append(data, np.zeros(8, np.uint8)),
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the distinct words as a single text, and the inverse index that maps each word to its entry."""
        dict_encoded = pa.array(self.fingerprints()).dictionary_encode()
        inverse = dict_encoded.indices.to_numpy()
        word_indices = np.empty(len(dict_encoded.dictionary), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        return (
            Words(
                self.data,
                self.starts[word_indices],
                self.ends[word_indices],
                np.array([0, len(word_indices)]),
            ),
            inverse,
        )

    def fingerprints(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_chunks)
            offsets = 8 * (positions_within_runs(extra_chunks) + 1)
            chunks = (
                uint64_view[self.starts[word_idx] + offsets]
                & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                extend_fingerprints(offsets.view(np.uint64), chunks),
                lengths_to_offsets(extra_chunks)[:-1],
            )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def count_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (text index, value) pair and its frequency, given values concatenated in text order."""
    dict_encoded = pa.array(values).dictionary_encode()
    cardinality = max(len(dict_encoded.dictionary), 1)
    pair_keys = (
        np.repeat(np.arange(len(counts)) * cardinality, counts)
        + dict_encoded.indices.to_numpy()
    )
    pair_keys, occurrences = np.unique(pair_keys, return_counts=True)
    return (
        pair_keys // cardinality,
        dict_encoded.dictionary.to_numpy()[pair_keys % cardinality],
        occurrences,
    )
