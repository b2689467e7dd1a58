"""Batch tokenization with a ``tokenizers`` vocabulary file, caching the token IDs of each distinct word."""

import os
import re
import string
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from replaylake.llm.batches import lengths_to_offsets, positions_within_runs
from replaylake.llm.words import Words, byte_lookup_table

_MAX_REMEMBERED_IDS = 20_000_000
_WORDS_PER_CALL = 200

_LETTERS = byte_lookup_table(string.ascii_lowercase.encode())
_STOPS = byte_lookup_table(b".,!?;:")
_PROBE = "The  QUICK fox's den,\tit'll be 42nd...\n\nÉté, İz; é. ́x a.b!'s (c) d 漢字, A.\r\n"


class Encoder:
    """Encodes texts to the same IDs as the underlying tokenizer, without special tokens.

    A tokenizer that uses an end-of-word suffix, lowercases and drops whitespace encodes each word independently of
    its context. For such tokenizers, per-word IDs are stored in ``cache``, a dict that may outlive the encoder; they
    are evicted when the cache is full. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cache: dict):
        if not cache:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache.update(tokenizer=tokenizer, words=_WordMemory.suiting(tokenizer))
        self._tokenizer = cache["tokenizer"]
        self._words = cache["words"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        return (
            self._words.encode(texts)
            if self._words
            else _encode_each(self._tokenizer, texts.to_pylist())
        )


def _encode_each(
    tokenizer: Tokenizer, texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


class _WordMemory:
    """A token ID cache that maps sorted word fingerprints to runs in a flat array of IDs."""

    def __init__(self, tokenizer: Tokenizer, end_suffix: str):
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        vocabulary = tokenizer.get_vocab()
        self._added_tokens = "|".join(
            re.escape(token.content.lower()) for token in added_tokens
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(end_suffix)
            ]
        ] = True
        self._forget()

    @classmethod
    def suiting(cls, tokenizer: Tokenizer) -> "_WordMemory | None":
        if not (end_suffix := getattr(tokenizer.model, "end_of_word_suffix", None)):
            return None
        cache = cls(tokenizer, end_suffix)
        is_compatible = np.array_equal(
            cache.encode(pa.array([_PROBE]))[0], _encode_each(tokenizer, [_PROBE])[0]
        )
        return cache if is_compatible else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._keys) > _MAX_REMEMBERED_IDS:
            self._forget()
        lowercased = pc.ascii_lower(texts)
        if self._added_tokens:
            # Added tokens are matched before lowercasing, so preserve the case of any text that may contain one.
            lowercased = pc.if_else(
                pc.match_substring_regex(lowercased, self._added_tokens),
                texts,
                lowercased,
            )
        words = _split_trailing_punctuation(Words.of(lowercased))
        dict_encoded = pa.array(words.fingerprints()).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        order = np.argsort(dict_encoded.dictionary.to_numpy())
        keys = dict_encoded.dictionary.to_numpy()[order]
        word_indices = np.empty(len(order), np.int64)
        word_indices[codes] = np.arange(len(codes))
        runs = np.empty_like(order)
        runs[order] = self._runs_of(keys, words, word_indices[order])
        starts = self._offsets[runs][codes]
        lengths = (self._offsets[runs + 1] - self._offsets[runs])[codes]
        ids = self._ids[np.repeat(starts, lengths) + positions_within_runs(lengths)]
        return ids, np.diff(lengths_to_offsets(lengths)[words.bounds])

    def _forget(self) -> None:
        # The maximum key is a sentinel that keeps every binary search in bounds.
        self._keys, self._runs = np.array(
            [np.iinfo(np.uint64).max], np.uint64
        ), np.zeros(1, np.int32)
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    def _runs_of(
        self, keys: np.ndarray, words: Words, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the run index of each sorted key, encoding and caching the corresponding word on a cache miss."""
        positions = np.searchsorted(self._keys, keys)
        runs = self._runs[positions]
        misses = np.flatnonzero(self._keys[positions] != keys)
        data = words.data.tobytes()
        spans = zip(
            words.starts[word_indices[misses]].tolist(),
            words.ends[word_indices[misses]].tolist(),
        )
        new_words = np.array([data[start:end].decode() for start, end in spans], object)
        is_alpha = np.fromiter(map(str.isalpha, new_words), bool, len(new_words))
        encoded = [
            *self._encode_plain(new_words[is_alpha]),
            _encode_each(self._tokenizer, new_words[~is_alpha]),
        ]
        ids, lengths = map(np.concatenate, zip(*encoded))
        runs[np.concatenate([misses[is_alpha], misses[~is_alpha]])] = (
            len(self._offsets) - 1 + np.arange(len(misses))
        )
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, ids)
        self._keys = np.insert(self._keys, positions[misses], keys[misses])
        self._runs = np.insert(self._runs, positions[misses], runs[misses])
        return runs

    def _encode_plain(
        self, words: np.ndarray
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Encode alphabetic words in batches, splitting the output at end-of-word tokens."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = _encode_each(self._tokenizer, [" ".join(batch)])
            ends = np.flatnonzero(self._ends_word[ids])
            yield (
                (ids, np.diff(ends, prepend=-1))
                if len(ends) == len(batch)
                else _encode_each(self._tokenizer, batch)
            )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split off a trailing punctuation mark that follows a letter, so that "end" and "end." share a cache entry."""
    punctuated = np.flatnonzero(
        _STOPS[words.data[words.ends - 1]] & _LETTERS[words.data[words.ends - 2]]
    )
    split_points = words.ends[punctuated] - 1
    starts = np.insert(words.starts, punctuated + 1, split_points)
    ends = np.insert(words.ends, punctuated, split_points)
    return Words(
        words.data,
        starts,
        ends,
        words.bounds + np.searchsorted(punctuated, words.bounds),
    )
