"""Word tokenization on ASCII whitespace (space, and tab through carriage return)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from lapledger.llm.arrays import lengths_to_offsets, flatten_bytes, to_strings
from lapledger.llm.hashing import hash_spans

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text. Return 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Return an empty string for null."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return coalesce(trim(regexp_replace(text, whitespace_pattern, " ")), lit(""))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """Tokenized texts as byte spans of ``data``. ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return one hash per word. ``fold_case`` lowercases ASCII letters before hashing."""
        data = self.data
        if fold_case:
            data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
        return hash_spans(data, self.starts, self.stops)

    def strings(self) -> pa.Array:
        return to_strings(
            self.data[~is_space(self.data)],
            lengths_to_offsets(self.stops - self.starts),
        )


def split_words(texts: pa.Array) -> Words:
    """Split a batch of texts into words with vectorized operations. Null texts have no words."""
    data, text_offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    follows_boundary = np.concatenate([[True], space_mask])
    precedes_boundary = np.concatenate([space_mask, [True]])
    follows_boundary[text_offsets] = precedes_boundary[text_offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~space_mask)
    stops = np.flatnonzero(precedes_boundary[1:] & ~space_mask) + 1
    return Words(data, starts, stops, np.searchsorted(starts, text_offsets))


class WordCache:
    """Memoizes the results of a single expensive per-word function.

    Caches up to the first ``capacity`` distinct words, which tend to include the frequent ones,
    within roughly ``max_bytes``. Results for uncached words are computed once per call.
    """

    def __init__(self, capacity: int = 500_000, max_bytes: int = 32 << 20):
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def apply(self, func: Callable[[pa.Array], pa.Array], words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        vocab = encoded.dictionary
        results = pa.concat_arrays([*self._results, func(vocab[n_cached:])])
        if (
            len(vocab) <= self._capacity
            and vocab.nbytes + results.nbytes <= self._max_bytes
        ):
            self._words, self._results = vocab, [results]
        return results.take(encoded.indices[n_cached:])
