"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Similarity is measured by shared subsequences, with word boundary markers counted as characters.
A subsequence may skip characters, with a decay factor applied per skip, so "idxiot" still contains
most of the features of "idiot".
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.arrays import concat_ranges, slices_by_weight

# Hash width in bits and the two odd multipliers used for feature hashing of subsequences.
_FEATURE_BITS = 22
_STEP_FACTOR = np.uint32(0x9E3779B1)
_FINAL_FACTOR = np.uint32(0x85EBCA77)
_BATCH_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of ``length`` characters with up to ``max_skips`` skips.

    Each skip multiplies the weight by ``decay``. Feature vectors are L2-normalized assuming that no
    subsequence occurs twice in a word.
    """

    length: int = 5
    max_skips: int = 2
    decay: float = 0.8

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of spans as word indices, weights and a row of hashes per skip pattern."""
        sizes = pc.utf8_length(words).to_numpy() + 2
        for batch in slices_by_weight(sizes, _BATCH_CHARACTERS):
            delimited = f"^{'$^'.join(words[batch].to_numpy(zero_copy_only=False))}$"
            code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
            word_ids = np.repeat(np.arange(batch.stop - batch.start), sizes[batch])
            scales = self._scales(sizes[batch])
            for skips in range(self.max_skips + 1):
                last_offset = self.length + skips - 1
                starts = np.flatnonzero(
                    word_ids[:-last_offset] == word_ids[last_offset:]
                )
                columns = [
                    code_points[starts + offset] for offset in range(last_offset + 1)
                ]
                inner_combos = combinations(columns[1:-1], self.length - 2)
                features = np.array(
                    [_hash([columns[0], *c, columns[-1]]) for c in inner_combos]
                )
                weights = self.decay**skips * scales[word_ids[starts]]
                yield batch.start + word_ids[starts], weights, features

    def _scales(self, sizes: np.ndarray) -> np.ndarray:
        squared_norms = sum(
            np.maximum(sizes - self.length - skips + 1, 0)
            * comb(self.length + skips - 2, skips)
            * self.decay ** (2 * skips)
            for skips in range(self.max_skips + 1)
        )
        return np.maximum(squared_norms, 1) ** -0.5


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros_like(columns[0])
    for column in columns:
        hashes = (hashes + column) * _STEP_FACTOR
    return (hashes ^ (hashes >> 15)) * _FINAL_FACTOR >> (32 - _FEATURE_BITS)


class LandmarkIndex:
    """An inverted index from subsequences to a few landmark words, for bulk similarity lookups."""

    def __init__(self, words: list[str], kernel: SubsequenceKernel):
        self._size, self._kernel = len(words), kernel
        batches = (
            np.broadcast_arrays(*batch) for batch in kernel.occurrences(pa.array(words))
        )
        ids, weights, features = (
            np.concatenate(arrays, axis=None) for arrays in zip(*batches)
        )
        order = np.argsort(features)
        self._owners = ids[order]
        self._weights = weights[order]
        self._features = features[order]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        is_indexed = np.zeros(1 << _FEATURE_BITS, bool)
        matrix = np.zeros(len(words) * self._size)
        is_indexed[self._features] = True
        for word_ids, weights, features in self._kernel.occurrences(words):
            patterns, spans = np.nonzero(is_indexed[features])
            starts = np.searchsorted(self._features, features[patterns, spans])
            counts = (
                np.searchsorted(self._features, features[patterns, spans], "right")
                - starts
            )
            matches = concat_ranges(starts, counts)
            spans = spans.repeat(counts)
            flat_indices = word_ids[spans] * self._size + self._owners[matches]
            np.add.at(matrix, flat_indices, weights[spans] * self._weights[matches])
        return matrix.reshape(len(words), self._size).astype(np.float32)

    def weighted_sum(self, coefficients: np.ndarray) -> Callable[[pa.Array], pa.Array]:
        """Return a function that computes ``similarities(words) @ coefficients``.

        Its cost is independent of the number of landmarks.
        """
        coefs = self._weights * coefficients[self._owners]
        coefs = np.bincount(self._features, coefs, 1 << _FEATURE_BITS).astype(
            np.float32
        )

        def score_words(words: pa.Array) -> pa.Array:
            scores = np.zeros(len(words))
            for word_ids, weights, features in self._kernel.occurrences(words):
                np.add.at(scores, word_ids, weights * coefs.take(features).sum(axis=0))
            return pa.array(scores)

        return score_words
