"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from lapledger.llm.arrays import (
    lengths_to_offsets,
    matrix_to_lists,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
    to_binary,
    to_struct,
)
from lapledger.llm.hashing import combine_hashes, hash_ngrams, random_uint64, mix64
from lapledger.llm.words import split_words

SKETCH_SCHEMA = (
    "n_shingles long, set_key binary, bands array<long>, signature array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """How texts are sketched and when two of them are near duplicates.

    ``n_minima`` hash functions each give a set's least shingle. Every ``band_size`` minima make a
    band, and sets that agree on a band become candidates. The low ``bits`` of all minima are packed
    into the signature. With the defaults, that takes 64 bytes, and a pair exactly at the threshold
    shares no band or fails ``cutoff`` about twice in a million times.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    n_minima: int = 256
    band_size: int = 5
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.n_minima * self.bits % 64:
            raise ValueError(
                "keep 1, 2, 4 or 8 bits per minimum, and a multiple of 64 in all"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ascending hashes of each text's distinct shingles, and their bounds.

        A to Z count as lower case. A text with too few words has them all as its one shingle.
        """
        words = split_words(texts)
        hashes = words.hashes(fold_case=True)
        n_words = np.diff(words.bounds)
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        bounds = lengths_to_offsets(counts)
        shingles = np.empty(bounds[-1], np.uint64)
        for width in np.unique(widths[widths > 0]).tolist():
            rows = widths == width
            grams = hash_ngrams(hashes[np.repeat(rows, n_words)], width)
            starts = concat_ranges(lengths_to_offsets(n_words[rows])[:-1], counts[rows])
            shingles[np.repeat(rows, counts)] = grams[starts]
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        distinct = find_run_offsets(shingles, offsets_to_row_indices(bounds))[:-1]
        return shingles[distinct], np.searchsorted(distinct, bounds)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """``SKETCH_COLUMNS``: each set's size, a 128-bit digest of it, its bands and signature."""
        shingles, bounds = self.shingle_sets(texts)
        minima = self._minima(shingles, bounds)
        n_bands = self.n_minima // self.band_size
        bands = random_uint64(n_bands, self.seed)
        for row in range(self.band_size):
            bands = combine_hashes(
                bands, minima[:, row * n_bands : (row + 1) * n_bands]
            )
        low_bits = (minima & ((1 << self.bits) - 1)).reshape(
            len(texts), -1, 64 // self.bits
        )
        signatures = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=2
        )
        digests = np.column_stack(
            [row_sums(h, bounds) for h in (shingles, mix64(shingles))]
        )
        return to_struct(
            n_shingles=np.diff(bounds),
            set_key=to_binary(digests, np.arange(len(bounds))),
            bands=matrix_to_lists(bands.view(np.int64)),
            signature=matrix_to_lists(signatures.view(np.int64)),
        )

    def _minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each set's minimum under each permutation, hashed so that its low bits are uniform."""
        filled = np.flatnonzero(np.diff(bounds))
        # Odd factors permute the odd 32-bit integers, and leave none of them in place.
        values = shingles.astype(np.uint32) | 1
        starts = bounds[filled]
        factors = random_uint64(self.n_minima, self.seed).astype(np.uint32) | 1
        minima = np.zeros((len(bounds) - 1, self.n_minima), np.uint64)
        permuted = np.empty_like(values)
        for column, factor in enumerate(factors):
            np.multiply(values, factor, out=permuted)
            minima[filled, column] = np.minimum.reduceat(permuted, starts)
        return mix64(minima)

    @property
    def cutoff(self) -> float:
        """The estimate that lies five standard deviations below the threshold."""
        threshold = self.threshold_percent / 100
        chance = 2.0**-self.bits
        agreeing = threshold + (1 - threshold) * chance
        return threshold - 5 * sqrt(agreeing * (1 - agreeing) / self.n_minima) / (
            1 - chance
        )

    @property
    def _lowest_bits(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.bits))

    def _corrected(self, n_different: np.ndarray | Column) -> np.ndarray | Column:
        """Similarity, given that different minima agree on their low bits by chance."""
        return 1 - n_different / (self.n_minima * (1 - 2.0**-self.bits))

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The estimated Jaccard similarity of each pair of rows of two signature matrices."""
        different = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            different |= different >> (1 << step)
        return self._corrected(
            np.bitwise_count(different & self._lowest_bits).sum(axis=1)
        )

    def estimate_column(self, left: Column | str, right: Column | str) -> Column:
        """``estimate`` for two signature columns."""
        mask = lit(np.uint64(self._lowest_bits).view(np.int64).item())

        def count(a: Column, b: Column) -> Column:
            different = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                different = different.bitwiseOR(
                    shiftrightunsigned(different, 1 << step)
                )
            return bit_count(different.bitwiseAND(mask))

        counts = zip_with(left, right, count)
        return self._corrected(aggregate(counts, lit(0), lambda total, n: total + n))

    def are_similar(self, n_shared: np.ndarray, n_together: np.ndarray) -> np.ndarray:
        """The exact test, from the size of the intersection and the sum of both sets' sizes."""
        return 100 * n_shared >= self.threshold_percent * (n_together - n_shared)
