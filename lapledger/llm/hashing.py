"""Fast, vectorized, non-cryptographic 64-bit hash functions for short inputs."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LONG_SPAN_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of values."""
    return mix64(first * _GOLDEN_RATIO_64 + np.asarray(second, np.uint64))


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across NumPy versions."""
    return combine_hashes(np.arange(1, count + 1, dtype=np.uint64), seed)


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte span, processing eight bytes at a time across all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    lengths = stops - starts

    def read_chunks(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        chunk_masks = masks.take(lengths[spans] - offset, mode="clip")
        return uint64_view[starts[spans] + offset] & chunk_masks

    hashes = combine_hashes(
        mix64(lengths.astype(np.uint64)), read_chunks(slice(None), 0)
    )
    spans = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        hashes[spans] = combine_hashes(hashes[spans], read_chunks(spans, offset))
        spans = spans[lengths[spans] > offset + 8]
    for span in spans:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : stops[span]])
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive hashes by doubling, in about log2(n) passes."""
    if n == 1:
        return hashes
    prefix_length = n - 1 if n % 2 else n // 2
    prefix_hashes = hash_ngrams(hashes, prefix_length)
    suffix_hashes = (hashes if n % 2 else prefix_hashes)[prefix_length:]
    return combine_hashes(prefix_hashes[: len(suffix_hashes)], suffix_hashes)
