"""Sentence splitting and word normalization that undo simple text obfuscation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.arrays import (
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
    to_strings,
)
from lapledger.llm.words import split_words

MAX_SENTENCE_WORDS = 32


class Sentences(NamedTuple):
    """Unnormalized words, with word offsets per sentence and sentence offsets per text."""

    words: pa.Array
    word_bounds: np.ndarray
    bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks and after ``.``, ``!`` and ``?``, chunking long sentences.

    Three or more consecutive single characters are merged into one word to undo letter spacing.
    """
    words = split_words(texts)
    n_words = len(words.starts)
    lengths = words.stops - words.starts
    last_bytes = words.data[words.stops - 1]
    is_line_start = np.zeros(n_words + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_line_start[words.bounds] = True
    is_sentence_start = is_line_start.copy()
    is_sentence_start[1:] |= np.isin(last_bytes, list(b".!?"))

    is_multibyte = words.data[words.starts] >= 0xC0
    has_punct = np.isin(last_bytes, list(b".,!?"))
    is_single_char = lengths <= 1 + is_multibyte.astype(np.int8) + has_punct
    is_continuation = np.zeros(n_words + 1, bool)
    is_continuation[1:-1] = (
        is_single_char[:-1] & is_single_char[1:] & ~is_line_start[1:-1]
    )
    is_continuation[1:-1] &= is_continuation[:-2] | is_continuation[2:]
    word_starts = np.flatnonzero(~is_continuation)
    word_bytes, byte_offsets = flatten_bytes(words.strings())

    starts = np.flatnonzero(is_sentence_start[word_starts])
    n_chunks = -(-np.diff(starts) // MAX_SENTENCE_WORDS)
    starts = np.repeat(starts[:-1], n_chunks) + MAX_SENTENCE_WORDS * concat_ranges(
        0, n_chunks
    )
    word_offsets = np.append(starts, len(word_starts) - 1)
    offsets = np.searchsorted(word_offsets, np.searchsorted(word_starts, words.bounds))
    return Sentences(
        to_strings(word_bytes, byte_offsets[word_starts]), word_offsets, offsets
    )


def normalize_words(words: pa.Array) -> pa.DictionaryArray:
    """Lowercase words and strip punctuation, returning a dictionary-encoded array."""
    encoded = words.dictionary_encode()
    stripped = pc.replace_substring_regex(
        encoded.dictionary, r"[^\p{L}\p{M}\p{N}]+", ""
    )
    return pa.DictionaryArray.from_arrays(encoded.indices, pc.utf8_lower(stripped))


def build_word_sets(
    words: pa.Array, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return each sentence's distinct normalized words, in first-seen order, and their offsets."""
    normalized = normalize_words(words)
    encoded = normalized.dictionary.dictionary_encode().take(normalized.indices)
    dedup_keys = offsets_to_row_indices(offsets) << 32 | encoded.indices.to_numpy()
    first_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    return encoded.take(first_indices), np.searchsorted(first_indices, offsets)
