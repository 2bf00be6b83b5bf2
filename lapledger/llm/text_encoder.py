"""Batch text encoding with a ``tokenizers`` tokenizer, caching token ids for repeated words."""

import re
from collections.abc import Iterable
from operator import attrgetter
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapledger.llm.arrays import flatten_bytes, flatten_lists, to_lists, to_strings
from lapledger.llm.words import WordCache, split_words

# Latin-1 letters, which are unchanged by normalization and have one-to-one lowercase mappings.
_LATIN_WORD_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
# Punctuation that cannot start a contraction or a special token.
_PUNCTUATION_CHARS = punctuation.replace("'", "").replace("<", "")
_PROBE_TEXT = "The quick, BROWN  fox.\nÜber Straße voilà. Él día it's 42%\tdone?!) sí."

# Byte-level tokenizers map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE_BYTES.index(b) if b in _UNPRINTABLE_BYTES else b
    for b in range(256)
]


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, f"^{pattern}$").to_numpy(
        zero_copy_only=False
    )


def _to_id_lists(rows: Iterable[Iterable[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return to_lists(np.array(ids, np.int32), np.array(offsets))


class TextEncoder:
    """Encode each text as token ids, without special tokens, and append ``end_id``.

    A byte-level tokenizer that lowercases and drops whitespace encodes a word the same way in any
    context, so each distinct word is encoded only once, which is about ten times as fast. Other
    tokenizers are detected with a probe text and fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = WordCache()
        self.works_by_word = self._by_word(pa.array([_PROBE_TEXT])) == self._whole(
            pa.array([_PROBE_TEXT])
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(
            self._by_word(texts) if self.works_by_word else self._whole(texts)
        )
        ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], self._end_id)
        return to_lists(ids_with_eos, offsets + np.arange(len(offsets)))

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        texts = texts.fill_null("").to_pylist()
        return _to_id_lists(
            encode(text, add_special_tokens=False).ids for text in texts
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        dict_encoded = words.strings().dictionary_encode()
        unique_words = dict_encoded.dictionary
        # Split "Word?!" into "word" and "?!". Words that don't match stay intact, paired with "".
        is_latin_word = _matches(
            unique_words, f"{_LATIN_WORD_PATTERN}[{re.escape(_PUNCTUATION_CHARS)}]*"
        )
        data, word_offsets = flatten_bytes(unique_words)
        stem_ends = (
            word_offsets[:-1]
            + pc.binary_length(
                pc.ascii_rtrim(unique_words, _PUNCTUATION_CHARS)
            ).to_numpy()
        )
        piece_offsets = word_offsets.repeat(2)[:-1]
        piece_offsets[1::2] = np.where(is_latin_word, stem_ends, word_offsets[1:])
        pieces = to_strings(data, piece_offsets)
        pieces = pc.if_else(is_latin_word.repeat(2), pc.utf8_lower(pieces), pieces)
        ids, offsets = flatten_lists(self._cache.apply(self._encode_pieces, pieces))
        ids, offsets = flatten_lists(
            to_lists(ids, offsets[::2]).take(dict_encoded.indices)
        )
        return to_lists(ids, offsets[words.bounds])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # Pieces made up only of lowercase letters can skip normalization and pre-tokenization.
        is_latin_word = _matches(pieces, _LATIN_WORD_PATTERN)
        joined = "/".join(pieces.filter(is_latin_word).to_numpy(zero_copy_only=False))
        byte_level_words = (
            joined.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT).split("/")
        )
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        latin_ids = _to_id_lists(
            map(get_id, tokenize(word)) for word in byte_level_words if word
        )
        all_ids = pa.concat_arrays(
            [latin_ids, self._whole(pieces.filter(~is_latin_word))]
        )
        return all_ids.take(np.argsort(np.argsort(~is_latin_word, kind="stable")))
