"""Byte-level BPE implemented in SQL and run by an embedded DuckDB inside each Spark task.

Each word starts as one row per byte. A recursive query joins adjacent tokens to the merge table
and merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins
token ids to their bytes and concatenates them in order. No shuffle is required.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from lapledger.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    matrix_to_lists,
    concat_ranges,
    offsets_to_row_indices,
    to_binary,
    to_lists,
    to_strings,
    to_struct,
)
from lapledger.llm.batches import make_arrow_udf
from lapledger.llm.words import WordCache, is_space

# The pre-tokenization pattern expected by GPT-2-family rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DUCKDB_SETTINGS = {"threads": 1, "temp_directory": ""}
_LONG_WORD_THRESHOLD = 64

# One row per token: its byte range in the word, its id and the next token's id. A merge drops the
# left row and extends the right row to the left row's start. A token's id is also its rank.
_MERGE_LEFTMOST_SQL = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, final) AS (
    SELECT word, start, start + 1, id, next_id, false FROM word_bytes
    UNION ALL
    SELECT t.word,
           if(t.start = best.stop, best.start, t.start),
           t.stop,
           if(t.start = best.stop, best.id, t.id),
           if(t.stop = best.start, best.id, t.next_id),
           best.word IS NULL
    FROM tokens t
    LEFT JOIN (
        SELECT word, min(merged) AS id, arg_min(start, turn) AS start, arg_min(stop, turn) AS stop
        FROM (
            SELECT word, start, stop, merged, merged * 4294967296 + start AS turn
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT final
        )
        GROUP BY word
    ) best USING (word)
    WHERE NOT t.final AND t.start IS DISTINCT FROM best.start
)
SELECT word, id FROM tokens WHERE final ORDER BY word, start
"""

# One merge per iteration is quadratic in word length. This query produces the same tokens but
# batches the leftmost merge with those that would immediately follow it: all pairs of the same
# rank (every other one where they overlap), unless a new token forms a lower-rank pair.
_MERGE_IN_PASSES_SQL = """
WITH RECURSIVE tokens(word, start, id, final) AS (
    SELECT word, start, id, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, id, row_number() OVER along AS place, lag(id) OVER along AS before,
                   lead(id) OVER along AS next_id, lead(id, 2) OVER along AS after
            FROM tokens
            WHERE NOT final
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), lowest AS (
            SELECT word, place, merged, before, after
            FROM pairs JOIN merges USING (id, next_id)
            QUALIFY merged = min(merged) OVER (PARTITION BY word)
        ), new_pairs AS (
            SELECT word, merged AS rank, unnest([before, merged, merged]) AS id,
                   unnest([merged, merged, after]) AS next_id
            FROM lowest
        ), contracted AS (
            SELECT word, place, merged
            FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY place) AS nth FROM lowest)
            WHERE nth = 1 OR word NOT IN (
                SELECT word FROM new_pairs JOIN merges USING (id, next_id) WHERE merged < rank
            )
            QUALIFY (place - min(place) OVER (PARTITION BY word, place - nth)) % 2 = 0
        )
        SELECT word, start, coalesce(merged, id), word NOT IN (SELECT word FROM contracted)
        FROM pairs
        ANTI JOIN (SELECT word, place + 1 AS place FROM contracted) absorbed USING (word, place)
        LEFT JOIN contracted USING (word, place)
    )
)
SELECT word, id FROM tokens WHERE final ORDER BY word, start
"""

# Bytes are represented as Latin-1 text, one character each, because string_agg only accepts text.
_CONCAT_TOKENS_SQL = """
SELECT text, string_agg(piece, '' ORDER BY place)
FROM text_ids JOIN pieces USING (id)
GROUP BY text
"""


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token."""
    pairs = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
    return pa.table({"id": left, "next_id": right, "merged": merged})


def _build_vocabulary_table(ranks: Mapping[bytes, int]) -> pa.Table:
    ids = np.fromiter(ranks.values(), np.int32)
    pieces = [token.decode("latin-1") for token in ranks]
    return pa.table({"id": ids, "token": list(ranks), "piece": pieces})


class _Encoder:
    """Per-task BPE encoder that holds the merge table and a cache of encoded words."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._tokens = vocabulary["token"].combine_chunks()
        self._ids = vocabulary["id"].to_numpy()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = self._ids[pc.index_in(single_bytes, self._tokens)]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._may_end_a_space = np.zeros(256, bool)
        for space in regex.findall(r"\s", "".join(map(chr, range(0x3001)))):
            self._may_end_a_space[space.encode()[-1]] = True
        self._database = duckdb.connect(config=_DUCKDB_SETTINGS)
        self._database.from_arrow(merges).create("merges")
        self._cache = WordCache()

    def __call__(self, texts: pa.Array) -> pa.Array:
        # A pattern match never crosses from non-whitespace to whitespace or from a letter to a
        # non-letter. Split at those boundaries first to pre-tokenize each distinct chunk only once.
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space(data[1:]) & ~self._may_end_a_space[data[:-1]]
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_strings(data, chunk_offsets).dictionary_encode()
        words, word_offsets = flatten_lists(self._matches(chunks.dictionary))
        ids, offsets = flatten_lists(self._cache.apply(self._encode_words, words))
        ids, offsets = flatten_lists(
            to_lists(ids, offsets[word_offsets]).take(chunks.indices)
        )
        return to_lists(ids, offsets[np.searchsorted(chunk_offsets, text_offsets)])

    def _matches(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize each chunk. Most chunks are a run of letters, which is a single match."""
        needs_split = pc.invert(pc.match_substring_regex(chunks, r"^ ?\p{L}+$"))
        matches = list(
            map(self._split, chunks.filter(needs_split).to_numpy(zero_copy_only=False))
        )
        indices = np.arange(len(chunks))
        indices[pc.indices_nonzero(needs_split)] = len(chunks) + np.arange(len(matches))
        unsplit = to_lists(chunks, np.arange(len(chunks) + 1))
        return pa.concat_arrays([unsplit, pa.array(matches, unsplit.type)]).take(
            indices
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.binary())
        vocab_indices = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        out_of_vocab = np.flatnonzero(vocab_indices < 0)
        segments, segment_offsets = self._cut_long_words(words.take(out_of_vocab))
        is_long = pc.binary_length(segments).to_numpy() > _LONG_WORD_THRESHOLD
        merge_results = [
            self._contract(_MERGE_LEFTMOST_SQL, segments, np.flatnonzero(~is_long)),
            self._contract(_MERGE_IN_PASSES_SQL, segments, np.flatnonzero(is_long)),
        ]
        segment_indices, ids = map(np.concatenate, zip(*merge_results))
        offsets = lengths_to_offsets(
            np.bincount(segment_indices, minlength=len(segments))
        )[segment_offsets]
        merged_ids = to_lists(ids[np.argsort(segment_indices, kind="stable")], offsets)
        single_token_ids = matrix_to_lists(self._ids[vocab_indices[in_vocab], None])
        order = np.argsort(np.concatenate([in_vocab, out_of_vocab]), kind="stable")
        return pa.concat_arrays([single_token_ids, merged_ids]).take(order)

    def _cut_long_words(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return independently encodable segments and each word's offsets into them."""
        data, word_offsets = flatten_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_offsets] = True
        for i in np.flatnonzero(np.diff(word_offsets) > _LONG_WORD_THRESHOLD):
            is_boundary[
                word_offsets[i] + np.fromiter(self._seams(words[i].as_py()), np.int64)
            ] = True
        split_points = np.flatnonzero(is_boundary)
        return to_binary(data, split_points), np.searchsorted(
            split_points, word_offsets
        )

    def _seams(self, word: bytes) -> Iterator[int]:
        """Yield safe split points: byte offsets that no token spans, so no merge can cross them."""
        max_stop = 0
        for start in range(len(word)):
            if start >= max_stop:
                yield start
            stop = start + 2
            while stop <= len(word) and (prefix := word[start:stop]) in self._is_token:
                if self._is_token[prefix]:
                    max_stop = max(max_stop, stop)
                stop += 1

    @cached_property
    def _is_token(self) -> dict[bytes, bool]:
        """A mapping from each token prefix to whether it is itself a complete token."""
        tokens = self._tokens.to_pylist()
        prefixes = (
            token[:length] for token in tokens for length in range(2, len(token))
        )
        return dict.fromkeys(prefixes, False) | dict.fromkeys(tokens, True)

    def _contract(
        self, query: str, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the selected words and return each token's word index and id."""
        if not len(word_indices):
            return word_indices, self._ids[:0]
        data, offsets = flatten_bytes(words.take(word_indices))
        ids = self._byte_ids[data]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        columns = {
            "word": word_indices.astype(np.int32)[offsets_to_row_indices(offsets)],
            "start": concat_ranges(0, np.diff(offsets)).astype(np.int32),
            "id": ids,
            "next_id": next_ids,
        }
        result = (
            self._database.register("word_bytes", pa.table(columns))
            .execute(query)
            .fetchnumpy()
        )
        return result["word"], result["id"]


class _Decoder:
    """Per-task BPE decoder that holds a lookup table from token id to bytes."""

    def __init__(self, vocabulary: pa.Table):
        self._database = duckdb.connect(config=_DUCKDB_SETTINGS)
        self._database.from_arrow(vocabulary.select(["id", "piece"])).create("pieces")

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        text_indices = offsets_to_row_indices(offsets).astype(np.int32)
        id_table = pa.table(
            {
                "text": text_indices,
                "place": np.arange(len(ids), dtype=np.int32),
                "id": ids,
            }
        )
        text_by_index = dict(
            self._database.register("text_ids", id_table)
            .execute(_CONCAT_TOKENS_SQL)
            .fetchall()
        )
        decoded = [
            text_by_index.get(i, "").encode("latin-1") for i in range(len(id_lists))
        ]
        return pa.array(decoded, pa.binary())


class BytePairCodec:
    """Column functions for BPE encoding and decoding. The ranks must include all 256 bytes.

    Each function maps a single column row by row, so extra columns, duplicate rows and empty
    DataFrames need no special handling: ``docs.withColumn("ids", codec.encode("text"))``.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the ranks must include every single byte")
        self._tables = spark.sparkContext.broadcast(
            (_build_vocabulary_table(ranks), _build_merge_table(ranks))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text produces an empty array.

        Each ``SPLIT_PATTERN`` match is encoded independently, and a match that is in the vocabulary
        is emitted as a single token. There are no special tokens.
        """
        tables = self._tables
        return make_arrow_udf(lambda: _Encoder(*tables.value), "array<int>", 2 << 20)(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null arrays, null ids and unknown ids produce no bytes."""
        tables = self._tables
        return make_arrow_udf(lambda: _Decoder(tables.value[0]), "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF pass, returning a struct of ``ids`` and ``decoded``."""
        tables = self._tables

        def setup() -> Callable[[pa.Array], pa.Array]:
            encode = _Encoder(*tables.value)
            decode = _Decoder(tables.value[0])
            return lambda texts: to_struct(
                ids=(ids := encode(texts)), decoded=decode(ids)
            )

        return make_arrow_udf(setup, "ids array<int>, decoded binary", 2 << 20)(text)
