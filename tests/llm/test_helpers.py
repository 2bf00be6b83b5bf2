"""Tests for the array helpers and graph algorithms shared by several operators."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapledger.llm.batches import iter_slices
from lapledger.llm.components import connected_components, union_sets
from lapledger.llm.frames import with_global_position, working_tables
from lapledger.llm.hashing import hash_ngrams
from lapledger.llm.words import WordCache, normalize_whitespace, split_words, word_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    table,
    words_of,
)
from tests.rows import collect_sorted_rows

text_lists = st.lists(st.none() | st.text("ab\0é \n\x0b", max_size=90), max_size=6)


@settings(deadline=None, database=None)
@given(text_lists)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.strings().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    words = [
        "a" * before + "b" + "a" * after for before in range(70) for after in (0, 7, 80)
    ]
    assert len(set(split_words(pa.array(words)).hashes().tolist())) == len(words)


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=60), st.integers(1, 37))
def test_ngram_hashes_match_only_for_equal_ngrams(letters, n):
    hashes = hash_ngrams(
        split_words(pa.array([" ".join(letters)])).hashes(), n
    ).tolist()
    ngrams = [letters[start : start + n] for start in range(len(letters) - n + 1)]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_word_count_and_normalize_whitespace_match_regex(spark):
    actual = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", word_count("text"), normalize_whitespace("text")
    )
    word_lists = map(words_of, EDGE_CASE_TEXTS)
    assert collect_sorted_rows(actual) == [
        (n, len(words), " ".join(words)) for n, words in enumerate(word_lists)
    ]


def test_full_word_cache_computes_misses_without_evicting():
    cache, misses = WordCache(capacity=2), []

    def to_upper(words):
        misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    for batch in ("aba", "cbc", "ca", ""):
        actual = cache.apply(to_upper, pa.array(list(batch), pa.string()))
        assert actual.to_pylist() == list(batch.upper())
    assert misses == ["a", "b", "c", "c"]


def test_slices_are_bounded_and_keep_every_row():
    texts = ["x" * n for n in (10, 5000, 10, 400, 400, 400, 10)]
    parts = [
        part.to_pylist()
        for (part,) in iter_slices(pa.array([{"t": t} for t in texts]), 1000)
    ]
    assert sum(parts, []) == texts
    assert all(len("".join(part[:-1])) <= 1000 for part in parts)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, n) for n in range(200, 400)),
        (-5, -5),
        (-7, -6),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with working_tables(spark) as materialize:
        actual = dict(
            collect_sorted_rows(
                connected_components(table(spark, edges, "a long, b long"), materialize)
            )
        )
    assert actual == {node: root for node, root in expected.items() if node != root}

    roots = union_sets(np.arange(707), *(np.array(edges).T + 7)) - 7
    assert {node: roots[node + 7] for node in expected} == expected


def test_rows_are_numbered_across_partitions(spark):
    with working_tables(spark) as materialize:
        assert collect_sorted_rows(
            with_global_position(spark.range(500), [-col("id")], materialize)
        ) == [(n, 499 - n) for n in range(500)]
