import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm.substrings import find_repeats, remove_repeats
from lapledger.llm.suffix_tree import (
    find_full_depth_nodes,
    split_prefixes,
    build_suffix_paths,
)
from lapledger.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import collect_sorted_rows


def deduplicate_brute_force(texts, window):
    tokenized = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_by_doc):
        starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
        removed = {start + n for start in starts for n in range(window)}
        yield len(words), len(removed), [
            word for n, word in enumerate(words) if n not in removed
        ]


def assert_matches_brute_force(spark, ids, texts, window):
    docs = table(
        spark, zip(range(len(texts)), ids, texts), "nth long, doc_id long, text string"
    )
    deduplicated_df = remove_repeats(
        with_conflicting_columns(docs), window, group_size=2000
    )
    rows = collect_sorted_rows(
        deduplicated_df, "nth", "n_words", "n_removed", "text", "spans"
    )
    assert [
        (n_words, n_removed, words_of(text)) for _, n_words, n_removed, text, _ in rows
    ] == list(deduplicate_brute_force(texts, window))
    assert all(
        text == texts[index] for index, _, n_removed, text, _ in rows if not n_removed
    )
    assert {row[-1] for row in rows} == {"mine"}


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate, at_threshold, below_threshold, duplicate = (
        generate_text(rng, n) for n in (60, 35, 34, 200)
    )
    texts = [
        f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}"
        for _ in range(200)
    ]
    texts += [
        f"a{n} {shared} z{n}"
        for n in range(2)
        for shared in (at_threshold, below_threshold)
    ]
    texts += [
        duplicate,
        duplicate,
        duplicate.upper(),
        "la " * 35,
        "ha " * 36,
        "tick tock " * 3000,
    ]
    texts += [
        f"{generate_text(rng, 300_000)}\n{'  '.join(words_of(at_threshold))}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_brute_force(
        spark, [rng.choice([None, 0, 1, n]) for n in range(999)], texts, 35
    )


@pytest.mark.parametrize("window", [1, 9])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("abc", k=rng.randint(0, 150))) + f" {n}" for n in range(60)
    ]
    assert_matches_brute_force(spark, range(60), texts, window)


def test_repeated_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs = documents(spark, [" x\ta b c d\n\ny  z a b c ", "a b c d"])
    assert collect_sorted_rows(find_repeats(docs, 3), "doc_id", "spans") == [
        (0, [{"start": 1, "stop": 5}, {"start": 7, "stop": 10}]),
        (1, [{"start": 0, "stop": 4}]),
    ]
    assert collect_sorted_rows(remove_repeats(docs, 3)) == [
        (0, " x\ty  z ", 10, 7),
        (1, "", 4, 4),
    ]


@pytest.mark.parametrize("texts", [[], [None, "nothing repeats here"]])
def test_corpus_without_repeats_is_unchanged(spark, texts):
    docs = documents(spark, texts)
    assert collect_sorted_rows(
        remove_repeats(docs), "doc_id", "text"
    ) == collect_sorted_rows(docs)


def test_suffixes_share_full_depth_node_only_if_windows_are_equal():
    paths = build_suffix_paths(
        split_words(pa.array(["a b c d e x a b c d e y", "a b c d f"])), 5
    )
    assert (find_full_depth_nodes(paths) >= 0).nonzero()[0].tolist() == [0, 6]


def test_only_skewed_prefixes_are_extended():
    texts = ["the a b c d", "the e f g h", "rare a b c d", "rare e f g h"]
    paths = build_suffix_paths(split_words(pa.array(texts)), 5)
    prefixes, n_skewed = split_prefixes(paths, [paths[:1, 0]])
    assert n_skewed.tolist() == [1, 1, 0, 0]
    assert len(np.unique(prefixes[:2])) == 2 and len(np.unique(prefixes[2:])) == 1
