import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lapledger.llm import near_duplicates
from lapledger.llm.arrays import lists_to_matrix
from lapledger.llm.near_duplicates import find_near_duplicate_groups
from lapledger.llm.signatures import MinHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.rows import in_order, collect_sorted_rows, sort_rows


def get_shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def make_word_sequence(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def apply_random_edits(rng, text, n_edits):
    words = words_of(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(spark, rows, **options):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(sets_with_id, 2)
        if x and 175 * len(x & y) >= 75 * (len(x) + len(y))
    ]
    roots = find_connected_components(dict(sets_with_id), edges) | {None: None}
    docs = with_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs, **options)
    ) == sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate (doc_id, text) rows with similarities above and below the threshold.

    Includes edited copies, a chain of overlapping texts, and texts with a common prefix.
    """
    rng = random.Random(seed)
    originals = [generate_text(rng, 120) for _ in range(4)]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in originals
        for _ in range(40)
    ]
    texts += [make_word_sequence(8 * n, 8 * n + 100) for n in range(30)]
    texts += [
        f"{originals[0]} {generate_text(rng, rng.randint(10, 80))}" for _ in range(40)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    at_threshold = [make_word_sequence(5000, 5000 + n) for n in (104, 79)]
    below_threshold = [make_word_sequence(6000, 6000 + n) for n in (104, 78)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 99),
        "la " * 99,
    ]
    rows = [
        *generate_near_duplicates(1),
        *enumerate([*texts, *at_threshold, *below_threshold], 2000),
    ]
    rows += [rows[0], (None, rows[0][1]), (rows[1][0], "one"), (-4, rows[-1][1])]
    assert_matches_brute_force(spark, rows)


def test_tiled_comparison_finds_all_groups_without_head_links(spark, monkeypatch):
    def stub_head_links(members_df, *_):
        return members_df.select("doc_id", "head").limit(0)

    monkeypatch.setattr(near_duplicates, "_head_links", stub_head_links)
    assert_matches_brute_force(spark, generate_near_duplicates(2), block_shingles=7000)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_unbiased_and_pairs_at_the_threshold_are_candidates(spark, bits):
    minhash = MinHash(bits=bits)
    left, right = (
        minhash.sketch(
            pa.array(
                [make_word_sequence(1000 * n, 1000 * n + length) for n in range(500)]
            )
        )
        for length in (104, 79)
    )
    a, b = (lists_to_matrix(sketch.field("signature")) for sketch in (left, right))
    estimates = minhash.estimate(a, b)
    assert a.nbytes == 500 * 256 * bits // 8
    assert (
        estimates.mean() == pytest.approx(0.75, abs=0.01)
        and estimates.min() >= minhash.cutoff
    )
    assert estimates.std() == pytest.approx((0.75 - minhash.cutoff) / 5, rel=0.15)
    assert minhash.estimate(a, np.roll(a, 1, axis=0)).mean() == pytest.approx(
        0, abs=0.01
    )

    shared_bands = lists_to_matrix(left.field("bands")) == lists_to_matrix(
        right.field("bands")
    )
    assert shared_bands.any(axis=1).all()
    assert shared_bands.mean() == pytest.approx(0.75**5, abs=0.01)

    pairs_df = table(spark, zip(a.tolist(), b.tolist()), "a array<long>, b array<long>")
    assert in_order(pairs_df.select(minhash.estimate_column("a", "b"))) == list(
        zip(estimates)
    )
