import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm.knapsack import bounded_subset_sum, fit_budget
from lapledger.llm.mixing import mix_sources, repeat_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import collect_sorted_rows

SCHEMA = "doc_id long, source string, length long"


def get_totals_by_source(mixed_df):
    totals_df = mixed_df.groupBy("source", "source_size", "target").sum("taken")
    return {source: tuple(totals) for source, *totals in collect_sorted_rows(totals_df)}


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 200),
)
def test_bounded_subset_sum_finds_closest_sum(counts_by_length, budget):
    lengths, counts = (
        np.array(list(values), np.int64)
        for values in (counts_by_length, counts_by_length.values())
    )
    selected_counts = bounded_subset_sum(lengths, counts, budget)
    reachable_sums = {
        int(np.dot(choice, lengths)) for choice in product(*map(range, counts + 1))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    lengths = np.random.default_rng(1).permutation(np.arange(1, 3000))
    counts = 10**9 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, reserve=1 << 16)
    assert selected_counts @ lengths == budget
    np.testing.assert_allclose(selected_counts / counts, 1 / 3, atol=1e-3)


def test_targets_follow_weights_and_excess_is_redistributed(spark):
    counts_by_source = {"Z": 2, "a": 8, "é": 100, None: 10}
    rows = [
        (None, source, 10) for source, n in counts_by_source.items() for _ in range(n)
    ]
    rows += [(1, "a", None), (2, "a", 0), (3, "a", -4)]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, rows, SCHEMA)), "length", (5, 2, 1)
    )
    assert get_totals_by_source(mixed_df) == {
        "Z": (20, 60.0, 60),
        "a": (80, 240.0, 240),
        "é": (1000, 600.0, 600),
        None: (100, 300.0, 300),
    }
    assert (
        collect_sorted_rows(mixed_df.where("doc_id > 0"), "size", "copies", "kept")
        == [(0, 0, "mine")] * 3
    )
    assert mixed_df.count() == len(rows) and repeat_rows(mixed_df).count() == 120


def test_mix_meets_targets_and_depends_on_seed_but_not_row_order(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aaabc"), rng.choice([7, rng.randint(1, 900)]))
        for n in range(3000)
    ]

    def run_mix(rows, seed):
        docs = table(spark, rows, SCHEMA)
        mixed_df = mix_sources(
            docs, "length", {"a": 1, "b": 3}, 0.5, seed=seed, knapsack_budget=5000
        )
        return collect_sorted_rows(mixed_df, "doc_id", "source", "target", "taken")

    baseline = run_mix(rows, seed=1)
    sampled_sizes = Counter()
    for _, source, target, size in baseline:
        sampled_sizes[source, target] += size
    total_size = sum(length for *_, length in rows)
    assert sorted(sampled_sizes) == [
        ("a", total_size / 8),
        ("b", total_size * 3 / 8),
        ("c", 0),
    ]
    assert all(abs(size - target) <= 0.5 for (_, target), size in sampled_sizes.items())
    assert baseline == run_mix(rows[::-1], seed=1) != run_mix(rows, seed=2)


def test_document_longer_than_target_is_not_truncated(spark):
    docs = table(spark, [(1, "a", 10**6), (2, "b", 10**6)], SCHEMA)
    assert collect_sorted_rows(
        mix_sources(docs, "length", (9, 1)), "doc_id", "copies"
    ) == [(1, 2), (2, 0)]


def test_mix_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(table(spark, [], SCHEMA), "length", (1,)).isEmpty()
    with pytest.raises(ValueError, match="weight"):
        mix_sources(table(spark, [], SCHEMA), "length", (1, -1))
