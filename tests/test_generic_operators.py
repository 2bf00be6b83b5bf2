"""Test join, ranking and statistics operators against brute-force reference results."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from lapledger.functions.exact import half_even
from lapledger.models.teammates import connected_components
from lapledger.operators import frames, joins, ranking, statistics
from lapledger.operators.asof import asof_join
from lapledger.schemas import SCHEMAS
from tests.rows import NAN, at, collect_sorted_rows, sort_rows


def test_join_on_matches_int_and_long_keys(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "k int, x string"
    )
    right_df = spark.createDataFrame(
        [(1, "A"), (2**40, "B"), (None, "C")], "k long, y string"
    )
    joined_df = joins.join_on(left_df, right_df, ["k"], "left")
    assert collect_sorted_rows(joined_df) == [
        (None, "c", None),
        (1, "a", "A"),
        (2, "b", None),
    ]


@pytest.mark.parametrize("slice_seconds", [1, 2, 60, 9999])
def test_asof_join_matches_latest_record(spark, slice_seconds):
    rng = Random(slice_seconds)
    timestamps = [at(rng.randint(0, 400) / 2) for _ in range(25)] + [
        at(days=-30_000),
        at(days=900),
    ]
    values = [None, 1, 2]
    history = [
        (rng.randint(1, 3), rng.choice(timestamps), *rng.choices(values, k=2))
        for _ in range(60)
    ]
    events = [(rng.randint(1, 4), rng.choice([*timestamps, None])) for _ in range(200)]

    def get_latest_values(key, event_time):
        candidates = [
            row[1:]
            for row in history
            if row[0] == key and event_time and row[1] <= event_time
        ]
        return sort_rows(candidates)[-1][1:] if candidates else (None, None)

    joined_df = asof_join(
        spark.createDataFrame(events, "k int, moment timestamp"),
        spark.createDataFrame(history, "k int, date timestamp, a int, b int"),
        ["k"],
        "moment",
        ["a", "b"],
        slice_seconds,
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*event, *get_latest_values(*event)) for event in events
    )


def test_lap_range_join_matches_each_containing_range_once(spark):
    lap_numbers = [-5, 0, 1, 63, 64, 255, 256, 9000, 2**31 - 1]
    ranges = [
        (1, start, end) for start in [*lap_numbers[:6], None] for end in lap_numbers
    ]
    joined_df = joins.join_lap_ranges(
        spark.createDataFrame([(1, n) for n in lap_numbers], "k int, lap_number int"),
        joins.explode_lap_bins(
            spark.createDataFrame(ranges, "k int, lap_start int, lap_end int")
        ),
        ["k"],
    )
    assert collect_sorted_rows(joined_df) == [
        (1, n, a, b)
        for n in lap_numbers
        for _, a, b in ranges
        if a is not None and a <= n <= b
    ]


def test_running_totals_accumulate_across_blocks(spark):
    rng = Random(1)
    rows = [
        (group, step, rng.randint(-3, 9)) for group in "ab" for step in range(0, 90, 2)
    ]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, step int, x int")
    totals_df = ranking.with_running_totals(
        df, ["g"], expr("step DIV 7"), ["step"], total=col("x")
    )
    expected = [
        t for group in "ab" for t in accumulate(x for g, _, x in rows if g == group)
    ]
    assert [
        row[2] for row in collect_sorted_rows(totals_df, "g", "step", "total")
    ] == expected


def test_flag_group_minimums_breaks_ties_by_smallest_key(spark):
    rows = [("a", 1, 9), ("a", 2, 5), ("a", 3, 5), ("a", 4, 9), ("b", 5, 7)]
    df = spark.createDataFrame(rows, "g string, k int, x int")
    flagged_df = ranking.flag_group_minimums(
        df, ["g"], "k", low=col("x"), high=-col("x")
    )
    assert collect_sorted_rows(flagged_df.where("low"), "k") == [(2,), (5,)]
    assert collect_sorted_rows(flagged_df.where("high"), "k") == [(1,), (5,)]


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(x,) for x in (1.0, 2.0, 4.0, 10.0, NAN, None)], "x double"
    )
    stats_df = statistics.describe(df, "x")
    assert collect_sorted_rows(stats_df, "n", "q1", "median", "q3") == [
        (4, 1.75, 3.0, 5.5)
    ]


def test_describe_uses_copies_as_frequency_weights(spark):
    rng = Random(2)
    groups = [size for size in range(2, 14) for _ in range(size)]
    rows = [(group, rng.randint(-40, 40) / 8, rng.randint(1, 3)) for group in groups]
    df = spark.createDataFrame(rows, "g int, x double, copies long")
    for group, *stats in collect_sorted_rows(statistics.describe(df, "x", ["g"])):
        x = np.array(
            [value for g, value, copies in rows if g == group for _ in range(copies)]
        )
        expected = [
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert stats == pytest.approx(expected, rel=1e-12)


def test_stddev_rounds_half_to_even(spark):
    rows = [
        (g, 1000 + k * gap) for g, gap in [(1, 0.025), (2, 0.035)] for k in (-1, 0, 1)
    ]
    df = spark.createDataFrame([*rows, (3, 1.0)], "g int, x double")
    stats_df = statistics.describe(df, "x", ["g"], half_even(2))
    assert collect_sorted_rows(stats_df, "g", "std") == [
        (1, 0.02),
        (2, 0.04),
        (3, None),
    ]


def test_connected_components_handles_long_chains_with_random_ids(spark):
    nodes = Random(3).sample(range(10_000), 900)
    chains = [nodes[:600], nodes[600:898], nodes[898:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "high long, low long"))
    assert collect_sorted_rows(roots_df) == sorted(
        (n, min(c)) for c in chains for n in c if n != min(c)
    )


def test_union_batches_aligns_columns_by_name_on_schema_drift(spark):
    first_df = spark.createDataFrame([(1, 2)], "car int, wins int")
    second_df = spark.createDataFrame([("x", 3)], "note string, car int")
    combined_df = frames.fill_counts(
        frames.union_batches([first_df, second_df]), ["wins", "podiums"]
    )
    selected_df = frames.select_existing_columns(
        combined_df, ["car", "absent", "podiums", "wins", "note"]
    )
    assert collect_sorted_rows(selected_df) == [(1, 0, 2, None), (3, 0, 0, "x")]


def test_union_of_no_batches_returns_empty_dataframe_with_schema(spark):
    empty_df = frames.union_batches([], SCHEMAS["stints"])
    assert empty_df.isEmpty() and empty_df.schema == SCHEMAS["stints"]
    assert frames.union_batches([]).columns == []


def test_key_range_filter_includes_all_keys_and_excludes_gaps(spark):
    keys = [-(2**63), -5, 0, 7, 2**40, 2**63 - 1]
    df = spark.createDataFrame([(key,) for key in [*keys, None]], "k long")
    out_of_range_df = spark.createDataFrame([(-(2**62),), (2**62,)], "k long")
    assert collect_sorted_rows(
        df.union(out_of_range_df).where(joins.build_key_range_filter(df, "k"))
    ) == list(zip(keys))
    assert df.where(joins.build_key_range_filter(df.limit(0), "k")).isEmpty()
