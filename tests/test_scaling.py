"""Test the physical plan properties needed to scale to large and skewed tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from lapledger.domain import LAP_KEY
from lapledger.operators import joins, profiling
from lapledger.operators.asof import asof_join
from lapledger.operators.laps import with_tyre
from lapledger.operators.sessions import join_session_attributes
from lapledger.plans import modelling, pace, pits, results, tyres
from lapledger.schemas import SCHEMAS
from lapledger.session import overridden
from lapledger.streaming.increments import new_pairs, stops_and_stints
from tests.rows import (
    at,
    make_entry,
    make_lap,
    collect_sorted_rows,
    session,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with overridden(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed_laps(spark):
    """Yield skewed laps, with a third of the rows sharing one session and driver key."""
    with overridden(spark, LOW_SKEW_THRESHOLD_CONF):
        yield spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 499) AS session_key",
            "7L AS driver_number",
            "xxhash64(id) AS payload",
        )


def test_skew_join_applies_when_followed_by_aggregation(spark, skewed_laps, plan_of):
    sessions = spark.range(499).selectExpr("id AS session_key", "2024 AS year")
    aggregated = (
        join_session_attributes(skewed_laps, sessions)
        .groupBy("session_key")
        .max("payload")
    )
    assert len(aggregated.collect()) == 499
    assert "skew=true" in plan_of(aggregated)


def test_skew_join_applies_to_both_chained_joins(spark, skewed_laps, plan_of):
    sessions = spark.range(499).selectExpr(
        "id AS session_key", "2024 AS year", "'Ås' AS location"
    )
    enriched = join_session_attributes(
        join_session_attributes(skewed_laps, sessions), sessions, ["location"]
    )
    assert len(enriched.collect()) == 60_000
    assert (
        len(re.findall(r"\(\d+\) SortMergeJoin\(skew=true\)", plan_of(enriched))) == 2
    )


def test_skew_join_applies_to_hot_key_in_later_batch(spark, skewed_laps, plan_of):
    stops = skewed_laps.selectExpr(
        "*", "20 AS lap_number", "double(payload) AS pit_duration"
    )
    stints = [(session_key, 7, 2, 21, 53, "HARD") for session_key in range(499)]
    events = stops_and_stints(stops, spark.createDataFrame(stints, SCHEMAS["stints"]))
    pairs = new_pairs(events.selectExpr("*", "IF(compound IS NULL, 1, 0) AS batch"), 1)
    assert len(pairs.collect()) == 60_000
    assert "skew=true" in plan_of(pairs)


def test_tyre_range_join_scales_to_many_overlapping_stints(spark):
    n = 10_000
    stints = spark.range(n).selectExpr(
        "1L", "7L", "int(id)", "int(id)", f"int(id) + {n}", "string(id)"
    )
    laps = spark.range(2 * n).selectExpr("1L", "7L", "int(id)").toDF(*LAP_KEY)
    joined = with_tyre(laps, stints.toDF(*SCHEMAS["stints"].names))
    assert joined.where(f"compound = least(lap_number, {n - 1})").count() == 2 * n


@pytest.mark.parametrize(
    "report",
    [
        pace.caution_periods,
        modelling.tyre_degradation_fit,
        results.race_results,
        pits.pit_crew_ranking,
    ],
)
def test_race_filter_is_applied_before_aggregation(spark, odd_dir, report):
    def iter_aggregate_subtrees(node):
        if node.nodeName() == "Aggregate":
            yield node.toString()
        for i in range(node.children().size()):
            yield from iter_aggregate_subtrees(node.children().apply(i))

    subtrees = list(
        iter_aggregate_subtrees(
            report(spark, odd_dir)._jdf.queryExecution().optimizedPlan()
        )
    )
    assert subtrees and all("= Race" in subtree for subtree in subtrees)


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, plan_of, max_rows, broadcast):
    lookup = joins.broadcast_if_small(spark.range(10), max_rows)
    assert (
        "Broadcast" in plan_of(joins.join_on(spark.range(99), lookup, ["id"]))
    ) == broadcast


def test_duplicate_join_keys_multiply_counts_without_row_explosion(spark, data):
    write_tables(
        data,
        sessions=[session(1)],
        drivers=[make_entry(1, 7)],
        pit_stops=[(1, 7, 20, 24.0)] * 100_000,
        stints=[(1, 7, 2, 21, 53, "HARD")] * 100_000,
    )
    assert collect_sorted_rows(
        pits.pit_stats_by_team(spark, data), "n_stops", "median"
    ) == [(10**10, 24.0)]
    assert pits.slowest_stops(spark, data).count() == 10


def test_names_are_looked_up_only_for_the_slowest_stops(spark, data):
    write_tables(
        data,
        sessions=[session(1)],
        drivers=[make_entry(1, 7, f"Team {n:05}") for n in range(30_000)],
        pit_stops=[(1, 7, 20, n / 1000) for n in range(30_000)],
        stints=[(1, 7, 2, 21, 53, "HARD")],
    )
    assert collect_sorted_rows(
        pits.slowest_stops(spark, data, n=2), "team_name", "pit_duration"
    ) == [
        ("Team 00000", 29.999),
        ("Team 00001", 29.999),
    ]


def test_asof_join_avoids_pairwise_comparison_on_dense_log(spark):
    base_df = spark.range(300_000).selectExpr("1 AS k", "id")
    log = base_df.selectExpr("k", "timestamp_millis(2 * id) AS date", "id AS found")
    events = base_df.selectExpr("k", "timestamp_millis(2 * id + 1) AS moment", "id")
    joined = asof_join(events, log, ["k"], "moment", ["found"])
    assert joined.where("found = id").count() == 300_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(
        pace.lap_record_improvement(spark, odd_dir).where("location = 'Monza'")
    )
    assert "EqualTo(location,Monza)" in plan and "EqualTo(session_name,Race)" in plan
    assert "(is_pit_out_lap,false)" in plan
    assert "segments_sector" not in plan and "st_speed" not in plan


@pytest.mark.parametrize(
    "report",
    [
        pace.lap_conditions,
        pace.avg_lap_by_driver,
        pace.yearly_fastest_lap,
        pits.pit_crew_ranking,
        pits.pit_crew_headline,
        results.lap_chart,
        results.championship_progression,
        results.driver_team_history,
        results.qualifying_to_race_gain,
        results.race_gaps,
        results.undercut_outcomes,
        results.on_track_overtakes,
        results.session_series_match,
        tyres.most_pit_stops,
        tyres.strategy_outcomes,
    ],
)
def test_plan_avoids_single_partitions_python_udfs_and_cross_joins(
    spark, odd_dir, plan_of, report
):
    forbidden_pattern = "SinglePartition|Python|Pandas|Cartesian|NestedLoop|BroadcastExchange|percentile"
    assert not re.findall(forbidden_pattern, plan_of(report(spark, odd_dir)))


def count_rows_per_task(df):
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [n_rows for _, n_rows in partition_counts.collect()]


@pytest.fixture
def laps_in_one_file(spark, data):
    """Write a large session's laps to one file in reverse order and yield their sorted keys."""
    keys = [
        (1, driver, lap_number) for driver in range(100) for lap_number in range(60)
    ]
    write_tables(
        data, sessions=[session(1)], laps=[make_lap(*key) for key in reversed(keys)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield keys


def measure_peak_aggregation_mb(df):
    """Return the highest mean per-task peak memory (MB) of any hash aggregate in a collected ``df``."""

    def iter_peak_memory_mb(node):
        if node.nodeName() == "HashAggregate":
            n_tasks = node.child().execute().getNumPartitions()
            yield node.metrics().apply("peakMemory").value() / max(n_tasks, 1) / 1e6
        if node.nodeName().endswith("QueryStage"):
            yield from iter_peak_memory_mb(node.plan())
        for i in range(node.children().size()):
            yield from iter_peak_memory_mb(node.children().apply(i))

    return max(
        iter_peak_memory_mb(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_key_audit_memory_per_task_stays_bounded_as_feed_grows(spark):
    def measure_audit_memory_mb(n_rows):
        single_partition_df = spark.range(0, n_rows, 1, 1)
        feed = single_partition_df.selectExpr(
            "id % 2 AS session_key", "id", "sequence(id, id + 9) AS codes"
        )
        sessions = spark.range(2).toDF("session_key")
        audit = profiling.audit_keys(
            {"laps": feed}, {"laps": ["session_key", "id"]}, sessions
        )
        assert audit.collect() == [("laps", n_rows, n_rows, n_rows, 0, 0)]
        return measure_peak_aggregation_mb(audit)

    assert measure_audit_memory_mb(2_400_000) < 1.5 * measure_audit_memory_mb(600_000)


def test_key_audit_preaggregates_hot_keys_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(profiling, "ROWS_PER_TASK", 1000)
    key_columns = ["session_key", "lap_number"]
    unskewed = spark.range(8000).selectExpr(
        "1L AS session_key", "id div 2 AS lap_number", "id"
    )
    duplicates = spark.range(5000).selectExpr("2L", "NULL", "0L")
    conflicting = spark.range(5000).selectExpr("NULL", "7L", "id")
    feed = unskewed.union(duplicates).union(conflicting)
    feeds = {"laps": feed}
    keys_by_feed = {"laps": key_columns}
    audit = profiling.audit_keys(
        feeds, keys_by_feed, spark.range(3).toDF("session_key")
    )
    assert audit.collect() == [("laps", 18_000, 13_001, 4002, 4001, 5000)]
    repartitioned, _ = profiling._repartition_by_key(
        feed, key_columns, profiling._count_rows_per_bucket(feeds, keys_by_feed)["laps"]
    )
    assert max(count_rows_per_task(repartitioned)) < 1500
