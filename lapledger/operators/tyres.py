"""Tyre stint lengths, compound usage and pit stop counts.

The statistics expect stints from ``filter_bounded_stints`` with ``location`` and ``year`` columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from lapledger.domain import CIRCUIT_YEAR_KEY, RUN_KEY
from lapledger.functions.exact import (
    SCALE,
    Rounding,
    from_thousandths,
    half_away,
    half_even,
)
from lapledger.operators.joins import join_on, lap_bin, explode_lap_bins
from lapledger.operators.statistics import describe


def has_lap_bounds() -> Column:
    """Return a predicate that is true when ``lap_start`` and ``lap_end`` are both non-null."""
    return isnotnull("lap_start") & isnotnull("lap_end")


def with_stint_length(stints: DataFrame) -> DataFrame:
    """Add ``stint_length`` in laps. It is less than 1 if the source lap bounds are reversed."""
    length = expr("try_cast(CAST(lap_end AS BIGINT) - lap_start + 1 AS INT)")
    return stints.withColumn("stint_length", length)


def filter_bounded_stints(stints: DataFrame) -> DataFrame:
    """Filter to stints with both lap bounds and add ``stint_length``."""
    return with_stint_length(stints.where(has_lap_bounds()))


def _filter_known_compounds(stints: DataFrame) -> DataFrame:
    return stints.where("compound IS NOT NULL")


def describe_stint_lengths(stints: DataFrame) -> DataFrame:
    """Compute summary statistics for stint length per circuit and non-null compound."""
    group_cols = ["location", "compound"]
    return describe(
        _filter_known_compounds(stints), "stint_length", group_cols, half_even(1)
    )


def avg_stint_length(stints: DataFrame, rounding: Rounding = half_away(1)) -> DataFrame:
    """Compute mean stint length per circuit, year and compound. Null compounds form one group."""
    mean = from_thousandths(
        f"sum(stint_length) * {SCALE}", "count(stint_length)", rounding
    )
    return stints.groupBy(*CIRCUIT_YEAR_KEY, "compound").agg(
        mean.alias("avg_stint_length"), count("*").alias("n_stints")
    )


def compound_share(stints: DataFrame) -> DataFrame:
    """Compute each compound's percentage of stints per circuit and year, excluding nulls."""
    total_stints = F.sum("n_stints").over(Window.partitionBy(*CIRCUIT_YEAR_KEY))
    share = from_thousandths(f"n_stints * 100 * {SCALE}", "all_stints", half_even(1))
    return (
        _filter_known_compounds(stints)
        .groupBy(*CIRCUIT_YEAR_KEY, "compound")
        .agg(count("*").alias("n_stints"))
        .withColumn("all_stints", total_stints)
        .select(*CIRCUIT_YEAR_KEY, "compound", "n_stints", share.alias("share_pct"))
    )


def starting_compounds(stints: DataFrame) -> DataFrame:
    """Count the cars that started on each compound, per circuit and year."""
    first_stints = _filter_known_compounds(stints).where("stint_number = 1")
    return first_stints.groupBy(*CIRCUIT_YEAR_KEY, "compound").agg(
        count("*").alias("freq")
    )


def count_pit_stops_per_driver(stints: DataFrame) -> DataFrame:
    """Derive each run's ``pit_stops`` from its highest stint number, to tolerate missing rows."""
    return stints.groupBy(*CIRCUIT_YEAR_KEY, *RUN_KEY).agg(
        (F.max("stint_number") - 1).alias("pit_stops")
    )


def describe_pit_stop_counts(stints: DataFrame) -> DataFrame:
    """Compute summary statistics for pit stops per run, grouped by circuit and year."""
    return describe(
        count_pit_stops_per_driver(stints), "pit_stops", CIRCUIT_YEAR_KEY, half_even(1)
    )


def rank_pit_stops(runs: DataFrame) -> DataFrame:
    """Add each run's competition ``rank`` (1, 1, 3) by most stops within its circuit and year.

    Most runs tie on one or two stops, so ranks are computed on the few distinct stop counts and
    joined back. This avoids sorting all of a circuit's runs in one task.
    """
    preceding_window = (
        Window.partitionBy(*CIRCUIT_YEAR_KEY)
        .orderBy(desc("pit_stops"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding = coalesce(F.sum(count("*")).over(preceding_window), lit(0))
    join_keys = [*CIRCUIT_YEAR_KEY, "pit_stops"]
    return join_on(
        runs,
        runs.groupBy(*join_keys).agg((n_preceding + 1).cast("int").alias("rank")),
        join_keys,
    )


def most_pit_stops(
    stints: DataFrame, drivers: DataFrame, max_rank: int = 2
) -> DataFrame:
    """Return the drivers with the most pit stops per circuit and year, including ties.

    Drivers with a missing name are excluded before ranking.
    """
    name_cols = ("name_acronym", "full_name")
    driver_names = drivers.select(*RUN_KEY, *name_cols).dropna().distinct()
    return (
        rank_pit_stops(
            join_on(count_pit_stops_per_driver(stints), driver_names, RUN_KEY)
        )
        .where(col("rank") <= max_rank)
        .select(*CIRCUIT_YEAR_KEY, "rank", *RUN_KEY, *name_cols, "pit_stops")
    )


def build_tyre_lap_ranges(stints: DataFrame) -> DataFrame:
    """Split each run's stints into non-overlapping lap ranges for ``join_lap_ranges``.

    Each range takes its ``compound`` and ``fitted_on`` (the stint's first lap) from the
    highest-priority stint covering it: greatest stint number, then start lap, then compound.
    Resolving overlaps here, on the small table, ensures each lap matches at most one row.

    Stints covering the same part of a lap bin are deduplicated by priority, so the size of the
    collected array is bounded by the bin width rather than the number of stints.
    """

    def bound_if_in_bin(bound_col: str) -> Column:
        return when(lap_bin(bound_col) == col("_block"), col(bound_col))

    # The highest-priority stint can change only at a stint's lap_start or lap_end + 1.
    boundaries = expr(
        "flatten(transform(stints, s -> array(s.lap_start, s.lap_end + 1L)))"
    )
    ranges_sql = """transform(cuts, (cut, index) -> struct(
        cut AS lap_start,
        get(cuts, index + 1) - 1 AS lap_end,
        array_max(filter(stints, s -> cut BETWEEN s.lap_start AND s.lap_end)) AS ruling))"""
    return (
        explode_lap_bins(stints)
        .groupBy(
            *RUN_KEY, "_block", bound_if_in_bin("lap_start"), bound_if_in_bin("lap_end")
        )
        .agg(
            F.max(struct("stint_number", "lap_start", "compound", "lap_end")).alias(
                "stint"
            )
        )
        .groupBy(*RUN_KEY, "_block")
        .agg(collect_list("stint").alias("stints"))
        .withColumn("cuts", sort_array(array_distinct(boundaries)))
        .select(*RUN_KEY, "_block", inline(expr(ranges_sql)))
        .where("ruling IS NOT NULL")
        .selectExpr("*", "ruling.compound", "ruling.lap_start AS fitted_on")
        .drop("ruling")
    )
