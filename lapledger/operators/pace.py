"""Lap pace metrics per circuit.

Each operator takes laps that the caller has already filtered and pre-aggregates them to one row
per run or session. Only the aggregates are joined to sessions and entry lists, which avoids
shuffling the lap table itself.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from lapledger.domain import CIRCUIT_YEAR_KEY, LAP_KEY, RUN_KEY, SECTOR_COLUMNS
from lapledger.functions.exact import (
    subtract_exact,
    fraction_sort_key,
    from_thousandths,
    half_away,
    round_exact,
    sample_std,
    thousandths,
    to_wide_decimal,
)
from lapledger.functions.racing import laptime_text, lookup
from lapledger.operators.joins import join_on
from lapledger.operators.ranking import (
    asc_nulls_last,
    get_first_per_key,
    flag_group_minimums,
    top_per_group,
)
from lapledger.operators.sessions import join_session_attributes

CIRCUIT_DRIVER_KEY = ("location", "driver_number")
MILLISECOND_ROUNDING = half_away(3)


def aggregate_lap_times(laps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_laps`` and the ``total``, ``squares``, ``best`` and ``worst`` in ms per group."""
    return (
        laps.select(*by, thousandths("lap_duration").alias("millis"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_laps"),
            F.sum("millis").alias("total"),
            F.sum(to_wide_decimal("millis") * col("millis")).alias("squares"),
            F.min("millis").alias("best"),
            F.max("millis").alias("worst"),
        )
    )


def _merge_lap_aggregates(aggregates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up the output of ``aggregate_lap_times`` to a coarser grain."""
    return aggregates.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("n_laps", "total", "squares")),
        F.min("best").alias("best"),
        F.max("worst").alias("worst"),
    )


def _aggregate_by_circuit_driver(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    return _merge_lap_aggregates(
        join_session_attributes(
            aggregate_lap_times(laps, RUN_KEY), sessions, ["location"]
        ),
        CIRCUIT_DRIVER_KEY,
    )


def laps_per_driver(laps: DataFrame) -> DataFrame:
    """Count laps per driver number."""
    return laps.groupBy("driver_number").agg(count("*").alias("lap_count"))


def avg_lap_by_driver(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Average lap times per circuit and driver, flagging each circuit's fastest and slowest."""
    flagged = flag_group_minimums(
        _aggregate_by_circuit_driver(laps, sessions),
        ["location"],
        "driver_number",
        is_fastest=fraction_sort_key("total", "n_laps"),
        is_slowest=fraction_sort_key("-total", "n_laps"),
    )
    avg_lap = from_thousandths("total", "n_laps").alias("avg_lap")
    return flagged.select(*CIRCUIT_DRIVER_KEY, avg_lap, "is_fastest", "is_slowest")


def regular_driver_pace(
    laps: DataFrame, sessions: DataFrame, lap_threshold: int = 20
) -> DataFrame:
    """Average lap times per circuit for drivers with more than ``lap_threshold`` laps there."""
    return (
        _aggregate_by_circuit_driver(laps, sessions)
        .where(col("n_laps") > lap_threshold)
        .select(
            *CIRCUIT_DRIVER_KEY,
            "n_laps",
            from_thousandths("total", "n_laps").alias("avg_lap"),
        )
    )


def filter_regular_driver_laps(laps: DataFrame, lap_threshold: int = 20) -> DataFrame:
    """Keep the laps of drivers with more than ``lap_threshold`` laps overall."""
    regular_drivers = laps_per_driver(laps).where(col("lap_count") > lap_threshold)
    return join_on(laps, regular_drivers, ["driver_number"], "left_semi")


def lap_stats_by_session(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute lap time summary statistics per circuit, year and session name."""
    by = (*CIRCUIT_YEAR_KEY, "session_name")
    per_session = join_session_attributes(
        aggregate_lap_times(laps, ["session_key"]), sessions, by
    )
    return _merge_lap_aggregates(per_session, by).select(
        *by,
        from_thousandths("total", "n_laps", MILLISECOND_ROUNDING).alias("avg_lap"),
        from_thousandths("best").alias("fastest"),
        from_thousandths("worst").alias("slowest"),
        sample_std("total", "squares", "n_laps", MILLISECOND_ROUNDING).alias("std"),
        col("n_laps").alias("lap_count"),
    )


def driver_fastest_laps(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute the fastest and mean lap time per circuit, year, driver name and team.

    Each lap is weighted by the number of entry list rows for its run. Laps with no matching entry
    are dropped.
    """
    by = (*CIRCUIT_YEAR_KEY, "full_name", "team_name")
    entries = drivers.groupBy(*RUN_KEY, "full_name", "team_name").agg(
        count("*").alias("listed")
    )
    runs = join_session_attributes(
        aggregate_lap_times(laps, RUN_KEY), sessions, CIRCUIT_YEAR_KEY
    )
    entry_count = col("listed")
    weighted = join_on(runs, entries, RUN_KEY).withColumns(
        {
            "n_laps": col("n_laps") * entry_count,
            "total": to_wide_decimal("total") * entry_count,
        }
    )
    return _merge_lap_aggregates(weighted, by).select(
        *by,
        from_thousandths("best").alias("fastest_lap"),
        from_thousandths("total", "n_laps", MILLISECOND_ROUNDING).alias("avg_lap"),
    )


def rank_fastest_drivers(personal_bests: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` of ``driver_fastest_laps`` per circuit and year, with the gap to first."""
    sort_keys = asc_nulls_last("fastest_lap", "full_name", "team_name")
    best_lap = F.min("fastest_lap").over(Window.partitionBy(*CIRCUIT_YEAR_KEY))
    return (
        top_per_group(personal_bests, CIRCUIT_YEAR_KEY, sort_keys, n)
        .withColumn("best", best_lap)
        .withColumn("diff", subtract_exact("fastest_lap", "best"))
        .withColumn("label", format_string("+%.3fs", "diff"))
        .select(
            *CIRCUIT_YEAR_KEY,
            "place",
            "full_name",
            "team_name",
            "fastest_lap",
            "diff",
            "label",
        )
    )


def mean_fastest_lap_by_year(personal_bests: DataFrame) -> DataFrame:
    """Average the fastest laps from ``driver_fastest_laps`` per circuit and year."""
    totals = personal_bests.groupBy(*CIRCUIT_YEAR_KEY).agg(
        count("*").alias("n_drivers"), F.sum(thousandths("fastest_lap")).alias("total")
    )
    return totals.withColumn(
        "mean_fastest_lap", from_thousandths("total", "n_drivers")
    ).drop("total")


def find_yearly_records(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the ``fastest_lap`` per circuit and year, and the run that set it.

    Ties are broken by the smallest run key.
    """
    runs = laps.groupBy(*RUN_KEY).agg(F.min("lap_duration").alias("fastest_lap"))
    enriched_runs = join_session_attributes(runs, sessions, CIRCUIT_YEAR_KEY)
    records = get_first_per_key(
        enriched_runs, CIRCUIT_YEAR_KEY, asc_nulls_last("fastest_lap", *RUN_KEY)
    )
    return records.select(*CIRCUIT_YEAR_KEY, "fastest_lap", *RUN_KEY)


def with_record_holder_names(
    records: DataFrame, drivers: DataFrame, acronyms: Mapping[int, str] | None = None
) -> DataFrame:
    """Add ``driver`` and ``laptime_text`` columns to the output of ``find_yearly_records``.

    The driver name comes from ``acronyms``, falling back to the session's entry list and then to
    the driver number.
    """
    entry_acronyms = drivers.groupBy(*RUN_KEY).agg(
        F.min("name_acronym").alias("name_acronym")
    )
    fallback = coalesce("name_acronym", col("driver_number").cast("string"))
    return records.join(entry_acronyms, list(RUN_KEY), "left").select(
        *records.columns,
        lookup("driver_number", acronyms or {}, fallback).alias("driver"),
        laptime_text("fastest_lap").alias("laptime_text"),
    )


def compute_lap_record_improvement(records: DataFrame) -> DataFrame:
    """Subtract the last year's record from the first year's for each circuit.

    The improvement is negative if laps got slower.
    """
    first_record = "min_by(fastest_lap, year)"
    last_record = "max_by(fastest_lap, year)"
    return records.groupBy("location").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        subtract_exact(first_record, last_record).alias("improvement"),
        (count("*") - 1).cast("int").alias("year_span"),
    )


def compute_ideal_laps(laps: DataFrame) -> DataFrame:
    """Compute each run's ``best_lap``, ``ideal_lap`` (sum of best sectors) and their ``gap``.

    A negative gap means that the best lap's sector times sum to more than its lap time. These runs
    are kept, with ``consistent`` set to false.
    """
    best_sector_sum = " + ".join(f"min({sector})" for sector in SECTOR_COLUMNS)
    runs = laps.groupBy(*RUN_KEY).agg(
        F.min("lap_duration").alias("best_lap"),
        round_exact(best_sector_sum, MILLISECOND_ROUNDING).alias("ideal_lap"),
    )
    gap = subtract_exact("best_lap", "ideal_lap")
    return runs.withColumns({"gap": gap, "consistent": gap >= 0})


def detect_caution_periods(laps: DataFrame, slowdown_pct: int = 20) -> DataFrame:
    """Find ranges of consecutive laps (``first_lap`` to ``last_lap``) where most cars were slow.

    A lap is slow when it exceeds that car's own best by more than ``slowdown_pct`` percent, so a
    slow car is not mistaken for a caution. The window processes only one row per lap number.
    """
    lap_times = laps.select(*LAP_KEY, thousandths("lap_duration").alias("millis"))
    best_laps = lap_times.groupBy(*RUN_KEY).agg(F.min("millis").alias("best"))
    is_slow = col("millis") * 100 > col("best") * (100 + slowdown_pct)
    row_number = F.row_number().over(
        Window.partitionBy("session_key").orderBy("lap_number")
    )
    return (
        join_on(lap_times, best_laps, RUN_KEY)
        .groupBy("session_key", "lap_number")
        .agg((count_if(is_slow) * 2 > count("*")).alias("neutralised"))
        .where("neutralised")
        .withColumn("stretch", col("lap_number").cast("long") - row_number)
        .groupBy("session_key", "stretch")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
        )
        .drop("stretch")
    )


def approx_lap_quantiles(
    laps: DataFrame, sessions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate lap time quartiles per circuit and year using mergeable, bounded-size sketches.

    Each estimate is an observed lap time with a relative rank error of at most ``rank_error``.
    """
    quartiles = percentile_approx(
        "lap_duration", [0.25, 0.5, 0.75], round(1 / rank_error)
    )
    return (
        join_session_attributes(laps, sessions, CIRCUIT_YEAR_KEY)
        .groupBy(*CIRCUIT_YEAR_KEY)
        .agg(count("*").alias("n_laps"), quartiles.alias("q"))
        .selectExpr(
            *CIRCUIT_YEAR_KEY, "n_laps", "q[0] AS q1", "q[1] AS median", "q[2] AS q3"
        )
    )


def approx_driver_counts(
    laps: DataFrame, sessions: DataFrame, log2_size: int = 14
) -> DataFrame:
    """Count laps and estimate distinct drivers per circuit and year, with rollups.

    The circuit subtotals (null year) and grand total merge the finer-grained HyperLogLog sketches
    instead of rescanning the laps. The default sketch size has a standard error of 0.8%.
    """
    runs = laps.groupBy(*RUN_KEY).agg(count("*").alias("n_laps"))
    n_laps = F.sum("n_laps").alias("n_laps")
    return (
        join_session_attributes(runs, sessions, CIRCUIT_YEAR_KEY)
        .groupBy(*CIRCUIT_YEAR_KEY)
        .agg(n_laps, hll_sketch_agg("driver_number", log2_size).alias("sketch"))
        .rollup(*CIRCUIT_YEAR_KEY)
        .agg(n_laps, hll_sketch_estimate(hll_union_agg("sketch")).alias("n_drivers"))
    )
