"""Estimate tyre degradation as time lost per lap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from lapledger.domain import LAP_KEY, RUN_KEY
from lapledger.functions.exact import SCALE, thousandths, to_wide_decimal
from lapledger.operators.joins import join_lap_ranges, explode_lap_bins
from lapledger.operators.sessions import filter_by_sessions, join_session_attributes

# Stints that differ only in stint number have the same data points, so they are fitted once.
_STINT_KEY = (*RUN_KEY, "lap_start", "lap_end", "compound", "n_stints", "location")


def estimate_tyre_degradation(
    laps: DataFrame,
    stints: DataFrame,
    sessions: DataFrame,
    max_seconds_lost: float = 5.0,
) -> DataFrame:
    """Fit the slope of lap time on lap number, ``seconds_per_lap``, per circuit and compound.

    Each distinct stint has its own intercept to control for the car and conditions. The standing
    start is excluded, as are laps more than ``max_seconds_lost`` slower than the stint's best,
    which are treated as caution laps. The slope is null unless at least one stint has two distinct
    lap numbers.

    The first pass finds each stint's best lap and the second aggregates five sums, so no task has
    to hold a stint's laps in memory. Both pre-aggregate by lap number to limit join fan-out when a
    run has overlapping stints.
    """
    lap_times = laps.select(*LAP_KEY, thousandths("lap_duration").alias("millis"))
    lap_times = filter_by_sessions(
        lap_times.where("lap_number > 1 AND millis IS NOT NULL"), sessions
    )
    stint_ranges = (
        join_session_attributes(
            stints.where("compound IS NOT NULL"), sessions, ["location"]
        )
        .groupBy(*RUN_KEY, "lap_start", "lap_end", "compound", "location")
        .agg(count_distinct("stint_number").alias("n_stints"))
    )
    min_lap_times = lap_times.groupBy(*LAP_KEY).agg(F.min("millis").alias("millis"))
    with_best_lap = (
        join_lap_ranges(min_lap_times, explode_lap_bins(stint_ranges), RUN_KEY)
        .groupBy(*_STINT_KEY)
        .agg(
            F.min("millis").alias("best"),
            F.min("lap_number").cast("long").alias("first_lap"),
        )
    )
    return _fit_pooled_slopes(
        _build_regression_points(
            lap_times, with_best_lap, round(max_seconds_lost * SCALE)
        )
    )


def _build_regression_points(
    lap_times: DataFrame, stint_ranges: DataFrame, max_delta_ms: int
) -> DataFrame:
    """Aggregate the laps within ``max_delta_ms`` of ``best`` per stint range and lap number.

    ``n`` is the lap count and ``y`` is the total delta to ``best`` in milliseconds. Both are
    computed once for all of a run's ranges that share a best lap time.
    """
    group_keys = [*RUN_KEY, "best"]
    delta_ms = col("millis") - col("best")
    bounding_ranges = stint_ranges.groupBy(*group_keys).agg(
        F.min("lap_start").alias("lap_start"), F.max("lap_end").alias("lap_end")
    )
    per_lap = (
        join_lap_ranges(lap_times, explode_lap_bins(bounding_ranges), RUN_KEY)
        .where(delta_ms <= max_delta_ms)
        .groupBy(*group_keys, "lap_number")
        .agg(count("*").alias("n"), F.sum(delta_ms).alias("y"))
    )
    return join_lap_ranges(per_lap, explode_lap_bins(stint_ranges), group_keys)


def _fit_pooled_slopes(points: DataFrame) -> DataFrame:
    """Fit least squares with one slope per circuit and compound, and one intercept per stint."""
    x = col("lap_number") - col("first_lap")
    y = col("y")
    n = col("n")
    n_stints = col("n_stints")
    sums = points.groupBy(*_STINT_KEY).agg(
        F.sum(n).alias("n"),
        F.sum(x * n).alias("x"),
        F.sum(y).alias("y"),
        F.sum(x * x * n).alias("xx"),
        F.sum(x * y).alias("xy"),
    )
    ss_xx = (to_wide_decimal("xx") * n - to_wide_decimal("x") * col("x")).cast(
        "double"
    ) / n
    ss_xy = (to_wide_decimal("xy") * n - to_wide_decimal("x") * y).cast("double") / n
    slope = try_divide(F.sum(ss_xy * n_stints), F.sum(ss_xx * n_stints)) / SCALE
    return sums.groupBy("location", "compound").agg(
        F.sum(n_stints).alias("n_stints"),
        F.sum(n * n_stints).alias("n_laps"),
        F.round(slope, 9).alias("seconds_per_lap"),
    )
