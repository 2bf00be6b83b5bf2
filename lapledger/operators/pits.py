"""Pit stop analysis: tyre changes and pit crew performance.

The statistics expect timed stops with a ``location`` column. An optional ``copies`` weight column
lets one row represent several identical stops, as in the output of ``count_tyre_changes`` and
``with_team_name``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_add,
    when,
)

from lapledger.domain import LAP_KEY, RUN_KEY
from lapledger.functions.columns import sum_or_zero
from lapledger.functions.exact import (
    subtract_exact,
    from_thousandths,
    half_away,
    half_even,
)
from lapledger.operators.drivers import build_roster, with_driver
from lapledger.operators.frames import COPIES_COLUMN, row_multiplicity
from lapledger.operators.joins import join_on
from lapledger.operators.ranking import (
    asc_nulls_last,
    with_running_totals,
    top_per_group,
)
from lapledger.operators.statistics import describe, build_histogram, quartile

CREW_KEY = ("location", "team_name")
MIN_CREW_STOPS = 3


def join_next_stint(
    pit_stops: DataFrame, stints: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each stop to every stint of the same run that starts on the next lap."""
    stops = pit_stops.withColumn("stint_lap_start", try_add("lap_number", lit(1)))
    stint_starts = stints.drop("lap_end").withColumn(
        "stint_lap_start", col("lap_start")
    )
    return join_on(stops, stint_starts, [*RUN_KEY, "stint_lap_start"], how)


def get_tyre_changes(pit_stops: DataFrame, stints: DataFrame) -> DataFrame:
    """Return the ``join_next_stint`` matches with a non-null pit duration and compound."""
    timed_stops = pit_stops.where("pit_duration IS NOT NULL")
    return join_next_stint(timed_stops, stints.where("compound IS NOT NULL"), "inner")


def count_tyre_changes(
    pit_stops: DataFrame, stints: DataFrame, stint_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the ``get_tyre_changes`` matches in ``copies`` instead of returning a row for each.

    The result has one row per stop and combination of ``stint_columns`` values.
    """
    valid_stints = stints.where("compound IS NOT NULL")
    stint_counts = valid_stints.groupBy(*RUN_KEY, "lap_start", *stint_columns).agg(
        count("*").alias(COPIES_COLUMN)
    )
    return join_next_stint(
        pit_stops.where("pit_duration IS NOT NULL"), stint_counts, "inner"
    )


def with_team_name(stops: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``team_name``, weighting each stop by its driver's number of entry list variants."""
    teams = (
        build_roster(drivers, RUN_KEY)
        .groupBy(*RUN_KEY, "team_name")
        .agg(count("*").alias("variants"))
    )
    weight = row_multiplicity(stops) * coalesce("variants", lit(1))
    return (
        join_on(stops, teams, RUN_KEY, "left")
        .withColumn(COPIES_COLUMN, weight)
        .drop("variants")
    )


def _durations_differ() -> Column:
    return ~coalesce(col("pit_duration") == col("lane_duration"), lit(False))


def find_duration_mismatches(stops: DataFrame) -> DataFrame:
    """Return the stops where pit and lane duration differ or either is null."""
    return stops.where(_durations_differ())


def pit_data_check(stops: DataFrame) -> DataFrame:
    """Count stops per circuit and year, and check whether pit and lane durations always match."""
    weight = row_multiplicity(stops)
    return (
        stops.groupBy("location", "year")
        .agg(
            F.sum(weight).alias("n_stops"),
            sum_or_zero(when(isnotnull("lane_duration"), weight)).alias(
                "n_lane_durations"
            ),
            sum_or_zero(when(_durations_differ(), weight)).alias("n_different"),
        )
        .withColumn("identical", col("n_different") == 0)
    )


def describe_pit_durations(stops: DataFrame) -> DataFrame:
    """Compute pit duration summary statistics per circuit, rounded to two decimal places."""
    return describe(stops, "pit_duration", ["location"], half_even(2))


def pit_stats_by_year(stops: DataFrame) -> DataFrame:
    """Compute the mean, median, fastest and slowest pit duration per circuit and year."""
    by = ("location", "year")
    return describe(stops, "pit_duration", by, half_even(2)).selectExpr(
        *by,
        "n AS n_stops",
        "mean",
        "median",
        "minimum AS fastest",
        "maximum AS slowest",
    )


def pit_stats_by_team(stops: DataFrame) -> DataFrame:
    """Compute pit duration statistics per circuit and non-null team, with no minimum stop count."""
    stops_with_team = stops.where("team_name IS NOT NULL")
    return describe(stops_with_team, "pit_duration", CREW_KEY, half_even(2)).selectExpr(
        *CREW_KEY, "n AS n_stops", "median", "mean", "std", "minimum AS fastest"
    )


def pit_consistency(stops: DataFrame, min_stops: int = MIN_CREW_STOPS) -> DataFrame:
    """Compute the gap between each team's slowest and median stop. Null teams form one group.

    The gap is computed after rounding so that it agrees with the displayed values.
    """
    return (
        describe(stops, "pit_duration", CREW_KEY, half_away(2))
        .where(col("n") >= min_stops)
        .selectExpr(
            *CREW_KEY,
            "n AS n_stops",
            "minimum AS fastest_s",
            "median AS median_s",
            "maximum AS slowest_s",
        )
        .withColumn("worst_vs_median_gap", subtract_exact("slowest_s", "median_s"))
    )


def pit_window_by_compound(stops: DataFrame) -> DataFrame:
    """Summarize the lap numbers on which each compound is fitted, per circuit."""
    by = ("location", "compound")
    return describe(stops, "lap_number", by, half_away(1)).selectExpr(
        *by,
        "n AS n_stops",
        "mean AS avg_pit_lap",
        "median AS median_pit_lap",
        "CAST(minimum AS INT) AS earliest",
        "CAST(maximum AS INT) AS latest",
    )


def _compute_team_medians(histogram: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each team's histogram to ``n_stops`` and the exact median in ``quarter_millis``."""
    return histogram.groupBy(*CREW_KEY).agg(
        F.sum("n").alias("n_stops"), quartile(2).alias("quarter_millis"), *extra_aggs
    )


def _is_rankable_team(min_stops: int) -> Column:
    """Return a predicate for non-null teams with at least ``min_stops`` stops."""
    return isnotnull("team_name") & (col("n_stops") >= min_stops)


def pit_crew_ranking(stops: DataFrame, min_stops: int = MIN_CREW_STOPS) -> DataFrame:
    """Rank each circuit's crews by median pit duration, with a label like ``24.50s  (7 stops)``."""
    slowest = from_thousandths("max(value)").alias("slowest")
    team_medians = _compute_team_medians(
        build_histogram(stops, "pit_duration", CREW_KEY), slowest
    )
    rankable_teams = team_medians.where(
        _is_rankable_team(min_stops) & isnotnull("quarter_millis")
    )
    ranked = with_running_totals(
        rankable_teams, ["location"], col("quarter_millis"), ["team_name"], place=lit(1)
    )
    rounded_median = from_thousandths("quarter_millis", 4, half_even(2))
    return ranked.select(
        *CREW_KEY,
        col("place").cast("int").alias("place"),
        "n_stops",
        from_thousandths("quarter_millis", 4).alias("median"),
        "slowest",
        format_string("%.2fs  (%d stops)", rounded_median, "n_stops").alias("label"),
    )


def summarize_pit_crews(stops: DataFrame, min_stops: int = MIN_CREW_STOPS) -> DataFrame:
    """Return each circuit's fastest crew, the range of crew medians, and the slowest stop.

    The slowest stop may belong to any team, ranked or not. It is aggregated as part of the
    histogram so that stops are scanned only once.
    """
    slowest_first = expr(
        "struct(-pit_duration, session_key, driver_number, team_name IS NULL, team_name, year)"
    )
    histogram = build_histogram(
        stops, "pit_duration", CREW_KEY, F.min(slowest_first).alias("worst")
    )
    team_medians = _compute_team_medians(
        histogram, F.min("worst").alias("worst"), F.max("value").alias("value")
    )
    rankable_team = when(
        _is_rankable_team(min_stops), struct("quarter_millis", "team_name")
    )
    min_median = "min(crew.quarter_millis)"
    max_median = "max(crew.quarter_millis)"
    return (
        team_medians.withColumn("crew", rankable_team)
        .groupBy("location")
        .agg(
            F.min("crew")["team_name"].alias("fastest_team"),
            from_thousandths(min_median, 4).alias("fastest_median"),
            from_thousandths(f"{max_median} - {min_median}", 4).alias("gap"),
            from_thousandths("max(value)").alias("worst_duration"),
            F.min("worst")["team_name"].alias("worst_team"),
            F.min("worst")["year"].alias("worst_year"),
        )
        .where("fastest_team IS NOT NULL")
    )


def slowest_stops(
    stops: DataFrame, drivers: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the ``n`` longest stops per circuit. Duplicate stops are ranked separately.

    Pass ``drivers`` if the stops have no driver names yet. Names only break ties between otherwise
    identical stops, so they are joined after selecting the top ``n``.
    """
    output_columns = (
        "year",
        "name_acronym",
        "team_name",
        "lap_number",
        "compound",
        "pit_duration",
    )
    sort_keys = [desc("pit_duration"), *asc_nulls_last(*LAP_KEY, "compound")]
    if drivers is not None:
        stops = with_driver(top_per_group(stops, ["location"], sort_keys, n), drivers)
    sort_keys += asc_nulls_last("name_acronym", "team_name")
    copy_index = explode(sequence(lit(1), least(row_multiplicity(stops), lit(n))))
    top_stops = top_per_group(stops, ["location"], sort_keys, n).withColumn(
        "_copy", copy_index
    )
    return top_per_group(top_stops, ["location"], sort_keys, n).select(
        "location", "place", *output_columns
    )
