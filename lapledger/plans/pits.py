"""Race pit stop reports by circuit.

The reports cover timed race stops in the given seasons where a known compound was fitted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY, LAP_KEY, RUN_KEY, SEASONS
from lapledger.operators import pits
from lapledger.operators.drivers import with_driver
from lapledger.operators.pits import MIN_CREW_STOPS
from lapledger.operators.sessions import (
    select_circuit_races,
    filter_by_sessions,
    join_session_attributes,
)
from lapledger.sources.tables import TimingTables


def _get_race_pit_stops(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    return join_session_attributes(
        tables.pit_stops, select_circuit_races(tables.sessions, years), CIRCUIT_YEAR_KEY
    )


def _get_stops_with_stints(
    tables: TimingTables, years: Sequence[int], *stint_columns: str
) -> DataFrame:
    return pits.count_tyre_changes(
        _get_race_pit_stops(tables, years),
        _get_race_stints(tables, years),
        stint_columns,
    )


def _get_race_stints(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    return filter_by_sessions(
        tables.stints, select_circuit_races(tables.sessions, years)
    )


def _get_race_entries(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    return filter_by_sessions(
        tables.drivers, select_circuit_races(tables.sessions, years)
    )


def _get_stops_with_teams(tables: TimingTables, years: Sequence[int]) -> DataFrame:
    return pits.with_team_name(
        _get_stops_with_stints(tables, years), _get_race_entries(tables, years)
    )


def pit_data_check(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Count stops per circuit and year, and check whether pit and lane durations are identical."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_data_check(_get_stops_with_stints(tables, years))


def pit_lane_mismatches(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return stops whose lane duration is missing or differs from their pit duration."""
    tables = TimingTables(spark, data_dir, location)
    mismatches = pits.find_duration_mismatches(_get_race_pit_stops(tables, years))
    tyre_changes = pits.get_tyre_changes(mismatches, _get_race_stints(tables, years))
    return with_driver(tyre_changes, _get_race_entries(tables, years)).select(
        *CIRCUIT_YEAR_KEY, *LAP_KEY, "name_acronym", "pit_duration", "lane_duration"
    )


def pit_duration_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Summarize the distribution of pit durations per circuit."""
    tables = TimingTables(spark, data_dir, location)
    return pits.describe_pit_durations(_get_stops_with_stints(tables, years))


def pit_stats_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Compute pit duration statistics per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_stats_by_year(_get_stops_with_stints(tables, years))


def pit_stats_by_team(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Compute pit duration statistics per circuit and team."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_stats_by_team(_get_stops_with_teams(tables, years))


def pit_consistency(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    min_stops: int = MIN_CREW_STOPS,
) -> DataFrame:
    """Compute the gap between each team's slowest and median stop per circuit."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_consistency(_get_stops_with_teams(tables, years), min_stops)


def pit_window_by_compound(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Summarize the lap numbers on which each compound is fitted, per circuit."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_window_by_compound(
        _get_stops_with_stints(tables, years, "compound")
    )


def pit_crew_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    min_stops: int = MIN_CREW_STOPS,
) -> DataFrame:
    """Rank the pit crews at each circuit by median stop time, with chart labels."""
    tables = TimingTables(spark, data_dir, location)
    return pits.pit_crew_ranking(_get_stops_with_teams(tables, years), min_stops)


def pit_crew_headline(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    min_stops: int = MIN_CREW_STOPS,
) -> DataFrame:
    """Return each circuit's fastest crew, its gap to the slowest crew, and the slowest stop."""
    tables = TimingTables(spark, data_dir, location)
    return pits.summarize_pit_crews(_get_stops_with_teams(tables, years), min_stops)


def slowest_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` slowest stops per circuit."""
    tables = TimingTables(spark, data_dir, location)
    return pits.slowest_stops(
        _get_stops_with_stints(tables, years, "compound"),
        _get_race_entries(tables, years),
        n,
    )


def stops_without_stint(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return race stops with no matching next stint, due to penalties, retirements or missing rows.

    These stops are excluded from the other pit reports.
    """
    tables = TimingTables(spark, data_dir, location)
    stint_starts = (
        _get_race_stints(tables, years).select(*RUN_KEY, "lap_start").distinct()
    )
    unmatched_stops = pits.join_next_stint(
        _get_race_pit_stops(tables, years), stint_starts, "left_anti"
    )
    return unmatched_stops.select(*CIRCUIT_YEAR_KEY, *LAP_KEY, "pit_duration")
