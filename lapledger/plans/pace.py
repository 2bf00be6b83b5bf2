"""Lap pace and lap record reports, and enriched lap tables for downstream analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY, LAP_KEY, LAST_SEASON
from lapledger.operators import laps, pace
from lapledger.operators.laps import (
    filter_clean_laps,
    filter_flying_laps,
    filter_timed_laps,
)
from lapledger.operators.sessions import (
    select_circuit_races,
    filter_by_sessions,
    filter_known_locations,
    join_session_attributes,
)
from lapledger.sources.tables import TimingTables


def _get_driver_fastest_laps(
    tables: TimingTables, years: Sequence[int] | None = None
) -> DataFrame:
    races = select_circuit_races(tables.sessions, years)
    return pace.driver_fastest_laps(
        filter_clean_laps(tables.laps), races, tables.drivers
    )


def _get_yearly_lap_records(tables: TimingTables) -> DataFrame:
    return pace.find_yearly_records(
        filter_flying_laps(tables.laps), select_circuit_races(tables.sessions, None)
    )


def laps_per_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw laps per driver number to identify drivers with too few laps to compare."""
    return pace.laps_per_driver(TimingTables(spark, data_dir).laps)


def avg_lap_by_driver(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compute mean clean lap time per driver and circuit, flagging the fastest and slowest."""
    tables = TimingTables(spark, data_dir, location)
    return pace.avg_lap_by_driver(
        filter_clean_laps(tables.laps), filter_known_locations(tables.sessions)
    )


def regular_driver_pace(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    more_than: int = 20,
) -> DataFrame:
    """Compute mean lap time per circuit for drivers with over ``more_than`` clean laps there."""
    tables = TimingTables(spark, data_dir, location)
    return pace.regular_driver_pace(
        filter_clean_laps(tables.laps),
        filter_known_locations(tables.sessions),
        more_than,
    )


def regular_driver_laps(
    spark: SparkSession, data_dir: str, *, more_than: int = 20
) -> DataFrame:
    """Return clean lap times for drivers with over ``more_than`` clean laps in total."""
    clean_laps = filter_clean_laps(TimingTables(spark, data_dir).laps).select(
        *LAP_KEY, "lap_duration"
    )
    return pace.filter_regular_driver_laps(clean_laps, more_than)


def lap_stats_by_session(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compute statistics over all timed laps by circuit, year and session name."""
    tables = TimingTables(spark, data_dir, location)
    return pace.lap_stats_by_session(
        filter_timed_laps(tables.laps), filter_known_locations(tables.sessions)
    )


def driver_fastest_laps(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Return each driver's fastest and mean clean race lap time per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return _get_driver_fastest_laps(tables)


def fastest_drivers_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    year: int = LAST_SEASON,
    n: int = 10,
) -> DataFrame:
    """Rank a season's ``n`` fastest race drivers per circuit, with their gap to the fastest lap."""
    tables = TimingTables(spark, data_dir, location)
    fastest_laps = _get_driver_fastest_laps(tables, [year])
    return pace.rank_fastest_drivers(fastest_laps, n).drop("year")


def mean_fastest_lap_by_year(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Average the drivers' fastest race lap times per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    return pace.mean_fastest_lap_by_year(_get_driver_fastest_laps(tables))


def yearly_fastest_lap(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    acronyms: Mapping[int, str] | None = None,
) -> DataFrame:
    """Return the fastest race lap per circuit and year, with its driver and formatted time."""
    tables = TimingTables(spark, data_dir, location)
    return pace.with_record_holder_names(
        _get_yearly_lap_records(tables), tables.drivers, acronyms
    )


def lap_record_improvement(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compute the improvement in each circuit's fastest race lap from its first to last year."""
    tables = TimingTables(spark, data_dir, location)
    return pace.compute_lap_record_improvement(_get_yearly_lap_records(tables))


def sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot clean laps to one row per sector so dashboards can filter by sector."""
    return laps.unpivot_sector_times(
        filter_clean_laps(TimingTables(spark, data_dir).laps)
    )


def ideal_lap_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each car's best lap and the sum of its best sectors, per session."""
    return pace.compute_ideal_laps(
        filter_clean_laps(TimingTables(spark, data_dir).laps)
    )


def caution_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    slowdown_pct: int = 20,
) -> DataFrame:
    """Detect race lap ranges run under caution or in heavy rain, which skew mean lap times."""
    tables = TimingTables(spark, data_dir, location)
    races = select_circuit_races(tables.sessions, years=None)
    periods = pace.detect_caution_periods(
        filter_by_sessions(filter_flying_laps(tables.laps), races), slowdown_pct
    )
    return join_session_attributes(periods, races, CIRCUIT_YEAR_KEY)


def laps_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean laps with circuit, season, session, driver and team attributes.

    A lap is dropped if its session is unknown or its car is not in that session's entry list.
    """
    tables = TimingTables(spark, data_dir)
    return laps.enrich_laps(
        filter_clean_laps(tables.laps), tables.sessions, tables.drivers
    ).select(
        *CIRCUIT_YEAR_KEY,
        "session_name",
        *LAP_KEY,
        "full_name",
        "team_name",
        "lap_duration",
    )


def lap_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean laps with tyre compound, tyre age and weather readings."""
    tables = TimingTables(spark, data_dir)
    return (
        filter_clean_laps(tables.laps)
        .select(*LAP_KEY, "lap_duration", "date_start")
        .transform(laps.with_weather, tables.weather)
        .transform(laps.with_tyre, tables.stints)
        .select(
            *LAP_KEY, "lap_duration", "compound", "tyre_age", *laps.LAP_WEATHER_COLUMNS
        )
    )


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of clean lap times per circuit and year in a single pass."""
    tables = TimingTables(spark, data_dir)
    return pace.approx_lap_quantiles(
        filter_clean_laps(tables.laps), filter_known_locations(tables.sessions)
    )


def approx_driver_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct driver counts from laps per circuit and year, per circuit, and overall."""
    tables = TimingTables(spark, data_dir)
    return pace.approx_driver_counts(
        tables.laps, filter_known_locations(tables.sessions)
    )
