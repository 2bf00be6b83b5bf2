"""Weather reports by circuit and season.

Session-level reports use the raw samples. Climate reports use five-minute means to avoid
overweighting stations that report more frequently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY, SEASONS, WEATHER_MEASURES
from lapledger.operators import weather
from lapledger.operators.sessions import (
    select_circuit_races,
    filter_years,
    filter_races,
)
from lapledger.operators.statistics import describe_columns
from lapledger.operators.weather import resample_weather
from lapledger.sources.tables import TimingTables


def weather_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich raw weather samples with circuit, season and session attributes.

    Samples with no matching session are dropped; ``feed_key_audit`` counts them.
    """
    tables = TimingTables(spark, data_dir)
    return weather.weather_with_session(tables.weather, tables.sessions)


def race_track_temp_by_year(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return the mean track temperature during races, per circuit and year."""
    tables = TimingTables(spark, data_dir, location)
    races = select_circuit_races(tables.sessions, years)
    return weather.compute_mean_reading(
        tables.weather, races, CIRCUIT_YEAR_KEY, "track_temperature"
    )


def rainfall_by_session(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Return the fraction of samples with rainfall, per circuit, year and session name."""
    tables = TimingTables(spark, data_dir, location)
    sessions = filter_years(tables.sessions, years)
    group_columns = (*CIRCUIT_YEAR_KEY, "session_name")
    return weather.compute_mean_reading(
        tables.weather, sessions, group_columns, "rainfall"
    )


def race_wind_polar(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Convert each race wind sample to a point for a polar plot."""
    tables = TimingTables(spark, data_dir, location)
    return weather.build_wind_polar(tables.weather, filter_races(tables.sessions))


def race_wind_rose(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Return wind frequency and mean speed during races, per circuit and compass direction."""
    tables = TimingTables(spark, data_dir, location)
    return weather.build_wind_rose(
        tables.weather, select_circuit_races(tables.sessions, years=None)
    )


def weather_statistics(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Return summary statistics for each weather measure's five-minute means."""
    tables = TimingTables(spark, data_dir)
    resampled = weather.build_weather_store(
        tables.weather, filter_years(tables.sessions, years)
    )
    return describe_columns(resampled, WEATHER_MEASURES)


def air_temp_by_year(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Rank the seasons by mean air temperature over all circuits."""
    tables = TimingTables(spark, data_dir)
    sessions = filter_years(tables.sessions, years)
    return weather.rank_years_by_air_temp(resample_weather(tables.weather), sessions)


def circuit_temperatures(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Compare mean air and track temperature at every circuit."""
    tables = TimingTables(spark, data_dir)
    sessions = filter_years(tables.sessions, years)
    return weather.circuit_temperatures(resample_weather(tables.weather), sessions)


def hottest_circuits(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS, n: int = 5
) -> DataFrame:
    """Return the top ``n`` circuits by mean track temperature."""
    tables = TimingTables(spark, data_dir)
    sessions = filter_years(tables.sessions, years)
    return weather.get_hottest_circuits(resample_weather(tables.weather), sessions, n)
