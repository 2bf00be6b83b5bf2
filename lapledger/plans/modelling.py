"""Jobs and reports that fit a model to the timing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import LAST_SEASON, SEASONS
from lapledger.models import (
    degradation,
    driver_pace,
    lap_forecast,
    next_compound,
    regimes,
)
from lapledger.operators.laps import filter_clean_laps
from lapledger.operators.sessions import select_circuit_races, filter_races
from lapledger.sources.scratch import resolve_output_folder, scratch_tables
from lapledger.sources.summaries import write_summary
from lapledger.sources.tables import TimingTables, replace_table

LAST_TRAINING_YEAR = LAST_SEASON - 1


def adjusted_driver_pace(
    spark: SparkSession, data_dir: str, *, sweeps: int = driver_pace.N_ITERATIONS
) -> DataFrame:
    """Estimate drivers' pace across circuits by separating driver effects from race effects."""
    tables = TimingTables(spark, data_dir)
    races = filter_races(tables.sessions)
    return driver_pace.adjusted_driver_pace(
        filter_clean_laps(tables.laps), races, sweeps
    )


def tyre_degradation_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Estimate tyre degradation in seconds per lap for each circuit and compound."""
    tables = TimingTables(spark, data_dir, location)
    races = select_circuit_races(tables.sessions, years)
    return degradation.estimate_tyre_degradation(
        filter_clean_laps(tables.laps), tables.stints, races
    )


def lap_time_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a race lap time model on past seasons, predict later ones, and write error metrics."""
    tables = TimingTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    laps = filter_clean_laps(tables.laps)
    with scratch_tables(spark) as materialize:
        forecast = lap_forecast.forecast_lap_times(
            laps,
            tables.stints,
            tables.weather,
            tables.sessions,
            last_training_year,
            materialize,
        )
        stored = replace_table(forecast, folder, "lap_time_forecast")
    error_metrics = lap_forecast.compute_forecast_errors(stored).first()
    write_summary(spark, folder, "lap_time_forecast", error_metrics.asDict())
    return stored.drop("baseline")


def next_compound_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Train a next-compound classifier on past races, predict later ones, and report accuracy."""
    tables = TimingTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    tyre_choices = next_compound.build_tyre_choices(
        tables.stints, tables.weather, tables.sessions
    )
    with scratch_tables(spark) as materialize:
        predictions = next_compound.predict_next_compound(
            tyre_choices, last_training_year, materialize
        )
        stored = replace_table(predictions, folder, "next_compound")
    accuracy = next_compound.compute_prediction_accuracy(stored).first()
    write_summary(spark, folder, "next_compound", accuracy.asDict())
    return stored.drop("baseline")


def weather_regimes(
    spark: SparkSession, data_dir: str, *, n_regimes: int = 4
) -> DataFrame:
    """Cluster sessions into weather regimes so pace can be compared under similar conditions."""
    return regimes.weather_regimes(TimingTables(spark, data_dir).weather, n_regimes)
