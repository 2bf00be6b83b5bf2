"""Jobs that combine the results of several reports or earlier exports into one table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY, DEFAULT_CIRCUIT, RUN_KEY, SEASONS
from lapledger.operators import drivers, overviews, pace, pits, strategies, weather
from lapledger.operators.joins import join_on
from lapledger.operators.laps import filter_flying_laps
from lapledger.operators.sessions import (
    select_circuit_races,
    filter_by_sessions,
    filter_races,
    join_session_attributes,
)
from lapledger.operators.tyres import filter_bounded_stints
from lapledger.plans import extracts
from lapledger.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, build_schema
from lapledger.session import map_concurrently
from lapledger.sources.csv import export_csv, read_csv
from lapledger.sources.scratch import cached, resolve_output_folder
from lapledger.sources.tables import TimingTables, replace_table

# Columns that the reports read from the ``laps_with_positions`` and ``driver_profile`` extracts.
_EXPORTED_LAPS = build_schema(
    session_key=BIGINT,
    driver_number=BIGINT,
    session_type=STRING,
    is_pit_out_lap=BOOLEAN,
    lap_duration=DOUBLE,
)
_EXPORTED_PROFILE = build_schema(
    year=INT, number=BIGINT, team=STRING, country=STRING, wins=BIGINT
)


def race_fact_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``race_facts``: entry, result, pace, pit stops, tyres and rain per car and race."""
    tables = TimingTables(spark, data_dir)
    facts = overviews.race_facts(
        filter_races(tables.sessions),
        tables.drivers,
        tables.session_results,
        tables.laps,
        tables.pit_stops,
        tables.stints,
        tables.weather,
    )
    return replace_table(facts, resolve_output_folder(spark, output_dir), "race_facts")


def circuit_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    location: str = DEFAULT_CIRCUIT,
    years: Sequence[int] = SEASONS,
    laps_csv: str | None = None,
) -> DataFrame:
    """Export a circuit's yearly fastest lap, pit stats, most common strategy and track temperature.

    The three underlying reports are exported to the same directory. If ``laps_csv`` is set, fastest
    laps are computed from that ``laps_with_positions`` extract.
    """
    tables = TimingTables(spark, data_dir, location)
    folder = resolve_output_folder(spark, output_dir)
    races = select_circuit_races(tables.sessions, years)
    if laps_csv is None:
        laps = join_on(
            tables.laps, tables.positions.select(*RUN_KEY).distinct(), RUN_KEY, "semi"
        )
    else:
        exported_laps = read_csv(spark, laps_csv, _EXPORTED_LAPS)
        laps = filter_by_sessions(filter_races(exported_laps, "session_type"), races)
    stops = pits.count_tyre_changes(
        join_session_attributes(tables.pit_stops, races, CIRCUIT_YEAR_KEY),
        tables.stints,
    )
    stints = join_session_attributes(
        filter_bounded_stints(tables.stints), races, CIRCUIT_YEAR_KEY
    )
    sequences = strategies.build_strategy_sequences(
        stints, (*CIRCUIT_YEAR_KEY, *RUN_KEY)
    )
    track_temperatures = weather.compute_mean_reading(
        tables.weather, races, CIRCUIT_YEAR_KEY, "track_temperature"
    )
    detail_reports = {
        "pit_stats_by_year": pits.pit_stats_by_year(stops),
        "strategy_counts": strategies.strategy_counts(sequences),
        "race_track_temp_by_year": track_temperatures,
    }
    exported_reports = map_concurrently(
        spark,
        lambda name: export_csv(detail_reports[name], folder, name),
        detail_reports,
    )
    fastest_laps = pace.find_yearly_records(filter_flying_laps(laps), races)
    with cached(
        overviews.summarize_circuit_seasons(races, fastest_laps, *exported_reports)
    ) as season_summary:
        return export_csv(season_summary, folder, "circuit_report", ["year"])


def driver_profile_report(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Sequence[int] = SEASONS,
    profile_csv: str | None = None,
) -> DataFrame:
    """Rank the driver profile's teams by latest-season wins and its countries by driver count.

    ``profile_csv`` is the path to a ``driver_profile`` export. If omitted, the profile is built.
    """
    if profile_csv is None:
        profile = extracts.driver_profile_build(spark, data_dir, years=years)
    else:
        profile = read_csv(spark, profile_csv, _EXPORTED_PROFILE)
    return drivers.compute_profile_rankings(profile, max(years))
