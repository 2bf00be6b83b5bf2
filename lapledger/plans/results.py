"""Reports on race results, championship standings and drivers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import LAST_SEASON, RUN_KEY, SEASONS
from lapledger.functions.racing import points_for
from lapledger.models import teammates
from lapledger.operators import battles, drivers, positions, standings
from lapledger.operators.sessions import (
    select_circuit_races,
    filter_years,
    get_first_race_per_year,
    filter_by_sessions,
    filter_races,
)
from lapledger.sources.tables import TimingTables


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's final position and points per race."""
    tables = TimingTables(spark, data_dir)
    results = standings.build_race_results(
        tables.laps, tables.positions, tables.sessions
    )
    return results.select(
        "year", *RUN_KEY, "position", points_for("position").alias("points")
    )


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's cumulative season points after each race."""
    tables = TimingTables(spark, data_dir)
    results = standings.build_race_results(
        tables.laps, tables.positions, tables.sessions
    )
    return standings.championship_progression(results)


def constructor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum race points per season and team for comparison with the published standings."""
    tables = TimingTables(spark, data_dir)
    results = standings.build_race_results(
        tables.laps, tables.positions, tables.sessions
    )
    return drivers.compute_constructor_points(results, tables.drivers)


def latest_standings(
    spark: SparkSession, data_dir: str, *, year: int = LAST_SEASON
) -> DataFrame:
    """Return the standings published after the season's race with the highest session key."""
    tables = TimingTables(spark, data_dir)
    return standings.get_latest_standings(
        tables.championship_drivers, tables.sessions, year
    )


def season_openers(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Return each season's first race, whose entry list is used to build the driver profile."""
    return get_first_race_per_year(TimingTables(spark, data_dir).sessions, years)


def wins_and_podiums(
    spark: SparkSession, data_dir: str, *, year: int = LAST_SEASON
) -> DataFrame:
    """Count each driver's race wins and podiums in one season."""
    tables = TimingTables(spark, data_dir)
    return standings.wins_and_podiums(tables.session_results, tables.sessions, year)


def top_teams_by_wins(
    spark: SparkSession, data_dir: str, *, year: int = LAST_SEASON, n: int = 3
) -> DataFrame:
    """Return the top ``n`` teams by their drivers' race wins in one season."""
    tables = TimingTables(spark, data_dir)
    return drivers.get_top_teams_by_wins(
        tables.drivers, tables.sessions, tables.session_results, year, n
    )


def drivers_per_country(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Count race drivers per country and flag the country with the most."""
    tables = TimingTables(spark, data_dir)
    return drivers.drivers_per_country(tables.drivers, tables.sessions, years)


def driver_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver number's team membership history from the entry lists."""
    tables = TimingTables(spark, data_dir)
    return drivers.build_driver_team_history(tables.drivers, tables.sessions)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, for comparing drivers in equal cars."""
    return teammates.find_teammate_groups(TimingTables(spark, data_dir).drivers)


def lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's running position at the end of every timed race lap."""
    tables = TimingTables(spark, data_dir)
    races = filter_races(tables.sessions)
    return positions.lap_chart(
        filter_by_sessions(tables.laps, races),
        filter_by_sessions(tables.positions, races),
    )


def qualifying_to_race_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positions each driver gained between qualifying and the race finish."""
    tables = TimingTables(spark, data_dir)
    return positions.qualifying_to_race_gain(tables.positions, tables.sessions)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the official results and the position log used to compute points."""
    tables = TimingTables(spark, data_dir)
    return standings.reconcile_results(
        tables.positions, tables.session_results, tables.sessions
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute qualifying and race head-to-head scores per teammate pair and season."""
    tables = TimingTables(spark, data_dir)
    return drivers.compute_teammate_head_to_head(
        tables.drivers, tables.session_results, tables.sessions
    )


def session_series_match(
    spark: SparkSession, data_dir: str, *, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Infer each session's racing series by matching its entry list against external standings."""
    tables = TimingTables(spark, data_dir)
    parsed_standings = standings.parse_standings_files(tables.standings_files, "driver")
    season_standings = standings.select_season_standings(parsed_standings, years)
    return drivers.match_series(
        filter_years(tables.sessions, years), tables.drivers, season_standings
    )


def race_gaps(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compute each car's time gap to the leader and to the car ahead on every race lap."""
    tables = TimingTables(spark, data_dir, location)
    return battles.race_gaps(
        filter_by_sessions(tables.laps, filter_races(tables.sessions))
    )


def on_track_overtakes(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Count how often each car overtook and was overtaken per race, excluding pit stops."""
    tables = TimingTables(spark, data_dir, location)
    races = filter_races(tables.sessions)
    laps = filter_by_sessions(tables.laps, races)
    stops = filter_by_sessions(tables.pit_stops, races)
    return battles.count_on_track_overtakes(battles.get_racing_laps(laps, stops))


def undercut_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    years: Sequence[int] = SEASONS,
) -> DataFrame:
    """Compute how often an undercut (pitting before the car ahead) succeeded at each circuit."""
    tables = TimingTables(spark, data_dir, location)
    races = select_circuit_races(tables.sessions, years)
    laps = filter_by_sessions(tables.laps, races)
    stops = filter_by_sessions(tables.pit_stops, races)
    return battles.compute_undercut_outcomes(laps, stops, races)
