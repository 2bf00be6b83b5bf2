"""Race results, points and championship tables.

Points are derived from the position log, while wins and podiums use the official classification.
``reconcile_results`` reports discrepancies between the two sources.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    floor,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    substring_index,
    unix_seconds,
    when,
)

from lapledger.domain import LAST_SEASON, RUN_KEY, SEASONS
from lapledger.functions.racing import POINTS, points_for
from lapledger.operators.positions import latest_positions
from lapledger.operators.ranking import asc_nulls_last, with_running_totals
from lapledger.operators.sessions import (
    filter_years,
    filter_by_sessions,
    filter_races,
    join_session_attributes,
)

PODIUM_PLACES = 3

# The fields of each kind of external standings file, in file order.
STANDINGS_FIELDS = {
    "driver": (
        "season",
        "series",
        "round_number",
        "driver",
        "team",
        "position",
        "points",
    ),
    "constructor": ("season", "series", "round_number", "team", "position", "points"),
}


def build_race_results(
    laps: DataFrame, positions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the final ``position`` of each car with both laps and logged positions in a race."""
    races = filter_races(sessions)
    session_cols = ("year", "date_start")
    runs_with_laps = filter_by_sessions(laps, races).select(*RUN_KEY).distinct()
    final_positions = latest_positions(
        join_session_attributes(positions, races, session_cols),
        (*RUN_KEY, *session_cols),
    )
    return final_positions.select(*RUN_KEY, "position", *session_cols).join(
        runs_with_laps, list(RUN_KEY)
    )


def build_race_results_from_laps(laps_with_positions: DataFrame) -> DataFrame:
    """Build race results from each run's last non-null position, ordered by lap number."""
    lap_position = when(isnotnull("position"), struct("lap_number", "position"))
    return (
        filter_races(laps_with_positions, "session_type")
        .dropna(subset=["year", *RUN_KEY])
        .groupBy(*RUN_KEY, "year")
        .agg(F.max(lap_position)["position"].alias("position"))
    )


def championship_standings(
    results: DataFrame, points: Mapping[int, int] = POINTS
) -> DataFrame:
    """Sum points per season and driver, excluding sprint and bonus points. Zero totals are kept."""
    total_points = F.sum(points_for("position", points)).alias("points")
    return results.groupBy("year", "driver_number").agg(total_points)


def championship_progression(
    results: DataFrame, points: Mapping[int, int] = POINTS
) -> DataFrame:
    """Compute each driver's cumulative season points after every race. Undated races sort last."""
    epoch_day = coalesce(floor(unix_seconds("date_start") / 86_400), lit(2**62))
    totals = with_running_totals(
        results.withColumn("points", points_for("position", points)),
        ["year", "driver_number"],
        epoch_day,
        asc_nulls_last("date_start", "session_key"),
        race_number=lit(1),
        total_points=col("points"),
    )
    race_number = col("race_number").cast("int").alias("race_number")
    return totals.select(
        "year", "driver_number", "session_key", race_number, "points", "total_points"
    )


def get_official_positions(session_results: DataFrame) -> DataFrame:
    """Return each run's best classified ``position``, or null if it was not classified."""
    return session_results.groupBy(*RUN_KEY).agg(F.min("position").alias("position"))


def wins_and_podiums(
    session_results: DataFrame, sessions: DataFrame, year: int = LAST_SEASON
) -> DataFrame:
    """Count a season's race ``wins`` and ``podiums`` for each driver with a podium finish."""
    podium_finishes = session_results.where(col("position") <= PODIUM_PLACES)
    return (
        filter_by_sessions(
            podium_finishes, filter_races(filter_years(sessions, [year]))
        )
        .groupBy("driver_number")
        .agg(count_if(col("position") == 1).alias("wins"), count("*").alias("podiums"))
    )


def get_latest_standings(
    championship_drivers: DataFrame, sessions: DataFrame, year: int = LAST_SEASON
) -> DataFrame:
    """Return the standings published after the season's race with the largest ``session_key``."""
    races = filter_races(filter_years(sessions, [year]))
    last_race_key = races.agg(F.max("session_key")).scalar()
    return championship_drivers.where(col("session_key") == last_race_key)


def reconcile_results(
    positions: DataFrame, session_results: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return race runs missing from one source, or whose timing and official positions differ."""
    timing = latest_positions(positions).selectExpr(
        *RUN_KEY, "position AS timing_position", "true AS timed"
    )
    official = get_official_positions(session_results).selectExpr(
        *RUN_KEY, "position AS official_position", "true AS listed"
    )
    issue = (
        when(isnull("timed"), "no_timing")
        .when(isnull("listed"), "no_result")
        .when(~equal_null("timing_position", "official_position"), "differs")
    )
    issues = (
        timing.join(official, list(RUN_KEY), "full")
        .select(*RUN_KEY, "timing_position", "official_position", issue.alias("issue"))
        .where("issue IS NOT NULL")
    )
    return filter_by_sessions(issues, filter_races(sessions))


def parse_standings_files(standings_files: DataFrame, kind: str) -> DataFrame:
    """Parse all standings CSV files of one kind into string columns, skipping header lines.

    Each line is parsed separately, so an unbalanced quote corrupts only that record.
    """
    schema = ", ".join(f"`{field}` STRING" for field in STANDINGS_FIELDS[kind])
    return (
        standings_files.where(col("kind") == kind)
        .select(
            "file_id", posexplode(split("content", r"\r?\n")).alias("index", "line")
        )
        .where("index > 0 AND line <> ''")
        .select("file_id", inline(array(from_csv("line", schema, {"escape": '"'}))))
    )


def select_season_standings(
    standings: DataFrame, years: Sequence[int] = SEASONS
) -> DataFrame:
    """Filter to the given seasons and replace ``season`` with an integer ``year`` column.

    Seasons formatted like ``2024.0`` are accepted. Other columns and column order are preserved.
    """
    season = col("season").cast("string")
    accepted_values = [f"{year}{suffix}" for year in years for suffix in ("", ".0")]
    return (
        standings.where(season.isin(accepted_values))
        .withColumn("season", substring_index(season, ".", 1).try_cast("int"))
        .withColumnRenamed("season", "year")
    )
