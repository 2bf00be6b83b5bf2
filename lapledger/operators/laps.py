"""Lap cleaning, validation and reshaping.

There are three lap filters, and each can yield a different fastest lap: ``filter_timed_laps``
keeps every lap with a time, ``filter_flying_laps`` excludes pit out laps, and ``filter_clean_laps``
also requires sector times and speeds.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, try_subtract, when

from lapledger.domain import CIRCUIT_YEAR_KEY, LAP_KEY, RUN_KEY, SECTOR_COLUMNS
from lapledger.functions.columns import is_present
from lapledger.functions.exact import SCALE, thousandths
from lapledger.functions.racing import driver_session_key
from lapledger.operators.asof import asof_join
from lapledger.operators.frames import select_existing_columns
from lapledger.operators.joins import join_lap_ranges, join_on
from lapledger.operators.ranking import asc_nulls_last, get_first_per_key, top_per_group
from lapledger.operators.sessions import filter_by_sessions, join_session_attributes
from lapledger.operators.tyres import build_tyre_lap_ranges

# The columns of the exported lap table, in the order that dashboards expect.
LAP_TABLE_COLUMNS = (
    "meeting_key",
    "session_key",
    "driver_number",
    "lap_number",
    "date_start",
    "duration_sector_1",
    "duration_sector_2",
    "duration_sector_3",
    "i1_speed",
    "i2_speed",
    "is_pit_out_lap",
    "lap_duration",
    "segments_sector_1",
    "segments_sector_2",
    "segments_sector_3",
    "st_speed",
    "driver_session_key",
)

# Maps each label in the dashboard's sector selector to its duration column.
SECTOR_COLUMNS_BY_LABEL = {
    "Sector 1": "duration_sector_1",
    "Sector 2": "duration_sector_2",
    "Sector 3": "duration_sector_3",
    "Full Lap": "lap_duration",
}

LAP_WEATHER_COLUMNS = ("track_temperature", "air_temperature", "rainfall")


def is_flying() -> Column:
    """Check that a lap has a duration and that ``is_pit_out_lap`` is explicitly false."""
    return col("is_pit_out_lap").eqNullSafe(False) & is_present("lap_duration")


def is_fully_timed() -> Column:
    """Check that a lap is a flying lap with all three sector times."""
    return is_flying() & is_present(*SECTOR_COLUMNS)


def has_speeds() -> Column:
    """Check for first intermediate and speed trap readings. The second intermediate is optional."""
    return is_present("i1_speed", "st_speed")


def cleaning_rules() -> dict[str, Column]:
    """Return the lap validation rules, keyed by the names used in audits and quarantines."""
    return {"lap_timing": is_fully_timed(), "lap_speeds": has_speeds()}


def filter_timed_laps(laps: DataFrame) -> DataFrame:
    """Keep laps that have a duration, including pit out laps."""
    return laps.where(is_present("lap_duration"))


def filter_flying_laps(laps: DataFrame) -> DataFrame:
    """Keep flying laps, which are eligible for lap records."""
    return laps.where(is_flying())


def filter_clean_laps(laps: DataFrame, require_speeds: bool = True) -> DataFrame:
    """Keep laps that are valid for pace comparisons."""
    return laps.where(
        is_fully_timed() & has_speeds() if require_speeds else is_fully_timed()
    )


def rejected_laps(laps: DataFrame) -> DataFrame:
    """Return laps dropped by ``filter_clean_laps``, with the first failed rule in ``rule_name``."""
    first_failed_rule = coalesce(
        *(when(~rule, name) for name, rule in cleaning_rules().items())
    )
    return laps.withColumn("rule_name", first_failed_rule).where(
        "rule_name IS NOT NULL"
    )


def build_lap_table(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all laps for ``sessions``, uncleaned, with the available ``LAP_TABLE_COLUMNS``."""
    session_laps = filter_by_sessions(laps, sessions)
    if "driver_number" in laps.columns:
        session_laps = session_laps.withColumn(
            "driver_session_key", driver_session_key()
        )
    return select_existing_columns(session_laps, LAP_TABLE_COLUMNS)


def enrich_laps(laps: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Join session and driver attributes to each lap, dropping laps that lack either match.

    Conflicting driver entries are deduplicated by keeping the alphabetically first name and team.
    """
    name_columns = ("full_name", "team_name")
    entries = get_first_per_key(
        drivers.select(*RUN_KEY, *name_columns), RUN_KEY, asc_nulls_last(*name_columns)
    )
    return join_on(
        laps,
        join_session_attributes(entries, sessions, [*CIRCUIT_YEAR_KEY, "session_name"]),
        RUN_KEY,
    )


def summarize_lap_quality(laps: DataFrame) -> DataFrame:
    """Return one row with counts of all laps, missing lap and sector times, and pit out laps."""
    return laps.agg(
        count("*").alias("total"),
        count_if(~is_present("lap_duration")).alias("missing_laptime"),
        *(
            count_if(~is_present(sector)).alias(f"missing_sector_{number}")
            for number, sector in enumerate(SECTOR_COLUMNS, start=1)
        ),
        count_if("is_pit_out_lap").alias("pit_out_laps"),
    )


def preview_laps(laps: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` laps by key, sorting on all selected columns for determinism."""
    columns = (*LAP_KEY, "lap_duration", "date_start")
    return top_per_group(laps.select(*columns), [], asc_nulls_last(*columns), n).select(
        "place", *columns
    )


def compute_sector_residuals(laps: DataFrame) -> DataFrame:
    """Return each lap's time, sector sum and residual (lap time minus sector sum)."""
    lap_time = thousandths("lap_duration")
    sector_sum = reduce(add, map(thousandths, SECTOR_COLUMNS))
    return laps.select(
        *LAP_KEY,
        (lap_time / SCALE).alias("laptime"),
        (sector_sum / SCALE).alias("sector_sum"),
        ((lap_time - sector_sum) / SCALE).alias("residual"),
    )


def unpivot_sector_times(laps: DataFrame) -> DataFrame:
    """Unpivot each lap into four ``duration`` rows: one per sector and one for the full lap."""
    value_columns = [
        col(column).alias(label) for label, column in SECTOR_COLUMNS_BY_LABEL.items()
    ]
    return laps.unpivot(list(LAP_KEY), value_columns, "sector_name", "duration")


def with_tyre(laps: DataFrame, stints: DataFrame) -> DataFrame:
    """Add each lap's tyre ``compound`` and ``tyre_age`` in laps, or null if unknown."""
    joined = join_lap_ranges(laps, build_tyre_lap_ranges(stints), RUN_KEY, "left")
    tyre_age = try_subtract("lap_number", "fitted_on")
    return joined.select(*laps.columns, "compound", tyre_age.alias("tyre_age"))


def with_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the session's latest weather sample as of each lap's start time."""
    return asof_join(laps, weather, ["session_key"], "date_start", LAP_WEATHER_COLUMNS)
