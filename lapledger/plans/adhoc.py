"""Ad hoc Spark SQL queries over the raw and derived tables."""

import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from lapledger.domain import CIRCUIT_YEAR_KEY
from lapledger.operators.drivers import with_driver
from lapledger.operators.laps import filter_clean_laps, build_lap_table
from lapledger.operators.pits import get_tyre_changes
from lapledger.operators.positions import final_positions, laps_with_positions
from lapledger.operators.sessions import (
    filter_years,
    join_session_attributes,
    with_session_order,
)
from lapledger.operators.strategies import build_strategy_sequences
from lapledger.operators.tyres import filter_bounded_stints, with_stint_length
from lapledger.operators.weather import (
    build_dashboard_weather,
    build_weather_store,
    weather_with_session,
)
from lapledger.schemas import SCHEMAS
from lapledger.sources.tables import TimingTables

_ABOUT_SESSION = (*CIRCUIT_YEAR_KEY, "session_name")

DERIVED_TABLES: dict[str, Callable[[TimingTables], DataFrame]] = {
    "sessions_data": lambda t: with_session_order(filter_years(t.sessions)),
    "laps_clean": lambda t: filter_clean_laps(t.laps),
    "final_positions": lambda t: final_positions(t.positions, t.sessions),
    "laps_with_positions": lambda t: laps_with_positions(
        build_lap_table(t.laps, t.sessions), final_positions(t.positions, t.sessions)
    ),
    "stint_table": lambda t: with_driver(
        join_session_attributes(
            with_stint_length(t.stints), t.sessions, _ABOUT_SESSION
        ),
        t.drivers,
    ),
    "pit_with_compound": lambda t: with_driver(
        join_session_attributes(
            get_tyre_changes(t.pit_stops, t.stints), t.sessions, _ABOUT_SESSION
        ),
        t.drivers,
    ),
    "strategies": lambda t: build_strategy_sequences(filter_bounded_stints(t.stints)),
    "session_weather": lambda t: weather_with_session(t.weather, t.sessions),
    "weather_buckets": lambda t: build_weather_store(
        t.weather, filter_years(t.sessions)
    ),
    "clean_weather": lambda t: build_dashboard_weather(t.weather, t.sessions),
}

RACE_OVERVIEW = """
WITH field AS (
    SELECT session_key, count(DISTINCT driver_number) AS n_cars FROM drivers GROUP BY session_key
), pace AS (
    SELECT session_key, count(*) AS n_clean_laps, min(lap_duration) AS fastest_lap
    FROM laps_clean GROUP BY session_key
), tyres AS (
    SELECT session_key, count(DISTINCT compound) AS n_compounds FROM stints GROUP BY session_key
), stops AS (
    SELECT session_key, count(*) AS n_stops, min(pit_duration) AS fastest_stop
    FROM pit_stops GROUP BY session_key
), heat AS (
    SELECT session_key, max(track_temperature) AS peak_track_temperature
    FROM weather_buckets GROUP BY session_key
)
SELECT session_key, location, year, n_cars, n_clean_laps, fastest_lap, n_compounds, n_stops,
    fastest_stop, peak_track_temperature
FROM sessions_data
LEFT JOIN field USING (session_key)
LEFT JOIN pace USING (session_key)
LEFT JOIN tyres USING (session_key)
LEFT JOIN stops USING (session_key)
LEFT JOIN heat USING (session_key)
WHERE session_name = 'Race'
"""


def _load_available_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Load the named raw or derived tables, skipping any with inputs missing from ``data_dir``."""
    tables, loaded = TimingTables(spark, data_dir), {}
    for name in names:
        with suppress(FileNotFoundError):
            is_raw = name in SCHEMAS
            loaded[name] = (
                getattr(tables, name) if is_raw else DERIVED_TABLES[name](tables)
            )
    return loaded


def register_views(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = (*SCHEMAS, *DERIVED_TABLES),
) -> list[str]:
    """Register tables as temporary views for ``spark.sql`` and return the registered names.

    Views are evaluated lazily. Any with input tables missing from ``data_dir`` are skipped.
    """
    loaded = _load_available_tables(spark, data_dir, names)
    for name, df in loaded.items():
        df.createOrReplaceTempView(name)
    return list(loaded)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = RACE_OVERVIEW,
    args: dict[str, object] | None = None,
    frames: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a Spark SQL query over the tables. The default query returns one summary row per race.

    ``args`` binds named parameters such as ``:location``, and ``frames`` exposes additional
    DataFrames as tables. Only tables referenced in the query are loaded. They are scoped to the
    query as CTEs, so the session's existing views are unaffected.
    """
    tokens = set(re.findall(r"\w+", sql.lower()))
    tables = _load_available_tables(
        spark, data_dir, sorted(tokens & {*SCHEMAS, *DERIVED_TABLES})
    )
    tables |= frames or {}
    if not tables:
        return spark.sql(sql, args)
    bindings = {f"table{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({query}\n)", args, **bindings)
