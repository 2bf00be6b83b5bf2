"""DuckDB SQL for the row counts that ``refresh`` reports with default parameters."""

from lapledger.plans import extracts_sql, stores_sql

_JOBS = {
    "session_drivers_extract": extracts_sql.SESSION_DRIVERS_EXTRACT,
    "lap_table_extract": extracts_sql.LAP_TABLE_EXTRACT,
    "final_positions_extract": extracts_sql.FINAL_POSITIONS_EXTRACT,
    "stint_table_extract": extracts_sql.STINT_TABLE_EXTRACT,
    "pit_compound_extract": extracts_sql.PIT_COMPOUND_EXTRACT,
    "session_dimension_build": stores_sql.SESSION_DIMENSION_BUILD,
    "weather_store_build": stores_sql.WEATHER_STORE_BUILD,
    "driver_profile_build": extracts_sql.DRIVER_PROFILE_BUILD,
    "clean_laps_build": stores_sql.CLEAN_LAPS_BUILD,
    "laps_with_positions": extracts_sql.LAPS_WITH_POSITIONS,
    "championship_standings": extracts_sql.CHAMPIONSHIP_STANDINGS,
    "driver_standings_seasons": extracts_sql.DRIVER_STANDINGS_SEASONS,
    "constructor_standings_seasons": extracts_sql.CONSTRUCTOR_STANDINGS_SEASONS,
    "clean_weather_export": extracts_sql.CLEAN_WEATHER_EXPORT,
}

FULL_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS job_name, count(*) AS n_rows FROM ({sql})"
    for name, sql in _JOBS.items()
)
