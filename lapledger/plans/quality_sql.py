"""DuckDB SQL equivalents of the ``quality`` reports with default parameters."""

from lapledger.domain import SECTOR_COLUMNS
from lapledger.plans.common_sql import (
    ALL_LAPS,
    CLEAN_LAPS,
    IS_FULLY_TIMED,
    describe_columns_sql,
    nan_to_null_sql,
    milli,
)
from lapledger.schemas import FEED_KEYS, SCHEMAS


def _get_column_expressions(table: str) -> list[tuple[str, str, str]]:
    """Return each column's name, data type and SQL expression, with NaN converted to null."""
    column_types = (
        (field.name, field.dataType.simpleString()) for field in SCHEMAS[table]
    )
    return [
        (name, dtype, nan_to_null_sql(name) if dtype == "double" else name)
        for name, dtype in column_types
    ]


LAP_QUALITY_SUMMARY = f"""
WITH {ALL_LAPS}
SELECT count(*) AS total, count(*) - count(lap_duration) AS missing_laptime,
    count(*) - count(duration_sector_1) AS missing_sector_1,
    count(*) - count(duration_sector_2) AS missing_sector_2,
    count(*) - count(duration_sector_3) AS missing_sector_3,
    count(*) FILTER (is_pit_out_lap) AS pit_out_laps
FROM all_laps
"""

CLEANING_AUDIT = f"""
WITH {CLEAN_LAPS}, audit AS (
    SELECT 'lap_timing' AS rule_name, count(*) AS rows_before,
        count(*) FILTER ({IS_FULLY_TIMED}) AS rows_after FROM all_laps
    UNION ALL
    SELECT 'lap_speeds', count(*), (SELECT count(*) FROM clean) FROM all_laps WHERE {IS_FULLY_TIMED}
    UNION ALL
    SELECT 'stint_bounds', count(*), count(lap_start <= lap_end) FROM stints
)
SELECT *, rows_before - rows_after AS rows_removed FROM audit
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
    count(*) AS n_rows, count({expr}) AS n_present, count(*) - count({expr}) AS n_missing,
    {"NULL" if dtype.startswith("array") else f"count(DISTINCT {expr})"} AS n_distinct
FROM {table}"""
    for table in ("laps", "pit_stops", "stints", "weather")
    for name, dtype, expr in _get_column_expressions(table)
)

FEED_KEY_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
    coalesce(sum(variants), 0)::BIGINT AS n_distinct_rows, count(*) AS n_keys,
    count(*) FILTER (variants > 1) AS n_conflicting_keys,
    (SELECT count(*) FROM {table} ANTI JOIN sessions USING (session_key)) AS n_orphan_rows
FROM (
    SELECT count(*) AS variants FROM (
        SELECT DISTINCT {", ".join(f"{expr} AS {name}" for name, _, expr in _get_column_expressions(table))}
        FROM {table}
    ) GROUP BY {", ".join(keys)}
)""" for table, keys in FEED_KEYS.items()
)

_LAP_MEASURES = (
    "lap_number",
    *SECTOR_COLUMNS,
    "i1_speed",
    "i2_speed",
    "lap_duration",
    "st_speed",
)

CLEAN_LAP_STATISTICS = (
    f"WITH {CLEAN_LAPS} {describe_columns_sql('clean', _LAP_MEASURES)}"
)

CLEAN_LAP_VALUE_COUNTS = f"WITH {CLEAN_LAPS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS n_laps
FROM clean GROUP BY {name}"""
    for name in ("driver_number", "session_key", "is_pit_out_lap")
)

SECTOR_RESIDUALS = f"""
WITH {CLEAN_LAPS}, summed AS (SELECT *, {" + ".join(map(milli, SECTOR_COLUMNS))} AS sectors FROM clean)
SELECT session_key, driver_number, lap_number, lap_duration AS laptime,
    sectors / 1e3 AS sector_sum, ({milli("lap_duration")} - sectors) / 1e3 AS residual
FROM summed
"""

LAP_PREVIEW = f"""
WITH {ALL_LAPS}
SELECT (row_number() OVER (ORDER BY session_key, driver_number, lap_number,
        lap_duration NULLS LAST, date_start NULLS LAST))::INT AS place,
    session_key, driver_number, lap_number, lap_duration, date_start
FROM all_laps QUALIFY place <= 5
"""
