"""DuckDB SQL that reproduces the output of the ``stores`` jobs, using their default parameters."""

from lapledger.plans.common_sql import CLEAN_LAPS, IN_SEASONS, WEATHER_BUCKETS

SESSION_DIMENSION_BUILD = f"""
SELECT *, coalesce(list_position([
    'Practice 1', 'Practice 2', 'Practice 3', 'Sprint Shootout', 'Sprint Qualifying', 'Sprint',
    'Qualifying', 'Race'
], session_name), 99) AS session_order
FROM sessions WHERE {IN_SEASONS}
"""

WEATHER_STORE_BUILD = f"WITH {WEATHER_BUCKETS} SELECT * FROM buckets"

CLEAN_LAPS_BUILD = f"WITH {CLEAN_LAPS} SELECT * FROM clean"

DASHBOARD_TABLES_EXPORT = """
SELECT 'drivers' AS table_name, count(*) AS n_rows, 7 AS n_columns,
    max(meeting_key) AS first_sort_value, min(meeting_key) AS last_sort_value FROM drivers
UNION ALL SELECT 'sessions', count(*), 8, min(year), max(year) FROM sessions
UNION ALL SELECT 'session_results', count(*), 3, max(session_key), min(session_key)
    FROM session_results
UNION ALL SELECT 'meetings', count(*), 4, max(year), min(year) FROM meetings
"""
