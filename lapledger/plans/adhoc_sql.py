"""DuckDB equivalent of the default ``adhoc`` query, using only the raw tables."""

from lapledger.plans.common_sql import (
    CLEAN_LAPS,
    IN_SEASONS,
    WEATHER_BUCKETS,
    nan_to_null_sql,
)

_SESSION_FILTER = "t WHERE t.session_key = s.session_key"

RACE_OVERVIEW = f"""
WITH {CLEAN_LAPS}, {WEATHER_BUCKETS}
SELECT session_key, location, year,
    (SELECT nullif(count(DISTINCT driver_number), 0) FROM drivers {_SESSION_FILTER}) AS n_cars,
    (SELECT nullif(count(*), 0) FROM clean {_SESSION_FILTER}) AS n_clean_laps,
    (SELECT min(lap_duration) FROM clean {_SESSION_FILTER}) AS fastest_lap,
    (SELECT count(DISTINCT compound) FROM stints {_SESSION_FILTER} GROUP BY t.session_key) AS n_compounds,
    (SELECT nullif(count(*), 0) FROM pit_stops {_SESSION_FILTER}) AS n_stops,
    (SELECT min({nan_to_null_sql("pit_duration")}) FROM pit_stops {_SESSION_FILTER}) AS fastest_stop,
    (SELECT max(track_temperature) FROM buckets {_SESSION_FILTER}) AS peak_track_temperature
FROM sessions s WHERE session_name = 'Race' AND {IN_SEASONS}
"""
