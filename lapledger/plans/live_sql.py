"""DuckDB SQL for the expected output of the jobs in ``live`` once all input is processed."""

from lapledger.plans.common_sql import (
    CLEAN_LAPS,
    FINAL_POSITIONS,
    TYRE_CHANGES,
    resample_weather_sql,
)

STREAM_WEATHER_BUCKETS = resample_weather_sql("weather")

STREAM_LIVE_POSITIONS = f"""
WITH {FINAL_POSITIONS}
SELECT * FROM finals JOIN (
    SELECT session_key, driver_number, count(*) AS n_updates FROM positions GROUP BY ALL
) USING (session_key, driver_number)
"""

STREAM_CLEAN_LAPS = f"WITH {CLEAN_LAPS} SELECT DISTINCT * FROM clean"

STREAM_PIT_COMPOUNDS = f"""
WITH {TYRE_CHANGES}
SELECT session_key, driver_number, lap_number, pit_duration, stint_number, compound FROM changes
"""
