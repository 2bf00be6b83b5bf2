"""DuckDB SQL equivalents of the ``weather`` reports, using their default parameters."""

from lapledger.domain import WEATHER_MEASURES
from lapledger.plans.common_sql import (
    IS_CIRCUIT_RACE,
    IN_SEASONS,
    WEATHER_BUCKETS,
    describe_columns_sql,
    round_half_even_sql,
    nan_to_null_sql,
    mean,
)

_CIRCUIT_MEAN_TEMPERATURES = f"""{WEATHER_BUCKETS}, climates AS (
    SELECT circuit_short_name, {mean("air_temperature")} AS avg_air_temperature,
        {mean("track_temperature")} AS avg_track_temperature
    FROM buckets JOIN sessions USING (session_key) WHERE circuit_short_name IS NOT NULL
    GROUP BY circuit_short_name
)"""

WEATHER_WITH_SESSION = f"""
SELECT session_key, w.meeting_key, date,
    {", ".join(f"{nan_to_null_sql(measure)} AS {measure}" for measure in WEATHER_MEASURES)},
    location, session_type, session_name, year, circuit_short_name
FROM weather w JOIN sessions USING (session_key)
"""

RACE_TRACK_TEMP_BY_YEAR = f"""
SELECT location, year, {mean("track_temperature")} AS avg_track_temperature
FROM weather JOIN sessions USING (session_key) WHERE {IS_CIRCUIT_RACE} AND {IN_SEASONS}
GROUP BY location, year
"""

RAINFALL_BY_SESSION = f"""
SELECT location, year, session_name, {mean("rainfall")} AS avg_rainfall
FROM weather JOIN sessions USING (session_key)
WHERE {IN_SEASONS} AND location IS NOT NULL AND session_name IS NOT NULL
GROUP BY location, year, session_name
"""

RACE_WIND_POLAR = f"""
SELECT location, session_key, date, radians({nan_to_null_sql("wind_direction")}) AS angle_rad,
    {nan_to_null_sql("wind_speed")} AS wind_speed, {nan_to_null_sql("wind_speed")} * 30 AS weight
FROM weather JOIN sessions USING (session_key) WHERE session_name = 'Race'
"""

RACE_WIND_ROSE = f"""
WITH points AS (
    SELECT location, wind_speed, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW'][
        1 + (floor((wind_direction + 22.5) / 45)::BIGINT % 8 + 8) % 8] AS direction
    FROM weather JOIN sessions USING (session_key)
    WHERE {IS_CIRCUIT_RACE} AND NOT isnan(wind_direction) AND NOT isnan(wind_speed)
), counted AS (
    SELECT location, direction, count(*) AS n_samples, {mean("wind_speed")} AS avg_wind_speed,
        sum(count(*)) OVER (PARTITION BY location) AS n_all
    FROM points GROUP BY location, direction
)
SELECT location, direction, n_samples, {round_half_even_sql("n_samples * 100000", "n_all", 1)} AS share_pct,
    avg_wind_speed
FROM counted
"""

WEATHER_STATISTICS = f"""
WITH {WEATHER_BUCKETS} {describe_columns_sql("buckets", WEATHER_MEASURES)}
"""

AIR_TEMP_BY_YEAR = f"""
WITH {WEATHER_BUCKETS}
SELECT year, {mean("air_temperature")} AS avg_air_temperature,
    (row_number() OVER (ORDER BY avg_air_temperature DESC, year))::INT AS place
FROM buckets JOIN sessions USING (session_key) GROUP BY year
"""

CIRCUIT_TEMPERATURES = f"""
WITH {_CIRCUIT_MEAN_TEMPERATURES} SELECT *, avg_track_temperature - avg_air_temperature AS gap FROM climates
"""

HOTTEST_CIRCUITS = f"""
WITH {_CIRCUIT_MEAN_TEMPERATURES}
SELECT (row_number() OVER (ORDER BY avg_track_temperature DESC, circuit_short_name))::INT AS place,
    circuit_short_name, avg_track_temperature
FROM climates QUALIFY place <= 5
"""
