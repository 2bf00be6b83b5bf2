"""DuckDB SQL equivalents of the jobs in ``extracts``, using their default settings."""

from lapledger.plans.common_sql import (
    ALL_LAPS,
    BUCKET_START,
    HAS_ALL_MEASURES,
    FINAL_POSITIONS,
    IN_SEASONS,
    PODIUMS,
    SCORED_RESULTS,
    TYRE_CHANGES,
    round_half_even_sql,
    nan_to_null_sql,
    mean,
    milli,
)

_IS_MAIN_SESSION = "session_name IN ('Race', 'Qualifying')"
_IS_HOME_SESSION = f"location = 'Monza' AND {_IS_MAIN_SESSION} AND year <= 2025"
_RUN_KEY = "driver_number || '_' || session_key AS driver_session_key"

_HOME_ROSTER = f"""home AS (
    SELECT session_key, year FROM sessions
    WHERE location = 'Monza' AND session_name = 'Race' AND {IN_SEASONS}
), roster AS (
    SELECT DISTINCT year, driver_number, name_acronym, full_name, team_name
    FROM drivers JOIN home USING (session_key)
)"""


def _standings_sql(kind: str, fields: tuple[str, ...]) -> str:
    columns = ", ".join(
        f"fields[{index}] AS {name}" for index, name in enumerate(fields, start=2)
    )
    return rf"""
WITH lines AS (
    SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM standings_files WHERE kind = '{kind}'
), split AS (
    SELECT file_id, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%'
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE f END, '')
    ) AS fields FROM lines
)
SELECT file_id, fields[1][:4]::INT AS year, {columns}
FROM split WHERE regexp_full_match(fields[1], '202[345](\.0)?')
"""


def _rounded_mean_sql(measure: str, digits: int = 1) -> str:
    return f"{round_half_even_sql(f'sum({milli(measure)})', f'count({nan_to_null_sql(measure)})', digits)} AS {measure}"


SESSION_DRIVERS_EXTRACT = f"""
SELECT d.*, session_name, year, {_RUN_KEY}
FROM drivers d JOIN sessions USING (session_key) WHERE {_IS_HOME_SESSION}
"""

LAP_TABLE_EXTRACT = f"""
WITH {ALL_LAPS}
SELECT l.meeting_key, l.* EXCLUDE (meeting_key), {_RUN_KEY}
FROM all_laps l JOIN sessions USING (session_key) WHERE {_IS_HOME_SESSION}
"""

FINAL_POSITIONS_EXTRACT = f"""
WITH {FINAL_POSITIONS}
SELECT session_key, driver_number, position, session_name AS session_type, year, {_RUN_KEY}
FROM finals JOIN sessions USING (session_key) WHERE {_IS_HOME_SESSION}
"""

STINT_TABLE_EXTRACT = f"""
WITH {_HOME_ROSTER}
SELECT s.*, home.year, lap_end - lap_start + 1 AS stint_length, name_acronym, full_name, team_name
FROM stints s JOIN home USING (session_key) LEFT JOIN roster USING (year, driver_number)
"""

PIT_COMPOUND_EXTRACT = f"""
WITH {_HOME_ROSTER}, {TYRE_CHANGES}
SELECT session_key, driver_number, lap_number, pit_duration, lane_duration, year,
    lap_number + 1 AS stint_lap_start, lap_start, compound, stint_number,
    name_acronym, full_name, team_name
FROM changes JOIN home USING (session_key) LEFT JOIN roster USING (year, driver_number)
"""

DRIVER_PROFILE_BUILD = f"""
WITH {PODIUMS}, openers AS (
    SELECT * FROM sessions WHERE session_name = 'Race' AND {IN_SEASONS}
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY date_start NULLS LAST, session_key) = 1
), roster AS (
    SELECT DISTINCT full_name, name_acronym, driver_number, country_code, team_name, session_key,
        year, session_name, session_type
    FROM drivers JOIN openers USING (session_key)
), published AS (
    SELECT * EXCLUDE (session_key) FROM championship_drivers WHERE session_key = (
        SELECT max(session_key) FROM sessions WHERE session_name = 'Race' AND year = 2025
    )
)
SELECT full_name AS name, name_acronym, driver_number AS number, country_code AS country,
    team_name AS team, session_key, year, session_name, session_type,
    {nan_to_null_sql("points_current")} AS current_points_2025,
    position_current AS championship_position_2025,
    coalesce(p.wins, 0) AS wins, coalesce(p.podiums, 0) AS podiums
FROM roster LEFT JOIN published USING (driver_number) LEFT JOIN podiums p USING (driver_number)
"""

LAPS_WITH_POSITIONS = f"""
WITH {ALL_LAPS}, {FINAL_POSITIONS}
SELECT l.meeting_key, l.* EXCLUDE (meeting_key), {_RUN_KEY}, position,
    CASE WHEN f.date IS NOT NULL THEN session_name END AS session_type,
    CASE WHEN f.date IS NOT NULL THEN year END AS year
FROM all_laps l JOIN sessions USING (session_key)
LEFT JOIN finals f USING (session_key, driver_number) WHERE {_IS_MAIN_SESSION}
"""

CHAMPIONSHIP_STANDINGS = f"""
WITH {SCORED_RESULTS}
SELECT year, driver_number, sum(points)::BIGINT AS points FROM scored GROUP BY ALL
"""

DRIVER_STANDINGS_SEASONS = _standings_sql(
    "driver", ("series", "round_number", "driver", "team", "position", "points")
)

CONSTRUCTOR_STANDINGS_SEASONS = _standings_sql(
    "constructor", ("series", "round_number", "team", "position", "points")
)

CLEAN_WEATHER_EXPORT = f"""
SELECT session_key, session_type, session_name, year, circuit_short_name, {BUCKET_START} AS date,
    {_rounded_mean_sql("pressure")}, {_rounded_mean_sql("track_temperature")},
    {mean("rainfall")} AS rainfall, {_rounded_mean_sql("wind_speed")},
    {_rounded_mean_sql("wind_direction", 0)}, {_rounded_mean_sql("humidity")},
    {_rounded_mean_sql("air_temperature")}
FROM weather JOIN sessions USING (session_key)
WHERE session_type || session_name || circuit_short_name IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6 HAVING {HAS_ALL_MEASURES}
"""
