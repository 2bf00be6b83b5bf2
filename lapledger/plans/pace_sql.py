"""DuckDB SQL equivalents of the non-approximate ``pace`` reports with default parameters."""

from lapledger.plans.common_sql import (
    ALL_LAPS,
    IS_CIRCUIT_RACE,
    CLEAN_LAPS,
    round_half_up_sql,
    nan_to_null_sql,
    mean,
    milli,
    stddev_milli_sql,
)

_MEAN_LAP_DURATION = round_half_up_sql(f"sum({milli('lap_duration')})", "count(*)", 3)

_CIRCUIT_PACE = f"""{CLEAN_LAPS}, pace AS (
    SELECT location, driver_number, count(*) AS n_laps, {mean("lap_duration")} AS avg_lap
    FROM clean JOIN sessions USING (session_key) WHERE location IS NOT NULL
    GROUP BY location, driver_number
)"""

_PERSONAL_BESTS = f"""{CLEAN_LAPS}, bests AS (
    SELECT location, year, full_name, team_name, min(lap_duration) AS fastest_lap,
        {_MEAN_LAP_DURATION} AS avg_lap
    FROM clean JOIN sessions USING (session_key) JOIN drivers USING (session_key, driver_number)
    WHERE {IS_CIRCUIT_RACE} GROUP BY location, year, full_name, team_name
)"""

_LAP_RECORDS = f"""records AS (
    SELECT location, year, lap_duration AS fastest_lap, session_key, driver_number
    FROM laps JOIN sessions USING (session_key)
    WHERE {IS_CIRCUIT_RACE} AND NOT is_pit_out_lap AND NOT isnan(lap_duration)
    QUALIFY row_number() OVER (
        PARTITION BY location, year ORDER BY lap_duration, session_key, driver_number
    ) = 1
)"""

LAPS_PER_DRIVER = "SELECT driver_number, count(*) AS lap_count FROM laps GROUP BY ALL"

AVG_LAP_BY_DRIVER = f"""
WITH {_CIRCUIT_PACE}
SELECT location, driver_number, avg_lap,
    row_number() OVER (PARTITION BY location ORDER BY avg_lap, driver_number) = 1 AS is_fastest,
    row_number() OVER (PARTITION BY location ORDER BY -avg_lap, driver_number) = 1 AS is_slowest
FROM pace
"""

REGULAR_DRIVER_PACE = f"WITH {_CIRCUIT_PACE} SELECT * FROM pace WHERE n_laps > 20"

REGULAR_DRIVER_LAPS = f"""
WITH {CLEAN_LAPS}
SELECT session_key, driver_number, lap_number, lap_duration
FROM clean QUALIFY count(*) OVER (PARTITION BY driver_number) > 20
"""

LAP_STATS_BY_SESSION = f"""
WITH {ALL_LAPS}
SELECT location, year, session_name, {_MEAN_LAP_DURATION} AS avg_lap, min(lap_duration) AS fastest,
    max(lap_duration) AS slowest, round({stddev_milli_sql("lap_duration")}) / 1000 AS std,
    count(*) AS lap_count
FROM all_laps JOIN sessions USING (session_key)
WHERE location IS NOT NULL AND lap_duration IS NOT NULL GROUP BY location, year, session_name
"""

DRIVER_FASTEST_LAPS = f"WITH {_PERSONAL_BESTS} SELECT * FROM bests"

FASTEST_DRIVERS_GAP = f"""
WITH {_PERSONAL_BESTS}, ranked AS (
    SELECT location, (row_number() OVER (PARTITION BY location
            ORDER BY fastest_lap, full_name NULLS LAST, team_name NULLS LAST))::INT AS place,
        full_name, team_name, fastest_lap,
        round(fastest_lap - min(fastest_lap) OVER (PARTITION BY location), 3) AS diff
    FROM bests WHERE year = 2025
)
SELECT *, printf('+%.3fs', diff) AS label FROM ranked WHERE place <= 10
"""

MEAN_FASTEST_LAP_BY_YEAR = f"""
WITH {_PERSONAL_BESTS}
SELECT location, year, count(*) AS n_drivers, {mean("fastest_lap")} AS mean_fastest_lap
FROM bests GROUP BY location, year
"""

YEARLY_FASTEST_LAP = f"""
WITH {_LAP_RECORDS}
SELECT *, coalesce((
        SELECT min(name_acronym) FROM drivers d
        WHERE d.session_key = r.session_key AND d.driver_number = r.driver_number
    ), driver_number::VARCHAR) AS driver,
    printf('%d:%06.3f', floor(fastest_lap / 60)::BIGINT,
        fastest_lap - 60 * floor(fastest_lap / 60)) AS laptime_text
FROM records r
"""

LAP_RECORD_IMPROVEMENT = f"""
WITH {_LAP_RECORDS}
SELECT location, min(year) AS first_year, max(year) AS last_year,
    round(arg_min(fastest_lap, year) - arg_max(fastest_lap, year), 3) AS improvement,
    count(*)::INT - 1 AS year_span
FROM records GROUP BY location
"""

SECTOR_TIMES = f"""
WITH {CLEAN_LAPS}
SELECT session_key, driver_number, lap_number,
    unnest(['Sector 1', 'Sector 2', 'Sector 3', 'Full Lap']) AS sector_name,
    unnest([duration_sector_1, duration_sector_2, duration_sector_3, lap_duration]) AS duration
FROM clean
"""

IDEAL_LAP_GAP = f"""
WITH {CLEAN_LAPS}
SELECT session_key, driver_number, min(lap_duration) AS best_lap,
    round(min(duration_sector_1) + min(duration_sector_2) + min(duration_sector_3), 3) AS ideal_lap,
    round(best_lap - ideal_lap, 3) AS gap, gap >= 0 AS consistent
FROM clean GROUP BY session_key, driver_number
"""

CAUTION_PERIODS = f"""
WITH judged AS (
    SELECT session_key, lap_number, 5 * {milli("lap_duration")}
        > 6 * min({milli("lap_duration")}) OVER (PARTITION BY session_key, driver_number) AS slow
    FROM laps WHERE NOT is_pit_out_lap AND NOT isnan(lap_duration)
), slowed AS (
    SELECT session_key, list(lap_number ORDER BY lap_number) AS numbers
    FROM (SELECT session_key, lap_number FROM judged GROUP BY ALL HAVING avg(slow::INT) > 0.5)
    GROUP BY session_key
)
SELECT session_key,
    unnest(list_filter(numbers, lambda n: NOT list_contains(numbers, n - 1))) AS first_lap,
    unnest(list_filter(numbers, lambda n: NOT list_contains(numbers, n + 1))) AS last_lap,
    location, year
FROM slowed JOIN sessions USING (session_key) WHERE {IS_CIRCUIT_RACE}
"""

LAPS_WITH_CONTEXT = f"""
WITH {CLEAN_LAPS}
SELECT location, year, session_name, session_key, driver_number, lap_number, full_name, team_name,
    lap_duration
FROM clean JOIN sessions USING (session_key)
JOIN (
    SELECT DISTINCT ON (session_key, driver_number) * FROM drivers
    ORDER BY full_name NULLS LAST, team_name NULLS LAST
) USING (session_key, driver_number)
"""

LAP_CONDITIONS = f"""
WITH {CLEAN_LAPS}, tyres AS (
    SELECT session_key, driver_number, lap_number, compound, lap_number - lap_start AS tyre_age
    FROM clean JOIN stints USING (session_key, driver_number)
    WHERE lap_number BETWEEN lap_start AND lap_end
    QUALIFY row_number() OVER (PARTITION BY session_key, driver_number, lap_number
        ORDER BY stint_number DESC, lap_start DESC, compound DESC NULLS LAST) = 1
), readings AS (
    SELECT session_key, date, {nan_to_null_sql("track_temperature")} AS track,
        {nan_to_null_sql("air_temperature")} AS air, {nan_to_null_sql("rainfall")} AS rain
    FROM weather
    QUALIFY row_number() OVER (PARTITION BY session_key, date
        ORDER BY track DESC NULLS LAST, air DESC NULLS LAST, rain DESC NULLS LAST) = 1
)
SELECT c.session_key, driver_number, lap_number, lap_duration, compound, tyre_age,
    track AS track_temperature, air AS air_temperature, rain AS rainfall
FROM clean c LEFT JOIN tyres USING (session_key, driver_number, lap_number)
ASOF LEFT JOIN readings w ON w.session_key = c.session_key AND w.date <= c.date_start
"""
