"""DuckDB SQL equivalents of the models in ``modelling`` that have a uniquely determined result."""

from lapledger.plans.common_sql import IS_CIRCUIT_RACE, CLEAN_LAPS, IN_SEASONS, milli

_ITERATION_CTES = ",\n".join(f"""races_{iteration} AS (
    SELECT session_key, avg(y - effect) AS effect
    FROM runs JOIN drivers_{iteration - 1} USING (driver_number) GROUP BY session_key
), drivers_{iteration} AS (
    SELECT driver_number, avg(y - effect) AS effect, count(*) AS n_races
    FROM runs JOIN races_{iteration} USING (session_key) GROUP BY driver_number
)""" for iteration in range(1, 11))

ADJUSTED_DRIVER_PACE = f"""
WITH {CLEAN_LAPS}, runs AS MATERIALIZED (
    SELECT session_key, driver_number, ln(min(lap_duration)) AS y
    FROM clean JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND lap_duration > 0 GROUP BY session_key, driver_number
), drivers_0 AS (
    SELECT DISTINCT driver_number, 0e0 AS effect FROM runs
), {_ITERATION_CTES}
SELECT driver_number, n_races, exp(effect) AS pace_factor FROM drivers_10
"""

TYRE_DEGRADATION_FIT = f"""
WITH {CLEAN_LAPS}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS stint
    FROM (SELECT DISTINCT * FROM stints WHERE compound IS NOT NULL)
), points AS (
    SELECT location, compound, stint, lap_number AS x, {milli("lap_duration")} AS y
    FROM clean JOIN sessions USING (session_key) JOIN numbered USING (session_key, driver_number)
    WHERE {IS_CIRCUIT_RACE} AND {IN_SEASONS} AND x > 1 AND x BETWEEN lap_start AND lap_end
    QUALIFY y <= min(y) OVER (PARTITION BY stint) + 5000
), centred AS (
    SELECT location, compound, stint, x - avg(x) OVER (PARTITION BY stint) AS dx,
        (y - avg(y) OVER (PARTITION BY stint)) / 1000 AS dy
    FROM points
)
SELECT location, compound, count(DISTINCT stint) AS n_stints, count(*) AS n_laps,
    round(sum(dx * dy) / nullif(sum(dx * dx), 0), 9) + 0e0 AS seconds_per_lap
FROM centred GROUP BY location, compound
"""
