"""DuckDB SQL equivalents of the jobs in ``overviews``, using their default settings."""

from lapledger.plans.common_sql import IN_SEASONS, nan_to_null_sql, milli
from lapledger.plans.extracts_sql import DRIVER_PROFILE_BUILD, LAPS_WITH_POSITIONS
from lapledger.plans.pits_sql import PIT_STATS_BY_YEAR
from lapledger.plans.tyres_sql import STRATEGY_COUNTS
from lapledger.plans.weather_sql import RACE_TRACK_TEMP_BY_YEAR

_RUN_KEY_COLUMNS = "session_key, driver_number"
_FEEDS = ("drivers", "session_results", "laps", "pit_stops", "stints")

RACE_FACT_TABLE_BUILD = f"""
WITH runs AS (
    {" UNION ".join(f"SELECT {_RUN_KEY_COLUMNS} FROM {feed}" for feed in _FEEDS)}
), entries AS (
    SELECT {_RUN_KEY_COLUMNS}, min(full_name) AS full_name, min(team_name) AS team_name
    FROM drivers GROUP BY ALL
), results AS (
    SELECT {_RUN_KEY_COLUMNS}, min(position) AS position FROM session_results GROUP BY ALL
), pace AS (
    SELECT {_RUN_KEY_COLUMNS}, count(DISTINCT lap_number) AS n_laps,
        min({nan_to_null_sql("lap_duration")}) FILTER (NOT is_pit_out_lap) AS best_lap
    FROM laps GROUP BY ALL
), stops AS (
    SELECT {_RUN_KEY_COLUMNS}, count(*) AS n_stops, sum(millis) / 1000 AS pit_seconds
    FROM (SELECT {_RUN_KEY_COLUMNS}, lap_number, min({milli("pit_duration")}) AS millis
        FROM pit_stops WHERE lap_number IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), tyres AS (
    SELECT {_RUN_KEY_COLUMNS}, string_agg(compound, ' → ' ORDER BY stint_number) AS strategy
    FROM (SELECT {_RUN_KEY_COLUMNS}, stint_number, min(compound) AS compound FROM stints GROUP BY ALL)
    GROUP BY ALL
), rain AS (
    SELECT session_key, bool_or({nan_to_null_sql("rainfall")} > 0) AS rained FROM weather GROUP BY ALL
)
SELECT {_RUN_KEY_COLUMNS}, driver_number || '_' || session_key AS driver_session_key, year, location,
    full_name, team_name, position, coalesce(n_laps, 0) AS n_laps, best_lap,
    coalesce(n_stops, 0) AS n_stops, pit_seconds, strategy, rained
FROM runs JOIN sessions USING (session_key)
LEFT JOIN entries USING ({_RUN_KEY_COLUMNS}) LEFT JOIN results USING ({_RUN_KEY_COLUMNS}) LEFT JOIN pace USING ({_RUN_KEY_COLUMNS})
LEFT JOIN stops USING ({_RUN_KEY_COLUMNS}) LEFT JOIN tyres USING ({_RUN_KEY_COLUMNS}) LEFT JOIN rain USING (session_key)
WHERE session_name = 'Race'
"""

CIRCUIT_REPORT = f"""
WITH races AS (
    SELECT session_key, location, year FROM sessions
    WHERE location = 'Monza' AND session_name = 'Race' AND {IN_SEASONS}
), records AS (
    SELECT DISTINCT ON (year) year, lap_duration AS fastest_lap, driver_number
    FROM ({LAPS_WITH_POSITIONS}) SEMI JOIN races USING (session_key)
    WHERE session_type = 'Race' AND NOT is_pit_out_lap AND lap_duration IS NOT NULL
    ORDER BY lap_duration, session_key, driver_number
), favourites AS (
    SELECT location, year, first(strategy ORDER BY n DESC, strategy) AS top_strategy
    FROM (SELECT location, year, strategy, sum(drivers) AS n FROM ({STRATEGY_COUNTS}) GROUP BY ALL)
    WHERE strategy IS NOT NULL GROUP BY ALL
)
SELECT year, fastest_lap, driver_number,
    round((SELECT arg_min(fastest_lap, year) FROM records) - fastest_lap, 3) AS improvement,
    coalesce(n_stops, 0) AS n_stops, median AS median_stop, top_strategy, avg_track_temperature
FROM (SELECT DISTINCT location, year FROM races)
LEFT JOIN records USING (year)
LEFT JOIN ({PIT_STATS_BY_YEAR}) USING (location, year)
LEFT JOIN favourites USING (location, year)
LEFT JOIN ({RACE_TRACK_TEMP_BY_YEAR}) USING (location, year)
"""

DRIVER_PROFILE_REPORT = f"""
WITH profile AS (
    SELECT year, number, wins, nullif(team, '') AS team, nullif(country, '') AS country
    FROM ({DRIVER_PROFILE_BUILD})
), totals AS (
    SELECT 'team_wins' AS ranking, team AS label, sum(wins)::BIGINT AS total
    FROM profile WHERE year = 2025 GROUP BY team
    UNION ALL
    SELECT 'country_drivers', country, count(*)
    FROM (SELECT DISTINCT ON (number) country FROM profile ORDER BY year, country NULLS LAST)
    GROUP BY country
)
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY total DESC, label)::INT AS place,
    label, total
FROM totals WHERE label IS NOT NULL QUALIFY place <= 3 OR ranking = 'country_drivers'
"""
