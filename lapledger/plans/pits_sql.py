"""DuckDB SQL equivalents of the ``pits`` reports with default parameters."""

from lapledger.plans.common_sql import (
    IS_CIRCUIT_RACE,
    IN_SEASONS,
    TYRE_CHANGES,
    round_half_up_sql,
    describe_sql,
    round_half_even_sql,
    nan_to_null_sql,
    milli,
    quarters,
    stddev_milli_sql,
)

_STOPS = f"""{TYRE_CHANGES}, stops AS (
    SELECT c.*, location, year FROM changes c JOIN sessions USING (session_key)
    WHERE {IS_CIRCUIT_RACE} AND {IN_SEASONS}
), named AS (
    SELECT * FROM stops LEFT JOIN (
        SELECT DISTINCT session_key, driver_number, name_acronym, full_name, team_name FROM drivers
    ) USING (session_key, driver_number)
)"""

_PIT_DURATION_MILLIS = milli("pit_duration")
_MEDIAN_QUARTER_MILLIS = quarters("pit_duration", 0.5)

_CREWS = f"""{_STOPS}, crews AS (
    SELECT location, team_name, count(*) AS n_stops, {_MEDIAN_QUARTER_MILLIS} AS quarters,
        max(pit_duration) AS slowest
    FROM named WHERE team_name IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
)"""

PIT_DATA_CHECK = f"""
WITH {_STOPS}
SELECT location, year, count(*) AS n_stops, count(lane_duration) AS n_lane_durations,
    count(*) FILTER (lane_duration IS DISTINCT FROM pit_duration) AS n_different,
    n_different = 0 AS identical
FROM stops GROUP BY location, year
"""

PIT_LANE_MISMATCHES = f"""
WITH {_STOPS}
SELECT location, year, session_key, driver_number, lap_number, name_acronym, pit_duration,
    lane_duration
FROM named WHERE lane_duration IS DISTINCT FROM pit_duration
"""

PIT_DURATION_DISTRIBUTION = f"""
WITH {_STOPS} SELECT location, {describe_sql("pit_duration", 2)} FROM stops GROUP BY location
"""

PIT_STATS_BY_YEAR = f"""
WITH {_STOPS}
SELECT location, year, count(*) AS n_stops, {round_half_even_sql(f"sum({_PIT_DURATION_MILLIS})", "count(*)", 2)} AS mean,
    {round_half_even_sql(_MEDIAN_QUARTER_MILLIS, "4", 2)} AS median, {round_half_even_sql(f"min({_PIT_DURATION_MILLIS})", "1", 2)} AS fastest,
    {round_half_even_sql(f"max({_PIT_DURATION_MILLIS})", "1", 2)} AS slowest
FROM stops GROUP BY location, year
"""

PIT_STATS_BY_TEAM = f"""
WITH {_STOPS}
SELECT location, team_name, count(*) AS n_stops, {round_half_even_sql(_MEDIAN_QUARTER_MILLIS, "4", 2)} AS median,
    {round_half_even_sql(f"sum({_PIT_DURATION_MILLIS})", "count(*)", 2)} AS mean,
    round_even({stddev_milli_sql("pit_duration")} / 10, 0) / 100 AS std,
    {round_half_even_sql(f"min({_PIT_DURATION_MILLIS})", "1", 2)} AS fastest
FROM named WHERE team_name IS NOT NULL GROUP BY location, team_name
"""

PIT_CONSISTENCY = f"""
WITH {_STOPS}
SELECT location, team_name, count(*) AS n_stops, {round_half_up_sql(f"min({_PIT_DURATION_MILLIS})", "1", 2)} AS fastest_s,
    {round_half_up_sql(_MEDIAN_QUARTER_MILLIS, "4", 2)} AS median_s, {round_half_up_sql(f"max({_PIT_DURATION_MILLIS})", "1", 2)} AS slowest_s,
    round(slowest_s - median_s, 2) AS worst_vs_median_gap
FROM named GROUP BY location, team_name HAVING count(*) >= 3
"""

PIT_WINDOW_BY_COMPOUND = f"""
WITH {_STOPS}
SELECT location, compound, count(*) AS n_stops,
    {round_half_up_sql("sum(lap_number) * 1000", "count(*)", 1)} AS avg_pit_lap,
    {round_half_up_sql(quarters("lap_number", 0.5), "4", 1)} AS median_pit_lap,
    min(lap_number) AS earliest, max(lap_number) AS latest
FROM stops GROUP BY location, compound
"""

PIT_CREW_RANKING = f"""
WITH {_CREWS}
SELECT location, team_name,
    (row_number() OVER (PARTITION BY location ORDER BY quarters, team_name))::INT AS place,
    n_stops, quarters / 4000 AS median, slowest,
    printf('%.2fs  (%d stops)', {round_half_even_sql("quarters", "4", 2)}, n_stops) AS label
FROM crews
"""

PIT_CREW_HEADLINE = f"""
WITH {_CREWS}, leaders AS (
    SELECT location, first(team_name ORDER BY quarters, team_name) AS fastest_team,
        min(quarters) / 4000 AS fastest_median, (max(quarters) - min(quarters)) / 4000 AS gap
    FROM crews GROUP BY location
), worst AS (
    SELECT location, pit_duration AS worst_duration, team_name AS worst_team, year AS worst_year
    FROM named QUALIFY row_number() OVER (PARTITION BY location
        ORDER BY pit_duration DESC, session_key, driver_number, team_name NULLS LAST) = 1
)
SELECT * FROM leaders JOIN worst USING (location)
"""

SLOWEST_STOPS = f"""
WITH {_STOPS}
SELECT location,
    (row_number() OVER (PARTITION BY location ORDER BY pit_duration DESC, session_key,
        driver_number, lap_number, compound, name_acronym NULLS LAST, team_name NULLS LAST
    ))::INT AS place,
    year, name_acronym, team_name, lap_number, compound, pit_duration
FROM named QUALIFY place <= 10
"""

STOPS_WITHOUT_STINT = f"""
SELECT location, year, session_key, driver_number, lap_number,
    {nan_to_null_sql("pit_duration")} AS pit_duration
FROM pit_stops p JOIN sessions USING (session_key)
WHERE {IS_CIRCUIT_RACE} AND {IN_SEASONS} AND NOT EXISTS (
    SELECT 1 FROM stints s WHERE s.session_key = p.session_key
        AND s.driver_number = p.driver_number AND lap_start = lap_number::BIGINT + 1
)
"""
