"""DuckDB SQL equivalents of the ``tyres`` reports, using their default parameters."""

from lapledger.plans.common_sql import (
    IS_CIRCUIT_RACE,
    IN_SEASONS,
    round_half_up_sql,
    describe_sql,
    round_half_even_sql,
)

_STINTS = f"""bounded AS (
    SELECT location, year, s.*, lap_end - lap_start + 1 AS laps_run
    FROM stints s JOIN sessions USING (session_key)
    WHERE {IS_CIRCUIT_RACE} AND {IN_SEASONS} AND lap_start IS NOT NULL AND lap_end IS NOT NULL
)"""

_RUNS = f"""{_STINTS}, runs AS (
    SELECT location, year, session_key, driver_number,
        string_agg(compound, ' → ' ORDER BY stint_number, compound) AS strategy,
        count(*) AS n_stints, max(stint_number) - 1 AS pit_stops
    FROM bounded GROUP BY ALL
)"""

_RANKED_STRATEGIES = f"""{_RUNS}, totals AS (
    SELECT location, strategy, count(*) AS n FROM runs WHERE n_stints > 1 GROUP BY ALL
), entries AS (
    SELECT location, 0 AS section, strategy, n FROM totals WHERE n > 1
    UNION ALL
    SELECT location, 1, 'Other (one-off strategies)', count(*) FROM totals WHERE n = 1
    GROUP BY location
), listed AS (
    SELECT *, (row_number() OVER (
        PARTITION BY location ORDER BY section, n DESC, strategy NULLS LAST
    ))::INT AS place FROM entries
)"""

_STOP_RANK = "(rank() OVER (PARTITION BY location, year ORDER BY pit_stops DESC))::INT"

STINT_LENGTH_BY_COMPOUND = f"""
WITH {_STINTS}
SELECT location, compound, {describe_sql("laps_run", 1)}
FROM bounded WHERE compound IS NOT NULL GROUP BY location, compound
"""

AVG_STINT_LENGTH = f"""
WITH {_STINTS}
SELECT location, year, compound, {round_half_up_sql("sum(laps_run) * 1000", "count(*)", 1)} AS avg_stint_length,
    count(*) AS n_stints
FROM bounded GROUP BY location, year, compound
"""

COMPOUND_SHARE = f"""
WITH {_STINTS}, counted AS (
    SELECT location, year, compound, count(*) AS n_stints,
        sum(count(*)) OVER (PARTITION BY location, year) AS n_all
    FROM bounded WHERE compound IS NOT NULL GROUP BY location, year, compound
)
SELECT * EXCLUDE (n_all), {round_half_even_sql("n_stints * 100000", "n_all", 1)} AS share_pct FROM counted
"""

STARTING_COMPOUNDS = f"""
WITH {_STINTS}
SELECT location, year, compound, count(*) AS freq
FROM bounded WHERE stint_number = 1 AND compound IS NOT NULL GROUP BY ALL
"""

PIT_STOPS_PER_DRIVER = f"""
WITH {_RUNS}
SELECT location, year, session_key, driver_number, pit_stops, {_STOP_RANK} AS rank FROM runs
"""

PIT_STOP_DISTRIBUTION = f"""
WITH {_RUNS} SELECT location, year, {describe_sql("pit_stops", 1)} FROM runs GROUP BY location, year
"""

MOST_PIT_STOPS = f"""
WITH {_RUNS}
SELECT location, year, {_STOP_RANK} AS rank, session_key, driver_number, name_acronym, full_name,
    pit_stops
FROM runs JOIN (
    SELECT DISTINCT session_key, driver_number, name_acronym, full_name FROM drivers
    WHERE name_acronym IS NOT NULL AND full_name IS NOT NULL
) USING (session_key, driver_number)
QUALIFY rank <= 2
"""

STRATEGY_SEQUENCES = f"WITH {_RUNS} SELECT * EXCLUDE (pit_stops) FROM runs"

STRATEGY_COUNTS = f"""
WITH {_RUNS}
SELECT location, year, strategy, n_stints - 1 AS stops, count(*) AS drivers
FROM runs WHERE n_stints > 1 GROUP BY ALL
"""

STRATEGY_PIVOT = f"""
WITH {_RUNS}
SELECT location, strategy, count(*) FILTER (year = 2023) AS drivers_2023,
    count(*) FILTER (year = 2024) AS drivers_2024, count(*) FILTER (year = 2025) AS drivers_2025
FROM runs WHERE n_stints > 1 GROUP BY ALL
"""

STRATEGY_TOTALS = f"""
WITH {_RANKED_STRATEGIES} SELECT location, place, strategy, n AS drivers, n || ' drivers' AS label FROM listed
"""

STRATEGY_DOMINANCE = f"""
WITH {_RANKED_STRATEGIES}, targets AS (
    SELECT location, coalesce(max(n) FILTER (strategy = 'MEDIUM → HARD'), max(n)) AS target_total
    FROM totals GROUP BY location
)
SELECT location, target_total, coalesce(n, 0) AS next_total, coalesce(target_total / n, 0) AS ratio
FROM targets LEFT JOIN (SELECT * FROM listed WHERE place = 2) USING (location)
"""

STRATEGY_OUTCOMES = f"""
WITH {_RUNS}, finishes AS (
    SELECT session_key, driver_number, min(position) AS finish FROM session_results GROUP BY ALL
)
SELECT location, strategy, count(*) AS n_runs, count(finish) AS n_classified,
    count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
    median(finish::DOUBLE) AS median_finish
FROM runs LEFT JOIN finishes USING (session_key, driver_number) WHERE n_stints > 1 GROUP BY ALL
"""
