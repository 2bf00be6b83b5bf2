"""DuckDB SQL equivalents of the ``results`` reports, using their default parameters."""

from lapledger.plans.common_sql import (
    FINAL_POSITIONS,
    IN_SEASONS,
    PODIUMS,
    SCORED_RESULTS,
    nan_to_null_sql,
    milli,
)
from lapledger.plans.extracts_sql import DRIVER_STANDINGS_SEASONS

RACE_RESULTS = f"WITH {SCORED_RESULTS} SELECT * EXCLUDE (date_start) FROM scored"

CHAMPIONSHIP_PROGRESSION = f"""
WITH {SCORED_RESULTS}
SELECT year, driver_number, session_key, (row_number() OVER season)::INT AS race_number, points,
    (sum(points) OVER season)::BIGINT AS total_points
FROM scored
WINDOW season AS (PARTITION BY year, driver_number ORDER BY date_start NULLS LAST, session_key)
"""

CONSTRUCTOR_POINTS = f"""
WITH {SCORED_RESULTS}, teams AS (
    SELECT session_key, driver_number, min(team_name) AS team_name FROM drivers GROUP BY ALL
)
SELECT year, team_name, count(*) AS n_starts, sum(points)::BIGINT AS points
FROM scored LEFT JOIN teams USING (session_key, driver_number) GROUP BY ALL
"""

LATEST_STANDINGS = f"""
SELECT * REPLACE ({nan_to_null_sql("points_current")} AS points_current) FROM championship_drivers
WHERE session_key = (
    SELECT max(session_key) FROM sessions WHERE session_name = 'Race' AND year = 2025
)
"""

SEASON_OPENERS = f"""
SELECT * FROM sessions WHERE session_name = 'Race' AND {IN_SEASONS}
QUALIFY row_number() OVER (PARTITION BY year ORDER BY date_start NULLS LAST, session_key) = 1
"""

WINS_AND_PODIUMS = f"WITH {PODIUMS} SELECT * FROM podiums"

TOP_TEAMS_BY_WINS = f"""
WITH {PODIUMS}, first_teams AS (
    SELECT driver_number,
        first(team_name ORDER BY date_start NULLS LAST, session_key, team_name NULLS LAST) AS team
    FROM drivers JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND year = 2025 GROUP BY driver_number
), totals AS (
    SELECT team, coalesce(sum(wins), 0)::BIGINT AS wins
    FROM first_teams LEFT JOIN podiums USING (driver_number) WHERE team IS NOT NULL GROUP BY team
)
SELECT (row_number() OVER (ORDER BY wins DESC, team))::INT AS place, team, wins
FROM totals QUALIFY place <= 3
"""

DRIVERS_PER_COUNTRY = f"""
WITH first_countries AS (
    SELECT first(country_code
        ORDER BY year, date_start NULLS LAST, session_key, country_code NULLS LAST) AS country
    FROM drivers JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND {IN_SEASONS} GROUP BY driver_number
)
SELECT country, count(*) AS n_drivers,
    row_number() OVER (ORDER BY count(*) DESC, country) = 1 AS is_leader
FROM first_countries WHERE country IS NOT NULL GROUP BY country
"""

DRIVER_TEAM_HISTORY = """
WITH entries AS (
    SELECT driver_number, session_key, date_start, min(team_name) AS team_name
    FROM drivers JOIN sessions USING (session_key)
    WHERE team_name IS NOT NULL AND date_start IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY driver_number ORDER BY date_start, session_key)
        - row_number() OVER (PARTITION BY driver_number, team_name ORDER BY date_start, session_key)
        AS island
    FROM entries
), spells AS (
    SELECT driver_number, team_name, min(date_start) AS valid_from, count(*) AS n_sessions,
        first(session_key ORDER BY date_start, session_key) AS first_key
    FROM islands GROUP BY driver_number, team_name, island
)
SELECT driver_number, (row_number() OVER career)::INT AS spell, team_name, valid_from,
    lead(valid_from) OVER career AS valid_to, n_sessions
FROM spells WINDOW career AS (PARTITION BY driver_number ORDER BY valid_from, first_key)
"""

TEAMMATE_GROUPS = """
WITH RECURSIVE teammates AS (
    SELECT DISTINCT a.driver_number AS one, b.driver_number AS other
    FROM drivers a JOIN drivers b USING (session_key, team_name)
), reached(driver_number, origin) AS (
    SELECT DISTINCT driver_number, driver_number FROM drivers
    UNION
    SELECT other, origin FROM reached JOIN teammates ON one = driver_number WHERE origin < other
)
SELECT driver_number, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY driver_number
"""

LAP_CHART = f"""
WITH ends AS (
    SELECT session_key, driver_number, lap_number,
        l.date_start + to_milliseconds({milli("lap_duration")}::BIGINT) AS date_end
    FROM laps l JOIN sessions USING (session_key)
    WHERE session_name = 'Race' AND l.date_start IS NOT NULL AND NOT isnan(lap_duration)
), logged AS (
    SELECT session_key, driver_number, date, max(position) AS position FROM positions GROUP BY ALL
)
SELECT e.*, position FROM ends e ASOF LEFT JOIN logged p
    ON p.session_key = e.session_key AND p.driver_number = e.driver_number AND p.date <= e.date_end
"""

QUALIFYING_TO_RACE_GAIN = f"""
WITH {FINAL_POSITIONS}, weekends AS (
    SELECT r.session_key, r.year, max(q.session_key) AS qualifying_key
    FROM sessions r JOIN sessions q USING (meeting_key)
    WHERE r.session_name = 'Race' AND q.session_name = 'Qualifying' GROUP BY ALL
)
SELECT w.session_key, r.driver_number, year, q.position AS qualifying_position,
    r.position AS race_position, q.position - r.position AS places_gained
FROM weekends w JOIN finals r ON r.session_key = w.session_key
JOIN finals q ON q.session_key = qualifying_key AND q.driver_number = r.driver_number
"""

RESULT_RECONCILIATION = f"""
WITH {FINAL_POSITIONS}, official AS (
    SELECT session_key, driver_number, min(position) AS position, count(*) AS n
    FROM session_results GROUP BY ALL
), compared AS (
    SELECT session_key, driver_number, f.position AS timing_position,
        o.position AS official_position,
        CASE WHEN f.date IS NULL THEN 'no_timing' WHEN o.n IS NULL THEN 'no_result'
            WHEN f.position IS DISTINCT FROM o.position THEN 'differs' END AS issue
    FROM finals f FULL JOIN official o USING (session_key, driver_number)
)
SELECT c.* FROM compared c JOIN sessions USING (session_key)
WHERE session_name = 'Race' AND issue IS NOT NULL
"""

TEAMMATE_HEAD_TO_HEAD = """
WITH cars AS (
    SELECT session_key, driver_number, min(team_name) AS team_name,
        coalesce(min(position), 1e18) AS result
    FROM drivers LEFT JOIN session_results USING (session_key, driver_number) GROUP BY 1, 2
), duels AS (
    SELECT year, team_name, a.driver_number AS driver_a, b.driver_number AS driver_b,
        session_name = 'Race' AS is_race, sign(b.result - a.result) AS lead
    FROM cars a JOIN cars b USING (session_key, team_name) JOIN sessions USING (session_key)
    WHERE driver_a < driver_b AND session_name IN ('Qualifying', 'Race')
)
SELECT year, team_name, driver_a, driver_b, count(*) FILTER (NOT is_race) AS n_qualifying,
    count(*) FILTER (NOT is_race AND lead > 0) AS qualifying_wins_a,
    count(*) FILTER (NOT is_race AND lead < 0) AS qualifying_wins_b,
    count(*) FILTER (is_race) AS n_races, count(*) FILTER (is_race AND lead > 0) AS race_wins_a,
    count(*) FILTER (is_race AND lead < 0) AS race_wins_b
FROM duels GROUP BY ALL
"""

SESSION_SERIES_MATCH = f"""
WITH published AS (
    SELECT DISTINCT year, series, trim(lower(nfc_normalize(driver)), ' ') AS name
    FROM ({DRIVER_STANDINGS_SEASONS}) WHERE series IS NOT NULL
), entered AS (
    SELECT DISTINCT session_key, year,
        nullif(trim(lower(nfc_normalize(full_name)), ' '), '') AS name
    FROM sessions LEFT JOIN drivers USING (session_key) WHERE {IN_SEASONS}
), best AS (
    SELECT DISTINCT ON (session_key) session_key, series, count(*) AS score
    FROM entered JOIN published USING (year, name) GROUP BY 1, 2 ORDER BY score DESC, series
)
SELECT session_key, year, if(2 * score > n_drivers, series, NULL) AS series, n_drivers,
    coalesce(score, 0) AS n_matched
FROM (SELECT session_key, year, count(name) AS n_drivers FROM entered GROUP BY ALL)
LEFT JOIN best USING (session_key)
"""

_LAP_STARTS = f"""starts AS (
    SELECT session_key, driver_number, lap_number, min(laps.date_start) AS began,
        min(laps.date_start + to_milliseconds({milli("lap_duration")}::BIGINT)) AS timed,
        bool_or(is_pit_out_lap) AS from_pits
    FROM laps JOIN sessions USING (session_key) WHERE session_name = 'Race' GROUP BY ALL
), next_starts AS (
    SELECT session_key, driver_number, lap_number::BIGINT - 1 AS lap_number, began AS ended
    FROM starts
)"""

RACE_GAPS = f"""
WITH {_LAP_STARTS}, ends AS (
    SELECT starts.*, coalesce(timed, ended) AS date_end
    FROM starts LEFT JOIN next_starts USING (session_key, driver_number, lap_number)
)
SELECT session_key, driver_number, lap_number, date_end, (row_number() OVER field)::INT AS place,
    (epoch_us(date_end) - epoch_us(first(date_end) OVER field)) / 1e6 AS gap_to_leader,
    lag(driver_number) OVER field AS driver_ahead,
    (epoch_us(date_end) - epoch_us(lag(date_end) OVER field)) / 1e6 AS gap_to_ahead
FROM ends WHERE date_end IS NOT NULL
WINDOW field AS (PARTITION BY session_key, lap_number ORDER BY date_end, driver_number)
"""

ON_TRACK_OVERTAKES = f"""
WITH {_LAP_STARTS}, racing AS (
    SELECT * FROM starts JOIN next_starts USING (session_key, driver_number, lap_number)
    WHERE began IS NOT NULL AND ended IS NOT NULL AND from_pits IS NOT TRUE AND NOT EXISTS (
        FROM pit_stops p WHERE p.session_key = starts.session_key
            AND p.driver_number = starts.driver_number
            AND starts.lap_number::BIGINT - p.lap_number IN (0, 1)
    )
)
SELECT session_key, a.driver_number, count(DISTINCT lap_number) AS n_racing_laps,
    count(*) FILTER (a.began > b.began AND a.ended < b.ended) AS passes_made,
    count(*) FILTER (a.began < b.began AND a.ended > b.ended) AS passes_suffered
FROM racing a JOIN racing b USING (session_key, lap_number) GROUP BY ALL
"""

UNDERCUT_OUTCOMES = f"""
WITH {_LAP_STARTS}, placed AS (
    SELECT *, row_number() OVER field AS place, lag(driver_number) OVER field AS rival
    FROM starts WHERE began IS NOT NULL
    WINDOW field AS (PARTITION BY session_key, lap_number ORDER BY began, driver_number)
), stops AS (
    SELECT *, (
        SELECT min(lap_number)::BIGINT FROM pit_stops p WHERE p.session_key = placed.session_key
            AND p.driver_number = rival AND p.lap_number >= placed.lap_number
    ) AS answer
    FROM placed SEMI JOIN pit_stops USING (session_key, driver_number, lap_number)
)
SELECT location, count(*) AS n_attempts, count(*) FILTER (a.place < b.place) AS n_gained,
    count(*) FILTER (a.place > b.place) AS n_failed,
    n_attempts - n_gained - n_failed AS n_undecided,
    n_gained / nullif(n_gained + n_failed, 0) AS success_rate
FROM stops s JOIN sessions USING (session_key)
LEFT JOIN placed a ON a.session_key = s.session_key
    AND a.driver_number = s.driver_number AND a.lap_number = answer + 2
LEFT JOIN placed b ON b.session_key = s.session_key
    AND b.driver_number = s.rival AND b.lap_number = answer + 2
WHERE answer - s.lap_number BETWEEN 1 AND 5 AND {IN_SEASONS} AND location IS NOT NULL
GROUP BY location
"""
