"""SQL fragments shared by the DuckDB queries. Each table must be registered as a view."""

from lapledger.domain import WEATHER_MEASURES


def nan_to_null_sql(column: str) -> str:
    """Return SQL that replaces NaN with null in a double column."""
    return f"(CASE WHEN NOT isnan({column}) THEN {column} END)"


def milli(column: str) -> str:
    """Return SQL that converts a number to integer thousandths."""
    return f"({nan_to_null_sql(column)}::DECIMAL(18, 3) * 1000)::HUGEINT"


def round_half_up_sql(total: str, count: str, digits: int) -> str:
    """Return SQL that converts ``total / count`` from thousandths, rounding half away from zero."""
    divisor = f"(({count})::HUGEINT * {10 ** (3 - digits)})"
    return f"(sign({total}) * ((2 * abs({total}) + {divisor}) // (2 * {divisor})))::DOUBLE / 1e{digits}"


def round_half_even_sql(total: str, count: str, digits: int) -> str:
    """Return SQL that converts ``total / count`` from thousandths, rounding half to even."""
    divisor = f"(({count})::HUGEINT * {10 ** (3 - digits)})"
    numerator = f"(2 * abs({total}) + {divisor})"
    rounded = f"{numerator} // (2 * {divisor}) - ({numerator} % (4 * {divisor}) = 2 * {divisor})::INT"
    return f"(sign({total}) * ({rounded}))::DOUBLE / 1e{digits}"


def mean(column: str) -> str:
    """Return SQL for the unrounded mean, computed from an exact sum in thousandths."""
    return f"sum({milli(column)})::DOUBLE / (1000 * count({nan_to_null_sql(column)}))"


def quarters(column: str, quantile: float) -> str:
    """Return SQL for four times a quartile, in thousandths."""
    return f"(4 * quantile_cont({milli(column)}::DOUBLE, {quantile}))::HUGEINT"


def stddev_milli_sql(column: str) -> str:
    """Return SQL for the sample standard deviation, in thousandths."""
    x = milli(column)
    n = f"count({nan_to_null_sql(column)})"
    return f"sqrt(({n} * sum({x} * {x}) - sum({x}) * sum({x})) / nullif({n} * ({n} - 1), 0))"


def describe_sql(column: str, digits: int) -> str:
    """Return a select list of the eight summary statistics, rounded half to even."""
    return f"""count(*) AS n,
    {round_half_even_sql(f"sum({milli(column)})", "count(*)", digits)} AS mean,
    round_even({stddev_milli_sql(column)} / 1e{3 - digits}, 0) / 1e{digits} AS std,
    {round_half_even_sql(f"min({milli(column)})", "1", digits)} AS minimum,
    {round_half_even_sql(quarters(column, 0.25), "4", digits)} AS q1,
    {round_half_even_sql(quarters(column, 0.5), "4", digits)} AS median,
    {round_half_even_sql(quarters(column, 0.75), "4", digits)} AS q3,
    {round_half_even_sql(f"max({milli(column)})", "1", digits)} AS maximum"""


def describe_columns_sql(table: str, columns: tuple[str, ...]) -> str:
    """Return a query for the unrounded summary statistics of each given column."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{column}' AS measure, count(x) AS n, {mean("x")} AS mean,
    {stddev_milli_sql("x")} / 1000 AS std, min(x) AS minimum, {quarters("x", 0.25)} / 4000 AS q1,
    {quarters("x", 0.5)} / 4000 AS median, {quarters("x", 0.75)} / 4000 AS q3, max(x) AS maximum
FROM (SELECT {nan_to_null_sql(column)}::DOUBLE AS x FROM {table})"""
        for column in columns
    )


def resample_weather_sql(table: str, keys: str = "session_key") -> str:
    """Return a query for weather means over complete five-minute buckets, to one decimal place."""
    means = ",\n    ".join(
        f"{round_half_even_sql(f'sum({milli(m)})', f'count({nan_to_null_sql(m)})', 1)} AS {m}"
        for m in WEATHER_MEASURES
    )
    return f"""SELECT {keys}, {BUCKET_START} AS date, count(*) AS n_samples,
    {means}
FROM {table} GROUP BY {keys}, {BUCKET_START} HAVING {HAS_ALL_MEASURES}"""


BUCKET_START = "to_timestamp(floor(epoch(date) / 300) * 300)"
HAS_ALL_MEASURES = " AND ".join(
    f"count({nan_to_null_sql(m)}) > 0" for m in WEATHER_MEASURES
)

IN_SEASONS = "year BETWEEN 2023 AND 2025"
IS_CIRCUIT_RACE = "session_name = 'Race' AND location IS NOT NULL"

WEATHER_BUCKETS = f"""buckets AS (
    SELECT b.* EXCLUDE (n_samples)
    FROM ({resample_weather_sql("weather")}) b JOIN sessions USING (session_key) WHERE {IN_SEASONS}
)"""

_LAP_DOUBLE_COLUMNS = (
    "duration_sector_1",
    "duration_sector_2",
    "duration_sector_3",
    "i1_speed",
    "i2_speed",
    "lap_duration",
    "st_speed",
)

ALL_LAPS = f"""all_laps AS (
    SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(c)} AS {c}" for c in _LAP_DOUBLE_COLUMNS)}) FROM laps
)"""

IS_FULLY_TIMED = """NOT is_pit_out_lap
    AND lap_duration + duration_sector_1 + duration_sector_2 + duration_sector_3 IS NOT NULL"""

CLEAN_LAPS = f"""{ALL_LAPS}, clean AS (
    SELECT * FROM all_laps WHERE {IS_FULLY_TIMED} AND i1_speed + st_speed IS NOT NULL
)"""

FINAL_POSITIONS = """finals AS (
    SELECT * FROM positions
    QUALIFY row_number() OVER (
        PARTITION BY session_key, driver_number ORDER BY date DESC, position DESC NULLS LAST
    ) = 1
)"""

SCORED_RESULTS = f"""{FINAL_POSITIONS}, scored AS (
    SELECT year, session_key, driver_number, position, date_start,
        CASE WHEN position BETWEEN 1 AND 10
            THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position] ELSE 0 END AS points
    FROM finals JOIN sessions USING (session_key)
    SEMI JOIN laps USING (session_key, driver_number)
    WHERE session_name = 'Race'
)"""

TYRE_CHANGES = f"""changes AS (
    SELECT p.session_key, p.driver_number, lap_number, pit_duration,
        {nan_to_null_sql("lane_duration")} AS lane_duration, lap_start, compound, stint_number
    FROM pit_stops p JOIN stints s ON s.session_key = p.session_key
        AND s.driver_number = p.driver_number AND lap_start = lap_number::BIGINT + 1
    WHERE NOT isnan(pit_duration) AND compound IS NOT NULL
)"""

PODIUMS = """podiums AS (
    SELECT driver_number, count(*) FILTER (position = 1) AS wins, count(*) AS podiums
    FROM session_results JOIN sessions USING (session_key)
    WHERE year = 2025 AND session_name = 'Race' AND position <= 3 GROUP BY driver_number
)"""
