"""DuckDB SQL equivalents of the jobs in ``ingest``, using their default settings."""

from lapledger.domain import SECTOR_COLUMNS, WEATHER_MEASURES
from lapledger.plans.common_sql import (
    ALL_LAPS,
    IN_SEASONS,
    WEATHER_BUCKETS,
    resample_weather_sql,
)
from lapledger.schemas import ENDPOINT_TABLES, SCHEMAS

_RESPONSES = """documents AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM feed_responses
), judged AS (
    SELECT *, list_filter(
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
            ELSE [document] END,
        lambda r: json_type(r) = 'OBJECT' AND NOT json_exists(r, '$.error')
    ) AS records FROM documents
), usable AS (
    SELECT * FROM judged WHERE len(records) > 0
), latest AS (
    SELECT * FROM usable QUALIFY row_number() OVER (
        PARTITION BY endpoint, session_key ORDER BY fetched_at DESC, response_id DESC
    ) = 1
)"""

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"


def _fields(json_types: str, sql_type: str, *names: str) -> str:
    return ",\n    ".join(
        f"CASE WHEN json_type(r, '$.{name}') IN ({json_types}) "
        f"THEN try_cast(r ->> '{name}' AS {sql_type}) END AS {name}"
        for name in names
    )


def _double_fields_sql(*names: str) -> str:
    return _fields(f"{_JSON_INTEGER_TYPES}, 'DOUBLE'", "DOUBLE", *names)


def _timestamp_field_sql(name: str) -> str:
    """Parse only the common timestamp format. Others are tested against hand-computed values."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    return (
        f"CASE WHEN regexp_full_match(r ->> '{name}', '{pattern}') "
        f"THEN try_cast(r ->> '{name}' AS TIMESTAMPTZ) END AS {name}"
    )


def _int_array_field_sql(name: str) -> str:
    return f"""CASE WHEN json_type(r, '$.{name}') = 'ARRAY'
        AND list_has_all([{_JSON_INTEGER_TYPES}, 'NULL'], json_type(r, '$.{name}[*]'))
        THEN try_cast(json_extract(r, '$.{name}') AS INT[]) END AS {name}"""


def _unnest_records_sql(source_cte: str, endpoint: str) -> str:
    return f"""(SELECT response_id, session_key, fetched_at, unnest(records) AS r
    FROM {source_cte} WHERE endpoint = '{endpoint}')"""


_LAP_KEY = f"""session_key, {_fields(_JSON_INTEGER_TYPES, "BIGINT", "driver_number")},
    {_fields(_JSON_INTEGER_TYPES, "INT", "lap_number")}"""

_WEATHER_SAMPLES = f"""samples AS (
    SELECT session_key, {_timestamp_field_sql("date")}, {_double_fields_sql(*WEATHER_MEASURES)}, response_id
    FROM {_unnest_records_sql("latest", "weather")} JOIN sessions USING (session_key) WHERE {IN_SEASONS}
)"""

INGEST_ALL_FEEDS = f"""
WITH {_RESPONSES}
SELECT endpoint, session_key, response_id, len(records) AS n_records FROM latest
WHERE endpoint IN ('sessions', 'drivers', 'laps', 'position', 'stints', 'pit', 'weather',
    'session_result', 'championship_drivers')
"""

INGEST_LAP_RESPONSES = f"""
WITH {_RESPONSES}
SELECT session_key, {_fields(_JSON_INTEGER_TYPES, "BIGINT", "meeting_key", "driver_number")},
    {_fields(_JSON_INTEGER_TYPES, "INT", "lap_number")}, {_timestamp_field_sql("date_start")},
    {_double_fields_sql(*SECTOR_COLUMNS, "i1_speed", "i2_speed")},
    {_fields("'BOOLEAN'", "BOOLEAN", "is_pit_out_lap")}, {_double_fields_sql("lap_duration")},
    {_int_array_field_sql("segments_sector_1")}, {_int_array_field_sql("segments_sector_2")}, {_int_array_field_sql("segments_sector_3")},
    {_double_fields_sql("st_speed")}
FROM {_unnest_records_sql("latest", "laps")}
"""

INGEST_RESULT_RESPONSES = f"""
WITH {_RESPONSES}
SELECT response_id, session_key, {_fields(_JSON_INTEGER_TYPES, "BIGINT", "driver_number")},
    {_fields(_JSON_INTEGER_TYPES, "INT", "position")}
FROM {_unnest_records_sql("latest", "session_result")}
"""

INGEST_DRIVER_RESPONSES = f"""
WITH {_RESPONSES}, accepted AS (
    SELECT * FROM latest WHERE list_has_all(
        flatten(list_transform(records, lambda r: json_keys(r))),
        ['full_name', 'name_acronym', 'driver_number', 'country_code', 'team_name', 'session_key']
    )
)
SELECT session_key, {_fields(_JSON_INTEGER_TYPES, "BIGINT", "driver_number")},
    {_fields("'VARCHAR'", "VARCHAR", "full_name", "name_acronym", "country_code", "team_name")}
FROM {_unnest_records_sql("accepted", "drivers")}
"""

INGEST_WEATHER_RESPONSES = f"""
WITH {_RESPONSES}, {_WEATHER_SAMPLES}
SELECT * EXCLUDE (response_id) FROM samples WHERE date IS NOT NULL
"""

RESPONSE_VALIDATION = f"""
WITH {_RESPONSES}
SELECT response_id, endpoint, session_key,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 429 THEN 'rate_limited'
        WHEN status <> 200 THEN 'http_error' WHEN document IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'no_records' ELSE 'ok' END AS verdict,
    len(records) AS n_records
FROM judged
"""

FEED_SCHEMA_DRIFT = f"""
WITH {_RESPONSES}, totals AS (
    SELECT endpoint, count(*) AS n_responses, sum(len(records))::BIGINT AS n_records
    FROM usable GROUP BY endpoint
), fields AS (
    SELECT endpoint, response_id, unnest(json_keys(r)) AS field_name,
        unnest(json_type(r, '$.*')) AS kind
    FROM (SELECT endpoint, response_id, unnest(records) AS r FROM usable)
)
SELECT endpoint, field_name, count(*) AS n_present, count(*) FILTER (kind = 'NULL') AS n_null,
    n_records - count(*) AS n_absent,
    n_responses - count(DISTINCT response_id) AS n_responses_lacking
FROM fields JOIN totals USING (endpoint) GROUP BY endpoint, field_name, n_records, n_responses
"""

PENDING_REQUESTS = f"""
WITH {_RESPONSES}, wanted AS (
    SELECT session_key, unnest(
        ['drivers', 'laps', 'position', 'stints', 'pit', 'weather', 'session_result']
    ) AS endpoint FROM sessions WHERE {IN_SEASONS}
)
SELECT session_key, endpoint, count(response_id) AS n_attempts,
    count(*) FILTER (status = 429) AS n_rate_limited,
    last(status ORDER BY fetched_at, response_id) AS last_status,
    max(fetched_at) AS last_fetched_at
FROM wanted ANTI JOIN usable USING (session_key, endpoint)
LEFT JOIN feed_responses USING (session_key, endpoint) GROUP BY ALL
"""

LAP_CORRECTIONS_UPSERT = f"""
WITH {_RESPONSES}, {ALL_LAPS}, versions AS (
    SELECT {_LAP_KEY}, {_double_fields_sql("lap_duration", *SECTOR_COLUMNS)}, response_id, fetched_at
    FROM {_unnest_records_sql("usable", "laps")}
    UNION ALL
    SELECT session_key, driver_number, lap_number, lap_duration, {", ".join(SECTOR_COLUMNS)}, NULL, NULL
    FROM all_laps
)
SELECT * EXCLUDE (fetched_at), CASE WHEN response_id IS NULL THEN 'kept'
    WHEN bool_or(response_id IS NULL) OVER lap THEN 'replaced' ELSE 'inserted' END AS outcome
FROM versions WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL
WINDOW lap AS (PARTITION BY session_key, driver_number, lap_number)
QUALIFY row_number() OVER (lap ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST,
    lap_duration DESC NULLS LAST, duration_sector_1 DESC NULLS LAST,
    duration_sector_2 DESC NULLS LAST, duration_sector_3 DESC NULLS LAST) = 1
"""

WEATHER_STORE_INCREMENTAL = f"""
WITH {_RESPONSES}, {_WEATHER_SAMPLES}, {WEATHER_BUCKETS}
SELECT *, NULL::BIGINT AS response_id FROM buckets ANTI JOIN samples USING (session_key)
UNION ALL BY NAME
SELECT * EXCLUDE (n_samples)
FROM ({resample_weather_sql("samples", "session_key, response_id")}) WHERE date IS NOT NULL
"""

_JSON_TYPES = {
    "boolean": "boolean",
    "array": "array",
    "string": "string",
    "timestamp": "string",
}
_DECLARED_FIELDS = ", ".join(
    f"('{endpoint}', '{field.name}', '{_JSON_TYPES.get(field.dataType.typeName(), 'number')}')"
    for endpoint, table in ENDPOINT_TABLES.items()
    for field in SCHEMAS[table]
)
_VALUE_TYPE = f"""CASE WHEN json_type(value) IN ({_JSON_INTEGER_TYPES}, 'DOUBLE') THEN 'number'
    WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END"""

INGEST_RESCUED_FIELDS = f"""
WITH RECURSIVE {_RESPONSES}, declared(endpoint, field_path, wanted) AS (VALUES {_DECLARED_FIELDS}),
numbered AS (
    SELECT endpoint, session_key, generate_subscripts(records, 1)::INT AS record_number,
        unnest(records) AS r
    FROM latest SEMI JOIN declared USING (endpoint)
), fields AS (
    SELECT * EXCLUDE (r), unnest(json_keys(r)) AS field_path, unnest(r -> '$.*') AS value
    FROM numbered
), nodes AS (
    SELECT endpoint, session_key, record_number, field_path, value
    FROM fields LEFT JOIN declared USING (endpoint, field_path)
    WHERE wanted IS NULL OR {_VALUE_TYPE} NOT IN (wanted, 'null')
    UNION ALL
    SELECT endpoint, session_key, record_number,
        field_path || '.' || coalesce(json_keys(value)[n], (n - 1)::VARCHAR), children[n]
    FROM (SELECT *, (value -> '$.*') || (value -> '$[*]') AS children FROM nodes),
        unnest(generate_series(1, len(children))) AS places(n)
)
SELECT endpoint, session_key, record_number, field_path, {_VALUE_TYPE} AS value_type,
    if(value_type IN ('string', 'boolean'), value ->> '$', NULL) AS text_value,
    if(value_type = 'number', try_cast(value AS DOUBLE), NULL) AS number_value
FROM nodes WHERE len(value -> '$.*') + len(value -> '$[*]') = 0
"""
