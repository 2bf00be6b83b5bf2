"""Validate stored timing API responses and parse their records.

A record is a JSON object, alone or in a top-level array, that has no ``error`` field. A response
is usable when its status is 200 and its body is valid JSON with at least one record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    inline,
    isnull,
    json_object_keys,
    lit,
    map_keys,
    struct,
    transform,
    try_element_at,
    when,
)

from lapledger.functions.json import (
    parse_as_map,
    has_field,
    json_text,
    parse_iso_timestamp,
    extract_top_level_objects,
    parse_as_struct,
)
from lapledger.operators.frames import fill_counts
from lapledger.operators.ranking import get_first_per_key
from lapledger.schemas import ENDPOINT_TABLES, SCHEMAS, STRING, TIMESTAMP

REQUEST = ("endpoint", "session_key")
# Sort columns for responses; larger values are more recent.
RECENCY = ("fetched_at", "response_id")

# Endpoints that a full download requests for every session.
SESSION_ENDPOINTS = (
    "drivers",
    "laps",
    "position",
    "stints",
    "pit",
    "weather",
    "session_result",
)


def filter_endpoints(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Keep the responses from the given endpoints."""
    return responses.where(col("endpoint").isin(*endpoints))


def judge_responses(responses: DataFrame) -> DataFrame:
    """Classify responses, adding ``records`` (JSON strings), ``n_records`` and ``verdict``.

    The verdict is the first match among ``no_answer``, ``rate_limited``, ``http_error``,
    ``malformed``, ``no_records`` and ``ok``.
    """
    status = col("status")
    records = F.filter(
        extract_top_level_objects("body"), lambda obj: ~has_field(obj, "error")
    )
    verdict = (
        when(status.isNull(), "no_answer")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(isnull("records"), "malformed")
        .when(array_size("records") == 0, "no_records")
        .otherwise("ok")
    )
    n_records = coalesce(array_size("records"), lit(0)).cast("long")
    # Wrap the parsing in a generator so predicate pushdown cannot duplicate it in later filters.
    parsed_responses = responses.withColumn(
        "records", explode(array(when(status == 200, records)))
    )
    return parsed_responses.withColumns({"n_records": n_records, "verdict": verdict})


def filter_usable_responses(responses: DataFrame) -> DataFrame:
    """Keep the usable responses and add their ``records``."""
    return judge_responses(responses.where("status = 200")).where("n_records > 0")


def get_latest_usable_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response for each request, ignoring any later failures."""
    return get_latest_per_request(filter_usable_responses(responses))


def get_latest_per_request(responses: DataFrame) -> DataFrame:
    """Return the latest response for each request."""
    return get_first_per_key(responses, REQUEST, [desc(column) for column in RECENCY])


def parse_records(
    parsed_responses: DataFrame, endpoint: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into a row of the endpoint's schema, followed by the ``keep`` columns.

    The request's session key takes precedence over the record's. Missing fields and type
    mismatches become null without affecting other fields. Include ``record`` in ``keep`` to retain
    the raw JSON.
    """
    schema = SCHEMAS[ENDPOINT_TABLES[endpoint]]
    text_columns = (
        field.name for field in schema if field.dataType in (STRING, TIMESTAMP)
    )
    timestamp_columns = (field.name for field in schema if field.dataType == TIMESTAMP)
    return (
        parsed_responses.withColumnRenamed("session_key", "asked_for")
        .withColumn("record", explode("records"))
        .select("asked_for", *keep, inline(array(parse_as_struct("record", schema))))
        .withColumn("session_key", coalesce("asked_for", "session_key"))
        .withColumns({name: json_text(name) for name in text_columns})
        .withColumns({name: parse_iso_timestamp(name) for name in timestamp_columns})
        .select(*schema.names, *keep)
    )


def read_feed(
    responses: DataFrame, endpoint: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build an endpoint's table from the latest usable response for each session."""
    return parse_records(
        get_latest_usable_responses(filter_endpoints(responses, endpoint)),
        endpoint,
        keep,
    )


def missing_fields(required: Sequence[str]) -> Column:
    """Return the required fields that are absent from all of a response's ``records``.

    A field with a null value counts as present.
    """
    present_fields = flatten(transform("records", json_object_keys))
    return array_except(lit(list(required)), present_fields)


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count how often each top-level field is present, null and absent in an endpoint's records.

    Bodies are parsed once. A sentinel null field name is appended to each record, and its counts
    give the endpoint's total records and responses.
    """
    field_names = array_append(array_distinct(map_keys("fields")), lit(None))
    field_counts = (
        filter_usable_responses(responses)
        .select("endpoint", "response_id", explode("records").alias("record"))
        .withColumn("fields", parse_as_map("record"))
        .withColumn("field_name", explode_outer(field_names))
        .groupBy("endpoint", "field_name", "response_id")
        .agg(
            count("*").alias("n_present"),
            count_if(isnull(try_element_at("fields", "field_name"))).alias("n_null"),
        )
        .groupBy("endpoint", "field_name")
        .agg(
            F.sum("n_present").alias("n_present"),
            F.sum("n_null").alias("n_null"),
            count("*").alias("n_responses"),
        )
    )

    def count_missing(count_column: str) -> Column:
        return F.max(count_column).over(Window.partitionBy("endpoint")) - col(
            count_column
        )

    return field_counts.select(
        "endpoint",
        "field_name",
        "n_present",
        "n_null",
        count_missing("n_present").alias("n_absent"),
        count_missing("n_responses").alias("n_responses_lacking"),
    ).where("field_name IS NOT NULL")


def summarize_request_history(parsed_responses: DataFrame) -> DataFrame:
    """Summarize each request's attempt counts and latest status.

    ``answered`` is true if any attempt returned a usable response.
    """
    latest_attempt = F.max(struct(*RECENCY, "status"))
    return (
        parsed_responses.select(
            *REQUEST, *RECENCY, "status", (col("n_records") > 0).alias("usable")
        )
        .groupBy(*REQUEST)
        .agg(
            count("*").alias("n_attempts"),
            count_if(col("status") == 429).alias("n_rate_limited"),
            latest_attempt["status"].alias("last_status"),
            latest_attempt["fetched_at"].alias("last_fetched_at"),
            bool_or("usable").alias("answered"),
        )
    )


def find_pending_requests(
    responses: DataFrame,
    sessions: DataFrame,
    endpoints: Sequence[str] = SESSION_ENDPOINTS,
) -> DataFrame:
    """Return the requests for ``sessions`` with no usable response, including unattempted ones."""
    expected_requests = sessions.select(
        "session_key", explode(lit(list(endpoints))).alias("endpoint")
    )
    history = summarize_request_history(
        judge_responses(filter_endpoints(responses, *endpoints))
    )
    requests_with_history = expected_requests.join(
        history, ["session_key", "endpoint"], "left"
    )
    pending = requests_with_history.where("answered IS NOT TRUE").drop("answered")
    return fill_counts(pending, ["n_attempts", "n_rate_limited"])
