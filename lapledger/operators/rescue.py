"""Rescue data that schema enforcement drops: undeclared fields and type mismatches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    inline,
    parse_json,
    posexplode,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType

from lapledger.functions.json import json_type
from lapledger.operators.frames import union_batches
from lapledger.operators.responses import REQUEST
from lapledger.schemas import ENDPOINT_TABLES, SCHEMAS
from lapledger.session import overridden
from lapledger.sources.scratch import Materializer, materialize

_RECORD_KEY = (*REQUEST, "record_number")
_HAS_CHILDREN_EXPR = "value_type IN ('object', 'array') AND length(to_json(value)) > 2"
_CHILDREN_EXPR = """CASE value_type
    WHEN 'object' THEN map_entries(CAST(value AS MAP<STRING, VARIANT>))
    ELSE transform(CAST(value AS ARRAY<VARIANT>), (v, n) -> struct(string(n) AS key, v AS value))
END"""


def rescued_fields(
    parsed_responses: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Flatten the fields that ``parse_records`` would not load into one row per leaf.

    A leaf is a scalar or an empty array or object at any depth, with a ``field_path`` such as
    ``extra.tags.0``. Nested values are exploded one level at a time, and ``materializer`` stores
    each level.
    """
    with overridden(
        parsed_responses.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        levels = list(
            _iter_nesting_levels(
                _extract_unloaded_fields(parsed_responses), materializer
            )
        )
    leaves = union_batches(levels).where(f"NOT ({_HAS_CHILDREN_EXPR})")
    return leaves.selectExpr(
        *_RECORD_KEY,
        "field_path",
        "value_type",
        "IF(value_type IN ('string', 'boolean'), string(value), NULL) AS text_value",
        "IF(value_type = 'number', try_cast(value AS DOUBLE), NULL) AS number_value",
    )


def _to_json_type(data_type: DataType) -> str:
    json_types = {NumericType: "number", BooleanType: "boolean", ArrayType: "array"}
    return next(
        (
            name
            for spark_type, name in json_types.items()
            if isinstance(data_type, spark_type)
        ),
        "string",
    )


def _extract_unloaded_fields(parsed_responses: DataFrame) -> DataFrame:
    loadable_fields = [
        f"{endpoint} {value_type} {field.name}"
        for endpoint, table in ENDPOINT_TABLES.items()
        for field in SCHEMAS[table]
        for value_type in ("null", _to_json_type(field.dataType))
    ]
    fields = explode(parse_json("record").cast("map<string, variant>"))
    return (
        parsed_responses.select(
            *REQUEST, posexplode("records").alias("index", "record")
        )
        .withColumn("record_number", col("index") + 1)
        .select(*_RECORD_KEY, fields.alias("field_path", "value"))
        .withColumn("value_type", json_type("value"))
        .where(
            ~concat_ws(" ", "endpoint", "value_type", "field_path").isin(
                loadable_fields
            )
        )
    )


def _iter_nesting_levels(
    values: DataFrame, materializer: Materializer
) -> Iterator[DataFrame]:
    while True:
        yield (level := materializer(values))
        if (nested := level.where(_HAS_CHILDREN_EXPR)).isEmpty():
            return
        children = nested.select(
            *_RECORD_KEY, "field_path", inline(expr(_CHILDREN_EXPR))
        )
        path = concat_ws(".", "field_path", "key").alias("field_path")
        values = children.select(
            *_RECORD_KEY, path, "value", json_type("value").alias("value_type")
        )
