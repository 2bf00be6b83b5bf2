"""Strict parsing of JSON with schema drift. Operands are column names or Spark SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    concat,
    concat_ws,
    date_add,
    expr,
    floor,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    make_date,
    regexp_replace,
    rpad,
    split,
    timestamp_micros,
    to_json,
    transform,
    translate,
    trunc,
    unix_micros,
    weekofyear,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from lapledger.functions.columns import lookup

_ZONE_PATTERN = r"(Z|[+-]\d{2}(?::?\d{2})?)\z"
# The common timestamp format, which can be cast directly.
_SIMPLE_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T(?!24)\d{2}:\d{2}:\d{2}(\.\d+)?" + _ZONE_PATTERN
)
# All supported formats. Groups: year, date within the year, time, fraction of its last unit, zone.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d{2}-?\d{2}|\d{3}|W\d{2}-?[1-7])"
    r"T((?:[01]\d|2[0-3])(?::?[0-5]\d){0,2}|24(?::?00){0,2}(?![.,]0*[1-9]))(?:[.,](\d+))?"
    + _ZONE_PATTERN
)

# By default Spark accepts single-quoted strings, NaN and Infinity, which are not valid JSON.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_OPENING_WITH_BRACE = r'"(\{|\\u007[bB])'
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset, returning null for anything else.

    Supports calendar, ordinal and week dates, with or without separators. The time may end at the
    hour or minute, and its last unit may have a fraction after a period or comma. Strings without
    a zone are rejected because the result would depend on the session time zone.
    """
    text_col = expr(text)
    parts = split(
        regexp_replace(text_col, _ISO_TIMESTAMP_PATTERN, "$1 $2 $3 $4 $5"), " "
    )
    fast_path = when(
        text_col.rlike(_SIMPLE_TIMESTAMP_PATTERN), text_col.try_cast("timestamp_ltz")
    )
    return fast_path.when(
        text_col.rlike(_ISO_TIMESTAMP_PATTERN),
        _build_timestamp(*(parts[i] for i in range(5))),
    )


def _build_timestamp(
    year: Column, day: Column, time: Column, fraction: Column, zone: Column
) -> Column:
    day, time = translate(day, "-", ""), translate(time, ":", "")
    year_start = make_date(year.cast("int"), lit(1), lit(1))
    week = day.substr(2, 2).cast("int")
    weekday = day.substr(4, 1).cast("int")
    week_date = date_add(
        trunc(date_add(year_start, 3), "week"), 7 * (week - 1) + weekday - 1
    )
    ordinal_date = date_add(year_start, day.cast("int") - 1)
    date = (
        when(day.startswith("W"), when(weekofyear(week_date) == week, week_date))
        .when(
            length(day) == 3,
            when(F.year(ordinal_date) == F.year(year_start), ordinal_date),
        )
        .otherwise(
            concat_ws("-", year, day.substr(1, 2), day.substr(3, 2)).try_cast("date")
        )
    )
    midnight = concat(date.cast("string"), lit("T00:00:00"), zone).try_cast(
        "timestamp_ltz"
    )
    hours, minutes, seconds = (
        rpad(time, 6, "0").substr(pos, 2).cast("long") for pos in (1, 3, 5)
    )
    unit_seconds = (
        when(length(time) == 2, 3600).when(length(time) == 4, 60).otherwise(1)
    )
    micros = floor(rpad(fraction, 12, "0").cast("long") * unit_seconds / 10**6)
    micros += (3600 * hours + 60 * minutes + seconds) * 10**6
    return timestamp_micros(unix_micros(midnight) + micros)


def extract_top_level_objects(text: str) -> Column:
    """Extract the root object, or each object in a root array, as text; null for invalid JSON."""
    document = expr(text)
    # String elements are returned unquoted and could be mistaken for objects. In the rare case
    # that a string starts with a brace, a copy with those braces masked disambiguates them.
    masked_values = _parse_top_level_values(
        regexp_replace(document, _STRING_OPENING_WITH_BRACE, '"_')
    )

    def filter_objects(values: Column) -> Column:
        type_probes = when(
            document.rlike(_STRING_OPENING_WITH_BRACE), masked_values
        ).otherwise(values)
        objects = zip_with(
            values, type_probes, lambda value, probe: when(probe.startswith("{"), value)
        )
        return array_compact(objects)

    return _evaluate_once(_parse_top_level_values(document), filter_objects)


def _parse_top_level_values(document: Column) -> Column:
    """Parse a JSON array's elements, or a single value as a one-element array; null if invalid.

    Spark's parser ignores trailing content after the first value. To detect it, the array is parsed
    as ``[array, [sentinel]]``, where the sentinel is the document's hash. The sentinel is parsed as
    the second element only if the document is exactly one value.
    """
    is_array = document.rlike(r"^\s*\[")
    as_array = when(is_array, document).otherwise(concat(lit("["), document, lit("]")))
    sentinel = xxhash64(document).cast("string")
    wrapped = concat(lit("["), as_array, lit(",["), sentinel, lit("]]"))

    def validate_and_unwrap(parts: Column) -> Column:
        values = get(parts, 0)
        parsed_sentinel = get(get(parts, 1), 0)
        return when(
            (parsed_sentinel == sentinel) & (is_array | (array_size(values) == 1)),
            values,
        )

    return _evaluate_once(
        from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS),
        validate_and_unwrap,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass an expensive expression to ``func`` as a lambda variable the optimizer cannot inline."""
    return transform(array(value), func)[0]


def has_field(json_object: Column, name: str) -> Column:
    """Return whether a JSON object has the given top-level field, even if its value is null."""
    might_contain = json_object.contains(name) | json_object.contains("\\u")
    return might_contain & array_contains(json_object_keys(json_object), name)


def parse_as_map(json_object: str) -> Column:
    """Parse a JSON object's top-level fields into a map of strings.

    Unlike a struct, the map distinguishes missing fields from null values.
    """
    return from_json(expr(json_object), "map<string, string>", _STRICT_JSON_OPTIONS)


def parse_as_struct(json_object: str, schema: StructType) -> Column:
    """Parse a JSON object into a struct, nulling only the fields that are missing or mistyped.

    String and timestamp fields remain variants for ``json_text`` and ``parse_iso_timestamp``,
    because Spark would coerce any value to a string and parse dates leniently.
    """
    text_types = (StringType(), TimestampType())
    fields = [
        StructField(f.name, VariantType()) if f.dataType in text_types else f
        for f in schema
    ]
    return from_json(expr(json_object), StructType(fields), _STRICT_JSON_OPTIONS)


def json_type(variant: Column | str) -> Column:
    """Return the type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    first_char = coalesce(to_json(variant), lit("null")).substr(1, 1)
    return lookup(first_char, _TYPE_BY_FIRST_CHAR, lit("number"))


def json_text(variant: str) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return expr(f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)")
