"""Small helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    map_from_arrays,
    nullif,
    trim,
    try_element_at,
)


def is_present(*columns: str) -> Column:
    """Return whether all given numeric columns are non-null and non-NaN. Never returns null."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND NOT isnan(`{name}`)" for name in columns
        )
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def lookup(key: Column | str, mapping: Mapping, default: Column | int) -> Column:
    """Look up ``key`` in a small literal mapping, falling back to ``default``."""
    if not mapping:
        return lit(default)
    map_col = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(map_col, key), lit(default))


def normalize_name(column: str) -> Column:
    """Normalize a name to Unicode NFC, then lowercase and trim it. Return null if it is empty.

    Spark has no NFC function, so this calls its bundled ICU library.
    """
    nfc_sql = (
        f"reflect('com.ibm.icu.text.Normalizer', 'compose', nvl(`{column}`, ''), false)"
    )
    return nullif(trim(lower(expr(nfc_sql))), lit(""))
