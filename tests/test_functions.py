from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col

from lapledger.functions import exact
from lapledger.functions.columns import is_present, lookup
from lapledger.functions.json import parse_iso_timestamp
from tests.rows import NAN, at, in_order


def evaluate_expression(spark, schema, values, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in in_order(spark.createDataFrame(rows, schema).select(expression))
    ]


@pytest.mark.parametrize("digits", [0, 1, 3])
@pytest.mark.parametrize(
    ("rounding", "mode"),
    [(exact.half_even, ROUND_HALF_EVEN), (exact.half_away, ROUND_HALF_UP)],
)
def test_fraction_rounding_matches_decimal_arithmetic(spark, rounding, mode, digits):
    rng, step = Random(digits), rounding(digits).step
    cases = []
    for count in (2, 4, 6, 10**6, 2 * 10**12):
        for _ in range(40):
            midpoint = (2 * rng.randint(-900, 900) + 1) * count * step // 2
            cases += [(midpoint - 1, count), (midpoint, count), (midpoint + 1, count)]
    with localcontext(prec=60):
        unit = Decimal(10) ** -digits
        expected = [
            float((Decimal(t) / n / 1000).quantize(unit, mode)) for t, n in cases
        ]
    expression = exact.from_thousandths("total", "n", rounding(digits))
    assert (
        evaluate_expression(spark, "total long, n long", cases, expression) == expected
    )


def test_round_exact_treats_doubles_as_decimals(spark):
    values = [24.125, 1.005, 8.345, -0.004, NAN, None]
    half_even = evaluate_expression(
        spark, "x double", values, exact.round_exact("x", exact.half_even(2))
    )
    half_away = evaluate_expression(
        spark, "x double", values, exact.round_exact("x", exact.half_away(2))
    )
    assert repr(half_even) == "[24.12, 1.0, 8.34, 0.0, None, None]"
    assert repr(half_away) == "[24.13, 1.01, 8.35, 0.0, None, None]"


def test_rounding_rejects_digits_beyond_input_precision():
    with pytest.raises(ValueError, match="4 cannot be kept"):
        exact.half_even(4)


def test_subtract_exact_avoids_floating_point_error(spark):
    assert 38.8 - 25.0 != 13.8
    assert evaluate_expression(
        spark, "slowest double", [38.8], exact.subtract_exact("slowest", "25")
    ) == [13.8]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    n = 10**11
    fractions = [
        (-7, 2),
        (-1, 3),
        (1, 3),
        (2, 6),
        *((90_000 * d + 1, d) for d in (n + 1, n)),
    ]
    assert fractions[-1][0] / n == fractions[-2][0] / (n + 1)
    keys = evaluate_expression(
        spark, "total long, n long", fractions, exact.fraction_sort_key("total", "n")
    )
    a, b, c, d, e, f = (tuple(key.values()) for key in keys)
    assert a < b < c == d < e < f


def test_is_present_returns_false_for_nan_and_null(spark):
    assert evaluate_expression(
        spark, "x double", [0.0, NAN, None], is_present("x")
    ) == [True, False, False]


@pytest.mark.parametrize(
    ("table", "expected"), [({7: "ABC"}, ["ABC", "8"]), ({}, ["7", "8"])]
)
def test_lookup_uses_fallback_column_for_missing_keys(spark, table, expected):
    fallback = col("car").cast("string")
    assert (
        evaluate_expression(spark, "car long", [7, 8], lookup("car", table, fallback))
        == expected
    )


def test_parse_iso_timestamp_requires_valid_timestamp_with_timezone(spark):
    valid_cases = {
        "2024-09-01T10:00:00Z": at(0),
        "2024-09-01T12:00:00+02:00": at(0),
        "2024-09-01T05:00:01.250001-05:00": at(1.250001),
        "2024-09-01T10:00Z": at(0),
        "2024-09-01T10:01:00,5Z": at(60.5),
        "20240901T100200Z": at(120),
        "20240901T1533.5+0530": at(210),
        "2024-09-01T12,25+02": at(900),
        "2024-245T10Z": at(0),
        "2024-W35-7T10:00Z": at(0),
        "2024-08-31T24:00:00-10:00": at(0),
    }
    invalid_cases = [
        "2024-09-01T10:00:00",
        "2024-09-01",
        "2023-02-29T10:00:00Z",
        "now",
        "",
        None,
    ]
    invalid_cases += ["20240901T1000", "2023-366T10Z", "2024-W53-1T10Z", "20241301T10Z"]
    invalid_cases += ["2024-09-01T24:00:00.5Z", "2024-09-01T10:60Z", "2024-09-01T10+25"]
    timestamps = evaluate_expression(
        spark, "t string", [*valid_cases, *invalid_cases], parse_iso_timestamp("t")
    )
    assert timestamps == [*valid_cases.values()] + [None] * len(invalid_cases)
