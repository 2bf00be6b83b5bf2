"""Exact fixed-point arithmetic on values with at most three decimal places.

Floating-point sums depend on the order of their terms, and means of low-precision decimals often
fall on rounding ties, so ``round(avg(x))`` varies with partitioning. Here values are scaled to
integer thousandths, summed as integers and divided once at the end, which gives deterministic
results on any cluster.

Operands are column names or Spark SQL expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

DECIMAL_PLACES = 3
SCALE = 10**DECIMAL_PLACES


@dataclass(frozen=True)
class Rounding:
    """A rounding mode: decimal places (at most three) and the SQL function used to break ties."""

    digits: int
    to_whole: str

    def __post_init__(self) -> None:
        if not 0 <= self.digits <= DECIMAL_PLACES:
            raise ValueError(
                f"readings have {DECIMAL_PLACES} decimals, so {self.digits} cannot be kept"
            )

    @property
    def step(self) -> int:
        """The rounding increment, in thousandths."""
        return 10 ** (DECIMAL_PLACES - self.digits)


def half_even(digits: int) -> Rounding:
    """Return a mode that rounds half to even: 24.125 becomes 24.12."""
    return Rounding(digits, "rint")


def half_away(digits: int) -> Rounding:
    """Return a mode that rounds half away from zero: 24.125 becomes 24.13."""
    return Rounding(digits, "round")


def _thousandths_sql(value: str) -> str:
    return f"CAST(rint(nanvl({value}, NULL) * {SCALE}) AS BIGINT)"


def _wide_decimal_sql(value: str) -> str:
    return f"CAST({value} AS DECIMAL(38, 0))"


def thousandths(value: str) -> Column:
    """Scale a value to integer thousandths, returning null for null or NaN."""
    return expr(_thousandths_sql(value))


def to_wide_decimal(value: str) -> Column:
    """Cast an integer to ``DECIMAL(38, 0)`` for products and sums that could overflow 64 bits."""
    return expr(_wide_decimal_sql(value))


def from_thousandths(
    total: str, count: str | int = 1, rounding: Rounding | None = None
) -> Column:
    """Convert ``total / count`` thousandths to a double, optionally rounding the exact fraction."""
    if rounding is None:
        return expr(f"try_divide(double({total}), double({count}) * {SCALE})")
    # Extract an even number of steps with integer division. The remainder is below 2, where a
    # double can distinguish an exact tie from a near tie, and keeps the quotient's parity and sign.
    step = f"(greatest({count}, 1L) * {rounding.step})"
    even_steps = f"({total}) DIV (2 * {step}) * 2"
    remainder = f"double(({total}) % (2 * {step})) / {step}"
    return expr(
        f"({even_steps} + {rounding.to_whole}({remainder})) / {10**rounding.digits}"
    )


def round_exact(value: str, rounding: Rounding) -> Column:
    """Round a value using exact decimal semantics. Never returns negative zero."""
    return from_thousandths(_thousandths_sql(value), 1, rounding)


def subtract_exact(minuend: str, subtrahend: str) -> Column:
    """Subtract two values without floating-point error: 38.8 - 25.0 is 13.8."""
    return from_thousandths(
        f"{_thousandths_sql(minuend)} - {_thousandths_sql(subtrahend)}"
    )


def sample_std(
    total: str, sum_squares: str, count: str, rounding: Rounding | None = None
) -> Column:
    """Compute the sample standard deviation from the sum and sum of squares of thousandths.

    Returns null for a single value.
    """
    numerator = f"{_wide_decimal_sql(sum_squares)} * ({count}) - {_wide_decimal_sql(total)} * ({total})"
    stddev = f"sqrt(try_divide(double({numerator}), double({count}) * ({count} - 1)))"
    if rounding is None:
        return expr(f"{stddev} / {SCALE}")
    return expr(
        f"{rounding.to_whole}({stddev} / {rounding.step}) / {10**rounding.digits}"
    )


def fraction_sort_key(total: str, count: str) -> Column:
    """Build a sort key for ``total / count`` that ties only when the fractions are equal.

    Distinct fractions with denominators below 10^12 differ by more than 10^-24, so the integer
    part plus 25 decimal places distinguishes them where doubles would not.
    """
    fractional_part = f"CAST(({total}) % ({count}) AS DECIMAL(38, 25)) / ({count})"
    return expr(
        f"struct(({total}) DIV ({count}) AS whole, {fractional_part} AS decimals)"
    )
