"""Exact descriptive statistics, computed from histograms.

Spark's ``median`` and ``percentile`` buffer a group's values in one task's memory, and its
``summary()`` is approximate. Here rows are first counted per group and value, which distributes
even the largest group across the cluster. The size of the subsequent sort is bounded by the range
and resolution of the measure, not by the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, lit, posexplode

from lapledger.functions.columns import sum_or_zero
from lapledger.functions.exact import (
    Rounding,
    from_thousandths,
    sample_std,
    thousandths,
    to_wide_decimal,
)
from lapledger.operators.frames import row_multiplicity, with_placeholder_rows


def build_histogram(
    df: DataFrame, measure: str, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Build the input for ``quartile``: one row per group and measure ``value``, in thousandths.

    ``n_rows`` counts the rows with that value; ``n`` is the same count, or 0 if the value is null.
    ``n_below`` counts the group's smaller values and ``n_total`` all its non-null values.
    ``extra_aggs`` are additional aggregates computed per group and value.
    """
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        df.groupBy(*group_cols, thousandths(measure).alias("value"))
        .agg(F.sum(row_multiplicity(df)).alias("n_rows"), *extra_aggs)
        .withColumn("n", expr("IF(value IS NULL, 0, n_rows)"))
        .withColumns(
            {
                "n_below": F.sum("n").over(cumulative_window) - col("n"),
                "n_total": F.sum("n").over(group_window),
            }
        )
    )


def quartile(k: int) -> Column:
    """Aggregate a histogram to four times its ``k``-th quartile, using linear interpolation.

    With ranks scaled by 4, the quartile starts at ``k * (n_total - 1)``. Each value is weighted by
    its overlap with the interval of length 4 starting there, which keeps the result an integer.
    """
    start = f"{k} * (n_total - 1)"
    overlap = f"least(4 * (n_below + n), {start} + 4) - greatest(4 * n_below, {start})"
    return expr(f"sum(value * greatest({overlap}, 0))")


def median(
    df: DataFrame, measure: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's exact median as ``output_col``."""
    scaled_medians = (
        build_histogram(df, measure, group_cols)
        .groupBy(*group_cols)
        .agg(quartile(2).alias(output_col))
    )
    return scaled_medians.withColumn(output_col, from_thousandths(output_col, 4))


def describe(
    df: DataFrame,
    measure: str,
    group_cols: Sequence[str] = (),
    rounding: Rounding | None = None,
) -> DataFrame:
    """Compute summary statistics per group, ignoring missing values.

    Returns ``n``, ``mean``, ``std`` (sample standard deviation), ``minimum``, ``q1``, ``median``,
    ``q3`` and ``maximum``.
    """
    weighted_value = to_wide_decimal("value") * col("n")
    aggregates = (
        build_histogram(df, measure, group_cols)
        .groupBy(*group_cols)
        .agg(
            sum_or_zero("n").alias("n"),
            F.sum(weighted_value).alias("total"),
            F.sum(weighted_value * col("value")).alias("squares"),
            F.min("value").alias("minimum"),
            quartile(1).alias("q1"),
            quartile(2).alias("median"),
            quartile(3).alias("q3"),
            F.max("value").alias("maximum"),
        )
    )
    return aggregates.select(
        *group_cols,
        "n",
        from_thousandths("total", "n", rounding).alias("mean"),
        sample_std("total", "squares", "n", rounding).alias("std"),
        from_thousandths("minimum", 1, rounding).alias("minimum"),
        *(
            from_thousandths(name, 4, rounding).alias(name)
            for name in ("q1", "median", "q3")
        ),
        from_thousandths("maximum", 1, rounding).alias("maximum"),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run ``describe`` on several columns in one scan, returning one row per ``measure``.

    Columns with no values are included. Grouping by column index is twice as fast as by name.
    """
    unpivoted = df.select(posexplode(array(*columns)).alias("measure", "reading"))
    padded = with_placeholder_rows(unpivoted, "measure", range(len(columns)))
    stats = describe(padded, "reading", ["measure"])
    return stats.withColumn("measure", get(lit(list(columns)), "measure"))
