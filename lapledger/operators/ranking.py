"""Ranking, top-N and running totals. All use explicit sort keys rather than input row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lit,
    struct,
    unix_seconds,
)

from lapledger.operators.joins import join_on

SortKeys = Sequence[Column | str]


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortKeys, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, or overall if ``by`` is empty, ranked in ``place``.

    Each task keeps only its local top ``n`` before the shuffle, so a large group costs no more
    than a small one. Spark applies this optimization for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (default 1,000); raise it for a larger ``n``.
    """
    if not by:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def flag_group_minimums(
    df: DataFrame, by: Sequence[str], key: str, **sort_exprs: Column
) -> DataFrame:
    """Add a flag column per keyword, true for the one row per group that minimizes its expression.

    ``key`` must be unique within each group. Ties are broken by the smallest ``key``.
    """
    argmin_keys = df.groupBy(*by).agg(
        *(
            F.min(struct(sort_expr, key))[key].alias(flag)
            for flag, sort_expr in sort_exprs.items()
        )
    )
    if by:
        flagged = join_on(df, argmin_keys, by, "left")
    else:
        # Use a join: inside a scalar subquery, Spark would not split the skewed keys of ``df``.
        flagged = df
        for flag in sort_exprs:
            flagged = flagged.join(
                argmin_keys.select(flag), col(flag) == col(key), "left"
            )
    return flagged.withColumns(
        {flag: col(flag).eqNullSafe(col(key)) for flag in sort_exprs}
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order_by: SortKeys,
    **measures: Column
) -> DataFrame:
    """Add a running total per keyword within each group, without sorting a group in one task.

    ``bucket`` splits the sort order into contiguous ranges, such as the day of a timestamp. Rows
    are summed within their bucket, and the group-level window processes only the bucket totals.
    ``bucket`` and the ``by`` columns must be non-null.
    """
    keys = [*by, "_block"]
    bucketed = df.withColumn("_block", bucket)
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(*keys).agg(
        *(
            coalesce(F.sum(F.sum(measure)).over(offset_window), lit(0)).alias(name)
            for name, measure in measures.items()
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, keys).withColumns(
        {
            name: col(name) + F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each group's rows by a timestamp and tie-breakers, without sorting it in one task.

    Adds ``place``, the group's ``n_rows``, and the ``order_by`` values of its first row (``first``)
    and of the previous row (``ahead``). Rows are sorted within one-second buckets, and the
    group-level window processes only one row per bucket. The ``by`` and ``order_by`` columns must
    be non-null.
    """
    keys = [*by, "_second"]
    sort_key = struct(*order_by)
    bucketed = df.withColumn("_second", unix_seconds(order_by[0]))
    bucket_window = Window.partitionBy(*keys).orderBy(*order_by)
    numbered = bucketed.withColumns(
        {
            "place": F.row_number().over(bucket_window),
            "ahead": lag(sort_key).over(bucket_window),
        }
    )
    group_window = Window.partitionBy(*by)
    bucket_size = count("*")
    ordered_group_window = group_window.orderBy("_second")
    bucket_stats = bucketed.groupBy(*keys).agg(
        (F.sum(bucket_size).over(ordered_group_window) - bucket_size).alias("_before"),
        lag(F.max(sort_key)).over(ordered_group_window).alias("_ahead"),
        first(F.min(sort_key)).over(ordered_group_window).alias("first"),
        F.sum(bucket_size).over(group_window).alias("n_rows"),
    )
    group_level_columns = {
        "place": col("place") + col("_before"),
        "ahead": coalesce("ahead", "_ahead"),
    }
    return (
        numbered.join(bucket_stats, keys)
        .withColumns(group_level_columns)
        .drop("_second", "_before", "_ahead")
    )
