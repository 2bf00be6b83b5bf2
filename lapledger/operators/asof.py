"""As-of join: match each event to the latest log row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, last, lead, struct, unix_seconds

from lapledger.operators.joins import join_on

TIME_BUCKET_SECONDS = 600


def asof_join(
    events: DataFrame,
    log: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    bucket_seconds: int = TIME_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``value_cols`` to each event from its key's latest ``log`` row at or before ``time_col``.

    Ties on the log's ``date`` are broken by the largest values, compared in the given column order
    with null lowest. Every event is returned exactly once, with nulls if it has no match.

    The distinct timestamps of both tables form a timeline that is forward-filled and joined back to
    the events. The fill is partitioned by time bucket, so a task sorts at most one bucket's
    timestamps, regardless of how many rows share them. One row per bucket propagates the last value
    to later buckets.
    """
    join_keys = [*keys, time_col]
    bucket_keys = [*keys, "_slice"]
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    fill_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    timeline = (
        log.select(
            *keys, col("date").alias(time_col), struct(*value_cols).alias("_row")
        )
        .unionByName(events.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("_row").alias("_row"))
        .withColumn("_slice", floor(unix_seconds(time_col) / bucket_seconds))
        # The joins below imply this filter. Making it explicit lets both branches reuse a shuffle.
        .where(" AND ".join(f"{name} IS NOT NULL" for name in (*bucket_keys, time_col)))
        .withColumn("_row", last("_row", ignorenulls=True).over(fill_window))
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        timeline.withColumn("_next", lead(time_col).over(bucket_window))
        .where("_next IS NULL")
        .select(
            *bucket_keys,
            last("_row", ignorenulls=True).over(carry_window).alias("_carried"),
        )
    )
    filled = timeline.join(carryover, bucket_keys).withColumn(
        "_row", coalesce("_row", "_carried")
    )
    return join_on(events, filled.select(*join_keys, "_row.*"), join_keys, "left")
