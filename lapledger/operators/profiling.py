"""Data quality metrics that apply to any table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from lapledger.functions.columns import sum_or_zero
from lapledger.operators.frames import union_batches

ROWS_PER_TASK = 200_000
_KEY_BUCKETS = 1024
_NESTED = (ArrayType, MapType, StructType)


def audit_cleaning_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count each rule's input, output and removed rows, applying the rules in order in one scan."""
    steps, is_valid = [], lit(True)
    for name, rule in rules.items():
        rows_before = count_if(is_valid)
        is_valid = is_valid & rule
        steps.append(
            struct(
                lit(name).alias("rule_name"),
                rows_before.alias("rows_before"),
                count_if(is_valid).alias("rows_after"),
            )
        )
    audit = df.agg(array(*steps).alias("steps")).select(inline("steps"))
    return audit.withColumn("rows_removed", col("rows_before") - col("rows_after"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column, with values cast to strings.

    Rows are pre-aggregated so that only distinct combinations are cast and unpivoted.
    """
    string_columns = [col(name).cast("string").alias(name) for name in columns]
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("n_rows"))
        .unpivot(["n_rows"], string_columns, "column_name", "value_text")
        .where("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _to_comparable_type(field: StructField) -> tuple[str, str]:
    """Return a primitive SQL type and an expression that converts the column to it.

    Nested values are reduced to a null or non-null indicator.
    """
    name = f"`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (IntegralType, BooleanType)):
        return "bigint", f"bigint({name})"
    if isinstance(data_type, TimestampType):
        return "bigint", f"unix_micros({name})"
    if isinstance(data_type, (DoubleType, FloatType)):
        return "double", f"nanvl(double({name}), NULL)"
    if isinstance(data_type, _NESTED):
        return "bigint", f"IF({name} IS NULL, NULL, 0L)"
    return "string", f"string({name})"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each column's data type and its present, missing and exact distinct value counts.

    Each column is read once. Columns of the same type are unpivoted and counted by column and
    value in one shuffle of narrow rows, whereas a ``count_distinct`` per column would replicate
    every full row once per column. The distinct count is null for nested columns.
    """
    column_metadata = []
    unpivoted_by_type = defaultdict(list)
    for table_name, table in tables.items():
        columns_by_type = defaultdict(list)
        for field in table.schema:
            sql_type, value_expr = _to_comparable_type(field)
            columns_by_type[sql_type].append((field, value_expr))
        for sql_type, columns in columns_by_type.items():
            values_sql = ", ".join(value_expr for _, value_expr in columns)
            unpivoted = table.selectExpr(f"posexplode(array({values_sql}))")
            unpivoted_by_type[sql_type].append(
                unpivoted.withColumn("pos", col("pos") + len(column_metadata))
            )
            column_metadata += [
                _build_column_metadata(table_name, field) for field, _ in columns
            ]
    counts = union_batches(
        union_batches(batches)
        .groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(isnotnull("col"), col("count"))).alias("n_present"),
            count("col").alias("n_distinct"),
        )
        for batches in unpivoted_by_type.values()
    )
    return (
        counts.sparkSession.tvf.posexplode(array(*column_metadata))
        .join(counts, "pos", "left")
        .fillna(0)
        .selectExpr(
            "col.table_name",
            "col.column_name",
            "col.data_type",
            "n_rows",
            "n_present",
            "n_rows - n_present AS n_missing",
            "IF(col.nested, NULL, n_distinct) AS n_distinct",
        )
    )


def _build_column_metadata(table_name: str, field: StructField) -> Column:
    return struct(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        lit(field.dataType.simpleString()).alias("data_type"),
        lit(isinstance(field.dataType, _NESTED)).alias("nested"),
    )


def audit_keys(
    feeds: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    sessions: DataFrame,
) -> DataFrame:
    """Audit each feed for duplicate rows, conflicting keys and orphan rows with no known session.

    Comparing full rows takes many times their stored size in memory, so the keys are scanned
    eagerly to choose a partition count that suits each feed's size.
    """
    bucket_sizes = _count_rows_per_bucket(feeds, keys)
    split_counts = [
        split.groupBy(*feed.columns)
        .count()
        .groupBy(*keys[name])
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_distinct_rows"))
        .agg(
            lit(name).alias("table_name"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_distinct_rows").alias("n_distinct_rows"),
            count("*").alias("n_keys"),
            count_if(col("n_distinct_rows") > 1).alias("n_conflicting_keys"),
        )
        for name, feed in feeds.items()
        for split in _repartition_by_key(feed, keys[name], bucket_sizes[name])
    ]
    orphan_counts = (
        union_batches(
            feed.select(lit(name).alias("table_name"), "session_key")
            for name, feed in feeds.items()
        )
        .groupBy("table_name", "session_key")
        .agg(count("*").alias("n_orphan_rows"))
        .join(sessions.select("session_key"), "session_key", "left_anti")
    )
    count_columns = (
        "n_rows",
        "n_distinct_rows",
        "n_keys",
        "n_conflicting_keys",
        "n_orphan_rows",
    )
    per_feed = union_batches([*split_counts, orphan_counts]).groupBy("table_name")
    return per_feed.agg(*(sum_or_zero(name).alias(name) for name in count_columns))


def _hash_bucket(key: Sequence[str]) -> Column:
    return pmod(xxhash64(*key), lit(_KEY_BUCKETS))


def _count_rows_per_bucket(
    feeds: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
) -> dict[str, dict[int, int]]:
    """Count rows per key hash bucket, collecting at most ``_KEY_BUCKETS`` counts per feed."""
    buckets = union_batches(
        feed.select(
            lit(name).alias("table_name"), _hash_bucket(keys[name]).alias("bucket")
        )
        for name, feed in feeds.items()
    )
    bucket_sizes = {name: {} for name in feeds}
    for name, bucket, n_rows in (
        buckets.groupBy("table_name", "bucket").count().collect()
    ):
        bucket_sizes[name][bucket] = n_rows
    return bucket_sizes


def _repartition_by_key(
    feed: DataFrame, key: Sequence[str], bucket_sizes: Mapping[int, int]
) -> list[DataFrame]:
    """Split a feed into DataFrames with disjoint keys, isolating any skewed buckets.

    The first is repartitioned by key, targeting ``ROWS_PER_TASK`` rows per partition. A key with
    more rows than that would overload its task, so its bucket goes into a second DataFrame that is
    not repartitioned. Map-side aggregation can then combine its duplicates before the shuffle.
    """
    n_rows = sum(bucket_sizes.values())
    skewed_buckets = [
        bucket
        for bucket, n in bucket_sizes.items()
        if n > n_rows / _KEY_BUCKETS + ROWS_PER_TASK
    ]
    n_partitions = max(
        ceil(n_rows / ROWS_PER_TASK), feed.sparkSession.sparkContext.defaultParallelism
    )
    if not skewed_buckets:
        return [feed.repartition(n_partitions, *key)]
    is_skewed = _hash_bucket(key).isin(skewed_buckets)
    return [
        feed.where(~is_skewed).repartition(n_partitions, *key),
        feed.where(is_skewed),
    ]
