"""Generic DataFrame reshaping utilities."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

COPIES_COLUMN = "copies"


def row_multiplicity(df: DataFrame) -> Column:
    """Return the number of identical rows each row represents: ``copies`` if present, otherwise 1.

    Joining two feeds that both contain duplicates causes fan-out. Tracking the product as a row
    weight gives the same statistics without materializing the pairs.
    """
    return col(COPIES_COLUMN) if COPIES_COLUMN in df.columns else lit(1).cast("long")


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the given order."""
    existing_columns = set(df.columns)
    return df.select(*(column for column in columns if column in existing_columns))


def fill_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fill null counts with 0, adding any missing columns."""
    existing_columns = set(df.columns)
    zero = lit(0).cast("long")
    return df.withColumns(
        {
            name: (
                coalesce(name, zero).cast("long") if name in existing_columns else zero
            )
            for name in columns
        }
    )


def union_batches(
    dfs: Iterable[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The columns of ``schema`` are always present and come first. With no inputs, the result is an
    empty DataFrame.
    """
    dfs = list(dfs)
    if schema is not None or not dfs:
        spark = dfs[0].sparkSession if dfs else SparkSession.active()
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema or ()
        )
        dfs.insert(0, spark.range(0).select(*null_columns))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_placeholder_rows(
    df: DataFrame, column: str, labels: Iterable[str | int]
) -> DataFrame:
    """Append an otherwise null row per label so that grouping by ``column`` includes every label."""
    placeholders = df.sparkSession.tvf.explode(lit(list(labels))).toDF(column)
    return union_batches([df, placeholders])
