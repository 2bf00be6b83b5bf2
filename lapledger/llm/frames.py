"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from lapledger.operators.joins import join_on
from lapledger.session import overridden
from lapledger.sources.files import StagingFolder
from lapledger.sources.scratch import Materializer, materialize, create_scratch_folder

ROW_KEY = ("doc_id", "text_key")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, folder: StagingFolder | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files, and read it back."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``store`` function whose temporary tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "steps")
    try:
        yield lambda df: store(df, StagingFolder(folder, "step"))
    finally:
        folder.discard()


def save_with_total(
    save: Materializer, df: DataFrame, sum_col: Column | str
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the sum of ``sum_col``, observed during the write."""
    observation = Observation()
    saved_df = save(df.observe(observation, F.sum(sum_col).alias("total")))
    return saved_df, observation.get.get("total") or 0


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = make_unique_column_name(df, "_fields")
    # Pass the struct through a generator so Spark cannot inline it into downstream filters.
    df = df.withColumn(struct_col, struct).withColumn(
        struct_col, explode(array(struct_col))
    )
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: df[struct_col][field] for field in fields}).drop(
        struct_col
    )


def _row_key() -> list[Column]:
    # A null id collides with id 0 only when the texts also match, which is harmless.
    return [coalesce(col("doc_id").cast("long"), lit(0)), xxhash64("text")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` with ``ROW_KEY``, a non-null key that distinguishes texts sharing an id."""
    return docs.select(*_row_key(), "text").toDF(*ROW_KEY, "text")


def left_join_by_row_key(
    docs: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join ``column`` to ``docs`` on ``ROW_KEY``; return the result and the column's alias."""
    *join_keys, output_col = (
        make_unique_column_name(docs, f"_{name}") for name in (*ROW_KEY, column)
    )
    keyed_df = docs.withColumns(dict(zip(join_keys, _row_key())))
    lookup_df = lookup_df.select(*ROW_KEY, column).toDF(*join_keys, output_col)
    return join_on(keyed_df, lookup_df, join_keys, "left").drop(*join_keys), output_col


def with_global_position(
    df: DataFrame, order_by: list[Column], save: Materializer
) -> DataFrame:
    """Add a zero-based global row number, ``position``, without a single-partition sort."""
    partitioned_df = save(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    n_preceding = F.sum("count").over(Window.orderBy("_range")) - col("count")
    offsets = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", n_preceding.alias("_offset"))
    )
    local_rank = row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    indexed_df = partitioned_df.join(offsets, "_range").withColumn(
        "position", local_rank + offsets._offset - 1
    )
    return indexed_df.drop("_range", "_offset")
