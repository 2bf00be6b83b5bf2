"""Streaming sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from lapledger.schemas import SCHEMAS
from lapledger.sources.files import SharedPath
from lapledger.sources.publish import publish
from lapledger.sources.tables import (
    TimingTables,
    get_table_path,
    get_table_version,
    replace_nan_with_null,
)

BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30


class FeedRewrittenError(RuntimeError):
    """Raised when source rows were changed or deleted after being streamed."""


def read_backlog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed's existing rows, which may be empty, and validate its columns."""
    path = get_table_path(spark, data_dir, name)
    if path.exists() and not path.n_bytes():
        return spark.createDataFrame([], SCHEMAS[name])
    return TimingTables(spark, data_dir).complete(name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int | None = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream a stored table, processing its backlog in about ``n_batches`` micro-batches.

    With ``None``, a batch reads all available data. Batch size is always capped to limit the work
    lost on failure.

    A folder, even an empty one, is streamed in place, and files added later are picked up. Spark
    cannot stream a single file, so a single-file table is split into staged files under
    ``work_dir``. Rows added to that file are staged on the next run.
    """
    source = get_table_path(spark, data_dir, name)
    backlog = read_backlog(spark, data_dir, name)
    if is_single_file := not source.is_folder():
        source = SharedPath(spark, work_dir) / "deliveries" / name
        _stage_new_rows(
            backlog,
            source / f"version-{get_table_version(spark, data_dir, name)}",
            n_batches or 1,
        )
    batch_bytes = (
        math.ceil(source.n_bytes() / n_batches) if n_batches else MAX_BATCH_BYTES
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=max(1, min(batch_bytes, MAX_BATCH_BYTES)),
        # By default, Spark ignores a file that is a week older than the newest one it has seen.
        maxFileAge="36500d",
        recursiveFileLookup=is_single_file,
    )
    return replace_nan_with_null(reader.parquet(str(source)))


def _stage_new_rows(df: DataFrame, target: SharedPath, n_files: int) -> None:
    """Write to ``target`` the rows of ``df`` not already staged in its sibling folders."""
    if target.exists():
        return
    if any(name.startswith("version-") for name in target.parent.child_names()):
        reader = df.sparkSession.read.schema(df.schema)
        staged_df = reader.parquet(str(target.parent), recursiveFileLookup=True)
        if not staged_df.exceptAll(df).isEmpty():
            raise FeedRewrittenError(
                f"rows of {target.parent.name} were changed or removed after they were streamed;"
                " start again with a new output folder"
            )
        df = df.exceptAll(staged_df)
    rows_per_file = max(1, math.ceil(df.count() / n_files))
    publish(target, df.write.option("maxRecordsPerFile", rows_per_file).parquet)
