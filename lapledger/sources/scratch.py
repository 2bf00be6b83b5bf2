"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lapledger.sources.files import StagingFolder, SharedPath

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, label: str) -> StagingFolder:
    """A new folder inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _get_local_root()
    return StagingFolder(SharedPath(spark, root), label)


@cache
def _get_local_root() -> str:
    root = tempfile.mkdtemp(prefix="lapledger-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file://{root}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch folder."""
    return str(output_dir or create_scratch_folder(spark, "output"))


def materialize(df: DataFrame, folder: StagingFolder | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike ``checkpoint()``, this runs the plan only once and gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    path = str(folder or create_scratch_folder(spark, "step"))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted when the block exits."""
    folder = create_scratch_folder(spark, "steps")
    try:
        yield lambda df: materialize(df, StagingFolder(folder, "step"))
    finally:
        folder.discard()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block, so multiple writes can reuse it."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
