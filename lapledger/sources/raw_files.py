"""Readers that load downloaded files into the two raw tables, one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

_RESPONSE_PATH_PATTERN = r"/([^/=]+)(?:/session_key=(-?\d+))?/[^/]+$"


def _read_whole_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(root)


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Read saved timing API responses, one per file, with the ``feed_responses`` schema.

    Files are stored at ``<root>/<endpoint>/session_key=<n>/*.json``. Responses not scoped to a
    session, such as the session list, are directly under the endpoint folder and get a null key.

    Files in one folder are attempts at the same request; only the latest valid one is loaded
    downstream. The file modification time is used as the fetch time.
    """
    return _read_whole_files(spark, root, "*.json").select(
        xxhash64("path").alias("response_id"),
        regexp_extract("path", _RESPONSE_PATH_PATTERN, 1).alias("endpoint"),
        regexp_extract("path", _RESPONSE_PATH_PATTERN, 2)
        .try_cast("bigint")
        .alias("session_key"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("status"),
        col("content").cast("string").alias("body"),
    )


def read_standings_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files at ``<root>/<kind>/*.csv`` with the ``standings_files`` schema."""
    return _read_whole_files(spark, root, "*.csv").select(
        xxhash64("path").alias("file_id"),
        regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("kind"),
        col("content").cast("string").alias("content"),
    )
