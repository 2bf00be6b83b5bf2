"""Progress tracking for incremental jobs, so each run processes only new input.

Progress is committed after processing. A failure in between causes reprocessing, so the work must
be idempotent.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from lapledger.operators.joins import MAX_BROADCAST_ROWS
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.summaries import read_summary, write_summary


@contextmanager
def new_responses(
    responses: DataFrame, output_dir: str, name: str
) -> Iterator[DataFrame]:
    """Yield unprocessed responses, and mark them as processed when the block succeeds.

    Responses are selected by ID only. IDs increase as responses are saved, so the scan can skip
    older files.
    """
    ids = responses.select("response_id")
    path = SharedPath(responses.sparkSession, f"{output_dir}/applied_responses/{name}")
    processed = KeyedTable(path, ids.schema, ids.columns)
    ids = ids.join(processed.read(), "response_id", "anti")
    n_new, min_id = ids.agg(count("*"), F.min("response_id")).first()
    recent = responses.where(col("response_id") >= min_id)
    yield recent.join(
        broadcast(ids) if n_new <= MAX_BROADCAST_ROWS else ids, "response_id", "semi"
    )
    if n_new:
        processed.upsert(ids)


@contextmanager
def changed_inputs(
    spark: SparkSession, output_dir: str, name: str, versions: Mapping[str, object]
) -> Iterator[bool]:
    """Yield whether ``versions`` changed since the last run; save them when the block succeeds."""
    changed = read_summary(spark, output_dir, f"inputs/{name}") != versions
    if changed:
        write_summary(spark, output_dir, f"inputs/{name}", {})
    yield changed
    write_summary(spark, output_dir, f"inputs/{name}", versions)
