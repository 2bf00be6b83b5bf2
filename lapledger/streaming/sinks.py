"""Idempotent streaming sinks.

Each micro-batch is committed by a single rename to a folder named after its batch ID. A batch
replayed after a failure is skipped if its folder exists, so every row is written exactly once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lapledger.schemas import BIGINT, build_schema
from lapledger.session import overridden
from lapledger.sources.files import SharedPath
from lapledger.sources.keyed import KeyedTable
from lapledger.sources.tables import publish_parquet

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingSink:
    """A folder of streaming output tables and their checkpoints.

    ``trigger`` holds the arguments to ``DataStreamWriter.trigger``. By default a query processes
    all available data and stops; ``{"processingTime": "10 seconds"}`` keeps it running.
    """

    path: SharedPath
    trigger: Mapping[str, object] = field(
        default_factory=lambda: {"availableNow": True}
    )

    def table(self, name: str) -> "BatchTable":
        """Return the named table for appending batches."""
        return BatchTable(self.path / f"{name}.parquet")

    def start(
        self,
        df: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query passing each batch and its ID to ``write_batch``, which must be idempotent."""
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", str(self.path / "checkpoints" / name))
            .trigger(**self.trigger)
        )
        # A query copies the session config on start, so the overrides can be reverted afterwards.
        with _QUERY_START_LOCK, overridden(self.path.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def start_upserting(
        self, df: DataFrame, name: str, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the groups updated by each micro-batch of a streaming aggregation."""
        table = KeyedTable(self.path / name, df.schema, keys)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_change(batch_id):
                # A replayed batch must still be evaluated so the state store commits its updates.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id)

        return self.start(df, name, upsert_batch, "update")

    def read_upserted(self, df: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Read the current rows of the table written by ``start_upserting``."""
        return KeyedTable(self.path / name, df.schema, keys).read()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one ``batch=<n>`` partition per micro-batch, sorted by session."""

    path: SharedPath
    merge_every: int = 16

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless its partition already exists."""
        folder = self.path / f"batch={batch_id}"
        if not folder.exists():
            publish_parquet(df.sortWithinPartitions("session_key"), folder)

    def read(self, schema: StructType) -> DataFrame:
        """Read all stored rows, including the ``batch`` partition column."""
        return self._load(schema, [self.path] if self.path.exists() else [])

    def history(self, schema: StructType, stop: int) -> DataFrame:
        """Read the batches with IDs below ``stop``, compacting them to limit the folders scanned.

        Called on every micro-batch. Each full range of ``merge_every`` batches is compacted into
        one folder under ``_merged``, sorted by session, and those ranges are compacted recursively.
        Compaction is only an optimization: if a compacted copy is missing, its sources are read.
        """
        if ranges := self._runs_ending_at(stop):
            start = min(ranges)
            if not ranges[start].exists():
                df = self._between(schema, start, stop)
                # Salt with the source partition ID to spread a skewed session across tasks.
                publish_parquet(
                    df.orderBy("session_key", spark_partition_id()), ranges[start]
                )
        return self._between(schema, 0, stop)

    def _runs_ending_at(self, stop: int) -> dict[int, SharedPath]:
        """Map the first batch ID of each full range ending at ``stop - 1`` to its compacted path."""
        sizes = (self.merge_every**level for level in range(1, stop.bit_length()))
        starts = (stop - size for size in sizes if stop % size == 0)
        return {start: self.path / f"_merged/{start}-{stop - 1}" for start in starts}

    def _between(self, schema: StructType, start: int, stop: int) -> DataFrame:
        compacted_paths, batch_paths = [], []
        while stop > start:
            ranges = {
                n: path
                for n, path in self._runs_ending_at(stop).items()
                if path.exists()
            }
            stop = min(ranges, default=stop - 1)
            if ranges:
                compacted_paths.append(ranges[stop])
            else:
                batch_paths.append(self.path / f"batch={stop}")
        recent = self._load(
            schema, batch_paths, **({"basePath": str(self.path)} if batch_paths else {})
        )
        return (
            self._load(schema, compacted_paths).union(recent)
            if compacted_paths
            else recent
        )

    def _load(
        self, schema: StructType, folders: list[SharedPath], **options: str
    ) -> DataFrame:
        read_schema = StructType([*schema, *build_schema(batch=BIGINT)])
        return (
            self.path.spark.read.schema(read_schema)
            .options(**options)
            .parquet(*map(str, folders))
        )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
