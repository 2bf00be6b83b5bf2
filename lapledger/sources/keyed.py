"""Merge-on-read upserts on plain Parquet, with cost proportional to change size, not table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, StructType

from lapledger.operators.joins import join_on
from lapledger.schemas import BIGINT, build_schema
from lapledger.sources.files import SharedPath
from lapledger.sources.tables import publish_parquet

# Estimated read cost of opening one additional change set, in bytes.
CHANGE_SET_OVERHEAD = 128 << 20


class KeyedTable:
    """A table stored as a Parquet snapshot plus subsequent versioned change sets.

    ``snapshot-7`` holds the table as it was before version 7, and ``changes-7/change=<n>`` holds
    the change sets from that version on. A change set replaces all earlier rows for its keys. Rows
    are sorted by key, so key filters can skip unrelated files and row groups.

    Each folder is committed by a single rename and is immutable, so changes are atomic even if the
    job is interrupted, and concurrent readers are unaffected. Assumes a single writer at a time.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._path = path
        self._schema = StructType(
            [*schema, *build_schema(_deleted=BooleanType(), change=BIGINT)]
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._compact_after = compact_after

    def has_change(self, version: int) -> bool:
        """Return whether ``version`` or a later version is already committed."""
        return version < self._next_number()

    def create(self, df: DataFrame) -> bool:
        """Write the initial snapshot if none exists, and return whether it was written."""
        snapshot_path, _ = self._current()
        return not snapshot_path.exists() and self._write_snapshot(
            df.select(*self._columns), snapshot_path
        )

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        delete_where: Column | None = None,
    ) -> None:
        """Replace the stored rows for every key in ``df``, and insert new keys.

        Rows matching ``delete_where`` are written as tombstones that delete their key. Passing an
        explicit ``version``, such as a streaming batch ID, makes retries idempotent.

        Compaction runs only when there are at least ``compact_after`` change sets and their read
        cost reaches the snapshot size, so it adds a constant amortized factor to each change.
        """
        if version is None:
            version = self._next_number()
        elif self.has_change(version):
            return
        snapshot_path, changes_path = self._current()
        is_deleted = lit(False) if delete_where is None else delete_where
        change_df = df.select(*self._columns, is_deleted.alias("_deleted"))
        change_df = change_df.sortWithinPartitions(*self._keys)
        publish_parquet(change_df, changes_path / f"change={version}", skip_empty=True)
        n_changes = len(_list_versions(changes_path, "change="))
        if n_changes >= self._compact_after:
            read_cost = changes_path.n_bytes() + n_changes * CHANGE_SET_OVERHEAD
            if not snapshot_path.exists() or read_cost >= snapshot_path.n_bytes():
                self.compact()

    def compact(self) -> None:
        """Merge the change sets into a new snapshot, making older version folders obsolete."""
        snapshot_path = self._path / f"snapshot-{self._next_number()}"
        if not snapshot_path.exists():
            self._write_snapshot(self._resolve(), snapshot_path)

    def read(
        self, key_filter: Column | None = None, with_deleted: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns.

        Set ``with_deleted`` to include tombstones.
        """
        df = self._resolve(key_filter)
        return (df if with_deleted else df.where("_deleted IS NOT TRUE")).select(
            *self._columns
        )

    def _write_snapshot(self, df: DataFrame, folder: SharedPath) -> bool:
        return publish_parquet(df.orderBy(*self._keys), folder)

    def _resolve(self, key_filter: Column | None = None) -> DataFrame:
        snapshot, changes = map(self._load, self._current())
        if key_filter is not None:
            snapshot = snapshot.where(key_filter)
            changes = changes.where(key_filter)
        latest_versions = changes.groupBy(*self._keys).agg(
            F.max("change").alias("_newest")
        )
        is_stale = "change IS DISTINCT FROM _newest"
        df = join_on(
            snapshot.unionByName(changes),
            latest_versions,
            self._keys,
            "left_anti",
            is_stale,
        )
        return df.drop("change")

    def _load(self, folder: SharedPath) -> DataFrame:
        paths = [str(folder)] if folder.exists() else []
        return folder.spark.read.schema(self._schema).parquet(*paths)

    def _first_number(self) -> int:
        return max(_list_versions(self._path, "snapshot-"), default=0)

    def _next_number(self) -> int:
        _, changes_path = self._current()
        return max(
            (n + 1 for n in _list_versions(changes_path, "change=")),
            default=self._first_number(),
        )

    def _current(self) -> tuple[SharedPath, SharedPath]:
        """Return the paths of the latest snapshot and its change sets, which may not exist yet."""
        version = self._first_number()
        return self._path / f"snapshot-{version}", self._path / f"changes-{version}"


def _list_versions(folder: SharedPath, prefix: str) -> list[int]:
    names = folder.child_names()
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]
