"""Path utilities for the cluster's shared storage, backed by Spark's Hadoop FileSystem client."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A snapshot of a file's path, size and modification time."""

    path: str
    n_bytes: int
    modified_at: int


class SharedPath:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            self._location or "/"
        )
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for non-Hadoop clients."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def n_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def first_file(self) -> DataFile | None:
        """Return this file, or any file under this folder that Spark does not treat as hidden."""
        status = self._fs.getFileStatus(self._path)
        if not status.isDirectory():
            return DataFile(
                self._location, status.getLen(), status.getModificationTime()
            )
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        candidates = (
            (self / name).first_file()
            for name in names
            if not name.startswith(("_", "."))
        )
        return next(filter(None, candidates), None)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or ``[]`` if it is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target.parent._path)
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class StagingFolder(SharedPath):
    """A uniquely named staging folder. This is the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, label: str):
        super().__init__(parent.spark, f"{parent}/{generate_unique_name(label)}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)


def generate_unique_name(label: str) -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
