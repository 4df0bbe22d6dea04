"""Read and write small files on any file system that Spark is configured for."""

import json
import math
import uuid
from bisect import bisect_left
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from forecourt.frames import Record


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._fs.makeQualified(self._child("")).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        entries = self._fs.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Record:
        return json.loads(self.read_text(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


def as_json_value(value: Any) -> Any:
    """Convert to standard JSON types: timestamps to UTC strings, NaN and infinities to null."""
    if isinstance(value, dict):
        return {str(key): as_json_value(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [as_json_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float) and not math.isfinite(value):
        return None
    return value


def to_json(document: Any) -> str:
    """Serialize a report or state document to JSON."""
    return json.dumps(as_json_value(document))


class Journal:
    """An append-only log of versioned JSON documents, of which the latest is current.

    Used for reports, pointers and job state. Each update adds one file, so an interrupted
    write leaves the previous document current, and the history stays readable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"

    def length(self) -> int:
        """Count the documents by binary search, since directory listings can be large."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def entry(self, version: int) -> Record:
        """Read the document at the given version (1-based)."""
        return self._folder.read_json(self._name(version))

    def latest(self) -> Record | None:
        length = self.length()
        return self.entry(length) if length else None

    def append(self, document: Record, *, after: int | None = None) -> int:
        """Append a document and return its version. Raise if ``after`` is no longer the latest."""
        version = (self.length() if after is None else after) + 1
        self._folder.create_text(self._name(version), to_json(document))
        return version

    def append_once(self, document: Record, key: str) -> None:
        """Append a document unless the latest has the same ``key`` value, e.g. after a restart."""
        if (self.latest() or {}).get(key) != as_json_value(document[key]):
            self.append(document)
