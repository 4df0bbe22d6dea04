"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files first, so a failure mid-write loses both versions.
Here every write has an id and goes to its own folders, ``_write=<n>`` or, in a table partitioned
by day, ``_day=<d>/_write=<n>``. A small manifest then records which writes are visible. No file
is ever rewritten or deleted.
"""

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.frames import Record
from forecourt.sources.storage import Folder, Journal

CommitToken = int | str | None
DayPartitions = Collection[int] | None

_MAX_RETAINED_TOKENS = 32
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    # Text rows are space-separated, so they share a line until a row contains a newline.
    "text": {"lineSep": " "},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class StagedWrite(NamedTuple):
    """An uncommitted write whose rows are not yet visible to readers."""

    number: int
    schema: StructType


class Table:
    """A file-based table with atomic writes, for one writer at a time.

    If ``day`` (an expression for a row's day number) is given, the table is partitioned by it,
    and partitions can be read and overwritten individually. A write may carry an idempotency
    ``token``, such as a micro-batch id; repeating a recent write with the same token is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        *,
        day: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._format = file_format
        self._day = day
        self._data = Folder(spark, f"{self.path}/data")
        self._begun = Journal(spark, f"{self.path}/_begun")
        self._pointers = Journal(spark, f"{self.path}/_versions")

    def _pointer(self) -> Record:
        """Return the current manifest.

        Writes ``first`` through ``last`` are visible, except for the ``abandoned`` ones.
        An overwritten day partition has its own, later first write id in ``first_of_day``.
        """
        return self._pointers.latest() or {}

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._pointers.length()

    def exists(self) -> bool:
        return bool(self._pointer())

    def metadata(self) -> Record:
        """Return the metadata stored with the latest commit."""
        return self._pointer().get("metadata", {})

    def has_applied(self, token: CommitToken) -> bool:
        return token is not None and token in self._pointer().get("tokens", ())

    def days(self) -> list[int]:
        """List all day partitions that were ever written."""
        names = self._data.names() if self._data.has("") else []
        return sorted(_numbers("_day=", names))

    def days_of(self, df: DataFrame) -> list[int]:
        """Return the day partitions that these rows belong to."""
        return sorted(day for (day,) in df.select(self._day).distinct().collect())

    def read(self, days: DayPartitions = None) -> DataFrame:
        """Read the current rows, optionally pruned to ``days``. Other partitions aren't listed."""
        manifest = self._pointer()
        if not manifest:
            raise FileNotFoundError(f"no table at {self.path}")
        stored_days = self.days()
        first_write_ids = {
            f"_day={day}/": manifest["first_of_day"].get(str(day), manifest["first"])
            for day in stored_days
            if days is None or day in days
        }
        folders = [
            f"{partition_dir}_write={write_id}"
            for partition_dir, first_id in (
                first_write_ids if stored_days else {"": manifest["first"]}
            ).items()
            for write_id in _numbers("_write=", self._data.names(partition_dir))
            if first_id <= write_id <= manifest["last"]
            and write_id not in manifest["abandoned"]
        ]
        return self._load(folders, StructType.fromJson(manifest["schema"]))

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write the rows without making them visible."""
        write_id = self._begun.append({})
        options = _FORMAT_OPTIONS[self._format]
        if self._day is None:
            df.write.save(
                f"{self._data.path}/_write={write_id}", self._format, **options
            )
        else:
            partition_cols = {"_day": self._day, "_write": F.lit(write_id)}
            writer = (
                df.withColumns(partition_cols)
                .hint("rebalance", "_day")
                .write.partitionBy(*partition_cols)
            )
            writer.save(self._data.path, self._format, "append", **options)
        return StagedWrite(write_id, df.schema)

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read a staged write so that it can be validated before the commit."""
        partition_dirs = (
            [""] if self._day is None else [f"_day={day}/" for day in self.days()]
        )
        folders = [
            f"{partition_dir}_write={staged.number}" for partition_dir in partition_dirs
        ]
        return self._load(list(filter(self._data.has, folders)), staged.schema)

    def commit(
        self,
        staged: StagedWrite,
        *,
        replacing: DayPartitions = None,
        token: CommitToken = None,
        metadata: Record | None = None,
    ) -> None:
        """Commit a staged write, replacing the given day partitions or, by default, all rows."""
        version = self.version()
        previous = self._pointer()
        manifest = {"first": staged.number, "first_of_day": {}, "abandoned": []}
        if previous and replacing is not None:
            manifest = {
                "first": previous["first"],
                "first_of_day": previous["first_of_day"]
                | {str(day): staged.number for day in replacing},
                "abandoned": [
                    *previous["abandoned"],
                    *range(previous["last"] + 1, staged.number),
                ],
            }
        manifest |= {
            "last": staged.number,
            "tokens": [*previous.get("tokens", ()), token][-_MAX_RETAINED_TOKENS:],
            "schema": staged.schema.jsonValue(),
            "metadata": metadata or {},
        }
        self._pointers.append(manifest, after=version)

    def replace(
        self,
        df: DataFrame,
        *,
        days: DayPartitions = None,
        token: CommitToken = None,
        metadata: Record | None = None,
    ) -> "Table":
        """Overwrite the given day partitions or, by default, the whole table."""
        if not self.has_applied(token):
            self.commit(self.stage(df), replacing=days, token=token, metadata=metadata)
        return self

    def append(
        self,
        df: DataFrame,
        *,
        token: CommitToken = None,
        metadata: Record | None = None,
    ) -> "Table":
        """Append the rows to the table."""
        return self.replace(df, days=(), token=token, metadata=metadata)

    def clear(self) -> None:
        """Logically delete the table without removing its files."""
        self._pointers.append({})

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        # A non-empty null marker lets the CSV reader distinguish "" from null.
        reader = self.spark.read.option("nullValue", "\0")
        return reader.load(paths, self._format, schema, **_FORMAT_OPTIONS[self._format])


def _numbers(prefix: str, names: Iterable[str]) -> list[int]:
    return [int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)]
