"""Base class and helpers for streaming jobs that write micro-batches to tables exactly once.

Rows may arrive days late or be redelivered weeks apart, and each must count exactly once. A
watermark would drop them, and operator state would grow unbounded without one. These jobs
therefore store state in tables partitioned by event day, and a micro-batch touches only the
partitions its rows belong to. Each write carries the batch id, which makes replays idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.frames import materialize
from forecourt.functions.clock import DAY, period_index
from forecourt.functions.columns import ColumnLike, all_of
from forecourt.operators.joins import can_broadcast, merge_by_key
from forecourt.sources.storage import Journal, as_json_value
from forecourt.sources.tables import Table

# Id of the empty batch used to initialize the tables when the source has no files yet.
_NO_BATCH = -1


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns the job needs; Spark pushes this down to the source."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a prepared micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all rows processed so far."""

    def table(self, name: str, time_col: ColumnLike | None = None) -> Table:
        """Return one of the job's tables, partitioned by the day of ``time_col`` if given."""
        day = None if time_col is None else period_index(time_col, DAY)
        return Table(self.spark, f"{self.folder}/{name}", day=day)

    def pin(self, **settings: object) -> None:
        """Record the settings on first use, and raise if they differ on a later run."""
        journal = Journal(self.spark, f"{self.folder}/settings")
        if journal.latest() is None:
            journal.append(settings)
        if journal.latest() != as_json_value(settings):
            raise ValueError(
                f"{self.folder} was built with {journal.latest()}; use a new folder"
            )

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a query that triggers every ``interval``, or drains the backlog and stops if unset."""
        trigger = {"availableNow": True}
        if interval:
            trigger = {"processingTime": f"{interval.total_seconds()} seconds"}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            self.process(
                self.spark.createDataFrame([], self.prepare(stream).schema), _NO_BATCH
            )
            return self.result()


def deduplicate_batch(
    batch: DataFrame, log: Table, identity: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of a batch that are not yet in the day-partitioned ``log``.

    A redelivered row is an exact duplicate, so it belongs to the same partition. Only the
    partitions the batch touches are scanned, and only the ``identity`` columns are read.
    """
    if not log.exists():
        return batch.distinct()
    distinct_df = materialize(batch.distinct())
    batch_keys = distinct_df.select(*identity)
    logged_keys = log.read(log.days_of(distinct_df)).select(
        *(F.col(name).alias(f"_logged_{name}") for name in identity)
    )
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_logged_{name}")) for name in identity
    )
    if can_broadcast(batch_keys):
        # Most batches are small: broadcast their keys to filter the log without a shuffle.
        # The filtered log has at most one row per batch row, so it can be broadcast too.
        logged_keys = F.broadcast(
            logged_keys.join(F.broadcast(batch_keys), join_condition, "left_semi")
        )
    return distinct_df.join(logged_keys, join_condition, "left_anti")


@contextmanager
def first_deliveries(
    batch: DataFrame, batch_id: int, log: Table, identity: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the rows from ``deduplicate_batch``, then log their ``identity`` columns.

    ``identity`` must include the event time. The log is written last, so retrying a partially
    processed batch yields the same rows.
    """
    new_rows = materialize(deduplicate_batch(batch, log, identity))
    yield new_rows
    log.append(new_rows.select(*identity), token=batch_id)


def merge_into(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert ``updates`` into a table using ``reduce_fn``, which must reduce each key independently."""
    if table.has_applied(batch_id):
        return
    merged = reduce_fn(updates)
    if table.exists():
        merged = merge_by_key(
            table.read(), merged, keys, lambda a, b: reduce_fn(a.unionByName(b))
        )
    table.replace(merged, token=batch_id)
