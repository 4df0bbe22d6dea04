"""Cache a source as a stored snapshot and serve it until it expires."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.frames import collect_single_record
from forecourt.functions.columns import all_of, alias_columns
from forecourt.operators.profiling import RangeRule
from forecourt.sources.tables import Table

log = logging.getLogger(__name__)

MAX_AGE = timedelta(hours=24)


class LoadResult(NamedTuple):
    """The result of a load; ``origin`` is 'snapshot', 'source' or 'empty'."""

    origin: str
    snapshot_at: datetime | None
    row_count: int
    flagged_rows: int
    rows: DataFrame


class Snapshot:
    """A snapshot stored at ``path``. Violations of ``rules`` are counted and logged as warnings."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Mapping[str, RangeRule],
        max_age: timedelta = MAX_AGE,
    ):
        self._table = Table(spark, path)
        self._rules = rules
        self._max_age = max_age

    def load(self, read_source: Callable[[], DataFrame], now: datetime) -> LoadResult:
        """Return the snapshot if it is fresh; otherwise refresh it by calling ``read_source``."""
        metadata = self._table.metadata()
        if metadata:
            snapshot_at = datetime.fromisoformat(metadata["snapshot_at"])
            if timedelta(0) <= now - snapshot_at < self._max_age:
                counts = metadata["row_count"], metadata["flagged_rows"]
                return LoadResult("snapshot", snapshot_at, *counts, self._table.read())

        staged = self._table.stage(read_source())
        staged_df = self._table.preview(staged)
        checks = {name: rule.met() for name, rule in self._rules.items()}
        violation_counts = {
            name: F.count_if(~is_valid) for name, is_valid in checks.items()
        }
        stats = collect_single_record(
            staged_df.agg(
                F.count("*").alias("row_count"),
                F.count_if(~all_of(checks.values())).alias("flagged_rows"),
                F.struct(*alias_columns(violation_counts)).alias("violations"),
            )
        )
        if not stats["row_count"]:
            return LoadResult("empty", None, 0, 0, staged_df)
        for name, count in stats["violations"].items():
            if count:
                log.warning(
                    "%d of %d rows break the rule %s", count, stats["row_count"], name
                )
        self._table.commit(staged, metadata={"snapshot_at": now, **stats})
        return LoadResult(
            "source", now, stats["row_count"], stats["flagged_rows"], staged_df
        )

    def clear(self) -> None:
        """Invalidate the snapshot so that the next load reads the source."""
        self._table.clear()
