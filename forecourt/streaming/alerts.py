"""Streaming jobs that incrementally maintain alert tables.

A late row can move an alert's start earlier, merge two alerts or retract one, so alerts are
updated rather than appended. They are partitioned by end day, and a batch overwrites only the
partitions from its earliest row onward: alerts that closed before that are never rewritten.
"""

import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.frames import materialize, collect_single_record
from forecourt.functions.clock import DAY, EPOCH, in_periods, period_index, add_duration
from forecourt.operators import alert_rules, alerts, metrics
from forecourt.operators.predictions import EVENT_ORDER, is_success
from forecourt.session import run_concurrently
from forecourt.sources.tables import Table
from forecourt.streaming.job import StreamJob, first_deliveries

# Sentinel end time used to partition unresolved alerts.
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=timezone.utc)


def _list_partitions_since(table: Table, first_day: int) -> list[int]:
    return [day for day in table.days() if day >= first_day]


class SustainedAlerts(StreamJob):
    """Base job for alerts on sustained conditions, built from firing intervals per time block."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], time_col: str
    ):
        super().__init__(spark, folder)
        self._keys, self._time = keys, time_col
        self._rows = self.table("rows", time_col)
        self._pieces = self.table("pieces", "fired_at")
        self.alerts = self.table("alerts", "last_breach_at")

    def revise(
        self,
        df: DataFrame,
        find_intervals: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Append new rows, recompute the affected firing intervals and merge them into alerts.

        No rule looks back more than one block, so a new row affects only its own block and
        the next, and a block's intervals depend only on its rows and the previous block's.
        """
        batch_blocks, _ = run_concurrently(
            self.spark,
            df.select(period_index(self._time, alerts.BLOCK_DURATION))
            .distinct()
            .collect,
            lambda: self._rows.append(df, token=batch_id),
        )
        if self.alerts.has_applied(batch_id) or (
            self.alerts.exists() and not batch_blocks
        ):
            return
        stale_blocks = {
            block + offset for (block,) in batch_blocks for offset in (0, 1)
        }
        input_blocks = stale_blocks | {block - 1 for block in stale_blocks}
        stale_days, input_days = (
            {block * alerts.BLOCK_DURATION // DAY for block in blocks}
            for blocks in (stale_blocks, input_blocks)
        )
        is_stale = in_periods("fired_at", alerts.BLOCK_DURATION, stale_blocks)
        input_df = self._rows.read(input_days).filter(
            in_periods(self._time, alerts.BLOCK_DURATION, input_blocks)
        )
        intervals = find_intervals(input_df).filter(is_stale)
        if self._pieces.exists():
            intervals = intervals.unionByName(
                self._pieces.read(stale_days).filter(~is_stale)
            )
        self._pieces.replace(intervals, days=stale_days, token=batch_id)
        self._join_from(min(input_days, default=0), batch_id)

    def _join_from(self, first_day: int, batch_id: int) -> None:
        """Rebuild alerts ending on or after ``first_day``, whose first block must be unchanged.

        An alert's history before that day is carried over from its stored row.
        """
        intervals = self._pieces.read(_list_partitions_since(self._pieces, first_day))
        days = _list_partitions_since(self.alerts, first_day)
        start = EPOCH + first_day * DAY
        if self.alerts.exists():
            ongoing_alerts = self.alerts.read(days).filter(F.col("fired_at") < start)
            intervals = intervals.unionByName(
                ongoing_alerts.withColumn("last_breach_at", F.lit(start))
            )
        self.alerts.replace(
            alerts.merge_firing_intervals(intervals, self._keys),
            days=days,
            token=batch_id,
        )


class GaugeAlerts(SustainedAlerts):
    """Alerts for sustained gauge threshold breaches."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, alert_rules.SERIES_KEYS, "ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return alert_rules.evaluate_gauges(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.revise(
            batch,
            lambda samples: alert_rules.gauge_firing_intervals(samples.distinct()),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("peak")


class RateAlerts(SustainedAlerts):
    """Alerts for instances whose error rate or request rate stays too high."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, alert_rules.INSTANCE_ALERT_KEYS, "minute")
        self._events = self.table("events", "ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_id", "ts", "instance_id", "error_type")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rules = alert_rules.RATE_RULES
        with first_deliveries(batch, batch_id, self._events, EVENT_ORDER) as events:
            counts = metrics.count_per_minute(
                events, ["instance_id"], alert_rules.traffic_counts()
            )
            self.revise(
                counts,
                lambda minute_counts: alert_rules.window_firing_intervals(
                    minute_counts, rules
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        resolved = alert_rules.with_resolved_at(self.alerts.read())
        return resolved.withColumnRenamed("peak", "peak_rate")


class AbsenceAlerts(StreamJob):
    """Alerts for instances that stop serving predictions, as of the time returned by ``clock``.

    State is limited to activity spans, one per alert, which duplicate events cannot change.
    """

    def __init__(self, spark: SparkSession, folder: str, clock: Callable[[], datetime]):
        super().__init__(spark, folder)
        self._clock = clock
        self._spans = self.table("activity", "last_ts")
        self.alerts = self.table(
            "alerts", F.coalesce("resolved_at", F.lit(_MAX_TIMESTAMP))
        )
        self._refreshing = threading.RLock()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_success()).select("instance_id", "ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        inactivity_limit = alert_rules.INACTIVITY_LIMIT
        spans = materialize(alerts.activity(batch, ["instance_id"], inactivity_limit))
        lookback_start = F.coalesce(
            add_duration(F.min("first_ts"), -inactivity_limit), F.lit(_MAX_TIMESTAMP)
        )
        change_metadata = collect_single_record(
            spans.agg(period_index(lookback_start, DAY).alias("first_day"))
        )
        with self._refreshing:
            days = _list_partitions_since(self._spans, change_metadata["first_day"])
            if self._spans.exists():
                spans = spans.unionByName(self._spans.read(days))
            merged = alerts.merge_activity(spans, ["instance_id"], inactivity_limit)
            self._spans.replace(
                merged, days=days, token=batch_id, metadata=change_metadata
            )
            self.refresh()

    def refresh(self) -> None:
        """Update the alerts if the clock or the activity table changed since the last refresh.

        Earlier spans matter only if the inactivity gap after them extends into the partitions
        being rewritten, and each such span can be recovered from its stored alert.
        """
        inactivity_limit = alert_rules.INACTIVITY_LIMIT
        with self._refreshing:
            now = self._clock()
            previous_state = self.alerts.metadata()
            state = {"now": now.isoformat(), "activity": self._spans.version()}
            if state == previous_state:
                return
            days = span_days = None
            if previous_state:
                first_day = (
                    min(now, datetime.fromisoformat(previous_state["now"]))
                    - inactivity_limit
                    - EPOCH
                ) // DAY
                if state["activity"] != previous_state["activity"]:
                    first_day = min(first_day, self._spans.metadata()["first_day"])
                days, span_days = (
                    _list_partitions_since(table, first_day)
                    for table in (self.alerts, self._spans)
                )
            spans = self._spans.read(span_days)
            if previous_state:
                ongoing_alerts = self.alerts.read(days).filter(
                    period_index("silent_since", DAY) < first_day
                )
                spans = spans.union(
                    ongoing_alerts.select("instance_id", "silent_since", "silent_since")
                )
            gaps = alerts.find_inactivity_gaps(
                spans, ["instance_id"], inactivity_limit, now
            )
            self.alerts.replace(gaps, days=days, metadata=state)

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query and refresh every ``interval``, since an idle stream runs no batches."""
        query = super().start(stream, interval)

        def refresh_periodically() -> None:
            while not query.awaitTermination(interval.total_seconds()):
                if self._spans.exists():
                    self.refresh()

        if interval:
            threading.Thread(target=refresh_periodically, daemon=True).start()
        return query

    def result(self) -> DataFrame:
        self.refresh()
        return self.alerts.read()
