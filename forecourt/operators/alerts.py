"""Time series alerting: sustained breaches, inactivity gaps and incidents."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.functions.clock import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    add_duration,
)
from forecourt.functions.columns import holds
from forecourt.operators.joins import join_summary
from forecourt.operators.ordering import add_running_totals

# Series are partitioned into time blocks of this length, each searched for runs independently.
BLOCK_DURATION = HOUR


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    *extra_aggs: Column
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = ~holds(
        micros_between(max_previous_end, start_col) <= to_micros(max_gap)
    )
    return (
        spans.withColumn("_opens", is_new_span.cast("int"))
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *extra_aggs,
        )
        .drop("_span")
    )


def find_firing_intervals(
    evaluations: DataFrame, keys: Sequence[str], max_gap: timedelta, lookback: timedelta
) -> DataFrame:
    """Find the runs of breaches that are firing within each time block.

    ``evaluations`` has the keys, ``ts``, ``breach``, ``value`` and the ``hold`` duration in
    microseconds; duplicate rows don't affect the result. A run is a sequence of consecutive
    breaches at most ``max_gap`` apart, and fires once it has lasted the hold duration. Whether
    it is firing at a given time depends only on the preceding ``lookback``, which must cover the
    longest hold duration plus ``max_gap``. Each block is therefore processed independently with
    its lookback rows, and a late-arriving row can affect only its own block and the next.
    """
    event_block = period_index("ts", BLOCK_DURATION)
    blocks = F.sequence(
        event_block, period_index(add_duration("ts", lookback), BLOCK_DURATION)
    )
    window = Window.partitionBy(*keys, "_block").orderBy("ts")
    within_max_gap = micros_between(F.lag("ts").over(window), "ts") <= to_micros(
        max_gap
    )
    continues_run = holds(F.lag("breach").over(window) & within_max_gap)
    hold_elapsed = micros_between("pending_since", "ts") >= F.col("hold")
    return (
        evaluations.withColumn("_block", F.explode(blocks))
        .withColumn("_start", F.when(~continues_run, F.col("ts")))
        .withColumn("pending_since", F.max("_start").over(window))
        .filter("breach")
        .groupBy(*keys, "_block", "pending_since")
        .agg(
            F.min(
                F.when(hold_elapsed & (F.col("_block") == event_block), F.col("ts"))
            ).alias("fired_at"),
            F.max("ts").alias("last_breach_at"),
            F.max("value").alias("peak"),
        )
        .filter("fired_at IS NOT NULL")
        .drop("_block")
    )


def merge_firing_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one alert per run. Only intervals of the same run overlap, due to the lookback."""
    aggs = F.min("fired_at").alias("fired_at"), F.max("peak").alias("peak")
    runs = merge_spans(
        intervals, keys, "pending_since", "last_breach_at", timedelta(0), *aggs
    )
    return runs.select(*keys, "pending_since", "fired_at", "last_breach_at", "peak")


def activity(events: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Group events into ``first_ts`` to ``last_ts`` spans too short to contain a ``max_gap``."""
    grouped = events.groupBy(*keys, period_index("ts", max_gap).alias("_period"))
    return grouped.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).drop("_period")


def merge_activity(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge activity spans that are at most ``max_gap`` apart."""
    return merge_spans(spans, keys, "first_ts", "last_ts", max_gap)


def find_inactivity_gaps(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta, now: datetime
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between merged activity spans, as of ``now``."""
    resumed_at = F.lead("first_ts").over(Window.partitionBy(*keys).orderBy("first_ts"))
    return (
        spans.filter(F.col("first_ts") < now)
        .select(
            *keys,
            F.col("last_ts").alias("silent_since"),
            add_duration("last_ts", max_gap).alias("fired_at"),
            resumed_at.alias("resolved_at"),
        )
        .filter(F.col("fired_at") < F.coalesce("resolved_at", F.lit(now)))
    )


def assign_incidents(alerts: DataFrame, rule_col: str) -> DataFrame:
    """Add the incident's ``started_at``, ``ended_at`` and ``peak_firing`` to each alert.

    An incident is a continuous period in which at least one alert of a rule is firing. An alert
    fires from ``fired_at`` until ``resolved_at``, or indefinitely if unresolved. Firing alerts are
    counted with a running sum over state changes, so a skewed rule still spreads over many tasks.
    """
    delta = F.expr("stack(2, fired_at, 1, resolved_at, -1) AS (moment, change)")
    grouped_deltas = alerts.select(rule_col, delta).dropna().groupBy(rule_col, "moment")
    net_deltas = grouped_deltas.agg(F.sum("change").alias("change"))
    firing_count = F.col("change_upto")
    running_counts = add_running_totals(net_deltas, [rule_col], ["moment"], ["change"])
    with_start_flags = running_counts.withColumn(
        "opens", (firing_count == F.col("change")).cast("int")
    )
    with_incident_ids = materialize(
        add_running_totals(with_start_flags, [rule_col], ["moment"], ["opens"])
    )
    incident_keys = [rule_col, "opens_upto"]
    incidents = with_incident_ids.groupBy(*incident_keys).agg(
        F.min("moment").alias("started_at"),
        F.max(F.when(firing_count == 0, F.col("moment"))).alias("ended_at"),
        F.max(firing_count).alias("peak_firing"),
    )
    change_times = with_incident_ids.select(
        *incident_keys, F.col("moment").alias("fired_at")
    )
    return join_summary(
        alerts,
        join_summary(change_times, incidents, incident_keys).drop("opens_upto"),
        [rule_col, "fired_at"],
    )
