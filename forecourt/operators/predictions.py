"""Aggregate the prediction log by serving instance.

The log has at-least-once delivery. Redelivered events are exact duplicates, so each operator
selects the columns it needs and then deduplicates.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.functions.clock import utc_date
from forecourt.functions.columns import first_match, alias_columns
from forecourt.functions.numeric import deviation, finite, is_finite
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import get_top_n_per_group
from forecourt.operators.profiling import SKETCH_ACCURACY
from forecourt.operators.quantiles import compute_group_quantiles

EVENT_ORDER = ("ts", "event_id")
# Number of latest events per instance that count as recent.
RECENT_EVENTS = 1000
# Error rate, in percent, above which each health status applies.
ERROR_PCT_THRESHOLDS = {"unhealthy": 25, "degraded": 10}
# A mean predicted price outside this range, in dollars, is flagged as unusual.
EXPECTED_MEAN_PRICE_RANGE = (1000, 50_000)


def is_success() -> Column:
    """Return whether an event is a successful prediction."""
    return F.isnull("error_type")


def deduplicate_events(log: DataFrame, *columns: str | Column) -> DataFrame:
    """Return distinct events with their ID, timestamp, instance ID and the given columns."""
    # Filter nulls explicitly, or Spark would filter only one side of a self-join and shuffle twice.
    instance_events = log.filter(F.isnotnull("instance_id"))
    return instance_events.select("event_id", "ts", "instance_id", *columns).distinct()


def filter_priced_events(log: DataFrame) -> DataFrame:
    """Return successful events with a finite predicted price, without deduplicating."""
    priced_events = log.filter(is_success() & is_finite("predicted_price"))
    return priced_events.select("event_id", "ts", "instance_id", "predicted_price")


def get_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` events per instance, with a 1-based ``recency`` rank."""
    return get_top_n_per_group(
        events, ["instance_id"], EVENT_ORDER, limit, "recency", descending=True
    )


def compute_price_statistics(events: DataFrame) -> DataFrame:
    """Compute each instance's event time range and price mean and standard deviation."""
    mean = F.avg("predicted_price")
    return events.groupBy("instance_id").agg(
        F.count("*").cast("int").alias("window_size"),
        F.min("ts").alias("oldest_ts"),
        F.max("ts").alias("newest_ts"),
        mean.alias("price_mean"),
        deviation("predicted_price").alias("price_std"),
        (~mean.between(*EXPECTED_MEAN_PRICE_RANGE)).alias("unusual"),
    )


def summarize_period(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Summarize price, confidence and latency of successful predictions in [start, end).

    Instances with no successful predictions in the period get zeros.
    """
    period_events = log.filter(
        is_success() & (F.col("ts") >= start) & (F.col("ts") < end)
    )
    metrics = {
        "price": finite("predicted_price"),
        "confidence": finite("confidence"),
        "latency": finite("latency_s") * 1000,
    }
    events = materialize(
        deduplicate_events(period_events, *alias_columns(metrics)).drop(*EVENT_ORDER)
    )
    stats = events.groupBy("instance_id").agg(
        F.count("*").alias("predictions"),
        F.avg("price").alias("price_mean"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        deviation("price").alias("price_std"),
        F.avg("confidence").alias("confidence_mean"),
        F.min("confidence").alias("confidence_min"),
        F.max("confidence").alias("confidence_max"),
        F.avg("latency").alias("latency_mean_ms"),
    )
    tail_latencies = compute_group_quantiles(
        events, ["instance_id"], "latency", (0.95, 0.99)
    ).select(
        "instance_id",
        F.col("quantiles")[0].alias("latency_p95_ms"),
        F.col("quantiles")[1].alias("latency_p99_ms"),
    )
    summary = stats.join(tail_latencies, "instance_id", "left")
    return (
        log.select("instance_id")
        .distinct()
        .join(summary, "instance_id", "left")
        .fillna(0)
    )


def compute_latency_percentiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate latency percentiles per UTC date and endpoint."""
    timed_events = log.filter(is_finite("latency_s"))
    events = timed_events.select(
        "event_id", utc_date("ts").alias("event_date"), "endpoint", "latency_s"
    )
    quantiles = F.percentile_approx(
        "latency_s", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    estimates = [quantiles[i].alias(f"p{pct}_s") for i, pct in enumerate(percentiles)]
    grouped = events.distinct().groupBy("event_date", "endpoint")
    return grouped.agg(F.count("*").alias("event_count"), *estimates)


def compute_instance_health(
    log: DataFrame, num_recent: int = RECENT_EVENTS
) -> DataFrame:
    """Compute each instance's error rate, status, recent mean latency and last success time."""
    events = deduplicate_events(
        log, is_success().alias("ok"), finite("latency_s").alias("latency")
    )
    error_count = F.count_if(~F.col("ok"))
    error_pct = 100.0 * error_count / F.count("*")
    status_conditions = {
        status: error_pct > limit for status, limit in ERROR_PCT_THRESHOLDS.items()
    }
    metrics = {
        "requests": F.count("*"),
        "errors": error_count,
        "error_pct": error_pct,
        "status": first_match(status_conditions, "healthy"),
    }
    last_success = F.max(F.when(F.col("ok"), F.col("ts"))).alias("last_prediction_at")
    stats = events.groupBy("instance_id").agg(*alias_columns(metrics), last_success)
    # Rank null latencies last instead of filtering them out, so both branches share one shuffle.
    flagged_events = events.withColumn("timed", F.isnotnull("latency"))
    order = ["timed", *EVENT_ORDER]
    recent_latency = (
        get_top_n_per_group(
            flagged_events,
            ["instance_id"],
            order,
            num_recent,
            "recency",
            descending=True,
        )
        .groupBy("instance_id")
        .agg(F.avg("latency").alias("recent_latency_s"))
    )
    return stats.join(recent_latency, "instance_id", "left").select(
        "instance_id", *metrics, "recent_latency_s", "last_prediction_at"
    )


def count_errors_by_type(log: DataFrame) -> DataFrame:
    """Count errors by instance and type, with first-seen and last-seen timestamps."""
    failures = deduplicate_events(log.filter(~is_success()), "error_type")
    return failures.groupBy("instance_id", "error_type").agg(
        F.count("*").alias("errors"),
        F.min("ts").alias("first_seen_at"),
        F.max("ts").alias("last_seen_at"),
    )


def build_retention_report(log: DataFrame, since: datetime, limit: int) -> DataFrame:
    """Count retained, expired (before ``since``) and excess (over ``limit``) events per instance.

    Only IDs and timestamps are ranked. ``filter_retained_events`` then filters the full log,
    using the oldest retained event as the cutoff.
    """
    events = deduplicate_events(log)
    event_counts = events.groupBy("instance_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("ts") < since).alias("expired")
    )
    latest_by_instance = get_latest_events(
        events.filter(F.col("ts") >= since), limit
    ).groupBy("instance_id")
    cutoffs = latest_by_instance.agg(
        F.count("*").alias("kept"), F.min(F.struct(*EVENT_ORDER)).alias("oldest")
    )
    retained_count = F.zeroifnull("kept")
    return event_counts.join(cutoffs, "instance_id", "left").select(
        "instance_id",
        retained_count.alias("kept"),
        "expired",
        (F.col("events") - F.col("expired") - retained_count).alias("overflowed"),
        F.col("oldest.event_id").alias("oldest_kept_id"),
        F.col("oldest.ts").alias("oldest_kept_ts"),
    )


def filter_retained_events(log: DataFrame, report: DataFrame) -> DataFrame:
    """Filter the log by a stored retention report's cutoffs and deduplicate, keeping all columns."""
    cutoffs = Lookup(report.select("instance_id", "oldest_kept_ts", "oldest_kept_id"))
    is_retained = (
        "ts > oldest_kept_ts OR (ts = oldest_kept_ts AND event_id >= oldest_kept_id)"
    )
    return (
        cutoffs.attach_to(log, ["instance_id"])
        .filter(is_retained)
        .select(*log.columns)
        .distinct()
    )
