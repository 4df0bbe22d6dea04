"""Event counters, sliding windows and histograms.

All aggregates are additive, so partial results can be merged in any order. This lets a
stream merge each micro-batch into its stored totals, including late-arriving rows.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.clock import HOUR, MINUTE, to_micros, period_start
from forecourt.functions.columns import first_match, alias_columns
from forecourt.functions.numeric import finite
from forecourt.operators.predictions import is_success
from forecourt.operators.profiling import cells

RATE_WINDOW = timedelta(minutes=5)

# Histogram bucket upper bounds for each prediction metric.
BUCKET_BOUNDS = {
    "latency_s": (
        0.001,
        0.005,
        0.01,
        0.025,
        0.05,
        0.075,
        0.1,
        0.25,
        0.5,
        0.75,
        1,
        2.5,
        5,
        7.5,
        10,
    ),
    "predicted_price": (
        1000,
        5000,
        10000,
        15000,
        20000,
        25000,
        30000,
        40000,
        50000,
        75000,
        100000,
    ),
    "confidence": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 1),
    "batch_size": (1, 5, 10, 25, 50, 100, 250, 500, 1000),
}


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def build_hourly_counters(events_df: DataFrame) -> DataFrame:
    """Emit counter increments per event: model, brand and fuel type on success, else error type."""
    counters = {
        "model": F.when(is_success(), F.col("model_id").cast("string")),
        "brand": F.when(is_success(), F.col("brand")),
        "fuel_type": F.when(is_success(), F.col("fuel_type")),
        "error": F.col("error_type"),
    }
    hour_start = period_start("ts", HOUR).alias("hour_start")
    labels_df = events_df.select(hour_start, "endpoint", *alias_columns(counters))
    return (
        cells(labels_df, list(counters), ["hour_start", "endpoint"])
        .withColumnsRenamed({"field": "counter_name", "value": "label_value"})
        .withColumn("event_count", F.lit(1))
    )


def count_per_minute(
    events_df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    time_col: str = "ts",
) -> DataFrame:
    """Count the events matching each condition per key and ``minute``."""
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}
    return events_df.groupBy(*keys, period_start(time_col, MINUTE).alias("minute")).agg(
        *alias_columns(counts)
    )


def explode_sliding_windows(
    per_minute_df: DataFrame, window_duration: timedelta
) -> DataFrame:
    """Explode each per-minute row into one row per enclosing window, keyed by ``window_end``.

    Exploding per-minute aggregates produces far fewer rows than exploding raw events.
    """
    offset = F.explode(F.sequence(F.lit(1), F.lit(window_duration // MINUTE)))
    end_micros = F.unix_micros("minute") + F.col("minutes_back").cast(
        "bigint"
    ) * to_micros(MINUTE)
    exploded_df = per_minute_df.withColumn("minutes_back", offset)
    return exploded_df.withColumn("window_end", F.timestamp_micros(end_micros)).drop(
        "minute"
    )


def bucketize_metrics(
    events_df: DataFrame,
    metrics: Sequence[str],
    passthrough_cols: Sequence[str | Column],
) -> DataFrame:
    """Emit a row per finite metric value: ``metric``, 1-based ``bucket_no``, ``n``, ``total``."""

    def build_observation(metric: str) -> Column:
        value = finite(metric)
        bounds = BUCKET_BOUNDS[metric]
        bucket_no = first_match(
            {i: value <= b for i, b in enumerate(bounds, 1)}, len(bounds) + 1
        )
        fields = {
            "metric": F.lit(metric),
            "bucket_no": bucket_no,
            "n": F.lit(1),
            "total": value,
        }
        return F.struct(*alias_columns(fields))

    observations_df = events_df.select(
        *passthrough_cols, F.inline(F.array(*map(build_observation, metrics)))
    )
    return observations_df.filter("total IS NOT NULL")


def histograms(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a histogram per key and metric: ``bounds``, ``cumulative`` counts, ``n``, ``total``."""
    max_buckets = max(map(len, BUCKET_BOUNDS.values()))
    counts = [
        F.expr(f"sum(if(bucket_no <= {i}, n, 0))") for i in range(1, max_buckets + 1)
    ]
    bounds_by_metric = {
        name: F.lit(np.array(bounds, float)) for name, bounds in BUCKET_BOUNDS.items()
    }
    bounds = F.coalesce(
        *(F.when(F.col("metric") == name, b) for name, b in bounds_by_metric.items())
    )
    return (
        buckets_df.groupBy(*keys, "metric")
        .agg(
            *alias_columns(
                {
                    "cumulative": F.array(*counts),
                    "n": F.sum("n"),
                    "total": F.sum("total"),
                }
            )
        )
        .withColumn("bounds", bounds)
        .withColumn("cumulative", F.slice("cumulative", 1, F.size("bounds")))
    )


def explode_histogram(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``histograms`` output into one row per bucket, including a final unbounded bucket."""
    counts = F.posexplode(F.array_append("cumulative", F.col("n")))
    return histogram_df.select("*", counts).select(
        *keys,
        "metric",
        (F.col("pos") + 1).alias("bucket_no"),
        F.get("bounds", "pos").alias("upper_bound"),
        F.col("col").alias("cumulative_count"),
        F.col("total").alias("value_sum"),
    )


def histogram_quantile(q: float) -> Column:
    """Linearly interpolate a quantile from a ``histograms`` row, capped at the last bound."""
    rank = q * F.col("n")
    bucket_idx = F.size(F.filter("cumulative", lambda count: count < rank))
    lower, lower_count = (
        F.zeroifnull(F.get(name, bucket_idx - 1)) for name in ("bounds", "cumulative")
    )
    upper, upper_count = (F.get(name, bucket_idx) for name in ("bounds", "cumulative"))
    interpolated = lower + (upper - lower) * (rank - lower_count) / (
        upper_count - lower_count
    )
    return F.coalesce(interpolated, F.element_at("bounds", -1))
