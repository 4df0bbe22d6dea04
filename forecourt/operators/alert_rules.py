"""Pricing service alert rules and their evaluation on gauges and event counts."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.clock import MINUTE, to_micros, period_index, add_duration
from forecourt.functions.columns import holds, lookup, alias_columns
from forecourt.functions.numeric import finite
from forecourt.operators.alerts import (
    BLOCK_DURATION,
    find_firing_intervals,
    merge_firing_intervals,
)
from forecourt.operators.metrics import RATE_WINDOW, explode_sliding_windows
from forecourt.operators.predictions import EXPECTED_MEAN_PRICE_RANGE, is_success

SERIES_KEYS = ("instance_id", "metric", "series_label")
INSTANCE_ALERT_KEYS = ("instance_id", "alert_name")
# Gauges are sampled once a minute, so a longer gap than this means a sample was missed.
MAX_SAMPLE_GAP = timedelta(seconds=90)
# One hour without predictions plus a 30-minute hold duration.
INACTIVITY_LIMIT = timedelta(minutes=90)
INACTIVITY_ALERT = "NoPredictionsRecent"


class GaugeRule(NamedTuple):
    """A threshold alert rule for a single gauge."""

    breached: Callable[[Column], Column]
    severity: str
    hold: timedelta


# Gauge name -> breach condition, severity and how long the breach must last before firing.
GAUGE_RULES = {
    "up": GaugeRule(lambda x: x == 0, "critical", 2 * MINUTE),
    "service_health_status": GaugeRule(lambda x: x == 0, "critical", 2 * MINUTE),
    "system_cpu_usage_percent": GaugeRule(lambda x: x > 80, "warning", 10 * MINUTE),
    "system_memory_usage_percent": GaugeRule(lambda x: x > 85, "warning", 10 * MINUTE),
    "system_disk_usage_percent": GaugeRule(lambda x: x > 90, "critical", 5 * MINUTE),
    "model_data_drift_detected": GaugeRule(lambda x: x == 1, "warning", 5 * MINUTE),
    "model_performance_drift_detected": GaugeRule(
        lambda x: x == 1, "critical", 10 * MINUTE
    ),
    "model_drifted_features_count": GaugeRule(lambda x: x > 3, "warning", 10 * MINUTE),
    "model_data_quality_score": GaugeRule(lambda x: x < 0.8, "warning", 10 * MINUTE),
    "model_missing_values_ratio": GaugeRule(lambda x: x > 0.1, "warning", 5 * MINUTE),
    "model_prediction_mean_dollars": GaugeRule(
        lambda x: ~x.between(*EXPECTED_MEAN_PRICE_RANGE), "warning", 10 * MINUTE
    ),
}


def evaluate_gauges(samples: DataFrame) -> DataFrame:
    """Return the samples of gauges that have a rule, with a boolean ``breach`` column."""
    metric, value = F.col("metric"), F.col("value")
    breach_flags = [
        F.when(metric == name, rule.breached(value))
        for name, rule in GAUGE_RULES.items()
    ]
    monitored_samples = samples.filter(metric.isin(*GAUGE_RULES))
    readings = monitored_samples.select(
        *SERIES_KEYS, "ts", finite("reading").alias("value")
    )
    return readings.withColumn("breach", holds(F.coalesce(*breach_flags)))


def summarize_breaches(evaluations: DataFrame) -> DataFrame:
    """Return the severity, sample and breach counts, and first and last breach time per series."""
    breached_at = F.when(F.col("breach"), F.col("ts"))
    return evaluations.groupBy(*SERIES_KEYS).agg(
        alert_severity("metric").alias("severity"),
        F.count("*").alias("samples"),
        F.count(breached_at).alias("breaches"),
        F.min(breached_at).alias("first_breach_at"),
        F.max(breached_at).alias("last_breach_at"),
    )


def _gauge_hold_duration() -> Column:
    return lookup(
        "metric", {name: to_micros(rule.hold) for name, rule in GAUGE_RULES.items()}
    )


def select_alert_samples(evaluations: DataFrame) -> DataFrame:
    """Reduce evaluated gauge samples to the distinct samples that affect alerts.

    Keeps all breaches, plus the first and last healthy sample (with null values) in each
    period of one hold duration. A run of breaches between those two is too short to fire,
    whether or not other healthy samples interrupt it.
    """
    breach = F.col("breach")
    ts_micros = F.unix_micros("ts")
    period_start = ts_micros - F.pmod(
        ts_micros, F.greatest(_gauge_hold_duration(), F.lit(1))
    )
    return (
        evaluations.groupBy(
            *SERIES_KEYS, "breach", F.when(breach, ts_micros).otherwise(period_start)
        )
        .agg(
            F.array_distinct(F.array(F.min("ts"), F.max("ts"))).alias("ends"),
            F.max(F.when(breach, F.col("value"))).alias("value"),
        )
        .select(*SERIES_KEYS, F.explode("ends").alias("ts"), "value", "breach")
    )


def gauge_firing_intervals(evaluations: DataFrame) -> DataFrame:
    """Apply ``find_firing_intervals`` to evaluated gauge samples."""
    hold = _gauge_hold_duration()
    lookback = max(rule.hold for rule in GAUGE_RULES.values()) + MAX_SAMPLE_GAP
    return find_firing_intervals(
        evaluations.withColumn("hold", hold), SERIES_KEYS, MAX_SAMPLE_GAP, lookback
    )


# Maps the name of a count column to its sum over a rule's window.
WindowSum = Callable[[str], Column]


class WindowRule(NamedTuple):
    """A rule on an instance's event counts, evaluated each minute over a trailing window."""

    window: timedelta
    hold: timedelta
    value: Callable[[WindowSum], Column]
    breached: Callable[[WindowSum], Column]


def traffic_counts() -> dict[str, Column]:
    """Return the predicates for the events counted by ``RATE_RULES``."""
    return {"predictions": is_success(), "errors": ~is_success()}


def _rate_rule(count_col: str, max_per_second: float, hold: timedelta) -> WindowRule:
    def rate(n: WindowSum) -> Column:
        return n(count_col) / RATE_WINDOW.total_seconds()

    return WindowRule(RATE_WINDOW, hold, rate, lambda n: rate(n) > max_per_second)


RATE_RULES = {
    "HighPredictionErrorRate": _rate_rule("errors", 0.1, 5 * MINUTE),
    "HighRequestRate": _rate_rule("predictions", 100, 10 * MINUTE),
}


def quality_counts() -> dict[str, Column]:
    """Return the predicates for the successful events counted by ``QUALITY_RULES``."""
    latency = finite("latency_s")
    confidence = finite("confidence")
    return {
        "timed": latency.isNotNull(),
        "slow": latency > 1.0,
        "rated": confidence.isNotNull(),
        "unsure": confidence <= 0.5,
        "very_unsure": confidence <= 0.4,
    }


def _median_confidence_is_low(n: WindowSum) -> Column:
    rated_count = n("rated")
    return (2 * n("unsure") > rated_count) | (
        (2 * n("very_unsure") >= rated_count) & (rated_count > 0)
    )


# Histogram quantile checks expressed in integer arithmetic: p95 latency above one second,
# and median confidence below 0.5.
QUALITY_RULES = {
    "HighPredictionLatency": WindowRule(
        window=5 * MINUTE,
        hold=5 * MINUTE,
        value=lambda n: F.try_divide(n("slow"), n("timed")),
        breached=lambda n: 20 * n("slow") > n("timed"),
    ),
    "LowPredictionConfidence": WindowRule(
        window=10 * MINUTE,
        hold=15 * MINUTE,
        value=lambda n: F.try_divide(n("unsure"), n("rated")),
        breached=_median_confidence_is_low,
    ),
}


def window_firing_intervals(
    minute_counts: DataFrame, rules: Mapping[str, WindowRule]
) -> DataFrame:
    """Find the firing intervals of window rules from each instance's per-minute counts.

    Each row is shuffled to every time block in which one of its windows ends, and exploded per
    window only after the shuffle. A block has one row per minute, regardless of traffic volume.
    """

    def evaluate_rule(name: str, rule: WindowRule) -> Column:
        def window_sum(count_col: str) -> Column:
            return F.expr(
                f"sum(if(minutes_back <= {rule.window // MINUTE}, {count_col}, 0))"
            )

        fields = {
            "alert_name": F.lit(name),
            "hold": F.lit(to_micros(rule.hold)).cast("bigint"),
            "value": rule.value(window_sum),
            "breach": rule.breached(window_sum),
        }
        return F.struct(*alias_columns(fields))

    max_window = max(rule.window for rule in rules.values())
    first_block, last_block = (
        period_index(add_duration("minute", offset), BLOCK_DURATION)
        for offset in (MINUTE, max_window)
    )
    with_blocks = minute_counts.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )
    breaches = (
        explode_sliding_windows(
            with_blocks.repartition("instance_id", "_block"), max_window
        )
        .filter(period_index("window_end", BLOCK_DURATION) == F.col("_block"))
        .groupBy("instance_id", "_block", F.col("window_end").alias("ts"))
        .agg(
            F.array(*(evaluate_rule(name, rule) for name, rule in rules.items())).alias(
                "rules"
            )
        )
        .select("instance_id", "ts", F.inline("rules"))
        .filter("breach")
    )
    lookback = max(rule.hold for rule in rules.values()) + MINUTE
    return find_firing_intervals(breaches, INSTANCE_ALERT_KEYS, MINUTE, lookback)


def with_resolved_at(alerts: DataFrame) -> DataFrame:
    """Replace ``last_breach_at`` with ``resolved_at``, which is one minute later."""
    resolved = alerts.withColumn(
        "last_breach_at", add_duration("last_breach_at", MINUTE)
    )
    return resolved.withColumnRenamed("last_breach_at", "resolved_at")


def window_alerts(
    minute_counts: DataFrame, rules: Mapping[str, WindowRule]
) -> DataFrame:
    """Return one alert per firing run of a window rule, from each instance's per-minute counts."""
    return with_resolved_at(
        merge_firing_intervals(
            window_firing_intervals(minute_counts, rules), INSTANCE_ALERT_KEYS
        )
    )


def alert_severity(name_col: str) -> Column:
    """Look up an alert's severity by the rule or gauge name in ``name_col``."""
    gauge_severities = {name: rule.severity for name, rule in GAUGE_RULES.items()}
    return F.coalesce(
        lookup(name_col, gauge_severities | {"HighRequestRate": "info"}),
        F.lit("warning"),
    )
