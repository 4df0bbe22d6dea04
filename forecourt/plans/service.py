"""Batch jobs over the prediction log and the serving instances' gauge metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.frames import materialize
from forecourt.functions.clock import DAY
from forecourt.operators import alert_rules, metrics, predictions
from forecourt.operators.rolling import add_rolling_mean_and_std
from forecourt.session import resolve_output_dir
from forecourt.sources.catalog import read_table
from forecourt.sources.tables import Table


def running_prediction_stats(
    spark: SparkSession, data_dir: str, *, size: int = predictions.RECENT_EVENTS
) -> DataFrame:
    """Compute the rolling mean and stddev of each instance's last ``size`` predicted prices."""
    events = predictions.filter_priced_events(
        read_table(spark, data_dir, "prediction_log")
    ).distinct()
    order_cols = predictions.EVENT_ORDER
    rolling_df = add_rolling_mean_and_std(
        events, ["instance_id"], order_cols, "predicted_price", size
    )
    renamed_df = rolling_df.withColumnsRenamed(
        {"mean": "price_mean", "std": "price_std"}
    )
    return renamed_df.drop("ts", "predicted_price")


def prediction_summary_24h(
    spark: SparkSession, data_dir: str, *, now: datetime = cars.NOW
) -> DataFrame:
    """Summarize each instance's prices, confidence and latency over the last 24 hours."""
    return predictions.summarize_period(
        read_table(spark, data_dir, "prediction_log"), now - DAY, now
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per endpoint across all instances."""
    return predictions.compute_latency_percentiles(
        read_table(spark, data_dir, "prediction_log")
    )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each serving instance's health by error rate and report its recent latency."""
    return predictions.compute_instance_health(
        read_table(spark, data_dir, "prediction_log")
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by instance and type to help diagnose a poor health status."""
    return predictions.count_errors_by_type(
        read_table(spark, data_dir, "prediction_log")
    )


def prediction_log_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
    days: int = 30,
    max_events: int = 10_000,
) -> DataFrame:
    """Write the events within the age and per-instance count limits; return a retention report."""
    log_df = read_table(spark, data_dir, "prediction_log")
    report = materialize(
        predictions.build_retention_report(log_df, now - days * DAY, max_events)
    )
    output_table = Table(
        spark, f"{resolve_output_dir(spark, 'retention', out_dir)}/prediction_log"
    )
    output_table.replace(predictions.filter_retained_events(log_df, report))
    return report


def gauge_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert thresholds to all gauge readings and summarize breaches per series."""
    samples = read_table(spark, data_dir, "metric_samples")
    return alert_rules.summarize_breaches(
        alert_rules.evaluate_gauges(samples).drop("value").distinct()
    )


def latency_confidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to find sustained high latency and low confidence per instance."""
    successes = read_table(spark, data_dir, "prediction_log").filter(
        predictions.is_success()
    )
    events = predictions.deduplicate_events(successes, "latency_s", "confidence")
    minute_counts = metrics.count_per_minute(
        events, ["instance_id"], alert_rules.quality_counts()
    )
    return alert_rules.window_alerts(minute_counts, alert_rules.QUALITY_RULES).drop(
        "peak"
    )
