"""Streaming jobs that process all available input and return their output tables' contents.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint. To run a job continuously,
instantiate its class from ``forecourt.streaming`` and call ``start`` with a trigger interval.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.functions.clock import DAY
from forecourt.plans.drift import CAR_DRIFT, monitored_side
from forecourt.plans.feature_groups import CAR_VIEW
from forecourt.plans.monitoring import stored_baseline
from forecourt.session import resolve_output_dir
from forecourt.sources.catalog import read_table, stream_table
from forecourt.sources.registry import MODEL_NAME, load_serving_model
from forecourt.streaming import alerts, ingestion, metrics, monitoring, serving


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    pointer: str = "live",
) -> DataFrame:
    """Score incoming raw JSON requests, log the predictions and quarantine invalid input.

    The model is resolved on every start, the same way as in ``batch_score_cars``.
    """
    model = load_serving_model(spark, data_dir, registry, model_name, pointer)
    job = serving.RequestScoring(
        spark, resolve_output_dir(spark, "score-requests", out_dir), *model
    )
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def stream_record_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated prediction events to a durable log and flag late arrivals."""
    job = serving.PredictionRecorder(
        spark, resolve_output_dir(spark, "record-predictions", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_materialize_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = cars.NOW - 11 * DAY,
) -> DataFrame:
    """Materialize each car's latest features up to ``as_of`` by upserting incoming updates."""
    job = serving.FeatureServing(
        spark, resolve_output_dir(spark, "serving", out_dir), CAR_VIEW, as_of
    )
    job.seed(read_table(spark, data_dir, "car_features"))
    return job.catch_up(stream_table(spark, data_dir, "feature_updates"))


def stream_data_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score listing data quality per day, flagging low scores and high missing-value ratios."""
    job = ingestion.DailyQuality(
        spark, resolve_output_dir(spark, "data-quality", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "listings"))


def stream_hourly_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline: str | None = None,
) -> DataFrame:
    """Check each hour of incoming production rows for drift against a fixed baseline.

    Uses the sample in the ``baseline`` directory if given, otherwise the reference rows of
    ``monitored_cars``.
    """
    job = monitoring.HourlyDrift(
        spark, resolve_output_dir(spark, "hourly-drift", out_dir), CAR_DRIFT
    )
    if baseline:
        job.set_baseline(stored_baseline(spark, baseline))
    else:
        job.set_baseline(monitored_side(spark, data_dir, "reference"))
    return job.catch_up(
        stream_table(spark, data_dir, "monitored_cars").filter("side = 'current'")
    )


def stream_monitoring_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each deployment's monitoring state from its latest drift check."""
    job = monitoring.DeploymentStates(
        spark, resolve_output_dir(spark, "deployment-states", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "drift_checks"))


def stream_prediction_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count predictions by model, brand and fuel type, and errors by type, per hour."""
    job = metrics.HourlyCounters(spark, resolve_output_dir(spark, "counters", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_requests_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count requests and errors per endpoint and minute, including arbitrarily late events."""
    job = metrics.RequestsPerMinute(
        spark, resolve_output_dir(spark, "requests-per-minute", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_sliding_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute prediction and error rates per instance over a five-minute sliding window."""
    job = metrics.SlidingRates(spark, resolve_output_dir(spark, "rates", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_metric_histograms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain cumulative histograms of latency, price, confidence and batch size per model."""
    job = metrics.ModelHistograms(
        spark, resolve_output_dir(spark, "histograms", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_latency_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute p50 and p95 latency per model over a five-minute sliding window."""
    job_dir = resolve_output_dir(spark, "latency-quantiles", out_dir)
    job = metrics.SlidingQuantiles(
        spark, job_dir, ["latency_s"], {"p50_s": 0.5, "p95_s": 0.95}
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log")).drop("metric")


def stream_serving_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute confidence and batch size quantiles per model over a five-minute sliding window."""
    job_dir = resolve_output_dir(spark, "serving-quantiles", out_dir)
    metric_cols = ["confidence", "batch_size"]
    job = metrics.SlidingQuantiles(
        spark, job_dir, metric_cols, {"p50": 0.5, "p95": 0.95}
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_recent_price_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the mean and stddev of each instance's last 1,000 prices and flag unusual means."""
    job = metrics.RecentPrices(
        spark, resolve_output_dir(spark, "recent-prices", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_latest_gauges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the latest reading of every gauge series."""
    job = metrics.LatestGauges(
        spark, resolve_output_dir(spark, "latest-gauges", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))


def stream_rate_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when an instance's error rate or request rate stays above its threshold."""
    job = alerts.RateAlerts(spark, resolve_output_dir(spark, "rate-alerts", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))


def stream_gauge_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert when a gauge breaches its threshold for the rule's full hold duration."""
    job = alerts.GaugeAlerts(spark, resolve_output_dir(spark, "gauge-alerts", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "metric_samples"))


def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Alert when an instance has made no prediction for more than 90 minutes."""
    job = alerts.AbsenceAlerts(
        spark, resolve_output_dir(spark, "absence-alerts", out_dir), lambda: now
    )
    return job.catch_up(stream_table(spark, data_dir, "prediction_log"))
