"""Job that groups alerts from all instances into incidents."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import materialize, union_all
from forecourt.operators import alert_rules, alerts, metrics, predictions
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import read_table
from forecourt.sources.tables import Table


def _build_alerts(
    prediction_log: DataFrame, samples: DataFrame, now: datetime
) -> DataFrame:
    """Build window-rule, inactivity and gauge alerts and union them with a common schema."""
    instance_keys = ["instance_id"]
    inactivity_limit = alert_rules.INACTIVITY_LIMIT
    is_success = predictions.is_success()
    quality_conditions = {
        name: is_success & condition
        for name, condition in alert_rules.quality_counts().items()
    }
    events = predictions.deduplicate_events(
        prediction_log, "error_type", "latency_s", "confidence"
    )
    minute_counts = metrics.count_per_minute(
        events, instance_keys, alert_rules.traffic_counts() | quality_conditions
    )
    spans = alerts.activity(
        prediction_log.filter(is_success), instance_keys, inactivity_limit
    )
    gaps = alerts.find_inactivity_gaps(
        alerts.merge_activity(spans, instance_keys, inactivity_limit),
        instance_keys,
        inactivity_limit,
        now,
    )
    alert_samples = alert_rules.select_alert_samples(
        alert_rules.evaluate_gauges(samples)
    )
    intervals = alert_rules.gauge_firing_intervals(alert_samples)
    breaches = alert_rules.with_resolved_at(
        alerts.merge_firing_intervals(intervals, alert_rules.SERIES_KEYS)
    )
    alert_dfs = [
        alert_rules.window_alerts(
            minute_counts, alert_rules.RATE_RULES | alert_rules.QUALITY_RULES
        ),
        gaps.withColumn("alert_name", F.lit(alert_rules.INACTIVITY_ALERT)),
        breaches.withColumnRenamed("metric", "alert_name"),
    ]
    output_columns = ["alert_name", "instance_id", "fired_at", "resolved_at"]
    return union_all(df.select(*output_columns) for df in alert_dfs)


def alert_incidents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Group each rule's overlapping alerts across instances into incidents, routed by severity.

    This results in one page per outage rather than one per instance. Incidents are written to
    the 'critical', 'warning' and 'other' tables, and each alert is saved with its incident's
    start time.
    """
    output_dir = resolve_output_dir(spark, "incidents", out_dir)
    prediction_log, samples = (
        read_table(spark, data_dir, t) for t in ("prediction_log", "metric_samples")
    )
    grouped = alerts.assign_incidents(
        materialize(_build_alerts(prediction_log, samples, now)), "alert_name"
    )
    saved_alerts = Table(spark, f"{output_dir}/alerts").replace(grouped).read()
    incidents = materialize(
        saved_alerts.groupBy(
            "alert_name", "started_at", F.col("ended_at").alias("resolved_at")
        ).agg(
            alert_rules.alert_severity("alert_name").alias("severity"),
            F.count("*").alias("alert_count"),
            F.count_distinct("instance_id").alias("instance_count"),
            F.max("peak_firing").alias("peak_firing"),
        )
    )
    severity = F.col("severity")
    routes = {name: severity == name for name in ("critical", "warning")}
    routes["other"] = ~severity.isin(*routes)
    write_tasks = [
        partial(
            Table(spark, f"{output_dir}/{name}").replace, incidents.filter(condition)
        )
        for name, condition in routes.items()
    ]
    run_concurrently(spark, *write_tasks)
    return incidents
