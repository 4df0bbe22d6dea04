"""Evaluate the drift checks reported by deployments and track them over time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import materialize
from forecourt.functions import verdicts
from forecourt.functions.columns import count_true, first_match, holds, labels
from forecourt.functions.numeric import finite, is_finite, safe_ratio
from forecourt.operators.cooldown import get_granted_requests
from forecourt.operators.metrics import (
    RATE_WINDOW,
    sum_by_key,
    explode_sliding_windows,
    count_per_minute,
)
from forecourt.operators.ordering import add_row_numbers, get_top_n_per_group

CHECK_ORDER = ("checked_at", "check_id")
_ID_COLUMNS = ("check_id", "deployment_id", "checked_at")
_STATE_COLUMNS = ("drift_score", "data_drift", "degraded", "failed_tests")


def evaluate_checks(checks: DataFrame) -> DataFrame:
    """Add drift metrics, health status and retraining urgency to each reported check.

    Redelivered checks are not deduplicated here, so callers can narrow the rows before calling
    ``distinct``, which is far cheaper than comparing the nested reports.
    """
    p_values = F.coalesce(F.col("feature_tests.p_value"), F.array())
    finite_p_values = F.filter(p_values, is_finite)
    drifted_count = F.size(F.filter(finite_p_values, lambda p: p < verdicts.ALPHA))

    def get_metric_values(metric: str) -> tuple[Column, Column]:
        return finite(f"current_metrics.{metric}"), finite(
            f"reference_metrics.{metric}"
        )

    def compute_change(metric: str) -> Column:
        current, reference = get_metric_values(metric)
        return current - reference

    failed_count = count_true(
        verdicts.exceeds_tolerance(*get_metric_values(name))
        for name in cars.ERROR_METRICS
    )
    return (
        checks.withColumn("drifted_features", drifted_count)
        .withColumns(
            {
                "drift_score": safe_ratio("drifted_features", F.size(finite_p_values)),
                "r2_change": compute_change("r2"),
                "mae_change": compute_change("mae"),
                "failed_tests": failed_count,
            }
        )
        .withColumns(
            verdicts.health_status_columns() | verdicts.retrain_urgency_columns()
        )
        .drop("feature_tests", "reference_metrics", "current_metrics")
    )


def history(checks: DataFrame, since: datetime) -> DataFrame:
    """Return the evaluated checks at or after ``since``, numbered within each deployment."""
    result_cols = [
        "drifted_features",
        "drift_score",
        "data_drift",
        "r2_change",
        "mae_change",
        "status",
    ]
    recent = evaluate_checks(checks.filter(F.col("checked_at") >= since)).select(
        *_ID_COLUMNS, *result_cols
    )
    numbered = add_row_numbers(
        recent.distinct(), ["deployment_id"], CHECK_ORDER, "check_no"
    )
    return numbered.select(*_ID_COLUMNS, "check_no", *result_cols)


def check_rates(checks: DataFrame) -> DataFrame:
    """Compute checks per second by status across all deployments, over a sliding window."""
    deduplicated = evaluate_checks(checks).select(*CHECK_ORDER, "status").distinct()
    minute_counts = count_per_minute(
        deduplicated, ["status"], {"checks": F.lit(True)}, "checked_at"
    )
    windows = explode_sliding_windows(minute_counts, RATE_WINDOW).drop("minutes_back")
    window_counts = sum_by_key(windows, ["window_end", "status"])
    return window_counts.withColumn(
        "check_rate", F.col("checks") / RATE_WINDOW.total_seconds()
    )


def latest_feature_results(checks: DataFrame) -> DataFrame:
    """Return the smallest p-value of the latest check that has one, per deployment and feature."""
    feature_tests = checks.select(
        "deployment_id", *CHECK_ORDER, F.inline("feature_tests")
    )
    latest = F.max(F.struct(*CHECK_ORDER, (-F.col("p_value")).alias("negated")))
    return (
        feature_tests.filter(F.isnotnull("feature") & is_finite("p_value"))
        .groupBy("deployment_id", "feature")
        .agg(
            (-latest["negated"]).alias("p_value"),
            latest["checked_at"].alias("checked_at"),
        )
    )


def most_drifted(checks: DataFrame, top_n: int) -> DataFrame:
    """Return each deployment's ``top_n`` features with the smallest latest p-value."""
    latest = latest_feature_results(checks)
    ranked = get_top_n_per_group(
        latest, ["deployment_id"], ["p_value", "feature"], top_n, "place"
    )
    return ranked.select("deployment_id", "place", "feature", "p_value", "checked_at")


def decide_retraining(
    checks: DataFrame, cooldown: timedelta = verdicts.RETRAIN_COOLDOWN
) -> DataFrame:
    """Evaluate and deduplicate checks, adding a ``decision``: 'none', 'retrain' or 'suppressed'."""
    evaluated_checks = materialize(evaluate_checks(checks).distinct())
    needs_retraining = F.size("reasons") > 0
    granted = get_granted_requests(
        evaluated_checks.filter(needs_retraining),
        "deployment_id",
        *CHECK_ORDER,
        cooldown,
    )
    decision = first_match(
        {"retrain": F.col("granted"), "suppressed": needs_retraining}, "none"
    )
    flagged = evaluated_checks.join(
        granted.withColumn("granted", F.lit(True)), "check_id", "left"
    )
    return flagged.withColumn("decision", decision).drop("granted")


def roll_up_alerts(decisions: DataFrame) -> DataFrame:
    """Return one alert per check that meets any alert condition, with ``messages`` and severity."""
    conditions = {
        "services_unhealthy": ~holds(F.col("services_healthy")),
        **verdicts.alert_conditions(retrain=F.col("decision") == "retrain"),
    }
    only_prediction_drift = F.col("messages") == F.array(F.lit("prediction_drift"))
    return (
        decisions.select(*_ID_COLUMNS, labels(conditions).alias("messages"))
        .withColumn("alert_count", F.size("messages"))
        .withColumn(
            "severity", F.when(only_prediction_drift, "medium").otherwise("high")
        )
        .filter("alert_count > 0")
    )


def to_deployment_states(evaluated_checks: DataFrame) -> DataFrame:
    """Convert each evaluated check into a deployment state covering only that check."""
    return evaluated_checks.select(
        "deployment_id",
        F.lit(1).cast("bigint").alias("total_checks"),
        F.col("check_id").alias("last_check_id"),
        F.col("checked_at").alias("last_check_at"),
        *_STATE_COLUMNS,
    )


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states per deployment, summing check counts and keeping the latest check's values."""
    merged = states.groupBy("deployment_id").agg(
        F.sum("total_checks").alias("total_checks"),
        F.max(F.struct("last_check_at", "last_check_id", *_STATE_COLUMNS)).alias(
            "newest"
        ),
    )
    return merged.select("*", "newest.*").select(*states.columns)
