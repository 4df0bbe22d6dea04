"""Monitoring rules and thresholds for drift, model error and missing data.

These expressions are shared by the batch job, the streams and the replay of reported checks.
A null metric never triggers a rule.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import first_match, holds, labels

# Significance level: a column has drifted if its p-value is below this.
ALPHA = 0.05
# Thresholds on the fraction of drifted columns for data drift, retraining and medium severity.
DATA_DRIFT_THRESHOLD = 0.3
RETRAIN_DRIFT_THRESHOLD = 0.2
NOTABLE_DRIFT_THRESHOLD = 0.1
# Maximum relative change of an error metric from its reference, and absolute drop in R-squared.
METRIC_TOLERANCE = 0.1
MAX_R2_LOSS = 0.05
MAX_FAILED_TESTS = 3
MAX_DRIFTED_FEATURES = 3
RETRAIN_COOLDOWN = timedelta(hours=24)


def exceeds_tolerance(current: Column, reference: Column) -> Column:
    """Check whether an error metric is above or below its reference by more than the tolerance."""
    return holds(F.abs(current - reference) > METRIC_TOLERANCE * F.abs(reference))


def is_degraded(r2_change: Column) -> Column:
    """Check whether R-squared has dropped by more than ``MAX_R2_LOSS``."""
    return holds(r2_change < -MAX_R2_LOSS)


def health_status_columns() -> dict[str, Column]:
    """Build health status columns from ``drift_score``, ``r2_change`` and ``missing_values``."""
    data_drift = F.col("drift_score") > DATA_DRIFT_THRESHOLD
    degraded = is_degraded(F.col("r2_change"))
    has_warning = data_drift | (F.col("missing_values") > 0)
    status = first_match({"CRITICAL": degraded, "WARNING": has_warning}, "HEALTHY")
    return {"data_drift": data_drift, "degraded": degraded, "status": status}


def retrain_urgency_columns() -> dict[str, Column]:
    """Build the retraining ``reasons`` and ``severity`` columns.

    Requires ``drift_score``, ``r2_change``, ``failed_tests`` and ``drifted_features``.
    """
    score = F.col("drift_score")
    reasons = labels(
        {
            "data_drift": score > RETRAIN_DRIFT_THRESHOLD,
            "degraded": is_degraded(F.col("r2_change")),
            "failed_tests": F.col("failed_tests") > MAX_FAILED_TESTS,
            "drifted_features": F.col("drifted_features") > MAX_DRIFTED_FEATURES,
        }
    )
    severity = first_match(
        {"high": F.size(reasons) > 0, "medium": score > NOTABLE_DRIFT_THRESHOLD}, "low"
    )
    return {"reasons": reasons, "severity": severity}


def alert_conditions(retrain: Column) -> dict[str, Column]:
    """Return the alert conditions for an evaluated check, keyed by alert type."""
    return {
        "data_drift": F.col("data_drift"),
        "degraded": F.col("degraded"),
        "prediction_drift": F.col("failed_tests") > 0,
        "retrain": retrain,
    }
