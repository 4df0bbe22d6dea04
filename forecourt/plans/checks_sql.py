"""DuckDB reference queries for the jobs that process reported drift checks."""

from forecourt import cars
from forecourt.plans.common_sql import NOW, matching_names, finite


def _metric_delta(metric: str) -> str:
    return f"({finite(f'current_metrics.{metric}')} - {finite(f'reference_metrics.{metric}')})"


_FAILED_TESTS = " + ".join(
    f"coalesce(abs({_metric_delta(metric)}) > 0.1 * abs(reference_metrics.{metric}), false)::INT"
    for metric in cars.ERROR_METRICS
)

CHECK_METRICS = f"""
SELECT DISTINCT check_id, deployment_id, checked_at, services_healthy, missing_values,
       len([p FOR p IN p_values IF p < 0.05])::INT AS drifted_features,
       drifted_features / greatest(len(p_values), 1) AS drift_score,
       drift_score > 0.3 AS data_drift, {_metric_delta("r2")} AS r2_change,
       {_metric_delta("mae")} AS mae_change, coalesce(r2_change < -0.05, false) AS degraded,
       {_FAILED_TESTS} AS failed_tests,
       CASE WHEN degraded THEN 'CRITICAL' WHEN data_drift OR missing_values > 0 THEN 'WARNING'
            ELSE 'HEALTHY' END AS status
FROM (SELECT *, coalesce([t.p_value FOR t IN feature_tests IF isfinite(t.p_value)], []) AS p_values
      FROM drift_checks)
"""

DRIFT_CHECK_HISTORY = f"""
SELECT check_id, deployment_id, checked_at,
       row_number() OVER (PARTITION BY deployment_id ORDER BY checked_at, check_id) AS check_no,
       drifted_features, drift_score, data_drift, r2_change, mae_change, status
FROM ({CHECK_METRICS}) WHERE checked_at >= {NOW} - INTERVAL 720 HOUR
"""

DRIFT_CHECK_RATES = f"""
SELECT date_trunc('minute', checked_at) + to_minutes(back) AS window_end, status,
       count(*) AS checks, count(*) / 300 AS check_rate
FROM (SELECT *, unnest(range(1, 6)) AS back FROM ({CHECK_METRICS})) GROUP BY ALL
"""

TOP_DRIFTED_FEATURES = """
WITH latest AS (
    FROM (SELECT deployment_id, checked_at, check_id, unnest(feature_tests, recursive := true)
          FROM drift_checks)
    WHERE feature IS NOT NULL AND isfinite(p_value)
    QUALIFY row_number() OVER (PARTITION BY deployment_id, feature
                               ORDER BY checked_at DESC, check_id DESC, p_value) = 1
)
SELECT deployment_id,
       row_number() OVER (PARTITION BY deployment_id ORDER BY p_value, feature)::INT AS place,
       feature, p_value, checked_at
FROM latest QUALIFY place <= 5
"""

_REASONS = matching_names(
    data_drift="drift_score > 0.2",
    degraded="degraded",
    failed_tests="failed_tests > 3",
    drifted_features="drifted_features > 3",
)
_DECISION_CTES = f"""
WITH RECURSIVE judged AS MATERIALIZED (SELECT *, {_REASONS} AS reasons FROM ({CHECK_METRICS})),
retrained AS (
    SELECT deployment_id, min(checked_at) AS retrained_at,
           first(check_id ORDER BY checked_at, check_id) AS retrained_id
    FROM judged WHERE reasons <> [] GROUP BY deployment_id
    UNION ALL
    SELECT deployment_id, min(checked_at), first(check_id ORDER BY checked_at, check_id)
    FROM retrained JOIN judged USING (deployment_id)
    WHERE reasons <> [] AND checked_at >= retrained_at + INTERVAL 24 HOUR GROUP BY deployment_id
)
SELECT *, CASE WHEN reasons = [] THEN 'none'
               WHEN check_id IN (SELECT retrained_id FROM retrained) THEN 'retrain'
               ELSE 'suppressed' END AS decision
FROM judged
"""

RETRAIN_DECISIONS = f"""
SELECT check_id, deployment_id, drift_score, failed_tests, reasons,
       CASE WHEN reasons <> [] THEN 'high' WHEN drift_score > 0.1 THEN 'medium' ELSE 'low' END
           AS severity,
       decision
FROM ({_DECISION_CTES})
"""

_MESSAGES = matching_names(
    services_unhealthy="services_healthy IS NOT TRUE",
    data_drift="data_drift",
    degraded="degraded",
    prediction_drift="failed_tests > 0",
    retrain="decision = 'retrain'",
)
MONITORING_ALERT_ROLLUP = f"""
SELECT *, len(messages)::INT AS alert_count,
       CASE WHEN messages = ['prediction_drift'] THEN 'medium' ELSE 'high' END AS severity
FROM (SELECT check_id, deployment_id, checked_at, {_MESSAGES} AS messages FROM ({_DECISION_CTES}))
WHERE messages <> []
"""
