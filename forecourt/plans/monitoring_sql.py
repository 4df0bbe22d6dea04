"""DuckDB SQL equivalents of the monitoring jobs."""

from forecourt.plans.checks_sql import CHECK_METRICS
from forecourt.plans.common_sql import NOW, missing_cells
from forecourt.plans.drift import CAR_DRIFT
from forecourt.plans.drift_sql import (
    COMPARISON_CTES,
    DRIFTED_FEATURES,
    PERFORMANCE_DRIFT,
)

MONITORING_RUN = f"""
WITH {COMPARISON_CTES}, performance AS ({PERFORMANCE_DRIFT})
SELECT drifted_features, drifted_features / 25 AS drift_score, drift_score > 0.3 AS data_drift,
       missing_values, r2_change, failed_tests, coalesce(r2_change < -0.05, false) AS degraded,
       CASE WHEN degraded THEN 'CRITICAL' WHEN data_drift OR missing_values > 0 THEN 'WARNING'
            ELSE 'HEALTHY' END AS status,
       CASE WHEN drift_score > 0.2 OR degraded OR failed_tests > 3 OR drifted_features > 3
            THEN 'high' WHEN drift_score > 0.1 THEN 'medium' ELSE 'low' END AS severity,
       severity = 'high' AND NOT cooling AS retrain
FROM (
    SELECT drifted_features,
           (SELECT coalesce(sum({missing_cells(CAR_DRIFT.columns)}), 0)::BIGINT
            FROM observed WHERE side = 'current') AS missing_values,
           (SELECT delta FROM performance WHERE metric = 'r2') AS r2_change,
           (SELECT count(*)::INT FROM performance WHERE failed) AS failed_tests,
           EXISTS (FROM price_models WHERE created_at > {NOW} - INTERVAL 24 HOUR) AS cooling
    FROM ({DRIFTED_FEATURES})
)
"""

MONITORING_EXPORT = f"""
SELECT 'prediction' AS section, instance_id AS source_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY ts DESC, event_id DESC)::INT AS recency,
       event_id AS record_id, ts AS recorded_at, predicted_price AS measure
FROM (SELECT DISTINCT * FROM prediction_log) WHERE error_type IS NULL QUALIFY recency <= 100
UNION ALL
SELECT 'drift_check', deployment_id,
       row_number() OVER (PARTITION BY deployment_id ORDER BY checked_at DESC, check_id DESC)::INT
           AS recency,
       check_id, checked_at, drift_score
FROM ({CHECK_METRICS}) QUALIFY recency <= 10
"""
