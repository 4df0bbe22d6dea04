"""DuckDB SQL equivalent of the incident job, built from the queries for each alert type."""

from forecourt.plans.service_sql import (
    GAUGE_THRESHOLD_BREACHES,
    LATENCY_CONFIDENCE_ALERTS,
)
from forecourt.plans.streams_sql import (
    STREAM_ABSENCE_ALERTS,
    STREAM_GAUGE_ALERTS,
    STREAM_RATE_ALERTS,
)

ALERT_INCIDENTS = f"""
WITH alerts AS (
    SELECT alert_name, instance_id, fired_at, resolved_at AS ends FROM ({STREAM_RATE_ALERTS})
    UNION ALL
    SELECT alert_name, instance_id, fired_at, resolved_at FROM ({LATENCY_CONFIDENCE_ALERTS})
    UNION ALL
    SELECT 'NoPredictionsRecent', instance_id, fired_at, coalesce(resolved_at, 'infinity')
    FROM ({STREAM_ABSENCE_ALERTS})
    UNION ALL
    SELECT metric, instance_id, fired_at, last_breach_at + INTERVAL 1 MINUTE
    FROM ({STREAM_GAUGE_ALERTS})
),
marked AS (
    SELECT *,
        (SELECT count(*) FROM alerts b WHERE b.alert_name = a.alert_name
            AND b.fired_at <= a.fired_at AND a.fired_at < b.ends) AS firing,
        NOT EXISTS (FROM alerts b WHERE b.alert_name = a.alert_name
            AND b.fired_at < a.fired_at AND a.fired_at <= b.ends) AS opens
    FROM alerts a
),
placed AS (
    SELECT *, max(fired_at) FILTER (opens) OVER (PARTITION BY alert_name ORDER BY fired_at)
        AS started_at
    FROM marked
),
severities AS (SELECT DISTINCT metric AS alert_name, severity FROM ({GAUGE_THRESHOLD_BREACHES}))
SELECT alert_name, started_at, nullif(max(ends), 'infinity') AS resolved_at,
    coalesce(any_value(severity), if(alert_name = 'HighRequestRate', 'info', 'warning'))
        AS severity,
    count(*) AS alert_count, count(DISTINCT instance_id) AS instance_count,
    max(firing) AS peak_firing
FROM placed LEFT JOIN severities USING (alert_name)
GROUP BY alert_name, started_at
"""
