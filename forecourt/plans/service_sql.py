"""DuckDB reference queries for the prediction log and gauge metric jobs."""

from forecourt.plans.common_sql import NOW, finite

EVENTS = "(SELECT DISTINCT * FROM prediction_log)"
SUCCESSES = f"(FROM {EVENTS} WHERE error_type IS NULL)"


def sliding_windows_sql(events_sql: str, window_minutes: int) -> str:
    """Build SQL that explodes each event into one row per sliding window containing it.

    ``back`` is 1 for events in the window's last minute.
    """
    return f"""(
        SELECT *, date_trunc('minute', ts) + to_minutes(back) AS window_end
        FROM (SELECT *, unnest(range(1, {window_minutes + 1})) AS back FROM {events_sql})
    )"""


def sustained_alerts_sql(breaches_sql: str) -> str:
    """Build SQL that finds runs of consecutive breaches lasting at least ``hold`` minutes."""
    return f"""
    SELECT instance_id, alert_name, min(window_end) AS pending_since,
           pending_since + to_minutes(hold) AS fired_at,
           max(window_end) + INTERVAL 1 MINUTE AS resolved_at, max(rate) AS peak_rate
    FROM (SELECT *, window_end - to_minutes(row_number() OVER (
                        PARTITION BY instance_id, alert_name ORDER BY window_end)) AS run
          FROM ({breaches_sql}))
    GROUP BY instance_id, alert_name, hold, run HAVING max(window_end) >= fired_at
    """


RUNNING_PREDICTION_STATS = f"""
SELECT event_id, instance_id, count(*) OVER recent::INT AS window_size,
       avg(predicted_price) OVER recent AS price_mean,
       stddev_pop(predicted_price) OVER recent AS price_std
FROM {SUCCESSES} WHERE isfinite(predicted_price)
WINDOW recent AS (PARTITION BY instance_id ORDER BY ts, event_id ROWS 999 PRECEDING)
"""

PREDICTION_SUMMARY_24H = f"""
SELECT instance_id, coalesce(COLUMNS(* EXCLUDE (instance_id)), 0) AS '\\0'
FROM (SELECT DISTINCT instance_id FROM prediction_log) LEFT JOIN (
    SELECT instance_id, count(*) AS predictions, avg(p) AS price_mean, min(p) AS price_min,
           max(p) AS price_max, stddev_pop(p) AS price_std, avg(c) AS confidence_mean,
           min(c) AS confidence_min, max(c) AS confidence_max, avg(ms) AS latency_mean_ms,
           quantile_cont(ms, 0.95) AS latency_p95_ms, quantile_cont(ms, 0.99) AS latency_p99_ms
    FROM (SELECT instance_id, {finite("predicted_price")} AS p, {finite("confidence")} AS c,
                 1000 * {finite("latency_s")} AS ms
          FROM {SUCCESSES} WHERE ts >= {NOW} - INTERVAL 24 HOUR AND ts < {NOW})
    GROUP BY instance_id
) USING (instance_id)
"""

SERVICE_HEALTH = f"""
SELECT instance_id, count(*) AS requests, count(error_type) AS errors,
       100 * errors / requests AS error_pct,
       CASE WHEN error_pct > 25 THEN 'unhealthy' WHEN error_pct > 10 THEN 'degraded'
            ELSE 'healthy' END AS status,
       list_avg((list(latency_s ORDER BY ts DESC, event_id DESC)
                 FILTER (isfinite(latency_s)))[:1000]) AS recent_latency_s,
       max(ts) FILTER (error_type IS NULL) AS last_prediction_at
FROM {EVENTS} GROUP BY instance_id
"""

ERROR_BREAKDOWN = f"""
SELECT instance_id, error_type, count(*) AS errors, min(ts) AS first_seen_at,
       max(ts) AS last_seen_at
FROM {EVENTS} WHERE error_type IS NOT NULL GROUP BY ALL
"""

PREDICTION_LOG_RETENTION = f"""
SELECT instance_id, count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'expired') AS expired,
       count(*) FILTER (fate = 'overflowed') AS overflowed,
       first(event_id ORDER BY ts, event_id) FILTER (fate = 'kept') AS oldest_kept_id,
       min(ts) FILTER (fate = 'kept') AS oldest_kept_ts
FROM (SELECT *, CASE WHEN ts < {NOW} - INTERVAL 720 HOUR THEN 'expired'
                     WHEN row_number() OVER (
                         PARTITION BY instance_id ORDER BY ts DESC, event_id DESC) <= 10000
                     THEN 'kept' ELSE 'overflowed' END AS fate
      FROM {EVENTS})
GROUP BY instance_id
"""

EVALUATED_GAUGE_SAMPLES = """(
    SELECT DISTINCT instance_id, metric, series_label, ts, rule[1] AS severity, rule[2] AS hold,
           coalesce(isfinite(reading) AND rule[3], false) AS breach
    FROM (SELECT *, CASE metric
              WHEN 'up' THEN ('critical', 2, reading = 0)
              WHEN 'service_health_status' THEN ('critical', 2, reading = 0)
              WHEN 'system_cpu_usage_percent' THEN ('warning', 10, reading > 80)
              WHEN 'system_memory_usage_percent' THEN ('warning', 10, reading > 85)
              WHEN 'system_disk_usage_percent' THEN ('critical', 5, reading > 90)
              WHEN 'model_data_drift_detected' THEN ('warning', 5, reading = 1)
              WHEN 'model_performance_drift_detected' THEN ('critical', 10, reading = 1)
              WHEN 'model_drifted_features_count' THEN ('warning', 10, reading > 3)
              WHEN 'model_data_quality_score' THEN ('warning', 10, reading < 0.8)
              WHEN 'model_missing_values_ratio' THEN ('warning', 5, reading > 0.1)
              WHEN 'model_prediction_mean_dollars'
                  THEN ('warning', 10, reading > 50000 OR reading < 1000)
          END AS rule FROM metric_samples)
    WHERE rule IS NOT NULL
)"""

GAUGE_THRESHOLD_BREACHES = f"""
SELECT instance_id, metric, series_label, severity, count(*) AS samples,
       count(*) FILTER (breach) AS breaches, min(ts) FILTER (breach) AS first_breach_at,
       max(ts) FILTER (breach) AS last_breach_at
FROM {EVALUATED_GAUGE_SAMPLES} GROUP BY ALL
"""

_LATENCY_CONFIDENCE_BREACHES = f"""
SELECT instance_id, 'HighPredictionLatency' AS alert_name, window_end, 5 AS hold, 0 AS rate
FROM {sliding_windows_sql(SUCCESSES, 5)} WHERE isfinite(latency_s)
GROUP BY instance_id, window_end HAVING 20 * count(*) FILTER (latency_s > 1) > count(*)
UNION ALL
SELECT instance_id, 'LowPredictionConfidence', window_end, 15, 0
FROM {sliding_windows_sql(SUCCESSES, 10)} WHERE isfinite(confidence)
GROUP BY instance_id, window_end
HAVING avg((confidence <= 0.5)::INT) > 0.5 OR avg((confidence <= 0.4)::INT) >= 0.5
"""
LATENCY_CONFIDENCE_ALERTS = f"SELECT * EXCLUDE (peak_rate) FROM ({sustained_alerts_sql(_LATENCY_CONFIDENCE_BREACHES)})"
