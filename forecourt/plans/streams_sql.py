"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from forecourt import cars
from forecourt.operators.metrics import BUCKET_BOUNDS
from forecourt.plans.checks_sql import CHECK_METRICS
from forecourt.plans.common_sql import FEATURES, LISTING_FIELDS, NOW, missing_cells
from forecourt.plans.drift import CAR_DRIFT
from forecourt.plans.drift_sql import DRIFTED_FEATURES, SERVED_ERRORS
from forecourt.plans.feature_groups_sql import IS_LATEST_PER_CAR, STORED_AND_UPDATES
from forecourt.plans.scoring_sql import PARSE_SCORE_REQUESTS, scored_cars_sql
from forecourt.plans.service_sql import (
    EVENTS,
    EVALUATED_GAUGE_SAMPLES,
    SUCCESSES,
    sustained_alerts_sql,
    sliding_windows_sql,
)

STREAM_SCORE_REQUESTS = f"""
WITH submitted AS MATERIALIZED ({PARSE_SCORE_REQUESTS})
SELECT request_id, coalesce(batch_index, -1) AS batch_index, received_at,
       coalesce(status, 'rejected') AS status, coalesce(predicted_price, 0) AS predicted_price,
       coalesce(confidence, 0) AS confidence
FROM (SELECT DISTINCT request_id, received_at FROM score_requests)
LEFT JOIN ({scored_cars_sql("submitted", "request_id, batch_index")}) USING (request_id)
"""

STREAM_RECORD_PREDICTIONS = f"""
SELECT event_id, ts, timezone('UTC', ts)::DATE AS event_date, instance_id, model_id, endpoint,
       predicted_price, confidence, latency_s, error_type,
       arrived_at > ts + INTERVAL 10 MINUTE AS late
FROM {EVENTS}
"""

STREAM_MATERIALIZE_FEATURES = f"""
SELECT car_id, event_ts, ingest_seq, {FEATURES} FROM ({STORED_AND_UPDATES})
WHERE event_ts <= TIMESTAMPTZ '2025-10-25 00:00:00+00' QUALIFY {IS_LATEST_PER_CAR}
"""

STREAM_DATA_QUALITY = f"""
SELECT timezone('UTC', ingested_at)::DATE AS ingest_date, count(*) AS row_count,
       sum({missing_cells(cars.LISTING_FIELDS)}) / (12 * row_count) AS missing_ratio,
       row_count - count(DISTINCT ({LISTING_FIELDS})) AS duplicate_rows,
       100 - least(200 * missing_ratio, 30) - least(300 * duplicate_rows / row_count, 20)
           AS quality_score,
       quality_score < 80 AS low_quality, missing_ratio > 0.1 AS high_missing
FROM listings GROUP BY ingest_date
"""

STREAM_HOURLY_DRIFT = f"""
WITH arrived AS (
    SELECT date_trunc('hour', observed_at) AS grp, * FROM monitored_cars WHERE side = 'current'
),
compared AS (
    SELECT grp, count(*) AS row_count, sum({missing_cells(CAR_DRIFT.columns)}) AS gaps
    FROM arrived GROUP BY grp
),
observed AS MATERIALIZED (
    FROM arrived
    UNION ALL SELECT grp, m.* FROM compared, monitored_cars m WHERE side = 'reference'
),
changes AS (
    SELECT grp, max(r2) FILTER (side = 'current') - max(r2) FILTER (side = 'reference') AS r2_change
    FROM ({SERVED_ERRORS}) GROUP BY grp
)
SELECT grp AS hour_start, row_count, drifted_features, drifted_features / 25 > 0.3 AS data_drift,
       r2_change, CASE WHEN r2_change < -0.05 THEN 'CRITICAL'
                       WHEN data_drift OR gaps > 0 THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM compared JOIN ({DRIFTED_FEATURES}) USING (grp) LEFT JOIN changes USING (grp)
"""

STREAM_MONITORING_STATE = f"""
SELECT deployment_id, count(*) OVER (PARTITION BY deployment_id) AS total_checks,
       check_id AS last_check_id, checked_at AS last_check_at,
       drift_score, data_drift, degraded, failed_tests
FROM ({CHECK_METRICS})
QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY checked_at DESC, check_id DESC) = 1
"""

STREAM_PREDICTION_COUNTERS = f"""
SELECT date_trunc('hour', ts) AS hour_start, endpoint, counter_name, label_value,
       count(*) AS event_count
FROM (SELECT *, unnest(['model', 'brand', 'fuel_type', 'error']) AS counter_name,
             unnest([model_id::VARCHAR, brand, fuel_type, error_type]) AS label_value
      FROM {EVENTS})
WHERE label_value IS NOT NULL AND (error_type IS NULL OR counter_name = 'error') GROUP BY ALL
"""

STREAM_REQUESTS_PER_MINUTE = f"""
SELECT date_trunc('minute', ts) AS minute_start, endpoint, count(*) AS requests,
       count(error_type) AS errors
FROM {EVENTS} GROUP BY ALL
"""

STREAM_SLIDING_RATES = f"""
SELECT instance_id, window_end, count(*) FILTER (error_type IS NULL) / 300 AS prediction_rate,
       count(error_type) / 300 AS error_rate,
       count(*) FILTER (error_type IS NULL AND back = 1) AS last_minute_predictions
FROM {sliding_windows_sql(EVENTS, 5)} GROUP BY instance_id, window_end
"""

STREAM_METRIC_HISTOGRAMS = "\nUNION ALL\n".join(
    f"""SELECT model_id, '{metric}' AS metric, bucket_no, upper_bound,
               count(*) FILTER (upper_bound IS NULL OR x <= upper_bound) AS cumulative_count,
               sum(x) AS value_sum
        FROM (SELECT model_id, {metric}::DOUBLE AS x,
                     unnest(range(1, {len(bounds) + 2}))::INT AS bucket_no,
                     unnest({list(bounds)}::DOUBLE[]) AS upper_bound
              FROM {SUCCESSES})
        WHERE isfinite(x) GROUP BY model_id, bucket_no, upper_bound"""
    for metric, bounds in BUCKET_BOUNDS.items()
)


def _sliding_quantiles_sql(metric: str, suffix: str = "") -> str:
    bounds = BUCKET_BOUNDS[metric]

    def histogram_quantile_sql(q: float) -> str:
        rank, cases = f"{q}::DOUBLE * count(*)", []
        for lower, upper in zip((None, *bounds), bounds, strict=False):
            lower_count = "0" if lower is None else f"count(*) FILTER (x <= {lower})"
            upper_count = f"count(*) FILTER (x <= {upper})"
            start = lower or 0
            offset = f"({upper} - {start}) * ({rank} - {lower_count}) / ({upper_count} - {lower_count})"
            cases.append(f"WHEN {upper_count} >= {rank} THEN {start} + {offset}")
        return f"CASE {' '.join(cases)} ELSE {bounds[-1]} END"

    return f"""
    SELECT model_id, window_end, '{metric}' AS metric, count(*) AS event_count,
           {histogram_quantile_sql(0.5)} AS p50{suffix}, {histogram_quantile_sql(0.95)} AS p95{suffix}
    FROM (SELECT *, {metric}::DOUBLE AS x FROM {sliding_windows_sql(SUCCESSES, 5)})
    WHERE isfinite(x) GROUP BY model_id, window_end
    """


STREAM_LATENCY_QUANTILES = f"""
SELECT * EXCLUDE (metric) FROM ({_sliding_quantiles_sql("latency_s", "_s")})
"""

STREAM_SERVING_QUANTILES = "UNION ALL".join(
    map(_sliding_quantiles_sql, ["confidence", "batch_size"])
)

STREAM_RECENT_PRICE_STATS = f"""
SELECT instance_id, count(*)::INT AS window_size, min(ts) AS oldest_ts, max(ts) AS newest_ts,
       avg(predicted_price) AS price_mean, stddev_pop(predicted_price) AS price_std,
       price_mean > 50000 OR price_mean < 1000 AS unusual
FROM (FROM {SUCCESSES} WHERE isfinite(predicted_price)
      QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY ts DESC, event_id DESC) <= 1000)
GROUP BY instance_id
"""

STREAM_LATEST_GAUGES = """
SELECT instance_id, metric, series_label, max(ts) AS ts, arg_max(reading, ts) AS reading
FROM metric_samples WHERE isfinite(reading) GROUP BY instance_id, metric, series_label
"""

STREAM_RATE_ALERTS = sustained_alerts_sql(f"""
WITH rates AS ({STREAM_SLIDING_RATES})
SELECT instance_id, 'HighPredictionErrorRate' AS alert_name, window_end, 5 AS hold,
       error_rate AS rate
FROM rates WHERE error_rate > 0.1
UNION ALL
SELECT instance_id, 'HighRequestRate', window_end, 10, prediction_rate
FROM rates WHERE prediction_rate > 100
""")

STREAM_GAUGE_ALERTS = f"""
WITH marked AS (
    SELECT *, (lag(breach) OVER series AND ts <= lag(ts) OVER series + INTERVAL 90 SECOND)
              IS NOT TRUE AS opens
    FROM {EVALUATED_GAUGE_SAMPLES}
    WINDOW series AS (PARTITION BY instance_id, metric, series_label ORDER BY ts)
),
runs AS (
    SELECT instance_id, metric, series_label, hold, list(ts ORDER BY ts) AS times
    FROM (SELECT *, sum(opens::INT) OVER (
                        PARTITION BY instance_id, metric, series_label ORDER BY ts) AS run
          FROM marked)
    WHERE breach GROUP BY instance_id, metric, series_label, hold, run
)
SELECT instance_id, metric, series_label, times[1] AS pending_since,
       [t FOR t IN times IF t >= times[1] + to_minutes(hold)][1] AS fired_at,
       times[-1] AS last_breach_at
FROM runs WHERE times[-1] >= times[1] + to_minutes(hold)
"""

STREAM_ABSENCE_ALERTS = f"""
SELECT instance_id, ts AS silent_since, ts + INTERVAL 90 MINUTE AS fired_at,
       lead(ts) OVER (PARTITION BY instance_id ORDER BY ts) AS resolved_at
FROM (SELECT DISTINCT instance_id, ts FROM {SUCCESSES} WHERE ts < {NOW})
QUALIFY coalesce(resolved_at, {NOW}) > fired_at
"""
