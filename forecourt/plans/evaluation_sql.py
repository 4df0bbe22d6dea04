"""DuckDB reference queries for the evaluation jobs."""

from statistics import NormalDist

from forecourt.plans.common_sql import quantile

_PAIRS_CTE = """pairs AS (
    SELECT obs_id, model_id, side, price_usd AS y, price_usd_pred AS p, y - p AS r
    FROM monitored_cars WHERE isfinite(price_usd) AND isfinite(price_usd_pred)
)"""

REGRESSION_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, side, count(*) AS row_count, avg(r * r) AS mse, sqrt(mse) AS rmse,
       avg(abs(r)) AS mae, stddev_pop(r) AS residual_std, 1 - mse / nullif(var_pop(y), 0) AS r2,
       100 * avg(abs(r / y)) FILTER (y <> 0) AS mape, count(*) FILTER (y <> 0) AS mape_rows
FROM pairs GROUP BY model_id, side
"""

RESIDUAL_DIAGNOSTICS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, side, count(*) AS row_count,
       min(y) AS actual_min, max(y) AS actual_max, avg(y) AS actual_mean,
       stddev_samp(y) AS actual_std,
       min(p) AS pred_min, max(p) AS pred_max, avg(p) AS pred_mean, stddev_pop(p) AS pred_std,
       avg(r) AS residual_mean,
       CASE WHEN row_count > 2 AND min(r) < max(r)
            THEN avg(d ** 3) / avg(d ** 2) ** 1.5
                 * sqrt(row_count * (row_count - 1)) / (row_count - 2) END AS residual_skew,
       coalesce(abs(residual_skew) < 0.5, false) AS low_skew
FROM (SELECT *, r - avg(r) OVER (PARTITION BY model_id, side) AS d FROM pairs)
GROUP BY model_id, side
"""

RESIDUAL_HISTOGRAM = f"""
WITH {_PAIRS_CTE},
bins AS (
    SELECT model_id, bin_no, bins, lo + bin_no * w AS bin_low, lo + (bin_no + 1) * w AS bin_high
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no
          FROM (SELECT model_id, min(r) AS lo, (max(r) - min(r)) / 30 AS w,
                       CASE WHEN min(r) = max(r) THEN 1 ELSE 30 END AS bins
                FROM pairs GROUP BY model_id))
)
SELECT model_id, bin_no, bin_low, bin_high,
       count(*) FILTER (r >= bin_low AND (r < bin_high OR bin_no = bins - 1)) AS row_count
FROM bins JOIN pairs USING (model_id) GROUP BY model_id, bin_no, bin_low, bin_high
"""

RESIDUAL_BOX_SUMMARY = f"""
WITH {_PAIRS_CTE},
quartiles AS (
    SELECT model_id, {quantile("r", 0.25)} AS q1, {quantile("r", 0.5)} AS q2,
           {quantile("r", 0.75)} AS q3
    FROM pairs GROUP BY model_id
)
SELECT model_id, count(*) AS row_count, q1, q2, q3, min(r) FILTER (inside) AS whisker_low,
       max(r) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, r BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM pairs JOIN quartiles USING (model_id))
GROUP BY model_id, q1, q2, q3
"""

_PROBABILITIES = [pct / 100 for pct in range(1, 100)]
RESIDUAL_QQ_POINTS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, unnest(range(1, 100))::INT AS pct,
       unnest(quantile_cont(r, {_PROBABILITIES})) AS residual_quantile,
       unnest({[NormalDist().inv_cdf(p) for p in _PROBABILITIES]}::DOUBLE[]) AS normal_quantile
FROM pairs GROUP BY model_id
"""

PREDICTION_INTERVALS = f"""
WITH {_PAIRS_CTE}
SELECT *, avg(covered::INT) OVER (PARTITION BY model_id) AS coverage FROM (
    SELECT obs_id, model_id, p - 1.96 * s AS lower_bound, p + 1.96 * s AS upper_bound,
           y BETWEEN lower_bound AND upper_bound AS covered
    FROM (SELECT *, stddev_pop(r) OVER (PARTITION BY model_id) AS s FROM pairs)
)
"""
