"""DuckDB SQL equivalents of the correlation jobs."""

from forecourt import cars
from forecourt.plans.common_sql import COMPLETE_CARS, render_each

_COLUMNS = [*cars.FEATURES, cars.LABEL]

# Covariance and correlation for every ordered pair of distinct columns.
_CORRELATION_PAIRS = f"""
WITH positions AS (SELECT unnest(range(1, {len(_COLUMNS) + 1})) AS i),
cars AS (SELECT [{render_each("{c}::DOUBLE", _COLUMNS)}] AS x FROM ({COMPLETE_CARS}))
SELECT {_COLUMNS}[a.i] AS column_a, {_COLUMNS}[b.i] AS column_b, a.i < b.i AS in_order,
       count(x) AS row_count, covar_pop(x[a.i], x[b.i]) AS covariance,
       CASE WHEN min(x[a.i]) < max(x[a.i]) AND min(x[b.i]) < max(x[b.i])
            THEN corr(x[a.i], x[b.i]) END AS correlation
FROM positions a JOIN positions b ON a.i <> b.i LEFT JOIN cars ON true
GROUP BY a.i, b.i
"""

FEATURE_CORRELATION_MATRIX = f"""
SELECT * EXCLUDE (in_order), coalesce(abs(correlation) > 0.9, false) AS collinear
FROM ({_CORRELATION_PAIRS}) WHERE in_order
"""

CORRELATION_SELECTION = f"""
WITH pairs AS MATERIALIZED ({_CORRELATION_PAIRS}),
placed AS (
    SELECT column_a AS feature, abs(correlation) AS abs_correlation,
           row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_a)::INT AS place
    FROM pairs WHERE column_b = 'price_usd'
)
SELECT *, CASE WHEN coalesce(abs_correlation, 0) < 0.1 THEN 'weak'
               WHEN EXISTS (FROM placed better JOIN pairs ON column_b = better.feature
                            WHERE column_a = p.feature AND better.place < p.place
                              AND abs(correlation) > 0.9) THEN 'collinear'
               ELSE 'selected' END AS decision
FROM placed p
"""

DEPRECIATION_BY_BRAND = """
SELECT brand, count(*) AS row_count,
       CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(price_usd, age) END AS slope,
       CASE WHEN count(DISTINCT age) > 1 THEN regr_intercept(price_usd, age) END AS intercept,
       CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT price_usd) > 1
            THEN corr(price_usd, age) ** 2 END AS r2
FROM (SELECT *, 2025 - make_year AS age FROM listings)
WHERE brand IS NOT NULL AND make_year BETWEEN 1900 AND 2025
  AND isfinite(price_usd) AND price_usd BETWEEN 1000 AND 100000
GROUP BY brand
"""
