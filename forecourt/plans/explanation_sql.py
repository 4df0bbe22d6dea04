"""DuckDB reference queries for the explanation jobs, evaluating each model term per car."""

from forecourt.plans.common_sql import (
    HAS_ALL_FEATURES,
    LATEST_MODEL,
    SCALED_INPUT,
    union,
)

_INPUT_CTES = f"""
cars AS (FROM car_features WHERE {HAS_ALL_FEATURES}),
terms AS (FROM ({LATEST_MODEL}) LEFT JOIN model_terms USING (model_id))
"""

ROW_CONTRIBUTIONS = f"""
WITH {_INPUT_CTES}
SELECT car_id,
       row_number() OVER (PARTITION BY car_id ORDER BY abs(contribution) DESC, feature)::INT
           AS place,
       feature, contribution,
       intercept + sum(contribution) OVER (PARTITION BY car_id) AS predicted_price
FROM (SELECT *, coef * {SCALED_INPUT} AS contribution FROM cars, terms WHERE feature IS NOT NULL)
QUALIFY place <= 5
"""

CONTRIBUTION_IMPORTANCE = f"""
WITH {_INPUT_CTES}
SELECT *, row_number() OVER (
              PARTITION BY model_id ORDER BY mean_abs_contribution DESC, feature)::INT AS place,
       avg(mean_abs_contribution) OVER (PARTITION BY model_id) AS model_mean
FROM (SELECT model_id, feature,
             avg(abs(coef * {SCALED_INPUT})) FILTER (car_id IS NOT NULL) AS mean_abs_contribution
      FROM model_terms LEFT JOIN cars ON true GROUP BY model_id, feature)
"""

_PERTURBED_CARS = union(
    """SELECT '{c}' AS varied, grid.*, cars.* REPLACE (grid_value AS {c})
       FROM cars, (SELECT {c}::BIGINT AS grid_value, count(*) AS row_count
                   FROM cars GROUP BY ALL) grid""",
    ["fuel_type_electric", "car_age", "owner_count"],
)
PARTIAL_DEPENDENCE = f"""
WITH {_INPUT_CTES}
SELECT varied AS feature, grid_value, row_count,
       avg(price) AS mean_price, stddev_pop(price) AS std_price
FROM (SELECT varied, grid_value, row_count,
             intercept + coalesce(sum(coef * {SCALED_INPUT}), 0) AS price
      FROM ({_PERTURBED_CARS}), terms GROUP BY varied, grid_value, row_count, car_id, intercept)
GROUP BY ALL
"""
