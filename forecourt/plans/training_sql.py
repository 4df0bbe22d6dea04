"""DuckDB reference query for the model release job, scoring every car with every model."""

from forecourt.plans.common_sql import COMPLETE_CARS, SCALED_INPUT, matching_names

_BLOCKERS = matching_names(
    not_saved="NOT saved",
    not_trained="train_status IS DISTINCT FROM 'SUCCESS'",
    performance="(r2 > 0.7 AND rmse < 10000) IS NOT TRUE",
)
RELEASE_MODEL = f"""
WITH priced AS (
    SELECT model_id, price_usd, intercept + sum(coef * {SCALED_INPUT}) - price_usd AS error
    FROM ({COMPLETE_CARS}), (price_models JOIN model_terms USING (model_id))
    GROUP BY model_id, car_id, price_usd, intercept
),
measured AS (
    SELECT *, model_id IN (SELECT model_id FROM model_terms) AS saved
    FROM price_models LEFT JOIN (
        SELECT model_id, sqrt(avg(error ** 2)) AS rmse,
               1 - avg(error ** 2) / nullif(var_pop(price_usd), 0) AS r2
        FROM priced GROUP BY model_id
    ) USING (model_id)
),
judged AS (SELECT *, {_BLOCKERS} AS blockers, len(blockers) = 0 AS accepted FROM measured)
SELECT model_id, model_name, rmse, r2, blockers, accepted,
       accepted AND row_number() OVER (
           PARTITION BY model_name, accepted ORDER BY created_at DESC, model_id DESC) = 1 AS live,
       live OR row_number() OVER (
           PARTITION BY model_name ORDER BY created_at DESC, model_id DESC) <= 3 AS retained
FROM judged
"""
