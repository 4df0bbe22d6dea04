"""DuckDB SQL equivalent of the live model scoring job."""

from forecourt.plans.scoring_sql import scored_cars_sql
from forecourt.plans.training_sql import RELEASE_MODEL

SCORE_WITH_LIVE_MODELS = f"""
WITH offered AS MATERIALIZED (
    SELECT model_name, model_id, batch_cars.* FROM ({RELEASE_MODEL}), batch_cars WHERE live
)
SELECT model_name, row_id, model_id, batch_id, status, predicted_price, confidence
FROM ({scored_cars_sql("offered", "row_id, model_id", "JOIN price_models USING (model_id)")})
"""
