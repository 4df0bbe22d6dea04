"""DuckDB reference query for the feature group upsert."""

from forecourt.plans.common_sql import FEATURES

STORED_AND_UPDATES = """
SELECT * FROM (FROM car_features UNION ALL BY NAME FROM feature_updates)
WHERE car_id IS NOT NULL AND event_ts IS NOT NULL
"""
IS_LATEST_PER_CAR = "row_number() OVER (PARTITION BY car_id ORDER BY event_ts DESC, ingest_seq DESC NULLS LAST) = 1"

UPSERT_FEATURE_GROUP = f"""
SELECT car_id, event_ts, {FEATURES}, price_usd,
       CASE WHEN car_id NOT IN (SELECT car_id FROM car_features) THEN 'inserted'
            WHEN ingest_seq IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM ({STORED_AND_UPDATES}) QUALIFY {IS_LATEST_PER_CAR}
"""
