"""DuckDB SQL equivalents of the scoring jobs."""

from forecourt import cars
from forecourt.plans.cleaning_sql import CLEAN_LISTINGS
from forecourt.plans.common_sql import LATEST_MODEL, SCALED_INPUT, matching_names


def _json_field_sql(field: str, data_type: str) -> str:
    text = f"(car ->> '$.{field}')"
    json_type = f"json_type(car, '$.{field}')"
    if data_type == "string":
        return f"CASE WHEN {json_type} = 'VARCHAR' THEN {text} END AS {field}"
    number = f"try_cast({text} AS DOUBLE)"
    integer_check = f"AND {number} = floor({number})" if data_type == "bigint" else ""
    return f"CASE WHEN isfinite({number}) {integer_check} THEN try_cast({number} AS {data_type}) END AS {field}"


PARSE_SCORE_REQUESTS = f"""
WITH bodies AS (
    SELECT DISTINCT request_id, endpoint, try_cast(body_json AS JSON) AS body FROM score_requests
),
batches AS (
    SELECT request_id,
           CASE WHEN endpoint <> 'predict_batch' THEN [body]
                WHEN json_type(body, '$.cars') = 'ARRAY' THEN json_extract(body, '$.cars[*]')
           END AS batch
    FROM bodies WHERE json_type(body) = 'OBJECT'
)
SELECT request_id, batch_index, {", ".join(_json_field_sql(*field) for field in cars.CAR_TYPES.items())}
FROM (SELECT request_id, generate_subscripts(batch, 1)::INT - 1 AS batch_index, unnest(batch) AS car
      FROM batches
      WHERE len(batch) BETWEEN 1 AND 1000
        AND len([item FOR item IN batch IF json_type(item) = 'OBJECT']) = len(batch))
"""

_LATEST_MODEL_JOIN = f"CROSS JOIN ({LATEST_MODEL})"
_FIELD_CONSTRAINTS = {
    **{
        field: f"BETWEEN {low} AND {high}"
        for field, (low, high) in cars.ACCEPTED_RANGES.items()
    },
    **{field: f"IN {values}" for field, values in cars.ACCEPTED_VALUES.items()},
}
_ERRORS = matching_names(
    **{
        name: f"({name} {_FIELD_CONSTRAINTS[name]}) IS NOT TRUE"
        for name in sorted(_FIELD_CONSTRAINTS)
    }
)
_WARNINGS = matching_names(
    very_old="2025 - make_year > 30",
    many_accidents="accidents_reported > 5",
    old_luxury="brand IN ('Tesla', 'BMW', 'Volkswagen') AND 2025 - make_year > 20",
)

VALIDATE_CARS = f"""
SELECT row_id, CASE WHEN errors <> [] THEN 'error' WHEN warnings <> [] THEN 'warning'
                    ELSE 'valid' END AS status, errors, warnings
FROM (SELECT row_id, {_ERRORS} AS errors,
             CASE WHEN errors = [] THEN {_WARNINGS} ELSE [] END AS warnings FROM batch_cars)
"""


def _valid_cars_with_terms_sql(table: str, model_join: str = _LATEST_MODEL_JOIN) -> str:
    indicators = (
        f"{c} = '{value}' AS {name}"
        for name, (c, value) in cars.ONE_HOT_FEATURES.items()
    )
    return f"""
    (SELECT *, 2025 - make_year AS car_age, accidents_reported > 0 AS has_accident,
            CASE service_history WHEN 'Partial Service History' THEN 1
                 WHEN 'Full Service History' THEN 2 ELSE 0 END AS service_history_encoded,
            {", ".join(indicators)}
     FROM {table} WHERE {_ERRORS} = [])
    {model_join} LEFT JOIN model_terms USING (model_id)
    """


def scored_cars_sql(table: str, key: str, model_join: str = _LATEST_MODEL_JOIN) -> str:
    """Build a query adding status, predicted price and confidence, using ``model_join``'s models."""
    return f"""
    SELECT s.*, CASE WHEN price IS NULL THEN 'error' ELSE 'ok' END AS status,
           coalesce(price, 0) AS predicted_price,
           CASE WHEN price IS NULL THEN 0 ELSE greatest(0.1, least(0.95, 0.8
               + CASE WHEN make_year >= 2020 THEN 0.1 WHEN make_year < 2005 THEN -0.2 ELSE 0 END
               + CASE WHEN brand IN ('Honda', 'Toyota', 'Ford', 'Chevrolet') THEN 0.05 ELSE 0 END
               + CASE WHEN accidents_reported = 0 THEN 0.05
                      WHEN accidents_reported > 3 THEN -0.1 ELSE 0 END
               + CASE WHEN price < 1000 OR price > 100000 THEN -0.1 ELSE 0 END
           )) END::DOUBLE AS confidence
    FROM {table} s LEFT JOIN (
        SELECT {key}, intercept + coalesce(sum(coef * {SCALED_INPUT}), 0) AS price
        FROM {_valid_cars_with_terms_sql(table, model_join)} GROUP BY {key}, intercept
    ) USING ({key})
    """


_SCORED = scored_cars_sql("batch_cars", "row_id")

BATCH_SCORE_CARS = (
    f"SELECT row_id, batch_id, status, predicted_price, confidence FROM ({_SCORED})"
)

ALIGN_MODEL_INPUTS = f"""
SELECT row_id, model_id,
       coalesce(list({SCALED_INPUT} ORDER BY term_no, feature) FILTER (feature IS NOT NULL), [])
           AS inputs
FROM {_valid_cars_with_terms_sql("batch_cars")} GROUP BY row_id, model_id
"""


def _responses_sql(keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS total_cars, count(*) FILTER (confidence > 0) AS successful,
           count(*) FILTER (confidence = 0) AS failed,
           list(struct_pack(batch_index, status, predicted_price, confidence) ORDER BY row_id)
               AS predictions
    FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY row_id)::INT - 1
                        AS batch_index, batch_index::BIGINT // 1000 AS page_no
          FROM ({_SCORED}))
    GROUP BY {keys}
    """


BATCH_RESPONSES = _responses_sql("batch_id")
BATCH_RESPONSE_PAGES = _responses_sql("batch_id, page_no")

_TAGS = matching_names(
    new="2025 - make_year <= 3",
    optimal="2025 - make_year BETWEEN 4 AND 7",
    older="2025 - make_year > 7",
    luxury="brand IN ('BMW', 'Volkswagen', 'Tesla')",
    reliable="brand IN ('Honda', 'Toyota')",
    electric="fuel_type = 'Electric'",
    diesel="fuel_type = 'Diesel'",
)
PRICE_INSIGHTS = f"""
SELECT row_id, predicted_price, 0.9 * predicted_price AS band_low,
       1.1 * predicted_price AS band_high, predicted_price BETWEEN 100 AND 1000000 AS plausible,
       {_TAGS} AS tags
FROM ({_SCORED}) WHERE status = 'ok'
"""

MARKET_COMPARISON = f"""
SELECT row_id, brand, predicted_price, coalesce(market_rows, 0) AS market_rows,
       market_low, market_high,
       CASE WHEN market_low IS NULL THEN 'unknown' WHEN predicted_price < market_low THEN 'below'
            WHEN predicted_price > market_high THEN 'above' ELSE 'within' END AS standing
FROM ({_SCORED}) LEFT JOIN (
    SELECT brand, count(*) AS market_rows, min(price_usd) AS market_low,
           max(price_usd) AS market_high
    FROM ({CLEAN_LISTINGS}) GROUP BY brand
) USING (brand)
WHERE status = 'ok'
"""
