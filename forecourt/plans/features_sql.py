"""DuckDB SQL equivalents of the feature jobs."""

from forecourt import cars
from forecourt.plans.common_sql import matching_names, render_each, finite, union

ENGINEER_FEATURES = """
SELECT listing_id, 2025 - make_year AS car_age,
       CASE WHEN accidents_reported > 0 THEN 1 ELSE 0 END AS has_accident,
       CASE service_history WHEN 'Partial' THEN 1 WHEN 'Full' THEN 2 ELSE 0 END
           AS service_history_encoded,
       coalesce(service_history NOT IN ('None', 'Partial', 'Full'), false) AS service_unmapped,
       has_accident * car_age AS accident_age_interaction,
       CASE WHEN car_age <= 3 THEN 'new' WHEN car_age <= 7 THEN 'optimal'
            WHEN car_age > 7 THEN 'older' END AS age_group
FROM listings
"""

_CATEGORIES = union(
    """SELECT '{c}' AS field, {c} AS category, count(*) AS row_count,
              (row_number() OVER (ORDER BY {c}) - 1)::INT AS ordinal
       FROM listings WHERE {c} IS NOT NULL GROUP BY {c}""",
    cars.ONE_HOT_FIELDS,
)
ONEHOT_VOCABULARY = f"""
WITH named AS (
    SELECT *, CASE WHEN ordinal > 0 THEN lower(trim(
        regexp_replace(field || '_' || category, '[^a-zA-Z0-9]+', '_', 'g'), '_')) END AS name
    FROM ({_CATEGORIES})
)
SELECT field, category, ordinal,
       name || coalesce('__' || nullif(row_number() OVER (PARTITION BY name ORDER BY ordinal), 1),
                        '') AS feature_name,
       row_count
FROM named
"""

_IS_NEW = "ingested_at >= TIMESTAMPTZ '2025-10-29 00:00:00+00'"
_KNOWN_CATEGORIES = render_each(
    "(SELECT coalesce(list(DISTINCT {c} ORDER BY {c}), []) FROM earlier WHERE {c} IS NOT NULL)"
    " AS known_{c}",
    cars.ONE_HOT_FIELDS,
)
_INDICATOR_ARRAYS = render_each(
    "[({c} IS NOT DISTINCT FROM v)::INT FOR v IN known_{c}[2:]]", cars.ONE_HOT_FIELDS
)
_UNSEEN_FIELDS = matching_names(
    **{c: f"NOT list_contains(known_{c}, {c})" for c in cars.ONE_HOT_FIELDS}
)
ONEHOT_ENCODE_NEW_LISTINGS = f"""
WITH earlier AS (FROM listings WHERE NOT {_IS_NEW})
SELECT listing_id, flatten([{_INDICATOR_ARRAYS}]) AS indicators, {_UNSEEN_FIELDS} AS unseen_fields
FROM (SELECT *, {_KNOWN_CATEGORIES} FROM listings WHERE {_IS_NEW})
"""

_SCALED_FEATURES = ", ".join(
    f"""({finite(c)} - (SELECT avg({finite(c)}) FROM reference))
        / (SELECT coalesce(nullif(stddev_pop({finite(c)}), 0), 1) FROM reference) AS {c}"""
    for c in cars.FEATURES
)
STANDARDIZE_FEATURES = f"""
WITH reference AS (FROM monitored_cars WHERE side = 'reference')
SELECT obs_id, side, {_SCALED_FEATURES} FROM monitored_cars
"""
