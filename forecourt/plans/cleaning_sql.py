"""DuckDB reference queries for the cleaning jobs."""

from forecourt import cars
from forecourt.plans.common_sql import (
    LISTING_FIELDS,
    matching_names,
    finite,
    missing_cells,
    quantile,
)


def _impute_field(field: str) -> str:
    if field == "service_history":
        return f"coalesce({field}, 'None') AS {field}"
    if field in cars.NUMERIC_FIELDS:
        median = f"SELECT median({finite(field)}) FROM listings"
        return f"coalesce({finite(field)}, ({median})) AS {field}"
    mode = f"""SELECT {field} FROM listings WHERE {field} IS NOT NULL
               GROUP BY {field} ORDER BY count(*) DESC, {field} LIMIT 1"""
    return f"coalesce({field}, ({mode}), 'Unknown') AS {field}"


def _fence(field: str, table: str) -> str:
    return f"""
    SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM (SELECT {quantile("x", 0.25)} AS q1, {quantile("x", 0.75)} AS q3
          FROM (SELECT {finite(field)} AS x FROM {table}))"""


# Starting from left_0, the CTEs left_1 to left_6 apply each field's IQR filter sequentially.
_SEQUENTIAL_BOUNDS_CTES = ",\n".join(
    f"""fence_{i + 1} AS MATERIALIZED ({_fence(field, f"left_{i}")}),
        left_{i + 1} AS MATERIALIZED (
            SELECT l.* FROM left_{i} l JOIN fence_{i + 1}
            ON {finite(field)} BETWEEN lower_bound AND upper_bound)"""
    for i, field in enumerate(cars.NUMERIC_FIELDS)
)

FILL_MISSING_VALUES = f"""
SELECT listing_id, {", ".join(map(_impute_field, cars.LISTING_FIELDS))},
       {missing_cells(cars.LISTING_FIELDS)} AS filled_cells
FROM listings
"""

DROP_DUPLICATE_LISTINGS = f"""
SELECT min(listing_id) AS listing_id, {LISTING_FIELDS}, count(*) AS copies
FROM listings GROUP BY ALL
"""

_REMOVED_ROW_COUNTS = " UNION ALL ".join(f"""
    SELECT {i + 1} AS step_no, '{field}' AS field, (SELECT count(*) FROM left_{i}) AS rows_before,
           *, (SELECT count(*) FROM left_{i}) - (SELECT count(*) FROM left_{i + 1}) AS removed
    FROM fence_{i + 1}""" for i, field in enumerate(cars.NUMERIC_FIELDS))
OUTLIER_REPORT_SEQUENTIAL = (
    f"WITH left_0 AS (FROM listings), {_SEQUENTIAL_BOUNDS_CTES} {_REMOVED_ROW_COUNTS}"
)

_OUTLIER_CONDITIONS = {
    field: f"({finite(field)} BETWEEN {field}_fence.lower_bound AND {field}_fence.upper_bound)"
    " IS NOT TRUE"
    for field in sorted(cars.NUMERIC_FIELDS)
}
_ALL_OUTLIER_BOUNDS = ", ".join(
    f"(SELECT f FROM ({_fence(field, 'listings')}) f) AS {field}_fence"
    for field in _OUTLIER_CONDITIONS
)
OUTLIER_FILTER_SINGLE_PASS = f"""
SELECT listing_id, {matching_names(**_OUTLIER_CONDITIONS)} AS failed_fields, len(failed_fields) = 0 AS kept
FROM (SELECT *, {_ALL_OUTLIER_BOUNDS} FROM listings)
"""

_CLEANING_CTES = f"""
filled AS MATERIALIZED ({FILL_MISSING_VALUES}),
left_0 AS MATERIALIZED (
    SELECT min(listing_id) AS listing_id, {LISTING_FIELDS} FROM filled GROUP BY ALL),
{_SEQUENTIAL_BOUNDS_CTES},
left_7 AS (FROM left_6 WHERE price_usd >= 0),
left_8 AS (FROM left_7 WHERE make_year BETWEEN 1900 AND 2025),
left_9 AS (FROM left_8 WHERE accidents_reported >= 0)
"""

CLEAN_LISTINGS = f"WITH {_CLEANING_CTES} FROM left_9"

_STEPS = [
    "fill_missing",
    "drop_duplicates",
    *(f"outliers_{field}" for field in cars.NUMERIC_FIELDS),
    "rule_price",
    "rule_year",
    "rule_accidents",
]
_STEP_COUNTS = " UNION ALL ".join(
    f"""SELECT {i} AS step_no, count(*) AS n,
               coalesce(sum({missing_cells(cars.LISTING_FIELDS)}), 0)::BIGINT AS gaps FROM {table}"""
    for i, table in enumerate(["listings", "filled", *(f"left_{i}" for i in range(10))])
)
CLEANING_REPORT = f"""
WITH {_CLEANING_CTES}, tallies AS MATERIALIZED ({_STEP_COUNTS})
SELECT a.step_no, {_STEPS}[a.step_no] AS step_name, b.n AS rows_before, a.n AS rows_after,
       b.gaps AS missing_before, a.gaps AS missing_after,
       coalesce(100 - 100 * a.n / (SELECT nullif(count(*), 0) FROM listings), 0) AS removed_pct
FROM tallies a JOIN tallies b ON a.step_no = b.step_no + 1
"""
