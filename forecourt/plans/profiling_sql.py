"""DuckDB SQL equivalents of the profiling jobs."""

from forecourt import cars
from forecourt.plans.common_sql import (
    LISTING_FIELDS,
    matching_names,
    missing,
    missing_cells,
    union,
)

RANGE_RULE_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS rule_name, count(*) AS row_count,
               count(*) FILTER ({missing(field)} OR NOT {field} {condition}) AS violations,
               count(*) FILTER ({missing(field)}) AS missing_values, violations = 0 AS passed
        FROM listings"""
    for name, field, condition in [
        ("price_positive", "price_usd", "> 0"),
        ("year_min", "make_year", ">= 1900"),
        ("year_max", "make_year", "<= 2025"),
        ("accidents_non_negative", "accidents_reported", ">= 0"),
    ]
)

NULL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS field, '{kind}' AS kind, count(*) AS row_count,
               count(*) FILTER ({missing(field)}) AS missing_values,
               100 * missing_values / greatest(row_count, 1) AS missing_pct,
               10 * missing_values > row_count AS over_limit
        FROM listings"""
    for kind, fields in [
        ("numeric", cars.NUMERIC_FIELDS),
        ("categorical", cars.TEXT_FIELDS),
    ]
    for field in fields
)

NUMERIC_DESCRIBE = union(
    """SELECT '{c}' AS field, count(*) AS value_count, avg(x) AS mean_value,
              stddev_samp(x) AS std_samp, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
              quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
       FROM (SELECT {c}::DOUBLE AS x FROM listings) WHERE isfinite(x)""",
    cars.NUMERIC_FIELDS,
)

CATEGORICAL_PROFILE = union(
    """SELECT '{c}' AS field, count(*) AS distinct_values,
              coalesce(list({c} ORDER BY first_id)[:10], []) AS first_values,
              first({c} ORDER BY n DESC, {c}) AS top_value, coalesce(max(n), 0) AS top_count
       FROM (SELECT {c}, count(*) AS n, min(listing_id) AS first_id
             FROM listings WHERE {c} IS NOT NULL GROUP BY {c})""",
    cars.TEXT_FIELDS,
)

_ISSUES = matching_names(
    few_rows="row_count < 100",
    missing_values="missing_cells > 0",
    duplicates="duplicate_rows > 0",
    low_score="quality_score < 80",
)
DATA_QUALITY_SCORE = f"""
SELECT *, {_ISSUES} AS issues FROM (
    SELECT count(*) AS row_count,
           coalesce(sum({missing_cells(cars.LISTING_FIELDS)}), 0)::BIGINT AS missing_cells,
           row_count - count(DISTINCT ({LISTING_FIELDS})) AS duplicate_rows,
           100 - least(200 * missing_cells / greatest(12 * row_count, 1), 30)
               - least(300 * duplicate_rows / greatest(row_count, 1), 20) AS quality_score
    FROM listings
)
"""


def _feature_statistics(source: str) -> str:
    stats_sql = union(
        """SELECT '{c}' AS feature,
                  CASE typeof(any_value({c})) WHEN 'DOUBLE' THEN 'float'
                       WHEN 'BOOLEAN' THEN 'boolean' ELSE 'integer' END AS value_type,
                  CASE WHEN regexp_matches('{c}', 'cc|age|owner|accident')
                       THEN 'numerical' ELSE 'encoded' END AS name_group,
                  count(*) AS row_count, count(*) FILTER (x IS NULL) AS null_count,
                  count(*) FILTER (isnan(x)) AS nan_count,
                  count(*) FILTER (isinf(x)) AS infinite_count,
                  min(x) FILTER (isfinite(x)) AS min_value,
                  max(x) FILTER (isfinite(x)) AS max_value,
                  avg(x) FILTER (isfinite(x)) AS mean_value,
                  null_count + nan_count + infinite_count = 0 AS publishable
           FROM (SELECT {c}, {c}::DOUBLE AS x FROM """ + source + ")",
        cars.FEATURES,
    )
    return f"SELECT '{source}' AS source, * FROM ({stats_sql})"


FEATURE_STATISTICS = "\nUNION ALL\n".join(
    map(_feature_statistics, ["car_features", "feature_updates"])
)
