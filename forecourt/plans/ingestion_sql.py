"""DuckDB SQL equivalents of the ingestion jobs."""

from forecourt import cars
from forecourt.plans.common_sql import NOW, render_each, union
from forecourt.sources.catalog import TABLE_TYPES

DESCRIBE_SOURCES = union(
    """SELECT '{c}' AS source, (SELECT count(*) FROM {c}) AS row_count,
              count(*)::INT AS field_count, list(column_name) AS fields
       FROM (DESCRIBE {c})""",
    TABLE_TYPES,
)

SCAN_LISTINGS = """
SELECT listing_id, make_year, mileage_kmpl, price_usd
FROM listings WHERE brand = 'Toyota' AND make_year >= 2015
"""


def _cast_field(field: str) -> str:
    """Return SQL that casts an ``export_cells`` column to its declared type, or NULL if invalid."""
    data_type = cars.LISTING_TYPES[field]
    if data_type == "string":
        return field
    number = f"try_cast(trim({field}, ' ') AS DOUBLE)"
    is_numeric = (
        rf"regexp_full_match({field}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    integer_check = f"AND {number} = floor({number})" if data_type == "bigint" else ""
    is_valid = f"{is_numeric} AND isfinite({number}) {integer_check}"
    return f"CASE WHEN {is_valid} THEN try_cast({number} AS {data_type}) END"


_FIELD_NAMES = "[" + render_each("'{c}'", cars.LISTING_FIELDS) + "]"
_EXPORT_CTES = f"""
export_text AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '\\r$', '') AS line
    FROM (SELECT file_id, string_split(csv_text, chr(10)) AS lines FROM listing_files)
),
export_lines AS (
    SELECT file_id, line_no,
           (length(line) - length(replace(line, '"', ''))) % 2 = 1 AS open_quote,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS cells
    FROM export_text WHERE line <> ''
),
export_headers AS (
    SELECT file_id, [lower(trim(regexp_replace(cell, '[^a-zA-Z0-9]+', '_', 'g'), '_'))
                     FOR cell IN coalesce(cells, [])] AS names
    FROM listing_files LEFT JOIN (FROM export_lines WHERE line_no = 1) USING (file_id)
),
export_cells AS (
    SELECT file_id, line_no, list_has_all(names, {_FIELD_NAMES}) AS accepted,
           open_quote OR len(cells) <> len(names) AS malformed,
           {render_each("nullif(cells[list_position(names, '{c}')], '') AS {c}", cars.LISTING_FIELDS)}
    FROM export_lines JOIN export_headers USING (file_id) WHERE line_no > 1
)"""

EXPORTED_LISTINGS = f"""
WITH {_EXPORT_CTES}
SELECT file_id, line_no, {", ".join(f"{_cast_field(c)} AS {c}" for c in cars.LISTING_FIELDS)}
FROM export_cells WHERE accepted AND NOT malformed
"""

_INVALID_NUMBER_COUNT = " + ".join(
    f"({c} IS NOT NULL AND {_cast_field(c)} IS NULL)::INT" for c in cars.NUMERIC_FIELDS
)
FILE_SCHEMA_CHECK = f"""
WITH {_EXPORT_CTES}
SELECT file_id,
       list_transform(names, lambda name, i: name || coalesce(
           '__' || nullif(len(list_filter(names[:i], lambda other: other = name)), 1), ''
       )) AS column_names,
       [field FOR field IN {_FIELD_NAMES} IF NOT list_contains(names, field)] AS absent_fields,
       list_has_all(names, {_FIELD_NAMES}) AS accepted,
       coalesce(data_lines, 0) AS data_lines, coalesce(malformed_lines, 0) AS malformed_lines,
       coalesce(bad_numbers, 0)::BIGINT AS bad_numbers
FROM export_headers LEFT JOIN (
    SELECT file_id, count(*) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
           sum({_INVALID_NUMBER_COUNT}) FILTER (NOT malformed) AS bad_numbers
    FROM export_cells GROUP BY file_id
) USING (file_id)
"""

LOAD_LISTINGS_SNAPSHOT = f"""
WITH RECURSIVE loads(load_no, load_at) AS (
    VALUES (1, {NOW} - INTERVAL 36 HOUR), (2, {NOW} - INTERVAL 18 HOUR), (3, {NOW})
),
served AS (
    SELECT 0 AS load_no, NULL::TIMESTAMPTZ AS load_at, NULL::TIMESTAMPTZ AS snapshot_at
    UNION ALL
    SELECT l.load_no, l.load_at,
           CASE WHEN l.load_at < s.snapshot_at + INTERVAL 24 HOUR THEN s.snapshot_at
                WHEN l.load_at >= (SELECT min(ingested_at) FROM listings) THEN l.load_at END
    FROM served s JOIN loads l ON l.load_no = s.load_no + 1
)
SELECT load_at,
       CASE WHEN snapshot_at IS NULL THEN 'empty'
            WHEN snapshot_at = load_at THEN 'source' ELSE 'snapshot' END AS origin,
       snapshot_at, count(listing_id) AS row_count,
       count(listing_id) FILTER ((isfinite(price_usd) AND price_usd > 0 AND accidents_reported >= 0
                                  AND make_year BETWEEN 1900 AND 2025) IS NOT TRUE) AS flagged_rows
FROM served LEFT JOIN listings ON ingested_at <= snapshot_at
WHERE load_no > 0 GROUP BY load_at, snapshot_at
"""
