"""SQL fragments shared by the DuckDB reference queries."""

from collections.abc import Iterable

from forecourt import cars


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name (``{c}``) and 1-based index (``{i}``), then join."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(names, start=1)
    )


def union(template: str, names: Iterable[str]) -> str:
    """Render a query template for each name and combine the queries with UNION ALL."""
    return render_each(template, names, "\nUNION ALL\n")


def matching_names(**conditions: str) -> str:
    """Return SQL that lists the names whose condition is true."""
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"[name FOR name IN [{cases}] IF name IS NOT NULL]"


def finite(expr: str) -> str:
    """Return SQL that casts ``expr`` to double, mapping NaN and infinity to null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def missing(field: str) -> str:
    """Return SQL that checks whether a field is null or, for numeric fields, non-finite."""
    return f"({field if field in cars.TEXT_FIELDS else finite(field)} IS NULL)"


def missing_cells(fields: Iterable[str]) -> str:
    """Return SQL that counts a row's missing values across ``fields``."""
    return " + ".join(f"{missing(field)}::INT" for field in fields)


def quantile(expr: str, p: str | float) -> str:
    """Return SQL for an interpolated quantile, exact when the two adjacent values are equal."""
    sorted_values = f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"
    position = f"({p}::DOUBLE * (count({expr}) - 1))"
    lower, upper = (
        f"({sorted_values})[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


NOW = "TIMESTAMPTZ '2025-11-05 00:00:00+00'"
LISTING_FIELDS = ", ".join(cars.LISTING_FIELDS)
FEATURES = ", ".join(cars.FEATURES)
HAS_ALL_FEATURES = render_each("isfinite({c}::DOUBLE)", cars.FEATURES, " AND ")
COMPLETE_CARS = (
    f"SELECT * FROM car_features WHERE {HAS_ALL_FEATURES} AND isfinite(price_usd)"
)

LATEST_MODEL = (
    "SELECT * FROM price_models ORDER BY created_at DESC, model_id DESC LIMIT 1"
)
# These expressions expect a feature row joined to a model_terms row.
_TERM_INPUT = "CASE feature " + render_each(
    "WHEN '{c}' THEN {c}::DOUBLE", cars.FEATURES, " "
)
SCALED_INPUT = (
    f"(({_TERM_INPUT} ELSE 0 END - feature_mean) / coalesce(nullif(feature_std, 0), 1))"
)
