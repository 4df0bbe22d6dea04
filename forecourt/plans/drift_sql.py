"""DuckDB reference queries for the drift jobs, using the textbook formulas.

The fragments read the monitored rows from the ``observed`` CTE and compare reference and
current data within each ``grp``.
"""

from collections.abc import Sequence

from forecourt import cars
from forecourt.plans.common_sql import render_each, union
from forecourt.plans.drift import CAR_DRIFT

COMPARISON_CTES = """
observed AS (SELECT 0 AS grp, * FROM monitored_cars WHERE side IN ('reference', 'current')),
compared AS (SELECT 0 AS grp)
"""


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square survival function.

    Evaluates the regularised upper incomplete gamma function as a finite sum, plus an erfc
    term for odd degrees of freedom.
    """
    x = f"({statistic} / 2)"
    powers = f"[k - 1 + ({dof}) % 2 / 2 FOR k IN range(1, ({dof}) // 2 + 1)]"
    term = f"exp(a * ln(greatest({x}, 1e-300)) - {x} - lgamma(a + 1))"
    # erfc(sqrt(x)) by the midpoint rule: use its definition near 0 and Craig's integral elsewhere.
    erfc = f"""CASE WHEN {x} < 0.1
        THEN 1 - 2 * sqrt({x} / pi())
                 * list_avg([exp(-{x} * ((k + 0.5) / 20000) ** 2) FOR k IN range(20000)])
        ELSE list_avg([exp(-{x} / sin((k + 0.5) * pi() / 4000) ** 2) FOR k IN range(2000)]) END"""
    series = f"coalesce(list_sum([{term} FOR a IN {powers}]), 0)"
    return f"{series} + CASE WHEN ({dof}) % 2 = 1 THEN {erfc} ELSE 0 END"


def _counts(features: Sequence[str]) -> str:
    """Return SQL for each feature's reference and current value counts and totals."""
    values_query = union(
        "SELECT grp, side, '{c}' AS feature, {c}::DOUBLE AS v FROM observed", features
    )
    return _with_totals(f"FROM ({values_query}) WHERE isfinite(v)")


def _with_totals(values_query: str) -> str:
    return f"""
    SELECT *, sum(r) OVER whole::BIGINT AS n, sum(c) OVER whole::BIGINT AS m
    FROM (SELECT grp, feature, v, count(*) FILTER (side = 'reference') AS r,
                 count(*) FILTER (side = 'current') AS c
          FROM ({values_query}) GROUP BY grp, feature, v)
    WINDOW whole AS (PARTITION BY grp, feature)
    """


def _build_test_query(
    features: Sequence[str], statistic_query: str, p_value_expr: str
) -> str:
    return f"""
    SELECT * EXCLUDE (tail), CASE WHEN tail < 1e-12 THEN 0 ELSE tail END AS p_value,
           coalesce(tail < 0.05, false) AS drifted
    FROM (SELECT *, CASE WHEN statistic = 0 THEN 1 WHEN statistic <> 0 THEN {p_value_expr} END AS tail
          FROM (SELECT *, coalesce(n, 0) AS reference_count, coalesce(m, 0) AS current_count,
                       CASE WHEN n > 0 AND m > 0 THEN measure END AS statistic
                FROM (SELECT grp, unnest({list(features)}) AS feature FROM compared)
                LEFT JOIN ({statistic_query}) USING (grp, feature)))
    """


def _build_chi_square_query(features: Sequence[str], counts_query: str) -> str:
    statistic_query = f"""
    SELECT grp, feature, n, m, count(*) AS kinds, sum(c) FILTER (r = 0) AS unseen,
           sum((r - n * share) ** 2 / (n * share) + (c - m * share) ** 2 / (m * share)) AS measure
    FROM (SELECT *, (r + c) / (n + m) AS share FROM ({counts_query})) GROUP BY grp, feature, n, m
    """
    return _build_test_query(
        features, statistic_query, _chi_square_tail("statistic", "kinds - 1")
    )


_SCALED_DISTANCE = (
    "((sqrt(n * m / (n + m)) + 0.12 + 0.11 / sqrt(n * m / (n + m))) * statistic)"
)
_KS_TESTS = _build_test_query(
    CAR_DRIFT.continuous,
    f"""SELECT grp, feature, n, m, max(gap) AS measure
        FROM (SELECT *, abs(sum(r) OVER upto / n - sum(c) OVER upto / m) AS gap
              FROM ({_counts(CAR_DRIFT.continuous)})
              WINDOW upto AS (PARTITION BY grp, feature ORDER BY v))
        GROUP BY ALL""",
    f"""CASE WHEN {_SCALED_DISTANCE} < 0.2 THEN 1 ELSE greatest(0, least(1, 2 * list_sum(
            [pow(-1, j - 1) * exp(-2 * j * j * {_SCALED_DISTANCE} ** 2) FOR j IN range(1, 101)]
        ))) END""",
)
_CHI_SQUARE_TESTS = _build_chi_square_query(
    CAR_DRIFT.categorical, _counts(CAR_DRIFT.categorical)
)
_PROPORTION_TESTS = _build_test_query(
    CAR_DRIFT.binary,
    f"""SELECT grp, feature, n, m, sum(r * (v <> 0)::INT) / nullif(n, 0) AS reference_share,
               sum(c * (v <> 0)::INT) / nullif(m, 0) AS current_share,
               sum((r + c) * (v <> 0)::INT) / (n + m) AS q,
               CASE WHEN q IN (0, 1) THEN 0 ELSE
                   (current_share - reference_share) / sqrt(q * (1 - q) * (1 / n + 1 / m))
               END AS measure
        FROM ({_counts(CAR_DRIFT.binary)}) GROUP BY grp, feature, n, m""",
    _chi_square_tail("statistic ** 2", "1"),
)

DRIFTED_FEATURES = f"""
SELECT grp, count(*) FILTER (drifted)::INT AS drifted_features
FROM ({union("SELECT grp, drifted FROM ({c})", [_KS_TESTS, _CHI_SQUARE_TESTS, _PROPORTION_TESTS])})
GROUP BY grp
"""

DRIFT_CONTINUOUS = f"""
WITH {COMPARISON_CTES}
SELECT feature, reference_count, current_count, statistic, p_value, drifted FROM ({_KS_TESTS})
"""

DRIFT_CATEGORICAL = f"""
WITH {COMPARISON_CTES}
SELECT feature, reference_count, current_count, coalesce(kinds, 0)::INT AS categories,
       statistic, p_value, drifted
FROM ({_CHI_SQUARE_TESTS})
"""

DRIFT_BINARY = f"""
WITH {COMPARISON_CTES}
SELECT feature, reference_count, current_count, reference_share, current_share,
       statistic, p_value, drifted
FROM ({_PROPORTION_TESTS})
"""

_CATEGORY_VALUES = union(
    """SELECT 0 AS grp, side, '{c}' AS feature, {c} AS v FROM submitted_and_listed
       WHERE {c} IS NOT NULL""",
    cars.TEXT_FIELDS,
)
SERVING_INPUT_DRIFT = f"""
WITH submitted_and_listed AS (
    SELECT 'reference' AS side, * FROM listings
    UNION ALL BY NAME SELECT 'current' AS side, * FROM batch_cars
),
compared AS (SELECT 0 AS grp)
SELECT feature AS field, reference_count AS listing_count, current_count AS request_count,
       coalesce(unseen, 0)::BIGINT AS unseen_count, coalesce(kinds, 0) AS categories,
       statistic, p_value, drifted
FROM ({_build_chi_square_query(cars.TEXT_FIELDS, _with_totals(_CATEGORY_VALUES))})
"""

SERVED_ERRORS = """
SELECT grp, side, avg(e) AS mean_error, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       max(abs(e)) AS max_abs_error, 100 * avg(abs(e / nullif(price_usd, 0))) AS mape,
       1 - avg(e * e) / nullif(var_pop(price_usd), 0) AS r2
FROM (SELECT *, price_usd_pred - price_usd AS e FROM observed
      WHERE isfinite(price_usd) AND isfinite(price_usd_pred))
GROUP BY grp, side
"""
_METRICS = render_each(
    """SELECT '{c}' AS metric, max({c}) FILTER (side = 'reference') AS reference_value,
              max({c}) FILTER (side = 'current') AS current_value FROM errors""",
    cars.ERROR_METRICS,
    " UNION ALL ",
)
PERFORMANCE_DRIFT = f"""
WITH {COMPARISON_CTES}, errors AS ({SERVED_ERRORS})
SELECT *, current_value - reference_value AS delta,
       coalesce(abs(delta) > 0.1 * abs(reference_value), false) AS failed,
       coalesce(metric = 'r2' AND delta < -0.05, false) AS degraded
FROM ({_METRICS})
"""
