"""Impute missing values, deduplicate, remove outliers, and track row counts at each step."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize_parquet, collect_records
from forecourt.functions.columns import all_of, first_match, holds, labels
from forecourt.functions.numeric import finite, missing_cells, nullify_non_finite
from forecourt.operators.profiling import (
    SKETCH_ACCURACY,
    RangeRule,
    cells,
    most_frequent,
    aggregate_per_column,
)
from forecourt.operators.quantiles import compute_column_quantiles
from forecourt.session import run_concurrently

IQR_FACTOR = 1.5
UNKNOWN = "Unknown"

_OUTER_QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class FillValues:
    """Per-column replacements for missing values."""

    numbers: Mapping[str, float | None]
    texts: Mapping[str, str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values, counting them in ``filled_cells``. Numbers become doubles."""
        imputed_cols = {
            name: F.coalesce(finite(name), F.lit(v)) for name, v in self.numbers.items()
        }
        imputed_cols |= {
            name: F.coalesce(name, F.lit(v)) for name, v in self.texts.items()
        }
        return df.withColumn(
            "filled_cells", missing_cells(df, list(imputed_cols))
        ).withColumns(imputed_cols)


def fit_fill_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    constants: Mapping[str, str],
) -> FillValues:
    """Compute fill values: exact medians for numbers, the given constant or the mode for text."""
    mode_cols = [name for name in text_cols if name not in constants]

    def find_modes() -> dict[str, str]:
        if not mode_cols:
            return {}
        counts = cells(df, mode_cols).groupBy("field", "value").count()
        modes = counts.groupBy("field").agg(
            most_frequent("value", "count").alias("mode")
        )
        return {row["field"]: row["mode"] for row in collect_records(modes)}

    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: compute_column_quantiles(df, numeric_cols, [0.5]),
        find_modes,
    )
    return FillValues(
        {name: median for name, (median,) in medians.items()},
        {**dict.fromkeys(mode_cols, UNKNOWN), **modes, **constants},
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], key_col: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the lowest key and the row count as ``copies``."""
    grouped = df.groupBy(*columns).agg(
        F.min(key_col).alias(key_col), F.count("*").alias("copies"), *extra_aggs
    )
    return grouped.select(
        key_col, *(name for name in grouped.columns if name != key_col)
    )


class Fence(NamedTuple):
    """IQR outlier bounds (Tukey fences) for a column; all ``None`` if it has no values."""

    field: str
    q1: float | None = None
    q3: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None

    @classmethod
    def around(cls, name: str, q1: float | None, q3: float | None) -> "Fence":
        if q1 is None:
            return cls(name)
        margin = IQR_FACTOR * (q3 - q1)
        return cls(name, q1, q3, q1 - margin, q3 + margin)

    def passed(self) -> Column:
        """Check that a row's value is present and within the bounds, inclusive."""
        return holds(finite(self.field).between(self.lower_bound, self.upper_bound))


def fit_fences(df: DataFrame, columns: Sequence[str]) -> list[Fence]:
    """Fit outlier bounds from the exact quartiles of all rows, independent of column order."""
    quartiles = compute_column_quantiles(df, columns, _OUTER_QUARTILES)
    return [Fence.around(name, *quartiles[name]) for name in columns]


def fit_fences_in_turn(df: DataFrame, columns: Sequence[str]) -> list[Fence]:
    """Fit each column's bounds on the rows within all previous bounds, in one pass per column."""
    fences: list[Fence] = []
    for name in columns:
        fences += fit_fences(df, [name])
        df = df.filter(fences[-1].passed())
    return fences


def fit_fences_approx(df: DataFrame, columns: Sequence[str]) -> list[Fence]:
    """Fit outlier bounds from approximate quartiles, always in a single pass."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {"q": F.percentile_approx(name, list(_OUTER_QUARTILES), SKETCH_ACCURACY)}

    quartile_rows = collect_records(
        aggregate_per_column(nullify_non_finite(df, columns), columns, build_aggs)
    )
    return [
        Fence.around(row["field"], *(row["q"] or (None, None))) for row in quartile_rows
    ]


OUTLIER_METHODS = {
    "sequential": fit_fences_in_turn,
    "single_pass": fit_fences,
    "approximate": fit_fences_approx,
}


def flag_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Add ``failed_fields`` in alphabetical order, and ``kept``, which is true if none failed."""
    failed_fields = labels({fence.field: ~fence.passed() for fence in sorted(fences)})
    return df.withColumn("failed_fields", failed_fields).withColumn(
        "kept", F.size("failed_fields") == 0
    )


def count_outliers(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return each column's outlier bounds, value count and outlier count."""
    fences_by_field = {fence.field: fence for fence in fences}

    def build_aggs(name: str) -> dict[str, Column]:
        fence = fences_by_field[name]
        value_count = F.count(finite(name))
        bounds = {
            attr: F.lit(getattr(fence, attr)).cast("double")
            for attr in Fence._fields[1:]
        }
        return {
            "value_count": value_count,
            **bounds,
            "outliers": value_count - F.count_if(fence.passed()),
        }

    return aggregate_per_column(df, list(fences_by_field), build_aggs)


def first_failed_filter(filters: Sequence[Column]) -> Column:
    """Return the index of the first filter a row fails, or ``len(filters)`` if it passes all."""
    return first_match(
        {i: ~condition for i, condition in enumerate(filters)}, len(filters)
    )


def count_filter_funnel(df: DataFrame, filters: Sequence[Column]) -> list[int]:
    """Count the input rows of each filter in a chain, followed by the rows that pass them all."""
    counts = collect_records(
        df.groupBy(first_failed_filter(filters).alias("stop")).count()
    )
    return [
        sum(row["count"] for row in counts if row["stop"] >= step)
        for step in range(len(filters) + 1)
    ]


@dataclass(frozen=True)
class CleaningRules:
    """Which columns to clean, and how. ``outliers`` is a key of ``OUTLIER_METHODS``."""

    key: str
    numeric: Sequence[str]
    text: Sequence[str]
    constants: Mapping[str, str] = field(default_factory=dict)
    business_rules: Mapping[str, RangeRule] = field(default_factory=dict)
    outliers: str = "sequential"


class CleaningStep(NamedTuple):
    """Row and missing-cell counts before and after a step, and the cumulative percent removed."""

    step_no: int
    step_name: str
    rows_before: int
    rows_after: int
    missing_before: int
    missing_after: int
    removed_pct: float


@dataclass(frozen=True)
class FittedCleaner:
    """Cleaning rules fitted to a table: fill values, outlier bounds and deduplicated rows."""

    rules: CleaningRules
    fill_values: FillValues
    fences: list[Fence]
    distinct_rows: DataFrame

    def _filters(self) -> dict[str, Column]:
        outlier_filters = {
            f"outliers_{fence.field}": fence.passed() for fence in self.fences
        }
        return outlier_filters | {
            name: rule.met() for name, rule in self.rules.business_rules.items()
        }

    def rows(self) -> DataFrame:
        """Return the cleaned rows."""
        valid_df = self.distinct_rows.filter(all_of(self._filters().values()))
        return valid_df.drop("copies", "filled_cells")

    def steps(self) -> list[CleaningStep]:
        """Compute statistics for every cleaning step in a single pass over the distinct rows."""
        filters = self._filters()
        missing_count = missing_cells(self.distinct_rows, self.rules.numeric)
        first_failed = first_failed_filter(list(filters.values())).alias("stop")
        groups = collect_records(
            self.distinct_rows.groupBy(first_failed).agg(
                F.sum("copies").alias("raw_rows"),
                F.sum("filled_cells").alias("raw_missing"),
                F.sum(missing_count * F.col("copies")).alias("unfilled"),
                F.count("*").alias("rows"),
                F.sum(missing_count).alias("missing"),
            )
        )

        def sum_counts(*count_cols: str, filters_passed: int = 0) -> list[int]:
            return [
                sum(g[name] for g in groups if g["stop"] >= filters_passed)
                for name in count_cols
            ]

        counts_after = {"fill_missing": sum_counts("raw_rows", "unfilled")}
        for filters_passed, name in enumerate(["drop_duplicates", *filters]):
            counts_after[name] = sum_counts(
                "rows", "missing", filters_passed=filters_passed
            )

        steps = []
        rows_before, missing_before = sum_counts("raw_rows", "raw_missing")
        raw_rows = rows_before
        for step_no, (name, (rows_after, missing_after)) in enumerate(
            counts_after.items(), start=1
        ):
            removed_pct = 100 * (raw_rows - rows_after) / raw_rows if raw_rows else 0.0
            steps.append(
                CleaningStep(
                    step_no,
                    name,
                    rows_before,
                    rows_after,
                    missing_before,
                    missing_after,
                    removed_pct,
                )
            )
            rows_before = rows_after
            missing_before = missing_after
        return steps


def fit_cleaning(df: DataFrame, rules: CleaningRules) -> FittedCleaner:
    """Fit a cleaner to ``df`` that imputes, deduplicates, and filters by outlier bounds and rules.

    Deduplication is the only shuffle of rows. Its result is materialized because fitting each
    column's outlier bounds takes another pass over it.
    """
    fill_values = fit_fill_values(df, rules.numeric, rules.text, rules.constants)
    columns = [name for name in df.columns if name in (*rules.numeric, *rules.text)]
    filled_cells = F.sum("filled_cells").alias("filled_cells")
    deduplicated = deduplicate_with_counts(
        fill_values.apply(df), columns, rules.key, filled_cells
    )
    distinct_rows = materialize_parquet(deduplicated)
    return FittedCleaner(
        rules,
        fill_values,
        OUTLIER_METHODS[rules.outliers](distinct_rows, rules.numeric),
        distinct_rows,
    )
