"""Column profiling and data quality scoring."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import Action, observe_aggregates, create_local_df, materialize
from forecourt.functions.columns import (
    ColumnLike,
    column,
    holds,
    labels,
    lookup,
    alias_columns,
)
from forecourt.functions.numeric import (
    FLOATING_TYPES,
    finite,
    is_missing,
    missing_cells,
    nullify_non_finite,
    safe_ratio,
)
from forecourt.operators.ordering import get_top_n_per_group
from forecourt.operators.quantiles import QUARTILES, compute_column_quantiles

MAX_MISSING_RATIO = 0.1
MIN_QUALITY_SCORE = 80
MIN_ROWS = 100
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Name substrings that identify a feature as numerical rather than encoded.
NUMERICAL_NAME_PARTS = ("cc", "age", "owner", "accident")

_QUARTILE_NAMES = ("p25", "p50", "p75")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
    name_col: str = "field",
    group_by: Sequence[str] = (),
    during: Action | None = None,
) -> DataFrame:
    """Aggregate all columns in one pass and return one row per column, even for empty input.

    If ``during`` is given, run that action immediately and observe the aggregates during its scan.
    """
    if during and group_by:
        raise ValueError("groups can't be aggregated during an action")
    structs = [
        F.struct(F.lit(name).alias(name_col), *alias_columns(build_metrics(name)))
        for name in columns
    ]
    metrics = F.array(*structs).alias("rows")
    summary = (
        observe_aggregates(during, df, metrics)
        if during
        else df.groupBy(*group_by).agg(metrics)
    )
    return summary.select(*group_by, F.inline("rows"))


def cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``field`` and ``value`` rows, dropping null values."""
    pairs = [
        F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
        for name in columns
    ]
    return df.select(*id_columns, F.inline(F.array(*pairs))).filter("value IS NOT NULL")


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to their mode, breaking ties by the lowest value."""
    return F.min_by(value_col, F.struct(-F.col(count_col), value_col))


def _is_text(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "string"


@dataclass(frozen=True)
class RangeRule:
    """A validation rule for one numeric field. Missing values always fail."""

    field: str
    condition: Callable[[Column], Column]

    def met(self) -> Column:
        return holds(self.condition(finite(self.field)))


def count_rule_violations(
    df: DataFrame, rules: Mapping[str, RangeRule], during: Action | None = None
) -> DataFrame:
    """Count the violations of each rule and how many are caused by missing values.

    If a ``during`` action is given, such as a write, the counts are collected while it runs.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        # Avoid count_if, which makes Spark create an extra copy of each row the action processes.
        return {
            "row_count": F.count("*"),
            "violations": F.count(F.when(~rules[name].met(), 1)),
            "missing_values": F.count(F.when(is_missing(df, rules[name].field), 1)),
        }

    counts = aggregate_per_column(
        df, list(rules), build_metrics, "rule_name", during=during
    )
    return counts.withColumn("passed", F.col("violations") == 0)


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's kind and its count and percentage of missing values."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "kind": F.lit("categorical" if _is_text(df, name) else "numeric"),
            "row_count": F.count("*"),
            "missing_values": F.count_if(is_missing(df, name)),
        }

    return aggregate_per_column(df, columns, build_metrics).withColumns(
        {
            "missing_pct": safe_ratio(100.0 * F.col("missing_values"), "row_count"),
            "over_limit": safe_ratio("missing_values", "row_count") > MAX_MISSING_RATIO,
        }
    )


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each column's finite values."""
    quartiles = compute_column_quantiles(df, columns, QUARTILES)

    def build_metrics(name: str) -> dict[str, Column]:
        value = finite(name)
        quartile_literals = [
            F.lit(quartile).cast("double") for quartile in quartiles[name]
        ]
        return {
            "value_count": F.count(value),
            "mean_value": F.avg(value),
            "std_samp": F.stddev_samp(value),
            "min_value": F.min(value),
            **dict(zip(_QUARTILE_NAMES, quartile_literals, strict=True)),
            "max_value": F.max(value),
        }

    return aggregate_per_column(df, columns, build_metrics)


def describe_categorical_columns(
    df: DataFrame, columns: Sequence[str], order: str, max_values: int = 10
) -> DataFrame:
    """Return each string column's distinct count, mode and first ``max_values`` values by ``order``."""
    counts = materialize(
        cells(df, columns, [order])
        .groupBy("field", "value")
        .agg(F.count("*").alias("n"), F.min(order).alias("first_seen"))
    )
    stats = counts.groupBy("field").agg(
        F.count("*").alias("distinct_values"),
        most_frequent("value", "n").alias("top_value"),
        F.max("n").alias("top_count"),
    )
    first_values = (
        get_top_n_per_group(
            counts, ["field"], ["first_seen", "value"], max_values, "place"
        )
        .groupBy("field")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("earliest"))
    )
    fields = create_local_df(
        df.sparkSession, [(name,) for name in columns], "field string"
    )
    return (
        fields.join(stats.join(first_values, "field"), "field", "left")
        .fillna(0)
        .select(
            "field",
            "distinct_values",
            F.coalesce("earliest.value", F.array()).alias("first_values"),
            "top_value",
            "top_count",
        )
    )


def compute_approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute approximate distinct counts and quartiles in one pass with fixed memory."""
    numeric_columns = [name for name in columns if not _is_text(df, name)]
    # Hash first because the HLL sketch rejects doubles and skips empty strings. Do it outside
    # the aggregate, whose arguments Spark evaluates in interpreted mode without codegen.
    hashes = {
        f"_{name}_hash": F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns
    }

    def build_metrics(name: str) -> dict[str, Column]:
        quartiles = F.lit(None).cast("array<double>")
        if name in numeric_columns:
            quartiles = F.percentile_approx(name, list(QUARTILES), SKETCH_ACCURACY)
        sketch = F.hll_sketch_agg(f"_{name}_hash", _HLL_BITS)
        return {
            "value_count": F.count(name),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
            **{label: quartiles[i] for i, label in enumerate(_QUARTILE_NAMES)},
        }

    return aggregate_per_column(
        nullify_non_finite(df, numeric_columns).withColumns(hashes),
        columns,
        build_metrics,
    )


def value_type(spark_type: str) -> str:
    """Map a Spark type to its feature store type. Arrays and maps are not supported."""
    if spark_type in FLOATING_TYPES:
        return "float"
    if spark_type in ("tinyint", "smallint", "int", "bigint"):
        return "integer"
    if spark_type in ("boolean", "string"):
        return spark_type
    raise TypeError(f"a feature can't be of type {spark_type}")


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's type, invalid value counts, range and whether it is publishable."""
    types = {name: value_type(dtype) for name, dtype in df.select(*features).dtypes}
    zero = F.lit(0).cast("bigint")

    def build_metrics(name: str) -> dict[str, Column]:
        is_float = types[name] == "float"
        value = finite(name) if is_float else F.col(name).cast("double")
        return {
            "row_count": F.count("*"),
            "present": F.count(name),
            "nan_count": F.count_if(F.isnan(name)) if is_float else zero,
            "infinite_count": F.count_if(F.abs(name) == math.inf) if is_float else zero,
            "min_value": F.min(value),
            "max_value": F.max(value),
            "sum": F.sum(value),
        }

    valid_count = F.col("present") - F.col("nan_count") - F.col("infinite_count")
    is_numerical = F.col("feature").rlike("|".join(NUMERICAL_NAME_PARTS))
    return aggregate_per_column(df, features, build_metrics, "feature").select(
        "feature",
        lookup("feature", types).alias("value_type"),
        F.when(is_numerical, "numerical").otherwise("encoded").alias("name_group"),
        "row_count",
        (F.col("row_count") - F.col("present")).alias("null_count"),
        "nan_count",
        "infinite_count",
        "min_value",
        "max_value",
        F.try_divide("sum", valid_count).alias("mean_value"),
        (valid_count == F.col("row_count")).alias("publishable"),
    )


def quality_score(
    row_count: ColumnLike,
    missing_count: ColumnLike,
    duplicate_count: ColumnLike,
    num_columns: int,
) -> Column:
    """Compute a data quality score out of 100.

    Deduct 2 points per percent of missing cells (up to 30) and 3 points per percent of
    duplicate rows (up to 20).
    """
    missing_pct = safe_ratio(
        100.0 * column(missing_count), num_columns * column(row_count)
    )
    duplicate_pct = safe_ratio(100.0 * column(duplicate_count), row_count)
    return (
        100
        - F.least(2 * missing_pct, F.lit(30))
        - F.least(3 * duplicate_pct, F.lit(20))
    )


def assess_quality(
    df: DataFrame, columns: Sequence[str], num_columns: int | None = None
) -> DataFrame:
    """Return a one-row summary of missing cells, duplicate rows, quality score and issues.

    ``num_columns`` is the number of cells each row represents, by default ``len(columns)``.
    """
    occurrences = F.col("_copies")
    totals = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences * missing_cells(df, columns)).alias("missing_cells"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
        )
        .fillna(0)
    )
    score = quality_score(
        "row_count", "missing_cells", "duplicate_rows", num_columns or len(columns)
    )
    issues = {
        "few_rows": F.col("row_count") < MIN_ROWS,
        "missing_values": F.col("missing_cells") > 0,
        "duplicates": F.col("duplicate_rows") > 0,
        "low_score": score < MIN_QUALITY_SCORE,
    }
    return totals.withColumns({"quality_score": score, "issues": labels(issues)})
