"""Two-sample drift tests comparing current data with reference data.

The tests operate on value counts (``feature``, ``value``, ``n``), so the rows are scanned once
and only their distinct values are shuffled. With ``by``, each group of the current counts is
tested against the same reference, without replicating the reference per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.frames import create_local_df, materialize, union_all
from forecourt.functions.columns import bisect_array, holds
from forecourt.functions.distributions import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from forecourt.functions.numeric import nullify_non_finite
from forecourt.functions.verdicts import ALPHA, exceeds_tolerance, is_degraded
from forecourt.operators.evaluation import error_metric_exprs
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import add_running_totals
from forecourt.operators.profiling import cells, aggregate_per_column

# Smaller p-values are beyond the precision of the tests and are reported as 0.
MIN_P_VALUE = 1e-12
# These settings bound the error at 0.002 per sketched CDF and 0.004 for the KS distance.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 1000
# An association below this threshold is treated as floating-point noise.
_EPSILON = 1e-14

_COUNT_COLUMNS = ("reference_count", "current_count")
_SHARE_COLUMNS = ("reference_share", "current_share")
_RESULT_COLUMNS = ("statistic", "p_value", "drifted")


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null value in columns of the same type."""
    grouped = cells(df, columns, by).groupBy(
        *by, F.col("field").alias("feature"), "value"
    )
    return grouped.agg(F.count("*").alias("n"))


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` for the finite values of numeric columns, cast to double."""
    return value_counts(nullify_non_finite(df, columns), columns, by)


def binary_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``numeric_value_counts`` for 0/1 columns from simple counts. Non-zero counts as 1."""

    def agg_exprs(name: str) -> dict[str, Column]:
        return {
            "present": F.count(name),
            "ones": F.count_if(F.col(name).cast("boolean")),
        }

    totals_df = aggregate_per_column(df, columns, agg_exprs, "feature", by)
    unpivot_expr = F.expr("stack(2, 0D, present - ones, 1D, ones) AS (value, n)")
    return totals_df.select(*by, "feature", unpivot_expr).filter("n > 0")


def _build_test_results(
    features: Sequence[str],
    summaries: Sequence[DataFrame],
    statistic: Column,
    tail_prob: Column,
) -> DataFrame:
    """Join the per-feature summaries and flag drift; the test is skipped if a sample is empty."""
    results_df = create_local_df(
        summaries[0].sparkSession, [(name,) for name in features], "feature string"
    )
    for summary_df in summaries:
        results_df = results_df.join(summary_df, "feature", "left")
    is_testable = (F.col("reference_count") > 0) & (F.col("current_count") > 0)
    p_value = F.col("p_value")
    return (
        results_df.fillna(0, list(_COUNT_COLUMNS))
        .withColumn("statistic", F.when(is_testable, statistic))
        .withColumn("p_value", tail_prob)
        .withColumn("p_value", F.when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value))
        .withColumn("drifted", holds(p_value < ALPHA))
    )


def build_cumulative_count_pages(counts_df: DataFrame) -> DataFrame:
    """Build a paged lookup table of each feature's sorted values and cumulative counts.

    The page count and page size are roughly equal. ``upto`` starts with the total count of all
    earlier pages, so ``upto[i]`` is the number of rows with a value below ``values[i]``.
    """
    with_ones_df = counts_df.withColumn("one", F.lit(1))
    cumulative_df = add_running_totals(
        with_ones_df, ["feature"], ["value"], ["n", "one"]
    )
    page = F.floor((F.col("one_upto") - 1) / F.ceil(F.sqrt("one_total"))).cast("int")
    steps = F.sort_array(F.collect_list(F.struct("value", "n_upto"))).alias("steps")
    offset = F.min(F.col("n_upto") - F.col("n")).alias("before")
    pages = cumulative_df.groupBy("feature", page.alias("page"), "n_total").agg(
        steps, offset
    )
    cumulative_counts = F.concat(F.array("before"), "steps.n_upto").alias("upto")
    return pages.select(
        "feature",
        "page",
        "n_total",
        F.col("steps.value").alias("values"),
        cumulative_counts,
    )


def _join_reference_counts(counts_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the reference count, cumulative count and total for each value, without sorting rows."""
    value = F.col("value")
    page_mins = F.sort_array(F.collect_list(F.col("values")[0])).alias("lows")
    page = F.greatest(
        bisect_array("lows", lambda page_min: page_min <= value) - 1, F.lit(0)
    )
    # Safe to broadcast: one value per page, about the square root of the distinct value count.
    page_index_df = F.broadcast(pages.groupBy("feature").agg(page_mins))
    with_page_df = (
        counts_df.join(page_index_df, "feature", "left")
        .withColumn("page", page)
        .drop("lows")
    )
    joined_df = Lookup(pages).attach_to(with_page_df, ["feature", "page"])
    count_below = F.get(
        "upto", bisect_array("values", lambda ref_value: ref_value < value)
    )
    cumulative_count = F.get(
        "upto", bisect_array("values", lambda ref_value: ref_value <= value)
    )
    cumulative_df = joined_df.withColumns(
        {"r_upto": cumulative_count, "r_total": F.col("n_total")}
    )
    return cumulative_df.withColumn("r", F.col("r_upto") - count_below)


def ks_test(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    pages: DataFrame | None = None,
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per feature, using the exact distance.

    The CDF difference peaks at or just below a current value, so each group only needs the
    reference CDF at its own values. These are looked up in the output of
    ``build_cumulative_count_pages``. Pass precomputed ``pages`` to avoid re-sorting a fixed reference.
    """
    current = current.withColumnRenamed("n", "c")
    if by:
        pages = (
            materialize(build_cumulative_count_pages(reference))
            if pages is None
            else pages
        )
        cumulative_df = _join_reference_counts(
            add_running_totals(current, [*by, "feature"], ["value"], ["c"]), pages
        )
    else:
        joined_df = reference.withColumnRenamed("n", "r").join(
            current, ["feature", "value"], "full"
        )
        cumulative_df = add_running_totals(
            joined_df.fillna(0), ["feature"], ["value"], ["r", "c"]
        )
    diff_at_value = "abs(try_divide(r_upto, r_total) - try_divide(c_upto, c_total))"
    diff_below_value = (
        "abs(try_divide(r_upto - r, r_total) - try_divide(c_upto - c, c_total))"
    )
    summary_df = cumulative_df.groupBy(*by, "feature").agg(
        F.max("r_total").alias("reference_count"),
        F.max("c_total").alias("current_count"),
        F.max(F.greatest(F.expr(diff_at_value), F.expr(diff_below_value))).alias(
            "distance"
        ),
    )
    tail_prob = kolmogorov_tail(F.col("statistic"), *map(F.col, _COUNT_COLUMNS))
    results_df = _build_test_results(
        features, [summary_df], F.col("distance"), tail_prob
    )
    return results_df.select(*by, "feature", *_COUNT_COLUMNS, *_RESULT_COLUMNS)


def chi_square_test(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Pearson's chi-square test of homogeneity and count values unseen in the reference.

    For two samples of sizes R and C, with N = R + C and category counts r and c, the statistic
    is N (1 - N / (R C) * sum(r c / (r + c))). Only shared categories contribute to the sum, and
    no totals have to be joined back to the categories.
    """
    r, c = F.col("r"), F.col("n")
    reference_totals_df = reference.groupBy("feature").agg(
        F.sum("n").alias("reference_count"), F.count("*").alias("known")
    )
    comparison_df = (
        current.join(
            reference.withColumnRenamed("n", "r"), ["feature", "value"], "left"
        )
        .groupBy(*by, "feature")
        .agg(
            F.sum(c).alias("current_count"),
            F.count_if(r.isNull()).alias("new"),
            F.sum(F.when(r.isNull(), c)).alias("unseen"),
            F.sum(r.cast("double") * c / (r + c)).alias("overlap"),
        )
    )
    n, m = (F.col(name).cast("double") for name in _COUNT_COLUMNS)
    association = 1 - (n + m) / (n * m) * F.zeroifnull("overlap")
    statistic = F.when(association > _EPSILON, (n + m) * association).otherwise(0.0)
    num_categories = F.zeroifnull("known") + F.zeroifnull("new")
    tail_prob = chi_square_tail(F.col("statistic"), num_categories - 1)
    return _build_test_results(
        features, [reference_totals_df, comparison_df], statistic, tail_prob
    ).select(
        *by,
        "feature",
        *_COUNT_COLUMNS,
        F.zeroifnull("unseen").alias("unseen_count"),
        num_categories.alias("categories"),
        *_RESULT_COLUMNS,
    )


def proportion_test(
    reference: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a pooled two-proportion z-test on the proportion of non-zero values."""

    def compute_proportions(
        counts_df: DataFrame, prefix: str, keys: Sequence[str]
    ) -> DataFrame:
        nonzero_count = F.sum(F.when(F.col("value") != 0, F.col("n")).otherwise(0))
        return counts_df.groupBy(*keys, "feature").agg(
            F.sum("n").alias(f"{prefix}_count"),
            nonzero_count.alias(f"{prefix}_ones"),
            (nonzero_count / F.sum("n")).alias(f"{prefix}_share"),
        )

    n, m = map(F.col, _COUNT_COLUMNS)
    pooled = (F.col("reference_ones") + F.col("current_ones")) / (n + m)
    std_error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    z = F.zeroifnull(
        F.try_divide(F.col("current_share") - F.col("reference_share"), std_error)
    )
    summaries = [
        compute_proportions(reference, "reference", ()),
        compute_proportions(current, "current", by),
    ]
    results_df = _build_test_results(
        features, summaries, z, normal_two_sided_tail(F.col("statistic"))
    )
    return results_df.select(
        *by,
        "feature",
        *_COUNT_COLUMNS,
        "reference_share",
        "current_share",
        *_RESULT_COLUMNS,
    )


@dataclass(frozen=True)
class DriftSuite:
    """The monitored columns, grouped by the drift test that applies to them."""

    continuous: Sequence[str]
    categorical: Sequence[str]
    binary: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [*self.continuous, *self.categorical, *self.binary]

    def counts(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute the value counts that the tests require for one sample."""
        numeric_counts_df = numeric_value_counts(
            df, [*self.continuous, *self.categorical], by
        )
        return numeric_counts_df.unionByName(binary_value_counts(df, self.binary, by))

    def test(
        self,
        reference: DataFrame,
        current: DataFrame,
        by: Sequence[str] = (),
        pages: DataFrame | None = None,
    ) -> DataFrame:
        """Test each column for drift using the stored ``counts`` of both samples.

        The share columns are populated for binary features only and are null otherwise.
        """
        tests = {
            "binary": (proportion_test, self.binary),
            "categorical": (chi_square_test, self.categorical),
            "continuous": (partial(ks_test, pages=pages), self.continuous),
        }
        results = []
        for name, (run_test, features) in tests.items():
            feature_filter = F.col("feature").isin(*features)
            result_df = run_test(
                reference.filter(feature_filter),
                current.filter(feature_filter),
                features,
                by,
            )
            share_cols = [
                c if c in result_df.columns else F.lit(None).alias(c)
                for c in _SHARE_COLUMNS
            ]
            test_name = F.lit(name).alias("test_name")
            results.append(
                result_df.select(
                    *by,
                    "feature",
                    test_name,
                    *_COUNT_COLUMNS,
                    *share_cols,
                    *_RESULT_COLUMNS,
                )
            )
        return union_all(results)


def approx_ks_distance(
    reference: DataFrame, current: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate each group's Kolmogorov-Smirnov distance to within 0.004 from rows, not counts.

    Each sample is reduced to evenly spaced quantiles in one pass with bounded memory. Tied
    quantiles are accumulated in a single step, which keeps the estimate accurate under heavy ties.
    """
    probabilities = F.lit((np.arange(_SKETCH_POINTS) + 0.5) / _SKETCH_POINTS)

    def build_sketch(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
        def agg_exprs(name: str) -> dict[str, Column]:
            quantiles = F.percentile_approx(name, probabilities, _SKETCH_ACCURACY)
            return {f"{prefix}_count": F.count(name), f"{prefix}_points": quantiles}

        return aggregate_per_column(
            nullify_non_finite(df, features), features, agg_exprs, "feature", keys
        )

    # Safe to broadcast: one row per feature.
    sketches_df = build_sketch(current, "current", by).join(
        F.broadcast(build_sketch(reference, "reference", ())), "feature"
    )
    group_cols = [*by, "feature", *_COUNT_COLUMNS]
    points = F.posexplode_outer(F.concat("reference_points", "current_points"))
    step = F.when(F.col("pos") < _SKETCH_POINTS, 1).when(F.isnotnull("pos"), -1)
    running_diff = F.sum(step).over(Window.partitionBy(*group_cols).orderBy("col"))
    return (
        sketches_df.select(*group_cols, points)
        .withColumn("gap", F.abs(running_diff) / _SKETCH_POINTS)
        .groupBy(*group_cols)
        .agg(F.max("gap").alias("statistic"))
    )


def compare_performance(
    reference: DataFrame, current: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Compare error metrics of reference and current predictions and flag changes beyond tolerance."""
    metric_exprs = error_metric_exprs()

    def compute_metrics(residuals_df: DataFrame, value_col: str) -> DataFrame:
        return aggregate_per_column(
            residuals_df,
            metrics,
            lambda metric: {value_col: metric_exprs[metric]},
            "metric",
        )

    reference_value = F.col("reference_value")
    current_value = F.col("current_value")
    joined_df = compute_metrics(reference, "reference_value").join(
        compute_metrics(current, "current_value"), "metric"
    )
    return joined_df.withColumns(
        {
            "delta": current_value - reference_value,
            "failed": exceeds_tolerance(current_value, reference_value),
            "degraded": (F.col("metric") == "r2")
            & is_degraded(current_value - reference_value),
        }
    )
