"""Evaluate predictions: error metrics, residual diagnostics and prediction intervals.

The operators take the output of ``compute_finite_residuals`` and the columns to group by.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.frames import materialize
from forecourt.functions.columns import ColumnLike, column, holds, alias_columns
from forecourt.functions.numeric import deviation, is_finite, has_multiple_values
from forecourt.operators.cleaning import IQR_FACTOR
from forecourt.operators.joins import Lookup, join_summary
from forecourt.operators.quantiles import QUARTILES, compute_group_quantiles

HISTOGRAM_BINS = 30
# The half-width of a 95% interval in standard deviations.
INTERVAL_Z = 1.96
LOW_SKEW_THRESHOLD = 0.5


def compute_residuals(
    df: DataFrame,
    actual: ColumnLike,
    predicted: ColumnLike,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``actual``, ``predicted`` and their ``residual``, assuming both values are present."""
    pairs_df = df.select(
        *keep_cols, column(actual).alias("actual"), column(predicted).alias("predicted")
    )
    return pairs_df.withColumn("residual", F.col("actual") - F.col("predicted"))


def compute_finite_residuals(
    df: DataFrame,
    actual: ColumnLike,
    predicted: ColumnLike,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compute_residuals`` to the rows where both values are finite."""
    return compute_residuals(
        df.filter(is_finite(actual) & is_finite(predicted)),
        actual,
        predicted,
        keep_cols,
    )


def error_metric_exprs() -> dict[str, Column]:
    """Return aggregate expressions for error metrics. MAPE is a percentage and skips zero actuals."""
    residual = F.col("residual")
    mse = F.avg(residual * residual)
    relative_error = F.abs(F.try_divide(residual, "actual"))
    return {
        "row_count": F.count("*"),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(residual)),
        "residual_std": deviation(residual),
        "r2": F.when(
            has_multiple_values("actual"), 1 - F.try_divide(mse, F.var_pop("actual"))
        ),
        "mape": 100 * F.avg(relative_error),
        "mape_rows": F.count(relative_error),
        "mean_error": F.avg(F.col("predicted") - F.col("actual")),
        "max_abs_error": F.max(F.abs(residual)),
    }


def diagnostic_exprs() -> dict[str, Column]:
    """Return aggregate expressions for actuals, predictions, and residual bias and sample skewness."""
    n = F.count("*").cast("double")
    skew = F.when(
        (n > 2) & has_multiple_values("residual"),
        F.skewness("residual") * F.sqrt(n * (n - 1)) / (n - 2),
    )
    return {
        "row_count": F.count("*"),
        "actual_min": F.min("actual"),
        "actual_max": F.max("actual"),
        "actual_mean": F.avg("actual"),
        "actual_std": F.when(n > 1, deviation("actual", sample=True)),
        "pred_min": F.min("predicted"),
        "pred_max": F.max("predicted"),
        "pred_mean": F.avg("predicted"),
        "pred_std": deviation("predicted"),
        "residual_mean": F.avg("residual"),
        "residual_skew": skew,
        "low_skew": holds(F.abs(skew) < LOW_SKEW_THRESHOLD),
    }


def compute_error_metrics(residuals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``error_metric_exprs`` per group."""
    return residuals_df.groupBy(*by).agg(*alias_columns(error_metric_exprs()))


def compute_diagnostics(residuals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``diagnostic_exprs`` per group."""
    return residuals_df.groupBy(*by).agg(*alias_columns(diagnostic_exprs()))


def compute_residual_histogram(
    residuals_df: DataFrame, by: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals in equal-width bins over each group's range; the last bin is right-inclusive."""
    low = F.col("low")
    width = F.col("width")
    residual = F.col("residual")
    ranges_df = materialize(
        residuals_df.groupBy(*by).agg(
            F.min(residual).alias("low"),
            ((F.max(residual) - F.min(residual)) / bins).alias("width"),
        )
    )
    # Binary search over the bin edges matches the reported bounds exactly; division may not.
    binned_df = (
        Lookup(ranges_df).attach_to(residuals_df, by).withColumn("bin_no", F.lit(0))
    )
    for bit in reversed(range(bins.bit_length())):
        candidate_bin = F.col("bin_no") + (1 << bit)
        should_advance = (
            (width > 0)
            & (candidate_bin < bins)
            & (low + candidate_bin * width <= residual)
        )
        binned_df = binned_df.withColumn(
            "bin_no", F.when(should_advance, candidate_bin).otherwise(F.col("bin_no"))
        )
    counts_df = binned_df.groupBy(*by, "bin_no").count()
    all_bins = F.explode(F.sequence(F.lit(0), F.when(width > 0, bins - 1).otherwise(0)))
    return (
        ranges_df.withColumn("bin_no", all_bins)
        .join(counts_df, [*by, "bin_no"], "left")
        .select(
            *by,
            "bin_no",
            (low + F.col("bin_no") * width).alias("bin_low"),
            (low + (F.col("bin_no") + 1) * width).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("row_count"),
        )
    )


def compute_box_plot_stats(residuals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of each group's residuals."""
    quartile_cols = ["q1", "q2", "q3"]
    quartiles_df = compute_group_quantiles(
        residuals_df, by, "residual", QUARTILES
    ).select(
        *by,
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(quartile_cols)),
    )
    residual = F.col("residual")
    iqr_margin = IQR_FACTOR * (F.col("q3") - F.col("q1"))
    is_inlier = residual.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    return (
        join_summary(residuals_df, quartiles_df, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            *(F.first(name).alias(name) for name in quartile_cols),
            F.min(F.when(is_inlier, residual)).alias("whisker_low"),
            F.max(F.when(is_inlier, residual)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("outliers"),
        )
    )


def compute_qq_points(residuals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each group's residual percentiles 1 to 99 with the standard normal quantiles."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    normal_quantiles = F.lit(np.array([NormalDist().inv_cdf(p) for p in probabilities]))
    quantiles_df = compute_group_quantiles(residuals_df, by, "residual", probabilities)
    return quantiles_df.select(*by, F.posexplode("quantiles")).select(
        *by,
        (F.col("pos") + 1).alias("pct"),
        F.col("col").alias("residual_quantile"),
        normal_quantiles[F.col("pos")].alias("normal_quantile"),
    )


def add_prediction_intervals(
    residuals_df: DataFrame, by: Sequence[str], z: float = INTERVAL_Z
) -> DataFrame:
    """Add interval bounds from each group's residual stddev, a ``covered`` flag and the coverage rate."""
    lower = F.col("predicted") - F.col("margin")
    upper = F.col("predicted") + F.col("margin")
    is_covered = F.col("actual").between(lower, upper)
    margins_df = residuals_df.groupBy(*by).agg(
        (z * deviation("residual")).alias("margin")
    )
    coverage_df = (
        join_summary(residuals_df, margins_df, by)
        .groupBy(*by)
        .agg(
            F.first("margin").alias("margin"),
            F.avg(is_covered.cast("int")).alias("coverage"),
        )
    )
    interval_cols = alias_columns(
        {"lower_bound": lower, "upper_bound": upper, "covered": is_covered}
    )
    return join_summary(residuals_df, coverage_df, by).select(
        *residuals_df.columns, *interval_cols, "coverage"
    )
