"""Jobs that evaluate served predictions against actual prices."""

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.operators import evaluation
from forecourt.sources.catalog import read_table

_MODEL_KEYS = ["model_id"]
_MODEL_SIDE_KEYS = ["model_id", "side"]


def _load_served_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    monitored_df = read_table(spark, data_dir, "monitored_cars")
    passthrough_columns = ["obs_id", *_MODEL_SIDE_KEYS]
    return evaluation.compute_finite_residuals(
        monitored_df, cars.LABEL, cars.SERVED_PRICE, passthrough_columns
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for served predictions, grouped by ``model_id`` and ``side``."""
    metrics = evaluation.compute_error_metrics(
        _load_served_residuals(spark, data_dir), _MODEL_SIDE_KEYS
    )
    return metrics.drop("mean_error", "max_abs_error")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted price distributions, and check residuals for bias and skew."""
    return evaluation.compute_diagnostics(
        _load_served_residuals(spark, data_dir), _MODEL_SIDE_KEYS
    )


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = evaluation.HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each model's residuals."""
    return evaluation.compute_residual_histogram(
        _load_served_residuals(spark, data_dir), _MODEL_KEYS, bins
    )


def residual_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's residuals by quartiles, whiskers and outliers."""
    return evaluation.compute_box_plot_stats(
        _load_served_residuals(spark, data_dir), _MODEL_KEYS
    )


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each model's residuals."""
    return evaluation.compute_qq_points(
        _load_served_residuals(spark, data_dir), _MODEL_KEYS
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% prediction intervals for served prices and their empirical coverage."""
    intervals_df = evaluation.add_prediction_intervals(
        _load_served_residuals(spark, data_dir), _MODEL_KEYS
    )
    return intervals_df.select(
        "obs_id", "model_id", "lower_bound", "upper_bound", "covered", "coverage"
    )
