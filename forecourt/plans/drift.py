"""Jobs that detect data drift and model performance drift against the reference dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.functions.clock import utc_date
from forecourt.operators import drift
from forecourt.operators.evaluation import compute_finite_residuals
from forecourt.sources.catalog import read_table

CAR_DRIFT = drift.DriftSuite(
    continuous=("mileage_kmpl", "engine_cc", "car_age", cars.LABEL),
    categorical=("owner_count", "service_history_encoded"),
    binary=("has_accident", *cars.ONE_HOT_FEATURES),
)


def monitored_side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    """Read the monitored cars for the given ``side``, either 'reference' or 'current'."""
    return read_table(spark, data_dir, "monitored_cars").filter(F.col("side") == side)


def _read_reference_and_current(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    monitored_df = read_table(spark, data_dir, "monitored_cars")
    return [
        monitored_df.filter(F.col("side") == side) for side in ("reference", "current")
    ]


def drift_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test continuous columns for drift with the exact two-sample Kolmogorov-Smirnov statistic."""
    features = CAR_DRIFT.continuous
    counts = (
        drift.numeric_value_counts(df, features)
        for df in _read_reference_and_current(spark, data_dir)
    )
    return drift.ks_test(*counts, features)


def drift_continuous_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily KS distance from the reference for high-cardinality columns."""
    reference_df, current_df = _read_reference_and_current(spark, data_dir)
    dated_df = current_df.withColumn("observed_date", utc_date("observed_at"))
    features = [*CAR_DRIFT.continuous, cars.SERVED_PRICE]
    return drift.approx_ks_distance(reference_df, dated_df, features, ["observed_date"])


def drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical column for drift with a chi-square test."""
    features = CAR_DRIFT.categorical
    counts = (
        drift.value_counts(df, features)
        for df in _read_reference_and_current(spark, data_dir)
    )
    results_df = drift.chi_square_test(*counts, features).drop("unseen_count")
    return results_df.withColumn("categories", F.col("categories").cast("int"))


def drift_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each binary column for drift with a two-proportion z-test."""
    features = CAR_DRIFT.binary
    counts = (
        drift.binary_value_counts(df, features)
        for df in _read_reference_and_current(spark, data_dir)
    )
    return drift.proportion_test(*counts, features)


def compare_served_errors(reference_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute reference and current error metrics for served predictions, with their deltas."""
    residuals = (
        compute_finite_residuals(df, cars.LABEL, cars.SERVED_PRICE)
        for df in (reference_df, current_df)
    )
    return drift.compare_performance(*residuals, cars.ERROR_METRICS)


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current and reference error metrics, with a 10% tolerance per metric."""
    return compare_served_errors(*_read_reference_and_current(spark, data_dir))


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the categorical fields of submitted cars for training-serving skew."""
    dfs = (read_table(spark, data_dir, table) for table in ("listings", "batch_cars"))
    counts = (drift.value_counts(df, cars.TEXT_FIELDS) for df in dfs)
    return drift.chi_square_test(*counts, cars.TEXT_FIELDS).withColumnsRenamed(
        {
            "feature": "field",
            "reference_count": "listing_count",
            "current_count": "request_count",
        }
    )
