"""Read-only data profiling and validation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import union_all
from forecourt.operators import profiling
from forecourt.operators.profiling import RangeRule
from forecourt.sources.catalog import read_table

# Expected ranges for raw listings. Violations are warnings only; rows are not dropped.
RANGE_RULES = {
    "price_positive": RangeRule("price_usd", lambda price: price > 0),
    "year_min": RangeRule("make_year", lambda year: year >= cars.EARLIEST_YEAR),
    "year_max": RangeRule("make_year", lambda year: year <= cars.CURRENT_YEAR),
    "accidents_non_negative": RangeRule("accidents_reported", lambda count: count >= 0),
}


def range_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw listings that violate each range rule."""
    return profiling.count_rule_violations(
        read_table(spark, data_dir, "listings"), RANGE_RULES
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing column's kind (numeric or categorical) and missing value statistics."""
    return profiling.profile_missing_values(
        read_table(spark, data_dir, "listings"), cars.LISTING_FIELDS
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric listing column."""
    return profiling.describe_numeric_columns(
        read_table(spark, data_dir, "listings"), cars.NUMERIC_FIELDS
    )


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each categorical column's distinct count, first ten distinct values and mode."""
    listings_df = read_table(spark, data_dir, "listings")
    return profiling.describe_categorical_columns(
        listings_df, cars.TEXT_FIELDS, order="listing_id"
    )


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the listings in a single pass, using approximate distinct counts and quartiles."""
    return profiling.compute_approx_profile(
        read_table(spark, data_dir, "listings"), cars.LISTING_FIELDS
    )


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the listings from 0 to 100 on missing values and duplicates, and list any issues."""
    return profiling.assess_quality(
        read_table(spark, data_dir, "listings"), cars.LISTING_FIELDS
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, non-finite counts and value ranges for stored and incoming features."""

    def describe_source(source: str) -> DataFrame:
        stats_df = profiling.describe_features(
            read_table(spark, data_dir, source), cars.FEATURES
        )
        return stats_df.select(F.lit(source).alias("source"), "*")

    return union_all(map(describe_source, ("car_features", "feature_updates")))
