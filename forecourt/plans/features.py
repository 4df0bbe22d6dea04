"""Jobs that derive, encode and scale features."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import Record, create_local_df, collect_single_record
from forecourt.functions import features
from forecourt.functions.clock import DAY
from forecourt.functions.columns import alias_columns
from forecourt.operators import encoding
from forecourt.session import resolve_output_dir
from forecourt.sources.catalog import read_table
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table


def derive_features(listings: DataFrame) -> DataFrame:
    """Compute the per-listing features that require no fitting."""
    age = features.car_age()
    accident_flag = features.has_accident()
    levels = cars.LISTING_SERVICE_LEVELS
    feature_columns = {
        "car_age": age,
        "has_accident": accident_flag,
        "service_history_encoded": features.service_level(levels),
        "service_unmapped": features.service_unmapped(levels),
        "accident_age_interaction": accident_flag * age,
        "age_group": features.age_group(age),
    }
    return listings.select("listing_id", *alias_columns(feature_columns))


def describe_derived(features_df: DataFrame) -> Record:
    """Summarize car age and count accident flags, service levels and unmapped histories."""

    def value_counts(name: str, values: range) -> Column:
        counts = {str(value): F.count_if(F.col(name) == value) for value in values}
        return F.struct(*alias_columns(counts)).alias(name)

    age_stats = {
        "min": F.min("car_age"),
        "max": F.max("car_age"),
        "mean": F.avg("car_age"),
    }
    return collect_single_record(
        features_df.agg(
            F.struct(*alias_columns(age_stats)).alias("car_age"),
            value_counts("has_accident", range(2)),
            value_counts(
                "service_history_encoded", range(len(cars.LISTING_SERVICE_LEVELS))
            ),
            F.count_if("service_unmapped").alias("service_unmapped"),
        )
    )


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive age, accident flag, service level, accident-age interaction and age group.

    Also writes a report of the feature distributions.
    """
    features_df = derive_features(read_table(spark, data_dir, "listings"))
    report = Journal(spark, f"{resolve_output_dir(spark, 'engineer', out_dir)}/report")
    report.append(describe_derived(features_df))
    return features_df


def onehot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the one-hot vocabulary: category order, baselines and sanitized names."""
    vocabulary = encoding.fit_vocabulary(
        read_table(spark, data_dir, "listings"), cars.ONE_HOT_FIELDS
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, 'onehot', out_dir)}/vocabulary")
        .replace(vocabulary)
        .read()
    )


def onehot_encode_new_listings(
    spark: SparkSession, data_dir: str, *, new_from: datetime = cars.NOW - 7 * DAY
) -> DataFrame:
    """One-hot encode new listings using earlier listings' categories, and flag unseen ones."""
    listings = read_table(spark, data_dir, "listings")
    fields = cars.ONE_HOT_FIELDS
    is_new = F.col("ingested_at") >= new_from
    categories = encoding.rank_categories(listings.filter(~is_new), fields)
    encoded = encoding.encode_one_hot(listings.filter(is_new), categories, fields)
    return encoded.select("listing_id", "indicators", "unseen_fields")


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit scaling parameters on the reference rows only, save them and standardize all rows."""
    monitored = read_table(spark, data_dir, "monitored_cars")
    scaling = encoding.fit_scaling(
        monitored.filter("side = 'reference'"), cars.FEATURES
    )
    scaling_table = Table(
        spark, f"{resolve_output_dir(spark, 'standardize', out_dir)}/scaling"
    )
    scaling_table.replace(
        create_local_df(spark, scaling, "feature string, mean double, deviation double")
    )
    return encoding.standardize(monitored, scaling).select(
        "obs_id", "side", *cars.FEATURES
    )
