"""Jobs that clean the raw listings, as individual steps or as a full pipeline."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.frames import Record, create_local_df
from forecourt.functions.columns import all_of
from forecourt.operators import cleaning
from forecourt.operators.profiling import RangeRule
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import read_table
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table

LISTING_CLEANING = cleaning.CleaningRules(
    key="listing_id",
    numeric=cars.NUMERIC_FIELDS,
    text=cars.TEXT_FIELDS,
    constants={"service_history": "None"},
    business_rules={
        "rule_price": RangeRule("price_usd", lambda price: price >= 0),
        "rule_year": RangeRule(
            "make_year",
            lambda year: year.between(cars.EARLIEST_YEAR, cars.CURRENT_YEAR),
        ),
        "rule_accidents": RangeRule("accidents_reported", lambda count: count >= 0),
    },
)


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the listings with a constant, the median or the mode."""
    listings = read_table(spark, data_dir, "listings")
    rules = LISTING_CLEANING
    fill_values = cleaning.fit_fill_values(
        listings, rules.numeric, rules.text, rules.constants
    )
    return fill_values.apply(listings).drop("ingested_at")


def drop_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by content, returning each group's lowest ID and row count."""
    listings = read_table(spark, data_dir, "listings")
    return cleaning.deduplicate_with_counts(listings, cars.LISTING_FIELDS, "listing_id")


def outlier_report_sequential(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove outliers field by field, write the remaining rows and report removals per field."""
    listings = read_table(spark, data_dir, "listings")
    outlier_bounds = cleaning.fit_fences_in_turn(listings, cars.NUMERIC_FIELDS)
    filters = [bounds.passed() for bounds in outlier_bounds]
    output_table = Table(
        spark, f"{resolve_output_dir(spark, 'outliers', out_dir)}/surviving_listings"
    )
    row_counts, _ = run_concurrently(
        spark,
        lambda: cleaning.count_filter_funnel(listings, filters),
        lambda: output_table.replace(listings.filter(all_of(filters))),
    )
    steps = [
        (i + 1, field, row_counts[i], *bounds, row_counts[i] - row_counts[i + 1])
        for i, (field, *bounds) in enumerate(outlier_bounds)
    ]
    return create_local_df(
        spark,
        steps,
        "step_no int, field string, rows_before long, q1 double, q3 double, "
        "lower_bound double, upper_bound double, removed long",
    )


def outlier_filter_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier listings using IQR bounds that are independent of field order."""
    listings = read_table(spark, data_dir, "listings")
    flagged_df = cleaning.flag_outliers(
        listings, cleaning.fit_fences(listings, cars.NUMERIC_FIELDS)
    )
    return flagged_df.select("listing_id", "failed_fields", "kept")


def outlier_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR bounds from approximate quartiles, with exact counts of rows outside them."""
    listings = read_table(spark, data_dir, "listings")
    outlier_bounds = cleaning.fit_fences_approx(listings, cars.NUMERIC_FIELDS)
    return cleaning.count_outliers(listings, outlier_bounds)


def describe_cleaning(cleaner: cleaning.FittedCleaner) -> Record:
    """Build the cleaning report: fill values, outlier bounds and rows removed per step."""
    return {
        "fill_values": asdict(cleaner.fill_values),
        "bounds": [bounds._asdict() for bounds in cleaner.fences],
        "steps": [step._asdict() for step in cleaner.steps()],
    }


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    outliers: str = "sequential",
    source: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Impute missing values, deduplicate, remove outliers and apply the business rules.

    Writes the cleaned table and a report. ``outliers`` also accepts 'single_pass' or
    'approximate', which need fewer scans. Listings are read from ``source`` if given.
    """
    output_path = resolve_output_dir(spark, "clean", out_dir)
    output_table = Table(spark, f"{output_path}/clean_listings")
    rules = replace(LISTING_CLEANING, outliers=outliers)
    listings = read_table(spark, data_dir, "listings", source_format, source)
    cleaner = cleaning.fit_cleaning(listings, rules)
    _, report = run_concurrently(
        spark,
        lambda: output_table.replace(cleaner.rows()),
        lambda: describe_cleaning(cleaner),
    )
    Journal(spark, f"{output_path}/report").append(report)
    return output_table.read()


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and missing-value counts before and after each step of ``clean_listings``."""
    cleaner = cleaning.fit_cleaning(
        read_table(spark, data_dir, "listings"), LISTING_CLEANING
    )
    return create_local_df(
        spark,
        cleaner.steps(),
        "step_no int, step_name string, rows_before long, rows_after long, "
        "missing_before long, missing_after long, removed_pct double",
    )
