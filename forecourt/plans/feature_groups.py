"""Jobs that build and upsert the feature group and export its train/test splits."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import Record, collect_single_record, collect_records
from forecourt.functions.columns import alias_columns
from forecourt.functions.features import base_features
from forecourt.functions.numeric import finite
from forecourt.functions.splits import TEST_FRACTION, hashed_fold, key_fold, split_name
from forecourt.operators import encoding, profiling
from forecourt.operators.cleaning import fit_cleaning
from forecourt.operators.design import Design
from forecourt.operators.moments import Moments
from forecourt.operators.ordering import add_row_numbers
from forecourt.operators.selection import SelectionResult, select_features
from forecourt.plans.cleaning import LISTING_CLEANING, describe_cleaning
from forecourt.plans.features import derive_features, describe_derived
from forecourt.plans.profiling import RANGE_RULES
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import EmptySourceError, read_table
from forecourt.sources.feature_store import MIN_FEATURES, FeatureGroup, FeatureView
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table

log = logging.getLogger(__name__)

GROUP_NAME = "car_features"
CAR_VIEW = FeatureView("car_id", "event_ts", cars.LABEL, cars.FEATURES)
# Recommend a review when the percentage of candidate features dropped is outside this range.
EXPECTED_REDUCTION_PCT_RANGE = (10, 70)


def _validate(listings: DataFrame) -> list[Record]:
    """Raise if the source is empty, and log a warning for each violated range rule."""
    results = collect_records(profiling.count_rule_violations(listings, RANGE_RULES))
    if not results[0]["row_count"]:
        raise EmptySourceError("there are no listings to build features from")
    for result in results:
        if not result["passed"]:
            log.warning(
                "%d listings break the rule %s",
                result["violations"],
                result["rule_name"],
            )
    return results


def assess_group(quality: Record, selection: SelectionResult) -> Record:
    """Return the quality metrics, warnings and recommendations for a built feature group."""
    low_score = quality["quality_score"] < profiling.MIN_QUALITY_SCORE
    warnings = {
        "few_rows": quality["row_count"] < profiling.MIN_ROWS,
        "few_features": len(selection.features) < MIN_FEATURES,
        "low_quality_score": low_score,
    }
    min_pct, max_pct = EXPECTED_REDUCTION_PCT_RANGE
    recommendations = {
        "Fill the missing values that remain.": quality["missing_cells"] > 0,
        "Some cars are equal in all selected features.": quality["duplicate_rows"] > 0,
        "Most candidates were dropped: check the selection.": selection.reduction_pct
        > max_pct,
        "Few candidates were dropped: try a stricter selection.": selection.reduction_pct
        < min_pct,
        "The quality score is low: check the cleaning.": low_score,
    }
    return {
        "quality": quality,
        "warnings": [name for name, applies in warnings.items() if applies],
        "recommendations": [
            text for text, applies in recommendations.items() if applies
        ],
    }


class _PreparedListings(NamedTuple):
    """Cleaned listings with surrogate keys, their one-hot mapping and the preparation report."""

    rows: DataFrame
    indicators: dict[str, tuple[str, str]]
    raw_rows: int
    report: Record


def _prepare_listings(listings: DataFrame, vocabulary: Table) -> _PreparedListings:
    """Validate and clean the listings, assign surrogate keys and write the category vocabulary."""
    rule_results, cleaner = run_concurrently(
        listings.sparkSession,
        lambda: _validate(listings),
        lambda: fit_cleaning(listings, LISTING_CLEANING),
    )
    cleaned_df = cleaner.rows()
    keyed_df, _, cleaning_report, derived_report = run_concurrently(
        listings.sparkSession,
        lambda: add_row_numbers(cleaned_df, [], ["listing_id"], CAR_VIEW.key),
        lambda: vocabulary.replace(
            encoding.fit_vocabulary(cleaned_df, cars.ONE_HOT_FIELDS)
        ),
        lambda: describe_cleaning(cleaner),
        lambda: describe_derived(derive_features(cleaned_df)),
    )
    indicators = encoding.get_indicator_mapping(vocabulary.read(), cars.ONE_HOT_FIELDS)
    report = {
        "range_rules": rule_results,
        "cleaning": cleaning_report,
        "derived": derived_report,
    }
    return _PreparedListings(keyed_df, indicators, rule_results[0]["row_count"], report)


def _build_report(
    prepared: _PreparedListings,
    moments: Moments,
    selection: SelectionResult,
    view: FeatureView,
    written: DataFrame,
) -> Record:
    """Build the lineage and quality report stored with the feature group."""
    final_column_count = len(selection.features) + 1
    quality = collect_single_record(
        profiling.assess_quality(written, view.model_columns, final_column_count)
    )
    shapes = {
        "raw": (prepared.raw_rows, len(cars.LISTING_FIELDS)),
        "cleaned": (moments.count, len(cars.LISTING_FIELDS)),
        "engineered": (moments.count, len(moments.columns)),
        "final": (moments.count, final_column_count),
    }
    return {
        **prepared.report,
        "stages": {name: {"rows": n, "columns": k} for name, (n, k) in shapes.items()},
        "indicators": prepared.indicators,
        "distributions": {name: moments.describe(name) for name in moments.columns},
        "selection": selection.report(),
        **assess_group(quality, selection),
    }


def publish_feature_group(
    listings: DataFrame, group: FeatureGroup, method: str, now: datetime
) -> None:
    """Validate and clean the listings, then engineer, select and publish features.

    Does nothing if this version of the feature group already exists.
    """
    if group.exists():
        log.info("feature group %s already has version %d", group.name, group.version)
        return
    prepared = _prepare_listings(
        listings, Table(listings.sparkSession, f"{group.path}/vocabulary")
    )
    derived_columns = base_features(cars.LISTING_SERVICE_LEVELS)
    candidates = Design([*derived_columns, *prepared.indicators], prepared.indicators)
    features_df = prepared.rows.withColumns(
        {CAR_VIEW.event_time: F.lit(now), **derived_columns}
    )

    moments = candidates.moments(
        candidates.encode(features_df), cars.LABEL, key_fold(CAR_VIEW.key)
    )
    selection = select_features(moments, candidates.features, cars.LABEL, method)
    if not selection.features:
        raise ValueError(f"selection by {method} leaves no features")

    selected_design = candidates.only(selection.features)
    view = replace(
        CAR_VIEW,
        features=selected_design.features,
        indicators=selected_design.indicators,
    )
    report_fn = partial(_build_report, prepared, moments.train(), selection, view)
    group.publish(
        selected_design.encode(features_df).select("listing_id", *view.columns),
        view,
        report_fn,
    )
    for warning in group.metadata()["details"]["warnings"]:
        log.warning(
            "feature group %s version %d: %s", group.name, group.version, warning
        )


def build_feature_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    method: str = "elimination",
    name: str = GROUP_NAME,
    version: int = 1,
    now: datetime = cars.NOW,
    source: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Build and publish a versioned group of selected features from the raw listings.

    ``method`` is 'elimination', 'correlation' or 'combined'. Fill values, vocabulary, selection
    results and a report are stored with the group; an existing version is not overwritten.
    Listings are read from ``source`` if given.
    """
    group = FeatureGroup(
        spark, resolve_output_dir(spark, "feature-store", out_dir), name, version
    )
    listings = read_table(spark, data_dir, "listings", source_format, source)
    publish_feature_group(listings, group, method, now)
    view = group.view()
    return group.read().select(
        "listing_id",
        view.key,
        view.label,
        F.lit(list(view.features)).alias("feature_names"),
        view.design.values().alias("feature_values"),
    )


def apply_feature_updates(
    spark: SparkSession, data_dir: str, store_path: str
) -> FeatureGroup:
    """Upsert pending updates into the feature store's copy of ``car_features`` and return it."""
    group = FeatureGroup(spark, store_path, GROUP_NAME)
    group.publish(read_table(spark, data_dir, "car_features"), CAR_VIEW)
    # Read with the file's own schema so that type mismatches are rejected rather than coerced.
    group.upsert(spark.read.parquet(f"{data_dir}/feature_updates.parquet"))
    return group


def upsert_feature_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert pending updates into the feature group, keeping the latest record per car."""
    group = apply_feature_updates(
        spark, data_dir, resolve_output_dir(spark, "feature-store", out_dir)
    )
    return group.read().select(*CAR_VIEW.columns, "action")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = cars.SEED,
) -> DataFrame:
    """Split the feature group deterministically into a test set and five training folds.

    Writes both splits without the key and event time columns, plus label statistics per split.
    """
    output_path = resolve_output_dir(spark, "split", out_dir)
    view = CAR_VIEW
    features_df = read_table(spark, data_dir, "car_features")
    view.check_ready(features_df)
    fold = hashed_fold([view.key], seed, test_share)
    features_df = features_df.withColumns({"split": split_name(fold), "fold": fold})

    def write_split(split: str) -> None:
        split_df = features_df.filter(F.col("split") == split).select(
            *view.model_columns
        )
        Table(spark, f"{output_path}/{split}").replace(
            split_df, metadata={"features": view.features, "label": view.label}
        )

    label = finite(view.label)
    aggregations = {
        "rows": F.count("*"),
        "mean": F.avg(label),
        "std": F.stddev_samp(label),
    }
    aggregations |= {"min": F.min(label), "max": F.max(label)}
    label_stats, *_ = run_concurrently(
        spark,
        lambda: collect_records(
            features_df.groupBy("split").agg(*alias_columns(aggregations))
        ),
        lambda: write_split("train"),
        lambda: write_split("test"),
    )
    Journal(spark, f"{output_path}/report").append(
        {row.pop("split"): row for row in label_stats}
    )
    return features_df.select(view.key, "split", "fold", view.label)
