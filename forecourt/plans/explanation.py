"""Jobs that explain the stored models' predictions for the cars in the feature group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.frames import ensure_min_partitions
from forecourt.operators import explanation
from forecourt.operators.linear import get_feature_columns
from forecourt.operators.moments import filter_complete_rows
from forecourt.session import resolve_output_dir
from forecourt.sources.catalog import read_table
from forecourt.sources.registry import get_latest_model
from forecourt.sources.tables import Table

PARTIAL_DEPENDENCE_FEATURES = ("fuel_type_electric", "car_age", "owner_count")


def _read_complete_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_rows(
        read_table(spark, data_dir, "car_features"), cars.FEATURES
    )


def row_contributions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, top: int = 5
) -> DataFrame:
    """Return each car's top feature contributions, and write all contributions to CSV."""
    model = get_latest_model(spark, data_dir)
    cars_df = ensure_min_partitions(_read_complete_cars(spark, data_dir))
    features = get_feature_columns(cars.FEATURES)
    contributions_df = explanation.compute_contributions(
        cars_df, model, features, "car_id"
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, 'explain', out_dir)}/contributions", "csv"
    )
    table.replace(contributions_df, metadata={"model_id": model.model_id})
    return explanation.get_top_contributions(cars_df, model, features, "car_id", top)


def contribution_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by their mean absolute contribution."""
    cars_df = _read_complete_cars(spark, data_dir)
    terms_df = read_table(spark, data_dir, "model_terms")
    return explanation.compute_mean_abs_contributions(cars_df, terms_df, cars.FEATURES)


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    varied: Sequence[str] = PARTIAL_DEPENDENCE_FEATURES,
) -> DataFrame:
    """Compute the partial dependence of predicted price on each integer feature in ``varied``."""
    model = get_latest_model(spark, data_dir)
    cars_df = _read_complete_cars(spark, data_dir)
    return explanation.compute_linear_partial_dependence(
        cars_df, model, get_feature_columns(cars.FEATURES), varied
    )
