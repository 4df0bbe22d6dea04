"""Jobs that validate submitted cars and score them with a saved model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import materialize
from forecourt.functions.columns import alias_columns
from forecourt.operators import scoring
from forecourt.operators.cleaning import fit_cleaning
from forecourt.operators.gates import ModelVersion
from forecourt.plans.cleaning import LISTING_CLEANING
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import read_table
from forecourt.sources.json_requests import MAX_BATCH_CARS, parse_requests
from forecourt.sources.registry import (
    MODEL_NAME,
    get_latest_model,
    get_latest_version,
    load_serving_model,
)
from forecourt.sources.tables import Table


def parse_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON requests into one typed row per car, and quarantine malformed requests."""
    parsed_df = materialize(
        parse_requests(read_table(spark, data_dir, "score_requests").distinct())
    )
    rejected_df = parsed_df.filter("rejection IS NOT NULL").drop(
        "batch_index", *cars.CAR_TYPES
    )
    Table(
        spark, f"{resolve_output_dir(spark, 'requests', out_dir)}/quarantine"
    ).replace(rejected_df)
    return parsed_df.filter("rejection IS NULL").select(
        "request_id", "batch_index", *cars.CAR_TYPES
    )


def validate_cars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted cars against the request limits, and warn about implausible values.

    Accepted and rejected cars are written to separate tables.
    """
    folder = resolve_output_dir(spark, "validate", out_dir)
    submitted_df = read_table(spark, data_dir, "batch_cars")
    validated_df = scoring.validate(submitted_df)
    accepted_df = validated_df.filter("valid").select(*submitted_df.columns, "warnings")
    rejected_df = validated_df.filter("NOT valid").select(
        *submitted_df.columns, "errors"
    )
    run_concurrently(
        spark,
        lambda: Table(spark, f"{folder}/accepted").replace(accepted_df),
        lambda: Table(spark, f"{folder}/rejected").replace(rejected_df),
    )
    return validated_df.select(
        "row_id", F.col("validation").alias("status"), "errors", "warnings"
    )


def write_scores(
    scored_df: DataFrame,
    folder: str,
    model_columns: Sequence[str] = ("model_id",),
    validated_df: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the scores table and the quarantine table of invalid cars; return the scores.

    Pass ``validated_df``, with one row per car, if ``scored_df`` has one row per car and model.
    """
    spark = scored_df.sparkSession
    scores_table = Table(spark, f"{folder}/scores")
    quarantine_table = Table(spark, f"{folder}/failed_cars")
    keys = ["row_id", "batch_id"]
    result_columns = ["status", "predicted_price", "confidence"]
    invalid_df = (scored_df if validated_df is None else validated_df).filter(
        "NOT valid"
    )
    run_concurrently(
        spark,
        lambda: scores_table.replace(
            scored_df.select(*keys, *result_columns, *model_columns)
        ),
        lambda: quarantine_table.replace(
            invalid_df.select(*keys, *cars.CAR_TYPES, "errors")
        ),
    )
    return scores_table.read()


def batch_score_cars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
    model_name: str = MODEL_NAME,
    pointer: str = "live",
) -> DataFrame:
    """Predict a price and confidence for each submitted car. Invalid cars do not fail the batch.

    Uses the latest model in ``price_models`` or, if ``registry`` is given, the model referenced
    by its 'live' or 'current' ``pointer``.
    """
    model = load_serving_model(spark, data_dir, registry, model_name, pointer)
    scored_df = scoring.score(read_table(spark, data_dir, "batch_cars"), *model)
    return write_scores(scored_df, resolve_output_dir(spark, "score", out_dir)).drop(
        "model_id"
    )


def align_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled model inputs for valid cars, in the feature order used during training."""
    model = get_latest_model(spark, data_dir)
    valid_df = read_table(spark, data_dir, "batch_cars").filter(
        scoring.is_within_limits()
    )
    model_id = F.lit(model.model_id).cast("bigint").alias("model_id")
    return valid_df.select(
        "row_id", model_id, scoring.model_inputs(model).alias("inputs")
    )


def _write_responses(
    indexed_df: DataFrame,
    keys: Sequence[str],
    first_index: Column,
    version: ModelVersion,
    folder: str,
) -> DataFrame:
    """Write the full responses as JSON Lines, and return them without the detail fields."""
    model_metadata = {
        "model_id": version.model.model_id,
        "model_name": version.name,
        "created_at": version.created_at,
        "feature_count": len(version.model.terms),
    }
    model_struct = F.struct(
        *alias_columns({name: F.lit(value) for name, value in model_metadata.items()})
    )
    responses_table = Table(indexed_df.sparkSession, f"{folder}/responses", "text")
    responses_table.replace(
        scoring.build_response_fragments(indexed_df, keys, first_index, model_struct)
    )
    return scoring.responses(indexed_df, keys, first_index)


def batch_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one nested response per submitted batch, and write it as a JSON document."""
    version = get_latest_version(spark, data_dir)
    scored_df = scoring.score(read_table(spark, data_dir, "batch_cars"), version.model)
    folder = resolve_output_dir(spark, "responses", out_dir)
    return _write_responses(
        scoring.add_batch_positions(scored_df), ["batch_id"], F.lit(0), version, folder
    )


def batch_response_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    page_size: int = MAX_BATCH_CARS,
) -> DataFrame:
    """Build paginated responses to support batches of any size."""
    version = get_latest_version(spark, data_dir)
    scored_df = scoring.score(read_table(spark, data_dir, "batch_cars"), version.model)
    paginated_df = scoring.paginate(scored_df, page_size)
    folder = resolve_output_dir(spark, "pages", out_dir)
    return _write_responses(
        paginated_df,
        ["batch_id", "page_no"],
        F.col("page_no") * page_size,
        version,
        folder,
    )


def _score_valid_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    submitted_df = read_table(spark, data_dir, "batch_cars")
    return scoring.score_valid_cars(submitted_df, get_latest_model(spark, data_dir))


def price_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a price band, a plausibility flag and insight tags to every scored car."""
    insight_columns = ["band_low", "band_high", "plausible", "tags"]
    insights_df = scoring.add_insights(_score_valid_cars(spark, data_dir))
    return insights_df.select("row_id", "predicted_price", *insight_columns)


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predicted price with its brand's price range in the cleaned listings."""
    scored_df, market_df = run_concurrently(
        spark,
        lambda: _score_valid_cars(spark, data_dir).select(
            "row_id", "brand", "predicted_price"
        ),
        lambda: fit_cleaning(
            read_table(spark, data_dir, "listings"), LISTING_CLEANING
        ).rows(),
    )
    comparison_df = scoring.compare_with_market(scored_df, market_df)
    return comparison_df.select(
        *scored_df.columns, "market_rows", "market_low", "market_high", "standing"
    )
