"""Jobs that consume an upstream output: a feature group, registry, best model or baseline.

Each job takes the path of that output. If the path is omitted, the job first runs the upstream
job in its own output directory, then reads the saved output in the same way.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.functions.features import request_features
from forecourt.functions.splits import hashed_fold, split_name
from forecourt.operators import scoring
from forecourt.operators.candidates import PREDICTION
from forecourt.plans.drift import monitored_side
from forecourt.plans.feature_groups import GROUP_NAME, build_feature_group
from forecourt.plans.model_search import load_leader, model_leaderboard
from forecourt.plans.monitoring import Monitor, monitoring_baseline, stored_baseline
from forecourt.plans.scoring import batch_score_cars, write_scores
from forecourt.plans.training import release_model, train_on_group
from forecourt.session import resolve_output_dir
from forecourt.sources.catalog import read_table
from forecourt.sources.feature_store import FeatureGroup
from forecourt.sources.registry import MODEL_NAME, ModelRegistry


def train_and_score_published_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store: str | None = None,
    name: str = GROUP_NAME,
    version: int = 1,
    seed: int = cars.SEED,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Train on a published feature group, then score the submitted cars with the saved model.

    Returns the predicted price for each listing in the group and for each submitted car.
    """
    output_dir = resolve_output_dir(spark, "train-and-score", out_dir)
    if store is None:
        store = f"{output_dir}/feature_store"
        build_feature_group(spark, data_dir, store, name=name, version=version, now=now)
    group = FeatureGroup(spark, store, name, version)
    registry_dir = f"{output_dir}/registry"
    train_on_group(group, output_dir, seed, now)
    scored = batch_score_cars(
        spark, data_dir, output_dir, registry=registry_dir, pointer="current"
    )

    view = group.view()
    model = ModelRegistry(spark, registry_dir).load(MODEL_NAME, "current")
    split = split_name(hashed_fold([view.key], seed))
    price = view.design.price(model)
    listings = group.read().select(
        F.lit("listing"), "listing_id", split, F.lit("ok"), price
    )
    submitted = scored.select(
        F.lit("car"), "row_id", F.lit(None), "status", "predicted_price"
    )
    metadata_columns = ["source", "record_id", "split", "status"]
    combined = listings.union(submitted).toDF(*metadata_columns, "predicted_price")
    return combined.select(
        *metadata_columns,
        F.lit(list(view.features)).alias("feature_names"),
        "predicted_price",
    )


def score_with_live_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry: str | None = None,
) -> DataFrame:
    """Score every submitted car with each live model in the registry."""
    output_dir = resolve_output_dir(spark, "live-scores", out_dir)
    if registry is None:
        registry = f"{output_dir}/registry"
        release_model(spark, data_dir, output_dir)
    model_registry = ModelRegistry(spark, registry)
    models = {
        name: model_registry.servable(name) for name in model_registry.state()["live"]
    }
    submitted = read_table(spark, data_dir, "batch_cars")
    scored = scoring.score_with_models(submitted, models)
    saved_scores = write_scores(
        scored, output_dir, ["model_name", "model_id"], scoring.validate(submitted)
    )
    return saved_scores.select(
        "model_name",
        "row_id",
        "model_id",
        "batch_id",
        "status",
        "predicted_price",
        "confidence",
    )


def score_with_leader(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    search: str | None = None,
) -> DataFrame:
    """Score every submitted car with the best model from a search, regardless of model type.

    ``search`` is the output directory of ``model_leaderboard`` or ``stacked_ensemble_search``.
    """
    output_dir = resolve_output_dir(spark, "leader-scores", out_dir)
    if search is None:
        search = output_dir
        model_leaderboard(spark, data_dir, search)
    leader = load_leader(spark, search)
    features = request_features()
    validated = scoring.validate(read_table(spark, data_dir, "batch_cars"))
    # The model rejects missing values, so set the features of invalid rows to zero.
    inputs = [
        F.when(F.col("valid"), features[f]).otherwise(0).alias(f)
        for f in leader.features
    ]
    predicted = leader.model.transform(
        validated.select(F.struct("*").alias("car"), *inputs)
    )
    result_columns = scoring.build_result_columns(F.col(PREDICTION))
    scored = predicted.select(
        "car.*", PREDICTION, F.lit(leader.name).alias("candidate")
    )
    saved_scores = write_scores(
        scored.withColumns(result_columns), output_dir, ["candidate"]
    )
    return saved_scores.select("row_id", "batch_id", "candidate", *result_columns)


def monitor_against_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    baseline: str | None = None,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Test each production column for drift against the saved sample of the training data.

    ``baseline`` is the output directory of ``monitoring_baseline``. A check is logged once per
    value of ``now``.
    """
    output_dir = resolve_output_dir(spark, "baseline-monitoring", out_dir)
    if baseline is None:
        baseline = f"{output_dir}/baseline"
        monitoring_baseline(spark, data_dir, baseline)
    monitor = Monitor(spark, output_dir)
    monitor.check(
        stored_baseline(spark, baseline),
        monitored_side(spark, data_dir, "current"),
        now,
    )
    check_results = monitor.check_log.read().select(
        "checked_at", "drift_score", "data_drift"
    )
    column_results = monitor.column_log.read().filter(F.col("checked_at") == now)
    return column_results.join(check_results, "checked_at").drop("checked_at")
