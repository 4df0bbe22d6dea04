"""Jobs that compare other regressors against the linear model and save the best one."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from forecourt import cars
from forecourt.frames import create_local_df
from forecourt.functions.splits import hashed_fold
from forecourt.operators.candidates import (
    STANDARD_CANDIDATES,
    Candidate,
    Contest,
    LeaderboardEntry,
    search_candidates,
    train_candidates,
)
from forecourt.operators.explanation import compute_partial_dependence_by_scoring
from forecourt.operators.moments import filter_complete_rows
from forecourt.plans.explanation import PARTIAL_DEPENDENCE_FEATURES
from forecourt.plans.feature_groups import CAR_VIEW
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import read_table
from forecourt.sources.storage import to_json
from forecourt.sources.tables import Table

_LEADERBOARD_SCHEMA = (
    "candidate string, rmse double, mae double, r2 double, place int, "
    "row_count long, settings string, ensemble_weight double"
)


def _split_cars(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    df = filter_complete_rows(
        read_table(spark, data_dir, "car_features"), CAR_VIEW.model_columns
    )
    return df.withColumn("fold", hashed_fold([CAR_VIEW.key], seed))


def _publish_leaderboard(
    df: DataFrame,
    trained_models: Contest,
    entries: Sequence[LeaderboardEntry],
    candidates: Mapping[str, Candidate],
    output_dir: str,
) -> DataFrame:
    """Save the best model, then commit the leaderboard that references it."""
    spark = df.sparkSession
    leader = entries[0].candidate
    weights = trained_models.weights()
    model_path = f"{output_dir}/models/{leader}-{uuid.uuid4().hex[:12]}"
    _, row_count = run_concurrently(
        spark, lambda: trained_models.scorer(leader).save(model_path), df.count
    )

    def serialize_settings(name: str) -> str:
        return to_json(
            candidates[name]._asdict() if name in candidates else {"weights": weights}
        )

    rows = [
        (
            *entry,
            row_count,
            serialize_settings(entry.candidate),
            weights.get(entry.candidate),
        )
        for entry in entries
    ]
    table = Table(spark, f"{output_dir}/leaderboard")
    importances = {name: trained_models.importances(name) for name in candidates}
    metadata = {
        "leader": leader,
        "model_path": model_path,
        "feature_importances": importances,
    }
    return table.replace(
        create_local_df(spark, rows, _LEADERBOARD_SCHEMA), metadata=metadata
    ).read()


class LeaderModel(NamedTuple):
    """The saved best model. ``model`` adds a ``prediction`` column computed from ``features``."""

    name: str
    features: Sequence[str]
    model: PipelineModel


def load_leader(spark: SparkSession, out_dir: str) -> LeaderModel:
    """Load the best model from the latest search in ``out_dir``.

    Raises ``FileNotFoundError`` if the directory has no leaderboard.
    """
    metadata = Table(spark, f"{out_dir}/leaderboard").metadata()
    if not metadata:
        raise FileNotFoundError(f"no leaderboard in {out_dir}")
    model = PipelineModel.load(metadata["model_path"])
    return LeaderModel(metadata["leader"], model.stages[0].getInputCols(), model)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = cars.SEED,
) -> DataFrame:
    """Train six regressor types on the same split, rank them and save the best model."""
    df = _split_cars(spark, data_dir, seed)
    train_df = df.filter("fold IS NOT NULL")
    test_df = df.filter("fold IS NULL")
    trained_models = train_candidates(
        train_df, cars.FEATURES, cars.LABEL, STANDARD_CANDIDATES, seed
    )
    output_dir = resolve_output_dir(spark, "leaderboard", out_dir)
    leaderboard = _publish_leaderboard(
        df,
        trained_models,
        trained_models.standings(test_df),
        STANDARD_CANDIDATES,
        output_dir,
    )
    return leaderboard.select("candidate", "row_count", "rmse", "mae", "r2", "place")


def stacked_ensemble_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_models: int = 10,
    seed: int = cars.SEED,
) -> DataFrame:
    """Search hyperparameters, stack the models and save the best performer on the test set.

    The base models are trained on four folds and the ensemble weights on the fifth, so the test
    rows are excluded from both steps.
    """
    df = _split_cars(spark, data_dir, seed)
    candidates = search_candidates(max_models, seed)
    trained_models = train_candidates(
        df.filter("fold > 0"), cars.FEATURES, cars.LABEL, candidates, seed
    )
    trained_models = trained_models.stacked(df.filter("fold = 0"))
    entries = trained_models.standings(df.filter("fold IS NULL"))
    return _publish_leaderboard(
        df,
        trained_models,
        entries,
        candidates,
        resolve_output_dir(spark, "ensemble", out_dir),
    )


def tree_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    *,
    candidate: str = "random_forest",
    varied: Sequence[str] = PARTIAL_DEPENDENCE_FEATURES,
    points: int = 20,
    seed: int = cars.SEED,
) -> DataFrame:
    """Compute a tree model's partial dependence curves to show nonlinear effects on price.

    The leaderboard model named by ``candidate`` is fitted on the training set, and the curves
    are computed on the test set.
    """
    df = _split_cars(spark, data_dir, seed)
    candidates = {candidate: STANDARD_CANDIDATES[candidate]}
    train_df = df.filter("fold IS NOT NULL")
    test_df = df.filter("fold IS NULL")
    model = train_candidates(
        train_df, cars.FEATURES, cars.LABEL, candidates, seed
    ).scorer(candidate)
    return compute_partial_dependence_by_scoring(test_df, model, varied, points)
