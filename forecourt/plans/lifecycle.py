"""Pipelines that orchestrate other jobs. Each stage runs only after the previous one succeeds.

Completed stages are checkpointed, so rerunning a job in the same output directory resumes it.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import Record, create_local_df, collect_single_record
from forecourt.operators import gates, scoring
from forecourt.operators.linear import LinearModel, fit_least_squares
from forecourt.operators.moments import compute_table_moments
from forecourt.plans import feature_groups
from forecourt.plans.drift import monitored_side
from forecourt.plans.feature_groups import CAR_VIEW, GROUP_NAME
from forecourt.plans.ingestion import listings_as_of, get_listings_watcher
from forecourt.plans.monitoring import Monitor
from forecourt.plans.scoring import write_scores
from forecourt.plans.training import train_on_group
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import read_table
from forecourt.sources.feature_store import MIN_FEATURES, FeatureGroup
from forecourt.sources.registry import MODEL_NAME, ModelRegistry, get_latest_version
from forecourt.sources.stages import StageRunner


class _PipelineContext:
    """Session, paths and stores shared by the stages of a pipeline."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str, now: datetime):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.now = now
        self.stages = StageRunner(spark, f"{folder}/stages")
        self.registry = ModelRegistry(spark, f"{folder}/registry")
        self.monitor = Monitor(spark, f"{folder}/monitoring")
        self.store = f"{folder}/feature_store"

    def side(self, name: str) -> DataFrame:
        return monitored_side(self.spark, self.data_dir, name)

    def check_drift(self, trained_at: datetime | None = None) -> Record:
        datasets = self.side("reference"), self.side("current")
        return collect_single_record(
            self.monitor.check(*datasets, self.now, trained_at)
        )


def _merge_updates(work: _PipelineContext) -> Record:
    group = feature_groups.apply_feature_updates(work.spark, work.data_dir, work.store)
    return {"row_count": group.metadata()["row_count"]}


def _retrain(work: _PipelineContext, name: str, request: str) -> Record:
    """Fit and save a model on the feature group's complete rows, at most once per request."""
    if work.registry.trained_for(request) is None:
        features_df = FeatureGroup(work.spark, work.store, GROUP_NAME).read()
        moments = compute_table_moments(features_df, CAR_VIEW.model_columns)
        if not moments.count:
            return {"trained": False}
        model = fit_least_squares(moments, cars.FEATURES, cars.LABEL)
        details = {"train": model.errors(moments, cars.LABEL)._asdict()}
        models_df = read_table(work.spark, work.data_dir, "price_models")
        max_model_id = collect_single_record(
            models_df.agg(F.max("model_id").alias("id"))
        )["id"]
        work.registry.save(
            name, model, work.now, details, request=request, above_id=max_model_id
        )
    work.monitor.update_state(last_trained_at=work.now)
    return {"trained": True}


def _retrain_if_requested(
    work: _PipelineContext, stored_version: gates.ModelVersion
) -> LinearModel | None:
    """Check for drift, then merge updates and retrain if requested. Idempotent across restarts."""
    inputs = {"now": work.now}
    request = f"drift@{work.now.isoformat()}"
    if work.stages.run(
        "monitor", inputs, partial(work.check_drift, stored_version.created_at)
    )["retrain"]:
        work.stages.run("merge", inputs, partial(_merge_updates, work))
        work.stages.run(
            "train", inputs, partial(_retrain, work, stored_version.name, request)
        )
    return work.registry.trained_for(request)


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Retrain on the updated feature group if monitoring requests it.

    The stored and retrained models are evaluated on the current dataset, which is never used
    for training. The retrained model is promoted only if it meets the acceptance criteria.
    """
    work = _PipelineContext(
        spark, data_dir, resolve_output_dir(spark, "retrain", out_dir), now
    )
    stored_version = get_latest_version(spark, data_dir)
    retrained, current_moments = run_concurrently(
        spark,
        lambda: _retrain_if_requested(work, stored_version),
        lambda: compute_table_moments(work.side("current"), CAR_VIEW.model_columns),
    )
    metrics = {"stored": stored_version.model.errors(current_moments, cars.LABEL)}
    if retrained:
        metrics["retrained"] = retrained.errors(current_moments, cars.LABEL)
        if gates.is_acceptable(metrics["retrained"]):
            work.registry.put_live(stored_version.name, retrained.model_id)
    return create_local_df(
        spark,
        [
            (name, m.row_count, m.rmse, m.r2, gates.is_acceptable(m))
            for name, m in metrics.items()
        ],
        "candidate string, row_count long, rmse double, r2 double, accepted boolean",
    )


def _build_stage_result(
    row_count: int, detail: str, next_input: Record | None
) -> Record:
    """Build a stage result. ``next_input`` is passed to the next stage; ``None`` stops the run."""
    return {"row_count": row_count, "detail": detail, "hand_on": next_input}


def _detect_change(work: _PipelineContext, given: Record) -> Record:
    detector = get_listings_watcher(work.spark, f"{work.folder}/watch")
    listings = read_table(work.spark, work.data_dir, "listings")
    check_result = collect_single_record(
        detector.check(listings, [given["now"]], defer=True)
    )
    request = detector.requests.latest()
    next_input = request and {
        "version": detector.requests.length(),
        "as_of": request["requested_at"],
    }
    return _build_stage_result(
        check_result["row_count"], check_result["decision"], next_input
    )


def _build_features(work: _PipelineContext, given: Record) -> Record:
    as_of = datetime.fromisoformat(given["as_of"])
    group = FeatureGroup(work.spark, work.store, GROUP_NAME, given["version"])
    listings = listings_as_of(work.spark, work.data_dir, as_of)
    feature_groups.publish_feature_group(listings, group, "elimination", as_of)
    feature_count = len(group.view().features)
    detail = f"version {group.version} with {feature_count} features"
    next_input = {"version": group.version} if feature_count >= MIN_FEATURES else None
    return _build_stage_result(group.metadata()["row_count"], detail, next_input)


def _train(work: _PipelineContext, given: Record) -> Record:
    group = FeatureGroup(work.spark, work.store, GROUP_NAME, given["version"])
    request = f"{group.name}@v{group.version}"
    model = train_on_group(group, work.folder, cars.SEED, work.now, request)
    if model is None:
        return _build_stage_result(0, "no rows to train on", None)
    work.monitor.update_state(last_trained_at=work.now)
    next_input = {**given, "model_id": model.model_id}
    return _build_stage_result(
        group.metadata()["row_count"], f"saved model {model.model_id}", next_input
    )


def _release(work: _PipelineContext, given: Record) -> Record:
    """Evaluate each model version on its own holdout set and apply the release decisions."""
    versions = work.registry.versions()
    work.registry.release(
        versions, gates.evaluate_versions(versions, work.registry.test_errors)
    )
    live_model = work.registry.load(MODEL_NAME)
    if live_model is None:
        return _build_stage_result(0, "no model is accepted", None)
    holdout_count = work.registry.test_errors(live_model).row_count
    return _build_stage_result(
        holdout_count,
        f"model {live_model.model_id} is live",
        {"live": live_model.model_id},
    )


def _score(work: _PipelineContext, given: Record) -> Record:
    submitted = read_table(work.spark, work.data_dir, "batch_cars")
    scored = scoring.score(submitted, *work.registry.servable(MODEL_NAME))
    count_exprs = F.count("*").alias("cars"), F.count_if(F.col("status") == "ok").alias(
        "priced"
    )
    counts = collect_single_record(write_scores(scored, work.folder).agg(*count_exprs))
    return _build_stage_result(counts["cars"], f"{counts['priced']} cars priced", given)


def _monitor(work: _PipelineContext, given: Record) -> Record:
    drift_result, row_count = run_concurrently(
        work.spark, work.check_drift, work.side("current").count
    )
    detail = (
        f"{drift_result['status']}, {drift_result['drifted_features']} columns drifted"
    )
    return _build_stage_result(row_count, detail, given)


_Stage = Callable[[_PipelineContext, Record], Record]

_LIFECYCLE_STAGES: dict[str, _Stage] = {
    "detect_change": _detect_change,
    "build_features": _build_features,
    "train": _train,
    "release": _release,
    "score": _score,
    "monitor": _monitor,
}
# These stages read current data, so they rerun for each new ``now`` even with unchanged input.
_PERIODIC_STAGES = ("detect_change", "score", "monitor")


def full_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
) -> DataFrame:
    """Detect changes, build features, train, release, score and monitor, in that order.

    Returns one row per stage. The status is 'ran', 'up_to_date' (already completed with the same
    inputs), 'stopped' (produced no input for the next stage) or 'not_started'.
    """
    work = _PipelineContext(
        spark, data_dir, resolve_output_dir(spark, "lifecycle", out_dir), now
    )
    rows = []
    given: Record | None = {}
    for stage_no, (name, stage) in enumerate(_LIFECYCLE_STAGES.items(), start=1):
        if given is None:
            rows.append((stage_no, name, "not_started", None, None))
            continue
        inputs = {**given, "now": now} if name in _PERIODIC_STAGES else given
        result = work.stages.run(name, inputs, partial(stage, work, inputs))
        given = result["hand_on"]
        status = "ran" if name in work.stages.ran else "up_to_date"
        status = "stopped" if given is None else status
        rows.append((stage_no, name, status, result["row_count"], result["detail"]))
    schema = "stage_no int, stage string, status string, row_count long, detail string"
    return create_local_df(spark, rows, schema)
