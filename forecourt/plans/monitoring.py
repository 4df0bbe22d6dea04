"""Jobs that set up and run model monitoring and export its results."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import (
    Record,
    create_local_df,
    materialize,
    collect_single_record,
    collect_records,
)
from forecourt.functions import verdicts
from forecourt.functions.clock import DAY
from forecourt.functions.columns import labels
from forecourt.operators import checks, predictions
from forecourt.operators.ordering import add_row_numbers, get_top_n_per_group
from forecourt.operators.sampling import sample_fixed_size
from forecourt.plans.drift import CAR_DRIFT, compare_served_errors, monitored_side
from forecourt.plans.feature_groups import CAR_VIEW
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources.catalog import first_available, read_table, require_columns
from forecourt.sources.registry import last_trained_at
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table

RECOMMENDATIONS = {
    "data_drift": "The cars have changed: look at the drifted features and their sources.",
    "missing_values": "The current rows have gaps: check the feed.",
    "degraded": "The model explains less of the price than it did: retrain it.",
    "prediction_drift": "The errors have moved: compare them with the reference.",
    "retrain": "Retraining was requested: follow it through to the release.",
}


def monitoring_baseline(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = 1000,
    seed: int = cars.SEED,
) -> DataFrame:
    """Write the feature group and a fixed-size uniform reference sample of it as CSV."""
    folder = resolve_output_dir(spark, "baseline", out_dir)
    key = CAR_VIEW.key
    processed_table = Table(spark, f"{folder}/processed", "csv")
    reference_table = Table(spark, f"{folder}/reference", "csv")
    features_df = read_table(spark, data_dir, "car_features").withColumns(
        {name: F.col(name).cast("int") for name in cars.ONE_HOT_FEATURES}
    )

    def write_sample() -> None:
        sample_df = add_row_numbers(
            sample_fixed_size(features_df, key, size, seed), [], [key], "sample_no"
        )
        sample_no = F.col("sample_no").cast("int")
        reference_table.replace(
            sample_df.select(sample_no, key, *CAR_VIEW.model_columns)
        )

    run_concurrently(
        spark,
        write_sample,
        lambda: processed_table.replace(features_df.select(*CAR_VIEW.model_columns)),
    )
    return reference_table.read()


def stored_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reference sample written by ``monitoring_baseline``, raising if it is missing.

    The sample is training data with no served price, so it only supports data drift detection.
    """
    reference_df = Table(spark, f"{folder}/reference", "csv").read()
    return reference_df.withColumn(cars.SERVED_PRICE, F.lit(None).cast("double"))


class _DriftResults(NamedTuple):
    """Per-column drift tests, error metric comparisons and the current missing value count."""

    tests: list[Record]
    metrics: list[Record]
    missing_values: int


def _run_drift_checks(reference_df: DataFrame, current_df: DataFrame) -> _DriftResults:
    spark = current_df.sparkSession
    for side, df in (("reference", reference_df), ("current", current_df)):
        require_columns(df, [*CAR_DRIFT.columns, cars.SERVED_PRICE], f"the {side} rows")

    def compute_counts(side_df: DataFrame) -> DataFrame:
        return materialize(CAR_DRIFT.counts(side_df))

    def run_column_tests() -> list[Record]:
        counts = run_concurrently(
            spark,
            partial(compute_counts, reference_df),
            partial(compute_counts, current_df),
        )
        return collect_records(CAR_DRIFT.test(*counts))

    def compare_errors() -> list[Record]:
        return collect_records(compare_served_errors(reference_df, current_df))

    tests, metrics, row_count = run_concurrently(
        spark, run_column_tests, compare_errors, current_df.count
    )
    return _DriftResults(
        tests, metrics, sum(row_count - test["current_count"] for test in tests)
    )


def _evaluate_drift_results(
    spark: SparkSession, results: _DriftResults, may_retrain: bool
) -> DataFrame:
    """Return a single-row verdict with the health status, retraining decision and alerts."""
    drifted_count = sum(test["drifted"] for test in results.tests)
    r2_change = next(
        metric["delta"] for metric in results.metrics if metric["metric"] == "r2"
    )
    failed_count = sum(metric["failed"] for metric in results.metrics)
    metrics_df = create_local_df(
        spark,
        [
            (
                drifted_count,
                drifted_count / len(results.tests),
                results.missing_values,
                r2_change,
                failed_count,
            )
        ],
        "drifted_features int, drift_score double, missing_values long, "
        "r2_change double, failed_tests int",
    )
    should_retrain = (F.col("severity") == "high") & F.lit(may_retrain)
    alerts = {
        "missing_values": F.col("missing_values") > 0,
        **verdicts.alert_conditions(should_retrain),
    }
    status_df = metrics_df.withColumns(
        verdicts.health_status_columns() | verdicts.retrain_urgency_columns()
    )
    return status_df.withColumns({"retrain": should_retrain, "alerts": labels(alerts)})


class Monitor:
    """Checks current data against reference data and persists the results in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.check_log = Table(spark, f"{folder}/check_log")
        self.column_log = Table(spark, f"{folder}/column_log")
        self.summaries = Journal(spark, f"{folder}/summaries")
        self.state = Journal(spark, f"{folder}/state")
        self.retraining_requests = Journal(spark, f"{folder}/retraining_requests")

    def update_state(self, **changes: object) -> None:
        """Merge ``changes`` into the monitoring state, preserving all other keys."""
        self.state.append({**(self.state.latest() or {}), **changes})

    def _may_retrain(self, now: datetime, trained_at: datetime | None) -> bool:
        stored_trained_at = (self.state.latest() or {}).get("last_trained_at")
        training_times = (
            trained_at,
            stored_trained_at and datetime.fromisoformat(stored_trained_at),
        )
        return all(now - ts >= verdicts.RETRAIN_COOLDOWN for ts in training_times if ts)

    def check(
        self,
        reference_df: DataFrame,
        current_df: DataFrame,
        now: datetime,
        trained_at: datetime | None = None,
        source: str = "monitored_cars",
    ) -> DataFrame:
        """Run all drift tests and return a single-row verdict. Logging is idempotent per ``now``.

        ``trained_at`` is the timestamp of a training run not recorded in this monitor's state.
        """
        results = _run_drift_checks(reference_df, current_df)
        verdict_df = _evaluate_drift_results(
            self._spark, results, self._may_retrain(now, trained_at)
        )
        verdict_df = verdict_df.withColumns(
            {"checked_at": F.lit(now), "source": F.lit(source)}
        )
        if not self.check_log.has_applied(now.isoformat()):
            self._log(verdict_df, results, now)
        return verdict_df

    def _log(
        self, verdict_df: DataFrame, results: _DriftResults, now: datetime
    ) -> None:
        """Persist a check's results. The check log row is written last as the commit marker."""
        token = now.isoformat()
        column_results_df = create_local_df(
            self._spark,
            [(now, *test.values()) for test in results.tests],
            "checked_at timestamp, feature string, test_name string, reference_count long, "
            "current_count long, reference_share double, current_share double, "
            "statistic double, p_value double, drifted boolean",
        )
        self.column_log.append(column_results_df, token=token)
        summary = {**collect_single_record(verdict_df), "checked_at": token}
        recommendations = [RECOMMENDATIONS[alert] for alert in summary["alerts"]]
        report = {
            **summary,
            "metrics": results.metrics,
            "recommendations": recommendations,
        }
        self.summaries.append_once(report, "checked_at")
        self.update_state(
            last_check_at=now,
            last_status=summary["status"],
            last_drift_score=summary["drift_score"],
        )
        if summary["retrain"]:
            request = {"requested_at": token, "reasons": summary["reasons"]}
            self.retraining_requests.append_once(request, "requested_at")
        self.check_log.append(verdict_df, token=token)


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
    current_paths: Sequence[str] = (),
    baseline: str | None = None,
) -> DataFrame:
    """Test for data and model drift, assess model health and decide whether to retrain.

    Current data is read from the first non-empty Parquet path in ``current_paths``, falling back
    to the current side of ``monitored_cars``. Reference data is the ``monitoring_baseline`` output
    in the ``baseline`` folder if given, and otherwise the reference side of ``monitored_cars``.
    """
    readers = {path: partial(spark.read.parquet, path) for path in current_paths}
    readers["monitored_cars"] = partial(monitored_side, spark, data_dir, "current")
    read_reference = partial(monitored_side, spark, data_dir, "reference")
    (source, current_df), reference_df, trained_at = run_concurrently(
        spark,
        partial(first_available, readers),
        partial(stored_baseline, spark, baseline) if baseline else read_reference,
        partial(last_trained_at, spark, data_dir),
    )
    monitor = Monitor(spark, resolve_output_dir(spark, "monitoring", out_dir))
    verdict_df = monitor.check(reference_df, current_df, now, trained_at, source)
    return verdict_df.select(
        "drifted_features",
        "drift_score",
        "data_drift",
        "missing_values",
        "r2_change",
        "failed_tests",
        "degraded",
        "status",
        "severity",
        "retrain",
    )


def _build_export_section(
    df: DataFrame, section: str, columns: Sequence[str]
) -> DataFrame:
    """Project ranked records onto the schema shared by both export sections."""
    output_columns = (
        "section",
        "source_id",
        "recency",
        "record_id",
        "recorded_at",
        "measure",
    )
    return df.select(F.lit(section), *columns).toDF(*output_columns)


def monitoring_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
    last_predictions: int = 100,
    last_checks: int = 10,
) -> DataFrame:
    """Export the latest predictions per instance and the latest checks per deployment as JSON.

    The export also includes the 24-hour prediction summary and the latest drift results.
    """
    folder = resolve_output_dir(spark, "export", out_dir)
    prediction_log_df = read_table(spark, data_dir, "prediction_log")
    drift_checks_df = read_table(spark, data_dir, "drift_checks")
    evaluated_df = checks.evaluate_checks(drift_checks_df)

    successful_df = predictions.deduplicate_events(
        prediction_log_df.filter(predictions.is_success()), "predicted_price"
    )
    scores_df = evaluated_df.select(
        "deployment_id", *checks.CHECK_ORDER, "drift_score"
    ).distinct()
    latest_checks_df = get_top_n_per_group(
        scores_df,
        ["deployment_id"],
        checks.CHECK_ORDER,
        last_checks,
        "recency",
        descending=True,
    )
    exports = {
        "predictions": _build_export_section(
            predictions.get_latest_events(successful_df, last_predictions),
            "prediction",
            ["instance_id", "recency", "event_id", "ts", "predicted_price"],
        ),
        "drift_checks": _build_export_section(
            latest_checks_df,
            "drift_check",
            ["deployment_id", "recency", "check_id", "checked_at", "drift_score"],
        ),
        "prediction_summary": predictions.summarize_period(
            prediction_log_df, now - DAY, now
        ),
        "drift_summary": checks.merge_states(
            checks.to_deployment_states(evaluated_df).distinct()
        ),
        "feature_scores": checks.latest_feature_results(drift_checks_df),
    }
    tables = {name: Table(spark, f"{folder}/{name}", "json") for name in exports}
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in exports.items())
    )
    return tables["predictions"].read().union(tables["drift_checks"].read())
