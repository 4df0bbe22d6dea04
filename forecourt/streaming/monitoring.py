"""Streaming jobs for model monitoring: hourly drift checks and per-deployment state."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import cached, materialize, collect_single_record
from forecourt.functions.clock import DAY, HOUR, in_periods, period_index, period_start
from forecourt.functions.numeric import finite, missing_cells
from forecourt.functions.verdicts import health_status_columns
from forecourt.operators import checks
from forecourt.operators.drift import DriftSuite, build_cumulative_count_pages
from forecourt.operators.evaluation import (
    compute_error_metrics,
    compute_finite_residuals,
)
from forecourt.operators.metrics import sum_by_key
from forecourt.session import run_concurrently
from forecourt.streaming.job import StreamJob, first_deliveries, merge_into

_HOUR_COLUMN = "hour_start"


def _aggregate_hourly_stats(df: DataFrame, monitored_cols: list[str]) -> DataFrame:
    """Compute hourly row and missing-value counts, plus R-squared inputs for rows with both prices."""
    error = finite(cars.SERVED_PRICE) - finite(cars.LABEL)
    price = F.when(error.isNotNull(), F.col(cars.LABEL))
    return df.groupBy(_HOUR_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.sum(missing_cells(df, monitored_cols)).alias("missing_values"),
        F.sum(error * error).alias("squared_errors"),
        F.count(price).alias("priced"),
        F.avg(price).alias("mean"),
        (F.var_pop(price) * F.count(price)).alias("scatter"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )


def _merge_hourly_stats(partial_stats: DataFrame) -> DataFrame:
    """Merge the partial statistics from each micro-batch into one row per hour."""
    hour_window = Window.partitionBy(_HOUR_COLUMN)
    priced_count = F.col("priced")
    mean = F.col("mean")
    overall_mean = F.try_divide(
        F.sum(priced_count * mean).over(hour_window),
        F.sum(priced_count).over(hour_window),
    )
    additive_cols = ("row_count", "missing_values", "squared_errors", "priced")
    return (
        partial_stats.withColumn("overall", overall_mean)
        .groupBy(_HOUR_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in additive_cols),
            F.max("overall").alias("mean"),
            F.sum(
                F.col("scatter") + priced_count * (mean - F.col("overall")) ** 2
            ).alias("scatter"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )


class HourlyDrift(StreamJob):
    """Tests each hour of production data for drift against a fixed baseline.

    Each row is read once and aggregated into hourly value counts and summary statistics.
    A batch then retests only the hours it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, suite: DriftSuite):
        super().__init__(spark, folder)
        self._suite = suite
        self._baseline = self.table("baseline")
        self._baseline_pages = self.table("baseline_pages")
        self._counts = self.table("counts", _HOUR_COLUMN)
        self._tallies = self.table("tallies", _HOUR_COLUMN)
        self._checks = self.table("checks", _HOUR_COLUMN)

    def set_baseline(self, reference: DataFrame) -> None:
        """Store the reference value counts, cumulative counts and R-squared if no baseline exists."""
        if not self._baseline.exists():
            error_metrics = compute_error_metrics(
                compute_finite_residuals(reference, cars.LABEL, cars.SERVED_PRICE)
            )
            staged_counts, baseline_metrics = run_concurrently(
                self.spark,
                lambda: self._baseline.stage(self._suite.counts(reference)),
                lambda: collect_single_record(error_metrics.select("r2")),
            )
            is_continuous = F.col("feature").isin(*self._suite.continuous)
            pages = build_cumulative_count_pages(
                self._baseline.preview(staged_counts).filter(is_continuous)
            )
            self._baseline_pages.replace(pages)
            self._baseline.commit(staged_counts, metadata=baseline_metrics)

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = period_start("observed_at", HOUR).alias(_HOUR_COLUMN)
        return stream.select(hour, *self._suite.columns, cars.SERVED_PRICE)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as df:
            affected_hours, *_ = run_concurrently(
                self.spark,
                df.select(period_index(_HOUR_COLUMN, HOUR)).distinct().collect,
                lambda: self._counts.append(
                    self._suite.counts(df, [_HOUR_COLUMN]), token=batch_id
                ),
                lambda: self._tallies.append(
                    _aggregate_hourly_stats(df, self._suite.columns), token=batch_id
                ),
            )
        is_affected = in_periods(
            _HOUR_COLUMN, HOUR, [hour for (hour,) in affected_hours]
        )
        days = {hour * HOUR // DAY for (hour,) in affected_hours}
        counts = sum_by_key(
            self._counts.read(days).filter(is_affected),
            [_HOUR_COLUMN, "feature", "value"],
        )
        hourly_stats = _merge_hourly_stats(self._tallies.read(days).filter(is_affected))
        check_results = self._check(materialize(counts), hourly_stats)
        if self._checks.exists():
            check_results = check_results.unionByName(
                self._checks.read(days).filter(~is_affected)
            )
        self._checks.replace(check_results, days=days, token=batch_id)

    def _check(self, counts: DataFrame, hourly_stats: DataFrame) -> DataFrame:
        baseline = self._baseline.read()
        pages = self._baseline_pages.read()
        test_results = self._suite.test(baseline, counts, [_HOUR_COLUMN], pages)
        drifted_count = F.count_if("drifted").cast("int").alias("drifted_features")
        r2 = F.when(
            F.col("low") < F.col("high"), 1 - F.try_divide("squared_errors", "scatter")
        )
        return (
            hourly_stats.join(
                test_results.groupBy(_HOUR_COLUMN).agg(drifted_count),
                _HOUR_COLUMN,
                "left",
            )
            .fillna({"drifted_features": 0})
            .withColumn(
                "drift_score", F.col("drifted_features") / len(self._suite.columns)
            )
            .withColumn("r2_change", r2 - self._baseline.metadata()["r2"])
            .withColumns(health_status_columns())
            .select(
                _HOUR_COLUMN,
                "row_count",
                "drifted_features",
                "data_drift",
                "r2_change",
                "status",
            )
        )

    def result(self) -> DataFrame:
        return self._checks.read()


class DeploymentStates(StreamJob):
    """Tracks each deployment's drift check count and latest check result."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._checks = self.table("checks", "last_check_at")
        self._states = self.table("states")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return checks.to_deployment_states(checks.evaluate_checks(stream))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["last_check_id", "last_check_at"]
        with first_deliveries(batch, batch_id, self._checks, dedup_keys) as states:
            merge_into(
                self._states, states, ["deployment_id"], checks.merge_states, batch_id
            )

    def result(self) -> DataFrame:
        return self._states.read()
