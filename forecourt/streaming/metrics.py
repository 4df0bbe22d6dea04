"""Streaming jobs for the service dashboard: counters, rates, histograms and gauges."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.clock import MINUTE, period_start
from forecourt.functions.columns import alias_columns
from forecourt.functions.numeric import is_finite
from forecourt.operators import metrics, predictions
from forecourt.operators.alert_rules import SERIES_KEYS, traffic_counts
from forecourt.operators.ordering import latest_per_key
from forecourt.streaming.job import StreamJob, first_deliveries, merge_into


class EventAggregator(StreamJob):
    """Aggregates prediction events into sums by ``keys``, counting each event exactly once.

    Each batch appends its partial sums, so existing data is never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        time_col: str | None,
    ):
        super().__init__(spark, folder)
        self._keys = keys
        self._events = self.table("events", "ts")
        self._sums = self.table("sums", time_col)

    @abstractmethod
    def increments(self, events: DataFrame) -> DataFrame:
        """Return the grouping keys and the columns to sum for new events."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(
            batch, batch_id, self._events, predictions.EVENT_ORDER
        ) as events:
            self._sums.append(
                metrics.sum_by_key(self.increments(events), self._keys), token=batch_id
            )

    def sums(self) -> DataFrame:
        """Return the totals per key across all processed batches."""
        return metrics.sum_by_key(self._sums.read(), self._keys)


class HourlyCounters(EventAggregator):
    """Counts predictions by model, brand and fuel type, and errors by type, per hour and endpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        keys = ["hour_start", "endpoint", "counter_name", "label_value"]
        super().__init__(spark, folder, keys, "hour_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        labels = ["model_id", "brand", "fuel_type", "error_type"]
        return stream.select("event_id", "ts", "endpoint", *labels)

    def increments(self, events: DataFrame) -> DataFrame:
        return metrics.build_hourly_counters(events)

    def result(self) -> DataFrame:
        return self.sums()


class SlidingRates(EventAggregator):
    """Computes each instance's predictions and errors per second over a sliding window."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["instance_id", "window_end"], "window_end")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_id", "ts", "instance_id", "error_type")

    def increments(self, events: DataFrame) -> DataFrame:
        minute_counts = metrics.count_per_minute(
            events, ["instance_id"], traffic_counts()
        )
        last_minute_count = F.when(
            F.col("minutes_back") == 1, F.col("predictions")
        ).otherwise(0)
        windows = metrics.explode_sliding_windows(minute_counts, metrics.RATE_WINDOW)
        return windows.withColumn("last_minute_predictions", last_minute_count).drop(
            "minutes_back"
        )

    def result(self) -> DataFrame:
        window_seconds = metrics.RATE_WINDOW.total_seconds()
        return self.sums().select(
            "instance_id",
            "window_end",
            (F.col("predictions") / window_seconds).alias("prediction_rate"),
            (F.col("errors") / window_seconds).alias("error_rate"),
            "last_minute_predictions",
        )


class ModelHistograms(EventAggregator):
    """Builds cumulative histograms per model and metric from successful predictions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["model_id", "metric", "bucket_no"], None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        successes = stream.filter(predictions.is_success())
        return successes.select("event_id", "ts", "model_id", *metrics.BUCKET_BOUNDS)

    def increments(self, events: DataFrame) -> DataFrame:
        return metrics.bucketize_metrics(
            events, list(metrics.BUCKET_BOUNDS), ["model_id"]
        )

    def result(self) -> DataFrame:
        histograms = metrics.histograms(self.sums(), ["model_id"])
        return metrics.explode_histogram(histograms, ["model_id"])


class SlidingQuantiles(EventAggregator):
    """Estimates quantiles of ``metric_names`` per model and sliding window from histogram buckets."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metric_names: Sequence[str],
        quantiles: Mapping[str, float],
    ):
        keys = ["model_id", "window_end", "metric", "bucket_no"]
        super().__init__(spark, folder, keys, "window_end")
        self._measures = metric_names
        self._quantiles = quantiles

    def prepare(self, stream: DataFrame) -> DataFrame:
        successes = stream.filter(predictions.is_success())
        return successes.select("event_id", "ts", "model_id", *self._measures)

    def increments(self, events: DataFrame) -> DataFrame:
        minute = period_start("ts", MINUTE).alias("minute")
        bucketized_df = metrics.bucketize_metrics(
            events, self._measures, ["model_id", minute]
        )
        minute_counts = metrics.sum_by_key(
            bucketized_df, ["model_id", "minute", "metric", "bucket_no"]
        )
        return metrics.explode_sliding_windows(minute_counts, metrics.RATE_WINDOW).drop(
            "minutes_back"
        )

    def result(self) -> DataFrame:
        window_keys = ["model_id", "window_end"]
        quantile_exprs = {
            name: metrics.histogram_quantile(q) for name, q in self._quantiles.items()
        }
        histograms = metrics.histograms(self.sums(), window_keys)
        return histograms.select(
            *window_keys,
            "metric",
            *alias_columns({"event_count": F.col("n"), **quantile_exprs})
        )


class RecentPrices(StreamJob):
    """Keeps each instance's latest ``size`` predictions and computes their price statistics.

    No deduplication log is needed: a duplicate either matches a retained row or, like its
    original, is too old to be retained.
    """

    def __init__(
        self, spark: SparkSession, folder: str, size: int = predictions.RECENT_EVENTS
    ):
        super().__init__(spark, folder)
        self.pin(size=size)
        self._size = size
        self.newest = self.table("newest")

    def _newest(self, events: DataFrame) -> DataFrame:
        return predictions.get_latest_events(events.distinct(), self._size).drop(
            "recency"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return predictions.filter_priced_events(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_into(self.newest, batch, ["instance_id"], self._newest, batch_id)

    def result(self) -> DataFrame:
        return predictions.compute_price_statistics(self.newest.read())


class LatestGauges(StreamJob):
    """Keeps the latest finite reading for each gauge series."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._gauges = self.table("gauges")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_finite("reading")).select(*SERIES_KEYS, "ts", "reading")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        get_latest = partial(latest_per_key, keys=SERIES_KEYS, order=["ts"])
        merge_into(self._gauges, batch, SERIES_KEYS, get_latest, batch_id)

    def result(self) -> DataFrame:
        return self._gauges.read()


class RequestsPerMinute(EventAggregator):
    """Counts requests and errors per endpoint and minute."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, ["minute", "endpoint"], "minute")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("event_id", "ts", "endpoint", "error_type")

    def increments(self, events: DataFrame) -> DataFrame:
        count_conditions = {
            "requests": F.lit(True),
            "errors": ~predictions.is_success(),
        }
        return metrics.count_per_minute(events, ["endpoint"], count_conditions)

    def result(self) -> DataFrame:
        return self.sums().withColumnRenamed("minute", "minute_start")
