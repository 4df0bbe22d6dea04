"""Streaming jobs for model serving: request scoring, prediction logging and feature updates."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import materialize, ensure_min_partitions
from forecourt.functions.clock import to_micros, micros_between, utc_date
from forecourt.operators.linear import LinearModel
from forecourt.operators.scoring import score
from forecourt.session import run_concurrently
from forecourt.sources.feature_store import FeatureView
from forecourt.sources.json_requests import parse_requests
from forecourt.streaming.job import (
    StreamJob,
    first_deliveries,
    merge_into,
    deduplicate_batch,
)

LATENESS_THRESHOLD = timedelta(minutes=10)

_RESULT_COLUMNS = (
    "request_id",
    "batch_index",
    "received_at",
    "status",
    "predicted_price",
    "confidence",
)


class RequestScoring(StreamJob):
    """Scores the cars in each request exactly once and routes failures to a dead-letter table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LinearModel,
        indicators: Mapping[str, Sequence[str]] = cars.ONE_HOT_FEATURES,
    ):
        super().__init__(spark, folder)
        self._model, self._indicators = model, indicators
        self._requests = self.table("requests", "received_at")
        self.predictions = self.table("predictions", "received_at")
        self.dead_letters = self.table("dead_letters", "received_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "received_at", "endpoint", "body_json")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dedup_keys = ["request_id", "received_at"]
        with first_deliveries(batch, batch_id, self._requests, dedup_keys) as requests:
            self._answer(requests, batch_id)

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        scored_df = score(
            materialize(parse_requests(ensure_min_partitions(requests))),
            self._model,
            self._indicators,
        )
        is_rejected = F.isnotnull("rejection")
        reasons = F.when(is_rejected, F.array("rejection")).otherwise(F.col("errors"))
        predictions_df = scored_df.filter("valid").select(
            *_RESULT_COLUMNS, "endpoint", "model_id", *cars.CAR_TYPES
        )
        failed_df = (
            scored_df.filter("NOT valid")
            .withColumn("status", F.when(is_rejected, "rejected").otherwise("error"))
            .select(
                *_RESULT_COLUMNS,
                "endpoint",
                reasons.alias("reasons"),
                "body_json",
                *cars.CAR_TYPES
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.predictions.append(predictions_df, token=batch_id),
            lambda: self.dead_letters.append(failed_df, token=batch_id),
        )

    def result(self) -> DataFrame:
        predictions_df = self.predictions.read()
        failed_df = self.dead_letters.read()
        return predictions_df.select(*_RESULT_COLUMNS).union(
            failed_df.select(*_RESULT_COLUMNS)
        )


class PredictionRecorder(StreamJob):
    """Appends each prediction event to a durable log exactly once and flags late arrivals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = self.table("log", "ts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "event_id",
            "ts",
            utc_date("ts").alias("event_date"),
            "instance_id",
            "model_id",
            "endpoint",
            "predicted_price",
            "confidence",
            "latency_s",
            "error_type",
            (micros_between("ts", "arrived_at") > to_micros(LATENESS_THRESHOLD)).alias(
                "late"
            ),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(
            deduplicate_batch(batch, self.log, ["event_id"]), token=batch_id
        )

    def result(self) -> DataFrame:
        return self.log.read()


class FeatureServing(StreamJob):
    """Keeps the latest feature row per key as of a given time. The upsert is idempotent."""

    def __init__(
        self, spark: SparkSession, folder: str, view: FeatureView, as_of: datetime
    ):
        super().__init__(spark, folder)
        self.pin(as_of=as_of, features=view.features)
        self._view, self._as_of = view, as_of
        self._features = self.table("features")

    def seed(self, feature_group_df: DataFrame) -> None:
        """Initialize the table from a feature group with one row per key, unless it already exists."""
        if not self._features.exists():
            self._features.replace(self.prepare(feature_group_df))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._view.known_at(stream, self._as_of)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merge_into(self._features, batch, [self._view.key], self._view.newest, batch_id)

    def result(self) -> DataFrame:
        return self._features.read()
