"""Streaming jobs for raw listings: CSV export ingestion and daily data quality scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import cached, materialize
from forecourt.functions.clock import date_start, utc_date
from forecourt.functions.numeric import missing_cells
from forecourt.operators.metrics import sum_by_key
from forecourt.operators.profiling import (
    MAX_MISSING_RATIO,
    MIN_QUALITY_SCORE,
    quality_score,
)
from forecourt.session import run_concurrently
from forecourt.sources import csv_exports
from forecourt.streaming.job import StreamJob, first_deliveries, merge_into


class ExportIngestion(StreamJob):
    """Ingests each CSV export once into the typed listings, quarantine and file log tables."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.listings = self.table("listings")
        self.quarantine = self.table("quarantine")
        self.files = self.table("files")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as raw_df:
            self._load(raw_df, batch_id)

    def _load(self, raw_df: DataFrame, batch_id: int) -> None:
        column_types = cars.LISTING_TYPES
        files, lines = csv_exports.index_lines(raw_df, column_types)
        parsed_df = csv_exports.parse_lines(lines, column_types)
        valid_df = csv_exports.select_valid_rows(parsed_df, column_types)
        rejected_df = csv_exports.build_rejects(files, parsed_df, column_types)
        run_concurrently(
            self.spark,
            lambda: self.listings.append(valid_df, token=batch_id),
            lambda: self.quarantine.append(
                rejected_df.hint("rebalance"), token=batch_id
            ),
            lambda: self.files.append(files.drop("layout"), token=batch_id),
        )

    def quarantine_empty(self, listed_files: DataFrame) -> None:
        """Quarantine processed files that produced no lines, skipping those already reported.

        A zero-byte file never appears in a batch. ``listed_files`` must predate the last
        ``catch_up``, so that a newly arrived file isn't mistaken for an empty one.
        """
        reported_files = (
            self.quarantine.read().filter("reason = 'empty_file'").select("file_id")
        )
        known_files = self.files.read().select("file_id").union(reported_files)
        empty_files = materialize(
            listed_files.join(known_files, "file_id", "left_anti")
        )
        if not empty_files.isEmpty():
            reject_exprs = (
                "1 AS line_no",
                "'empty_file' AS reason",
                "file_path AS detail",
            )
            self.quarantine.append(empty_files.selectExpr("file_id", *reject_exprs))

    def result(self) -> DataFrame:
        return self.listings.read()


class DailyQuality(StreamJob):
    """Computes a daily quality score for listings from missing values and duplicate rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._contents = self.table("distinct_rows", date_start("ingest_date"))
        self._totals = self.table("totals")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            utc_date("ingested_at").alias("ingest_date"), *cars.LISTING_FIELDS
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        missing_count = missing_cells(batch, cars.LISTING_FIELDS)
        row_increments = batch.select("ingest_date", F.lit(1), missing_count, F.lit(0))
        with first_deliveries(
            batch, batch_id, self._contents, batch.columns
        ) as new_rows:
            distinct_increments = new_rows.select(
                "ingest_date", F.lit(0), F.lit(0), F.lit(1)
            )
            keys = ["ingest_date"]
            counts = row_increments.union(distinct_increments).toDF(
                *keys, "row_count", "missing", "different"
            )
            merge_into(
                self._totals, counts, keys, lambda df: sum_by_key(df, keys), batch_id
            )

    def result(self) -> DataFrame:
        column_count = len(cars.LISTING_FIELDS)
        missing_ratio = F.col("missing") / (column_count * F.col("row_count"))
        duplicate_count = F.col("row_count") - F.col("different")
        score = quality_score("row_count", "missing", duplicate_count, column_count)
        return self._totals.read().select(
            "ingest_date",
            "row_count",
            missing_ratio.alias("missing_ratio"),
            duplicate_count.alias("duplicate_rows"),
            score.alias("quality_score"),
            (score < MIN_QUALITY_SCORE).alias("low_quality"),
            (missing_ratio > MAX_MISSING_RATIO).alias("high_missing"),
        )
