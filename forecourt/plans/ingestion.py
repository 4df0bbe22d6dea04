"""Jobs for listing ingestion and change detection."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import create_local_df, collect_records, union_all
from forecourt.functions.clock import HOUR, utc_date
from forecourt.functions.columns import labels
from forecourt.functions.numeric import deviation, finite
from forecourt.operators.fingerprint import content_hash, statistics_hash
from forecourt.operators.profiling import count_rule_violations
from forecourt.plans.profiling import RANGE_RULES
from forecourt.session import resolve_output_dir, run_concurrently
from forecourt.sources import csv_exports
from forecourt.sources.catalog import TABLE_TYPES, read_table, scan
from forecourt.sources.change_watch import ChangeDetector
from forecourt.sources.snapshot import Snapshot
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table
from forecourt.streaming.ingestion import ExportIngestion

log = logging.getLogger(__name__)

LOAD_TIMES = (cars.NOW - 36 * HOUR, cars.NOW - 18 * HOUR, cars.NOW)


def describe_sources(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = tuple(TABLE_TYPES)
) -> DataFrame:
    """Return the row count and stored column names of each input table."""

    def describe_table(table: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        return df.agg(
            F.lit(table).alias("source"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("field_count"),
            F.lit(df.columns).alias("fields"),
        )

    return union_all(
        run_concurrently(spark, *(partial(describe_table, table) for table in tables))
    )


def scan_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    where: str | None = "brand = 'Toyota' AND make_year >= 2015",
    fields: Sequence[str] = ("listing_id", "make_year", "mileage_kmpl", "price_usd"),
    limit: int | None = None,
) -> DataFrame:
    """Select the given fields from the listings that match a SQL predicate."""
    return scan(read_table(spark, data_dir, "listings"), where, fields, limit)


def file_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archived CSV export for missing columns, malformed lines and invalid numbers."""
    return csv_exports.audit_archive(
        read_table(spark, data_dir, "listing_files"), cars.LISTING_TYPES
    )


def ingest_export_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of CSV exports into a typed table, processing each file once.

    Empty files, files missing a listing field and unparseable lines are quarantined.
    """
    job = ExportIngestion(spark, resolve_output_dir(spark, "exports", out_dir))
    csv_files = csv_exports.list_csv_files(spark, data_dir)
    listings = job.catch_up(csv_exports.stream_csv_lines(spark, data_dir))
    job.quarantine_empty(csv_files)
    return listings


def ingest_document_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source_format: str = "json",
) -> DataFrame:
    """Ingest listings from a document store's export directory into a typed table.

    Rows that violate range rules are kept and tagged with the rule names, and violations are
    logged as warnings. Also writes a report describing the source.
    """
    output_dir = resolve_output_dir(spark, "documents", out_dir)
    documents = read_table(spark, data_dir, "listings", source_format, path=data_dir)
    violated_rules = labels({name: ~rule.met() for name, rule in RANGE_RULES.items()})
    flagged = documents.withColumn("broken_rules", violated_rules)
    table = Table(spark, f"{output_dir}/listings")
    rule_results, fields = run_concurrently(
        spark,
        lambda: collect_records(
            count_rule_violations(flagged, RANGE_RULES, during=table.replace)
        ),
        # The typed read drops fields outside the schema, so listing them all needs a separate scan.
        lambda: spark.read.load(data_dir, source_format, header=True).columns,
    )
    for rule in rule_results:
        if not rule["passed"]:
            log.warning(
                "%d listings break the rule %s", rule["violations"], rule["rule_name"]
            )
    source = {"location": data_dir, "format": source_format, "fields": fields}
    report = {
        **source,
        "document_count": rule_results[0]["row_count"],
        "range_rules": rule_results,
    }
    Journal(spark, f"{output_dir}/report").append(report)
    return table.read()


def listings_as_of(
    spark: SparkSession,
    data_dir: str,
    time: datetime,
    source_format: str = "parquet",
    source: str | None = None,
) -> DataFrame:
    """Return the listings ingested at or before ``time``."""
    listings = read_table(spark, data_dir, "listings", source_format, source)
    return listings.filter(F.col("ingested_at") <= time)


def load_listings_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    times: Sequence[datetime] = LOAD_TIMES,
    clear: bool = False,
    source: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Load and validate the listings as of each time, reusing a snapshot less than a day old.

    Set ``clear`` to discard any snapshot from an earlier run. Listings are read from ``source``
    if provided.
    """
    snapshot = Snapshot(
        spark, f"{resolve_output_dir(spark, 'load', out_dir)}/snapshot", RANGE_RULES
    )
    if clear:
        snapshot.clear()
    rows = []
    for time in times:
        read_listings = partial(
            listings_as_of, spark, data_dir, time, source_format, source
        )
        result = snapshot.load(read_listings, time)
        rows.append(
            (
                time,
                result.origin,
                result.snapshot_at,
                result.row_count,
                result.flagged_rows,
            )
        )
    schema = "load_at timestamp, origin string, snapshot_at timestamp, row_count long"
    return create_local_df(spark, rows, f"{schema}, flagged_rows long")


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the listings' content and statistics per ingestion date for change detection."""
    price = finite(cars.LABEL)
    listings = read_table(spark, data_dir, "listings")
    return listings.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        F.avg(price).alias("price_mean"),
        deviation(price, sample=True).alias("price_std"),
        F.min(price).alias("price_min"),
        F.max(price).alias("price_max"),
        content_hash(cars.LISTING_FIELDS).alias("content_hash"),
        statistics_hash(cars.NUMERIC_FIELDS).alias("stats_hash"),
    )


def get_listings_watcher(spark: SparkSession, folder: str) -> ChangeDetector:
    """Return a change detector for listing content, with its state stored in ``folder``."""
    return ChangeDetector(
        spark, folder, cars.LISTING_FIELDS, cars.NUMERIC_FIELDS, "ingested_at"
    )


def refresh_on_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    now: datetime = cars.NOW,
    hours_back: int = 48,
    force: bool = False,
) -> DataFrame:
    """Check the listings at hourly intervals and request a feature refresh when they change.

    Requests are at least six hours apart. ``force`` bypasses this cooldown for the last check.
    """
    detector = get_listings_watcher(spark, resolve_output_dir(spark, "watch", out_dir))
    times = [now - hours_ago * HOUR for hours_ago in range(hours_back, -1, -1)]
    return detector.check(read_table(spark, data_dir, "listings"), times, force=force)
