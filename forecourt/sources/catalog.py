"""Input table schemas and their batch and streaming readers."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forecourt import cars
from forecourt.frames import to_ddl
from forecourt.functions.text import parse_columns, sanitize_names
from forecourt.session import BATCH_BYTES_SETTING
from forecourt.sources.storage import Folder

log = logging.getLogger(__name__)


def _feature_types(indicator_type: str) -> dict[str, str]:
    indicators = dict.fromkeys(cars.ONE_HOT_FEATURES, indicator_type)
    return {**cars.BASE_FEATURE_TYPES, **indicators, cars.LABEL: "double"}


_METRICS_TYPE = (
    "struct<" + ",".join(f"{name}:double" for name in cars.ERROR_METRICS) + ">"
)

TABLE_TYPES: dict[str, dict[str, str]] = {
    "listings": {
        "listing_id": "bigint",
        "ingested_at": "timestamp",
        **cars.LISTING_TYPES,
    },
    "listing_files": {
        "file_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp",
        "csv_text": "string",
    },
    "car_features": {
        "car_id": "bigint",
        "event_ts": "timestamp",
        **_feature_types("boolean"),
    },
    "feature_updates": {
        "ingest_seq": "bigint",
        "car_id": "bigint",
        "event_ts": "timestamp",
        **_feature_types("boolean"),
    },
    "price_models": {
        "model_id": "bigint",
        "model_name": "string",
        "created_at": "timestamp",
        "train_status": "string",
        "intercept": "double",
    },
    "model_terms": {
        "model_id": "bigint",
        "term_no": "int",
        "feature": "string",
        "coef": "double",
        "feature_mean": "double",
        "feature_std": "double",
    },
    "batch_cars": {"row_id": "bigint", "batch_id": "bigint", **cars.CAR_TYPES},
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "body_json": "string",
    },
    "monitored_cars": {
        "obs_id": "bigint",
        "side": "string",
        "observed_at": "timestamp",
        "model_id": "bigint",
        **_feature_types("int"),
        cars.SERVED_PRICE: "double",
    },
    "prediction_log": {
        "event_id": "bigint",
        "ts": "timestamp",
        "arrived_at": "timestamp",
        "instance_id": "bigint",
        "model_id": "bigint",
        "endpoint": "string",
        "brand": "string",
        "fuel_type": "string",
        "batch_size": "int",
        "predicted_price": "double",
        "confidence": "double",
        "latency_s": "double",
        "error_type": "string",
    },
    "metric_samples": {
        "instance_id": "bigint",
        "metric": "string",
        "series_label": "string",
        "ts": "timestamp",
        "reading": "double",
    },
    "drift_checks": {
        "check_id": "bigint",
        "deployment_id": "bigint",
        "checked_at": "timestamp",
        "services_healthy": "boolean",
        "missing_values": "bigint",
        "feature_tests": "array<struct<feature:string,p_value:double>>",
        "reference_metrics": _METRICS_TYPE,
        "current_metrics": _METRICS_TYPE,
    },
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


class EmptySourceError(ValueError):
    """Raised when a job requires input rows but none are available."""


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``SchemaError`` listing any required columns that are missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in actual_cols]
    if missing_cols:
        raise SchemaError(f"absent from {source_name}: {', '.join(missing_cols)}")


def require_types(df: DataFrame, types: Mapping[str, str], source_name: str) -> None:
    """Raise ``SchemaError`` unless the columns exist with exactly the given types."""
    require_columns(df, types, source_name)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}"
        for name, dtype in types.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"unexpected types in {source_name}: {', '.join(mismatches)}")


def conform_to_schema(
    df: DataFrame, types: Mapping[str, str], source_name: str
) -> DataFrame:
    """Sanitize column names, require the declared columns and cast them to their types.

    Values that cannot be cast become null.
    """
    if df.dtypes == list(types.items()):
        return df
    df = df.toDF(*sanitize_names(df.columns))
    require_columns(df, types, source_name)
    parse_types = {
        name: types[name]
        for name, dtype in df.dtypes
        if name in types and dtype == "string"
    }
    parsed_df = parse_columns(df, parse_types)
    return parsed_df.select(
        *(F.col(name).try_cast(dtype).alias(name) for name, dtype in types.items())
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    file_format: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Read a table with its declared schema from ``path`` or ``<data_dir>/<table>.<file_format>``.

    CSV files need a header. JSON must be newline-delimited, as in a document store export:
    missing fields become null, extra fields are dropped, and a malformed record fails the read.
    """
    path = path or f"{data_dir}/{table}.{file_format}"
    types = TABLE_TYPES[table]
    if file_format == "json":
        return spark.read.json(
            path, to_ddl(types), mode="FAILFAST", lineSep="\n", encoding="UTF-8"
        )
    return conform_to_schema(
        spark.read.load(path, file_format, header=True, escape='"'), types, table
    )


def build_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Build a file stream reader with the given schema and any configured batch size limit."""
    reader = spark.readStream.schema(schema)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark ignores files more than a week older than the newest file seen.
    return reader.option("maxFileAge", "36500d")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's Parquet files as a stream."""
    name = f"{table}.parquet"
    # File streams require a directory or glob, so wrap a single file's name in braces.
    pattern = f"{{{name}}}" if Folder(spark, data_dir).has_file(name) else name
    return build_stream_reader(spark, to_ddl(TABLE_TYPES[table])).parquet(
        f"{data_dir}/{pattern}"
    )


def scan(
    df: DataFrame,
    predicate: Column | str | None = None,
    columns: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Apply an optional filter, projection and limit, which Spark pushes down toward the scan."""
    if predicate is not None:
        df = df.filter(predicate)
    if columns is not None:
        df = df.select(*columns)
    return df if limit is None else df.limit(limit)


def first_available(
    sources: Mapping[str, Callable[[], DataFrame]],
) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the first readable, non-empty source.

    If all readable sources are empty, return the first of them.
    """
    empty_sources = []
    for name, read in sources.items():
        try:
            df = read()
            if not df.isEmpty():
                return name, df
            empty_sources.append((name, df))
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            log.warning("skipping source %s: %s", name, str(error).splitlines()[0])
    if not empty_sources:
        raise EmptySourceError(
            f"none of these sources can be read: {', '.join(sources)}"
        )
    return empty_sources[0]
