"""Parse the raw JSON bodies of scoring requests into typed car records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import to_ddl
from forecourt.functions.columns import first_match, holds
from forecourt.functions.text import parse_columns

BATCH_ENDPOINT = "predict_batch"
MAX_BATCH_CARS = 1000
# The batch index assigned to the single row of a rejected request.
REJECTED_INDEX = -1

# Any JSON value can be read as a string, so a type mismatch only affects its own field.
_BATCH_SCHEMA = f"cars array<struct<{to_ddl(dict.fromkeys(cars.CAR_TYPES, 'string'))}>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Capture groups: (1) everything before the next string or numeric member value; for a string,
# (2) its colon and (3) its contents; for a number, (4) its literal text.
_NEXT_VALUE_PATTERN = (
    rf'\G((?:[^":]++|"{_STRING_CONTENT_PATTERN}"|:(?!\s*+["0-9-]))*+)'
    rf'(?:(:)\s*+"({_STRING_CONTENT_PATTERN})"|:\s*+([0-9eE.+-]++))'
)


def _is_single_json_value(body: Column) -> Column:
    """Return whether the body is a single JSON value.

    Spark's parser ignores anything after the first value. The body's own hash, which it can't
    contain, is therefore appended as a sentinel that must be the next value parsed.
    """
    sentinel = F.sha2(body, 256)
    wrapped_body = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    return (
        F.get(F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == sentinel
    )


def _parse_body(body: Column) -> Column:
    """Parse ``cars`` from a body that is one JSON value, treating a single car as a batch of one.

    Numbers are quoted first to avoid rounding, and strings are prefixed with a colon to
    distinguish them from all other value types.
    """
    tagged_body = F.regexp_replace(body, _NEXT_VALUE_PATTERN, '$1:"$2$3$4"')
    is_batch = F.col("endpoint") == BATCH_ENDPOINT
    prefix = F.when(is_batch, '{"body":').otherwise('{"body":{"cars":[')
    suffix = F.when(is_batch, "}").otherwise("]}}")
    return F.from_json(
        F.concat(prefix, tagged_body, suffix),
        f"body struct<{_BATCH_SCHEMA}>, unreadable string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"},
    )


def _extract_field(name: str, dtype: str) -> Column:
    """Extract a field as text. String fields need a JSON string; numeric ones also take numbers."""
    value = F.col("car")[name]
    string_value = F.when(value.startswith(":"), F.substr(value, F.lit(2)))
    return string_value if dtype == "string" else string_value.otherwise(value)


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Return one row per car with its ``batch_index``, its fields and the request's columns.

    An invalid request yields one row with a ``rejection`` reason and index -1. Only rejected
    rows keep ``body_json``.
    """
    body = F.col("body_json")
    batch = F.col("parsed.body.cars")
    rejection = first_match(
        {
            "missing_body": body.isNull(),
            "malformed_body": F.isnull("parsed") | F.isnotnull("parsed.unreadable"),
            "no_cars": batch.isNull() | (F.size(batch) == 0),
            "too_many_cars": F.size(batch) > MAX_BATCH_CARS,
            "car_is_null": F.exists(batch, F.isnull),
        }
    )
    is_accepted = F.isnull("rejection")
    raw_fields_df = (
        requests_df.withColumn(
            "parsed", F.when(holds(_is_single_json_value(body)), _parse_body(body))
        )
        .withColumn("rejection", rejection)
        .withColumn("body_json", F.when(~is_accepted, body))
        .select(
            "*",
            F.posexplode_outer(F.when(is_accepted, batch)).alias("batch_index", "car"),
        )
        .fillna({"batch_index": REJECTED_INDEX})
        .withColumns(
            {
                name: _extract_field(name, dtype)
                for name, dtype in cars.CAR_TYPES.items()
            }
        )
    )
    parsed_df = parse_columns(raw_fields_df, cars.CAR_TYPES)
    return parsed_df.select(
        *requests_df.columns, "rejection", "batch_index", *cars.CAR_TYPES
    )
