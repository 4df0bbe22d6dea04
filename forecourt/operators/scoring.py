"""Validate submitted cars and predict their prices.

Validation and scoring are row-level projections, so they work the same in batch and streaming
queries, and an invalid row can't affect other rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.functions.clock import floor_div
from forecourt.functions.columns import (
    all_of,
    first_match,
    holds,
    labels,
    alias_columns,
    is_in,
    total,
)
from forecourt.functions.features import (
    age_group,
    base_features,
    car_age,
    request_features,
)
from forecourt.operators.joins import join_summary
from forecourt.operators.linear import LinearModel
from forecourt.operators.ordering import add_row_numbers

Indicators = Mapping[str, Sequence[str]]

# Brand groups used for warnings, confidence scores and insight tags.
LUXURY_BRANDS = ("BMW", "Tesla", "Volkswagen")
COMMON_BRANDS = ("Chevrolet", "Ford", "Honda", "Toyota")
RELIABLE_BRANDS = ("Honda", "Toyota")

# Inclusive price ranges in dollars, and the range of the confidence score.
TYPICAL_PRICE_RANGE = (1000, 100_000)
PLAUSIBLE_PRICE_RANGE = (100, 1_000_000)
CONFIDENCE_RANGE = (0.1, 0.95)
BASE_CONFIDENCE = 0.8
PRICE_BAND = (0.9, 1.1)

_RESULT_COLUMNS = ("status", "predicted_price", "confidence")


def _request_limit_checks() -> dict[str, Column]:
    """Return the request limit check for each field, sorted by field name."""
    checks = {
        name: F.col(name).between(*bounds)
        for name, bounds in cars.ACCEPTED_RANGES.items()
    }
    checks |= {
        name: is_in(name, values) for name, values in cars.ACCEPTED_VALUES.items()
    }
    return dict(sorted(checks.items()))


def is_within_limits() -> Column:
    """Return whether a car satisfies all request limits. Never null."""
    return holds(all_of(_request_limit_checks().values()))


def validate(requests_df: DataFrame) -> DataFrame:
    """Add ``valid``, ``errors``, ``warnings`` (valid cars only) and the ``validation`` status."""
    age, is_valid = car_age(), F.col("valid")
    invalid_fields = F.array_compact(
        F.array(
            *(
                F.when(~holds(check), name)
                for name, check in _request_limit_checks().items()
            )
        )
    )
    warning_conditions = {
        "very_old": age > 30,
        "many_accidents": F.col("accidents_reported") > 5,
        "old_luxury": is_in("brand", LUXURY_BRANDS) & (age > 20),
    }
    issue_columns = {
        "errors": F.when(is_valid, F.array()).otherwise(invalid_fields),
        "warnings": labels(
            {
                name: is_valid & condition
                for name, condition in warning_conditions.items()
            }
        ),
    }
    status = first_match(
        {"error": ~is_valid, "warning": F.size("warnings") > 0}, "valid"
    )
    validated_df = requests_df.withColumn("valid", is_within_limits())
    return validated_df.withColumns(issue_columns).withColumn("validation", status)


def confidence(price: Column) -> Column:
    """Compute a heuristic confidence score, higher for cars typical of the training data."""
    age = car_age()
    accidents = F.col("accidents_reported")
    adjustments = [
        (age <= 5, 0.1),
        (age > 20, -0.2),
        (is_in("brand", COMMON_BRANDS), 0.05),
        (accidents == 0, 0.05),
        (accidents > 3, -0.1),
        (~price.between(*TYPICAL_PRICE_RANGE), -0.1),
    ]
    raw_score = BASE_CONFIDENCE + total(
        F.when(condition, delta).otherwise(0.0) for condition, delta in adjustments
    )
    min_score, max_score = map(F.lit, CONFIDENCE_RANGE)
    return F.rint(F.greatest(min_score, F.least(max_score, raw_score)) * 1000) / 1000


def build_result_columns(price: Column) -> dict[str, Column]:
    """Build the ``status``, ``predicted_price`` and ``confidence`` columns for validated cars.

    Invalid cars get status 'error' with zero price and confidence.
    """
    is_valid = F.col("valid")
    return {
        "status": F.when(is_valid, "ok").otherwise("error"),
        "predicted_price": F.when(is_valid, price).otherwise(0.0),
        "confidence": F.when(is_valid, confidence(price)).otherwise(0.0),
    }


def _build_prediction_columns(
    model: LinearModel, indicators: Indicators
) -> dict[str, Column]:
    price = F.when(F.col("valid"), model.price(request_features(indicators)))
    return {"predicted_price": price, "model_id": F.lit(model.model_id).cast("bigint")}


def score(
    requests_df: DataFrame,
    model: LinearModel,
    indicators: Indicators = cars.ONE_HOT_FEATURES,
) -> DataFrame:
    """Validate the cars, then add ``model_id`` and the columns from ``build_result_columns``."""
    scored_df = validate(requests_df).withColumns(
        _build_prediction_columns(model, indicators)
    )
    return scored_df.withColumns(build_result_columns(F.col("predicted_price")))


def score_with_models(
    requests_df: DataFrame, models: Mapping[str, tuple[LinearModel, Indicators]]
) -> DataFrame:
    """Like ``score``, but return one row per car and ``model_name`` in a single pass."""
    predictions = [
        F.struct(F.lit(name), *_build_prediction_columns(*model).values())
        for name, model in models.items()
    ]
    schema = "array<struct<model_name:string,predicted_price:double,model_id:bigint>>"
    scored_df = validate(requests_df).select(
        "*", F.inline(F.array(*predictions).cast(schema))
    )
    return scored_df.withColumns(build_result_columns(F.col("predicted_price")))


def score_valid_cars(requests_df: DataFrame, model: LinearModel) -> DataFrame:
    """Filter to cars within the request limits and add ``predicted_price``."""
    valid_df = requests_df.filter(is_within_limits())
    return valid_df.withColumn("predicted_price", model.price(request_features()))


def model_inputs(model: LinearModel) -> Column:
    """Return a submitted car's scaled features as an array, in the order used for training."""
    features = request_features()
    return F.array(*(term.scaled(features) for term in model.terms)).cast(
        "array<double>"
    )


def add_insights(scored_df: DataFrame) -> DataFrame:
    """Add a price band, a ``plausible`` price flag and descriptive ``tags``."""
    price = F.col("predicted_price")
    brand = F.col("brand")
    fuel = F.col("fuel_type")
    tag_conditions = {
        "luxury": brand.isin(*LUXURY_BRANDS),
        "reliable": brand.isin(*RELIABLE_BRANDS),
        "electric": fuel == "Electric",
        "diesel": fuel == "Diesel",
    }
    return scored_df.withColumns(
        {
            "band_low": PRICE_BAND[0] * price,
            "band_high": PRICE_BAND[1] * price,
            "plausible": price.between(*PLAUSIBLE_PRICE_RANGE),
            "tags": F.concat(F.array(age_group(car_age())), labels(tag_conditions)),
        }
    )


def compare_with_market(
    scored_df: DataFrame, market_df: DataFrame, group_by: str = "brand"
) -> DataFrame:
    """Add the market price range of each car's group and its ``standing`` against that range."""
    price_ranges = market_df.groupBy(group_by).agg(
        F.count("*").alias("market_rows"),
        F.min(cars.LABEL).alias("market_low"),
        F.max(cars.LABEL).alias("market_high"),
    )
    price = F.col("predicted_price")
    standing_conditions = {
        "unknown": F.col("market_rows") == 0,
        "below": price < F.col("market_low"),
        "above": price > F.col("market_high"),
    }
    joined_df = join_summary(scored_df, price_ranges, [group_by]).fillna(
        {"market_rows": 0}
    )
    return joined_df.withColumn("standing", first_match(standing_conditions, "within"))


def _build_response_details() -> dict[str, Column]:
    """Build the ``validation`` and ``preprocessing`` response fields for a scored car."""
    features = base_features(cars.REQUEST_SERVICE_LEVELS)
    derived_features = {
        name: value for name, value in features.items() if name not in cars.CAR_TYPES
    }
    return {
        "validation": F.struct(
            F.col("validation").alias("status"), "errors", "warnings"
        ),
        "preprocessing": F.struct(*alias_columns(derived_features)),
    }


def _totals() -> dict[str, Column]:
    return {
        "total_cars": F.count("*"),
        "successful": F.count_if(F.col("confidence") > 0),
        "failed": F.count_if(F.col("confidence") == 0),
    }


def add_batch_positions(scored_df: DataFrame) -> DataFrame:
    """Add each car's 1-based ``position`` within its batch."""
    return add_row_numbers(scored_df, ["batch_id"], ["row_id"], "position")


def paginate(scored_df: DataFrame, page_size: int) -> DataFrame:
    """Add each car's ``position`` and ``page_no`` within its batch."""
    return add_batch_positions(scored_df).withColumn(
        "page_no", floor_div(F.col("position") - 1, page_size)
    )


def responses(
    scored_df: DataFrame, keys: Sequence[str], first_index: Column
) -> DataFrame:
    """Return one row per response with its counts and its predictions in submission order.

    Each response must fit in a single row, so only the result columns are collected.
    """
    predictions = F.sort_array(
        F.collect_list(F.struct("row_id", *_RESULT_COLUMNS))
    ).alias("predictions")

    def build_entry(prediction: Column, i: Column) -> Column:
        index = (first_index + i).cast("int").alias("batch_index")
        return F.struct(
            index, *(prediction[name].alias(name) for name in _RESULT_COLUMNS)
        )

    responses_df = scored_df.groupBy(*keys).agg(*alias_columns(_totals()), predictions)
    return responses_df.withColumn(
        "predictions", F.transform("predictions", build_entry)
    )


def build_response_fragments(
    scored_df: DataFrame,
    keys: Sequence[str],
    first_index: Column,
    model_metadata: Column,
) -> DataFrame:
    """Build ordered text fragments that concatenate to one JSON line per response.

    Requires a ``position`` column. Each car produces one fragment and the counts form the last,
    so a full response is never held in memory. Cars are serialized in their current partitions,
    and a response's fragments are shuffled to one task only for sorting.
    """

    def serialize_fields(*columns: Column | str) -> Column:
        json_text = F.to_json(
            F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
        )
        return F.substr(json_text, F.lit(2), F.length(json_text) - 2)

    index = F.col("position") - 1
    prediction = F.struct(
        index.alias("batch_index"),
        "row_id",
        *_RESULT_COLUMNS,
        *alias_columns(_build_response_details()),
    )
    header = F.format_string(
        '{%s,"predictions":[', serialize_fields(*keys, model_metadata.alias("model"))
    )
    entry = F.concat(
        F.when(index == first_index, header).otherwise(","),
        F.to_json(prediction, {"ignoreNullFields": "false"}),
    )
    footer = F.format_string("],%s}\n", serialize_fields(*_totals()))
    totals = scored_df.groupBy(*keys).agg(
        *alias_columns(_totals()), F.max("position").alias("last")
    )
    entries = scored_df.select(*keys, "position", entry.alias("value"))
    footers = totals.select(
        *keys, (F.col("last") + 1).alias("position"), footer.alias("value")
    )
    fragments = entries.unionByName(footers).repartition(*keys)
    return fragments.sortWithinPartitions(*keys, "position").select("value")
