"""Feature expressions derived from raw car fields, shared by training and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.functions.columns import first_match, holds, lookup


def car_age(reference_year: int = cars.CURRENT_YEAR) -> Column:
    """Return the car's age in whole years, negative if ``make_year`` is in the future."""
    return F.try_subtract(F.lit(reference_year), "make_year")


def has_accident() -> Column:
    """Return 1 if any accident was reported, otherwise 0 (including for a null count)."""
    return holds(F.col("accidents_reported") > 0).cast("int")


def service_level(levels: Mapping[str, int]) -> Column:
    """Ordinal-encode the service history, using 0 for null or unknown values."""
    return F.coalesce(lookup("service_history", levels), F.lit(0))


def service_unmapped(levels: Mapping[str, int]) -> Column:
    """Check whether the service history is non-null but missing from ``levels``."""
    return holds(~F.col("service_history").isin(*levels))


def age_group(age: Column) -> Column:
    """Bucket age into 'new' (up to 3 years), 'optimal' (up to 7) or 'older', preserving nulls."""
    return first_match({"new": age <= 3, "optimal": age <= 7, "older": age > 7})


def base_features(service_levels: Mapping[str, int]) -> dict[str, Column]:
    """Return the model features that are not one-hot encoded, keyed by name."""
    return {
        "mileage_kmpl": F.col("mileage_kmpl"),
        "engine_cc": F.col("engine_cc"),
        "owner_count": F.col("owner_count"),
        "car_age": car_age(),
        "has_accident": has_accident(),
        "service_history_encoded": service_level(service_levels),
    }


def one_hot_features(indicators: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build one-hot columns from a mapping of feature name -> (field, category)."""
    return {
        name: F.col(field).eqNullSafe(category).cast("int")
        for name, (field, category) in indicators.items()
    }


def request_features(
    indicators: Mapping[str, Sequence[str]] = cars.ONE_HOT_FEATURES,
) -> dict[str, Column]:
    """Build scoring request features. The one-hot encoding is fixed, never fitted on requests.

    Indicators for categories that the service doesn't accept are always 0, so they are omitted.
    """
    accepted_indicators = {
        name: (field, category)
        for name, (field, category) in indicators.items()
        if category in cars.ACCEPTED_VALUES[field]
    }
    return base_features(cars.REQUEST_SERVICE_LEVELS) | one_hot_features(
        accepted_indicators
    )
