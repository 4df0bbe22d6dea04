"""Domain constants for the pricing service: listing schema, request limits and model features."""

from datetime import datetime, timezone

# Default as-of timestamp for jobs.
NOW = datetime(2025, 11, 5, tzinfo=timezone.utc)
# Reference year for car age, shared by training and scoring.
CURRENT_YEAR = 2025
EARLIEST_YEAR = 1900
SEED = 42

LABEL = "price_usd"
SERVED_PRICE = "price_usd_pred"

# Listing schema: field names and types, in column order.
LISTING_TYPES = {
    "make_year": "bigint",
    "mileage_kmpl": "double",
    "engine_cc": "bigint",
    "fuel_type": "string",
    "owner_count": "bigint",
    "price_usd": "double",
    "brand": "string",
    "transmission": "string",
    "color": "string",
    "service_history": "string",
    "accidents_reported": "bigint",
    "insurance_valid": "string",
}
LISTING_FIELDS = tuple(LISTING_TYPES)
NUMERIC_FIELDS = tuple(
    name for name, dtype in LISTING_TYPES.items() if dtype != "string"
)
TEXT_FIELDS = tuple(name for name, dtype in LISTING_TYPES.items() if dtype == "string")
# Cars submitted for scoring use the listing schema without the price.
CAR_TYPES = {name: dtype for name, dtype in LISTING_TYPES.items() if name != LABEL}

# Inclusive bounds that the scoring service accepts.
ACCEPTED_RANGES = {
    "make_year": (1900, 2024),
    "mileage_kmpl": (0, 100_000),
    "engine_cc": (0, 100_000),
    "owner_count": (0, 100),
    "accidents_reported": (0, 10),
}
# Categories that the scoring service accepts. Each field's first value is its one-hot baseline.
ACCEPTED_VALUES = {
    "fuel_type": ("Diesel", "Electric", "Petrol"),
    "brand": (
        "BMW",
        "Chevrolet",
        "Ford",
        "Honda",
        "Hyundai",
        "Kia",
        "Nissan",
        "Tesla",
        "Toyota",
        "Volkswagen",
    ),
    "transmission": ("Automatic", "Manual"),
    "color": ("Black", "Blue", "Gray", "Red", "Silver", "White"),
    "insurance_valid": ("No", "Yes"),
}
ONE_HOT_FIELDS = tuple(ACCEPTED_VALUES)

# Ordinal encodings of service history. Listings and scoring requests use different labels.
LISTING_SERVICE_LEVELS = {"None": 0, "Partial": 1, "Full": 2}
REQUEST_SERVICE_LEVELS = {
    "None": 0,
    "Partial Service History": 1,
    "Full Service History": 2,
}

# One-hot feature name -> (field, category), for every accepted category except the baselines.
ONE_HOT_FEATURES = {
    f"{field}_{value.lower()}": (field, value)
    for field, values in ACCEPTED_VALUES.items()
    for value in values[1:]
}
# Names and types of the model features that are not one-hot encoded.
BASE_FEATURE_TYPES = {
    "mileage_kmpl": "double",
    "engine_cc": "bigint",
    "owner_count": "bigint",
    "car_age": "bigint",
    "has_accident": "int",
    "service_history_encoded": "int",
}
BASE_FEATURES = tuple(BASE_FEATURE_TYPES)
FEATURES = (*BASE_FEATURES, *ONE_HOT_FEATURES)

# Model error metrics compared in drift checks.
ERROR_METRICS = ("r2", "mae", "rmse", "mape", "mean_error", "max_abs_error")
