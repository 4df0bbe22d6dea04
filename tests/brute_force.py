"""NumPy reference implementations that refit each model from the raw rows."""

import numpy as np

from forecourt import cars
from forecourt.plans.common_sql import COMPLETE_CARS
from tests.support import run_sql


def to_matrix(table, columns) -> np.ndarray:
    return np.column_stack(
        [np.array(table[name].to_pylist(), float) for name in columns]
    )


def load_complete_cars(data_dir, sql: str = COMPLETE_CARS):
    """Return the ids, features and prices of the feature group's complete rows."""
    table = run_sql(data_dir, f"FROM ({sql}) ORDER BY car_id")
    return (
        table["car_id"].to_numpy(),
        to_matrix(table, cars.FEATURES),
        table[cars.LABEL].to_numpy(),
    )


def build_request_features(
    raw_cars, feature_names, one_hot_features=cars.ONE_HOT_FEATURES
) -> np.ndarray:
    """Build a matrix of the given features from raw request records."""
    service_levels = {"Partial Service History": 1, "Full Service History": 2}

    def derive_features(car):
        return car | {
            "car_age": 2025 - car["make_year"],
            "has_accident": car["accidents_reported"] > 0,
            "service_history_encoded": service_levels.get(car["service_history"], 0),
            **{
                name: car[field] == value
                for name, (field, value) in one_hot_features.items()
            },
        }

    return np.array(
        [
            [car[name] for name in feature_names]
            for car in map(derive_features, raw_cars)
        ],
        float,
    )


def slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]


def predict(x: np.ndarray, y: np.ndarray, x_new: np.ndarray) -> np.ndarray:
    return y.mean() + (x_new - x.mean(axis=0)) @ slopes(x, y)


def rmse(y: np.ndarray, y_pred: np.ndarray) -> float:
    return float(np.sqrt(np.mean((y - y_pred) ** 2)))


def r2(y: np.ndarray, y_pred: np.ndarray) -> float:
    return float(1 - rmse(y, y_pred) ** 2 / y.var())


def compute_fold_scores(
    x: np.ndarray, y: np.ndarray, folds: np.ndarray, score_fn
) -> np.ndarray:
    test_masks = [folds == fold for fold in np.unique(folds)]
    return np.array(
        [score_fn(y[mask], predict(x[~mask], y[~mask], x[mask])) for mask in test_masks]
    )


def eliminate_features(x: np.ndarray, y: np.ndarray):
    remaining = list(range(x.shape[1]))
    while remaining:
        yield list(remaining)
        del remaining[int(np.argmin(np.abs(slopes(x[:, remaining], y)).round(8)))]


def elimination(x: np.ndarray, y: np.ndarray, folds: np.ndarray):
    """Run recursive feature elimination with cross-validation.

    Return the size of the smallest subset containing each feature, the mean R-squared by
    subset size, and the best subset size.
    """
    scores = {size: [] for size in range(1, x.shape[1] + 1)}
    for fold in np.unique(folds):
        test_mask = folds == fold
        for subset in eliminate_features(x[~test_mask], y[~test_mask]):
            y_pred = predict(
                x[~test_mask][:, subset], y[~test_mask], x[test_mask][:, subset]
            )
            scores[len(subset)].append(r2(y[test_mask], y_pred))
    mean_scores = {size: float(np.mean(values)) for size, values in scores.items()}
    min_subset_sizes = {
        column: len(subset) for subset in eliminate_features(x, y) for column in subset
    }
    return (
        min_subset_sizes,
        mean_scores,
        max(mean_scores, key=lambda size: (round(mean_scores[size], 12), -size)),
    )
