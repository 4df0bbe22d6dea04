"""Linear price model, fitted and evaluated from moments and scored as a column expression."""

import math
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.columns import total
from forecourt.operators.moments import FoldMoments, Moments

Features = Mapping[str, Column]

# Eigenvalues below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12
_NOISE_CORRELATION = 1e-12


def get_feature_columns(names: Sequence[str]) -> dict[str, Column]:
    """Map each feature name to the existing column of that name."""
    return {name: F.col(name) for name in names}


class Term(NamedTuple):
    """A feature's coefficient in dollars per stddev and its scaling; ``std`` 0 is treated as 1."""

    feature: str
    coef: float
    mean: float
    std: float

    @property
    def unit(self) -> float:
        return self.std or 1.0

    @property
    def slope(self) -> float:
        """The coefficient in dollars per unit of the feature."""
        return self.coef / self.unit

    def value(self, features: Features) -> Column:
        """Return the feature as a double, or 0 if it is missing from ``features``."""
        return (
            features[self.feature].cast("double")
            if self.feature in features
            else F.lit(0.0)
        )

    def scaled(self, features: Features) -> Column:
        """Return the standardized feature value (z-score)."""
        return (self.value(features) - self.mean) / self.unit

    def contribution(self, features: Features) -> Column:
        """Return the feature's exact Shapley value, relative to the price of an average car."""
        return (self.value(features) - self.mean) * self.slope


class ErrorMetrics(NamedTuple):
    """Regression metrics for a dataset; undefined metrics are ``None``."""

    row_count: int
    mse: float | None = None
    r2: float | None = None

    @property
    def rmse(self) -> float | None:
        return None if self.mse is None else math.sqrt(self.mse)


@dataclass(frozen=True)
class LinearModel:
    """An intercept and terms in training order; ``model_id`` is set once the model is stored."""

    intercept: float
    terms: tuple[Term, ...]
    model_id: int | None = None

    @property
    def offset(self) -> float:
        """The predicted price when every feature is 0."""
        return self.intercept - sum(term.slope * term.mean for term in self.terms)

    def price(self, features: Features) -> Column:
        """Return the predicted price, with scaling folded into one multiplication per term."""
        available_terms = [term for term in self.terms if term.feature in features]
        return self.offset + total(
            term.value(features) * term.slope for term in available_terms
        )

    def errors(self, moments: Moments, label: str) -> ErrorMetrics:
        """Compute error metrics from ``moments`` without rescanning the underlying rows."""
        if not moments.count:
            return ErrorMetrics(0)
        feature_indices = {
            name: i for i, name in enumerate(moments.columns) if name != label
        }
        # A row's prediction error is dot(weights, row) + offset.
        weights = np.zeros(len(moments.columns))
        weights[moments.columns.index(label)] = -1.0
        for term in self.terms:
            if term.feature in feature_indices:
                weights[feature_indices[term.feature]] += term.slope
        bias = float(weights @ moments.mean + self.offset)
        mse = (
            max(float(weights @ moments.scatter @ weights), 0.0) / moments.count
            + bias * bias
        )
        variance = moments.covariance(label, label)
        return ErrorMetrics(
            moments.count, mse, 1 - mse / variance if variance else None
        )


def _require_finite(scatter: np.ndarray) -> None:
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "some values are too large to square; remove outliers before fitting"
        )


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return feature scales, nonzero eigenvalues, their eigenvectors and a null space basis.

    Uses the correlation matrix so the rank is scale-invariant. Features must not be constant.
    """
    _require_finite(scatter)
    scale = np.sqrt(scatter.diagonal())
    eigvals, eigvecs = np.linalg.eigh(scatter / np.outer(scale, scale))
    is_nonzero = eigvals > _RANK_TOLERANCE * eigvals[-1]
    return scale, eigvals[is_nonzero], eigvecs[:, is_nonzero], eigvecs[:, ~is_nonzero]


def fit_least_squares(
    moments: Moments, features: Sequence[str], label: str, *, standardized: bool = False
) -> LinearModel:
    """Fit ``label`` by ordinary least squares, with an intercept and no regularization.

    For collinear features, return the minimum-norm solution. The norm is taken over the
    standardized coefficients if ``standardized`` is set, otherwise over the unscaled ones.
    """
    if not moments.count:
        raise ValueError("no complete rows to fit a model on")
    x = moments.positions(features)
    y = moments.columns.index(label)
    _require_finite(moments.scatter)
    scale = np.sqrt(moments.scatter[x, x])
    has_variance = scale > 0
    slopes = np.zeros(len(x))
    if has_variance.any():
        fit_idx = x[has_variance]
        fit_scale, eigvals, eigvecs, null_basis = compute_principal_axes(
            moments.scatter[np.ix_(fit_idx, fit_idx)]
        )
        solution = (
            eigvecs
            @ (eigvecs.T @ (moments.scatter[fit_idx, y] / fit_scale) / eigvals)
            / fit_scale
        )
        if not standardized:
            null_basis, _ = np.linalg.qr(null_basis / fit_scale[:, None])
            solution -= null_basis @ (null_basis.T @ solution)
        slopes[has_variance] = solution
    stds = np.where(has_variance, scale / math.sqrt(moments.count), 1.0)
    term_params = ((slopes * stds).tolist(), moments.mean[x].tolist(), stds.tolist())
    return LinearModel(float(moments.mean[y]), tuple(map(Term, features, *term_params)))


def fit_non_negative_least_squares(
    moments: Moments, features: Sequence[str], label: str
) -> LinearModel:
    """Fit non-negative least squares (Lawson and Hanson, 1974), omitting unused features."""
    x = moments.positions(features)
    y = moments.columns.index(label)
    scatter_xx = moments.scatter[np.ix_(x, x)]
    scatter_xy = moments.scatter[x, y]
    tolerance = _NOISE_CORRELATION * np.sqrt(
        scatter_xx.diagonal() * moments.scatter[y, y]
    )

    def fit_subset(mask: np.ndarray) -> LinearModel:
        return fit_least_squares(moments, list(compress(features, mask)), label)

    slopes = np.zeros(len(x))
    for _ in range(3 * len(x)):
        is_selected = slopes > 0
        neg_gradient = np.where(
            is_selected, 0, scatter_xy - scatter_xx @ slopes - tolerance
        )
        if neg_gradient.max() <= 0:
            break
        is_selected[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(x))
            candidate[is_selected] = [
                term.slope for term in fit_subset(is_selected).terms
            ]
            negative_idx = np.flatnonzero(candidate < 0)
            if not len(negative_idx):
                break
            # Step towards the unconstrained solution only until the first slope reaches zero.
            step_sizes = slopes[negative_idx] / (
                slopes[negative_idx] - candidate[negative_idx]
            )
            slopes += step_sizes.min() * (candidate - slopes)
            is_selected[negative_idx[step_sizes.argmin()]] = False
        slopes = candidate
    return fit_subset(slopes > 0)


@dataclass(frozen=True)
class CrossValidationResult:
    """Held-out error metrics for each fold."""

    folds: dict[int, ErrorMetrics]

    def summary(self) -> dict[str, float | None]:
        """Summarize RMSE and R2 across folds, weighting all folds equally."""
        mses = [
            metrics.mse for metrics in self.folds.values() if metrics.mse is not None
        ]
        r2s = [metrics.r2 for metrics in self.folds.values() if metrics.r2 is not None]
        return {
            "cv_rmse": math.sqrt(statistics.fmean(mses)) if mses else None,
            "cv_rmse_std": statistics.pstdev(map(math.sqrt, mses)) if mses else None,
            "r2_mean": statistics.fmean(r2s) if r2s else None,
            "r2_std": statistics.pstdev(r2s) if r2s else None,
            "r2_min": min(r2s, default=None),
            "r2_max": max(r2s, default=None),
        }


def cross_validate(
    moments: FoldMoments, features: Sequence[str], label: str
) -> CrossValidationResult:
    """Evaluate each fold using a model trained on the remaining folds."""
    fold_metrics = {}
    for fold, held_out in moments.folds.items():
        train_moments = moments.train(without=fold)
        if train_moments.count:
            fold_metrics[fold] = fit_least_squares(
                train_moments, features, label
            ).errors(held_out, label)
        else:
            fold_metrics[fold] = ErrorMetrics(held_out.count)
    return CrossValidationResult(fold_metrics)
