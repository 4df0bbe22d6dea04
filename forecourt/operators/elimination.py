"""Recursive feature elimination, with each fit derived by a rank-one update of the previous one.

Refitting after every dropped feature would cost O(p^4) for p features. Given the pseudo-inverse
of the scatter matrix, dropping a feature is a step along that feature's column of the
pseudo-inverse, so the whole path costs about as much as a single fit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from forecourt.operators.linear import compute_principal_axes
from forecourt.operators.moments import Moments

# Slopes within this relative tolerance are tied; smaller differences are floating-point noise.
_SLOPE_TIE_TOLERANCE = 1e-10
# A feature whose squared null-space loading is below this is treated as linearly independent.
_DEPENDENCY_TOLERANCE = 1e-14
# Refit when the dropped feature's variance inflation exceeds this: an update would lose precision.
_REFIT_INFLATION_THRESHOLD = 1e6
_UPDATES_PER_PRODUCT = 48


class _IncrementalLeastSquares:
    """Minimum-norm least-squares fit of non-constant features that supports dropping features."""

    def __init__(self, scatter: np.ndarray, label_scatter: np.ndarray):
        scale, variances, axes, null_basis = compute_principal_axes(scatter)
        null_basis[(null_basis**2).sum(axis=1) < _DEPENDENCY_TOLERANCE] = 0
        # Null-space bases (directions that change no prediction), in standardized and original units.
        self._free = [null_basis, np.linalg.qr(null_basis / scale[:, None])[0]]
        inverse_factor = axes / scale[:, None] / np.sqrt(variances)
        inverse_factor -= self._free[1] @ (self._free[1].T @ inverse_factor)
        self._inverse = inverse_factor @ inverse_factor.T
        self._spreads = scale**2
        self._updates = np.empty((_UPDATES_PER_PRODUCT, len(scale)))
        self._signs: list[float] = []
        self.slopes = inverse_factor @ (inverse_factor.T @ label_scatter)

    def _update(self, direction: np.ndarray, weight: float) -> None:
        """Buffer a rank-one update of the inverse. A full buffer is flushed as one matrix product."""
        if len(self._signs) == len(self._updates):
            self._inverse += (self._updates.T * self._signs) @ self._updates
            self._signs.clear()
        self._updates[len(self._signs)] = direction
        self._signs.append(weight)

    def drop(self, j: int) -> bool:
        """Remove feature ``j`` from the fit. Return False if precision loss requires a refit instead."""
        pending = self._updates[: len(self._signs)]
        column = self._inverse[j] + (pending[:, j] * self._signs) @ pending
        if not 0 < column[j] * self._spreads[j] < _REFIT_INFLATION_THRESHOLD:
            return False
        step = column / column[j]
        self._update(column, -1 / column[j])
        if self._free[0][j] @ self._free[0][j] > _DEPENDENCY_TOLERANCE:
            # This feature is a linear combination of others, so the predictions are unchanged.
            for null_basis in self._free:
                step = null_basis @ null_basis[j] / (null_basis[j] @ null_basis[j])
                null_basis -= np.outer(step, null_basis[j])
            self._update(column - column[j] * step, 1 / column[j])
        self.slopes = self.slopes - self.slopes[j] * step
        return True


class Path(NamedTuple):
    """The feature elimination order and the slopes of all features before each step."""

    order: list[str]
    slopes: np.ndarray


def compute_elimination_path(
    moments: Moments, features: Sequence[str], label: str
) -> Path:
    """Drop the feature with the smallest absolute slope (the first on ties) until none remain."""
    x = moments.positions(features)
    y = moments.columns.index(label)
    has_variance = moments.scatter[x, x] != 0
    is_active = np.ones(len(x), bool)
    path = Path([], np.zeros((len(x), len(x))))
    fit = None
    for slopes in path.slopes:
        if (is_active & has_variance).any():
            if fit is None:
                fit_indices = np.flatnonzero(is_active & has_variance)
                scatter = moments.scatter[x[fit_indices]]
                fit = _IncrementalLeastSquares(
                    scatter[:, x[fit_indices]], scatter[:, y]
                )
            slopes[fit_indices] = fit.slopes * is_active[fit_indices]
        magnitudes = np.where(is_active, np.abs(slopes), np.inf)
        drop_index = (
            magnitudes <= magnitudes.min() * (1 + _SLOPE_TIE_TOLERANCE)
        ).argmax()
        path.order.append(features[drop_index])
        is_active[drop_index] = False
        if has_variance[drop_index] and not fit.drop(
            np.searchsorted(fit_indices, drop_index)
        ):
            fit = None
    return path


def score_elimination_path(
    path: Path,
    train_moments: Moments,
    eval_moments: Moments,
    features: Sequence[str],
    label: str,
) -> dict[int, float | None]:
    """Return R-squared by feature count along the path; scores are ``None`` for a constant label."""
    indices = train_moments.positions([*features, label])
    weights = np.column_stack([path.slopes, np.full(len(features), -1.0)])
    bias = weights @ (eval_moments.mean - train_moments.mean)[indices]
    residual_scatter = (
        weights @ eval_moments.scatter[np.ix_(indices, indices)] * weights
    ).sum(axis=1)
    mse_values = (
        np.maximum(residual_scatter, 0) / eval_moments.count + bias**2
    ).tolist()
    variance = eval_moments.covariance(label, label)
    feature_counts = range(len(features), 0, -1)
    return {
        count: 1 - mse / variance if variance else None
        for count, mse in zip(feature_counts, mse_values)
    }
