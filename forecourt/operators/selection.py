"""Feature selection by correlation and by cross-validated recursive feature elimination."""

import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from forecourt.frames import Record
from forecourt.operators.elimination import (
    compute_elimination_path,
    score_elimination_path,
)
from forecourt.operators.moments import FoldMoments, Moments

MIN_CORRELATION = 0.1
# Use a lower threshold when recursive elimination follows the correlation filter.
MIN_CORRELATION_COMBINED = 0.05
COLLINEARITY_THRESHOLD = 0.9
METHODS = ("elimination", "correlation", "combined")

# Treat scores within this tolerance as tied, to allow for floating-point error.
_SCORE_TIE_TOLERANCE = 1e-13


def sort_by_strength(strengths: Mapping[str, float | None]) -> list[str]:
    """Sort names by descending value (11 significant digits), with ``None`` last and ties by name."""

    def sort_key(name: str) -> tuple[bool, float, str]:
        value = strengths[name]
        return value is None, -float(f"{value or 0:.10e}"), name

    return sorted(strengths, key=sort_key)


class ScreeningResult(NamedTuple):
    """The correlation filter's result for one feature."""

    feature: str
    abs_correlation: float | None
    place: int
    decision: str


def screen_by_correlation(
    moments: Moments,
    features: Sequence[str],
    label: str,
    min_correlation: float = MIN_CORRELATION,
) -> list[ScreeningResult]:
    """Classify each feature as 'weak', 'collinear' with a stronger feature, or 'selected'."""

    def get_abs_correlation(a: str, b: str) -> float | None:
        correlation = moments.correlation(a, b)
        return None if correlation is None else abs(correlation)

    label_correlations = {name: get_abs_correlation(name, label) for name in features}
    ranked_features = sort_by_strength(label_correlations)
    results = []
    for i, name in enumerate(ranked_features):
        if (
            label_correlations[name] is None
            or label_correlations[name] < min_correlation
        ):
            decision = "weak"
        elif any(
            get_abs_correlation(name, stronger) > COLLINEARITY_THRESHOLD
            for stronger in ranked_features[:i]
        ):
            decision = "collinear"
        else:
            decision = "selected"
        results.append(ScreeningResult(name, label_correlations[name], i + 1, decision))
    return results


def get_passing_features(results: Sequence[ScreeningResult]) -> list[str]:
    """Return the features that pass the correlation filter, strongest first."""
    return [result.feature for result in results if result.decision == "selected"]


@dataclass(frozen=True)
class EliminationResult:
    """The result of recursive feature elimination.

    Holds the smallest model size that includes each feature, the scores per size and the best size.
    """

    last_size: dict[str, int]
    cv_r2: dict[int, float]
    train_r2: dict[int, float | None]
    best_size: int

    @property
    def best_score(self) -> float | None:
        return self.cv_r2.get(self.best_size)

    def ranking(self, feature: str) -> int:
        """Return 1 for a selected feature, or 2, 3 and so on in reverse order of elimination."""
        return max(1, self.last_size[feature] - self.best_size + 1)

    def selected(self, max_fit_loss: float | None = None) -> list[str]:
        """Return the features at the best model size, in input order.

        A few outliers can bias the validation scores towards too small a model. If
        ``max_fit_loss`` is set, features are added back until R-squared on all rows is within
        that tolerance of the full model's.
        """
        size, full_r2 = self.best_size, self.train_r2.get(len(self.last_size))
        if max_fit_loss is not None and full_r2 is not None:
            while self.train_r2[size] < full_r2 - max_fit_loss:
                size += 1
        return [name for name, min_size in self.last_size.items() if min_size <= size]


def run_recursive_elimination(
    moments: FoldMoments, features: Sequence[str], label: str, min_features: int = 1
) -> EliminationResult:
    """Run recursive feature elimination, choosing the feature count by cross-validated R-squared.

    All features are retained if there are too few rows to score any fold.
    """
    scores = defaultdict(list)
    for fold, validation_moments in moments.folds.items():
        train_moments = moments.train(without=fold)
        if train_moments.count and validation_moments.covariance(label, label):
            path = compute_elimination_path(train_moments, features, label)
            for size, r2 in score_elimination_path(
                path, train_moments, validation_moments, features, label
            ).items():
                scores[size].append(r2)
    cv_r2 = {size: statistics.fmean(values) for size, values in scores.items()}

    eligible_scores = {
        size: score for size, score in cv_r2.items() if size >= min_features
    }
    best_score = max(eligible_scores.values(), default=0.0)
    best_sizes = [
        size
        for size, score in eligible_scores.items()
        if score >= best_score - _SCORE_TIE_TOLERANCE
    ]

    full_moments = moments.train()
    sizes = range(len(features), 0, -1)
    last_size = dict(zip(features, sizes))
    train_r2 = {}
    if full_moments.count:
        path = compute_elimination_path(full_moments, features, label)
        last_size.update(zip(path.order, sizes))
        train_r2 = score_elimination_path(
            path, full_moments, full_moments, features, label
        )
    return EliminationResult(
        last_size, cv_r2, train_r2, min(best_sizes, default=len(features))
    )


@dataclass(frozen=True)
class SelectionResult:
    """The selected features, in candidate order."""

    method: str
    candidates: Sequence[str]
    features: Sequence[str]
    best_cv_r2: float | None = None

    @property
    def reduction_pct(self) -> float:
        return 100 * (1 - len(self.features) / len(self.candidates))

    def report(self) -> Record:
        return {
            "method": self.method,
            "selected_features": list(self.features),
            "candidate_count": len(self.candidates),
            "selected_count": len(self.features),
            "reduction_pct": self.reduction_pct,
            "best_cv_r2": self.best_cv_r2,
        }


def select_features(
    moments: FoldMoments, candidates: Sequence[str], label: str, method: str
) -> SelectionResult:
    """Select features by one of ``METHODS``; 'combined' filters by correlation before elimination."""
    if method not in METHODS:
        raise ValueError(f"unknown selection method {method!r}; use one of {METHODS}")
    selected, score = list(candidates), None
    if method != "elimination":
        min_correlation = (
            MIN_CORRELATION_COMBINED if method == "combined" else MIN_CORRELATION
        )
        selected = get_passing_features(
            screen_by_correlation(moments.train(), selected, label, min_correlation)
        )
    if method != "correlation":
        elimination = run_recursive_elimination(moments, selected, label)
        selected, score = elimination.selected(), elimination.best_score
    return SelectionResult(
        method, candidates, [name for name in candidates if name in selected], score
    )
