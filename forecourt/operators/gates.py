"""Quality gates for trained models and release decisions for stored versions."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from forecourt.operators.linear import ErrorMetrics, LinearModel

# Quality gate thresholds; RMSE is in dollars, MAPE in percent.
MAX_RMSE = 10_000
MIN_R2 = 0.7
MAX_MAPE = 15
MAX_CV_RMSE_STD = 1000
# Advisory thresholds that only produce recommendations.
RECOMMENDED_MIN_R2 = 0.8
RECOMMENDED_MAX_MAPE = 10
RECOMMENDED_MAX_FEATURES = 20
# Overfitting risk levels by the ratio of test to train RMSE.
OVERFITTING_THRESHOLDS = {"high": 1.5, "medium": 1.2}
RETAINED_VERSIONS = 3

RECOMMENDATIONS = {
    "low_r2": "The model explains little of the price: add features or try another kind.",
    "high_mape": "Relative errors are large: look at the cheapest cars and at outliers.",
    "failed_checks": "Fix the failed checks before releasing this version.",
    "many_features": "The model has many features: selection may simplify it.",
}


def _is_below(value: float | None, threshold: float) -> bool:
    return value is not None and value < threshold


def _is_above(value: float | None, threshold: float) -> bool:
    return value is not None and value > threshold


def _get_matching_names(conditions: dict[str, bool]) -> list[str]:
    return [name for name, applies in conditions.items() if applies]


def is_acceptable(metrics: ErrorMetrics) -> bool:
    """Return whether a model meets the R2 and RMSE thresholds for serving."""
    return _is_above(metrics.r2, MIN_R2) and _is_below(metrics.rmse, MAX_RMSE)


class GateMetrics(NamedTuple):
    """Metrics checked by the quality gate; undefined metrics are ``None``."""

    train_rmse: float | None = None
    test_rmse: float | None = None
    test_r2: float | None = None
    test_mape: float | None = None
    cv_rmse_std: float | None = None


class GateResult(NamedTuple):
    """A model's failed checks, overfitting risk and applicable ``RECOMMENDATIONS`` keys."""

    failed_checks: list[str]
    passed: bool
    overfitting: str
    advice: list[str]


def apply_quality_gate(metrics: GateMetrics, feature_count: int) -> GateResult:
    """Check a trained model against the thresholds. An undefined metric fails its check."""
    failed_checks = _get_matching_names(
        {
            "rmse": not _is_below(metrics.test_rmse, MAX_RMSE),
            "r2": not _is_above(metrics.test_r2, MIN_R2),
            "mape": not _is_below(metrics.test_mape, MAX_MAPE),
            "cv_stability": not _is_below(metrics.cv_rmse_std, MAX_CV_RMSE_STD),
        }
    )
    risks = [
        risk
        for risk, ratio in OVERFITTING_THRESHOLDS.items()
        if metrics.train_rmse is not None
        and _is_above(metrics.test_rmse, ratio * metrics.train_rmse)
    ]
    recommendations = _get_matching_names(
        {
            "low_r2": _is_below(metrics.test_r2, RECOMMENDED_MIN_R2),
            "high_mape": _is_above(metrics.test_mape, RECOMMENDED_MAX_MAPE),
            "failed_checks": bool(failed_checks),
            "many_features": feature_count > RECOMMENDED_MAX_FEATURES,
        }
    )
    return GateResult(
        failed_checks, not failed_checks, risks[0] if risks else "low", recommendations
    )


class ModelVersion(NamedTuple):
    """A stored model with its catalog metadata."""

    name: str
    created_at: datetime
    train_status: str | None
    model: LinearModel

    @property
    def newness(self) -> tuple[datetime, int]:
        return self.created_at, self.model.model_id


class ReleaseDecision(NamedTuple):
    """A model version's error metrics, blockers, and release and retention status."""

    model_id: int
    model_name: str
    rmse: float | None
    r2: float | None
    blockers: list[str]
    accepted: bool
    live: bool
    retained: bool


def evaluate_versions(
    versions: Sequence[ModelVersion],
    evaluate_model: Callable[[LinearModel], ErrorMetrics],
) -> list[ReleaseDecision]:
    """Evaluate all versions and mark the latest accepted one per model name as live.

    The latest ``RETAINED_VERSIONS`` versions of each model are retained, as is the live one.
    """
    decisions = []
    newer_version_counts: dict[str, int] = defaultdict(int)
    live_names = set()
    for version in sorted(versions, key=lambda version: version.newness, reverse=True):
        name, model = version.name, version.model
        metrics = evaluate_model(model) if model.terms else ErrorMetrics(0)
        blockers = _get_matching_names(
            {
                "not_saved": not model.terms,
                "not_trained": version.train_status != "SUCCESS",
                "performance": not is_acceptable(metrics),
            }
        )
        is_live = not blockers and name not in live_names
        is_retained = is_live or newer_version_counts[name] < RETAINED_VERSIONS
        decisions.append(
            ReleaseDecision(
                model.model_id,
                name,
                metrics.rmse,
                metrics.r2,
                blockers,
                not blockers,
                is_live,
                is_retained,
            )
        )
        newer_version_counts[name] += 1
        if is_live:
            live_names.add(name)
    return decisions
