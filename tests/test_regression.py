"""Test that regressions fitted from moments match those fitted on the raw rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from forecourt.frames import create_local_df
from forecourt.operators import selection
from forecourt.operators.linear import fit_least_squares, fit_non_negative_least_squares
from forecourt.operators.moments import FoldMoments, Moments, compute_fold_moments
from tests import brute_force
from tests.support import INF

_RNG = np.random.default_rng(11)
A, B, NOISE = _RNG.normal(size=(3, 500))


def make_moments(**columns):
    return Moments.of(list(columns), np.array(list(columns.values())))


def make_fold_moments(**columns):
    folds = {
        f: make_moments(**{name: x[f::5] for name, x in columns.items()})
        for f in range(5)
    }
    return FoldMoments(folds, Moments.empty(list(columns)))


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_moments_are_numerically_stable_with_large_offsets_and_many_partitions(
    spark, many_partitions
):
    values = np.column_stack([1e9 + A, B, np.full(500, 0.1)])
    rows = [(i, *map(float, row)) for i, row in enumerate(values)]
    rows += [(1, INF, 0, 0), (2, 0, None, 0)]
    df = create_local_df(
        spark, rows, "i long, a double, b double, c double"
    ).repartition(40)
    moments = compute_fold_moments(
        df, ["a", "b", "c"], F.when(F.col("i") >= 100, F.col("i") % 2)
    )
    assert (
        moments.test.count,
        moments.train().count,
        moments.train(without=0).count,
    ) == (100, 400, 200)
    expected = np.cov(values[100:, :2].T, bias=True) * 400
    assert moments.train().scatter[:2, :2] == pytest.approx(expected, rel=1e-5)
    assert moments.train().correlation("a", "c") is None


def test_collinear_features_yield_minimum_norm_solution():
    features = {
        "a": A,
        "triple": 3 * A,
        "b": B,
        "sum": A + B,
        "constant": np.full(500, 0.3),
    }
    y = 5 * A - 2 * B + NOISE
    moments = make_moments(**features, y=y)
    x = np.array(list(features.values())).T
    unscaled_fit = fit_least_squares(moments, list(features), "y")
    slopes = [term.slope for term in unscaled_fit.terms]
    assert slopes == pytest.approx(brute_force.slopes(x, y), abs=1e-9)
    standardized_fit = fit_least_squares(
        moments, list(features), "y", standardized=True
    )
    expected = brute_force.slopes(x / [term.std for term in standardized_fit.terms], y)
    assert [term.coef for term in standardized_fit.terms] == pytest.approx(
        expected, abs=1e-9
    )
    assert standardized_fit.terms[-1][1:] == (0, 0.3, 1)


def test_least_squares_raises_on_overflow():
    with np.errstate(over="ignore"), pytest.raises(OverflowError, match="outliers"):
        fit_least_squares(make_moments(a=1e200 * A, y=B), ["a"], "y")


def test_selection_drops_near_duplicate_of_stronger_feature():
    moments = make_fold_moments(
        a=A, near_a=A + NOISE / 20, b=B, idle=np.zeros(500), y=2 * A + B
    )
    candidates = ["a", "near_a", "b", "idle"]
    for method in selection.METHODS:
        assert selection.select_features(moments, candidates, "y", method).features == [
            "a",
            "b",
        ]
    with pytest.raises(ValueError, match="unknown selection method"):
        selection.select_features(moments, candidates, "y", "guess")


def test_rfe_drops_first_tied_feature_and_respects_min_features():
    moments = make_fold_moments(first=A, second=A, b=B, y=10 * A + B + NOISE / 10)
    result = selection.run_recursive_elimination(moments, ["first", "second", "b"], "y")
    assert result.last_size == {"first": 2, "second": 1, "b": 3}
    assert (
        selection.run_recursive_elimination(
            moments, ["first", "second"], "y", min_features=2
        ).best_size
        == 2
    )


@pytest.mark.parametrize("rows", [50, 150])
def test_rfe_matches_refitting_with_sparse_collinear_indicators(rows):
    rng = np.random.default_rng(rows)
    brand, color = rng.zipf(1.4, size=(2, rows))
    indicators = [
        field == value for field in (brand, color) for value in np.unique(field)
    ]
    x = np.array([1000 * A[:rows], B[:rows], *indicators], float).T
    y = x @ rng.normal(size=x.shape[1]) / 100 + NOISE[:rows]
    features = [f"x{i}" for i in range(x.shape[1])]
    result = selection.run_recursive_elimination(
        make_fold_moments(**dict(zip(features, x.T)), y=y), features, "y"
    )
    last_size, scores, best_size = brute_force.elimination(x, y, np.arange(rows) % 5)
    assert result.last_size == {
        features[column]: size for column, size in last_size.items()
    }
    assert (result.cv_r2, result.best_size) == (pytest.approx(scores), best_size)


@pytest.mark.parametrize("seed", range(5))
def test_nnls_matches_exhaustive_subset_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(6, 3)) @ [A, B, NOISE] + rng.normal(size=(6, 500)) / 3
    moments = make_moments(**dict(zip("abcdef", x)), g=x[0], y=A + B)
    subsets = [
        features for size in range(7) for features in combinations("abcdef", size)
    ]
    fits = [fit_least_squares(moments, features, "y") for features in subsets]
    best_mse = min(
        fit.errors(moments, "y").mse
        for fit in fits
        if all(t.coef > 0 for t in fit.terms)
    )
    nnls_fit = fit_non_negative_least_squares(moments, list("abcdefg"), "y")
    assert all(term.coef > 0 for term in nnls_fit.terms)
    assert nnls_fit.errors(moments, "y").mse == pytest.approx(best_mse)


def test_selection_respects_max_fit_loss():
    result = selection.EliminationResult(
        {"a": 1, "b": 2, "c": 3}, {}, {1: 0.5, 2: 0.89, 3: 0.9}, 1
    )
    assert (result.selected(), result.selected(max_fit_loss=0.02)) == (
        ["a"],
        ["a", "b"],
    )
