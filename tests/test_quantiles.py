"""Test that exact quantiles match NumPy and approximate statistics stay within error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt import cars
from forecourt.frames import create_local_df
from forecourt.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
)
from forecourt.plans import cleaning, drift, profiling, service
from forecourt.plans.service_sql import EVENTS
from tests.support import INF, NAN, index_by_key, collect_rows, run_sql

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.75, 0.99, 1)
_RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "normal": _RNG.normal(0, 1000, 3001),
    "narrow": 1e12 + _RNG.integers(0, 2000, 3001) / 1024,
    "tiny": _RNG.normal(0, 1e-300, 3001),
    "wide": 10 ** _RNG.uniform(-200, 200, 3001) * _RNG.choice([-1, 1, 1], 3001),
    "tied": _RNG.choice([-0.0, 0.0, 7.0, 7.0, 7.5], 3001),
}


def test_column_quantiles_match_numpy_across_distributions(spark):
    rows = [
        (*map(float, row), None) for row in zip(*DISTRIBUTIONS.values(), strict=True)
    ]
    rows += [
        (invalid,) * (len(DISTRIBUTIONS) + 1) for invalid in (None, NAN, INF, -INF)
    ]
    columns = [*DISTRIBUTIONS, "blank"]
    df = create_local_df(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    ).repartition(4)
    actual = compute_column_quantiles(df, columns, PROBABILITIES)
    assert actual.pop("blank") == [None] * len(PROBABILITIES)
    for name, values in DISTRIBUTIONS.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12, abs=0
        )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=1, max_size=40))
def test_column_quantiles_match_numpy_for_small_samples(spark, values):
    df = create_local_df(spark, [(value,) for value in values], "x double")
    expected = pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-9, abs=1e-6)
    assert compute_column_quantiles(df, ["x"], PROBABILITIES)["x"] == expected


def test_group_quantiles_match_numpy_across_partitions(spark, many_partitions):
    groups = {**DISTRIBUTIONS, "single": np.array([4.0]), "pair": np.array([1.0, 2.0])}
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_df(
        spark, [*rows, ("blank", NAN), ("pair", None)], "key string, x double"
    )
    actual = index_by_key(
        compute_group_quantiles(df, ["key"], "x", PROBABILITIES), "key", "quantiles"
    )
    assert actual == {
        name: pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12, abs=0)
        for name, values in groups.items()
    }


def assert_near_rank(estimate, values, p):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1


def listing_values(data_dir, field):
    valid_filter = (
        f"{field} IS NOT NULL"
        if field in cars.TEXT_FIELDS
        else f"isfinite({field}::DOUBLE)"
    )
    return run_sql(data_dir, f"SELECT {field} FROM listings WHERE {valid_filter}")[
        field
    ].to_pylist()


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_profile_is_within_tolerance(spark, folder):
    profile = index_by_key(profiling.profile_approx(spark, folder), "field")
    for field in cars.LISTING_FIELDS:
        values = listing_values(folder, field)
        row = profile[field]
        assert row["value_count"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            if values and field in cars.NUMERIC_FIELDS:
                assert_near_rank(row[name], values, p)
            else:
                assert row[name] is None


def test_approx_outlier_bounds_are_within_tolerance(spark, folder):
    bounds = index_by_key(cleaning.outlier_bounds_approx(spark, folder), "field")
    for field in cars.NUMERIC_FIELDS:
        values, row = listing_values(folder, field), bounds[field]
        outliers = [
            x for x in values if not row["lower_bound"] <= x <= row["upper_bound"]
        ]
        assert (row["value_count"], row["outliers"]) == (len(values), len(outliers))
        if values:
            assert_near_rank(row["q1"], values, 0.25)
            assert_near_rank(row["q3"], values, 0.75)
            assert row["upper_bound"] == row["q3"] + 1.5 * (row["q3"] - row["q1"])


def test_approx_latency_percentiles_are_within_tolerance(spark, folder):
    latencies = defaultdict(list)
    for event in collect_rows(
        run_sql(folder, f"FROM {EVENTS} WHERE isfinite(latency_s)")
    ):
        latencies[event["ts"].date(), event["endpoint"]].append(event["latency_s"])
    for row in collect_rows(service.latency_percentiles_approx(spark, folder)):
        values = latencies.pop((row["event_date"], row["endpoint"]))
        assert row["event_count"] == len(values)
        for pct in (50, 95, 99):
            assert_near_rank(row[f"p{pct}_s"], values, pct / 100)
    assert not latencies


def test_approx_ks_statistic_is_within_tolerance(spark, folder):
    monitored_rows = collect_rows(run_sql(folder, "FROM monitored_cars"))
    reference_rows = [row for row in monitored_rows if row["side"] == "reference"]
    current_rows = [row for row in monitored_rows if row["side"] == "current"]

    def sort_finite_values(rows, feature):
        values = np.array([row[feature] for row in rows], float)
        return np.sort(values[np.isfinite(values)])

    estimates = collect_rows(drift.drift_continuous_approx(spark, folder))
    assert len(estimates) == 5 * len(
        {row["observed_at"].date() for row in current_rows}
    )
    for estimate in estimates:
        daily_rows = [
            row
            for row in current_rows
            if row["observed_at"].date() == estimate["observed_date"]
        ]
        a, b = sort_finite_values(
            reference_rows, estimate["feature"]
        ), sort_finite_values(daily_rows, estimate["feature"])
        assert (estimate["reference_count"], estimate["current_count"]) == (
            len(a),
            len(b),
        )
        if not len(b):
            assert estimate["statistic"] is None
            continue
        ecdfs = [
            np.searchsorted(sample, np.r_[a, b], "right") / len(sample)
            for sample in (a, b)
        ]
        ks_statistic = np.abs(ecdfs[0] - ecdfs[1]).max()
        assert estimate["statistic"] == pytest.approx(ks_statistic, abs=0.004)
