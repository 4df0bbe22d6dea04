"""Small test cases with expected values calculated by hand, independently of library constants."""

import math

import pytest
from pytest import approx

from forecourt import cars
from tests.support import INF, JOBS, NAN, add_rows, at, collect_rows
from tests.test_scoring import CAR

DEFAULT_CAR = {
    **dict.fromkeys(cars.BASE_FEATURES, 1),
    **dict.fromkeys(cars.ONE_HOT_FEATURES, False),
}
BASELINE_METRICS = dict.fromkeys(
    ("r2", "mae", "rmse", "mape", "mean_error", "max_abs_error"), 0.8
)


def check(check_id, services_healthy, p_values, **metric_overrides):
    return {
        "check_id": check_id,
        "deployment_id": 1,
        "checked_at": at(hours=check_id - 10),
        "services_healthy": services_healthy,
        "feature_tests": [
            {"feature": name, "p_value": p} for name, p in zip("abcdef", p_values)
        ],
        "reference_metrics": BASELINE_METRICS,
        "current_metrics": BASELINE_METRICS | metric_overrides,
    }


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a job on the test tables and collects columns as sorted rows."""
    data_dir = tmp_path_factory.mktemp("worked")

    def write_table(name, columns, rows, **defaults):
        add_rows(
            data_dir,
            name,
            [{**defaults, **dict(zip(columns.split(), row))} for row in rows],
        )

    write_table(
        "listings",
        "listing_id ingested_at brand make_year price_usd",
        [
            (1, at(days=-9), "Kia", 2024, 9000),
            (2, at(days=-9), "Ford", 2023, 6000),
            (3, at(days=-9), "Kia", 2023, 7000),
            (4, at(days=-7), "Kia", 2022, 8000),
            (5, at(days=-1), "kia", 2022, 7500),
        ],
        **CAR,
    )
    write_table(
        "monitored_cars",
        "obs_id side price_usd price_usd_pred",
        [
            (1, "reference", 100, 110),
            (2, "reference", 200, 200),
            (3, "current", 100, 100),
            (4, "current", 200, 190),
            (5, "current", 300, 250),
            (6, "current", 300, NAN),
        ],
        model_id=1,
    )
    write_table(
        "price_models",
        "model_id intercept",
        [(7, 8000)],
        model_name="m",
        created_at=at(),
    )
    write_table(
        "model_terms",
        "term_no feature coef feature_mean feature_std",
        [
            (2, "car_age", -1000, 4, 2),
            (1, "owner_count", -100, 2, 0),
            (3, "sunroof", 50, 1, 2),
        ],
        model_id=7,
    )
    write_table(
        "car_features",
        "car_id car_age owner_count",
        [(1, 2, 1), (2, 8, 3)],
        **DEFAULT_CAR,
    )
    write_table(
        "feature_updates", "mileage_kmpl", [[10], [20], [None], [NAN], [NAN], [-INF]]
    )
    batch_cars = [
        (1, "Kia", 2015),
        (2, "Kia", 2021),
        (3, "Ford", 2021),
        (4, "BMW", 2021),
    ]
    write_table(
        "batch_cars", "row_id brand make_year", [*batch_cars, (5, "Kia", 2025)], **CAR
    )
    drift_checks = [
        check(1, True, [0.5, 0.4, 0.3, 0.2, 0.05, 0.9], mae=0.87),
        check(2, True, [], mae=0.9),
        check(3, None, [0.01, NAN, 0.6], r2=0.74),
    ]
    add_rows(data_dir, "drift_checks", drift_checks)
    write_table(
        "prediction_log",
        "event_id latency_s error_type",
        [(1, 0.1), (1, 0.1), (2, 0.2), (3, 0.2), (4, 11), (5, 0.2, "timeout")],
        **{
            "ts": at(),
            "model_id": 7,
            "predicted_price": 1.0,
            "confidence": 1.0,
            "batch_size": 1,
        },
    )

    def run_job(job_name, columns, condition="true"):
        df = (
            JOBS[job_name](spark, str(data_dir))
            .filter(condition)
            .select(*columns.split())
        )
        return [tuple(row.values()) for row in collect_rows(df.orderBy(*df.columns))]

    return run_job


def test_categorical_profile(result):
    columns = "distinct_values first_values top_value top_count"
    assert result(
        "categorical_profile", columns, "field IN ('brand', 'service_history')"
    ) == [
        (0, [], None, 0),
        (3, ["Kia", "Ford", "kia"], "Kia", 3),
    ]


def test_feature_statistics(result):
    columns = "name_group row_count null_count nan_count infinite_count mean_value publishable"
    assert result("feature_statistics", columns, "feature = 'mileage_kmpl'") == [
        ("numerical", 2, 0, 0, 0, 1, True),
        ("numerical", 6, 1, 2, 1, 15, False),
    ]


def test_onehot_encode_new_listings(result):
    actual = result("onehot_encode_new_listings", "listing_id indicators unseen_fields")
    assert actual == [(4, [1], []), (5, [0], ["brand"])]


def test_residual_diagnostics(result):
    skew = 6000 / (1400 / 3) ** 1.5 * math.sqrt(6)
    columns = "side actual_std pred_std residual_mean residual_skew"
    assert result("residual_diagnostics", columns) == [
        approx(("current", 100, math.sqrt(3800), 20, skew)),
        approx(("reference", math.sqrt(5000), 45, -5, None)),
    ]


def test_residual_histogram(result):
    actual = result(
        "residual_histogram", "bin_no bin_low bin_high row_count", "row_count > 0"
    )
    assert actual == [(0, -10, -8, 1), (5, 0, 2, 2), (10, 10, 12, 1), (29, 48, 50, 1)]


def test_residual_box_summary(result):
    columns = "q1 q2 q3 whisker_low whisker_high outliers"
    assert result("residual_box_summary", columns) == [(0, 0, 10, -10, 10, 1)]


def test_residual_qq_points(result):
    actual = result(
        "residual_qq_points", "residual_quantile normal_quantile", "pct IN (10, 50, 90)"
    )
    assert actual == [approx((-6, -1.2815516)), (0, 0), approx((34, 1.2815516))]


def test_prediction_intervals(result):
    margin = 1.96 * math.sqrt(440)
    assert result(
        "prediction_intervals", "upper_bound covered coverage", "obs_id > 3"
    ) == [
        approx((190 + margin, True, 0.8)),
        approx((250 + margin, False, 0.8)),
    ]


def test_performance_drift(result):
    assert result(
        "performance_drift", "metric reference_value current_value failed degraded"
    ) == [
        ("mae", 5, 20, True, False),
        approx(("mape", 5, 65 / 9, True, False)),
        ("max_abs_error", 10, 50, True, False),
        ("mean_error", 5, -20, True, False),
        approx(("r2", 0.98, 0.87, True, True)),
        approx(("rmse", math.sqrt(50), math.sqrt(2600 / 3), True, False)),
    ]


def test_contribution_importance(result):
    assert result("contribution_importance", "place feature mean_abs_contribution") == [
        (1, "car_age", 1500),
        (2, "owner_count", 100),
        (3, "sunroof", 25),
    ]


def test_partial_dependence(result):
    actual = result(
        "partial_dependence", "grid_value mean_price std_price", "feature = 'car_age'"
    )
    assert actual == [approx((2, 8975, 100)), approx((8, 5975, 100))]


def test_align_model_inputs(result):
    actual = result("align_model_inputs", "row_id model_id inputs", "row_id IN (1, 5)")
    assert actual == [(1, 7, [-1, 3, -0.5])]


def test_market_comparison(result):
    columns = "row_id predicted_price market_rows market_low standing"
    assert result("market_comparison", columns) == [
        (1, 5075, 3, 7000, "below"),
        (2, 8075, 3, 7000, "within"),
        (3, 8075, 1, 6000, "above"),
        (4, 8075, 0, None, "unknown"),
    ]


def test_top_drifted_features(result):
    actual = result("top_drifted_features", "place feature p_value")
    assert actual == [
        (1, "a", 0.01),
        (2, "e", 0.05),
        (3, "d", 0.2),
        (4, "b", 0.4),
        (5, "c", 0.6),
    ]


def test_monitoring_alert_rollup(result):
    assert result("monitoring_alert_rollup", "check_id messages severity") == [
        (2, ["prediction_drift"], "medium"),
        (3, ["services_unhealthy", "data_drift", "degraded", "retrain"], "high"),
    ]


def test_stream_metric_histograms(result):
    actual = result(
        "stream_metric_histograms", "metric bucket_no upper_bound cumulative_count"
    )
    bounds = {
        "batch_size": "1 5 10 25 50 100 250 500 1000",
        "confidence": ".1 .2 .3 .4 .5 .6 .7 .8 .9 .95 1",
        "latency_s": ".001 .005 .01 .025 .05 .075 .1 .25 .5 .75 1 2.5 5 7.5 10",
        "predicted_price": "1000 5000 10000 15000 20000 25000 30000 40000 50000 75000 100000",
    }
    expected = [
        bound for text in bounds.values() for bound in (*map(float, text.split()), None)
    ]
    assert [row[2] for row in actual] == expected
    assert [row[3] for row in actual if row[0] == "latency_s"] == [
        *[0] * 6,
        1,
        *[3] * 8,
        4,
    ]


def test_stream_latency_quantiles(result):
    actual = result("stream_latency_quantiles", "window_end event_count p50_s p95_s")
    assert actual == [
        (at(minutes=minute), 4, approx(0.175), 10) for minute in range(1, 6)
    ]
