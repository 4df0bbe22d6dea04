import numpy as np
import pytest

from forecourt.frames import create_local_df
from forecourt.operators import drift, sampling
from forecourt.plans import monitoring
from forecourt.plans.feature_groups import CAR_VIEW
from forecourt.plans.service_sql import PREDICTION_SUMMARY_24H
from forecourt.plans.streams_sql import STREAM_MONITORING_STATE
from forecourt.sources.catalog import SchemaError, read_table
from forecourt.sources.tables import Table
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    index_by_key,
    collect_rows,
    run_sql,
    read_stored_table,
)


def run_drift_test(spark, test, reference, current):
    dfs = [
        create_local_df(spark, [(x,) for x in sample], "x double")
        for sample in (reference, current)
    ]
    (row,) = collect_rows(
        test(*(drift.numeric_value_counts(df, ["x"]) for df in dfs), ["x"])
    )
    return row["statistic"], row["p_value"], row["drifted"]


@pytest.mark.parametrize(
    "test", [drift.ks_test, drift.chi_square_test, drift.proportion_test]
)
def test_drift_on_matching_constant_and_all_null_samples(spark, test):
    assert run_drift_test(spark, test, [0, 1, 1] * 7, [0, 1, 1] * 11) == (0, 1, False)
    assert run_drift_test(spark, test, [0] * 5, [0] * 3) == (0, 1, False)
    assert run_drift_test(spark, test, [None], [0, 1]) == (None, None, False)
    assert run_drift_test(spark, test, [0] * 100, [1] * 100)[1:] == (0, True)


def test_ks_statistic_is_symmetric_and_exact_per_group(spark, many_partitions):
    rng = np.random.default_rng(8)
    reference = rng.integers(0, 300, 500).tolist()
    groups = {
        g: rng.integers(40 * g - 60, 200 + 60 * g, 30 + 100 * g).tolist()
        for g in range(4)
    }
    rows = [(g, x) for g, sample in groups.items() for x in sample]
    current_df = create_local_df(spark, rows, "g int, x double")
    baseline_df = drift.numeric_value_counts(
        create_local_df(spark, [(x,) for x in reference], "x double"), ["x"]
    )
    result_df = drift.ks_test(
        baseline_df, drift.numeric_value_counts(current_df, ["x"], ["g"]), ["x"], ["g"]
    )
    for g, statistic in index_by_key(result_df, "g", "statistic").items():
        a, b = np.array(reference), np.array(groups.pop(g))
        cdf_diffs = [
            abs((a <= value).mean() - (b <= value).mean()) for value in [*a, *b]
        ]
        assert statistic == pytest.approx(max(cdf_diffs))
    assert not groups
    assert run_drift_test(spark, drift.ks_test, b.tolist(), reference)[
        0
    ] == pytest.approx(statistic)


def test_baseline_is_deterministic_uniform_sample(spark, medium, tmp_path, out):
    sample_df = monitoring.monitoring_baseline(spark, medium, out)
    sampled_ids = index_by_key(sample_df, "sample_no", "car_id")
    assert [sampled_ids[n] for n in range(1, 1001)] == sorted(set(sampled_ids.values()))
    features_df = read_table(spark, medium, "car_features")
    expected_df = features_df.join(sample_df.select("car_id"), "car_id").drop(
        "event_ts"
    )
    assert_same_rows(sample_df.drop("sample_no"), expected_df)
    for sort_col in ("car_id", "price_usd"):
        ids = features_df.orderBy(sort_col).toArrow()["car_id"].to_numpy()
        quartiles = np.array_split(np.isin(ids, list(sampled_ids.values())), 4)
        assert all(180 <= quartile.sum() <= 320 for quartile in quartiles)
    processed_df = Table(spark, f"{out}/processed", "csv").read()
    assert (processed_df.columns, processed_df.count()) == (
        CAR_VIEW.model_columns,
        len(ids),
    )

    reversed_dir = add_rows(
        tmp_path, "car_features", read_stored_table("sf0.01", "car_features")[::-1]
    )
    assert_same_rows(monitoring.monitoring_baseline(spark, reversed_dir), sample_df)


@pytest.mark.parametrize("factor", [0.2, 3])
def test_sample_is_independent_of_oversampling_factor(spark, monkeypatch, factor):
    df = spark.range(5000)
    monkeypatch.setattr(sampling, "SHORTLIST_FACTOR", 1000)
    expected_df = sampling.sample_fixed_size(df, "id", 50, seed=1)
    monkeypatch.setattr(sampling, "SHORTLIST_FACTOR", factor)
    assert_same_rows(sampling.sample_fixed_size(df, "id", 50, seed=1), expected_df)


def test_baseline_includes_all_rows_of_small_feature_group(spark, awkward):
    assert monitoring.monitoring_baseline(spark, awkward).count() == 400


def test_monitoring_run_is_idempotent_and_respects_cooldown(spark, medium, out):
    monitor = monitoring.Monitor(spark, out)
    monitor.update_state(owner="pricing", last_trained_at=at(hours=-24))
    for _ in range(2):
        (summary,) = collect_rows(monitoring.monitoring_run(spark, medium, out))
    assert summary["retrain"]
    assert (monitor.check_log.read().count(), monitor.column_log.read().count()) == (
        1,
        25,
    )
    assert (monitor.summaries.length(), monitor.retraining_requests.length()) == (1, 1)
    assert "data_drift" in monitor.retraining_requests.latest()["reasons"]
    assert (
        monitoring.RECOMMENDATIONS["retrain"]
        in monitor.summaries.latest()["recommendations"]
    )
    state = monitor.state.latest()
    assert (state["owner"], state["last_status"]) == ("pricing", summary["status"])

    monitor.update_state(last_trained_at=at())
    (cooldown_summary,) = collect_rows(
        monitoring.monitoring_run(spark, medium, out, now=at(hours=1))
    )
    assert cooldown_summary == {**summary, "retrain": False}
    assert (monitor.check_log.read().count(), monitor.retraining_requests.length()) == (
        2,
        1,
    )


def test_current_data_is_read_from_first_usable_source(spark, small, tmp_path, out):
    reference_df = read_table(spark, small, "monitored_cars").filter(
        "side = 'reference'"
    )
    paths = [f"{tmp_path}/{name}" for name in ("absent", "blank", "same", "narrow")]
    source_dfs = [reference_df.limit(0), reference_df, reference_df.drop("car_age")]
    for path, df in zip(paths[1:], source_dfs, strict=True):
        df.write.parquet(path)
    (summary,) = collect_rows(
        monitoring.monitoring_run(spark, small, out, current_paths=paths)
    )
    assert (summary["drifted_features"], summary["severity"]) == (0, "low")
    assert monitoring.Monitor(spark, out).summaries.latest()["source"] == paths[2]
    with pytest.raises(SchemaError, match="car_age"):
        monitoring.monitoring_run(spark, small, current_paths=paths[3:])


def test_export_includes_summaries(spark, small, out):
    monitoring.monitoring_export(spark, small, out)
    expected = {
        "prediction_summary": PREDICTION_SUMMARY_24H,
        "drift_summary": STREAM_MONITORING_STATE,
    }
    for name, sql in expected.items():
        assert_same_rows(
            Table(spark, f"{out}/{name}", "json").read(), run_sql(small, sql)
        )
    assert not Table(spark, f"{out}/feature_scores", "json").read().isEmpty()
