from forecourt.plans import checks, service
from forecourt.plans.checks_sql import RETRAIN_DECISIONS
from forecourt.sources.tables import Table
from tests.support import (
    NAN,
    add_rows,
    assert_same_rows,
    at,
    index_by_key,
    collect_rows,
    run_sql,
)


def write_prediction_log(data_dir, *events):
    """Write each event twice to simulate duplicate delivery, defaulting `instance_id` to 1."""
    rows = [
        {"event_id": i, "instance_id": 1, **event} for i, event in enumerate(events)
    ]
    return add_rows(data_dir, "prediction_log", rows * 2)


def test_retention_keeps_latest_events_and_is_idempotent(spark, tmp_path, out):
    timestamps = [
        at(days=-30, seconds=-1),
        at(days=-30),
        at(days=-1),
        at(days=-1),
        at(days=-1),
        at(),
    ]
    events = [{"ts": ts, "confidence": NAN} for ts in timestamps]
    data_dir = write_prediction_log(
        tmp_path / "raw", *events, {"ts": at(days=-31), "instance_id": 2}
    )
    report_df = service.prediction_log_retention(spark, data_dir, out, max_events=3)
    assert {
        key: tuple(row.values())[1:]
        for key, row in index_by_key(report_df, "instance_id").items()
    } == {
        1: (3, 1, 2, 3, at(days=-1)),
        2: (0, 1, 0, None, None),
    }
    retained_events = Table(spark, f"{out}/prediction_log").read().toArrow()
    expected_sql = "SELECT DISTINCT * FROM prediction_log WHERE event_id IN (3, 4, 5)"
    assert_same_rows(retained_events, run_sql(data_dir, expected_sql))

    rerun_dir = add_rows(tmp_path / "trimmed", "prediction_log", retained_events)
    (row,) = collect_rows(
        service.prediction_log_retention(spark, rerun_dir, max_events=3)
    )
    assert (row["kept"], row["expired"], row["overflowed"]) == (3, 0, 0)


def test_health_status_thresholds_are_exclusive(spark, tmp_path):
    events = [
        {
            "ts": at(),
            "instance_id": error_count,
            "error_type": "timeout" if i < error_count else None,
        }
        for error_count in (2, 3, 5, 6)
        for i in range(20)
    ]
    health_df = service.service_health(spark, write_prediction_log(tmp_path, *events))
    expected = {2: "healthy", 3: "degraded", 5: "degraded", 6: "unhealthy"}
    assert index_by_key(health_df, "instance_id", "status") == expected


def test_latency_alert_fires_only_after_full_hold_duration(spark, tmp_path):
    slow_requests = [(1, -3), (2, -3), (2, -2)]
    events = [
        {"instance_id": instance_id, "ts": at(minutes=m), "latency_s": 1.5}
        for instance_id, m in slow_requests
    ]
    (alert,) = collect_rows(
        service.latency_confidence_alerts(
            spark, write_prediction_log(tmp_path, *events)
        )
    )
    expected_times = [at(minutes=minutes) for minutes in (-2, 3, 4)]
    assert list(alert.values()) == [2, "HighPredictionLatency", *expected_times]


def test_continuous_drift_triggers_one_retrain_per_day(spark, tmp_path):
    drifted_check = {
        "deployment_id": 1,
        "feature_tests": [{"feature": "car_age", "p_value": 0.0}],
    }
    timestamps = [at(hours=14, seconds=70 * i) for i in range(4000)]
    rows = [
        {"check_id": i, "checked_at": ts, **drifted_check}
        for i, ts in enumerate(timestamps)
    ]
    data_dir = add_rows(tmp_path, "drift_checks", rows)
    decisions_df = checks.retrain_decisions(spark, data_dir)
    assert_same_rows(decisions_df, run_sql(data_dir, RETRAIN_DECISIONS))
    assert decisions_df.filter("decision = 'retrain'").count() == 4
