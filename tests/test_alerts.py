"""Tests for shuffle volume and edge-case handling in alerts and incidents."""

import random

from forecourt.frames import create_local_df
from forecourt.functions.clock import EPOCH, MINUTE
from forecourt.operators import alert_rules
from forecourt.plans.incidents import _build_alerts, alert_incidents
from forecourt.sources.catalog import read_table
from tests.support import (
    NAN,
    add_rows,
    assert_same_rows,
    at,
    count_operator_input_rows,
    collect_rows,
)

MINUTE_COUNTS_SCHEMA = (
    "instance_id long, minute timestamp, predictions long, errors long"
)


def test_minute_counts_are_not_shuffled_once_per_window(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    minute_counts = create_local_df(
        spark, [(1, at(minutes=n), 1, 0) for n in range(600)], MINUTE_COUNTS_SCHEMA
    )
    intervals = alert_rules.window_firing_intervals(
        minute_counts.repartition("minute"), alert_rules.RATE_RULES
    )
    assert max(count_operator_input_rows(intervals, "Exchange")) < 700


def test_windows_span_hour_boundaries_and_sum_duplicate_minutes(spark):
    starts = {None: -2, **{key: key - 8 for key in range(10)}}
    rows = [
        (key, at(minutes=start + n), 0, 16)
        for key, start in starts.items()
        for n in (0, 1)
    ]
    minute_counts = create_local_df(
        spark, [*rows, *rows, (1, None, 0, 1000)], MINUTE_COUNTS_SCHEMA
    )
    alerts = collect_rows(
        alert_rules.window_alerts(minute_counts, alert_rules.RATE_RULES)
    )
    assert len(alerts) == len(starts)
    for alert in alerts:
        expected_times = [
            at(minutes=starts[alert["instance_id"]] + n) for n in (1, 6, 7)
        ]
        assert list(alert.values())[1:] == [
            "HighPredictionErrorRate",
            *expected_times,
            64 / 300,
        ]
    assert alert_rules.window_alerts(
        minute_counts.limit(0), alert_rules.RATE_RULES
    ).isEmpty()


def test_incidents_deduplicate_events_and_skip_null_instance_ids(spark, tmp_path):
    errors_by_instance = {
        1: ["timeout", "timeout"],
        2: ["timeout", "crash"],
        None: ["timeout", "crash"],
    }
    events = [
        {
            "event_id": n,
            "instance_id": instance_id,
            "ts": at(minutes=n // 16 - 3),
            "error_type": error_type,
        }
        for instance_id, error_types in errors_by_instance.items()
        for error_type in error_types
        for n in range(32)
    ]
    add_rows(tmp_path, "metric_samples", [])
    (incident,) = collect_rows(
        alert_incidents(spark, add_rows(tmp_path, "prediction_log", events))
    )
    expected_times = at(minutes=3), at(minutes=4)
    assert list(incident.values()) == [
        "HighPredictionErrorRate",
        *expected_times,
        "warning",
        1,
        1,
        1,
    ]


def test_healthy_samples_are_pruned_before_shuffle(spark, configure, tmp_path):
    configure("spark.sql.adaptive.enabled", "false")
    series = {
        "instance_id": 1,
        "metric": "system_cpu_usage_percent",
        "series_label": "",
    }
    rows = [{**series, "ts": at(minutes=n), "reading": n / 10} for n in range(600)]
    add_rows(tmp_path, "prediction_log", [])
    input_dir = add_rows(
        tmp_path, "metric_samples", rows + [{**rows[0], "reading": 99.0}] * 600
    )
    prediction_log, samples = (
        read_table(spark, input_dir, t) for t in ("prediction_log", "metric_samples")
    )
    assert (
        max(
            count_operator_input_rows(
                _build_alerts(prediction_log, samples, at()), "Exchange"
            )
        )
        < 200
    )


def test_sample_pruning_preserves_alerts_with_irregular_sampling(spark, tmp_path):
    rng, rows = random.Random(1), []
    breach_values = {
        "up": 0.0,
        "system_disk_usage_percent": 95.0,
        "system_cpu_usage_percent": 99.0,
    }
    for instance_id, label, start in [
        (1, "", at()),
        (None, "/", at()),
        (2, None, EPOCH - 300 * MINUTE),
    ]:
        for metric, breach_value in breach_values.items():
            series = {
                "instance_id": instance_id,
                "metric": metric,
                "series_label": label,
            }
            ts = start
            rows.append({**series, "reading": breach_value})
            for _ in range(150):
                healthy = rng.choices([1.0, NAN, None], k=rng.choice([1, 1, 2, 20]))
                for reading in [breach_value] * rng.choice([1, 2, 5, 15, 30]) + healthy:
                    ts += (
                        rng.choices([0.01, 0.25, 1, 1.5, 1.6], [9, 20, 9, 3, 1])[0]
                        * MINUTE
                    )
                    rows += [{**series, "ts": ts, "reading": reading}] * rng.choice(
                        [1, 1, 2]
                    )
    rng.shuffle(rows)
    samples = read_table(
        spark, add_rows(tmp_path, "metric_samples", rows), "metric_samples"
    )
    evaluations = alert_rules.evaluate_gauges(samples)
    expected = collect_rows(alert_rules.gauge_firing_intervals(evaluations.distinct()))
    assert (
        len({(interval["instance_id"], interval["metric"]) for interval in expected})
        == 9
    )
    assert_same_rows(
        alert_rules.gauge_firing_intervals(
            alert_rules.select_alert_samples(evaluations)
        ),
        expected,
    )
