"""Test that streaming results are independent of row order, micro-batch boundaries and restarts."""

import random
import threading
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.functions.clock import MINUTE
from forecourt.plans import streams
from forecourt.session import BATCH_BYTES_SETTING
from forecourt.sources.catalog import stream_table
from forecourt.sources.registry import get_latest_model
from forecourt.sources.tables import Table
from forecourt.streaming.alerts import AbsenceAlerts
from forecourt.streaming.metrics import RecentPrices
from forecourt.streaming.serving import RequestScoring
from tests.support import (
    JOBS,
    add_rows,
    assert_same_rows,
    at,
    index_by_key,
    get_reference_sql,
    collect_rows,
    run_sql,
)

# Each entry is (job name, streaming source table, *static tables).
STREAMS = [
    ("stream_score_requests", "score_requests", "price_models", "model_terms"),
    ("stream_materialize_features", "feature_updates", "car_features"),
    ("stream_hourly_drift", "monitored_cars"),
    ("stream_data_quality", "listings"),
    ("stream_monitoring_state", "drift_checks"),
    ("stream_latest_gauges", "metric_samples"),
    ("stream_gauge_alerts", "metric_samples"),
    ("stream_record_predictions", "prediction_log"),
    ("stream_prediction_counters", "prediction_log"),
    ("stream_sliding_rates", "prediction_log"),
    ("stream_metric_histograms", "prediction_log"),
    ("stream_latency_quantiles", "prediction_log"),
    ("stream_serving_quantiles", "prediction_log"),
    ("stream_requests_per_minute", "prediction_log"),
    ("stream_recent_price_stats", "prediction_log"),
    ("stream_rate_alerts", "prediction_log"),
    ("stream_absence_alerts", "prediction_log"),
]


@pytest.fixture(scope="module")
def crash_after_next_commit():
    """Yield a set of output directories; add one to crash its job after the next table commit."""
    crash_dirs = set()
    original_commit = Table.commit
    lock = threading.Lock()

    def commit_and_inject_failure(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        with lock:
            if (output_dir := table.path.rsplit("/", 1)[0]) in crash_dirs:
                crash_dirs.remove(output_dir)
                raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "commit", commit_and_inject_failure)
        yield crash_dirs


@pytest.fixture(scope="module")
def interrupted_runs(
    spark, side_by_side, awkward, tmp_path_factory, crash_after_next_commit
):
    root = tmp_path_factory.mktemp("streams")

    def run_with_crash(job_name, source_table, *static_tables):
        input_dir = root / job_name / "in"
        output_dir = str(root / job_name / "out")
        for table in static_tables:
            add_rows(input_dir, table, run_sql(awkward, f"FROM {table}"))
        rows = run_sql(awkward, f"FROM {source_table}")
        if source_table == "monitored_cars":
            baseline = run_sql(awkward, f"FROM {source_table} WHERE side = 'reference'")
            add_rows(input_dir, source_table, baseline)
            rows = run_sql(awkward, f"FROM {source_table} WHERE side <> 'reference'")
        shuffled_indices = random.Random(2).sample(range(rows.num_rows), rows.num_rows)

        add_rows(input_dir, source_table, rows.take(shuffled_indices[0::3]))
        JOBS[job_name](spark, str(input_dir), output_dir)
        add_rows(input_dir, source_table, rows.take(shuffled_indices[1::3]))
        crash_after_next_commit.add(output_dir)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            JOBS[job_name](spark, str(input_dir), output_dir)
        add_rows(input_dir, source_table, rows.take(shuffled_indices[2::3]))
        expected = run_sql(awkward, get_reference_sql(job_name))
        assert expected.num_rows
        assert_same_rows(JOBS[job_name](spark, str(input_dir), output_dir), expected)

    return side_by_side("test_shuffled_batches_with_a_crash_in_between", run_with_crash)


@pytest.mark.parametrize("case", STREAMS, ids=lambda case: case[0])
def test_shuffled_batches_with_a_crash_in_between(interrupted_runs, case):
    interrupted_runs[case].result()


def make_event(event_id, ts, **overrides):
    defaults = {
        "instance_id": 1,
        "model_id": 1,
        "endpoint": "predict",
        "predicted_price": 100.0,
    }
    return {"event_id": event_id, "ts": ts, "arrived_at": ts, **defaults, **overrides}


def test_empty_source_returns_no_rows_and_resumes_when_files_arrive(
    spark, tmp_path, out
):
    (tmp_path / "prediction_log.parquet").mkdir()
    assert streams.stream_sliding_rates(spark, str(tmp_path), out).isEmpty()
    add_rows(tmp_path, "prediction_log", [make_event(1, at())])
    assert streams.stream_sliding_rates(spark, str(tmp_path), out).count() == 5


def test_late_samples_merge_and_retract_alerts(spark, tmp_path, out):
    def ingest_samples(reading, *minutes):
        series = {
            "instance_id": 1,
            "metric": "up",
            "series_label": "",
            "reading": reading,
        }
        add_rows(
            tmp_path,
            "metric_samples",
            [{**series, "ts": at(minutes=m)} for m in minutes],
        )
        alerts = collect_rows(streams.stream_gauge_alerts(spark, str(tmp_path), out))
        alert_times = [list(alert.values())[3:] for alert in alerts]
        return sorted([(ts - at()) / MINUTE for ts in alert] for alert in alert_times)

    assert ingest_samples(0.0, *range(-200, -60), *range(-59, 5)) == [
        [-200, -198, -61],
        [-59, -57, 4],
    ]
    assert ingest_samples(0.0, -60) == [[-200, -198, 4]]
    assert ingest_samples(1.0, -198.5, 2.5) == [[-198, -196, 2]]


def test_sustained_high_request_rate_fires_alert(spark, tmp_path):
    spark.range(6001 * 15).selectExpr(
        "id AS event_id",
        f"timestamp_seconds({at().timestamp():.0f} + id % 15 * 60) AS ts",
        "1L AS instance_id",
    ).write.parquet(f"{tmp_path}/prediction_log.parquet")
    (alert,) = collect_rows(streams.stream_rate_alerts(spark, str(tmp_path)))
    expected_times = [at(minutes=minutes) for minutes in (5, 15, 16)]
    assert list(alert.values()) == [
        1,
        "HighRequestRate",
        *expected_times,
        5 * 6001 / 300,
    ]


def test_absence_alert_fires_without_new_rows(spark, tmp_path, out):
    data_dir = add_rows(
        tmp_path, "prediction_log", [make_event(1, at()), make_event(2, at(hours=5))]
    )
    assert streams.stream_absence_alerts(
        spark, data_dir, out, now=at(minutes=90)
    ).isEmpty()
    open_alerts_df = streams.stream_absence_alerts(
        spark, data_dir, out, now=at(minutes=91)
    )
    assert index_by_key(open_alerts_df, "fired_at", "resolved_at") == {
        at(minutes=90): None
    }
    resolved_alerts_df = streams.stream_absence_alerts(
        spark, data_dir, out, now=at(hours=6)
    )
    assert index_by_key(resolved_alerts_df, "fired_at", "resolved_at") == {
        at(minutes=90): at(hours=5)
    }


def test_running_query_fires_absence_alert_when_source_is_idle(spark, tmp_path, out):
    data_dir = add_rows(tmp_path, "prediction_log", [make_event(1, at())])
    clock_times = [at(minutes=1)]
    job = AbsenceAlerts(spark, out, lambda: clock_times[-1])
    query = job.start(stream_table(spark, data_dir, "prediction_log"), MINUTE / 300)
    try:
        query.processAllAvailable()
        clock_times.append(at(hours=2))
        deadline = time.monotonic() + 60
        while job.alerts.read().isEmpty():
            assert time.monotonic() < deadline
    finally:
        query.stop()


def test_recent_prices_state_is_bounded(spark, configure, tmp_path, out):
    for batch in range(6):
        event_ids = [*range(10 * batch, 10 * batch + 10), 0]
        events = [make_event(i, at(seconds=i), predicted_price=i) for i in event_ids]
        add_rows(tmp_path, "prediction_log", events)
    job = RecentPrices(spark, out, size=3)
    configure(BATCH_BYTES_SETTING, "1")
    (stats,) = collect_rows(
        job.catch_up(stream_table(spark, str(tmp_path), "prediction_log"))
    )
    assert (stats["window_size"], stats["price_mean"], stats["unusual"]) == (
        3,
        58,
        True,
    )
    assert (job.newest.version(), job.newest.read().count()) == (6, 3)
    with pytest.raises(ValueError, match="use a new folder"):
        RecentPrices(spark, out, size=5)


def test_deduplicates_late_requests_and_reads_only_affected_partitions(
    spark, tmp_path, out, monkeypatch
):
    def ingest_events(*events):
        data_dir = add_rows(tmp_path, "prediction_log", events)
        counts_df = streams.stream_requests_per_minute(spark, data_dir, out)
        return index_by_key(counts_df, "minute_start", "requests")

    def read_and_track_partitions(table, days=None):
        df = original_read(table, days)
        scanned_partitions.update(
            Path(file).parts[-3] for file in df.inputFiles() if "/events/" in file
        )
        return df

    scanned_partitions = set()
    original_read = Table.read
    late_ts = at(days=-30)
    assert ingest_events(
        make_event(1, at()), make_event(1, at()), make_event(2, late_ts)
    ) == {at(): 1, late_ts: 1}
    monkeypatch.setattr(Table, "read", read_and_track_partitions)
    assert ingest_events(make_event(2, late_ts), make_event(3, late_ts)) == {
        at(): 1,
        late_ts: 2,
    }
    assert scanned_partitions == {f"_day={late_ts.timestamp() // 86400:.0f}"}


def test_extending_multi_day_alert_does_not_rewrite_closed_alerts(spark, tmp_path, out):
    def ingest_samples(first_minute, last_minute):
        series = {"instance_id": 1, "metric": "up", "series_label": "", "reading": 0.0}
        samples = [
            {**series, "ts": at(minutes=minute)}
            for minute in range(first_minute, last_minute + 1)
        ]
        data_dir = add_rows(tmp_path, "metric_samples", samples)
        alerts_df = streams.stream_gauge_alerts(spark, data_dir, out)
        return index_by_key(alerts_df, "fired_at", "last_breach_at"), set(
            alerts_df.inputFiles()
        )

    closed_alerts, files_before = ingest_samples(-9000, -8990)
    ingest_samples(0, 3000)
    alerts, files_after = ingest_samples(3001, 6000)
    assert alerts == closed_alerts | {at(minutes=2): at(minutes=6000)}
    assert files_before < files_after


def test_resolving_old_absence_alert_does_not_rewrite_closed_alerts(
    spark, tmp_path, out
):
    def ingest_events(now, *events):
        data_dir = add_rows(tmp_path, "prediction_log", events)
        alerts_df = streams.stream_absence_alerts(spark, data_dir, out, now=now)
        return index_by_key(alerts_df, "silent_since", "resolved_at"), set(
            alerts_df.inputFiles()
        )

    _, files_before = ingest_events(
        at(days=5), make_event(1, at()), make_event(2, at(hours=3))
    )
    alerts, files_after = ingest_events(
        at(days=9, minutes=1), make_event(3, at(days=9))
    )
    assert alerts == {at(): at(hours=3), at(hours=3): at(days=9)}
    assert len(files_before & files_after) == 1


def test_invalid_requests_go_to_dead_letter_table_with_reasons(spark, awkward, out):
    streams.stream_score_requests(spark, awkward, out)
    model = get_latest_model(spark, awkward)
    job = RequestScoring(spark, out, model)
    assert {row["model_id"] for row in collect_rows(job.predictions.read())} == {
        model.model_id
    }
    dead_letters = collect_rows(job.dead_letters.read())
    assert all(record["reasons"] for record in dead_letters)
    rejection_reasons = {
        record["reasons"][0]
        for record in dead_letters
        if record["status"] == "rejected"
    }
    expected = {
        "missing_body",
        "malformed_body",
        "no_cars",
        "too_many_cars",
        "car_is_null",
    }
    assert rejection_reasons == expected
