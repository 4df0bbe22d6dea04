"""Test jobs that consume other jobs' persisted outputs, including high-cardinality features."""

import numpy as np
import pytest

from forecourt import cars
from forecourt.plans import (
    handover,
    monitoring,
    offline,
    streams,
)
from forecourt.plans.drift_sql import DRIFT_BINARY, DRIFT_CATEGORICAL, DRIFT_CONTINUOUS
from forecourt.plans.streams_sql import STREAM_HOURLY_DRIFT
from forecourt.sources.catalog import EmptySourceError
from forecourt.sources.tables import Table
from tests.support import (
    add_rows,
    assert_same_rows,
    at,
    index_by_key,
    copy_tables,
    collect_rows,
    run_sql,
)


def test_monitoring_uses_stored_baseline(spark, small, tmp_path, out):
    baseline_path = str(tmp_path / "baseline")
    with pytest.raises(FileNotFoundError):
        handover.monitor_against_baseline(spark, small, out, baseline=baseline_path)
    sample = collect_rows(
        monitoring.monitoring_baseline(spark, small, baseline_path, size=200)
    )
    add_rows(
        tmp_path, "monitored_cars", [{**row, "side": "reference"} for row in sample]
    )
    current = collect_rows(run_sql(small, "FROM monitored_cars WHERE side = 'current'"))
    data_dir = add_rows(tmp_path, "monitored_cars", current)

    results = collect_rows(
        handover.monitor_against_baseline(spark, small, out, baseline=baseline_path)
    )
    queries = [DRIFT_CONTINUOUS, DRIFT_CATEGORICAL, DRIFT_BINARY]
    for name, sql in zip(["continuous", "categorical", "binary"], queries):
        expected = run_sql(data_dir, sql)
        common_cols = [
            column for column in expected.column_names if column != "categories"
        ]
        actual = [
            {c: row[c] for c in common_cols}
            for row in results
            if row["test_name"] == name
        ]
        assert_same_rows(actual, expected.select(common_cols))
    assert {row["drift_score"] for row in results} == {
        sum(row["drifted"] for row in results) / 25
    }

    (summary,) = collect_rows(
        monitoring.monitoring_run(spark, small, baseline=baseline_path)
    )
    assert (summary["drift_score"], summary["r2_change"]) == (
        results[0]["drift_score"],
        None,
    )
    hourly_df = streams.stream_hourly_drift(spark, small, baseline=baseline_path)
    assert_same_rows(hourly_df, run_sql(data_dir, STREAM_HOURLY_DRIFT))


def test_high_cardinality_categories_are_all_candidate_features(spark, tmp_path, out):
    rng = np.random.default_rng(4)
    premiums = rng.integers(0, 3000, 2001)
    brands = np.arange(16_008) // 8
    years = rng.integers(2005, 2025, 16_008)
    defaults = dict(
        zip(cars.LISTING_FIELDS, [0, 17.5, 1500, "Petrol", 1, 0, "", "Manual", "Red"])
    )
    listings = [
        defaults
        | {"service_history": "Full", "accidents_reported": 0, "insurance_valid": "Yes"}
        | {"make_year": year, "mileage_kmpl": 15 + i % 8, "brand": f"make {brand}"}
        | {"price_usd": 300 * (year - 2000) + int(premiums[brand])}
        for i, (brand, year) in enumerate(zip(brands.tolist(), years.tolist()))
    ]
    source_rows = [
        {**row, "listing_id": n, "ingested_at": at()} for n, row in enumerate(listings)
    ]
    add_rows(tmp_path, "listings", source_rows)
    lines = [cars.LISTING_FIELDS, *(map(str, row.values()) for row in listings[:8800])]
    export = {"file_id": 1, "csv_text": "\n".join(map(",".join, lines))}
    add_rows(tmp_path, "listing_files", [export])
    data_dir = copy_tables(tmp_path, "sf0.001", "batch_cars")

    scored_df = handover.train_and_score_published_group(spark, data_dir, out).filter(
        "split = 'train'"
    )
    prices = index_by_key(
        scored_df.drop("feature_names"), "record_id", "predicted_price"
    )
    assert len(scored_df.first()["feature_names"]) > 1990
    assert prices == pytest.approx(
        {n: listings[n]["price_usd"] for n in prices}, abs=0.01
    )
    offline_df = offline.offline_train_evaluate(
        spark, data_dir, stages=["preprocess", "train"]
    )
    assert offline_df.filter(
        "split = 'train' AND abs(predicted_price - price_usd) > 200"
    ).isEmpty()
    assert offline_df.count() == 8800
