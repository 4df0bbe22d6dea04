import logging
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import create_local_df
from forecourt.operators import encoding
from forecourt.operators.design import Design
from forecourt.operators.moments import Moments
from forecourt.operators.selection import SelectionResult
from forecourt.plans import feature_groups, features
from forecourt.plans.cleaning_sql import CLEAN_LISTINGS
from forecourt.plans.feature_groups import CAR_VIEW, GROUP_NAME
from forecourt.plans.feature_groups_sql import UPSERT_FEATURE_GROUP
from forecourt.sources.catalog import EmptySourceError, SchemaError, read_table
from forecourt.sources.feature_store import FeatureGroup, FeatureView
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table
from tests import brute_force
from tests.support import (
    add_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
    read_stored_table,
)


def test_derived_features_are_reported(spark, small, out):
    rows = collect_rows(features.engineer_features(spark, small, out))
    report = Journal(spark, f"{out}/report").latest()
    ages = [row["car_age"] for row in rows if row["car_age"] is not None]
    expected = {"min": min(ages), "max": max(ages), "mean": np.mean(ages)}
    assert report["car_age"] == pytest.approx(expected)
    for name in ("has_accident", "service_history_encoded"):
        assert report[name] == Counter(str(row[name]) for row in rows)
    assert report["service_unmapped"] == sum(row["service_unmapped"] for row in rows)


def test_saved_scaling_params_reproduce_scaled_values(spark, small, out):
    scaled_df = features.standardize_features(spark, small, out)
    params = [
        encoding.ScalingParams(**row)
        for row in collect_rows(Table(spark, f"{out}/scaling").read())
    ]
    reproduced_df = encoding.standardize(
        read_table(spark, small, "monitored_cars"), params
    )
    assert_same_rows(reproduced_df.select(*scaled_df.columns), scaled_df)


def test_moments_from_ordinals_match_dense_one_hot_encoding(spark):
    rng = np.random.default_rng(3)
    kinds = rng.integers(0, 90, 600)
    sizes = rng.integers(0, 4, 600)
    x, y = rng.normal(1000, 5, size=(2, 600))
    rows = zip(range(600), map(str, kinds), map(str, sizes), x.tolist(), y.tolist())
    df = create_local_df(
        spark, rows, "id long, kind string, size string, x double, y double"
    )
    indicators = {f"kind_{n}": ("kind", str(n)) for n in range(1, 95)}
    indicators |= {f"size_{n}": ("size", str(n)) for n in range(1, 3)}
    design = Design(["x", *indicators], indicators)
    dense = np.array(
        [x, y, *(kinds == n for n in range(1, 95)), sizes == 1, sizes == 2]
    )

    encoded_df = design.encode(df)
    actual = design.moments(encoded_df, "y", F.nullif(F.col("id") % 3, F.lit(0)))
    for fold, moments in {0: actual.test, **actual.folds}.items():
        expected = Moments.of(["x", "y", *indicators], dense[:, fold::3])
        for name in ("mean", "scatter", "low", "high"):
            assert np.allclose(getattr(moments, name), getattr(expected, name))
    vectors = index_by_key(encoded_df.withColumn("all", design.values()), "id", "all")
    assert np.array_equal(
        [vectors[n] for n in range(600)], np.delete(dense, 1, axis=0).T
    )


@pytest.mark.parametrize(
    ("missing", "copies", "score", "selected", "advice"),
    [
        (0, 0, 80, 8, []),
        (1, 0, 99, 10, ["Fill the missing values", "Few candidates were dropped"]),
        (
            0,
            1,
            79.9,
            2,
            ["Some cars are equal", "Most candidates", "The quality score is low"],
        ),
    ],
)
def test_assess_group_returns_applicable_recommendations(
    missing, copies, score, selected, advice
):
    quality = {
        "missing_cells": missing,
        "duplicate_rows": copies,
        "quality_score": score,
    }
    selection = SelectionResult(
        "elimination", list("abcdefghij"), list("abcdefghij")[:selected]
    )
    actual = feature_groups.assess_group({"row_count": 100, **quality}, selection)[
        "recommendations"
    ]
    assert len(actual) == len(advice) and all(map(str.startswith, actual, advice))


@pytest.fixture(scope="module")
def built(spark, small, tmp_path_factory):
    store_path = str(tmp_path_factory.mktemp("store"))
    rows = index_by_key(
        feature_groups.build_feature_group(spark, small, store_path), "car_id"
    )
    return store_path, [rows[car_id] for car_id in range(1, len(rows) + 1)]


def test_feature_group_matches_brute_force_selection(spark, small, built):
    store_path, rows = built
    cleaned = run_sql(small, f"FROM ({CLEAN_LISTINGS}) ORDER BY listing_id").to_pandas()
    candidates = {
        **{
            name: cleaned[name] for name in ("mileage_kmpl", "engine_cc", "owner_count")
        },
        "car_age": 2025 - cleaned.make_year,
        "has_accident": cleaned.accidents_reported > 0,
        "service_history_encoded": cleaned.service_history.map(
            {"Partial": 1, "Full": 2}
        ).fillna(0),
    }
    indicators = FeatureGroup(spark, store_path, GROUP_NAME).metadata()["details"][
        "indicators"
    ]
    categories = [
        [f, value] for f in cars.ONE_HOT_FIELDS for value in sorted(set(cleaned[f]))[1:]
    ]
    assert list(indicators.values()) == categories
    candidates |= {
        name: cleaned[field] == value for name, (field, value) in indicators.items()
    }
    x = np.array(list(candidates.values()), float).T
    y = cleaned.price_usd.to_numpy()
    last_size, _, best_size = brute_force.elimination(
        x, y, np.arange(1, len(y) + 1) % 5
    )
    selected_indices = [i for i in range(len(candidates)) if last_size[i] <= best_size]

    assert [row["listing_id"] for row in rows] == list(cleaned.listing_id)
    names = [list(candidates)[i] for i in selected_indices]
    assert all(row["feature_names"] == names for row in rows)
    assert np.array_equal(
        [row["feature_values"] for row in rows], x[:, selected_indices]
    )


def test_feature_group_is_published_with_view_and_report(spark, built):
    store_path, rows = built
    metadata = FeatureGroup(spark, store_path, GROUP_NAME).metadata()
    details = metadata["details"]
    names = rows[0]["feature_names"]
    assert metadata["view"] == {
        "key": "car_id",
        "event_time": "event_ts",
        "label": "price_usd",
        "features": names,
        "indicators": {
            name: spec for name, spec in details["indicators"].items() if name in names
        },
    }
    assert metadata["row_count"] == details["stages"]["final"]["rows"] == len(rows)
    assert details["cleaning"]["fill_values"]["numbers"].keys() == set(
        cars.NUMERIC_FIELDS
    )
    assert details["quality"]["quality_score"] > 80
    assert details["warnings"] == []


def test_build_skips_existing_version_and_rejects_empty_source(spark, empty, built):
    store_path, rows = built
    assert feature_groups.build_feature_group(spark, empty, store_path).count() == len(
        rows
    )
    with pytest.raises(EmptySourceError):
        feature_groups.build_feature_group(spark, empty, store_path, version=2)
    assert not FeatureGroup(spark, store_path, GROUP_NAME, 2).exists()


def test_small_feature_group_is_published_with_warnings(spark, tmp_path, caplog):
    data_dir = add_rows(
        tmp_path, "listings", read_stored_table("sf0.001", "listings").slice(0, 60)
    )
    with caplog.at_level(logging.WARNING, "forecourt"):
        feature_groups.build_feature_group(spark, data_dir, method="combined")
    assert "few_rows" in caplog.text


def test_interrupted_publish_leaves_no_partial_feature_group(spark, small, out):
    def interrupt(written_df):
        raise KeyboardInterrupt

    group = FeatureGroup(spark, out, "cars")
    with pytest.raises(KeyboardInterrupt):
        group.publish(read_table(spark, small, "car_features"), CAR_VIEW, interrupt)
    assert not group.exists()


def test_publish_rejects_array_features(spark, out):
    df = create_local_df(
        spark, [], "id long, time timestamp, y double, tags array<int>"
    )
    with pytest.raises(TypeError, match="array<int>"):
        FeatureGroup(spark, out, "cars").publish(
            df, FeatureView("id", "time", "y", ["tags"])
        )


def test_upsert_is_idempotent_and_independent_of_batching(spark, awkward, out):
    group = FeatureGroup(spark, out, "cars")
    group.publish(read_table(spark, awkward, "car_features"), CAR_VIEW)
    updates_df = read_table(spark, awkward, "feature_updates")
    for batch_filter in ("ingest_seq < 200", "ingest_seq >= 200", "ingest_seq < 200"):
        group.upsert(updates_df.where(batch_filter))
    expected = run_sql(awkward, UPSERT_FEATURE_GROUP)
    assert_same_rows(group.read().select(*CAR_VIEW.columns, "action"), expected)
    assert group.metadata()["row_count"] == expected.num_rows
    assert (
        group.quarantine.read().count()
        == updates_df.where(~CAR_VIEW.is_placed()).count()
        > 0
    )
    with pytest.raises(SchemaError, match="car_age is string"):
        group.upsert(
            updates_df.withColumn("car_age", updates_df.car_age.cast("string"))
        )


def test_split_proportions_hold_across_subsets(spark, medium, out):
    rows = collect_rows(
        feature_groups.train_test_split(spark, medium, out).orderBy("car_id")
    )
    for subset in (
        rows,
        rows[: len(rows) // 2],
        [row for row in rows if row["car_id"] % 2 == 0],
    ):
        counts = Counter(row["fold"] for row in subset)
        tol = 2 * math.sqrt(len(subset))
        assert counts.pop(None) == pytest.approx(len(subset) / 5, abs=tol)
        assert counts == dict.fromkeys(
            range(5), pytest.approx(0.16 * len(subset), abs=tol)
        )
    report = Journal(spark, f"{out}/report").latest()
    for split, count in Counter(row["split"] for row in rows).items():
        split_df = Table(spark, f"{out}/{split}").read()
        assert split_df.columns == CAR_VIEW.model_columns
        assert split_df.count() == report[split]["rows"] == count


def test_fold_assignment_is_stable_when_rows_are_removed(spark, small, tmp_path):
    source = read_stored_table("sf0.001", "car_features")
    subset_dir = add_rows(
        tmp_path / "fewer", "car_features", source.take(list(range(599, 0, -3)))
    )
    before = index_by_key(
        feature_groups.train_test_split(spark, small), "car_id", "fold"
    )
    after = index_by_key(
        feature_groups.train_test_split(spark, subset_dir), "car_id", "fold"
    )
    assert after.items() <= before.items()
    unlabelled_dir = add_rows(
        tmp_path / "unlabelled", "car_features", source.drop_columns("price_usd")
    )
    with pytest.raises(SchemaError, match="price_usd"):
        feature_groups.train_test_split(spark, unlabelled_dir)
