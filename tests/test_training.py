import json
import math
from pathlib import Path

import numpy as np
import pytest

from forecourt import cars
from forecourt.functions.splits import hashed_fold
from forecourt.operators import gates
from forecourt.operators.candidates import ENSEMBLE, search_candidates, train_candidates
from forecourt.operators.moments import filter_complete_rows
from forecourt.plans import handover, model_search, offline, scoring
from forecourt.plans.feature_groups import CAR_VIEW
from forecourt.plans.ingestion_sql import EXPORTED_LISTINGS
from forecourt.sources.catalog import SchemaError, read_table
from forecourt.sources.feature_store import FeatureView
from forecourt.sources.tables import Table
from tests import brute_force
from tests.support import (
    NAN,
    add_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
)


def test_training_requires_at_least_five_features(spark, small):
    view = FeatureView("car_id", "event_ts", cars.LABEL, cars.FEATURES[:4])
    with pytest.raises(SchemaError, match="5 features"):
        view.check_ready(read_table(spark, small, "car_features"))


@pytest.mark.parametrize(
    ("card", "features", "verdict"),
    [
        ((100, 120, 0.8, 10, 999), 20, ([], True, "low", [])),
        (
            (100, 150, 0.71, 14, 0),
            21,
            ([], True, "medium", ["low_r2", "high_mape", "many_features"]),
        ),
        (
            (100, 10000, 0.9, 5, 1000),
            5,
            (["rmse", "cv_stability"], False, "high", ["failed_checks"]),
        ),
        (
            (9, 9, 0.7, None, 0),
            5,
            (["r2", "mape"], False, "low", ["low_r2", "failed_checks"]),
        ),
    ],
)
def test_quality_gate_thresholds_are_exclusive(card, features, verdict):
    assert gates.apply_quality_gate(gates.GateMetrics(*card), features) == verdict


def held_out(spark, data_dir):
    complete_df = filter_complete_rows(
        read_table(spark, data_dir, "car_features"), CAR_VIEW.model_columns
    )
    return complete_df.filter(hashed_fold(["car_id"], cars.SEED).isNull())


def compute_rmse(model, df):
    scored = model.transform(df.withColumnRenamed(cars.LABEL, "hidden")).toArrow()
    return brute_force.rmse(
        scored["hidden"].to_numpy(), scored["prediction"].to_numpy()
    )


def test_leaderboard_ranks_by_holdout_rmse(spark, medium, out):
    leaderboard = index_by_key(
        model_search.model_leaderboard(spark, medium, out), "place"
    )
    leaderboard = [leaderboard[rank] for rank in range(1, 7)]
    _, x, y = brute_force.load_complete_cars(medium)
    baseline_r2 = brute_force.r2(y, brute_force.predict(x, y, x))
    assert [row["rmse"] for row in leaderboard] == sorted(
        row["rmse"] for row in leaderboard
    )
    for row in leaderboard:
        assert row["row_count"] == len(y)
        assert row["mae"] <= row["rmse"]
        assert row["r2"] > baseline_r2 - (
            0.05 if row["candidate"] == "linear" else 0.25
        )
    importances = Table(spark, f"{out}/leaderboard").metadata()["feature_importances"][
        "random_forest"
    ]
    assert max(importances, key=importances.get) == "car_age"
    best_model = model_search.load_leader(spark, out).model
    assert compute_rmse(best_model, held_out(spark, medium)) == pytest.approx(
        leaderboard[0]["rmse"]
    )

    scored = index_by_key(
        handover.score_with_leader(spark, medium, search=out), "row_id"
    )
    batch_statuses = index_by_key(
        scoring.batch_score_cars(spark, medium), "row_id", "status"
    )
    assert {row_id: row["status"] for row_id, row in scored.items()} == batch_statuses
    assert {row["candidate"] for row in scored.values()} == {
        leaderboard[0]["candidate"]
    }
    batch_cars = collect_rows(run_sql(medium, "FROM batch_cars"))
    valid_cars = [car for car in batch_cars if batch_statuses[car["row_id"]] == "ok"]
    expected = brute_force.predict(
        x, y, brute_force.build_request_features(valid_cars, cars.FEATURES)
    )
    price_diffs = [
        scored[car["row_id"]]["predicted_price"] for car in valid_cars
    ] - expected
    assert np.median(np.abs(price_diffs)) < leaderboard[0]["rmse"] / 5


def test_ensemble_rmse_is_comparable_to_best_base_model(spark, medium, out):
    leaderboard_df = model_search.stacked_ensemble_search(
        spark, medium, out, max_models=3
    )
    leaderboard = index_by_key(leaderboard_df, "candidate")
    ensemble = leaderboard.pop(ENSEMBLE)
    assert len(leaderboard) == 3
    assert ensemble["rmse"] < 1.01 * min(row["rmse"] for row in leaderboard.values())
    weights = json.loads(ensemble["settings"])["weights"]
    assert min(weights.values()) > 0
    assert sum(weights.values()) == pytest.approx(1, abs=0.2)


def test_ensemble_scorer_reproduces_leaderboard_rmse(spark, small):
    df = held_out(spark, small)
    trained = train_candidates(
        df, cars.FEATURES, cars.LABEL, search_candidates(2, 1), 1
    )
    trained = trained.stacked(
        filter_complete_rows(read_table(spark, small, "car_features"), df.columns)
    )
    rmse_by_candidate = {entry.candidate: entry.rmse for entry in trained.standings(df)}
    assert compute_rmse(trained.scorer(ENSEMBLE), df) == pytest.approx(
        rmse_by_candidate[ENSEMBLE]
    )


def test_tree_partial_dependence_recovers_price_step(spark, tmp_path):
    def make_car(i):
        age, is_electric = i % 8, i // 8 % 2 == 1
        price = (9000 if age < 4 else 5000) + 1000 * is_electric
        defaults = {
            **dict.fromkeys(cars.BASE_FEATURES, 1),
            **dict.fromkeys(cars.ONE_HOT_FEATURES, False),
        }
        overrides = {
            "car_age": age,
            "fuel_type_electric": is_electric,
            "price_usd": price,
        }
        return {"car_id": i, **defaults, **overrides}

    invalid_rows = [
        {**make_car(-1), "price_usd": NAN},
        {**make_car(-2), "car_age": None},
    ]
    data_dir = add_rows(
        tmp_path, "car_features", [*map(make_car, range(800)), *invalid_rows]
    )
    curves_df = model_search.tree_partial_dependence(
        spark, data_dir, candidate="decision_tree"
    )
    by_age = index_by_key(
        curves_df.filter("feature = 'car_age'"), "grid_value", "mean_price"
    )
    assert [by_age[age] - by_age[7] for age in range(8)] == pytest.approx(
        [4000] * 4 + [0] * 4
    )
    by_fuel = index_by_key(
        curves_df.filter("feature = 'fuel_type_electric'"), "grid_value", "mean_price"
    )
    assert by_fuel[1] - by_fuel[0] == pytest.approx(1000)


@pytest.fixture(scope="module", params=["medium", "awkward"])
def experiment(spark, request, tmp_path_factory):
    data_dir = request.getfixturevalue(request.param)
    out = str(tmp_path_factory.mktemp("offline"))
    sort_keys = ["file_id", "line_no"]
    preprocessed_df = offline.offline_preprocess(spark, data_dir, out).orderBy(
        *sort_keys
    )
    predictions_df = offline.offline_train_evaluate(spark, data_dir, out).orderBy(
        *sort_keys
    )
    return data_dir, out, collect_rows(preprocessed_df), collect_rows(predictions_df)


def test_offline_preprocessing_encodes_valid_exported_listings(experiment):
    data_dir, _, preprocessed, _ = experiment
    exported = collect_rows(
        run_sql(data_dir, f"FROM ({EXPORTED_LISTINGS}) ORDER BY file_id, line_no")
    )
    valid_rows = [
        row
        for row in exported
        if None not in [row[name] for name in cars.NUMERIC_FIELDS]
    ]
    base_levels = {
        f: min(row[f] for row in valid_rows if row[f] is not None)
        for f in cars.ONE_HOT_FIELDS
    }
    for actual, row in zip(preprocessed, valid_rows, strict=True):
        derived = {
            "car_age": 2025 - row["make_year"],
            "has_accident": int(row["accidents_reported"] > 0),
            "service_history_encoded": {"Partial": 1, "Full": 2}.get(
                row["service_history"], 0
            ),
            "indicators": [
                f"{f}={row[f]}"
                for f in base_levels
                if row[f] not in (None, base_levels[f])
            ],
            "split": actual["split"],
        }
        assert actual == {name: (row | derived)[name] for name in actual}


def test_offline_feature_selection_keeps_r2_near_baseline(spark, experiment):
    _, out, preprocessed, predictions = experiment
    assert [row["split"] for row in predictions] == [
        row["split"] for row in preprocessed
    ]
    indicators = sorted({name for row in preprocessed for name in row["indicators"]})
    feature_rows = [
        list(row.values())[2:9] + [name in row["indicators"] for name in indicators]
        for row in preprocessed
    ]
    is_train = np.array([row["split"] == "train" for row in preprocessed])
    x = np.array(feature_rows, float)[is_train]
    y = np.array([row["price_usd"] for row in preprocessed])
    y_pred = np.array([row["predicted_price"] for row in predictions])
    assert np.mean(y[is_train] - y_pred[is_train]) == pytest.approx(0, abs=1e-4)
    baseline_r2 = brute_force.r2(y[is_train], brute_force.predict(x, y[is_train], x))
    assert brute_force.r2(y[is_train], y_pred[is_train]) >= baseline_r2 - 0.02

    stages = offline.Experiment(spark, out).stages
    preprocess_dir, report_dir = (
        Path(stages.outputs(stage)["folder"]) for stage in ("preprocess", "evaluate")
    )
    assert len((preprocess_dir / "selected_features.txt").read_text().split()) >= 5
    assert (
        json.loads((preprocess_dir / "label_statistics.json").read_text())["train"][
            "rows"
        ]
        == is_train.sum()
    )
    metrics = json.loads((report_dir / "test_metrics.json").read_text())
    assert metrics["test"]["rmse"] == pytest.approx(
        brute_force.rmse(y[~is_train], y_pred[~is_train])
    )
    assert "r2_mean" in (report_dir / "evaluation_report.txt").read_text()


def test_offline_stages_rerun_only_when_inputs_change(spark, experiment):
    data_dir, out, _, predictions = experiment
    resumed_df = offline.offline_train_evaluate(
        spark, "no input", out, stages=["train"]
    )
    assert_same_rows(resumed_df, predictions)
    rerun = offline.Experiment(spark, out)
    rerun.preprocess(read_table(spark, data_dir, "listing_files"))
    rerun.train()
    rerun.evaluate()
    assert rerun.stages.ran == []
    rerun.evaluate(folds=3)
    assert rerun.stages.ran == ["evaluate"]
