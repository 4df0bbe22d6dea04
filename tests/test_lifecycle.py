import pytest

from forecourt.__main__ import main
from forecourt.operators.gates import evaluate_versions
from forecourt.operators.linear import LinearModel, Term
from forecourt.plans import lifecycle
from forecourt.plans.common_sql import HAS_ALL_FEATURES
from forecourt.plans.feature_groups_sql import UPSERT_FEATURE_GROUP
from forecourt.plans.monitoring import Monitor
from forecourt.sources.registry import ModelRegistry
from tests import brute_force
from tests.support import (
    JOBS,
    add_rows,
    at,
    index_by_key,
    copy_tables,
    collect_rows,
    read_stored_table,
)


def stop(*arguments, **options):
    raise OSError("stopped for the test")


def test_retraining_fits_upserted_feature_group_once(spark, medium, out, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        save = ModelRegistry.save
        patch.setattr(
            ModelRegistry, "save", lambda *args, **kwargs: stop(save(*args, **kwargs))
        )
        lifecycle.retrain_on_drift(spark, medium, out)
    results = index_by_key(lifecycle.retrain_on_drift(spark, medium, out), "candidate")

    is_complete = f"{HAS_ALL_FEATURES} AND isfinite(price_usd)"
    _, x, y = brute_force.load_complete_cars(
        medium, f"FROM ({UPSERT_FEATURE_GROUP}) WHERE {is_complete}"
    )
    current_sql = (
        "SELECT obs_id AS car_id, * FROM monitored_cars WHERE side = 'current'"
    )
    _, new_x, new_y = brute_force.load_complete_cars(
        medium, f"{current_sql} AND {is_complete}"
    )
    expected = brute_force.rmse(new_y, brute_force.predict(x, y, new_x))
    assert results["retrained"]["rmse"] == pytest.approx(expected)
    assert (
        results["retrained"]["row_count"]
        == results["stored"]["row_count"]
        == len(new_y)
    )

    registry = ModelRegistry(spark, f"{out}/registry")
    (version,) = registry.versions()
    assert (registry.load(version.name) == version.model) == results["retrained"][
        "accepted"
    ]
    assert (
        Monitor(spark, f"{out}/monitoring").state.latest()["last_trained_at"]
        == at().isoformat()
    )
    cooldown_df = lifecycle.retrain_on_drift(spark, medium, out, now=at(hours=23))
    assert list(index_by_key(cooldown_df, "candidate")) == ["stored"]


def get_stage_statuses(*arguments, **options):
    stages_df = lifecycle.full_lifecycle_run(*arguments, **options).orderBy("stage_no")
    return [row["status"] for row in collect_rows(stages_df)]


def test_lifecycle_resumes_and_reruns_on_new_listings(
    spark, tmp_path, out, monkeypatch
):
    data_dir = copy_tables(
        tmp_path, "sf0.001", "listings", "batch_cars", "monitored_cars"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ModelRegistry, "release", stop)
        get_stage_statuses(spark, data_dir, out)
    assert get_stage_statuses(spark, data_dir, out) == ["up_to_date"] * 3 + ["ran"] * 3
    assert get_stage_statuses(spark, data_dir, out) == ["up_to_date"] * 6

    listing = read_stored_table("sf0.001", "listings").to_pylist()[0]
    add_rows(
        tmp_path, "listings", [{**listing, "listing_id": 1, "ingested_at": at(hours=1)}]
    )
    assert (
        get_stage_statuses(spark, data_dir, out, now=at(hours=2))[1:4]
        == ["up_to_date"] * 3
    )
    assert get_stage_statuses(spark, data_dir, out, now=at(hours=6)) == ["ran"] * 6
    assert ModelRegistry(spark, f"{out}/registry").state()["live"] == {"price_main": 2}


def test_model_failing_holdout_validation_is_not_promoted(spark, out):
    registry = ModelRegistry(spark, out)
    for hour, (feature, test_r2) in enumerate([("car_age", 0.9), ("engine_cc", 0.2)]):
        metrics = {"row_count": 50, "mse": 100.0}
        splits = {"train": {**metrics, "r2": 0.99}, "test": {**metrics, "r2": test_r2}}
        model = LinearModel(0.0, (Term(feature, 1.0, 0.0, 1.0),))
        registry.save("price_main", model, at(hours=hour), {"splits": splits})
        versions = registry.versions()
        registry.release(versions, evaluate_versions(versions, registry.test_errors))
        assert registry.state()["live"] == {"price_main": 1}


def test_downstream_stages_are_skipped_after_empty_output(spark, empty):
    assert get_stage_statuses(spark, empty) == ["stopped"] + ["not_started"] * 5


def test_cli_lists_and_runs_jobs(spark, small, out, capsys, configure):
    configure("spark.sql.session.timeZone", "UTC")
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
    options = ["--fields", "brand", "color", "--limit", "2"]
    main(["scan_listings", "--data", small, *options, "--save", out])
    assert [row["brand"] for row in collect_rows(spark.read.parquet(out))] == [
        "Toyota"
    ] * 2
    main(["load_listings_snapshot", "--data", small, "--times", "2020-01-01T12:00"])
    assert "|2020-01-01 12:00:00| empty|" in capsys.readouterr().out
