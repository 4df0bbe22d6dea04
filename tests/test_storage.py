import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt import cars
from forecourt.frames import create_local_df, collect_records
from forecourt.operators import joins
from forecourt.operators.metrics import sum_by_key
from forecourt.session import resolve_output_dir, get_shared_dir, clone_session
from forecourt.sources import catalog
from forecourt.sources.stages import StageRunner
from forecourt.sources.storage import Journal
from forecourt.sources.tables import Table
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    index_by_key,
    physical_plan,
    collect_rows,
)


def ids(df):
    return sorted(row["id"] for row in collect_rows(df))


def test_journal_retains_all_entries(spark, out):
    journal = Journal(spark, out)
    assert journal.latest() is None
    for version in range(1, 10):
        assert (
            journal.append({"n": version, "at": at(), "odd": NAN})
            == journal.length()
            == version
        )
    assert journal.latest() == {"n": 9, "at": "2025-11-05T00:00:00+00:00", "odd": None}
    with pytest.raises(FileExistsError):
        journal.append({"n": 0}, after=3)
    assert journal.entry(4)["n"] == 4


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_table_round_trip_preserves_rows(spark, out, file_format):
    rows = [
        (' a,"b" ', NAN, at(microseconds=1)),
        ("", -INF, None),
        (None, 0.1 + 0.2, at()),
    ]
    df = create_local_df(spark, rows, "text string, number double, time timestamp")
    assert_same_rows(Table(spark, out, file_format).replace(df).read(), df)


def test_failed_write_preserves_previous_version(spark, out):
    table = Table(spark, out).replace(spark.range(3), metadata={"version": "old"})
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull())
    with pytest.raises(PySparkException):
        table.replace(failing_df, metadata={"version": "new"})
    assert (ids(table.read()), table.metadata()) == ([0, 1, 2], {"version": "old"})


def test_old_versions_are_never_deleted(spark, out):
    table = Table(spark, out).replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(spark.range(2)).clear()
    assert not table.exists()
    assert (ids(snapshot_df), ids(table.append(spark.range(7, 8)).read())) == (
        [0, 1, 2],
        [7],
    )


def test_append_is_idempotent_per_token_and_ignores_uncommitted_data(spark, out):
    table = Table(spark, out)
    for token in (0, 1, 1, 0):
        table.stage(spark.range(5))
        table.append(spark.range(token, token + 1), token=token)
    assert ids(table.read()) == [0, 1]


def test_day_partitions_are_read_and_overwritten_independently(spark, out):
    table = Table(spark, out, day=F.floor(F.col("id") / 10))
    table.append(spark.range(-5, 30, 5)).append(spark.range(41, 42))
    assert {Path(file).parts[-3] for file in table.read([2]).inputFiles()} == {"_day=2"}
    table.replace(spark.range(11, 12), days=[1, 4])
    assert ids(table.read()) == ids(Table(spark, out).read()) == [-5, 0, 5, 11, 20, 25]
    assert ids(table.read([1, 2])) == [11, 20, 25]
    assert ids(table.read([])) == []


def test_repeated_appends_avoid_rewrites_and_keep_version_files_small(spark, out):
    table = Table(spark, out, day=F.floor(F.col("id") / 70))
    for token in range(100):
        table.append(spark.range(token, token + 1, numPartitions=1), token=token)
    assert ids(table.read()) == list(range(100))
    assert len(list(Path(out).glob("data/*/*/*.parquet"))) == 100
    assert max(file.stat().st_size for file in Path(out).glob("_versions/*.json")) < 500


def test_small_merge_shuffles_only_matched_target_rows(spark, out, monkeypatch):
    target_df = (
        Table(spark, out).replace(spark.range(1000).withColumn("n", F.lit(1))).read()
    )
    updates_df = create_local_df(spark, [(5, 2), (5000, 3)], "id long, n long")

    def merge_updates():
        return joins.merge_by_key(
            target_df, updates_df, ["id"], lambda a, b: sum_by_key(a.union(b), ["id"])
        )

    plan = physical_plan(merge_updates())
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(
        r"(?s)Exchange hash.*Broadcast.*LeftSemi.*\n   \+- \w+.*LeftAnti", plan
    )
    expected = dict.fromkeys(range(1000), 1) | {5: 3, 5000: 3}
    assert index_by_key(merge_updates(), "id", "n") == expected
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert index_by_key(merge_updates(), "id", "n") == expected


def test_stage_reruns_only_when_inputs_change(spark, out):
    runner = StageRunner(spark, out)
    for run_id, seed in enumerate([1, 1, 2]):
        runner.run(
            "split", {"seed": seed, "at": at()}, lambda run_id=run_id: {"run": run_id}
        )
    assert (runner.ran, runner.outputs("split")) == (["split", "split"], {"run": 2})
    with pytest.raises(FileNotFoundError):
        runner.outputs("train")


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    assert resolve_output_dir(spark, "job", "given") == "given"
    output_dirs = {resolve_output_dir(spark, "job", None) for _ in range(2)}
    assert len(output_dirs) == 2
    assert all(
        output_dir.startswith(get_shared_dir(spark)) for output_dir in output_dirs
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(Mock(sparkContext=context, conf={}))
    configured_session = Mock(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cloned_session_inherits_config_without_modifying_parent(spark, configure):
    configure("spark.sql.shuffle.partitions", "3")
    cloned_session = clone_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.session.timeZone") != "Asia/Tokyo"


def test_collect_records_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5"):
        collect_records(spark.range(6), limit=5)


def test_conform_to_schema_normalizes_names_and_casts_types(spark):
    rows = [("2020.0", 1, "x"), ("n/a", None, "y")]
    raw_df = create_local_df(
        spark, rows, "` Make Year ` string, `FUEL-TYPE` int, extra string"
    )
    column_types = {"fuel_type": "string", "make_year": "bigint"}
    assert collect_rows(catalog.conform_to_schema(raw_df, column_types, "rows")) == [
        {"fuel_type": "1", "make_year": 2020},
        {"fuel_type": None, "make_year": None},
    ]
    with pytest.raises(catalog.SchemaError, match="price_usd"):
        catalog.conform_to_schema(raw_df, cars.LISTING_TYPES, "rows")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_read_table_supports_non_parquet_formats(spark, small, tmp_path, file_format):
    df = catalog.read_table(spark, small, "price_models")
    df.write.save(f"{tmp_path}/price_models.{file_format}", file_format, header=True)
    assert_same_rows(
        catalog.read_table(spark, str(tmp_path), "price_models", file_format), df
    )


def test_first_available_prefers_non_empty_source(spark, out):
    missing_sources = {"absent": lambda: spark.read.parquet(out)}
    missing_or_empty_sources = {**missing_sources, "blank": lambda: spark.range(0)}
    assert (
        catalog.first_available(
            {**missing_or_empty_sources, "full": lambda: spark.range(1)}
        )[0]
        == "full"
    )
    assert catalog.first_available(missing_or_empty_sources)[0] == "blank"
    with pytest.raises(catalog.EmptySourceError):
        catalog.first_available(missing_sources)
