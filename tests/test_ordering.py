"""Test operators that partition large groups against naive per-group implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.frames import create_local_df
from forecourt.operators import joins, rolling
from forecourt.operators.cooldown import get_granted_requests
from forecourt.operators.ordering import (
    latest_per_key,
    add_row_numbers,
    add_running_totals,
    get_top_n_per_group,
)
from forecourt.operators.rolling import add_rolling_mean_and_std
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

_RNG = random.Random(5)
ROWS = [
    (_RNG.choice(["hot"] * 6 + [None, "a", "z", f"rare{i}"]), i, _RNG.randint(0, 9))
    for i in _RNG.sample(range(-1000, 1000), 900)
]


def groups():
    rows_by_key = defaultdict(list)
    for key, i, weight in sorted(ROWS, key=lambda row: row[1]):
        rows_by_key[key].append((i, weight))
    return rows_by_key.values()


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "key string, i long, weight long").repartition(
        5
    )


def test_rows_are_numbered_within_groups(rows):
    expected = {i: n for group in groups() for n, (i, _) in enumerate(group, start=1)}
    assert (
        index_by_key(add_row_numbers(rows, ["key"], ["i"], "n"), "i", "n") == expected
    )


def test_rows_are_numbered_globally(rows):
    expected = {i: n for n, i in enumerate(sorted(row[1] for row in ROWS), start=1)}
    assert index_by_key(add_row_numbers(rows, [], ["i"], "n"), "i", "n") == expected


def test_row_numbering_without_broadcast_join(rows, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 2)
    test_rows_are_numbered_within_groups(rows)


def test_running_totals_split_skewed_key_across_partitions(rows):
    totals_df = add_running_totals(rows, ["key"], ["i"], ["weight"])
    actual = index_by_key(totals_df.withColumn("task", F.spark_partition_id()), "i")
    for group in groups():
        sums = np.cumsum([weight for _, weight in group])
        assert [actual[i]["weight_upto"] for i, _ in group] == list(sums)
        assert {actual[i]["weight_total"] for i, _ in group} == {sums[-1]}
    assert np.bincount([row["task"] for row in actual.values()]).max() < len(ROWS) / 5


@pytest.mark.parametrize(
    ("partitions", "map_side_up_to"), [("8", "1000"), ("70", "1000"), ("20", "0")]
)
def test_top_n_is_independent_of_aggregation_depth(
    rows, configure, partitions, map_side_up_to
):
    configure("spark.sql.shuffle.partitions", partitions)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", map_side_up_to)
    expected = {
        i: n for group in groups() for n, (i, _) in enumerate(group[::-1][:7], start=1)
    }
    top_df = get_top_n_per_group(rows, ["key"], ["i"], 7, "n", descending=True)
    assert index_by_key(top_df, "i", "n") == expected


def test_latest_row_per_key(rows):
    latest = index_by_key(latest_per_key(rows, ["key"], ["i"]), "i", "weight")
    assert latest == dict(group[-1] for group in groups())


def test_summary_shuffle_join_matches_broadcast_join(rows, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    summary_df = (
        rows.filter("key <> 'a'").groupBy("key").agg(F.sum("weight").alias("sum"))
    )
    broadcast_join_df = joins.join_summary(rows, summary_df, ["key"])
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 3)
    shuffle_join_df = joins.join_summary(rows, summary_df, ["key"])
    assert "SortMergeJoin" in physical_plan(shuffle_join_df)
    assert "SortMergeJoin" not in physical_plan(broadcast_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


@pytest.mark.parametrize("size", [1, 7, 2000])
def test_rolling_statistics_stay_accurate_after_outlier_leaves_window(rows, size):
    def make_value(i, weight):
        return 1e15 if i % 97 == 0 else weight / 10

    value_expr = F.when(F.col("i") % 97 == 0, 1e15).otherwise(F.col("weight") / 10)
    rolling_df = add_rolling_mean_and_std(
        rows.withColumn("x", value_expr), ["key"], ["i"], "x", size
    )
    actual = index_by_key(rolling_df, "i")
    for group in groups():
        values = [make_value(*row) for row in group]
        for n, (i, _) in enumerate(group, start=1):
            window = values[max(0, n - size) : n]
            expected = pytest.approx(
                [len(window), np.mean(window), np.std(window)], 1e-9, 1e-9
            )
            assert [
                actual[i][name] for name in ("window_size", "mean", "std")
            ] == expected


@pytest.mark.parametrize("count", [16_000, 48_000])
def test_rolling_partition_size_stays_bounded_as_table_grows(spark, monkeypatch, count):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 2000, raising=False)
    series_df = spark.range(count).withColumns(
        {"key": F.lit("hot"), "x": F.col("id") / 2}
    )
    rolling_df = add_rolling_mean_and_std(series_df, ["key"], ["id"], "x", 10)
    actual = (
        rolling_df.withColumn("task", F.spark_partition_id()).toArrow().sort_by("id")
    )
    ids = np.arange(count)
    n = np.minimum(ids + 1, 10)
    np.testing.assert_array_equal(actual["id"], ids)
    np.testing.assert_array_equal(actual["window_size"], n)
    np.testing.assert_allclose(actual["mean"], (ids - (n - 1) / 2) / 2, rtol=1e-9)
    np.testing.assert_allclose(actual["std"], np.sqrt((n * n - 1) / 12) / 2, rtol=1e-9)
    # Half of the rows each task sorts are replicated for window overlap, so it outputs about 1,000.
    assert np.bincount(actual["task"]).max() < 1500


@pytest.mark.parametrize("page_size", [2, 256])
def test_cooldown_replay_is_exact_for_any_page_size(spark, page_size):
    requests = [
        (key or "", at(hours=(i * 7 + weight) % 100), i) for key, i, weight in ROWS
    ]
    expected, cooldown_until = set(), {}
    for key, time, i in sorted(requests):
        if time >= cooldown_until.get(key, time):
            expected.add(i)
            cooldown_until[key] = time + timedelta(hours=24)
    requests_df = create_local_df(spark, requests, "key string, time timestamp, i long")
    granted_df = get_granted_requests(
        requests_df, "key", "time", "i", timedelta(hours=24), page_size
    )
    assert sorted(row["i"] for row in collect_rows(granted_df)) == sorted(expected)
