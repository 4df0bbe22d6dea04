import math
from collections import Counter, defaultdict

import pytest

from forecourt.frames import create_local_df
from forecourt.llm.jobs import SOURCE_WEIGHTS, read_corpus, source_mixing
from forecourt.llm.mixing import (
    apply_mix,
    round_robin_weights,
    weights_by_source,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    passage,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, physical_plan, collect_rows

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 500, "a": 60, "b": 10, None: 430}
    rows = [
        (n, source, passage("w", size))
        for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        create_local_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        round_robin_weights([1, 2, 3]),
    )
    assert index_by_key(plan, "source", "target") == {
        "B": 395,
        "a": 180,
        "b": 30,
        None: 395,
    }


def test_sampled_source_sizes_are_within_one_document_of_target(
    spark, medium, many_partitions
):
    plan = collect_rows(source_mixing(spark, medium))
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row["source"], row["source_size"], row["target"]].append(row)
    assert sum(target for *_, target in rows_by_source) == pytest.approx(
        sum(r["size"] for r in plan)
    )
    for (_, size, target), rows in rows_by_source.items():
        rate = target / size
        assert sum(row["size"] for row in rows) == size
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1.001
        assert abs(sum(row["taken"] for row in rows) - target) < max(
            row["size"] for row in rows
        )

    repartitioned_plan = plan_mix(
        read_corpus(spark, medium).repartition(5), round_robin_weights(SOURCE_WEIGHTS)
    )
    assert index_by_key(repartitioned_plan, "doc_id", "copies") == {
        row["doc_id"]: row["copies"] for row in plan
    }


def test_random_offset_gives_unbiased_copy_counts(spark):
    rows = [(n, f"source {n}", "two words") for n in range(2000)]
    plan = plan_mix(
        create_local_df(spark, rows, SOURCED_DOCUMENT_SCHEMA),
        round_robin_weights([1]),
        share=0.3,
    )
    assert sum(index_by_key(plan, "doc_id", "copies").values()) == pytest.approx(
        600, abs=60
    )


def test_plan_and_apply_handle_edge_case_rows(spark):
    rows = [(n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (None, None, "no id"),
        (20, "unweighed", "left out"),
        (21, "blank", ""),
    ]
    conflicting_columns = ["size", "copies", "row", "key", "row_key", "nth"]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, SOURCED_DOCUMENT_SCHEMA), conflicting_columns
    )
    plan = plan_mix(documents, weights_by_source({None: 1, "blank": 1}), share=5)
    assert plan.count() == len(rows)
    mixed = apply_mix(documents, plan)
    assert mixed.columns == documents.columns
    expected = {n: 3 for n, text in enumerate(EDGE_CASE_TEXTS) if words_of(text)} | {
        3: 6,
        None: 3,
    }
    assert Counter(row["doc_id"] for row in collect_rows(mixed)) == expected


def test_rows_with_duplicate_ids_get_separate_copy_counts(spark):
    rows = [(1, "a", "first text"), (1, "a", "second text"), (1, "b", "first text")]
    documents = create_local_df(
        spark, [*rows, (1, "unweighed", "left out")], SOURCED_DOCUMENT_SCHEMA
    ).repartition(2)
    mixed = apply_mix(
        documents, plan_mix(documents, weights_by_source({"a": 1, "b": 1}))
    )
    assert Counter(map(tuple, mixed.collect())) == dict(zip(rows, [1, 1, 2]))
    assert "row_number(), 1, Partial" in physical_plan(mixed)


def test_handles_empty_input(spark):
    documents = create_local_df(spark, [], SOURCED_DOCUMENT_SCHEMA)
    assert (
        apply_mix(documents, plan_mix(documents, round_robin_weights([1]))).count() == 0
    )
