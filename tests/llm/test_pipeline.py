from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import (
    add_rows,
    index_by_key,
    copy_tables,
    collect_rows,
    read_stored_table,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out):
    source_table = read_stored_table("sf0.001", "documents")
    labels = index_by_key(read_stored_table("sf0.001", "labels"), "doc_id", "quality")
    high_quality = [
        row
        for row in collect_rows(source_table)
        if labels.get(row["doc_id"]) and row["n_chars"] > 3000
    ]
    first_doc_words, second_doc_words = (
        words_of(row["text"]) for row in high_quality[:2]
    )
    unique_text = " ".join(reversed(second_doc_words))
    texts = [
        high_quality[0]["text"],
        " ".join([*first_doc_words, "and more"]),
        f"{unique_text} {' '.join(first_doc_words[100:160])}",
        *EDGE_CASE_TEXTS[:-1],
    ]
    injected_rows = [{"doc_id": 9000 + i, "text": text} for i, text in enumerate(texts)]
    table = pa.concat_tables(
        [source_table, pa.Table.from_pylist(injected_rows, source_table.schema)]
    )
    for name in ("kept", "copies", "n_removed", "length"):
        table = table.append_column(name, pa.array(["extra"] * len(table)))
    add_rows(tmp_path, "documents", table)

    segments = collect_rows(
        corpus_pipeline.run(spark, copy_tables(tmp_path, "sf0.001", "labels"), out)
    )
    results = [
        pq.read_table(f"{out}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(result.schema.names == table.schema.names for result in results)
    assert all(result.schema.types == table.schema.types for result in results)
    filtered, deduplicated, trimmed = (
        index_by_key(result, "doc_id") for result in results[:3]
    )
    mixed = collect_rows(results[3])

    assert not any(labels.get(doc_id) == 0 for doc_id in filtered)
    assert {doc_id for doc_id in filtered if doc_id >= 9000} == {9000, 9001, 9002}
    assert {doc_id for doc_id in deduplicated if doc_id >= 9000} == {9002}
    assert (trimmed[9002]["text"], trimmed[9002]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert trimmed.keys() <= deduplicated.keys() <= filtered.keys()
    assert all(
        row == trimmed[row["doc_id"]] and row["kept"] == "extra" for row in mixed
    )
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert len(copy_counts) < len(trimmed) and 1 < max(copy_counts.values()) <= 3
    assert (
        Counter(row["doc_id"] for row in segments if row["start"] == 0) == copy_counts
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("quality_rules", [8]),
        ("minhash_dedup", [0, 1, 2, 3, 3, 4, 5, 6, 8, None]),
        ("substring_dedup", [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, None]),
        ("source_mixing", [3, 3, 4, 5, 6, 7, 8, None]),
        ("sequence_packing", [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, ids):
    rows = [
        (*row, None, None, None)
        for row in [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents = with_conflicting_columns(
        create_local_df(spark, rows, schema), ["document", "others", "kept_text"]
    )
    input_dir = add_rows(
        tmp_path, "labels", read_stored_table("sf0.001", "labels").slice(0, 0)
    )
    actual = collect_rows(
        dict(corpus_pipeline.PIPELINE_STAGES)[stage](spark, documents, input_dir)
    )
    assert Counter(row["doc_id"] for row in actual if not row.get("start")) == Counter(
        ids
    )


def test_handles_empty_corpus(spark, tmp_path):
    add_rows(
        tmp_path, "documents", read_stored_table("sf0.001", "documents").slice(0, 0)
    )
    assert (
        corpus_pipeline.run(spark, copy_tables(tmp_path, "sf0.001", "labels")).count()
        == 0
    )
