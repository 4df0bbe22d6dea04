import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import language_id, read_corpus
from forecourt.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, collect_rows, read_stored_table


@pytest.fixture(scope="module")
def model(spark, medium):
    return fit_language_model(read_corpus(spark, medium).filter("doc_id % 2 = 0"))


def test_identifies_language_of_held_out_documents(spark, medium):
    labels = index_by_key(read_stored_table("sf0.01", "documents"), "doc_id", "lang")
    rows = collect_rows(language_id(spark, medium))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and 0.25 < len(is_correct) / len(rows) < 0.4
    assert np.mean(is_correct) >= 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_labels_words_in_code_switched_lines(spark, model):
    held_out = [
        row
        for row in collect_rows(read_stored_table("sf0.01", "documents"))
        if row["doc_id"] % 2
    ]
    segments = [
        (row["lang"], words_of(row["text"])[40:50])
        for row in held_out
        if row["n_chars"] > 900
    ]
    mixed_lines = [segments[start : start + 3] for start in range(0, 300, 3)]
    texts = [
        " ".join(word for _, words in line for word in words) for line in mixed_lines
    ]
    spans_by_doc = index_by_key(
        identify_languages(make_documents(spark, texts), model), "doc_id", "lang_spans"
    )
    is_correct = [
        span["lang"] == mixed_lines[doc_id][position // 10][0]
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        for position in range(span["start"], span["end"])
    ]
    assert len(is_correct) > 2900 and np.mean(is_correct) >= 0.97


def test_learned_self_transitions_score_highest(model):
    assert model.field.transitions.argmax(axis=1).tolist() == list(
        range(len(model.languages))
    )


def test_handles_edge_case_rows(spark, model):
    documents = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), ["score", "lang_pred"]
    )
    actual = index_by_key(identify_languages(documents, model), "doc_id")
    undetermined_ids = [
        doc_id for doc_id, row in actual.items() if row["lang_pred"] == "und"
    ]
    assert sorted(undetermined_ids) == [0, 1, 2, 4]
    assert {
        (actual[n]["score"], len(actual[n]["lang_spans"])) for n in undetermined_ids
    } == {(0, 0)}
    assert actual[6] | {"doc_id": 7} == actual[7]
    assert identify_languages(documents.limit(0), model).count() == 0


def test_language_is_undetermined_without_training_labels(spark):
    documents = make_documents(spark, ["some words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    [row] = collect_rows(identify_languages(documents, fit_language_model(documents)))
    assert (row["lang_pred"], row["score"]) == ("und", 0)
