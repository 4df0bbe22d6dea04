from collections import Counter

import numpy as np
import pytest

from forecourt.llm.jobs import quality_rules, read_corpus
from forecourt.llm.quality import fit_line_model, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    passage,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, collect_rows, read_stored_table

PROSE = "The old road ran by the river, and we took it as far as the mill. It was late in the day."
MENU = (
    "overview | products | services | support | careers | imprint | privacy | contact"
)


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


@pytest.fixture(scope="module")
def model(spark, medium):
    labels = read_corpus(spark, medium, "labels").filter("doc_id % 2 = 0")
    return fit_line_model(read_corpus(spark, medium), labels)


def test_base_metrics_match_brute_force(spark, medium):
    actual = index_by_key(quality_rules(spark, medium), "doc_id")
    for row in collect_rows(read_stored_table("sf0.01", "documents")):
        assert (
            compute_base_metrics(row["text"]).items() <= actual[row["doc_id"]].items()
        )
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())


def test_predictions_match_held_out_labels(spark, medium, model):
    actual = index_by_key(evaluate_quality(read_corpus(spark, medium), model), "doc_id")
    held_out = [
        row
        for row in collect_rows(read_stored_table("sf0.01", "labels"))
        if row["doc_id"] % 2
    ]
    for quality in (0, 1):
        rows = [actual[row["doc_id"]] for row in held_out if row["quality"] == quality]
        assert (
            np.mean([(row["content_share"] >= 0.5) == quality for row in rows]) >= 0.97
        )


def test_classifies_each_line_and_filters_by_content_share(spark, model):
    texts = map(
        "\n".join,
        [[MENU, PROSE, "", "Yes.", PROSE[:65]], [PROSE[:65], MENU, MENU[11:]]],
    )
    scored_df = evaluate_quality(
        make_documents(spark, texts), model, max_repeat_percent=100
    )
    actual = index_by_key(scored_df, "doc_id")
    assert (actual[0]["line_is_content"], actual[0]["kept"]) == (
        [False, True, True, True],
        True,
    )
    assert (actual[1]["line_is_content"], actual[1]["kept"]) == (
        [True, False, False],
        False,
    )


def test_handles_edge_case_rows(spark, model):
    boundary_text = " ".join([passage("a", 9), passage("b", 42), passage("a", 9)])
    duplicate_lines = "a\n \na\n \na \na\r\na"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 9,
        "x " * 8,
        duplicate_lines,
        boundary_text,
        boundary_text.replace(" b_0", ""),
    ]
    documents = with_conflicting_columns(
        make_documents(spark, texts), ["n_words", "kept", "content_share"]
    )
    actual = index_by_key(evaluate_quality(documents, model), "doc_id")
    for doc_id, text in enumerate(texts):
        assert compute_base_metrics(text).items() <= actual[doc_id].items()
    assert (actual[0]["kept"], actual[0]["content_share"]) == (False, 0)
    assert evaluate_quality(documents.limit(0), model).count() == 0


def test_model_trained_on_uninformative_labels_rejects_few_documents(spark, medium):
    documents = read_corpus(spark, medium)
    labels = documents.selectExpr("doc_id", "pmod(hash(doc_id), 2) AS quality")
    scored_df = evaluate_quality(documents, fit_line_model(documents, labels))
    assert scored_df.filter("NOT kept AND NOT base_failed").count() < 20


def test_only_base_rules_apply_without_labels(spark, small):
    documents = make_documents(spark, [passage("a", 20), passage("a", 19)])
    model = fit_line_model(documents, read_corpus(spark, small, "labels").limit(0))
    assert index_by_key(evaluate_quality(documents, model), "doc_id", "kept") == {
        0: True,
        1: False,
    }
