import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.frames import create_local_df
from forecourt.llm.automaton import SuffixAutomaton
from forecourt.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    passage,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, collect_rows

LETTERS = st.text("abc", max_size=15)


def deduplicate_word_spans(texts, ngram_size):
    seen, retained_words = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [
            tuple(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
        ]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        repeated_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in repeated_positions
        ]
        seen.update(ngrams)
    return retained_words


@given(st.lists(LETTERS, max_size=4), LETTERS)
def test_matching_statistics_match_brute_force(passages, query):
    automaton = SuffixAutomaton()
    for text in passages:
        automaton.add(text)
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in "|".join(passages))
        for end in range(1, len(query) + 1)
    ]
    assert SuffixAutomaton(automaton.stored()).matching_statistics(query) == expected


@pytest.mark.parametrize(
    "bounds",
    [
        {"frequent_above": 1},
        {"max_frequent": 0},
        {"frequent_above": 25, "broadcast_words": 200},
    ],
    ids=["all broadcast", "none broadcast", "some broadcast"],
)
def test_deduplication_matches_brute_force_across_broadcast_thresholds(
    spark, many_partitions, bounds
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(150)]
    texts += [
        f"{rng.choice(texts)[:30]} {texts[140]} {rng.choice(texts)}" for _ in range(70)
    ]
    rng.shuffle(texts)
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, texts), 9, **bounds
    )
    actual = {
        doc_id: words_of(text)
        for doc_id, text in index_by_key(deduplicated_df, "doc_id", "kept_text").items()
    }
    assert actual == deduplicate_word_spans(texts, 9)


def test_removed_spans_whitespace_and_edge_case_rows(spark):
    shared = passage("s", 80)
    rows = [
        (20, f"{shared}\n{shared}"),
        (21, f"first  line\n{passage('s', 50, 5)}\nlast\tline"),
        (22, passage("s", 49)),
        (23, shared.replace(" ", "\r\n")),
        (23, shared.replace(" ", "\r\n")),
        (24, shared.upper()),
        (25, f"{passage('long', 100_000, 7)} end"),
        (None, shared),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    conflicting_cols = [
        "removed_spans",
        "n_removed",
        "kept_text",
        "shard",
        "start",
        "words",
    ]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), conflicting_cols
    )
    actual = collect_rows(remove_repeated_passages(documents))
    changed = [
        row for row in actual if row["kept_text"] != row["text"] or row["n_removed"]
    ]
    assert len(actual) == len(rows)
    assert sorted(
        (row["doc_id"], row["kept_text"], row["removed_spans"]) for row in changed
    ) == [
        (21, "first  line\nlast\tline", [{"start": 2, "end": 52}]),
        (23, "", [{"start": 0, "end": 80}]),
        (23, "", [{"start": 0, "end": 80}]),
        (25, "end", [{"start": 0, "end": 100_000}]),
    ]


@pytest.mark.parametrize("frequent_above", [1, 16], ids=["broadcast", "shuffled"])
def test_spans_are_removed_per_text_when_doc_ids_are_duplicated(spark, frequent_above):
    shared = passage("s", 60)
    other = passage("own", 90)
    texts = [shared, other, f"{other} {shared}", "short", None]
    rows = [(1, shared), *((2, text) for text in texts), (3, f"{other} end")]
    deduplicated_df = remove_repeated_passages(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), frequent_above=frequent_above
    )
    actual = {
        (row["doc_id"], row["text"]): row["kept_text"]
        for row in collect_rows(deduplicated_df)
    }
    assert [actual[row] for row in rows] == [
        shared,
        "",
        other,
        other,
        "short",
        None,
        "end",
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0
