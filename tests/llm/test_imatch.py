import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.frames import create_local_df, materialize
from forecourt.llm.imatch import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from forecourt.llm.jobs import document_fingerprints
from forecourt.operators import joins
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    passage,
    with_conflicting_columns,
)
from tests.support import (
    index_by_key,
    physical_plan,
    count_operator_input_rows,
    read_stored_table,
)


def test_first_hash_matches_iff_terms_in_idf_band_match(spark, medium):
    texts = index_by_key(read_stored_table("sf0.01", "documents"), "doc_id", "text")
    terms = {n: set(re.findall(r"[^\W_]+", text.lower())) for n, text in texts.items()}
    doc_freqs = Counter(term for doc_terms in terms.values() for term in doc_terms)
    band_terms = {
        term for term, count in doc_freqs.items() if 2 <= count <= len(texts) / 20
    }
    result = document_fingerprints(spark, medium)
    pairs = {
        (frozenset(terms[n] & band_terms) or texts[n], fingerprint.split(":")[0])
        for n, fingerprint in index_by_key(result, "doc_id", "fingerprint").items()
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({first_hash for _, first_hash in pairs})
        < len(texts)
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(result))


def test_similarity_ignores_terms_outside_idf_band_and_decreases_with_edits(spark):
    corpus = make_documents(
        spark, [f"the {passage('w', 900)}"] * 2 + ["the typo"] + ["the"] * 7
    )
    lexicon = build_lexicon(corpus, min_idf=math.log(2))
    original = passage("w", 300)
    reworded = " ".join(reversed(f"The TYPO, {original.upper()}".split()))
    texts = [original, reworded, *(passage("w", 300, shift) for shift in (2, 40, 600))]
    fingerprints = fingerprint_texts(make_documents(spark, texts), lexicon)
    reference = F.lit(index_by_key(fingerprints, "doc_id", "fingerprint")[0])
    similarity = index_by_key(
        fingerprints.withColumn(
            "near", fingerprint_similarity("fingerprint", reference)
        ),
        "doc_id",
        "near",
    )
    assert (
        1
        == similarity[0]
        == similarity[1]
        > similarity[2]
        > 0.5
        > similarity[3]
        > 0.1
        > similarity[4]
    )


def compute_similarity_to(fingerprints, doc_id):
    reference = F.lit(index_by_key(fingerprints, "doc_id", "fingerprint")[doc_id])
    return index_by_key(
        fingerprints.withColumn(
            "near", fingerprint_similarity("fingerprint", reference)
        ),
        "doc_id",
        "near",
    )


def test_near_duplicates_remain_similar_when_they_are_a_third_of_the_corpus(spark):
    original = passage("w", 100)
    variants = [original, original.upper(), f" {original}", f"{original} typo"]
    edited = [f"{passage('w', 99)} edit{n // 2}" for n in range(34)]
    extended = [f"{original} {passage('w', 20, 100)}"] * 2
    other_cluster = [f"{passage('v', 100, 200)} edit{n}" for n in range(10)]
    mostly_rare = [f"w rare{n} scarce{n}" for n in range(2)]
    duplicate_pairs = [passage("w", 50, 1000 + 50 * (n // 2)) for n in range(68)]
    texts = [
        *variants,
        *edited,
        *extended,
        *other_cluster,
        *mostly_rare,
        *duplicate_pairs,
    ]
    documents = make_documents(spark, texts)
    fingerprints = materialize(fingerprint_texts(documents, build_lexicon(documents)))
    sim_to_original = compute_similarity_to(fingerprints, 0)
    sim_to_edited = compute_similarity_to(fingerprints, 4)
    assert all(sim_to_original[n] == 1 for n in range(4))
    assert all(
        0.8 < sim_to_original[n] < 1 and sim_to_edited[n] > 0.7 for n in range(4, 38)
    )
    assert 0.3 < sim_to_original[38] < sim_to_original[4]
    assert all(max(sim_to_original[n], sim_to_edited[n]) < 0.15 for n in range(40, 120))
    assert compute_similarity_to(fingerprints, 50)[51] == 0


def test_similarity_stays_high_across_common_term_threshold(spark):
    common = passage("w", 61)
    informative = passage("v", 60, 100)
    lexicon = build_lexicon(make_documents(spark, [common] * 58 + [informative] * 2))
    texts = [f"{informative} {passage('w', count)}" for count in (60, 30, 61)]
    similarity = compute_similarity_to(
        fingerprint_texts(make_documents(spark, texts), lexicon), 0
    )
    assert 1 == similarity[1] > similarity[2] > 0.7


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, EDGE_CASE_TEXTS[8]),
        (3, "one"),
        (None, "one"),
    ]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), ["terms", "term", "fingerprint"]
    )
    fingerprints = fingerprint_texts(documents, build_lexicon(documents, min_idf=0))
    actual = index_by_key(fingerprints, "doc_id", "fingerprint")
    assert all(
        actual[left_id] == actual[right_id]
        for left_id, right_id in [(0, 1), (6, 7), (8, 9), (3, None)]
    )
    assert len(set(actual.values())) == 7
    assert (
        fingerprint_texts(documents.limit(0), build_lexicon(documents.limit(0))).count()
        == 0
    )


def test_lexicon_terms_are_not_aggregated_row_by_row(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    common = passage("w", 100)
    informative = passage("v", 200, 100)
    lexicon = build_lexicon(make_documents(spark, [common] * 58 + [informative] * 2))
    documents = make_documents(
        spark, [f"{common} {informative} typo{n}" for n in range(10)]
    )
    assert (
        max(
            count_operator_input_rows(
                fingerprint_texts(documents, lexicon), "ObjectHashAggregate"
            )
        )
        <= 20
    )


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_merges_terms_of_rows_with_duplicate_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HEAVY_KEYS", 1)
    lexicon = build_lexicon(
        make_documents(spark, ["the of and"] * 58 + ["red green blue"] * 2)
    )
    texts_by_key = {
        1: ["red green"],
        2: ["typo red the", "green red slip", "", None],
        None: ["green", "red", "red"],
        3: ["the of and red"],
        4: ["the of", "and the red"],
        5: ["the of and", "the of and", "red typo slip"],
        6: ["red"],
        7: ["the of and", "red typo slip"],
        8: ["typo"],
        9: ["typo", "typo"],
        10: [""],
        11: [None, None],
    }
    rows = [(key, text) for key, texts in texts_by_key.items() for text in texts]
    fingerprints = fingerprint_texts(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).repartition(3), lexicon
    )
    actual = index_by_key(fingerprints, "doc_id", "fingerprint")
    clusters = [
        {key for key in actual if actual[key] == actual[reference_key]}
        for reference_key in (1, 3, 6, 8, 10)
    ]
    assert clusters == [{1, 2, None}, {3, 4, 5}, {6, 7}, {8, 9}, {10, 11}]


def test_rare_terms_are_not_aggregated_when_most_terms_are_rare(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    texts = [f"the pair{n // 2} {passage('w', 100, 100 * n)}" for n in range(60)]
    documents = make_documents(spark, [*texts, "the", "", None])
    lexicon = build_lexicon(documents)
    fingerprints = fingerprint_texts(documents, lexicon)
    assert max(count_operator_input_rows(fingerprints, "ObjectHashAggregate")) < 130
    fingerprints_via_subtraction = fingerprint_texts(
        documents, lexicon.withColumn("mostly_rare", F.lit(False))
    )
    assert index_by_key(fingerprints, "doc_id") == index_by_key(
        fingerprints_via_subtraction, "doc_id"
    )
