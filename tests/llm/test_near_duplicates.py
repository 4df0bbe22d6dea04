import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from forecourt.frames import create_local_df
from forecourt.llm.components import connected_components
from forecourt.llm.minmax_hash import minmax_signatures, shingle_sets
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    passage,
    with_conflicting_columns,
    words_of,
)
from tests.support import index_by_key, collect_rows


def label_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def brute_force_components(texts):
    shingles = [
        {tuple(w[n : n + 5]) for n in range(len(w) - 4)} for w in map(words_of, texts)
    ]
    pairs = combinations(enumerate(shingles), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    return label_components(range(len(texts)), edges)


def test_signatures_estimate_similarity_without_bias_and_with_half_the_variance():
    texts = [
        passage(f"p{pair}", 30, start) for pair in range(2000) for start in (0, 10)
    ]
    signatures = minmax_signatures(shingle_sets(pa.array(texts), 1), 64)
    matches = signatures[::2] == signatures[1::2]
    assert matches.mean() == pytest.approx(0.5, abs=0.004)
    assert matches.mean(axis=1).var() < 0.55 * matches[:, :64].mean(axis=1).var()
    assert matches.reshape(-1, 4).all(axis=1).mean() == pytest.approx(0.5**4, abs=0.004)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((250, leaf) for leaf in range(200, 300)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)),
    ]
    edges_df = create_local_df(
        spark, [*edges, *edges[:5], (7, None)], "a bigint, b bigint"
    )
    expected = label_components(range(500), edges)
    actual = index_by_key(connected_components(edges_df), "node", "root")
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_groups_match_brute_force_when_large_buckets_span_many_tiles(
    spark, many_partitions
):
    rng = random.Random(3)

    def replace_random_words(text, num_edits):
        words = text.split()
        for position in rng.sample(range(len(words)), num_edits):
            words[position] = rng.choice(["x", "y"])
        return " ".join(words)

    texts = [
        *(
            replace_random_words(passage("hot", 70), rng.randrange(5))
            for _ in range(150)
        ),
        *(
            f"{passage('common', 60)} {passage(f'o{n}', rng.randrange(6, 40))}"
            for n in range(120)
        ),
        *(passage("drift", 60, 7 * step) for step in range(30)),
        *(
            replace_random_words(passage(f"few{n // 4}", 50), rng.randrange(3))
            for n in range(80)
        ),
    ]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_shingles=700)
    )
    assert index_by_key(grouped_df, "doc_id", "component_id") == brute_force_components(
        texts
    )


def test_similarity_threshold_and_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage("a", 44)),
        (11, passage("a", 34)),
        (12, passage("b", 45)),
        (13, passage("b", 34)),
        (14, "TWICE\tthe  Same"),
        (14, "TWICE\tthe  Same"),
        (15, "é"),
        (16, "É"),
        (17, passage("long", 140_000)),
        (None, "one"),
    ]
    conflicting_cols = ["n_shingles", "signature", "kept", "group", "hub"]
    documents = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA), conflicting_cols
    )
    actual = collect_rows(group_near_duplicates(documents))
    dropped = sorted(
        (row["doc_id"], row["component_id"]) for row in actual if not row["kept"]
    )
    assert len(actual) == len(rows) and dropped == [
        (7, 6),
        (11, 10),
        (14, 6),
        (14, 6),
        (17, 8),
    ]
    shingle_counts = {row["doc_id"]: row["n_shingles"] for row in actual}
    assert [shingle_counts[doc_id] for doc_id in (0, 1, 2, 3, 8, 10)] == [
        0,
        0,
        0,
        1,
        149_996,
        40,
    ]


def test_handles_empty_input(spark):
    deduplicated_df = drop_near_duplicates(make_documents(spark, []))
    assert (
        deduplicated_df.columns == ["doc_id", "text"] and deduplicated_df.count() == 0
    )
