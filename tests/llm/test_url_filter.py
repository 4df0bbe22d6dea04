import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.frames import create_local_df
from forecourt.llm.jobs import URL_RULES
from forecourt.llm.url_filter import UrlRule, filter_urls, score_urls
from tests.llm.corpus import with_conflicting_columns
from tests.support import index_by_key, collect_rows

URL_SCHEMA = "page_id bigint, url string"


def events(url, order):
    padded = "\x02" * order + url + "\x03"
    return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]


def fit_witten_bell(urls, order):
    """Fit a Witten-Bell model on ``urls`` and return a per-character log-likelihood scorer."""
    counts_by_context = defaultdict(Counter)
    for context, character in (event for url in urls for event in events(url, order)):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1

    def smoothed_prob(context, character):
        backoff_prob = smoothed_prob(context[1:], character) if context else 1 / 256
        counts = counts_by_context[context]
        denominator = counts.total() + len(counts)
        return (
            (counts[character] + len(counts) * backoff_prob) / denominator
            if denominator
            else backoff_prob
        )

    return lambda url: np.mean(
        [math.log(smoothed_prob(*event)) for event in events(url, order)]
    )


def test_scores_match_reference_markov_model(spark):
    rng = random.Random(5)
    urls = [
        "".join(rng.choices("ab./\n\U0001f697", k=rng.randrange(15))) for _ in range(60)
    ]
    rows = [(n, url, ["allow", "block", None][n % 3]) for n, url in enumerate(urls)]
    allow_model = fit_witten_bell(urls[::3], 3)
    block_model = fit_witten_bell(urls[1::3], 3)
    scores = score_urls(
        create_local_df(spark, rows, "key int, url string, label string"), 3
    )
    expected = {n: block_model(url) - allow_model(url) for n, url in enumerate(urls)}
    assert index_by_key(scores, "key", "score") == pytest.approx(expected)


def test_unmatched_urls_are_classified_like_similar_labeled_urls(spark):
    rng = random.Random(6)
    topics = {
        "allow": ["library", "garden", "history"],
        "block": ["jackpot", "casino", "bonus"],
    }

    def make_url(host, verdict):
        slug = "-".join(rng.choices(topics[verdict], k=3))
        return f"https://{host}.test/{slug}/{rng.random():.4}"

    expected = ["allow", "block"] * 200
    hosts = ["aa", "bb"] * 150 + ["other"] * 100
    pages = create_local_df(
        spark, enumerate(map(make_url, hosts, expected)), URL_SCHEMA
    )
    rules = [UrlRule("allow", "aa.test", ""), UrlRule("block", "bb.test", "")]
    actual = collect_rows(filter_urls(pages, rules))
    assert all(row["verdict"] == expected[row["page_id"]] for row in actual)
    unmatched_probs = [
        row["block_probability"] for row in actual if row["rule"] is None
    ]
    assert len(unmatched_probs) == 100 and all(
        abs(prob - 0.5) > 0.4 for prob in unmatched_probs
    )


def test_rule_matching_and_edge_case_rows(spark):
    expected = {
        "http://A.Example.COM/en/x?q": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/://b.com/\n#": ("net", "/es/://b.com/\n", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.com:80/": ("É.com:80", "/", None),
        "http://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = create_local_df(spark, [(None, url) for url in expected] * 2, URL_SCHEMA)
    input_df = with_conflicting_columns(pages, ["host", "verdict", "score", "key"])
    actual = collect_rows(filter_urls(input_df, URL_RULES))
    assert len(actual) == 2 * len(expected)
    for row in actual:
        expected_values = expected[row["url"]]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected_values)
        ] == expected_values
        assert (
            row["verdict"] in ("allow", "block") and 0 <= row["block_probability"] <= 1
        )


def test_empty_rules_or_input_block_nothing(spark):
    pages = create_local_df(spark, [(1, "http://a.org/")], URL_SCHEMA)
    [row] = collect_rows(filter_urls(pages, []))
    assert (row["verdict"], row["block_probability"]) == ("allow", 0.5)
    assert filter_urls(pages.limit(0), URL_RULES).count() == 0
