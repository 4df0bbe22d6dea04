import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.frames import create_local_df
from forecourt.llm.extraction import (
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from forecourt.llm.html_blocks import parse_text_blocks
from forecourt.llm.jobs import html_extraction, read_corpus
from forecourt.llm.min_cut import find_source_side
from tests.llm.corpus import PAGE_SCHEMA, passage, with_conflicting_columns
from tests.support import index_by_key, collect_rows, read_stored_table

# The pages, including their notices and reader comments, are synthetic test data.
FIRST_PARAGRAPH = "The ferry leaves at dawn, and the crossing takes most of the morning in calm weather."
SECOND_PARAGRAPH = (
    "On the far side a narrow road climbs through the pines to the village and its inn."
)
COMMENT = "I took this trip last year, and I can say that it was the best part of our holiday."
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>Travel</a><li><a href=/c>About us</a></ul>"
NAV = f"<nav>{LINKS}</nav>"
FOOTER = f"<footer><p>{COMMENT}</p></footer>"
STORY = f"<h1>North</h1><p>{FIRST_PARAGRAPH}</p><p>Why?</p><p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{LINKS}</header><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{COMMENT}</p></article></section></main>"
    f"<aside><p>{COMMENT}</p></aside><footer>All rights reserved.</footer>",
    "class names": f"<div class='page has-sidebar'><div id=topMenu>{LINKS}</div>"
    f"<div class=post-body>{STORY}</div><div class=cookie-notice><p>{COMMENT}</p></div></div>",
    "form around all": f"<form><nav>{LINKS}</nav><div class='post tag-social'>{STORY}</div>"
    f"<footer><p>{COMMENT}</p></footer></form>",
    "no hints": f"<div>{LINKS}</div><div>{STORY}</div><div><div>Made in 2024</div></div>",
    "unnamed comments": f"<div><div>{STORY}</div><div><h3>Replies</h3>"
    + f"<div><b>A reader</b><p>{COMMENT}</p></div>" * 3
    + f"</div></div><div><p>{COMMENT}</p></div>",
    "sections": f"<div><h1>North</h1><section><p>{FIRST_PARAGRAPH}<p>Why?</section>"
    f"<section><div><p>{SECOND_PARAGRAPH}</div></section></div><div>Made in 2024</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td><a href=/x>Imprint</a></table>",
    "inserts": f"<article><header><h1>North</h1><div>By the desk</div></header><p>{FIRST_PARAGRAPH}</p>"
    f"<div class=ad>{COMMENT}</div><p>Why?<form><label>Your address</label></form>"
    f"<p hidden>{COMMENT}<p>{SECOND_PARAGRAPH}</p></article><div><p>{COMMENT}</p></div>",
    "wrapper named after its sidebar": f"{NAV}<div class=content-sidebar-wrap>"
    f"<article>{STORY}</article><aside><p>{COMMENT}</aside></div>{FOOTER}",
    "article named after its widgets": f"{NAV}<article class='post share-enabled'>{STORY}"
    f"</article><article class=comment><p>{COMMENT}</article>{FOOTER}",
    "form around the article": f"{NAV}<form><div id=content>{STORY}</div>"
    f"<label>Search</label></form>{FOOTER}",
    "unclosed menu": f"<nav>{LINKS}<article>{STORY}</article>{FOOTER}",
    "unclosed advert": f"{NAV}<div class=ad>{COMMENT}<article>{STORY}</article>{FOOTER}",
    "heading with an anchor": f"<article>{STORY.replace('<h1>', '<h1 id=north-side>')}</article>",
    "title above the body": f"{NAV}<div>{STORY.replace('</h1>', '</h1><div class=entry>')}</div>"
    f"</div>{FOOTER}",
    "compound names and labels": f"<article>{STORY}<div class=sharebar><p>{COMMENT}</div>"
    f"<div aria-label=Advertisement><p>{COMMENT}</div><ol class=commentlist><li>{COMMENT}</ol>",
    "unnamed comments in main": f"<main><article>{STORY}</article><section><h2>Readers say</h2>"
    + f"<div><b>A reader</b><p>{COMMENT}</div>" * 3,
    "comments as inner articles": f"<article>{STORY}<section>"
    + f"<article><h3>A reader</h3><p>{COMMENT}</article>" * 3,
}


@pytest.fixture(scope="module")
def weights(spark, medium):
    return fit_block_classifier(read_corpus(spark, medium, "pages"))


@given(
    st.lists(st.integers(-6, 6), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 5)), max_size=10
    ),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def compute_cost(labels):
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return cut_cost - sum(
            score for score, label in zip(node_scores, labels) if label
        ), sum(labels)

    assert tuple(find_source_side(node_scores, edges)) == min(
        product([False, True], repeat=6), key=compute_cost
    )


def test_extracts_exact_article_text_from_stored_pages(spark, medium):
    actual = index_by_key(html_extraction(spark, medium), "page_id")
    for page in collect_rows(read_stored_table("sf0.01", "pages")):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected_text = "\n".join(filter(None, blocks))
        row = actual[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (expected_text, len(expected_text))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert (
        extract_page_text(LAYOUTS[layout], weights)
        == f"North\n{FIRST_PARAGRAPH}\nWhy?\n{SECOND_PARAGRAPH}"
    )


def test_keeps_short_article_blocks_and_returns_no_text_for_boilerplate_page(weights):
    short_blocks = "<ul><li>Salt<li>Flour</ul><table><tr><td>1<td>2</table><blockquote>No.</blockquote>"
    actual = extract_page_text(
        f"<article>{STORY}{short_blocks}{LINKS}</article>", weights
    )
    assert actual.splitlines()[4:] == ["Salt", "Flour", "1", "2", "No."]
    assert (
        extract_page_text(f"<footer><p>{COMMENT}</p><p>{COMMENT}</p></footer>", weights)
        == ""
    )


def test_keeps_sibling_articles_and_drops_sidebar_with_heading(weights):
    posts = f"<article><h1>One</h1><p>{FIRST_PARAGRAPH}</article><article><h1>Two</h1><p>{SECOND_PARAGRAPH}</article>"
    assert (
        extract_page_text(posts, weights)
        == f"One\n{FIRST_PARAGRAPH}\nTwo\n{SECOND_PARAGRAPH}"
    )
    sidebar = f"<aside><article><h1>Elsewhere</h1><p>{COMMENT}</article></aside>"
    assert (
        extract_page_text(f"{sidebar}<article><p>{FIRST_PARAGRAPH}</article>", weights)
        == FIRST_PARAGRAPH
    )


def test_adjacent_blocks_can_override_classifier_rejection(weights):
    link = "<p><a href=/t>The timetable</a></p>"
    assert "timetable" in extract_page_text(
        f"<div><p>{FIRST_PARAGRAPH}</p>{link}<p>{SECOND_PARAGRAPH}</p></div>", weights
    )
    assert "timetable" not in extract_page_text(
        f"<div>{link}{link}{link}</div>", weights
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;",
            ["ab c", "d", "<e> &amp; é"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("</div><p title='a>b'>1 < 2</span></p>tail<a href='", ["1 < 2", "tail"]),
        ("<![odd]><p>a<noscript><p>b</p></noscript>c<svg><text>d</text></svg>", ["ac"]),
    ],
)
def test_parses_malformed_html(page, blocks):
    assert [block.text for block in parse_text_blocks(page)] == blocks


def test_handles_edge_case_rows(spark):
    paragraphs = [passage(f"p{i}", 20) for i in range(5000)]
    bodies = [
        None,
        "",
        "<div>" * 20_000 + FIRST_PARAGRAPH,
        "<article><p>" + "<p>".join(paragraphs),
        LINKS,
    ]
    rows = [(page_id, None, body) for page_id, body in enumerate(bodies)]
    pages = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[2]], PAGE_SCHEMA), ["text", "n_chars"]
    )
    actual = collect_rows(extract_main_text(pages, fit_block_classifier(pages)))
    assert [row["text"] for row in actual] == [
        "",
        "",
        FIRST_PARAGRAPH,
        "\n".join(paragraphs),
        "",
        FIRST_PARAGRAPH,
    ]
    assert (
        extract_main_text(pages.limit(0), fit_block_classifier(pages.limit(0))).count()
        == 0
    )
