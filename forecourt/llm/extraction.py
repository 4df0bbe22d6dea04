"""Extract the main text of web pages using a minimum graph cut.

A logistic classifier assigns each text block a cost for the content label and one for the
boilerplate label; these are its source and sink capacities. Adjacent and sibling blocks are
connected by smoothness edges whose capacity decreases with DOM distance. Solving for maximum
flow gives the labelling with the lowest total cost.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import map_partitions, iter_rows, with_text_columns
from forecourt.llm.html_blocks import (
    FURNITURE,
    HEADING_TAGS,
    MAIN,
    MASTHEAD,
    Block,
    Element,
    common_ancestor,
    parse_text_blocks,
)
from forecourt.llm.min_cut import find_source_side

# Block features and their prior weights, as contributions to the log-odds of being content.
PRIOR_WEIGHTS = {
    "in_main": 7.0,
    "in_furniture": -15.0,
    "beside_main": -7.0,
    "bias": -5.0,
    "log_words": 0.7,
    "link_share": -6.5,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "sibling_prose_share": 3.5,
    "in_densest_box": 3.0,
}
_LANDMARK_FEATURES = 3
# Prose (non-link text) is negligible when it is outweighed by this factor.
_NEGLIGIBLE_PROSE_THRESHOLD = 10
_ADJACENT_COST = 1.5
_SIBLING_COST = 0.75
_CAPACITY_UNITS = 1000


def _count_non_link_chars(block: Block) -> int:
    return max(len(block.text) - block.link_chars, 0)


def _get_wrapper_depths(blocks: Sequence[Block]) -> list[int]:
    """Count each block's boilerplate ancestors that are only wrappers around the article.

    A wrapper is an element, such as a form, that encloses the whole page including other
    landmarks. If almost all prose is inside boilerplate, the main title's ancestors are used.
    """
    elements = [block.element for block in blocks]
    titles = [element for element in elements if element.tag == "h1" and element.region]
    title = min(titles, key=lambda element: element.furniture, default=None)
    if title and title.furniture:
        outside_chars = sum(
            _count_non_link_chars(block)
            for block in blocks
            if not block.element.furniture
        )
        if _NEGLIGIBLE_PROSE_THRESHOLD * outside_chars < sum(
            map(_count_non_link_chars, blocks)
        ):
            return [common_ancestor(element, title).furniture for element in elements]
    shared_depth = (
        common_ancestor(elements[0], elements[-1]).furniture if elements else 0
    )
    has_landmarks = any(
        e.furniture > shared_depth or e.region == MAIN for e in elements
    )
    return [shared_depth if has_landmarks else 0] * len(elements)


def _classify_regions(blocks: Sequence[Block]) -> list[str | None]:
    """Classify each block's region as main content, boilerplate or neither.

    In a header inside the main region, only headings count as content. An ``<h1>`` directly
    before the main region also counts, unless that region already starts with a heading.
    """
    elements = [block.element for block in blocks]

    def classify_element(element: Element, wrapper_depth: int) -> str | None:
        if element.furniture > wrapper_depth:
            return FURNITURE
        if element.region == MASTHEAD:
            return MAIN if element.tag in HEADING_TAGS else FURNITURE
        return element.region

    regions = list(map(classify_element, elements, _get_wrapper_depths(blocks)))
    start = regions.index(MAIN) if MAIN in regions else 0
    if (
        start
        and elements[start - 1].tag == "h1"
        and elements[start].tag not in HEADING_TAGS
    ):
        regions[start - 1] = regions[start - 1] or MAIN
    return regions


def _narrow_to_article(
    regions: list[str | None], blocks: Sequence[Block], densest: Element | None
) -> list[str | None]:
    """Narrow the main region to one ``<article>`` if it has the most prose and the only title."""
    main_elements = [
        block.element for block, region in zip(blocks, regions) if region == MAIN
    ]
    article_id = densest.article if densest else 0
    if not article_id or {
        element.article for element in main_elements if element.tag == "h1"
    } != {article_id}:
        return regions
    return [
        None if region == MAIN and block.element.article != article_id else region
        for block, region in zip(blocks, regions)
    ]


def _find_containers(blocks: Sequence[Block]) -> list[Element]:
    """Find the innermost element that each block shares with another block, if there is one."""
    elements = [block.element for block in blocks]
    ancestors = list(starmap(common_ancestor, pairwise(elements)))
    candidates = (
        ancestors[max(index - 1, 0) : index + 1] for index in range(len(blocks))
    )
    return [
        max(pair or elements, key=lambda element: element.depth) for pair in candidates
    ]


def _find_densest_element(chars_by_container: Counter[Element]) -> Element | None:
    """Find the element with the most prose. Sections also count partly towards their parent."""
    scores = chars_by_container.copy()
    for container, chars in chars_by_container.items():
        if container.tag == "section":
            scores[container.box] += chars * 3 // 4
    return max(scores, key=scores.get, default=None)


def _is_within(elements: Sequence[Element], ancestor: Element | None) -> list[bool]:
    """Return whether each element is ``ancestor`` or one of its descendants."""
    cache = {ancestor: True, None: False}
    for element in elements:
        path = []
        while element not in cache:
            path.append(element)
            element = element.box
        cache |= dict.fromkeys(path, cache[element])
    return [cache[element] for element in elements]


def _features(blocks: Sequence[Block], containers: Sequence[Element]) -> np.ndarray:
    """Build the feature matrix: one row per block, with columns in ``PRIOR_WEIGHTS`` order."""
    regions = _classify_regions(blocks)
    chars_by_container: Counter[Element] = Counter()
    for block, container, region in zip(blocks, containers, regions):
        if region != FURNITURE and _count_non_link_chars(block):
            chars_by_container[container] += _count_non_link_chars(block)
    densest = _find_densest_element(chars_by_container)
    regions = _narrow_to_article(regions, blocks, densest)
    chars_by_region: Counter[str | None] = Counter()
    for block, region in zip(blocks, regions):
        chars_by_region[region] += _count_non_link_chars(block)
    # A main landmark with negligible text is a teaser, so it shouldn't penalise other blocks.
    has_main = (
        _NEGLIGIBLE_PROSE_THRESHOLD * chars_by_region[MAIN] > chars_by_region[None]
    )
    densest_mask = _is_within(containers, densest)
    total_chars = max(chars_by_container.total(), 1)
    rows = []
    for block, container, region, in_densest in zip(
        blocks, containers, regions, densest_mask
    ):
        text, link_chars, element = block
        rows.append(
            (
                region == MAIN,
                region == FURNITURE,
                region is None and has_main,
                1.0,
                math.log(min(text.count(" ") + 1, 100)),
                min(link_chars / len(text), 1.0),
                text[-1] in ".!?。",
                element.tag == "p",
                element.tag in HEADING_TAGS,
                chars_by_container[container] / total_chars,
                in_densest,
            )
        )
    return np.array(rows, float).reshape(-1, len(PRIOR_WEIGHTS))


def _smoothness_edges(containers: Sequence[Element]) -> Iterator[tuple[int, int, int]]:
    for index, (left, right) in enumerate(pairwise(containers)):
        distance = left.depth + right.depth - 2 * common_ancestor(left, right).depth
        yield index, index + 1, round(_CAPACITY_UNITS * _ADJACENT_COST / (1 + distance))
    last_index: dict[Element, int] = {}
    for index, container in enumerate(containers):
        if container in last_index:
            yield last_index[container], index, round(_CAPACITY_UNITS * _SIBLING_COST)
        last_index[container] = index


def extract_page_text(html: str, weights: np.ndarray) -> str:
    """Return a page's content blocks in document order, one per line."""
    blocks = parse_text_blocks(html)
    containers = _find_containers(blocks)
    # A block's label costs are -log p and -log(1 - p). Only their difference affects the cut.
    logits = (
        np.rint(_features(blocks, containers) @ weights * _CAPACITY_UNITS)
        .astype(int)
        .tolist()
    )
    is_content = find_source_side(logits, _smoothness_edges(containers))
    return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)


def fit_block_classifier(
    pages: DataFrame,
    *,
    max_pages: int = 300,
    blocks_per_page: int = 40,
    effective_sample_size: float = 20.0
) -> np.ndarray:
    """Fit the weights on up to ``blocks_per_page`` blocks from each of up to ``max_pages`` pages.

    Landmarks such as ``<article>`` and ``<nav>`` provide weak labels. Their features are masked
    during training so the model generalises to pages without them. The fit is regularised
    towards ``PRIOR_WEIGHTS``, with the sample weighted as ``effective_sample_size`` blocks.
    Returns the prior weights if there are no labelled blocks.
    """

    def sample_labelled_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list[float]]]:
        for (html,) in iter_rows(batches):
            blocks = parse_text_blocks(html)
            rows = _features(blocks, _find_containers(blocks))
            rows = rows[rows[:, :_LANDMARK_FEATURES].any(axis=1)]
            yield from zip(
                rows[:: math.ceil(len(rows) / blocks_per_page) or 1].tolist()
            )

    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    sample = (
        pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")
        .select("html")
        .dropna()
    )
    training_rows = map_partitions(
        sample.limit(max_pages), sample_labelled_blocks, "row array<double>"
    ).collect()
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if not training_rows:
        return prior

    features = np.array(sorted(row for (row,) in training_rows))
    is_content = features[:, 0].copy()
    features[:, :_LANDMARK_FEATURES] = 0
    sample_weight = effective_sample_size / len(features)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = sample_weight * features.T @ (is_content - probs) - (weights - prior)
        hessian = sample_weight * (
            features.T * probs * (1 - probs)
        ) @ features + np.eye(len(prior))
        weights = weights + np.linalg.solve(hessian, gradient) / 2
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add the main ``text`` and its ``n_chars`` from each page's full ``html``, without a shuffle.

    Rows are processed independently. Null HTML or a page with no content yields an empty string.
    Blocks with tied costs are classified as boilerplate.
    """

    def extract_batch(batch: pa.Array) -> dict[str, Any]:
        texts = [extract_page_text(html, weights) for html in batch.to_pylist()]
        return {"text": texts, "n_chars": list(map(len, texts))}

    html_df = pages.withColumn("text", F.col("html"))
    return with_text_columns(html_df, extract_batch, "text string, n_chars bigint")
