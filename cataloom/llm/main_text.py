"""Extract the main text of web pages by minimum-cut labelling.

A log-linear classifier scores each block of a page with its log-odds of being content, which set the block's
capacity to the source or sink. Smoothness edges connect adjacent blocks, with higher weights for blocks closer
in the DOM tree, and connect siblings even when other blocks lie between them. The minimum cut is the most likely
labelling of the whole page: it keeps a short line inside the article and drops a long one in the navigation.

The classifier needs no manual labels. It is trained on pages whose markup explicitly identifies the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloom.llm.convnet import sigmoid
from cataloom.llm.corpus import sanitize_text
from cataloom.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from cataloom.llm.min_cut import source_side
from cataloom.llm.words import map_text_slices, text_slices


class Features(NamedTuple):
    """Feature vector for a block. Also used to hold the classifier's weights."""

    constant: float
    log_length: float
    link_share: float
    ends_a_sentence: float
    in_prose_tag: float
    reads_like_a_notice: float
    in_aside: float
    in_main_container: float
    in_declared_article: float


# Prior feature weights, before any training.
PRIOR = Features(
    constant=-10.5,
    log_length=0.9,
    link_share=-7.0,
    ends_a_sentence=0.5,
    in_prose_tag=1.5,
    reads_like_a_notice=-6.0,
    in_aside=-20.0,
    in_main_container=8.0,
    in_declared_article=2.0,
)

# Penalties, in log-odds, for a label change between adjacent blocks at tree distance 0 and between siblings.
NEIGHBOUR_COST = 3.0
SIBLING_COST = 0.5

_MAX_TREE_DISTANCE = 8
_LEAD_BLOCKS = 3
_CAPACITY_UNITS = 20
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
_NOTICE = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies|newsletter|privacy policy|sponsored|terms of use)\b",
    re.IGNORECASE,
)


def train_block_classifier(
    pages: DataFrame, sample_pages: int = 5_000, max_total_weight: float = 100
) -> Features:
    """Fit the weights by logistic regression on the `html` of about `sample_pages` randomly sampled pages.

    Each page with a declared article contributes its blocks twice: with and without the hints from semantic
    tags and classes. These labels are noisy, so their combined weight against the prior is capped at
    `max_total_weight` blocks. Returns the prior if there are no labelled examples.
    """
    sample_modulus = -(-pages.count() // sample_pages) or 1
    sample = pages.select(sanitize_text("html").alias("text")).filter(
        F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0
    )
    # Features are coarse, so there are at most tens of thousands of distinct examples to collect.
    examples = sample.mapInArrow(_count_examples, "example array<double>, count bigint")
    example_counts = sorted(examples.groupBy("example").sum("count").collect())
    if not example_counts:
        return PRIOR
    example_matrix, counts = map(np.array, zip(*example_counts))
    features = example_matrix[:, 1:]
    labels = example_matrix[:, 0]
    sample_weights = counts * min(max_total_weight / counts.sum(), 1)
    # Use an upper bound on the Hessian of the loss so that steps never overshoot.
    weights = np.array(PRIOR)
    hessian_bound = features.T * sample_weights @ features / 4 + np.eye(len(PRIOR))
    for _ in range(500):
        gradient = (
            features.T @ (sample_weights * (sigmoid(features @ weights) - labels))
            + weights
            - PRIOR
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return Features(*weights.tolist())


def main_text(html: str | Column, weights: Features = PRIOR) -> Column:
    """Extract content blocks in page order, one per line, with whitespace collapsed and HTML entities decoded.

    Pages are parsed in full regardless of length or malformed markup. Returns an empty string for null
    or empty pages and pages without content. Blocks whose two labels tie are treated as boilerplate.
    """
    return map_text_slices(
        html,
        lambda pages: pa.array(
            [extract_article(page, weights) for page in pages.to_pylist()], pa.string()
        ),
        "string",
    )


def extract_article(html: str, weights: Features = PRIOR) -> str:
    """Extract the main text of a single page. See `main_text`."""
    blocks, elements = parse_blocks(html)
    terminal_capacities = [
        round(_CAPACITY_UNITS * math.sumprod(features, weights))
        for features in extract_block_features(blocks, elements)
    ]
    content_mask = source_side(terminal_capacities, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[Features]:
    """Yield the feature vector for each block of a page."""
    asides = _find_asides(blocks, elements)
    candidate_blocks = [block for block in blocks if block.element not in asides]
    declared_article = _find_declared_article(candidate_blocks, elements)
    main_elements = declared_article or _infer_article(candidate_blocks, elements)
    for text, element, link_ratio, aside_ratio in blocks:
        is_declared = element in declared_article
        is_prose = element.tag in _PROSE_TAGS
        yield Features(
            constant=1,
            log_length=math.log(min(len(text), 80) + 4),
            link_share=0 if element.tag == "h1" else link_ratio,
            ends_a_sentence=text[-1] in ".!?。",
            in_prose_tag=is_prose,
            reads_like_a_notice=not (is_declared and is_prose)
            and len(text) < 250
            and bool(_NOTICE.search(text)),
            in_aside=element in asides or aside_ratio > 0.8,
            in_main_container=element in main_elements,
            in_declared_article=is_declared,
        )


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each distinct training example, stored as a label followed by its features."""
    counts = Counter()
    for html in (
        html for batch in text_slices(batches) for html in batch["text"].to_pylist()
    ):
        blocks, elements = parse_blocks(html)
        hinted_features = list(extract_block_features(blocks, elements))
        labels = [
            features.in_declared_article and not features.in_aside
            for features in hinted_features
        ]
        if any(labels):
            for element in elements:
                element.role = None
            unhinted_features = extract_block_features(
                [block._replace(aside=0) for block in blocks], elements
            )
            examples = zip(labels * 2, [*hinted_features, *unhinted_features])
            counts.update(
                tuple(round(float(value), 1) for value in (label, *features))
                for label, features in examples
            )
    if counts:
        yield pa.record_batch({"example": list(counts), "count": list(counts.values())})


def _plain_length(block: Block) -> float:
    return len(block.text) * (1 - max(block.linked, block.aside))


def _sum_subtrees(totals: Counter, elements: list[Element]) -> Counter:
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _subtree_text_stats(
    blocks: list[Block], elements: list[Element]
) -> tuple[Counter, Counter]:
    """Return the plain-text length and headline count of each element's subtree."""
    lengths = Counter()
    for block in blocks:
        lengths[block.element] += _plain_length(block)
    headline_counts = Counter(
        block.element for block in blocks if block.element.tag == "h1"
    )
    return _sum_subtrees(lengths, elements), _sum_subtrees(headline_counts, elements)


def _with_descendants(selected: set[Element], elements: list[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _find_asides(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Return elements in asides, excluding wrappers around the whole article and the article's own headline."""
    lengths, headline_counts = _subtree_text_stats(blocks, elements)
    main_counts = _sum_subtrees(
        Counter(element for element in elements if element.role == "main"), elements
    )
    marked_asides = {
        element
        for element in elements
        if element.role == "aside"
        and not main_counts[element]
        and not (
            headline_counts[element]
            and element.tag in ("div", "form")
            and 2 * lengths[element] > lengths[elements[0]]
        )
    }
    asides = _with_descendants(set(marked_asides), elements)
    declared_content = _with_descendants(
        {element for element in elements if element.role in ("article", "main")},
        elements,
    )
    article_headers = {
        element
        for element in marked_asides & declared_content
        if element.parent not in asides and element.tag != "aside"
    }
    return asides - {
        element
        for element in elements
        if element.tag == "h1" and article_headers & {element, element.parent}
    }


def _find_declared_article(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the primary article's subtree, unless it is a teaser. Short nested articles are dropped as comments."""
    lengths, headline_counts = _subtree_text_stats(blocks, elements)
    articles = [
        element
        for element in elements
        if element.role == "article" and lengths[element]
    ]
    best = max(
        articles,
        key=lambda element: (headline_counts[element] > 0, lengths[element]),
        default=None,
    )
    if not best or not (
        headline_counts[best] or 5 * lengths[best] > lengths[elements[0]]
    ):
        return set()
    short_articles = {
        element for element in articles if 2 * lengths[element] < lengths[best]
    }
    return _with_descendants({best}, elements) - _with_descendants(
        short_articles, elements
    )


def _infer_article(blocks: list[Block], elements: list[Element]) -> set[Element]:
    """Infer the article by scoring containers on paragraph text, then add same-kind siblings, headline and lead."""
    main_elements = _with_descendants(
        {element for element in elements if element.role == "main"}, elements
    )
    blocks = [block for block in blocks if block.element in main_elements] or blocks
    block_counts = Counter(block.element for block in blocks)
    scores = Counter()
    near_headline = set()
    blocks_since_headline = math.inf
    for block in blocks:
        # Table cells and elements whose text is split only by line breaks don't count as paragraphs.
        is_paragraph = block_counts[block.element] == 1 and block.element.tag not in (
            "td",
            "",
        )
        container = block.element.parent if is_paragraph else block.element
        scores[container] += _plain_length(block)
        scores[container.parent or container] += _plain_length(block) / 2
        blocks_since_headline = (
            0 if block.element.tag == "h1" else blocks_since_headline + 1
        )
        if 0 < blocks_since_headline <= _LEAD_BLOCKS:
            near_headline.add(container)
    best = max(
        scores,
        key=lambda element: scores[element] * (3 if element in near_headline else 1),
        default=elements[0],
    )
    matching_siblings = {
        element
        for element in elements
        if best.kind and (element.parent, element.kind) == (best.parent, best.kind)
    }
    article_elements = _with_descendants(matching_siblings | {best}, elements)

    preceding = list(
        takewhile(
            lambda element: element not in article_elements,
            (block.element for block in blocks),
        )
    )
    lead = dropwhile(lambda element: element.tag != "h1", preceding[-_LEAD_BLOCKS:])
    return (
        article_elements
        if any(element.tag == "h1" for element in article_elements)
        else article_elements.union(lead)
    )


def _tree_distance(left: Element, right: Element) -> int:
    for distance in range(_MAX_TREE_DISTANCE):
        if left is right:
            return distance
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
    return _MAX_TREE_DISTANCE


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_sibling = {}
    for index, block in enumerate(blocks):
        if index:
            distance = _tree_distance(blocks[index - 1].element, block.element)
            yield index - 1, index, round(
                _CAPACITY_UNITS * NEIGHBOUR_COST / (1 + distance)
            )
        sibling_key = block.element.parent, block.element.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, round(
                _CAPACITY_UNITS * SIBLING_COST
            )
        last_sibling[sibling_key] = index
