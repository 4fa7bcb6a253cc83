"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a few root-to-leaf tag paths, which hold long, punctuated, non-link
text. Text length and punctuation are therefore summed per path, converted to ratios, smoothed over
the path tree and combined into one score. Paths that reach a threshold are selected as content.

Headings and markup only weight the ratios. The best path is treated as the article regardless of
how the surrounding elements are named, and all other paths are scored relative to it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltide.llm.corpus import map_texts, sanitize_text
from celltide.llm.html_blocks import HEADING_TAGS, Page
from celltide.llm.page_outline import PageOutline

DEFAULT_THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.7
# Fraction of a ratio retained when it propagates one level up the path tree.
SMOOTHING_DECAY = 0.35

_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row of ``pages``.

    The entire ``html`` value is parsed. Character references are decoded, whitespace within a block
    is collapsed, and blocks are joined with newlines in document order. A null or empty page, or one
    with only landmarks and links, yields an empty string. Tied paths are all kept.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        return [[extract_page_text(html, threshold) for html in html_batch.to_pylist()]]

    sanitized = pages.select("page_id", "url", sanitize_text("html").alias("html"))
    texts = map_texts(sanitized, extract_batch, "text STRING")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return the text of the blocks whose path scores at least ``threshold`` times the best path."""
    page = Page(html)
    ratios, link_density = compute_path_ratios(page)
    if not ratios.any():
        return ""
    outline = PageOutline(page, ratios[:, 0].tolist())
    best_path = int(np.argmax(_combine_ratios(ratios) * outline.weights))
    if not outline.can_be_article(best_path):
        return ""
    # Reapply the markup penalties used to pick the best path when scoring other paths against it.
    relative_weights = np.minimum(outline.weights / outline.weights[best_path], 1) ** 2
    scores = _combine_ratios(
        _smooth_ratios(page, ratios * relative_weights[:, None], outline, best_path)
    )
    scores /= scores[best_path]
    # Allow two extra levels of decay for the article's intro and for blocks between its paragraphs.
    scores[_find_related_paths(page, outline, best_path, scores >= threshold)] /= (
        SMOOTHING_DECAY**2
    )
    is_text = (link_density <= MAX_LINK_DENSITY) | [
        path.tag in HEADING_TAGS for path in page.paths
    ]
    selected = (scores >= threshold) & is_text
    return "\n".join(block.text for block in page.blocks if selected[block.path])


def compute_path_ratios(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return the ratios and the link density of each path.

    The ratios are total text length, length per container, length per block, and punctuation per
    block. The lengths exclude link text. Length per container distinguishes an article's paragraphs
    from user comments, which each have their own container.
    """
    totals = np.zeros((len(page.paths), 4))
    for path, text, link_chars in page.blocks:
        totals[path] += (
            1,
            len(text),
            link_chars,
            len(_PUNCTUATION_PATTERN.findall(text)),
        )
    blocks, chars, link_chars, punctuation = totals.T
    link_density = link_chars / np.maximum(chars, 1)
    blocks = np.maximum(blocks, 1)
    text_chars = (chars - link_chars) * (link_density <= MAX_LINK_DENSITY)
    containers = np.minimum([page.elements[path.parent] for path in page.paths], blocks)
    ratios = np.column_stack(
        [
            text_chars,
            text_chars / containers,
            text_chars / blocks,
            1 + punctuation / blocks,
        ]
    )
    return ratios * (text_chars > 0)[:, None], link_density


def _smooth_ratios(
    page: Page, ratios: np.ndarray, outline: PageOutline, best_path: int
) -> np.ndarray:
    """Propagate ratios from higher-scoring paths, decaying with the distance to the common ancestor.

    Paragraph ratios propagate without decay within the same container, section or article, so
    headings and lists among the paragraphs are kept. Propagation into boilerplate is penalized,
    unless that element is an ancestor of ``best_path``.
    """
    smoothed = ratios.copy()
    scores = _combine_ratios(ratios).tolist()

    def propagate(source: int, target: int, factor: float) -> None:
        if factor * scores[source] > scores[target]:
            scores[target], smoothed[target] = (
                factor * scores[source],
                factor * smoothed[source],
            )

    for index in range(len(page.paths) - 1, 0, -1):
        propagate(
            index,
            page.paths[index].parent,
            1 if outline.belongs_to_parent(index) else SMOOTHING_DECAY,
        )
    best_ancestors = set(outline.ancestors(best_path))
    for index, path in enumerate(page.paths):
        propagate(
            path.parent,
            index,
            1 if index in best_ancestors else min(outline.steps[index], 1),
        )
    return smoothed


def _combine_ratios(ratios: np.ndarray) -> np.ndarray:
    """Return the weighted geometric mean of the ratios, with text length weighted highest."""
    return np.prod(ratios ** np.array([0.3, 0.3, 0.25, 0.15]), axis=1)


def _find_related_paths(
    page: Page, outline: PageOutline, best_path: int, selected: np.ndarray
) -> list[int]:
    block_paths = [block.path for block in page.blocks]
    start = block_paths.index(best_path)
    end = len(block_paths) - block_paths[::-1].index(best_path)
    first_tag = next(
        (page.paths[path].tag for path in block_paths if selected[path]), "h1"
    )
    intro_paths = (
        []
        if first_tag == "h1"
        else outline.opening(best_path, first_tag in HEADING_TAGS)
    )
    candidates = {*intro_paths, *block_paths[start:end]}
    return [
        path
        for path in candidates
        if outline.setbacks[path] >= outline.setbacks[best_path]
    ]
