"""Derive weights for tag path ratios from a page's headings and markup."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from celltide.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, ContentHint, Page

HINT_WEIGHTS = {
    ContentHint.ARTICLE: 5.0,
    ContentHint.MAIN: 2.0,
    ContentHint.CONTENT_NAME: 2.0,
    ContentHint.NONE: 1.0,
    ContentHint.DOUBTFUL_NAME: 0.75,
    ContentHint.FURNITURE_NAME: 0.15,
    ContentHint.FORM: 0.15,
    ContentHint.LANDMARK: 0.02,
}
# Weight of a path under each heading level, in the heading's container or one level deeper.
HEADING_WEIGHTS = {"h1": 8.0, "h2": 4.0, "h3": 1.5}

_BOILERPLATE_WEIGHT = HINT_WEIGHTS[ContentHint.FURNITURE_NAME]
# Minimum length of body text. Anything shorter is treated as a byline or caption.
_BODY_CHARS = 80


class PageOutline:
    """Tag path weights for a page, computed from each path's non-link character count.

    All lists are indexed by path. ``steps`` holds the weight of a path's last element,
    ``setbacks`` its cumulative boilerplate penalty, and ``weights`` its overall weight.
    """

    def __init__(self, page: Page, non_link_chars: Sequence[float]) -> None:
        self._paths = page.paths
        self._elements = page.elements
        self._plain = non_link_chars
        body_chars = [
            n * (path.tag not in HEADING_TAGS)
            for n, path in zip(non_link_chars, page.paths)
        ]
        self._text_below = self._sum_upwards(body_chars)
        self._container_of = self._heading_containers()
        self._headings = [""] * len(page.paths)
        for heading, container in self._container_of.items():
            tag = page.paths[heading].tag
            self._headings[container] = min(self._headings[container] or tag, tag)
        heading_stats = zip(self._headings, self._text_below)
        title_counts = self._sum_upwards(
            [tag == "h1" and chars >= _BODY_CHARS for tag, chars in heading_stats]
        )
        self.steps = [
            self._step(path_id, bool(count))
            for path_id, count in enumerate(title_counts)
        ]
        self.setbacks = [1.0]
        for path, step_weight in zip(page.paths[1:], self.steps[1:]):
            self.setbacks.append(
                max(self.setbacks[path.parent] * min(step_weight, 1), 1e-9)
            )
        self.weights = self._emphasis() * self.setbacks
        self._with_paragraphs = {path.parent for path in page.paths if path.tag == "p"}

    def ancestors(self, path_id: int) -> list[int]:
        """Return the path followed by its ancestors up to the root."""
        chain = [path_id]
        while chain[-1]:
            chain.append(self._paths[chain[-1]].parent)
        return chain

    def belongs_to_parent(self, path_id: int) -> bool:
        """Return whether the path is a paragraph or section of its parent's text."""
        path = self._paths[path_id]
        under_title = (
            self._headings[path.parent] == "h1" and self._headings[path_id] > "h1"
        )
        if path.tag == "section":
            return path.enclosed or path.in_article or under_title
        is_subsection = under_title and path.parent in self._with_paragraphs
        return (
            path.tag in TEXT_TAGS
            or path.enclosed
            or (is_subsection and path.parent > 0)
        )

    def can_be_article(self, path_id: int) -> bool:
        """Return False for landmark paths, and for boilerplate alongside an empty article."""
        ancestor_ids = self.ancestors(path_id)
        hints = {self._paths[i].hint for i in ancestor_ids}
        if hints & {ContentHint.ARTICLE, ContentHint.MAIN}:
            return True
        article_chars = [
            n for n, path in zip(self._text_below, self._paths) if path.tag == "article"
        ]
        is_boilerplate = any(self.steps[i] <= _BOILERPLATE_WEIGHT for i in ancestor_ids)
        return ContentHint.LANDMARK not in hints and not (
            is_boilerplate and article_chars and not any(article_chars)
        )

    def opening(self, path_id: int, has_heading: bool) -> list[int]:
        """Return the title and lead paragraph paths from an enclosing container.

        A title at the page root could be the site name, so it is included only if it has non-link
        text and the content has no heading of its own.
        """
        ancestor_ids = set(self.ancestors(path_id))
        title_containers = {
            h: c for h, c in self._container_of.items() if self._paths[h].tag == "h1"
        }
        container = max(ancestor_ids & {*title_containers.values()}, default=None)
        titles = [title for title, c in title_containers.items() if c == container]
        if not container:
            return [title for title in titles if self._plain[title] and not has_heading]
        return titles + [
            i for i, path in enumerate(self._paths) if path[:2] == (container, "p")
        ]

    def _sum_upwards(self, values: list[float]) -> list[float]:
        for path_id in range(len(values) - 1, 0, -1):
            values[self._paths[path_id].parent] += values[path_id]
        return values

    def _heading_containers(self) -> dict[int, int]:
        """Map headings to the nearest container of body text, stopping at boilerplate or articles."""
        nearest = [0]
        for path_id, path in enumerate(self._paths[1:], 1):
            is_generic = path.hint in (ContentHint.NONE, ContentHint.CONTENT_NAME)
            use_parent = is_generic and self._text_below[path_id] < _BODY_CHARS
            nearest.append(nearest[path.parent] if use_parent else path_id)
        indexed_paths = enumerate(self._paths)
        return {
            i: nearest[path.parent]
            for i, path in indexed_paths
            if path.tag in HEADING_WEIGHTS
        }

    def _step(self, path_id: int, contains_title: bool) -> float:
        """Return the hint weight of the path's last element, adjusted for its text content."""
        path = self._paths[path_id]
        chars = self._text_below[path_id]
        weight = HINT_WEIGHTS[path.hint]
        is_wrapper_form = (
            path.hint is ContentHint.FORM
            and 2 * chars > self._text_below[0] >= _BODY_CHARS
        )
        if (
            contains_title or is_wrapper_form
        ) and path.hint is not ContentHint.LANDMARK:
            return max(weight, 1)
        has_content = chars >= _BODY_CHARS or (chars and self._headings[path_id])
        if (
            path.hint is ContentHint.DOUBTFUL_NAME
            and path.tag not in TEXT_TAGS
            and not has_content
        ):
            return _BOILERPLATE_WEIGHT
        return weight

    def _emphasis(self) -> np.ndarray:
        """Compute each path's boost from its highest-weighted element and the heading above it.

        Repeated elements, such as a list of articles or titled boxes, split a single boost.
        """

        def split_boost(weight: float, path_id: int) -> float:
            return 1 + (weight - 1) / self._elements[path_id]

        container_boosts = [
            split_boost(HEADING_WEIGHTS.get(tag, 1), i)
            for i, tag in enumerate(self._headings)
        ]
        hint_boosts = [1.0]
        heading_boosts = [container_boosts[0]]
        for path_id, (path, step_weight) in enumerate(
            zip(self._paths[1:], self.steps[1:]), 1
        ):
            hint_boosts.append(
                max(hint_boosts[path.parent], split_boost(step_weight, path_id))
            )
            containers = (path_id, path.parent, self._paths[path.parent].parent)
            heading_boosts.append(
                max(container_boosts[container] for container in containers)
            )
        return np.multiply(hint_boosts, heading_boosts)
