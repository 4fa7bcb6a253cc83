"""Parse a web page, even a malformed one, into visible text blocks and their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Set
from enum import Enum, auto
from html import unescape
from typing import NamedTuple

# Tag names, grouped by how a browser handles them.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q
    rp rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_TAGS = frozenset("body head html".split())
CONTROL_TAGS = frozenset(
    "audio button canvas label math object select svg template video".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}

# Elements and ARIA roles whose standard semantics mark them as boilerplate.
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
LANDMARK_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Elements that hold running text, as opposed to containers of other blocks.
TEXT_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())

# Keywords in a tag name, class or id that indicate boilerplate, layout or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright dialog disqus foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
LAYOUT_WORDS = frozenset(
    """app area articles bar block body bottom box button buttons container global icons inner item
    left links list main page panel post posts primary right section site slot stories text thread
    top unit wrapper""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}


class ContentHint(Enum):
    """Classification of an element as content or boilerplate, based on its markup."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT_NAME = auto()
    # An ambiguous name that contains a boilerplate keyword, such as "has-comments" or "related-work".
    DOUBTFUL_NAME = auto()
    # An unambiguous boilerplate name, such as "comment-list", or a nested article.
    FURNITURE_NAME = auto()
    FORM = auto()
    LANDMARK = auto()


class TagPath(NamedTuple):
    """A path of block elements from the root. Its parent always has a smaller index.

    ``hint`` classifies the last element. ``in_article`` is true if any element on the path is marked
    as content, and ``enclosed`` is true if the last element has an ``<article>`` ancestor.
    """

    parent: int
    tag: str
    hint: ContentHint
    in_article: bool
    enclosed: bool


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    path: int
    hidden: bool
    in_link: bool


class Page:
    """A parsed page: ``blocks`` in document order, and the distinct ``paths`` they refer to by index.

    Elements with the same tag, class and parent path share a path. ``elements`` holds the element
    count per path. Parsing is iterative and takes linear time, even on deep or malformed markup.
    """

    def __init__(self, html: str) -> None:
        self.paths = [TagPath(0, "", ContentHint.NONE, False, False)]
        self.elements = [1]
        self.blocks: list[Block] = []
        self._numbers: dict[tuple, int] = {}
        self._stack = [_OpenElement("", 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if closing:
                self._close(tag)
            elif tag in RAW_TEXT_TAGS:
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_tag.end() if end_tag else len(html)
            elif tag and tag not in IMPLIED_TAGS:
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pieces.append(text := unescape(text))
            self._link_chars += len(text.strip()) * self._stack[-1].in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).replace("\ufeff", "").split()):
            self.blocks.append(
                Block(self._stack[-1].path, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or (tag in CONTROL_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self._end_block()
            return
        names, role, invisible = _parse_attributes(tag, attributes)
        is_block = tag not in INLINE_TAGS and tag not in CONTROL_TAGS
        if "-" in tag:
            # Treat a custom element as inline unless its name indicates boilerplate.
            is_block = _classify_names([tag]) is ContentHint.FURNITURE_NAME
            names = names | {tag}
            role = role or tag.rpartition("-")[2]
        if tag == "a" and self._stack[-1].tag == "a":
            self._close(tag)
        if is_block and not self._stack[-1].hidden:
            self._end_block()
            self._close_implied(tag)
        parent = self._stack[-1]
        hidden = parent.hidden or invisible or tag in CONTROL_TAGS
        path = self._step(parent.path, tag, names, role) if is_block else parent.path
        is_link = tag == "a" and "href" in attributes.lower()
        self._stack.append(_OpenElement(tag, path, hidden, parent.in_link or is_link))
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        while True:
            current_tag = self.paths[self._stack[-1].path].tag
            ends_heading = current_tag in HEADING_TAGS and (
                tag in HEADING_TAGS or tag == "p"
            )
            if not (
                current_tag == "p"
                or ends_heading
                or tag in IMPLICITLY_CLOSED_BY.get(current_tag, ())
            ):
                return
            self._close(current_tag)

    def _close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self._end_block()
            return
        while True:
            element = self._stack[-1]
            if element.path != self._stack[-2].path:
                if tag in INLINE_TAGS:
                    # A misnested inline end tag leaves the block open; </a> only clears its link state.
                    self._stack[-1] = element._replace(
                        in_link=element.in_link and tag != "a"
                    )
                    return
                self._end_block()
            self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _step(self, parent: int, tag: str, names: frozenset[str], role: str) -> int:
        path_index = self._numbers.setdefault(
            (parent, tag, names, role), len(self.paths)
        )
        if path_index == len(self.paths):
            parent_path = self.paths[parent]
            enclosed = parent_path.enclosed or parent_path.tag == "article"
            hint = _classify_element(tag, names, role, parent_path.in_article, enclosed)
            in_article = parent_path.in_article or hint in (
                ContentHint.ARTICLE,
                ContentHint.MAIN,
                ContentHint.CONTENT_NAME,
            )
            self.paths.append(TagPath(parent, tag, hint, in_article, enclosed))
            self.elements.append(0)
        self.elements[path_index] += 1
        return path_index


def _classify_element(
    tag: str, names: Iterable[str], role: str, in_article: bool, enclosed: bool
) -> ContentHint:
    # A header inside content holds the title, so it is not boilerplate.
    ignored_words = {"header"} if in_article else set()
    if role in LANDMARK_ROLES or {tag, role} & (LANDMARK_TAGS - ignored_words):
        return ContentHint.LANDMARK
    if tag == "form":
        return ContentHint.FORM
    name_hint = _classify_names(names, ignored_words)
    if "article" in (tag, role):
        return (
            ContentHint.FURNITURE_NAME
            if enclosed or name_hint is ContentHint.FURNITURE_NAME
            else ContentHint.ARTICLE
        )
    return ContentHint.MAIN if "main" in (tag, role) else name_hint


def _classify_names(
    names: Iterable[str], ignored_words: Set[str] = frozenset()
) -> ContentHint:
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} - ignored_words
        for name in names
    ]
    boilerplate_matches = [words for words in word_sets if words & BOILERPLATE_WORDS]
    if any(words - BOILERPLATE_WORDS <= LAYOUT_WORDS for words in boilerplate_matches):
        return ContentHint.FURNITURE_NAME
    if any(
        words & ARTICLE_WORDS and words not in boilerplate_matches
        for words in word_sets
    ):
        return ContentHint.CONTENT_NAME
    return ContentHint.DOUBTFUL_NAME if boilerplate_matches else ContentHint.NONE


def _parse_attributes(tag: str, attributes: str) -> tuple[frozenset[str], str, bool]:
    """Return an element's class names and id (digits removed), its role, and whether it is invisible.

    A heading's id is ignored because it only repeats the heading text.
    """
    names, role, invisible = [], "", False
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name == "class" or (name == "id" and tag not in HEADING_TAGS):
            names += (
                "-".join(_NAME_WORD_PATTERN.findall(token)) for token in value.split()
            )
        elif name == "role":
            role = value.strip().lower()
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            invisible = True
    return frozenset(filter(None, names)), role, invisible
