"""The main text of HTML pages, from text density along the page.

The page goes once through the standard library's streaming parser. Its events fill lines, one for each
block of the page, with the text and the number of tags and link characters met on the
way. Text per tag is high in an article and low in menus and link lists. Smoothed by a
Gaussian over neighbouring lines, so that a short line inside an article is carried by
those around it, the densities fall into two clusters, and lines in the upper one are the content.

What a tag or its class plainly declares to be something else (navigation, forms, adverts,
comments, scripts) is left out first, also an article's own ``header`` element. Where dense lines lie in an ``article`` or ``main``
element, that whole element is the region, with its short lines; elsewhere
the dense lines themselves are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.arrow import map_arrow

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LEFT_OUT = {
    "script", "style", "noscript", "template", "head", "nav", "header", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "svg", "object", "canvas", "dialog", "menu",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img",
}
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th"}
_LISTS = {"ul", "ol", "dl"}
# Parts of a class, id or role that declare an element to be no part of the article, wherever they stand in the name ...
_ANYWHERE = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|cookies?|consent|gdpr|"
    r"popup|modal|newsletter|toolbar|pagination|complementary|contentinfo"
)
# ... and those that do so only where the name begins with them.
_AT_FIRST = re.compile(
    r"header|notice|overlay|promo\w*|subscribe|signup|social|share|sharing|related|recommended|widget|pager|login|search|replies"
)
_PARTS = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")
_WHITE = re.compile(r"\s+")
SMOOTHING_LINES = 1.0


@lru_cache(maxsize=10_000)
def _declared(names: str, whole: bool) -> bool:
    """Whether class names, ids or roles say that an element is no part of the article; with ``whole`` only names of one part count."""
    for name in names.split():
        parts = [part.lower() for part in _PARTS.split(name) if part]
        if whole and len(parts) > 1 or not parts:
            continue
        if any(map(_ANYWHERE.fullmatch, [*parts, "".join(parts)])) or not whole and _AT_FIRST.fullmatch(parts[0]):
            return True
    return False


class _Line(NamedTuple):
    """A block's text, the tags and link characters in it, and the numbers of the article and the list around it, or 0."""

    text: str
    tags: int
    linked: int
    article: int
    list: int

    @property
    def all_link(self) -> bool:
        return self.linked + 2 >= len(self.text)


class _Lines(HTMLParser):
    """Collects a page's lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[tuple[str, bool, bool]] = []
        # Places in ``open`` by tag, and of all tags that aren't inline.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []
        self.text: list[str] = []
        self.lists = [0]
        self.tags = self.linked = self.hidden = self.article = self.articles = self.seen_lists = 0

    def end_line(self) -> None:
        text = _WHITE.sub(" ", "".join(self.text)).strip()
        if text:
            self.lines.append(_Line(text, self.tags, self.linked, self.articles if self.article else 0, self.lists[-1]))
            self.tags = self.linked = 0
        self.text = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if IE]>`` are comments in HTML."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in _INLINE:
            if tag == "br":
                self.text.append(" ")
                return
            self.end_line()
        if tag in _VOID:
            return
        if tag in _PARAGRAPHS and self.places[tag] and self.places[tag][-1] == self.blocks[-1]:
            # A new paragraph or item ends an open one that has no end tag.
            self._close(self.blocks[-1])
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hides = tag in _LEFT_OUT or any(k == "hidden" for k, _ in attrs)
        hides = hides or bool(names) and tag not in ("html", "body", "main", "article") and _declared(names, bool(self.article) and tag in _PARAGRAPHS)
        inside = tag in ("article", "main")
        self.places[tag].append(len(self.open))
        if tag not in _INLINE:
            self.blocks.append(len(self.open))
        self.open.append((tag, hides, inside))
        self.hidden += hides
        self.articles += inside and not self.article
        self.article += inside
        if tag in _LISTS:
            self.seen_lists += 1
            self.lists.append(self.seen_lists)

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, hides, inside = self.open.pop()
            self.places[tag].pop()
            if tag not in _INLINE:
                self.blocks.pop()
            self.hidden -= hides
            self.article -= inside
            if tag in _LISTS:
                self.lists.pop()

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in _INLINE:
            self.end_line()
        places = self.places[tag]
        # Inline end tags don't reach out of their block.
        if places and (tag not in _INLINE or not self.blocks or places[-1] > self.blocks[-1]):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.places["a"]:
                self.linked += len(data)


def dense(densities: np.ndarray) -> np.ndarray:
    """Which lines lie in the upper of two clusters of smoothed density.

    If the two clusters hardly differ, all lines are of one kind.
    """
    reach = np.arange(-3, 4)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING_LINES**2))
    total = np.convolve(densities, kernel, "full")[3:-3]
    smooth = total / np.convolve(np.ones(len(densities)), kernel, "full")[3:-3]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all() or not upper.any():
            break
        low, high = smooth[~upper].mean(), smooth[upper].mean()
    return smooth >= (low + high) / 2 if high > 4 * low else np.ones(len(densities), bool)


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    densities = np.array([max(len(text) - linked, 0) / max(tags, 1) for text, tags, linked, *_ in lines], float)
    chosen = dense(densities)
    regions = {line.article for line, keep in zip(lines, chosen, strict=True) if keep} - {0}
    if regions:
        # Inside an article only lists whose items are all links are no content.
        texts = {line.list for line in lines if not line.all_link} | {0}
        chosen = [line.article in regions and line.list in texts for line in lines]
    return "\n\n".join(line.text for line, keep in zip(lines, chosen, strict=True) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        columns = {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())}
        yield pa.RecordBatch.from_pydict(columns | {"n_chars": pa.array([len(t) for t in texts], pa.int64())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each page.

    Looks at ``page_id``, ``url`` and ``html``. Pages without HTML, or without
    content, give an empty text. Repeated rows are extracted each for itself.
    """
    return map_arrow(pages.select("page_id", "url", "html"), _extract, "page_id long, url string, text string, n_chars long")
