"""Extracts the main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events into *lines*, one per block element.
Each line's ratio of text length to tags is smoothed with a Gaussian over its neighbours, and
two-means clustering of the ratios sets the threshold above which a line belongs to the
content.  A region that holds such a line is kept whole, short paragraphs, headings and
sections included, and so is what surrounds an article in its main element.  Lines inside
elements that never hold an article, such as menus, footers, adverts, forms and reader
comments, count as having no text.  An element that only looks like one of these, but holds
most of the article, doesn't count as one.  Scripts and controls within a sentence are left out
without breaking it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from spanscape.llm.rows import map_rows

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start a new line; all others are part of one.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
    "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements whose text a reader never sees as text of the page.
HIDDEN = {
    "audio", "button", "canvas", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
    "textarea", "title", "video",
}
OUTSIDE = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
# Of these, the ones that some pages wrap around their article.
WRAPPERS = {"dialog", "form"}
# An element that holds this share of the article is no menu, advert or the like.
MOST = 0.8
# Classes and ids that mark an element as something other than the article.
OUTSIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}
# Words of a longer name that say what else an element has or lacks, as in "has-sidebar".
CONDITIONS = {"has", "hide", "is", "no", "show", "with", "without"}
# Their ids are often made from the words of a headline, so longer ones say nothing.
HEADLINES = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
# Inside an article, these hold its headline.
HEADERS = {"header"}
REGIONS = {"article", "body", "main"}
# These end an open paragraph of the same element.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
SIGMA = 1.5


def named_outside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's classes or id name something other than the article.

    A longer name counts by its first and last word: "sidebar-left", "reader-comments".
    """
    words = OUTSIDE_NAMES - HEADERS if in_article else OUTSIDE_NAMES
    for key, value in attrs:
        if key == "class" or key == "id" and tag not in HEADLINES:
            for name in (value or "").split():
                parts = [part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
                if parts and (parts[0] in words or parts[-1] in words) and not CONDITIONS.intersection(parts):
                    return True
        elif key == "id" and tag == "section" and (value or "").lower() in words:
            return True
    return False


class LineParser(HTMLParser):
    """Collects a page's lines: text, tag count, region and whether it can be content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        # Open elements: tag, whether outside of the article, whether hidden.
        self.open: list[tuple[str, bool, bool]] = []
        self.n_open: Counter[str] = Counter()
        # The open elements' places in ``spans``, or None.
        self.marked: list[int | None] = []
        # Articles and elements that seem to be outside of them: kind, first line, line after the last.
        self.spans: list[tuple[str, int, int | None]] = []
        self.text: list[str] = []
        self.tags = 0
        self.regions = [0]
        # The region around each region that is kept with it, or None.
        self.around: list[int | None] = [None]

    def outside(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.regions[-1], self.outside()))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and self.open and self.open[-1][0] == "head":
            self.end_element()
        if tag in BLOCKS and not self.hidden():
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.end_element()
        in_article = bool(self.n_open["article"] or self.n_open["main"])
        named = tag not in ("html", "body") and named_outside(tag, attrs, in_article)
        kind = None
        if tag in ("article", "main"):
            kind = tag
        elif tag in WRAPPERS or tag == "header" and not in_article or named:
            kind = "outside"
        self.marked.append(len(self.spans) if kind else None)
        if kind:
            self.spans.append((kind, len(self.lines), None))
        self.open.append((tag, self.outside() or tag in OUTSIDE - WRAPPERS, self.hidden() or tag in HIDDEN))
        self.n_open[tag] += 1
        if tag in REGIONS:
            self.around.append(self.regions[-1] if in_article else None)
            self.regions.append(len(self.around) - 1)

    def end_element(self) -> str:
        """Close the innermost element and return its tag."""
        place = self.marked.pop()
        if place is not None:
            self.spans[place] = (*self.spans[place][:2], len(self.lines))
        tag = self.open.pop()[0]
        self.n_open[tag] -= 1
        if tag in REGIONS:
            self.regions.pop()
        return tag

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and not self.hidden():
            self.end_line()
        self.tags += 1
        if self.n_open[tag]:
            while self.end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden():
            self.text.append(data)


def outside_article(parser: LineParser) -> np.ndarray:
    """Whether each line is in an element that is not part of the article.

    The article is the longest article element, else the longest main element, else the page.
    """
    never = np.array([outside for *_, outside in parser.lines], bool)
    lengths = [0 if outside else len(text) for text, _, _, outside in parser.lines]
    before = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    spans = [(kind, start, len(never) if end is None else end) for kind, start, end in parser.spans]
    first, last = 0, len(never)
    for wanted in ("article", "main"):
        if found := [(start, end) for kind, start, end in spans if kind == wanted]:
            first, last = max(found, key=lambda span: before[span[1]] - before[span[0]])
            break
    whole = before[last] - before[first]
    changes = np.zeros(len(never) + 1, np.int64)
    for kind, start, end in spans:
        held = before[min(max(end, first), last)] - before[min(max(start, first), last)]
        if kind == "outside" and (not whole or held < MOST * whole):
            changes[start] += 1
            changes[end] -= 1
    return never | (np.cumsum(changes)[:-1] > 0)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian-weighted mean of each ratio and its neighbours."""
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    total = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]


def threshold(values: np.ndarray) -> float:
    """The middle between the two clusters that the values fall into."""
    low, high = values.min(), values.max()
    for _ in range(20):
        upper = values >= (low + high) / 2
        if upper.all():
            break
        low, high = values[~upper].mean(), values[upper].mean()
    return float((low + high) / 2)


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty for a null or empty page."""
    parser = LineParser()
    # A page cut off inside a tag ends before it.
    parser.feed(re.sub(r"<[a-zA-Z/!][^<>]*\Z", "", html or ""))
    parser.close()
    parser.end_line()
    away = outside_article(parser).tolist()
    lines = [(*line[:3], outside) for line, outside in zip(parser.lines, away, strict=True)]
    if all(outside for *_, outside in lines):
        return ""
    ratios = np.array([0.0 if outside else len(text) / max(1, tags) for text, tags, _, outside in lines])
    smooth = smoothed(ratios)
    content = smooth >= threshold(smooth)
    regions = {region for (_, _, region, outside), chosen in zip(lines, content, strict=True) if chosen and not outside}
    if not regions:
        regions = {lines[int(ratios.argmax())][2]}
    for region in sorted(regions, reverse=True):
        while (region := parser.around[region]) is not None and region not in regions:
            regions.add(region)
    return "\n".join(text for text, _, region, outside in lines if region in regions and not outside)


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """(page_id, url, text) of each row of ``pages``, whatever its html."""

    def rows(values: Iterable[tuple]) -> Iterator[tuple]:
        for page, url, html in values:
            yield page, url, main_text(html)

    return map_rows(pages.select(id_column, url_column, html_column), rows, "page_id bigint, url string, text string")
