"""Main text of web pages by text-to-tag ratios.

The page is read as a stream of parser events and laid out in lines, one for each block of text. Lines
of articles hold much text for each tag, those of menus and adverts little. The ratios are smoothed
along the page, and a threshold separates content lines from the rest. The content regions are the
parts of the page that content lines stand in, so short paragraphs and headings
among them are kept. Without an article element, all lines from the first content region to the last
are kept. Elements marked as anything but the article are left out before.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold the article's text.
SKIPPED = frozenset("""head title script style noscript template iframe object svg canvas nav footer aside form button select
textarea dialog menu""".split())
#: Words in a class, id or role that mark an element as something other than the article.
MARKS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
notices pager pagination popup promo promotion recommended related replies search share sharing sidebar signup skip social
sponsor sponsored subscribe teaser toolbar widget""".split())
#: Words that turn such a mark into a remark on the layout, as in "has-sidebar".
LAYOUT = frozenset("has with no without".split())
#: Words that may stand beside a mark inside an article. With any other word, as in "share-price", the label names content.
PARTS = frozenset("""area articles bar block body box btn button buttons container content form icon icons inner item items label left
link links list message news post posts right row section slot text title top unit wrap wrapper""".split())
UNMARKED = frozenset("html body main article".split())
REGIONS = frozenset("body div main section td".split())
_MARK = re.compile(r"[a-z]+")


@dataclass
class Line:
    text: str
    tags: int
    region: int


class PageLines(HTMLParser):
    """Collects the lines of a page outside of skipped elements, each with its tags and its region."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, whether it is skipped, region
        self.regions, self.tags, self.parts = 0, 0, []
        self.has_article = False  # whether any line stands in an article or main element

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1][2]))
            self.has_article = self.has_article or any(t in ("article", "main") for t, _, _ in self.open)
        self.parts, self.tags = [], 0

    def close_to(self, i: int) -> None:
        self.end_line()
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag in BLOCKS:
            self.end_line()
            self.close_implied(tag)
        _, skipped, region = self.open[-1]
        in_article = any(t in ("article", "main") for t, _, _ in self.open)
        skipped = skipped or tag in SKIPPED or (tag == "header" and not in_article) or (
            tag not in UNMARKED and is_marked(attrs, in_article))
        if tag == "article" or (tag in REGIONS and not in_article):
            self.regions += 1
            region = self.regions
        self.open.append((tag, skipped, region))

    def close_implied(self, tag: str) -> None:
        """End what the start of a block ends: an open paragraph, item or cell, and the head before the body."""
        ended = {"li": ("li", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "tr": ("tr", "p"), "dt": ("dt", "dd", "p"),
                 "dd": ("dt", "dd", "p"), "body": ("head",)}.get(tag, ("p",))
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name in ended:
                self.close_to(i)
            elif name in BLOCKS:
                break

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS or tag in SKIPPED or self.open[i][1] != self.open[i - 1][1]:
                    self.close_to(i)
                else:
                    del self.open[i:]
                break
            if self.open[i][0] in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def is_marked(attrs: list[tuple[str, str | None]], in_article: bool = False) -> bool:
    """Whether an element is marked as something other than the article; inside one, only by a label of such words alone."""
    for name, value in attrs:
        if name == "hidden":
            return True
        if name in ("class", "id", "role") and value:
            for label in value.lower().split():
                words = set(_MARK.findall(label))
                if words & MARKS and not words & LAYOUT and not (in_article and words - MARKS - PARTS):
                    return True
    return False


def smooth(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian smoothing, with weights that add up to one at both ends too."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    total = np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach:reach + len(ratios)] / total


def main_text(html: str | None) -> str:
    """The text of the article, one line for each block; empty for null, empty and textless pages."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.lines
    if not lines:
        return ""
    ratios = smooth(np.array([len(line.text) / (1 + line.tags) for line in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    regions = {line.region for line, chosen in zip(lines, content) if chosen}
    kept = [i for i, line in enumerate(lines) if line.region in regions]
    if not page.has_article:
        kept = range(kept[0], kept[-1] + 1)
    return "\n".join(lines[i].text for i in kept)


def main_texts(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)
