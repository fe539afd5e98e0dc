"""The main text of web pages.

The standard library's streaming parser turns a page into lines, one per block element. Each line has
a text-to-tag ratio: characters outside links for every tag in the line. Smoothed with a Gaussian,
the ratios rise over the article and fall over link lists, so lines above a threshold mark content.
The region around them, down to its short lines, is the article. What HTML itself names as something
else (navigation, forms, sidebars, adverts, reader comments) never becomes a line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead"
    " tr caption ul".split()
)
SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea menu dialog iframe object"
    " svg math canvas audio video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACED = frozenset("br td th img hr".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words of class names and ids that mark something beside the article.
SKIPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies disqus footer gdpr hidden masthead menu modal nav navbar navigation newsletter notice notices"
    " popup promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe"
    " toolbar widget".split()
)
PASSAGES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption table td th tr".split())  # named for what they say
CONTAINERS = frozenset("article main section div td body".split())
HEADINGS = frozenset("h1 h2".split())
SIGMA = 2.0
GAP = 5  # lines without content that may lie within a cluster


class _Lines(HTMLParser):
    """Collects (text, characters in links, tags, path of containers, tag of the block) per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, tuple[int, ...], str]] = []
        self.articles: set[int] = set()  # containers that are article or main elements
        self.open: list[tuple[str, bool, bool]] = []  # tag, whether it is skipped, whether it is a container
        self.path: tuple[int, ...] = ()
        self.skipping = self.links = self.tags = self.linked = self.count = 0
        self.text: list[str] = []
        self.article = False  # whether the article has begun

    def cut(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag = next((x[0] for x in reversed(self.open) if x[0] in BLOCKS), "body")
            self.lines.append((text, self.linked, self.tags, self.path, tag))
        self.text, self.tags, self.linked = [], 0, 0

    def beside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        inside = any(x[0] in ("article", "main") for x in self.open)
        if tag == "header":
            return not inside
        for name, value in attrs:
            if name in ("class", "id") and value:
                words = set(value.lower().split() if tag in PASSAGES else re.split(r"[^a-z]+", value.lower()))
                if SKIPPED_NAMES & words or "header" in words and not inside:
                    return True
            if name == "role" and value and value.lower() in SKIPPED_ROLES:
                return True
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value.lower()):
                return True
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.cut()
            if self.open and self.open[-1][0] == "p":  # a block ends an open paragraph
                self.close_top()
        elif tag in SPACED:
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body" and any(x[0] == "head" for x in self.open):
            self.handle_endtag("head")
        if tag == "a":
            self.links += 1
        if tag in ("article", "main", "h1") and not self.article:
            self.begin_article()
        if tag in BLOCKS or tag in SKIPPED or self.beside(tag, attrs):
            skipped, holds = self.beside(tag, attrs), tag in CONTAINERS
            self.open.append((tag, skipped, holds))
            self.skipping += skipped
            if holds:
                self.count += 1
                self.path += (self.count,)
                if tag in ("article", "main"):
                    self.articles.add(self.count)

    def begin_article(self) -> None:
        """What encloses the article is no sidebar, whatever its class says (such as "has-sidebar")."""
        if not any(skipped and tag in SKIPPED for tag, skipped, _ in self.open):
            self.article = True
            self.open = [(tag, False, holds) for tag, _, holds in self.open]
            self.skipping = 0

    def close_top(self) -> None:
        _, skipped, holds = self.open.pop()
        self.skipping -= skipped
        if holds:
            self.path = self.path[:-1]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.cut()
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        if any(x[0] == tag for x in self.open):
            while self.open[-1][0] != tag:
                self.close_top()
            self.close_top()

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def smooth(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean over neighbouring lines; at the ends, over those that exist."""
    reach = min(int(3 * sigma), len(ratios))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, kernel)[middle] / np.convolve(np.ones(len(ratios)), kernel)[middle]


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by newlines; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    lines = parser.lines
    if not lines:
        return ""
    plain = np.array([max(0, len(text) - linked) for text, linked, *_ in lines], float)
    smoothed = smooth(plain / np.array([max(1, tags) for _, _, tags, *_ in lines]))
    content = (smoothed >= min(smoothed.std(), smoothed.max())) & (plain > 0)
    if not content.any():
        content = plain == plain.max()
    # The region: the innermost container with all content lines of the main cluster.
    marked = np.flatnonzero(content)
    clusters = np.split(marked, np.flatnonzero(np.diff(marked) > GAP) + 1)
    cluster = max(clusters, key=lambda own: plain[own].sum())
    paths = [path for *_, path, _ in lines]
    around = [c for c in paths[cluster[0]] if all(c in paths[k] for k in cluster)]
    total = plain[cluster].sum()
    held = {c: sum(plain[k] for k in cluster if c in paths[k]) for c in parser.articles}
    article = min((c for c, size in held.items() if size >= 0.9 * total), default=None)
    if article is not None:  # what stands beside an article element is no part of it
        inside = [article in path for path in paths]
    else:
        # Parts of the region before and behind the cluster stay if they hold some of it.
        depth = len(around)
        parts = {path[: depth + 1] for path in (paths[k] for k in cluster)}
        inside = [
            path[:depth] == tuple(around) and (cluster[0] <= k <= cluster[-1] or path[: depth + 1] in parts)
            for k, path in enumerate(paths)
        ]
    first = inside.index(True)
    while first and lines[first - 1][4] in HEADINGS:  # a title that stands before its container
        first -= 1
        inside[first] = True
    return "\n".join(line[0] for line, own in zip(lines, inside) if own)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its length in code points.

    The whole page is read. NULL or empty pages, and pages without any text, give an empty text.
    Repeated rows stay. Existing columns ``text`` and ``n_chars`` are replaced.
    """

    @F.pandas_udf("string")
    def texts(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in column:
            yield part.map(main_text)

    return pages.withColumn("text", texts(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
