"""Extract the main text of web pages.

Parser events turn a page into lines, one per block of text. Each line gets a
text-to-tag ratio; the ratios are smoothed with a Gaussian along the page and
split into two clusters by a threshold. The lines of the high cluster are text,
and so are short lines that stand beside or between them. Lists of links and
copyright lines are not. Menus, page headers and footers, sidebars, notices,
adverts, forms and reader comments never count as text, unless nearly the whole
page lies inside such a form or sidebar.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.batches import column_text, map_columns

SMOOTHING = 1.0
# Lines with this many characters a tag are prose, however long the others are.
PROSE = 20
# Elements whose text is never part of an article.
SKIPPED = frozenset("script style noscript template title nav footer aside button select textarea option datalist label legend "
                    "dialog menu svg math iframe object canvas audio video".split())
# Elements that hold other blocks; only these and SKIPPED are tracked.
CONTAINERS = frozenset("html body main article section form div header td th table ul ol dl figure details fieldset "
                       "blockquote".split())
# Elements that start and end a line of text.
BLOCKS = CONTAINERS - {"td", "th"} | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr pre figcaption address hr caption summary "
                                               "thead tbody tfoot".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACES = frozenset(("br", "td", "th"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Forms and elements named as a part of the page's frame count as text only where
# they hold this share of it: some pages lie in one form or sidebar as a whole.
MOST = 0.8
FRAME_NAMES = frozenset("banner menu nav navbar navigation notice notices sidebar toolbar widget".split())
# A name with one of these parts tells how a container is laid out, not what it is.
LAYOUT_PARTS = frozenset("content wrap wrapper main page layout has with no without".split())
# Words in a class or id that mark a container as something else than text.
UNWANTED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer "
    "masthead comment comments disqus respond replies related recommended share sharing social newsletter subscribe "
    "subscription signup login widget pagination pager toolbar skip".split())
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu "
                           "menubar toolbar".split())
_WORD = re.compile(r"[a-z]+")
_COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)", re.IGNORECASE)


@dataclass
class Line:
    """A block of text: its tags and linked characters, and where it stands."""

    text: str
    tags: int
    linked: int
    element: int
    heading: bool
    page_header: bool

    @property
    def is_link(self) -> bool:
        return 2 * self.linked > len(self.text)


class LineParser(HTMLParser):
    """Collects the lines of a page that may be main text.

    Containers are numbered in page order; each knows only its parent, so deep
    and unclosed markup costs no more than flat markup.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.framed = [0], [False]
        self.open: list[tuple[str, int, bool]] = []  # tag, number, unwanted
        self.depth: Counter[str] = Counter()
        self.unwanted = 0
        self.has_article = self.link = self.heading = False
        self._new_line()

    def _new_line(self) -> None:
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def updatepos(self, i, j):
        return j  # line numbers of the source are not needed

    def end_line(self) -> None:
        if not self.parts:
            self.tags = self.linked = 0
            return
        text = " ".join("".join(self.parts).split())
        if text:
            outside = self.depth["header"] > 0 and not self.depth["article"] + self.depth["main"]
            self.lines.append(Line(text, self.tags, self.linked, self.open[-1][1] if self.open else 0, self.heading, outside))
        self._new_line()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in SPACES:
            self.parts.append(" ")
        if tag in BLOCKS or tag in SKIPPED and tag != "button":
            self.end_line()
        if tag == "a":
            self.link = True
        elif tag in HEADINGS:
            self.heading = True
        elif tag == "body":
            self.open, self.unwanted = [], 0
            self.depth.clear()
        if tag in VOID or tag not in CONTAINERS and tag not in SKIPPED:
            return
        unwanted, framed = tag in SKIPPED, tag == "form"
        if tag not in ("html", "body"):
            marked, named = self._marks(attrs)
            unwanted, framed = unwanted or marked, framed or named
        self.has_article |= tag in ("article", "main") and not unwanted and not self.unwanted
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.framed.append(framed)
        self.open.append((tag, len(self.parents) - 1, unwanted))
        self.depth[tag] += 1
        self.unwanted += unwanted

    @staticmethod
    def _marks(attrs) -> tuple[bool, bool]:
        """Whether attributes mark an element as unwanted, or as a part of the frame."""
        framed = False
        for name, value in attrs:
            value = (value or "").lower()
            if name in ("class", "id"):
                for parts in map(_WORD.findall, value.split()):
                    found = UNWANTED_NAMES.intersection(parts) if LAYOUT_PARTS.isdisjoint(parts) else ()
                    if found and not FRAME_NAMES.issuperset(found):
                        return True, False
                    framed |= bool(found)
            if name == "role" and value in UNWANTED_ROLES or name == "hidden" or name == "aria-hidden" and value == "true":
                return True, False
            if name == "style" and "display:none" in value.replace(" ", ""):
                return True, False
        return False, framed

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED and tag != "button":
            self.end_line()
        if tag == "a":
            self.link = False
        elif tag in HEADINGS:
            self.heading = False
        while self.depth[tag]:
            name, _, unwanted = self.open.pop()
            self.unwanted -= unwanted
            self.depth[name] -= 1
            if name == tag:
                break

    def handle_data(self, data):
        if self.unwanted:
            return
        if not self.heading and self.depth["header"]:
            return  # of a header only the headings are text
        self.parts.append(data)
        if self.link:
            self.linked += len(data)

    def text_lines(self) -> list[Line]:
        """The lines outside the frame of the page."""
        lines = [x for x in self.lines if not (x.page_header and self.has_article)]
        weight = [0] * len(self.parents)
        for line in lines:
            weight[line.element] += len(line.text)
        for n in range(len(weight) - 1, 0, -1):
            weight[self.parents[n]] += weight[n]
        dropped = [False] * len(weight)
        for n in range(1, len(weight)):
            dropped[n] = dropped[self.parents[n]] or self.framed[n] and weight[n] < MOST * weight[0]
        return [x for x in lines if not dropped[x.element]]


def smoothed_ratios(lines: list[Line], sigma: float = SMOOTHING) -> np.ndarray:
    """Unlinked text per tag of each line, on a log scale, smoothed."""
    ratios = np.log1p([max(0, len(x.text) - x.linked) / max(1, x.tags) for x in lines])
    reach = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Which values lie above the threshold between two clusters."""
    threshold = values.mean()
    for _ in range(20):
        high = values >= threshold
        if high.all() or not high.any():
            break
        moved = (values[high].mean() + values[~high].mean()) / 2
        if moved == threshold:
            break
        threshold = moved
    return values >= threshold


def chosen_lines(lines: list[Line]) -> list[Line]:
    """The lines that the clustered ratios choose, with short ones among them."""
    ratios = smoothed_ratios(lines)
    high = [bool(h) and not x.is_link for h, x in zip(high_cluster(ratios) | (ratios >= np.log1p(PROSE)), lines)]
    beside = {x.element for x, h in zip(lines, high) if h}
    places = [i for i, x in enumerate(lines) if x.element in beside]
    if not places:
        return []
    chosen, follower = [], None
    for i in range(len(lines) - 1, -1, -1):
        line = lines[i]
        if line.heading:
            # A heading goes with the text below it.
            keep = follower if follower is not None else line.element in beside
        else:
            keep = places[0] <= i <= places[-1] and (high[i] or not line.is_link) and not _COPYRIGHT.match(line.text)
            follower = keep
        if keep:
            chosen.append(line)
    return chosen[::-1]


def main_text(html: str) -> str:
    """The article text of a page, one block a line; empty if there is none."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.text_lines()
    return "\n".join(x.text for x in chosen_lines(lines)) if lines else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    A NULL or empty page gives an empty text. Repeated rows stay repeated and
    an empty table gives an empty result.
    """
    def texts(ids, urls, pages_html):
        found = [main_text(h) for h in pages_html]
        return ids, urls, found, [len(t) for t in found]

    return map_columns(pages.select("page_id", "url", column_text("html").alias("html")), ["page_id", "url", "html"],
                       "page_id long, url string, text string, n_chars long", lambda: texts)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
