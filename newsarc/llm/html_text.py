"""Main text of web pages, with help from the other pages of the same host.

Each page's containers (elements that hold blocks of text) are scored and its best one votes for its path of
tags and classes, digits taken out.  The path with most votes on a host is the host's place for main text.
Pages are then read again: text comes from the elements on the winning path, or from the page's own best
container where that path is missing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsarc.llm.staging import staged

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that are parts of a text and never the place of all of it.
PARTS = {
    "address", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "legend", "li", "ol", "p", "pre", "summary", "table", "tbody", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements whose text is never main text.
SKIPPED = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "input", "map", "menu",
    "noscript", "object", "option", "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
#: Elements that are skipped too unless the page's main text lies within, as in a form around the whole page or a menu that was never closed.
WRAPPERS = {"form", "nav"}
#: Words of a class, id or role that mark an element as probably something other than main text.
BOILERPLATE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "consent", "cookie", "cookies", "disclaimer", "discussion", "discussions", "disqus", "feedback", "footer", "gdpr", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies",
    "reply", "respond", "responses", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: First words of class names that tell of the layout or the topic, not of the element itself, as in with-sidebar or tag-advertising.
ABOUT = {"category", "has", "no", "tag", "with", "without"}
#: How much the text of a marked element counts: if all words of its names are boilerplate, and if only some are.
ALL_MARKED, PART_MARKED = 0.03, 0.2
#: How much more than its length the text of an element counts, by tag and by words of its class or id.
TAG_WEIGHT = {"article": 2.0, "main": 1.6, "body": 0.5, "html": 0.4, **dict.fromkeys(PARTS, 0.0)}
#: Weight of the page itself, which is the container where tags for html and body are missing.
PAGE_WEIGHT = 0.45
CLASS_WEIGHT = 1.4
CONTENT = {"article", "body", "content", "entry", "main", "page", "post", "story", "text"}
#: Tags that close an open element of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@lru_cache(maxsize=100_000)
def read_names(names: str) -> tuple[bool, float]:
    """Whether a class, id or role names content, and how much the text of its element counts (1 if it is not marked)."""
    words, own = set(), set()
    for name in names.split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        words.update(parts)
        if parts and parts[0] not in ABOUT:
            own.update(parts)
    share = 1.0 if not own & BOILERPLATE else ALL_MARKED if own <= BOILERPLATE else PART_MARKED
    return bool(words & CONTENT), share


@lru_cache(maxsize=100_000)
def tag_and_classes(tag: str, classes: str) -> str:
    return ".".join([tag, *sorted(set(re.sub(r"\d+", "", classes).split()))])


class PageBlocks(HTMLParser):
    """Blocks of text of a page that may be main text, each with the elements around it."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, tuple[int, ...]]] = []
        #: Path and weight of the page itself and of every element.
        self.elements: list[tuple[str, float]] = [("", PAGE_WEIGHT)]
        #: Marked elements and how much their text counts; it does not count for the elements around them.
        self.marked: dict[int, float] = {}
        self._headed: set[int] = set()
        self._holding: set[int] = set()
        self._wrappers: set[int] = set()
        self._open: list[tuple[str, int, bool]] = []
        self._text: list[str] = []
        self.feed(html or "")
        self.close()
        self._end_block()
        self._leave_out_wrappers()
        self._clear_marks()

    def _leave_out_wrappers(self) -> None:
        """Drop the text of forms and menus that hold neither an article nor a heading with most of the page's text."""
        if self._wrappers:
            left_out = {number for number in self._wrappers - self._holding if number not in self._headed or not self._holds_most(number)}
            self.blocks = [(text, around) for text, around in self.blocks if left_out.isdisjoint(around)]

    def _holds_most(self, number: int) -> bool:
        return 2 * sum(len(text) for text, around in self.blocks if number in around) > sum(len(text) for text, _ in self.blocks)

    def _clear_marks(self) -> None:
        """Take the mark from elements that hold most of the page's text and its main element or heading."""
        for number in self._headed & self.marked.keys():
            if self._holds_most(number):
                del self.marked[number]

    def _holders(self, around: tuple[int, ...]) -> Iterator[int]:
        """The elements around a block that it is text of: from the innermost to the first marked one."""
        for number in reversed(around):
            yield number
            if number in self.marked:
                return

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((text, (0, *(number for tag, number, _ in self._open if tag not in INLINE))))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            for at in range(len(self._open) - 1, -1, -1):
                if self._open[at][0] in SIBLINGS.get(tag, {"p"}):
                    del self._open[at:]
                    break
                if self._open[at][0] not in INLINE:
                    break
        given = dict(attrs)
        names = " ".join(given.get(key) or "" for key in ("class", "id", "role"))
        content, share = read_names(names)
        inside = self._open[-1][2] if self._open else False
        skipped = inside or tag in SKIPPED or (tag == "header" and not any(outer in ("article", "main") for outer, _, _ in self._open))
        # A marked element that runs on inside a line is a label or a link, never the place of the page's text.
        skipped |= (share < 1 and tag in INLINE) or "hidden" in given
        above = self.elements[self._open[-1][1]][0] if self._open else ""
        kind = tag_and_classes(tag, given.get("class") or "")
        weight = TAG_WEIGHT.get(tag, 1.0) * (CLASS_WEIGHT if content else 1.0)
        if share < 1 and not skipped and tag not in ("html", "body", "article", "main"):
            self.marked[len(self.elements)] = share
        self._open.append((tag, len(self.elements), skipped))
        if not skipped:
            around = [number for _, number, _ in self._open]
            if tag in WRAPPERS:
                self._wrappers.add(around[-1])
            if tag in ("main", "h1"):
                self._headed.update(around)
            if tag in ("main", "article"):
                self._holding.update(around)
        self.elements.append((f"{above}>{kind}" if tag not in INLINE else above, weight))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                if tag not in INLINE:
                    self._end_block()
                del self._open[at:]
                return
            if tag in INLINE and self._open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._open or not self._open[-1][2]:
            self._text.append(data)

    def best_path(self) -> tuple[str, float]:
        """Path and score of the container with most weighted text; of equal ones the outermost.

        An element of no special weight is a container only if it holds several blocks, as one may be a mere paragraph, or if
        it is marked, as its text does not count for the elements around it.
        """
        lengths: dict[int, int] = {}
        several: set[int] = set()
        shares: dict[int, float] = {}
        for text, around in self.blocks:
            for number in self._holders(around):
                if number not in shares:
                    shares[number] = math.prod(self.marked.get(outer, 1.0) for outer in around if outer <= number)
                if number in lengths:
                    several.add(number)
                lengths[number] = lengths.get(number, 0) + len(text)
        scored = [
            (size * self.elements[number][1] * shares[number], -number)
            for number, size in lengths.items() if number in several or number in self.marked or self.elements[number][1] != 1
        ]
        score, number = max(scored, default=(0.0, 0))
        return self.elements[-number][0], float(score)

    def main_text(self, path: str | None) -> str:
        on_path = {n for n, (own, _) in enumerate(self.elements) if own == path}
        chosen = [text for text, around in self.blocks if not on_path.isdisjoint(self._holders(around))]
        if not chosen:
            own = self.best_path()[0]
            on_path = {n for n, (other, _) in enumerate(self.elements) if other == own}
            chosen = [text for text, around in self.blocks if not on_path.isdisjoint(self._holders(around))]
        return "\n".join(chosen)


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path that most pages of the host vote for; ties go to the higher score, then by name."""

    def voted(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([PageBlocks(page).best_path() for page in html], columns=["path", "score"])

    vote = F.pandas_udf(voted, "path string, score double")(F.col("html"))
    votes = pages.select(host_of(F.col("url")).alias("host"), vote.alias("vote")).where("vote.score > 0")
    counted = votes.groupBy("host", "vote.path").agg(F.count("*").alias("pages"), F.round(F.sum("vote.score")).alias("score"))
    return counted.groupBy("host").agg(F.max(F.struct("pages", "score", "path"))["path"].alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: its main text, blocks joined by line feeds, empty if there is none.

    A null or empty html has no text.  Pages without a host in their url vote together.  Rows that repeat are
    each returned.
    """

    def extracted(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([PageBlocks(page).main_text(place) for page, place in zip(html, path)], dtype=object)

    # Once written, the paths have a known size: Spark sends them to the pages while they are few, and splits large hosts beyond that.
    paths = staged(host_paths(pages), "host-paths")
    placed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return placed.select("page_id", "url", F.pandas_udf(extracted, "string")("html", "path").alias("text"))


def main_text_report(spark, tables_dir: str) -> DataFrame:
    """Main text of every row of ``pages`` with its length in code points."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
