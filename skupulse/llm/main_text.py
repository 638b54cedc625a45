"""The main text of web pages, by line-block distribution.

A page becomes lines: one for each block (paragraph, heading, list item, table
row). Markup, scripts and comments go, and so does what a page marks as no part
of its article: menus, headers, footers, sidebars, notices, adverts, forms and
reader comments. Such a line keeps its place with length 0.

The lengths of three neighbouring lines are summed at every line. Where the sum
surges, an article begins; where it dives, it ends. The text between the two is
kept whole. A page that names its article (``article`` or ``main``) is measured
there alone, and any text makes a surge. On other pages text in links does not
count, nor do lines that are mostly links, as menus consist of them, and a surge
takes a sentence or two.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 3
SURGE_CHARS = 80
# A tag ends at the first > outside its quoted values. Unclosed comments and
# tags run to the end of the page, as in browsers. Nothing is read twice.
MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=\"'/]++)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))")
# Elements whose content is not markup, up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
RAW_ENDS = {name: re.compile(f"</{name}", re.IGNORECASE) for name in RAW}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody tfoot thead tr ul".split())
OUTSIDE = frozenset(
    "aside button dialog footer form head menu nav noscript object search select svg template".split())
ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of a class or id that mark what is no part of an article.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted promotion "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
MARK_BREAK = re.compile(r"[^a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def marked_outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is no part of an article, by its name, role, class or id."""
    if name in OUTSIDE or (name == "header" and not in_article):
        return True
    if "=" not in attributes or name in ("html", "body", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values)
        if key == "role" and value.lower() in ROLES:
            return True
        if key in ("class", "id") and not MARKS.isdisjoint(
                MARK_BREAK.split(CAMEL.sub(" ", value).lower())):
            return True
    return False


class Lines:
    """The text lines of a page, each with whether it lies in a named article,
    whether it is marked as no part of one, and its characters outside links (0 if links
    make up half of it)."""

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.in_article: list[bool] = []
        self.outside: list[bool] = []
        self.plain_chars: list[int] = []
        self.parts: list[str] = []
        self.linked: list[str] = []
        # Open elements: (name, is an article, is marked outside).
        self.open: list[tuple[str, bool, bool]] = []
        self.count = {"article": 0, "outside": 0, "link": 0}
        self.names: dict[str, int] = {}
        self.read(page)

    def read(self, page: str) -> None:
        at = 0
        while True:
            found = MARKUP.search(page, at)
            self.add(page[at:found.start()] if found else page[at:])
            if not found:
                break
            at, name = found.end(), (found["name"] or "").lower()
            if not name:
                continue
            if found["end"]:
                self.end(name)
            else:
                self.start(name, found["attributes"])
                if name in RAW:
                    close = RAW_ENDS[name].search(page, at)
                    at = close.start() if close else len(page)
        self.flush()

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            if self.count["link"]:
                self.linked.append(text)

    def flush(self) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.texts.append(text)
                self.in_article.append(self.count["article"] > 0)
                self.outside.append(self.count["outside"] > 0)
                linked = len(" ".join(html.unescape("".join(self.linked)).split())) if self.linked else 0
                self.plain_chars.append(len(text) - linked if 2 * linked < len(text) else 0)
            self.parts, self.linked = [], []

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS or name in RAW:
            self.flush()
            # An element that takes no blocks, or was left open, ends here.
            if self.open and (self.open[-1][0] in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
                              or (self.open[-1][0] == name and name in ("li", "tr", "dt", "dd", "option"))):
                self.close()
        elif name in ("br", "td", "th"):
            self.add(" ")
        if name in VOID:
            return
        outside = name in RAW or marked_outside(name, attributes, self.count["article"] > 0)
        if outside:
            self.flush()
        article = name in ("article", "main")
        self.open.append((name, article, outside))
        self.names[name] = self.names.get(name, 0) + 1
        self.count["article"] += article
        self.count["outside"] += outside
        self.count["link"] += name == "a"

    def end(self, name: str) -> None:
        if name in BLOCKS or name in RAW:
            self.flush()
        if self.names.get(name):
            while self.close() != name:
                pass

    def close(self) -> str:
        name, article, outside = self.open[-1]
        if outside:
            self.flush()
        self.open.pop()
        self.names[name] -= 1
        self.count["article"] -= article
        self.count["outside"] -= outside
        self.count["link"] -= name == "a"
        return name


def between_surge_and_dive(lengths: np.ndarray, surge: int) -> np.ndarray:
    """Marks the lines from where the summed lengths of ``WINDOW`` neighbouring
    lines reach ``surge`` to where they fall to 0."""
    if not len(lengths):
        return np.zeros(0, bool)
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[WINDOW // 2:][:len(lengths)]
    high = sums > 0
    stretch = np.cumsum(np.r_[True, high[1:] != high[:-1]]) - 1
    peaks = np.maximum.reduceat(sums, np.flatnonzero(np.r_[True, high[1:] != high[:-1]]))
    return high & (peaks[stretch] >= surge)


def main_text(page: str) -> str:
    """The article of an HTML page: its blocks, one to a line."""
    lines = Lines(page)
    outside, in_article = np.array(lines.outside, bool), np.array(lines.in_article, bool)
    if (in_article & ~outside).any():
        lengths = np.where(in_article & ~outside, [len(t) for t in lines.texts], 0)
        kept = between_surge_and_dive(lengths, 1) & in_article & ~outside
    else:
        lengths = np.where(outside, 0, np.array(lines.plain_chars, np.int64))
        kept = between_surge_and_dive(lengths, SURGE_CHARS) & ~outside
        # Lines of links at either end belong to menus around the article.
        with_text = np.flatnonzero(kept & (lengths > 0))
        if len(with_text):
            kept[:with_text[0]] = kept[with_text[-1] + 1:] = False
    return "\n".join(t for t, keep in zip(lines.texts, kept.tolist(), strict=True) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, row by row.

    ``pages`` has page_id, url and html; further columns are ignored. A null or
    empty page, and one without an article, has empty text. Null ids and urls
    stay null, repeated rows each get a result, no rows give none. White space
    inside a block becomes one space; character references are decoded once.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of ``folder`` with its main text."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
