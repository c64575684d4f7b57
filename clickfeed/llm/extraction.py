"""Main text of web pages, found by the ratio of text to tags.

A streaming parser turns each page into lines (blocks of text) with their text length and
number of tags.  The ratios are smoothed over neighbouring lines with a Gaussian, and the
regions of the page whose lines lie above a threshold are its content, with the short
lines inside them.  Parts that say what they are (menus, footers, adverts, comments ...)
never take part; on pages that mark their content as article or main, only that does, each
such element as one region.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickfeed.session import table

#: A region is content if its smoothed ratio reaches this share of the best region's.
THRESHOLD = 0.3
#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0

_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
          "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var"}
_REGIONS = {"article", "body", "div", "main", "section", "table"}
_MAIN = {"article", "main"}
_BOILERPLATE = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav",
                "noscript", "object", "script", "select", "style", "svg", "template", "textarea"}
# Words that name a part beside the article, and words that only say where or how it is shown.
_ASIDE = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget")
_PLACE = re.compile(
    r"area|bar|block|bottom|box|container|global|inner|items?|left|links?|list|main|page|primary|right|"
    r"secondary|section|site|slot|top|wrap|wrapper|\d+|")
# Elements whose end tag may be left out, with the start tags that end them.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}}
_KERNEL = [math.exp(-(k / SMOOTHING) ** 2 / 2) for k in range(-3, 4)]


def _names_aside(names: str) -> bool:
    """Whether a class, id or role is that of a part beside the article.

    Each name counts as a whole: ``cookie-banner`` and ``site-header`` do, ``has-sidebar`` doesn't.
    """
    for name in names.lower().split():
        words = re.split("[_-]", name)
        aside = [bool(_ASIDE.fullmatch(w)) for w in words]
        if any(aside) and all(a or _PLACE.fullmatch(w) for a, w in zip(aside, words, strict=True)):
            return True
    return False


class _Lines(HTMLParser):
    """Collects the lines of a page as [parts of text, tags, region, inside a main element]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[list] = []
        self.open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        self.regions = 0
        self.line: list | None = None

    def _skipped(self, tag: str, attrs: list, main: bool) -> bool:
        if tag in _BOILERPLATE or tag == "header" and not main:
            return True
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name in ("class", "id", "role") and value and tag not in ("html", "body") \
                    and _names_aside(value):
                return True
        return False

    def _end_implied(self, tag: str) -> None:
        """Close elements that this start tag ends, as browsers do where end tags are left out."""
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == "p" or tag in _ENDED_BY.get(name, ()):
                del self.open[at:]
            elif name not in _INLINE and not (tag == "tr" and name in _ENDED_BY):
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE and tag not in _EMPTY:
            self._end_implied(tag)
        _, skip, region, main = self.open[-1]
        if tag not in _INLINE and tag != "br":
            self.line = None
        elif self.line is not None:
            self.line[1] += 1
            if tag == "br":
                self.line[0].append(" ")
        if tag in _EMPTY:
            return
        marked = main or tag in _MAIN or ("role", "main") in attrs
        if not main and (marked or tag in _REGIONS):  # a marked element is one region, short sections too
            self.regions += 1
            region = self.regions
        main = marked
        self.open.append((tag, skip or self._skipped(tag, attrs, main), region, main))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.line = None
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in _INLINE and self.open[at][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        _, skip, region, main = self.open[-1]
        if skip:
            return
        if self.line is None:
            self.line = [[], 1, region, main]
            self.lines.append(self.line)
        self.line[0].append(data)


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if the page has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    lines = [(" ".join("".join(parts).split()), tags, region, main)
             for parts, tags, region, main in parser.lines]
    lines = [line for line in lines if line[0]]
    lines = [line for line in lines if line[-1]] or lines
    if not lines:
        return ""
    ratio = np.array([len(text) / tags for text, tags, *_ in lines])
    weight = np.convolve(np.ones(len(ratio)), _KERNEL)[3:-3]
    smooth = np.convolve(ratio, _KERNEL)[3:-3] / weight
    regions, where = np.unique([region for _, _, region, _ in lines], return_inverse=True)
    best = np.zeros(len(regions))
    np.maximum.at(best, where, smooth)
    content = best >= THRESHOLD * best.max()
    return " ".join(text for (text, *_), keep in zip(lines, content[where], strict=True) if keep)


def _extract(batches):
    for batch in batches:
        texts = [main_text(x) for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "page_id": batch.column("page_id"), "url": batch.column("url"),
            "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    Reads the whole html.  A null, empty or contentless page gives an empty text; broken
    markup is read as browsers do, up to its end.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(table(spark, data_dir, "pages"))
