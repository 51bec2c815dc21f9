"""The main text of web pages.

The standard library's parser streams tags and text; block elements cut the
page into lines.  Each line's ratio of text to tags tells prose from menus and
link lists.  Smoothed along the page with a Gaussian, the ratios are split in
two clusters at a threshold.  A region of the page is kept whole when one of
its lines reaches it, so a short paragraph between long ones stays.  What a
page marks as navigation, notice, advert, form or comment never counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose whole content is never main text.
ASIDE = set(
    "aside button canvas datalist dialog footer form head header iframe menu nav noscript object option script select "
    "style svg template textarea title".split()
)
#: Elements that hold the main text where a page has them.
MAIN = {"article", "main"}
#: Elements that form a section of their own.
SECTIONS = MAIN | ASIDE | set("body div fieldset section table td th".split())
#: Elements that begin and end a line.
BLOCKS = SECTIONS | set(
    "address blockquote caption center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr html li ol p pre "
    "summary tbody tfoot thead tr ul".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in a class, id or role that mark something other than the main text.
MARKS = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices notification outbrain overlay pager pagination paywall popup promo promoted promotion recommended "
    "related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola toolbar "
    "widget".split()
)
COMMENTS = set("comment comments commentlist discussion disqus replies reply respond".split())
#: How much more a line counts where the page calls it part of an article.
ARTICLE_WEIGHT = 4.0
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Open(NamedTuple):
    """An open element: the region of the page it lies in, whether it is left out, and whether it belongs to an article."""

    tag: str
    region: int
    left_out: bool
    article: bool


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, region, and whether that is an article."""

    def __init__(self, aside: set[str]):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self._aside = aside
        self._open = [_Open("", 0, False, False)]
        self._regions, self._tags, self._parts = 0, 0, []

    def _end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            self.lines.append((text, self._tags, self._open[-1].region, self._open[-1].article))
            self._tags = 0
        self._parts = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_line()
        elif tag == "br":
            self._parts.append(" ")
        self._tags += 1
        around = self._open[-1]
        if tag in SECTIONS:
            # An article is one region with all sections in it.
            self._regions += not around.article
            region = around.region if around.article else self._regions
            left_out = around.left_out or self._left_out(tag, dict(attributes))
            self._open.append(_Open(tag, region, left_out, around.article or tag in MAIN))
        elif tag in HEADINGS and around.tag == "header" and around.article and not self._open[-2].left_out:
            self._open.append(_Open(tag, around.region, False, True))  # the title of the article

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)
        if tag in ASIDE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        self._tags += 1
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                break
            if self._open[depth].tag in MAIN and tag not in MAIN | {"body"}:
                break  # a stray end tag does not close the article around it

    def handle_data(self, data: str) -> None:
        if not self._open[-1].left_out:
            self._parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _left_out(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in self._aside or "hidden" in attributes or _HIDDEN.search(attributes.get("style") or ""):
            return True
        if tag == "body":
            return False
        named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        words = {word.lower() for word in [*_WORD.findall(named), *re.sub("[-_]", "", named).split()]}
        return bool(words & COMMENTS) or (tag not in MAIN and bool(words & MARKS))


def _smoothed(values: np.ndarray, width: float) -> np.ndarray:
    reach = min(int(3 * width) + 1, len(values))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    around = np.convolve(values, kernel)[reach:-reach]
    return around / np.convolve(np.ones(len(values)), kernel)[reach:-reach]


def _threshold(values: np.ndarray) -> float:
    """Where two clusters part: midway between their means, from a first cut at the mean of all."""
    cut = values.mean()
    for _ in range(20):
        high, low = values[values >= cut], values[values < cut]
        if not len(low):
            break
        moved = (high.mean() + low.mean()) / 2
        if moved == cut:
            break
        cut = moved
    return cut


def main_text(html: str, width: float = 1.0) -> str:
    """The main text of one page, one line per block; empty if it has none.

    Where regions that reach the threshold include an article, text outside of
    articles is left out.
    """
    for aside in (ASIDE, ASIDE - {"form"}):  # some sites wrap the whole page in a form
        parser = _Lines(aside)
        parser.feed(html)
        parser.close()
        if parser.lines:
            break
    else:
        return ""
    texts, tags, regions, article = zip(*parser.lines, strict=True)
    weight = np.where(article, ARTICLE_WEIGHT, 1.0)
    ratios = _smoothed(weight * [len(text) / max(1, n) for text, n in zip(texts, tags, strict=True)], width)
    reached = ratios >= _threshold(ratios)
    if (reached & article).any():
        reached &= article
    chosen = {region for region, enough in zip(regions, reached, strict=True) if enough}
    return "\n".join(text for text, region in zip(texts, regions, strict=True) if region in chosen)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to pages with an ``html`` column, which is dropped.

    Whole pages are read, however long.  A null or empty page and one without
    main text give an empty text.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by one line
    feed.  Columns named ``text`` or ``n_chars`` are replaced, all others pass
    through; equal rows give equal results.
    """
    @F.arrow_udf("string")
    def text(html: pa.Array) -> pa.Array:
        def texts() -> Iterator[str]:
            for page in html:
                yield main_text(page.as_py() or "")

        return pa.array(texts(), pa.string())

    kept = [F.col(f"`{name}`") for name in pages.columns if name not in ("html", "text", "n_chars")]
    return pages.select(*kept, text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
