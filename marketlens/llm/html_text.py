"""Main text of raw web pages.

Parser events are read into lines, one for each block of text. Lines inside elements that never hold an
article (menus, footers, forms, scripts, adverts, comments and the like) are left out. For the rest,
the ratio of text to tags in each line is smoothed with a Gaussian over the neighbouring
lines; lines above the page's threshold mark the content. Each region with such a line of its own is
taken whole, and so is the article around it, so that no title or short paragraph is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.llm.words import slices

BLOCKS = frozenset(("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_CONTENT = frozenset(("aside button canvas datalist dialog footer form head iframe menu nav noscript object script select "
                           "style svg template textarea title").split())
REGIONS = frozenset("article main section div td body".split())
#: Words in class, id or role that mark a part of a page as not its article.
NOT_CONTENT = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|"
    r"menu|modal|nav|navbar|navigation|newsletter|notice|outbrain|pager|pagination|popup|promo|promoted|related|replies|share|sharing|"
    r"sidebar|signup|social|sponsor|sponsored|subscribe|taboola|toolbar|widget)(?![a-z])", re.I)
#: Width of the Gaussian in lines.
SMOOTHING = 1.0


#: Elements whose end tag may be missing: the start tags that end them, and the elements inside which those don't count.
_CELL = (frozenset("td th tr tbody tfoot thead".split()), frozenset(("table",)))
_TERM = (frozenset(("dt", "dd")), frozenset(("dl",)))
OPEN_ENDED = {
    "p": (BLOCKS - frozenset("body center dd dt html legend li summary tbody tfoot thead tr".split()), frozenset(("button", "object"))),
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu"))), "td": _CELL, "th": _CELL,
    "tr": (frozenset("tr tbody tfoot thead".split()), frozenset(("table",))), "dt": _TERM, "dd": _TERM,
    "option": (frozenset(("option", "optgroup")), frozenset(("select",)))}


class _Lines(HTMLParser):
    """Collects blocks of text with their number of tags and the regions they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[tuple[str, int], ...]]] = []
        self.text: list[str] = []
        self.tags = 0
        self.regions: list[tuple[str, int]] = []
        self.n_regions = 0
        self.skipped: list[str] = []  # element being left out, and those open inside it

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, tuple(self.regions)))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            closing, shields = OPEN_ENDED.get(self.skipped[0], ((), ()))
            if tag not in closing or any(t in shields for t in self.skipped[1:]):
                if tag not in VOID:
                    self.skipped.append(tag)
                return
            self.skipped = []
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        page_header = tag == "header" and not any(r in ("article", "main") for r, _ in self.regions)
        if tag not in VOID and tag not in ("html", "body", "article", "main") or marks and tag == "article":
            if tag in NEVER_CONTENT or page_header or hidden or marks and NOT_CONTENT.search(marks):
                self.end_line()
                self.skipped = [tag]
                return
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in REGIONS:
            self.n_regions += 1
            self.regions.append((tag, self.n_regions))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.skipped:
            if tag in self.skipped:
                del self.skipped[len(self.skipped) - 1 - self.skipped[::-1].index(tag):]
                return
            if self.skipped[0] not in OPEN_ENDED or tag not in BLOCKS | {"td", "th"} or tag == "p":
                return
            self.skipped = []  # its parent ends here
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if tag in REGIONS:
            for k in range(len(self.regions) - 1, -1, -1):
                if self.regions[k][0] == tag:
                    del self.regions[k:]
                    break

    def handle_data(self, data):
        if not self.skipped:
            self.text.append(data)


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    full = np.convolve(ratios, weights)[reach:reach + len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line ends; empty if there is none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(t) / max(1, n) for t, n, _ in lines])
    smoothed = _smoothed(ratios)
    threshold = min(smoothed.std(), smoothed.max())
    articles = [next((r for r in regions if r[0] in ("article", "main")), None) for *_, regions in lines]
    content = smoothed >= threshold
    if any(a and good for a, good in zip(articles, content, strict=True)):
        # Outside the article a line must reach the threshold by itself: it may just stand next to the text.
        content &= np.array([a is not None for a in articles]) | (ratios >= threshold)
    # The outermost article around a line of content, or else the region it stands in. The body isn't taken whole: only its own lines are.
    chosen = {article or (regions[-1] if regions else None)
              for article, (*_, regions), good in zip(articles, lines, content, strict=True) if good}
    return "\n".join(t for t, _, regions in lines if (regions[-1] if regions else None) in chosen
                     or any(r in chosen for r in regions if r[0] != "body"))


def extract_text(pages: DataFrame, *, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns ``keep``, text (its article) and n_chars.

    Character references are decoded, and white space in a block becomes one space. A page that is null, empty or without an
    article gives an empty text. Repeated rows give a row each; other columns are ignored.
    """
    schema = StructType([*pages.select(*keep).schema, StructField("text", StringType()), StructField("n_chars", LongType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html, 8 << 20):
                texts = [main_text(h) for h in part.column(html).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return pages.select(*keep, html).mapInArrow(extract, schema)
