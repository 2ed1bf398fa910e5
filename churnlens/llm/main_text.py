"""Main text of web pages by tag-path ratios.

Every run of text in a page lies at the end of a path of open tags. Text length and punctuation
are added up per path and divided by the number of runs there: article paragraphs score high,
menus and teasers low. Scores are smoothed over neighbouring runs, both are fused, and paths
above the page's threshold are taken as content. The page's content area is what encloses those
paths. Short runs there, like headings, belong to the article as well. Parts that are marked
as menus, notices, adverts, comments and the like do not, unless such a mark is on a wrapper
around the page's running text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import slices, texts_of

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strong sub sup time tt u var wbr".split()
)
# Elements whose text is never part of an article.
NEVER_CONTENT = frozenset(
    "head script style noscript template nav footer aside button select textarea iframe "
    "object svg canvas dialog menu".split()
)
# Words in a class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disqus "
    "footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion recommended related replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "tags toolbar widget".split()
)
# Classes that begin or end with these words tell the state of an element, not what it is.
STATE_FIRST = frozenset("no not has with without hide".split())
STATE_LAST = frozenset("enabled disabled page layout".split())
# Marked parts with these words stay out even if they hold most of the page's text.
READERS = frozenset("comment comments disqus replies respond related recommended cookie cookies consent".split())
# Elements that hold a whole article.
ARTICLE = frozenset(("article", "main"))
# Elements that an article may fill.
AREAS = ARTICLE | {"div", "section", "td", "body", "html"}
# Elements too large for a word in their class to decide about.
WHOLE_PAGE = ARTICLE | {"html", "body"}
# Elements that end at the start of another of the same row.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
# A row's search for its open predecessor stops at these.
ROW_LIMITS = frozenset("ul ol dl table thead tbody tfoot select".split())
# Marks that running text has and lists of links lack.
PUNCTUATION = ".,;:!?"
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def furniture_words(named: str) -> set[str]:
    """The words in an element's classes, id and role that mark it as page furniture."""
    found = set()
    for name in named.split():
        words = [w.lower() for w in NAME_PARTS.findall(name)]
        if words and words[0] not in STATE_FIRST and words[-1] not in STATE_LAST:
            found.update(words)
    return found & FURNITURE


class Open(NamedTuple):
    """An open element: its tag and path, what encloses it, and the marked part it lies in."""

    tag: str
    path: int
    area: int  # the path of the article around it, or else of the nearest large element
    in_article: bool
    part: int  # 0: outside all marked parts
    off: bool  # never content
    limit: int  # how deep the nearest element is that is not inline


class TextRuns(HTMLParser):
    """Collects a page's blocks of text with their tag paths.

    Paths and marked parts are numbered, and each knows the one around it, so that the work per tag does not
    grow with the depth of the page. ``runs`` has path, area, marked part and text of each block.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Open("", 0, 0, False, 0, False, 0)]
        self.depths = defaultdict(int)  # how many elements of a tag are open
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents = [0]
        self.parts = [(0, False)]  # the part around it, and whether it may turn out to be a wrapper
        self.runs: list[tuple[int, int, int, str]] = []
        self.at = self.open[0]
        self.text: list[str] = []

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            self.runs.append((self.at.path, self.at.area, self.at.part, " ".join(words)))
        self.text = []

    def _close_to(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.open[depth:]):
            self.end_block()
        for element in self.open[depth:]:
            self.depths[element.tag] -= 1
        del self.open[depth:]

    def _end_before(self, tag: str) -> None:
        """Close the element that the start of ``tag`` ends."""
        ends = CLOSED_BY.get(tag)
        if ends is None:
            if self.open[self.open[-1].limit].tag == "p":
                self._close_to(self.open[-1].limit)
        elif any(self.depths[t] for t in ends):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    return self._close_to(depth)
                if self.open[depth].tag in ROW_LIMITS:
                    return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            self._end_before(tag)
        if tag in VOID:
            return
        around = self.open[-1]
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        off = around.off or tag in NEVER_CONTENT or any(k == "hidden" for k, _ in attrs)
        part = around.part
        if not off and tag not in WHOLE_PAGE:
            words = furniture_words(named) | {tag} & {"form", "header"}
            if around.in_article:  # an article's own heading is part of it
                words.discard("header")
            if words:
                self.parts.append((part, not words & READERS))
                part = len(self.parts) - 1
        key = (around.path, f"{tag}.{named}" if named else tag)
        path = self.numbers.setdefault(key, len(self.parents))
        if path == len(self.parents):
            self.parents.append(around.path)
        area = path if not around.in_article and tag in AREAS else around.area
        limit = around.limit if tag in INLINE else len(self.open)
        self.open.append(Open(tag, path, area, around.in_article or tag in ARTICLE, part, off, limit))
        self.depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.depths[tag]:
            depth = len(self.open) - 1
            while self.open[depth].tag != tag:
                depth -= 1
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if self.open[-1].off:
            return
        if not self.text:
            self.at = self.open[-1]
        self.text.append(data)


def outside_furniture(page: TextRuns) -> list[tuple[int, int, str]]:
    """Path, area and text of the blocks that lie in no marked part.

    A mark is ignored if the part holds most of the page's running text in several blocks: then it
    wraps the article, as when a whole page is one form.
    """
    running, blocks = [0] * len(page.parts), [0] * len(page.parts)
    for _, _, part, text in page.runs:
        if any(m in text for m in PUNCTUATION):
            running[part] += len(text)
            blocks[part] += 1
    for part in range(len(page.parts) - 1, 0, -1):  # parts come after the ones around them
        running[page.parts[part][0]] += running[part]
        blocks[page.parts[part][0]] += blocks[part]
    kept = [True]
    for part, (around, may_wrap) in enumerate(page.parts[1:], 1):
        wraps = may_wrap and blocks[part] > 1 and 2 * running[part] > running[0]
        kept.append(kept[around] and wraps)
    return [(path, area, text) for path, area, part, text in page.runs if kept[part]]


def content_paths(runs: list[tuple[int, str]]) -> set[int]:
    """The tag paths whose smoothed and fused text and punctuation ratios pass the threshold."""
    totals = defaultdict(lambda: np.zeros(3))
    for path, text in runs:
        marks = sum(map(text.count, PUNCTUATION))
        totals[path] += (len(text), marks, 1)
    ratios = np.array([totals[path][:2] / totals[path][2] for path, _ in runs])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = np.sqrt(smooth[:, 0] * (1 + smooth[:, 1]))
    scores = defaultdict(list)
    for (path, _), score in zip(runs, fused):
        scores[path].append(score)
    mean = {path: float(np.mean(s)) for path, s in scores.items()}
    # Weighting by text length sets the bar by where most of the page's text lies.
    weight = [totals[path][0] for path in mean]
    bar = min(np.average(list(mean.values()), weights=weight) - np.std(fused), max(mean.values()))
    return {path for path, score in mean.items() if score >= bar}


def main_text(html: str) -> str:
    """The article of one page: blocks in page order, joined by single spaces."""
    page = TextRuns()
    page.feed(html)
    page.close()
    page.end_block()
    runs = outside_furniture(page)
    if not runs:
        return ""
    content = content_paths([(path, text) for path, _, text in runs])
    areas = {area for path, area, _ in runs if path in content}
    inside = []  # by path: whether it lies in a content area
    for path, around in enumerate(page.parents):
        inside.append(path in areas or (path > 0 and inside[around]))
    return " ".join(text for path, _, text in runs if inside[path])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    Character references are decoded and white space inside a block becomes one space. A null
    or empty page, or one without an article, has an empty text. Broken markup is read as far
    as it goes. Repeated rows and null ids are kept; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(h) for h in texts_of(batch, "html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        F.col(html_column).alias("html"),
    )
    return rows.mapInArrow(run, "page_id long, url string, text string")
