"""Main text of web pages, from parser events and the ratio of text to tags.

The standard library's parser reads a page as a stream of events, which are
gathered into lines, one for each block of text.  Lines in elements that hold
no article text by their name or role (menus, forms, adverts, comments) are set
aside, unless such an element turns out to be wrapped around the page's text.
The text-to-tag ratios of the other lines are smoothed by a Gaussian
and split at a threshold.  The main text is the innermost region of the page in
which nearly all text above the threshold lies, or an article element that holds
most of it, short lines in it included.  Headlines, leads and other text around
that region are added; link lists and cards that announce other pages go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import compress, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.stored import slices

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split()
)
#: Elements whose nesting is followed; the others may be left open.
REGIONS = frozenset(
    "article aside body button canvas details dialog div dl fieldset figure footer form head header iframe main menu "
    "nav noscript object ol script section select style svg table td template textarea title ul video audio".split()
)
#: Elements that end the table cell before them.
CELLS = frozenset("tbody td tfoot th thead tr".split())
NEVER_TEXT = frozenset(
    "aside button canvas dialog head iframe menu nav noscript object script select style svg template textarea title video audio".split()
)
#: Elements that can be the region of the main text; an article is never split.
SECTIONS = frozenset("article body div main section td".split())
#: Share of the text above the threshold that a region must hold to be the main one.
MOST = 0.9
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in class and id values that mark what is no article text.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such names hold besides; any other word, as in ``share-price``, says that the name means something else.
PLACES = frozenset(
    "area bar block bottom box buttons container group icons inner item items left links list page panel right section site text top wrap wrapper".split()
)
COMMENTS = frozenset("comment comments disqus replies respond".split())
#: Elements in which the main text is announced.
LANDMARKS = frozenset("article main h1".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_WORDS = re.compile(r"[a-z]+")
_TAG = re.compile(r"</?[a-zA-Z]")


class Line(NamedTuple):
    text: str
    tags: int
    #: Regions and marked elements around it, from the outside in.
    regions: tuple[int, ...]
    marks: tuple[int, ...]
    #: Region of the article element that it lies in, or 0.
    article: int
    #: Level of the heading that it is, or 0.
    heading: int
    #: Whether at least half of it is links.
    linked: bool


class _Open(NamedTuple):
    """An open element: what lies in it is never text, or is like a line's."""

    tag: str = ""
    never: bool = False
    regions: tuple[int, ...] = (0,)
    marks: tuple[int, ...] = ()
    article: int = 0
    #: Whether a link was open where it starts.
    link: bool = False


class _Lines(HTMLParser):
    """Lines of text with their tags and the elements that they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open()]
        self.regions = 0
        self.tags = 0
        self.heading = 0
        self.link = False
        self.link_chars = 0
        self.parts: list[str] = []
        self.lines: list[Line] = []
        #: Of each marked element: whether it is marked as comments.
        self.marked: list[bool] = []
        #: Names of the landmarks and the marked elements around them.
        self.landmarks: list[tuple[str, tuple[int, ...]]] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = self.open[-1]
            linked = 2 * self.link_chars >= len(text)
            self.lines.append(Line(text, self.tags, around.regions, around.marks, around.article, self.heading, linked))
            self.tags = 0
        self.parts.clear()
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.link = any(name == "href" for name, _ in attrs)
        if tag in HEADINGS:
            self.heading = int(tag[1])
        elif tag == "p":
            self.heading = 0
        self.tags += 1
        if tag in CELLS:
            self.end_cell()
        if tag in REGIONS:
            _, never, regions, marks, article, _ = self.open[-1]
            named = dict(attrs)
            never = never or self.never_text(tag, named, article)
            if not never and (words := self.marks_of(tag, named)):
                marks += (len(self.marked),)
                self.marked.append(not COMMENTS.isdisjoint(words))
            if tag in SECTIONS and not article:
                self.regions += 1
                regions += (self.regions,)
                if tag == "article":
                    article = self.regions
            self.open.append(_Open(tag, never, regions, marks, article, self.link))
        if tag in LANDMARKS and not self.open[-1].never:
            self.landmarks.append((tag, self.open[-1].marks))

    def end_cell(self) -> None:
        """Close the table cell that is open, as its end tag may be left out."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == "table":
                break
            if self.open[at].tag == "td":
                self.heading, self.link = 0, self.open[at].link
                del self.open[at:]
                break

    @staticmethod
    def never_text(tag: str, attrs: dict[str, str | None], article: int) -> bool:
        if tag in NEVER_TEXT or tag == "footer" or tag == "header" and not article:
            return True
        return attrs.get("role") in ROLES

    @staticmethod
    def marks_of(tag: str, attrs: dict[str, str | None]) -> set[str]:
        """What speaks against text in an element; ``body`` and ``main`` hold the text whatever they are called."""
        if tag in ("body", "main"):
            return set()
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()
        words = (word for name in names if (MARKS | PLACES).issuperset(parts := _WORDS.findall(name)) for word in parts)
        found = (COMMENTS if tag == "article" else MARKS).intersection(words)
        if tag == "form" or attrs.get("role") == "form" or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return {tag, *found}
        return set(found)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "canvas", "object", "iframe"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag in HEADINGS:
            self.heading = 0
        elif tag == "a":
            self.link = False
        self.tags += 1
        if tag in REGIONS:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag == tag:
                    self.heading, self.link = 0, self.open[at].link
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].never:
            self.parts.append(data)
            if self.link:
                self.link_chars += len(" ".join(data.split()))


def smoothed(ratios: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Gaussian means of neighbouring values; beyond the ends there is nothing to count."""
    reach = int(3 * deviation)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    middle = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[middle] / np.convolve(np.ones(len(ratios)), weights)[middle]


def dense(lines: list[Line], smooth: bool = True) -> np.ndarray:
    """Lines whose text-to-tag ratio, smoothed or their own, reaches the threshold."""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    level = smoothed(ratios) if smooth else ratios
    return level >= min(ratios.std(), level.max())


def without_marked(page: _Lines) -> list[Line]:
    """The lines outside marked elements; one that is wrapped around the page's text doesn't count as marked.

    A wrapper holds most of the dense text, and either a landmark or nearly all
    that is left.  Long comments below a short article hold neither.
    """
    lines = page.lines
    if not any(line.marks for line in lines):
        return lines
    sizes = [len(line.text) if above else 0 for line, above in zip(lines, dense(lines))]
    held: Counter[int] = Counter()
    for line, size in zip(lines, sizes):
        held.update(dict.fromkeys(line.marks, size))
    wrappers: set[int] = set()
    # Marks are numbered from the outside in; at most a few hold more than half.
    for mark in sorted(mark for mark, size in held.items() if 2 * size > sum(sizes)):
        inside = wrappers | {mark}
        landmarks = [(tag, mark in marks) for tag, marks in page.landmarks if inside.issuperset(marks)]
        outside = sum(len(line.text) for line in lines if wrappers.issuperset(line.marks) and mark not in line.marks)
        spare = 0 if page.marked[mark] else (1 - MOST) * held[mark]
        announced = any(within for _, within in landmarks)
        elsewhere = any(tag != "h1" and not within for tag, within in landmarks)
        if announced or outside <= spare and not elsewhere:
            wrappers.add(mark)
    return [line for line in lines if wrappers.issuperset(line.marks)]


def without_cards(lines: list[Line]) -> list[Line]:
    """The lines outside article elements that only announce other pages.

    Such a card has a link for its heading, or a link and little else, and is
    much shorter than the main text, which is no card itself: where all
    articles are of that kind, they are what the page is about.
    """
    articles: dict[int, list[Line]] = {}
    held: Counter[int] = Counter()
    for line, above in zip(lines, dense(lines)):
        articles.setdefault(line.article, []).append(line)
        held[line.article] += len(line.text) if above and not line.linked else 0
    cards = set()
    for article, inside in articles.items():
        headings = [line.linked for line in inside if line.heading]
        few = len(inside) - len(headings) <= 2
        if article and (any(headings[:1]) or few and any(line.linked for line in inside)):
            cards.add(article)
    longest = max(held, key=held.__getitem__)
    if longest in cards:
        return lines
    return [line for line in lines if line.article not in cards or 2 * held[line.article] >= held[longest]]


def main_region(lines: list[Line], above: np.ndarray) -> int:
    """The article that holds most of the dense text, or else the innermost region with nearly all of it."""
    held: Counter[int] = Counter()
    for line in compress(lines, above):
        held.update(dict.fromkeys(line.regions, len(line.text)))
    for article in {line.article for line in lines} - {0}:
        if 2 * held[article] > held[0]:
            return article
    # Regions are numbered from the outside in.
    return max(region for region, size in held.items() if size >= MOST * held[0])


def widened(lines: list[Line], above: np.ndarray, main: int) -> list[bool]:
    """Which lines lie in the main region or are text around it.

    Around it, dense lines count, and so do whole regions that consist mostly
    of them.  Other lines between these count if no region of their own sets
    them apart, and headings if text follows that they can belong to.
    """
    chain = next(line.regions for line in lines if main in line.regions)
    chain = chain[: chain.index(main) + 1]
    kept = [main in line.regions for line in lines]
    if all(kept):
        return kept
    # The outermost region around a line that isn't around the main region too, or 0.
    apart = [next((a for a, b in zip_longest(line.regions, chain) if a != b), None) or 0 for line in lines]
    # A short notice below the main text is near dense lines, but has none of its own.
    end = len(kept) - kept[::-1].index(True)
    alone = dense(lines, smooth=False)
    solid = {0, *apart[:end], *compress(apart, alone)}
    text = [bool(near) and not line.linked and region in solid for line, near, region in zip(lines, above | alone, apart)]
    balance: Counter[int] = Counter()
    for line, region, is_text in zip(lines, apart, text):
        if is_text or line.linked or not line.heading:
            balance[region] += len(line.text) if is_text else -len(line.text)
    for at, region in enumerate(apart):
        kept[at] = kept[at] or text[at] or region > 0 and balance[region] > 0
    # From the end of the page: text belongs to the heading before it and to higher ones above that.
    follows, level = False, 7
    for at in range(len(lines) - 1, -1, -1):
        heading = lines[at].heading
        if heading and follows and not (apart[at] and lines[at].linked):
            kept[at] = kept[at] or kept[at + 1] or heading < level
        if kept[at]:
            follows, level = True, heading or 7
    for at in range(kept.index(True), len(kept) - kept[::-1].index(True)):
        kept[at] = kept[at] or not apart[at] and not lines[at].linked
    return kept


def main_text(html: str) -> str:
    """The blocks of a page's main text, with an empty line between them."""
    # A comment or tag that never ends reaches to the end of the page; the parser would look for its end again and again.
    if html.rfind("<!--") > html.rfind("-->"):
        html += "-->"
    if unfinished := _TAG.search(html, html.rfind(">") + 1):
        html = html[: unfinished.start()]
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = without_marked(parser)
    if not lines:
        return ""
    lines = without_cards(lines)
    above = dense(lines)
    return "\n\n".join(line.text for line in compress(lines, widened(lines, above, main_region(lines, above))))


def extract_main_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and the main ``text`` of the ``html`` of every page.

    A null page counts as empty; a page without main text gives an empty text.
    Repeated rows are read alike; an empty table gives an empty result.
    """
    whole = pages.select(F.struct(*keep).alias("row"), "html")
    schema = T.StructType([whole.schema["row"], T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return whole.mapInArrow(extract, schema)
