"""Extracts the main text of web pages.

A page is read once as a stream of parser events and cut into blocks, the lines a reader would see. Each block has a text-to-tag ratio:
its characters for each tag inside it. Ratios are smoothed over neighbouring blocks with a Gaussian, and the blocks
above a threshold form clusters of dense text. The content region is the smallest element that holds
the densest cluster whole: the article rather than the page. Everything in it that is not marked as something else is main text,
so a short paragraph in an article stays although its own ratio is low. On pages without an article or main element,
other clusters that are nearly as dense add their own regions, since sections can stand side by side.

A mark can also describe a page as a whole ("has-sidebar", "no-comments"), so it hides nothing where it stands on the page's
frame or on the element that holds most of its text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.words import chunks

# Elements whose content is no text for readers, or stands beside the article.
SKIPPED = frozenset(
    """script style noscript template head title nav header footer aside button select textarea
    iframe object svg canvas dialog menu""".split()
)
# Words that mark such parts of a page. A class, id or role counts if it has one of these and otherwise only words of place or shape,
# so that "cookie-notice" and "site-header" are marks, and "ad-hoc", "article-header" and "how-to-share-files" are not.
MARKS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu modal nav navbar
    navigation newsletter notice popup promo related reply replies share sidebar social sponsored subscribe toolbar widget""".split()
)
PLACES = frozenset(
    """area bar block bottom box button buttons column container global group icons inner item items left link links list main message
    middle outer page panel right row section site top wrap wrapper""".split()
)
# Elements that continue a line; all others start a new block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind starts.
CLOSED_BY_NEXT = frozenset("p li dt dd option tr td th".split())
REGIONS = frozenset("article main".split())
# Elements that never hide what they hold, whatever their marks.
FRAMES = REGIONS | {"html", "body"}
# A marked element or form with so many times the text outside of all such elements holds the content of the page.
MOST = 2
# Clusters of at least this share of the greatest text-to-tag ratio are further sections.
ALIKE = 0.5
SMOOTHING = 1.5
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_PARTS = re.compile(r"[^a-z0-9]+")


class PageReader(HTMLParser):
    """Collects the blocks of a page: their text, their number of tags, and the element each stands in.

    Elements are numbered as they open; `parents` leads from each to the one around it. Only elements that can matter
    as a region or a mark are kept, so stray inline tags cost nothing. `marked` leads from each to the nearest
    element, itself included, that is a form or has a mark (0: none). `regions` tells whether an article or main element is around it,
    and `last` is the last element inside it. Time grows with the length of the page, however deep its elements are nested.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int]] = []
        self.kinds, self.parents, self.marked, self.regions = [""], [0], [0], [False]
        self.last: dict[int, int] = {}
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        # Where the open elements of each kind stand in the list above.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.parts: list[str] = []
        self.tags = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.tags, self.open[-1][1]))
            self.parts = []
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if not inline:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        name, _, skipped = self.open[-1]
        if name == tag and tag in CLOSED_BY_NEXT:
            self._leave(len(self.open) - 1)
            skipped = self.open[-1][2]
        hidden = tag not in FRAMES and any(name == "hidden" for name, _ in attrs)
        marked = tag == "form" or hidden or not (inline or tag in FRAMES or tag in HEADINGS or not _is_marked(attrs))
        hides = tag in SKIPPED or (inline and hidden)
        if inline and not hides:
            return
        self.kinds.append(tag)
        self.parents.append(self.open[-1][1])
        self.marked.append(len(self.kinds) - 1 if marked else self.marked[self.open[-1][1]])
        self.regions.append(tag in REGIONS or self.regions[self.open[-1][1]])
        self.places[tag].append(len(self.open))
        self.open.append((tag, len(self.kinds) - 1, skipped or hides))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.tags += 1
        if self.places[tag]:
            self._leave(self.places[tag][-1])

    def _leave(self, depth: int) -> None:
        for name, element, _ in self.open[depth:]:
            self.places[name].pop()
            self.last[element] = len(self.kinds) - 1
        del self.open[depth:]

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)

    def around(self, elements: list[int]) -> int:
        """The smallest element that holds all of these; it may be one of them."""
        found, furthest = min(elements), max(elements)
        while found and self.last.get(found, len(self.kinds)) < furthest:
            found = self.parents[found]
        return found

    def visible_blocks(self) -> list[tuple[str, int, int]]:
        """The blocks outside of marked elements, and those of the marked element that holds most of the text.

        Where an article stands outside, a longer text with a mark is still a comment or a notice.
        """
        sizes = Counter({0: 0})
        for text, _, element in self.blocks:
            sizes[self.marked[element]] += len(text)
        shown, most = {0}, max(sizes, key=sizes.__getitem__)
        article = any(self.regions[element] for _, _, element in self.blocks if not self.marked[element])
        if sizes[most] > MOST * sizes[0] and not article:
            while most:
                shown.add(most)
                most = self.marked[self.parents[most]]
        return [block for block in self.blocks if self.marked[block[2]] in shown]


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role says that an element is not part of the article."""
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for label in value.lower().split():
                words = {word for word in NAME_PARTS.split(label) if word and not word.isdigit()}
                if words & MARKS and words <= MARKS | PLACES:
                    return True
    return False


def _dense_clusters(blocks: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """First and last block of the runs whose smoothed ratio exceeds the average.

    The one with the most text comes first, then those with a ratio like its own.
    """
    sizes = np.array([len(text) for text, _, _ in blocks], float)
    tags = np.array([max(count, 1) for _, count, _ in blocks])
    ratios = sizes / tags
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING**2))
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach[-1] : reach[-1] + len(ratios)]
    dense = np.concatenate([[False], smooth >= smooth.mean(), [False]])
    runs = []
    for begin, end in zip(np.flatnonzero(~dense[:-1] & dense[1:]), np.flatnonzero(dense[:-1] & ~dense[1:])):
        # Smoothing carries a run over its edges, into blocks that are not dense themselves.
        own = begin + np.flatnonzero(ratios[begin:end] >= smooth.mean())
        runs.append((int(own[0]), int(own[-1])) if len(own) else (int(begin), int(end) - 1))
    texts = [sizes[first : last + 1].sum() for first, last in runs]
    density = [text / tags[first : last + 1].sum() for text, (first, last) in zip(texts, runs)]
    most = int(np.argmax(texts))
    return [runs[most], *[run for i, run in enumerate(runs) if i != most and density[i] >= ALIKE * density[most]]]


def extract_text(html: str | None) -> str:
    """The main text of a page: its blocks in order, joined by an empty line. Empty if there is none.

    White space inside a block becomes one space, and character references are decoded.
    """
    if not html:
        return ""
    page = PageReader()
    # After the last ">" no tag can end. The parser would try each "<" there against all that follows.
    tags, end, rest = html.rpartition(">")
    page.feed(tags + end + rest.replace("<", "&lt;"))
    page.close()
    page.end_block()
    blocks = page.visible_blocks()
    if not blocks:
        return ""

    def region(first: int, last: int) -> int:
        shared = page.around([element for _, _, element in blocks[first : last + 1]])
        if page.kinds[shared] in CLOSED_BY_NEXT or page.kinds[shared] in HEADINGS:
            shared = page.parents[shared]
        article = shared
        while page.regions[article] and page.kinds[article] not in REGIONS:
            article = page.parents[article]
        return article

    clusters = _dense_clusters(blocks)
    if not REGIONS.isdisjoint(page.kinds):
        clusters = clusters[:1]
    inside = {region(*cluster) for cluster in clusters}
    for element in range(min(inside) + 1, len(page.kinds)):
        if page.parents[element] in inside:
            inside.add(element)
    return "\n\n".join(text for text, _, element in blocks if element in inside)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch, "html"):
            texts = pa.array([extract_text(html.as_py()) for html in chunk.column("html")], pa.string())
            yield pa.record_batch({"page_id": chunk.column("page_id"), "url": chunk.column("url"), "text": texts})


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text. Null and empty pages have an empty text; null ids and urls stay."""
    columns = {"page_id": "long", "url": "string", "html": "string"}
    return pages.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns.items()]).mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every crawled page and its length."""
    texts = extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
