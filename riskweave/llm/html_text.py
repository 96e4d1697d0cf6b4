"""Main text of web pages.

A page is read once as a stream of parser events and cut into lines, one per block of text.
Each line has the length of its text, the number of its tags and its place in the page. The
text-to-tag ratios, smoothed over neighbouring lines with a Gaussian, are split into two
clusters. The content region is the article element with most of the dense text or else the
smallest element around all dense lines, without small groups of them far from the rest. All of
its lines are kept, short ones too, apart from lists of links beside the text and from
navigation, adverts, forms, comments and the like, which their elements or class names give away
unless they hold the article itself.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.tables import read_table

#: Elements that never end a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
DROPPED = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas audio video".split()
)
#: Elements that surround an article. A form may also be wrapped around a whole page.
SURROUNDING = frozenset("nav header footer aside menu dialog".split())
#: Class, id and role words of what surrounds an article.
DROPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo promotion nav navigation navbar menu breadcrumb breadcrumbs header footer sidebar"
    " aside complementary contentinfo cookie cookies consent notice notices popup modal newsletter subscribe signup login search share sharing"
    " social related recommended comment comments respond disqus form".split()
)
#: Words that may stand beside them in a name such as ``comment-list``; ``no-sidebar`` or ``article-header`` name something else.
BESIDE_WORDS = frozenset(
    "site main top bottom bar box area list container wrapper widget block links buttons icons posts articles stories".split()
)
#: Words that also tell when other words stand beside them, at the start or the end of a name: ``ad-slot``, ``reader-comments``.
TELLING_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo nav navigation navbar breadcrumb breadcrumbs sidebar newsletter comment comments disqus".split()
)
#: With these a name tells how a page is laid out: ``no-sidebar``, ``ad-free``, ``comments-open``.
STATE_WORDS = frozenset("no not with without has is free open closed enabled disabled on off".split())
#: These are often longer than the article.
LONG_WORDS = frozenset("comment comments respond disqus related recommended".split())
#: Elements that may hold a whole article.
REGIONS = frozenset("article main section div body td".split())
#: What a head may hold; anything else ends it.
IN_HEAD = frozenset("title meta link script style base noscript template".split())
#: HTML lets some end tags be left out: the elements that a start tag ends, unless one of the others was opened since.
TABLE_PARTS = frozenset("table caption td th button object template".split())
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header"
        " hgroup hr main menu nav ol p pre search section summary table ul".split(),
        (frozenset(["p"]), TABLE_PARTS),
    ),
    "li": (frozenset(["li", "p"]), TABLE_PARTS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd", "p"]), TABLE_PARTS | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th", "caption"]), frozenset(["table"]))),
    "tr": (frozenset(["tr", "caption"]), frozenset(["table"])),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(["tbody", "thead", "tfoot", "tr", "caption"]), frozenset(["table"]))),
}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: So many lines without dense text part two groups of dense lines.
GAP = 5
#: A group with less than this share of the largest group's text is no part of the article.
OUTLYING = 0.1
#: With means closer than this (in logarithms of text per tag) the two clusters of lines are one kind of text.
ALIKE = 0.4
#: Separates the words of a class, id or role.
NAMES = re.compile(r"[^a-z0-9]+")


class _Line(NamedTuple):
    text: str
    tags: int
    region: int  # the innermost one
    heading: bool
    links: bool  # most of the text is links


@dataclass
class _Block:
    """An element that looks like the surroundings of an article; the first block is the page."""

    parent: int
    most: float  # with more than this share of the page's text it is the article after all
    enclosing: int = 0  # main elements around it
    beside: int = 0  # article and main elements around it
    articles: int = 0  # article and main elements in it, but in no block inside it
    chars: int = 0  # likewise


def _surrounding_words(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words of the class, id and role names that stand for surroundings."""
    found = set()
    for key, value in attrs:
        if key in ("class", "id", "role") and value:
            for name in value.lower().split():
                words = [word for word in NAMES.split(name) if word]
                if DROPPED_WORDS.union(BESIDE_WORDS).issuperset(words):
                    found |= DROPPED_WORDS.intersection(words)
                elif STATE_WORDS.isdisjoint(words) and not (key == "id" and tag in HEADINGS):  # such an id repeats the heading
                    found |= TELLING_WORDS.intersection((words[0], words[-1]))
    return found


class _Lines(HTMLParser):
    """Collects the pieces of every line, with the block that each piece is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, dropped, block
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag is
        self.outer: list[int] = []  # where in ``open`` the elements are that are not inline
        self.regions: list[int] = [0]  # the open ones
        self.names: list[str] = [""]  # tag of every region
        self.parents: list[int] = [0]  # the region around every region
        self.blocks = [_Block(0, 0.0)]
        self.parts: list[tuple[int, bool, str]] = []  # block, in a link, text
        self.tags = 0
        self.raw: list[tuple[list[tuple[int, bool, str]], int, int, bool]] = []

    def end_line(self) -> None:
        if self.parts:
            heading = any(self.places[tag] for tag in HEADINGS)
            self.raw.append((self.parts, self.tags, self.regions[-1], heading))
            self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self._end_open(tag)
        if tag in VOID:
            return
        _, dropped, block = self.open[-1] if self.open else ("", False, 0)
        dropped = dropped or tag in DROPPED
        if not dropped:
            if tag in ("article", "main"):
                self.blocks[block].articles += 1
            most = self._surrounds(tag, attrs)
            if most is not None:
                mains = len(self.places["main"])
                self.blocks.append(_Block(block, most, mains, mains + len(self.places["article"])))
                block = len(self.blocks) - 1
        self.places[tag].append(len(self.open))
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append((tag, dropped, block))
        if tag in REGIONS:
            self.parents.append(self.regions[-1])
            self.regions.append(len(self.names))
            self.names.append(tag)

    def _close(self, k: int) -> None:
        """Close the open element ``k`` and all inside it."""
        for closed, _, _ in self.open[k:]:
            self.places[closed].pop()
            if closed not in INLINE:
                self.outer.pop()
            if closed in REGIONS:
                self.regions.pop()
        del self.open[k:]

    def _end_open(self, tag: str) -> None:
        """Close the elements without an end tag that end where ``tag`` starts."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        elif tag == "body" and self.places["head"]:
            self._close(self.places["head"][0])
        ended, kept_open = ENDS.get(tag, ((), ()))
        if any(self.places[t] for t in ended):
            last = max((self.places[t][-1] for t in kept_open if self.places[t]), default=-1)
            later = [at[bisect_right(at, last)] for at in (self.places[t] for t in ended) if at and at[-1] > last]
            if later:
                self._close(min(later))

    def _surrounds(self, tag: str, attrs: list[tuple[str, str | None]]) -> float | None:
        """``_Block.most`` if the element looks like surroundings."""
        if tag in ("html", "body", "article", "main"):
            return None
        words = _surrounding_words(tag, attrs)
        if self.places["article"] or self.places["main"]:  # the article's own header
            words.discard("header")
            if tag == "header" and not words:
                return None
        if tag in SURROUNDING:
            return np.inf
        if words & LONG_WORDS:
            return 0.9
        return 0.5 if words or tag == "form" else None

    def kept_blocks(self) -> list[bool]:
        """Which blocks hold the article, or most of the page's text, and are no surroundings."""
        blocks = self.blocks
        chars, articles = [b.chars for b in blocks], [b.articles for b in blocks]
        for k in range(len(blocks) - 1, 0, -1):
            articles[blocks[k].parent] += articles[k]
            if blocks[k].most < np.inf or articles[k]:
                chars[blocks[k].parent] += chars[k]
        kept, outside = [True], [blocks[0].articles]
        for k, block in enumerate(blocks[1:], 1):
            others = outside[block.parent]
            most = max(block.most, 0.9) if others > block.beside else block.most
            holds_article = articles[k] > 0 and others <= block.enclosing
            kept.append(kept[block.parent] and (holds_article or chars[k] > most * chars[0]))
            outside.append(others + block.articles)
        return kept

    def lines(self) -> list[_Line]:
        for parts, *_ in self.raw:
            for block, _, text in parts:
                self.blocks[block].chars += len(text.strip())
        # If nothing is left, names have misled; elements such as nav have not.
        return self._lines(self.kept_blocks()) or self._lines(self._not_surrounding())

    def _not_surrounding(self) -> list[bool]:
        kept = [True]
        for block in self.blocks[1:]:
            kept.append(kept[block.parent] and block.most < np.inf)
        return kept

    def _lines(self, kept: list[bool]) -> list[_Line]:
        lines, tags = [], 0
        for parts, more_tags, region, heading in self.raw:
            tags += more_tags
            text = " ".join("".join(part for block, _, part in parts if kept[block]).split())
            if text:
                linked = sum(len(part.strip()) for block, link, part in parts if link and kept[block])
                lines.append(_Line(text, tags, region, heading, linked > len(text) / 2))
                tags = 0
        return lines

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.places[tag]:
            k = self.places[tag][-1]
            if tag not in INLINE or not self.outer or self.outer[-1] < k:  # a stray inline end tag closes no block
                self._close(k)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._close(len(self.open) - 1)
        _, dropped, block = self.open[-1] if self.open else ("", False, 0)
        if not dropped:
            self.parts.append((block, bool(self.places["a"]), data))


def _smooth(ratio: np.ndarray, radius: int = 2) -> np.ndarray:
    kernel = np.exp(-0.5 * np.arange(-radius, radius + 1) ** 2)
    padded = np.pad(ratio, radius, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def _threshold(values: np.ndarray) -> float:
    """Border between the two clusters of ``values``: halfway between their means; none if they hardly differ."""
    border = (values.min() + values.max()) / 2
    for _ in range(20):
        low, high = values[values <= border], values[values > border]
        if not len(low) or not len(high) or high.mean() - low.mean() < ALIKE:
            return -np.inf
        moved = (low.mean() + high.mean()) / 2
        if abs(moved - border) < 1e-9:
            break
        border = moved
    return border


def _content(lines: list[_Line], names: list[str], parents: list[int]) -> list[_Line]:
    """The lines of the content region; ``names`` and ``parents`` have the tag of every region and the one around it.

    Regions are numbered in page order, so those inside a region are a range of numbers.
    """
    lengths = np.array([len(line.text) for line in lines], dtype=float)
    at_region = np.array([line.region for line in lines])
    ratio = np.log1p(lengths / np.array([max(line.tags, 1) for line in lines]))
    density = _smooth(ratio)
    border = _threshold(density)
    dense = density >= border
    held = np.bincount(at_region[dense], lengths[dense], len(names)).tolist()
    last = list(range(len(names)))
    for region in range(len(names) - 1, 0, -1):
        held[parents[region]] += held[region]
        last[parents[region]] = max(last[parents[region]], last[region])

    def within(region: int) -> np.ndarray:
        return (at_region >= region) & (at_region <= last[region])

    holding = [region for region, length in enumerate(held) if length > 0.5 * held[0]]
    article = next((region for region in holding if names[region] in ("article", "main")), None)
    if article is not None:
        return [lines[k] for k in np.flatnonzero(within(article))]

    # Next to the region with most of the text, short lines and links are dense by their neighbours only.
    core = max(holding)
    in_core = within(core)
    links = np.array([line.links for line in lines])
    at = np.flatnonzero(dense & (((ratio >= border) & ~links) | in_core))
    groups = np.split(at, np.flatnonzero(np.diff(at) > GAP) + 1)
    sizes = [lengths[group].sum() for group in groups]
    text = [k for group, size in zip(groups, sizes) if size >= OUTLYING * max(sizes) for k in group]
    for k in range(text[0] - 1, max(text[0] - 1 - GAP, -1), -1):
        if lines[k].links:
            break
        if lines[k].heading:
            text.append(k)
    first, final = at_region[text].min(), at_region[text].max()
    whole = core
    while first < whole or final > last[whole]:
        whole = parents[whole]
    # Links stay in the parts of the whole that have text.
    part = list(range(len(names)))
    for region in range(whole + 1, last[whole] + 1):
        if parents[region] != whole:
            part[region] = part[parents[region]]
    parts = np.array(part)[at_region]
    with_text = np.isin(parts, np.setdiff1d(parts[text], [whole]))
    return [lines[k] for k in np.flatnonzero(within(whole) & (~links | in_core | with_text))]


def main_text(html: str | None) -> str:
    """The page's main text: lines of the content region in page order, joined by one space."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines()
    if not lines:
        return ""
    return " ".join(line.text for line in _content(lines, parser.names, parser.parents))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every row of ``pages``.

    ``text`` is empty for a null, empty or text-free page. Character references are decoded and
    white space within a block is one space. Other columns are ignored, repeated rows stay
    repeated, and an empty table gives an empty result.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    types = {field.name: field.dataType.simpleString() for field in pages.schema}
    schema = f"page_id {types['page_id']}, url string, text string"
    texts = pages.select("page_id", "url", "html").mapInPandas(extract, schema)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, source_dir, "pages", "page_id", "url", "html"))
