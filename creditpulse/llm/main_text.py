"""Main text of web pages by minimum-cut labelling.

A page is a graph: its text blocks and the elements around them. A classifier
gives each block a cost for being called content and one for being called
boilerplate; neighbours in the page and in the element tree pay for being called
differently. The minimum cut of this graph is the cheapest labelling of all
blocks together.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never shown as running text.
UNSEEN = frozenset("script style noscript template head title svg iframe object canvas textarea select button".split())
#: Elements that format text inside a block and don't end it.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter q s samp small
span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())
#: Words in class, id and role that name parts around an article, and the article itself.
BOILERPLATE_WORDS = frozenset("""
ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
cookie cookies copyright disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
notification pagination popup promo promotion recommended related reply respond search share sharing sidebar signup
social sponsor sponsored subscribe subscription toolbar widget
""".split())
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
#: Those that name parts whose entries can be articles themselves: comments, and pointers to other pages.
ENTRY_WORDS = frozenset("""
ad ads advert advertisement advertising comment comments disqus promo promotion recommended related reply respond sponsor
sponsored
""".split())

HINT_COST = 6.0
SMOOTHNESS = 1.0
UNIT = 1000
TRAINING_PAGES = 1000
FEATURES = 8


class _Blocks(HTMLParser):
    """Collects text blocks with the element they stand in, and the tree of elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.hints = [-1], [0]
        self.said: list[tuple[str, str, set[str]]] = [("", "", set())]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.links = 0
        self.texts: list[str] = []
        self.elements: list[int] = []
        self.features: list[list[float]] = []
        self.parts: list[str] = []
        self.linked = 0

    @staticmethod
    def _says(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, str, set[str]]:
        """The tag; whether the element is the ``main`` part, an ``article`` or its ``body``; the words that name it."""
        kind, words = tag if tag in CONTENT_TAGS else "", set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower()))
                if name == "role" and value.strip().lower() in CONTENT_TAGS:
                    kind = value.strip().lower()
            elif name == "itemprop" and value and "articlebody" in value.lower().split():
                kind = kind or "body"
        return tag, kind, words - BOILERPLATE_WORDS if tag in ("html", "body") else words

    def _hints(self, wrapped: set[int]) -> list[int]:
        """1 where an element says it holds the article, -1 where it says it does not, else its parent's hint.

        The ``wrapped`` elements hold it whatever stands around them.
        """
        hints = [0]
        for i, (tag, kind, words) in enumerate(self.said[1:], 1):
            around = hints[self.parents[i]]
            if i in wrapped:
                hints.append(1)
            elif words & BOILERPLATE_WORDS or tag in BOILERPLATE_TAGS and not (tag == "header" and around > 0):
                hints.append(-1)
            else:
                hints.append(1 if around >= 0 and (kind or words & CONTENT_WORDS) else around)
        return hints

    def _wrapped(self, named: bool) -> set[int]:
        """Elements that hold the article though a class or id word around them, like ``has-sidebar``, says otherwise.

        The main part and an article's body always do. Of the articles (those in the main part, if there is one) it is
        those with the fewest such words around them; others are teasers in a real sidebar. Comments and related pages
        count only where nothing else is ``named`` as content.
        """
        marks: list[tuple[int, int] | None] = [(0, 0)]
        in_main, found, articles = [False], set(), []
        for i, (tag, kind, words) in enumerate(self.said[1:], 1):
            around = marks[self.parents[i]]
            in_main.append(in_main[self.parents[i]] or kind == "main")
            if around is None or tag in BOILERPLATE_TAGS:
                marks.append(None)
                continue
            marks.append((0, 0) if kind == "main" else (around[0] + bool(words & ENTRY_WORDS),
                                                        around[1] + bool(words & BOILERPLATE_WORDS)))
            if kind == "article":
                articles.append(i)
            elif kind == "main" or kind and not marks[i][0]:
                found.add(i)
        if any(in_main):
            articles = [i for i in articles if in_main[i]]
        least = min((marks[i] for i in articles), default=(0, 0))
        if least[1] and not (least[0] and (named or found)):
            found.update(i for i in articles if marks[i] == least)
        return found

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def _end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            tag, element, _ = self.open[-1]
            share = min(1.0, self.linked / len(text))
            words = text.count(" ") + 1
            self.texts.append(text)
            self.elements.append(element)
            self.features.append([1.0, np.log1p(words) / 4, share, float(text[-1] in ".!?:\"”»…"), float(tag == "li"),
                                  float(tag[:1] == "h" and tag[1:].isdigit()), float(tag == "p"),
                                  min(5, text.count(",") + text.count(". ")) / 5])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag == "a":
            self.links += 1
        if tag in VOID or tag in INLINE and not attrs and tag != "span" or tag == "a":
            return
        if tag in ("p", "li", "body") and self.open[-1][0] in ("p", "li" if tag == "li" else "p", "head"):
            self.open.pop()
        self.parents.append(self.open[-1][1])
        self.said.append(self._says(tag, attrs))
        self.open.append((tag, len(self.said) - 1, self.open[-1][2] or tag in UNSEEN))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag == "a":
            self.links = max(0, self.links - 1)
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag not in INLINE or i == len(self.open) - 1:
                    del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        self.hints = self._hints(set())
        if any(kind and hint < 0 for (_, kind, _), hint in zip(self.said, self.hints, strict=True)):
            self.hints = self._hints(self._wrapped(max(self.hints) > 0))


def read_blocks(html: str) -> _Blocks:
    """Parse a page, however broken its markup is."""
    page = _Blocks()
    page.feed(html)
    page.close()
    return page


def source_side(balance: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    ``balance`` is each node's capacity from the source (positive) or to the sink
    (negative); ``edges`` join two nodes with the same capacity both ways.
    Shortest augmenting paths, a level graph at a time.
    """
    n = len(balance)
    source, sink = n, n + 1
    to, room, arcs = [], [], [[] for _ in range(n + 2)]

    ends = [(source, i, c, 0) if c > 0 else (i, sink, -c, 0) for i, c in enumerate(balance) if c]
    for a, b, forth, back in ends + [(a, b, capacity, capacity) for a, b, capacity in edges]:
        arcs[a].append(len(to))
        arcs[b].append(len(to) + 1)
        to += (b, a)
        room += (forth, back)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in arcs[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                a = to[path[full] ^ 1]
                del path[full:]
            elif tried[a] < len(arcs[a]):
                e = arcs[a][tried[a]]
                if room[e] and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def extract(html: str, weights: np.ndarray) -> str:
    """Main text of a page: its content blocks in page order, joined by a space."""
    page = read_blocks(html)
    if not page.texts:
        return ""
    n = len(page.texts)
    odds = np.array(page.features) @ weights + HINT_COST * np.array([page.hints[e] for e in page.elements])
    used, stack = set(), list(page.elements)
    while stack:
        if (element := stack.pop()) not in used:
            used.add(element)
            if element:
                stack.append(page.parents[element])
    place = {element: n + i for i, element in enumerate(sorted(used))}
    weight = round(SMOOTHNESS * UNIT)
    edges = [(i, i + 1, weight // 2) for i in range(n - 1) if page.elements[i] == page.elements[i + 1]
             or page.parents[page.elements[i]] == page.parents[page.elements[i + 1]]]
    edges += [(i, place[element], weight) for i, element in enumerate(page.elements)]
    edges += [(at, place[page.parents[element]], weight // 4) for element, at in place.items() if element]
    content = source_side(np.rint(odds * UNIT).astype(int).tolist() + [0] * len(place), edges)
    return " ".join(text for text, keep in zip(page.texts, content, strict=False) if keep)


def fit_weights(pages: list[str], steps: int = 300) -> np.ndarray:
    """Logistic weights of the block features, learned from the blocks whose elements say what they are."""
    rows, labels = [np.zeros((0, FEATURES))], []
    for html in pages:
        page = read_blocks(html)
        known = [i for i, e in enumerate(page.elements) if page.hints[e]]
        rows.append(np.array([page.features[i] for i in known]).reshape(-1, FEATURES))
        labels += [page.hints[page.elements[i]] > 0 for i in known]
    x, y, weights = np.concatenate(rows), np.array(labels, dtype=float), np.zeros(FEATURES)
    for _ in range(steps if 0 < y.sum() < len(y) else 0):
        share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        weights -= 2.0 * (x.T @ (share * (1 / (1 + np.exp(-x @ weights)) - y)) + 0.002 * weights)
    return weights


def main_text(html: Column, weights: np.ndarray) -> Column:
    """Main text of each whole page; empty for a null page or one without content."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: extract(page, weights)).astype(object)

    return text(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, tables_dir: str, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every page. The block classifier is fitted on at most ``training_pages`` pages, chosen by hash."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    picked = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(training_pages).distinct()
    sample = pages.join(F.broadcast(picked), "page_id").select(F.coalesce("html", F.lit("")).alias("html"))
    weights = fit_weights([r["html"] for r in sample.orderBy(F.xxhash64("html")).limit(training_pages).collect()])
    return pages.select("page_id", "url", main_text(F.col("html"), weights).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
