"""The main text of web pages: the article without menus, adverts, comments and the like.

A page becomes a tree of block elements and text runs. Boosted trees give every node the
probability that it holds main text, from its text and link density, the words in its tag
and attributes, its depth and its siblings. Decoding then picks the most probable labelling
in which nothing is kept below a dropped element. The trees learn from pages that are laid
out here in many ways (``page_layouts``), with words of the given pages, so the right labels are
known. Attribute words are hashed, so none has a meaning but what the pages teach.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.page_layouts import MAIN, training_page
from basketflow.llm.trees import Trees
from basketflow.session import reliable_checkpoint
from basketflow.sources.tables import read_table

TRAINING_PAGES, SAMPLE_PAGES = 1200, 50
TOKEN_BUCKETS, NUMBERS = 64, 18
_WIDTH = 3 * NUMBERS + TOKEN_BUCKETS
LONG_RUN = 80
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr img input link meta source track".split())
#: Elements without main text. One that is never closed hides nothing but code.
SILENT = set("script style noscript template title textarea select option button svg iframe object".split())
OPENS_PARAGRAPH_END = {"li": "li", "dt": "dt", "dd": "dd", "tr": "tr", "td": "td", "th": "th"}


@dataclass
class Node:
    """An element with its children, or a text run."""

    words: str
    depth: int
    text: str = ""
    link_chars: int = 0
    children: list[Node] = field(default_factory=list)


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", 0)
        self.open, self.run, self.links, self.run_links = [("", self.root)], [], 0, 0
        # What stands in a silent element waits for its end tag: the open elements and all steps since.
        self.inside, self.held = [], []

    def end_run(self):
        text = " ".join("".join(self.run).split())
        if text:
            parent = self.open[-1][1]
            parent.children.append(Node("", len(self.open), text, min(self.run_links, len(text))))
        self.run, self.run_links = [], 0

    def handle_starttag(self, tag, attrs):
        if self.inside or tag in SILENT:
            if tag not in VOID:
                self.inside.append((tag, len(self.held)))
            self.held.append((self.open_element, tag, attrs))
        else:
            self.open_element(tag, attrs)

    def open_element(self, tag, attrs):
        if tag == "br":
            self.run.append(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        elif tag not in VOID and tag not in SILENT and tag != "head":
            self.end_run()
            self.close_to(OPENS_PARAGRAPH_END.get(tag, "p"), within=tag in OPENS_PARAGRAPH_END)
            words = " ".join([tag, *(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))]).lower()
            node = Node(words, len(self.open))
            self.open[-1][1].children.append(node)
            self.open.append((tag, node))

    def close_to(self, tag, within=False):
        """Closes an element whose end tag may be left out; lists and tables bound the search."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if not within or self.open[i][0] in ("ul", "ol", "dl", "table"):
                return

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.inside:
            at = next((i for i in range(len(self.inside) - 1, -1, -1) if self.inside[i][0] == tag), None)
            if at is not None:
                start = self.inside[at][1]
                del self.inside[at:]
                if tag in SILENT:
                    del self.held[start:]
                else:
                    self.held.append((self.close_element, tag))
                return
            if all(tag != name for name, _ in self.open):
                return
            self.release()
        self.close_element(tag)

    def release(self):
        """Takes up what waits in silent elements that end without an end tag, but for code."""
        if self.inside and self.inside[-1][0] in self.CDATA_CONTENT_ELEMENTS:
            del self.held[self.inside[-1][1] :]
        held, self.inside, self.held = self.held, [], []
        for step, *args in held:
            step(*args)

    def close_element(self, tag):
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self.end_run()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if at:
                del self.open[at:]

    def handle_data(self, data):
        if self.inside:
            self.held.append((self.add_text, data))
        else:
            self.add_text(data)

    def add_text(self, data):
        self.run.append(data)
        self.run_links += len(data) if self.links else 0


@lru_cache(50_000)
def _buckets(words: str) -> tuple[int, ...]:
    """Where the words of a tag and its attributes stand among the features."""
    return tuple({3 * NUMBERS + crc32(w.encode("utf-8", "surrogatepass")) % TOKEN_BUCKETS for w in re.findall(r"[^\W_]+", words)})


def parse(html: str | None) -> list[tuple[Node, int]]:
    """The nodes of a page in page order, each with its parent's position."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.release()
    tree.end_run()
    nodes, stack = [], [(tree.root, -1)]
    while stack:
        node, parent = stack.pop()
        nodes.append((node, parent))
        at = len(nodes) - 1
        stack += [(c, at) for c in reversed(node.children)]
    return nodes


def features(page: list[tuple[Node, int]]) -> np.ndarray:
    """A row per node: sizes and densities of its subtree, its part of the parent and of the
    page, and how it compares with its siblings; the same of its parent and grandparent; and its
    hashed words."""
    n = len(page)
    parent = np.array([max(up, 0) for _, up in page])
    depth = np.array([node.depth for node, _ in page], float)
    size = np.array([len(node.text) for node, _ in page], float)
    # Columns: characters, those in links, nodes, sentence marks, text runs, characters in long runs, main headings.
    total = np.stack([
        size, [node.link_chars for node, _ in page], np.ones(n), [node.text.count(".") + node.text.count(",") for node, _ in page],
        size > 0, np.where(size >= LONG_RUN, size, 0), [node.words.startswith("h1") for node, _ in page],
    ], 1).tolist()
    for i in range(n - 1, 0, -1):
        up = total[page[i][1]]
        for k, value in enumerate(total[i]):
            up[k] += value
    total = np.array(total)
    chars, links, below, marks, runs, long, heads = total.T
    largest, second, place, same, alike = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n), {}
    for i in range(1, n):
        up = parent[i]
        place[i] = same[up]
        same[up] += 1
        second[up] = max(second[up], min(largest[up], chars[i]))
        largest[up] = max(largest[up], chars[i])
        key = up, page[i][0].words
        alike[key] = alike.get(key, 0) + 1
    siblings = same[parent]
    rival = np.where(chars == largest[parent], second[parent], largest[parent])
    out = np.zeros((n, _WIDTH))
    own = np.stack([
        chars, links / (chars + 1), chars / below, marks / (chars + 1), depth, place / np.maximum(siblings, 1), siblings,
        chars / (chars[parent] + 1), chars / (chars[0] + 1), chars / (chars + rival + 1), long / (chars + 1), long / (long[0] + 1),
        runs, heads, [alike.get((up, node.words), 1) for (node, _), up in zip(page, parent)], size > 0,
        long[parent] / (chars[parent] + 1), links[parent] / (chars[parent] + 1),
    ], 1)
    out[:, : 3 * NUMBERS] = np.hstack([own, own[parent], own[parent[parent]]])
    for i, (node, up) in enumerate(page):
        out[i, list(_buckets(node.words or page[up][0].words))] = 1
    return out


def decode(parents: list[int], probability: np.ndarray) -> np.ndarray:
    """The most probable choice of kept nodes in which a kept node's parent is kept."""
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    keep, drop = np.log(p).tolist(), np.log(1 - p).tolist()
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.zeros(len(parents), bool)
    for i, parent in enumerate(parents):
        kept[i] = keep[i] > drop[i] and (parent < 0 or kept[parent])
    return kept


def _labelled(page: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a made-up page's nodes, and which of them hold main text."""
    nodes = parse(page)
    label = np.array([MAIN in node.text for node, _ in nodes], float)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i][1]
        label[up] = max(label[up], label[i])
    return features(parse(page.replace(MAIN, ""))), label


def train_extractor(pages: DataFrame, n_pages: int = TRAINING_PAGES, sample: int = SAMPLE_PAGES, seed: int = 5) -> Trees:
    """Trees trained on ``n_pages`` made-up pages, with words from the first 20,000 characters of
    at most ``sample`` pages."""
    texts = pages.select(F.substring("html", 1, 20_000)).orderBy(F.xxhash64("html")).limit(sample).collect()
    words = sorted({w for (t,) in texts for w in re.findall(r"\w+,?", re.sub("<[^>]*>", " ", t or ""))}) or ["word"]

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                x, y = _labelled(training_page(random.Random(f"{seed} {i}"), words))
                yield pd.DataFrame({"features": list(x), "label": y})

    rows = reliable_checkpoint(pages.sparkSession.range(0, n_pages, 1, 8).mapInPandas(make, "features array<double>, label double"))
    return Trees.fit(rows, iterations=30, depth=5)


def main_text(html: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page."""
    pages = [parse(h) for h in html]
    p = trees.probability(np.concatenate([np.empty((0, _WIDTH)), *map(features, pages)]))
    out, at = [], 0
    for page in pages:
        kept = decode([parent for _, parent in page], p[at : at + len(page)])
        at += len(page)
        out.append(" ".join(node.text for (node, _), k in zip(page, kept) if k and node.text))
    return out


def extract_main_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """The main text of web pages: ``page_id, url, text`` per input row.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by one space. NULL and empty pages, and pages without main text, give
    an empty text. Repeated rows are extracted alike. An empty table gives no rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                part = batch.iloc[i : i + 200]
                yield part[["page_id", "url"]].astype({"page_id": "Int64"}).assign(text=main_text(part["html"].tolist(), trees))

    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return rows.mapInPandas(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages and its length."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
