"""The main text of web pages, chosen among DOM nodes by gradient-boosted trees.

A page becomes a tree of block elements with its runs of text as leaves.  The
trees score each node by its text and link density, attribute words, depth and
place among its siblings.  Decoding then picks the likeliest set of nodes in
which everything below a chosen node is chosen too.

The training labels come from pages that mark their article themselves
(``article`` or ``main``).  While learning, side parts with prose of their own
are added to these pages, and some clues are hidden on some pages, so that the
trees learn to use every clue and also serve pages without telling tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilflow.llm.boosting import BoostedTrees
from veilflow.sources.tables import read_table

# Pages to learn from at most.
TRAINING_PAGES = 3_000
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = "script|style|title|noscript|template|textarea|select|button|svg|math|iframe|object|audio|video|canvas"
# An element that starts inside an open one of these closes it.
CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
             "option": "option"}
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main nav ol p pre section table ul".split())
ARTICLE_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav footer header aside form menu dialog fieldset".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb byline comment comments consent cookie cookies disqus footer "
    "form header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply search share sharing sidebar signup social sponsor sponsored subscribe tags "
    "toolbar widget".split())
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*+(?<=/)>"""
    rf"|<({SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    """A block element, or a run of text (``tag`` is empty)."""

    tag: str
    parent: int
    depth: int
    good: int = 0  # telling attribute words of the node and its ancestors
    bad: int = 0
    text: str = ""
    chars: int = 0
    linked: int = 0
    blocks: int = 0
    children: list[int] = field(default_factory=list)
    place: int = 0  # among the children of its parent


def parse(html: str | None) -> list[Node]:
    """The nodes of a page in page order, parents first; node 0 is the page."""
    html, nodes, open_nodes = html or "", [Node("", -1, 0)], [0]
    run, linked, in_link, at = [], 0, False, 0

    def end_run() -> None:
        nonlocal run, linked
        text = " ".join(unescape("".join(run)).split())
        if text:
            parent = open_nodes[-1]
            above = nodes[parent]
            nodes.append(Node("", parent, above.depth + 1, above.good, above.bad, text, len(text), linked, 1,
                              place=len(above.children)))
            above.children.append(len(nodes) - 1)
        run, linked = [], 0

    for token in TOKEN.finditer(html):
        if token.start() > at:
            run.append(html[at:token.start()])
            linked += (token.start() - at) * in_link
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            run.append(" ")
        if tag in INLINE or tag == "br":
            continue
        end_run()
        if closing:
            for k in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[k]].tag == tag:
                    del open_nodes[k:]
                    break
            continue
        if tag in VOID:
            continue
        top = nodes[open_nodes[-1]].tag
        if top in CLOSED_BY.get(tag, "").split() or top == "p" and tag in CLOSES_P:
            open_nodes.pop()
        parent = open_nodes[-1]
        above = nodes[parent]
        words = {w for value in ATTRIBUTE.findall(attributes) for w in re.findall("[a-z]+", value.lower())}
        nodes.append(Node(tag, parent, above.depth + 1, above.good + len(words & ARTICLE_WORDS),
                          above.bad + len(words & SIDE_WORDS), place=len(above.children)))
        above.children.append(len(nodes) - 1)
        open_nodes.append(len(nodes) - 1)
    run.append(html[at:])
    end_run()
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.chars, above.linked, above.blocks = (
            above.chars + node.chars, above.linked + node.linked, above.blocks + node.blocks)
    return nodes


def features(nodes: list[Node]) -> list[list[float]]:
    """One row of numbers per node; the first N_NAMES come from the names of tags and attributes."""
    total, rows, telling = max(1, nodes[0].chars), [], [(0, 0)]
    for i, node in enumerate(nodes):
        above = nodes[max(0, node.parent)]
        if i:
            article, side = telling[node.parent]
            telling.append((article + (node.tag in ARTICLE_TAGS), side + (node.tag in SIDE_TAGS)))
        rows.append([
            *telling[i], node.good, node.bad, np.log1p(node.chars), node.chars / total, node.chars / max(1, above.chars), node.linked / max(1, node.chars),
            node.chars / max(1, node.blocks), node.blocks, node.depth, len(node.children), len(above.children), node.place,
            above.linked / max(1, above.chars), node.tag in ("li", "td"), above.tag in ("li", "td"), above.tag == "p"])
    return rows


N_NAMES = 4


def with_side_parts(html: str, number: int) -> str:
    """The page with two more parts that aren't its main text, one of them inside the article."""
    prose = " ".join(re.sub(r"<[^>]*>", " ", html[len(html) // 3:][:1500]).split())
    word = sorted(SIDE_WORDS)[number % len(SIDE_WORDS)]
    tag = sorted(SIDE_TAGS)[number % len(SIDE_TAGS)]
    html = re.sub(r"(</(?:article|main)>)", lambda m: (
        f'<section class="{word}"><p>{prose[:150]}</p><p>{prose[150:150 + 97 * (number % 9)]}</p></section>{m[1]}'),
        html, count=1, flags=re.I)
    part = f"<{tag}><p>{prose[-60 * (1 + number % 7):]}</p></{tag}>"
    return html + part if number % 2 else re.sub("(<body[^>]*>)", lambda m: m[1] + part, html, count=1, flags=re.I)


def marked_article(nodes: list[Node]) -> list[bool] | None:
    """Whether each node lies in the part the page marks as its article; None if it marks none."""
    inside = [False]
    for node in nodes[1:]:
        side = node.tag in SIDE_TAGS or node.bad > nodes[node.parent].bad
        inside.append((inside[node.parent] or node.tag in ARTICLE_TAGS) and not side)
    for i in range(len(nodes) - 1, 0, -1):  # a node with foreign parts isn't all article
        if not inside[i] and nodes[i].chars:
            inside[nodes[i].parent] = False
    return inside if any(inside) else None


def chosen_text(nodes: list[Node], odds: np.ndarray) -> str:
    """The text of the likeliest choice of nodes in which all nodes below a chosen one are chosen."""
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)  # log chances of each node alone
    whole, part = yes.tolist(), no.tolist()  # best totals below a node if it is chosen, and if it isn't
    for i in range(len(nodes) - 1, 0, -1):
        above = nodes[i].parent
        whole[above] += whole[i]
        part[above] += max(whole[i], part[i])
    chosen, texts = [whole[0] > part[0]], []
    for i, node in enumerate(nodes[1:], 1):
        chosen.append(chosen[node.parent] or whole[i] > part[i])
        if chosen[i] and node.text:
            texts.append(node.text)
    return " ".join(texts)


def fit_extractor(pages: DataFrame, max_pages: int = TRAINING_PAGES, seed: int = 11) -> BoostedTrees:
    """Trees trained on the nodes of at most about ``max_pages`` pages that mark their article.

    The pages are chosen by a hash of their page_id, so that copies of a page
    aren't chosen all together; all others have no part in the training.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for i, html in enumerate(batch.column("html").to_pylist()):
                nodes = parse(with_side_parts(html, i) if i % 4 else html)
                if (inside := marked_article(nodes)) is not None:
                    shown = np.array(features(nodes), float)
                    if i % 4 == 1:
                        shown[:, :2 if i % 8 == 1 else N_NAMES] = 0
                    elif i % 4 == 2:
                        shown[:, N_NAMES:] = 0
                    rows += shown.tolist()
                    labels += inside
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.bool_())],
                                             ["features", "label"])

    pages = pages.select("page_id", F.col("html").cast("string")).filter("html is not null")
    share = min(1.0, max_pages / max(1, pages.count()))
    mixed = F.pmod(F.xxhash64("page_id", F.lit(seed)), F.lit(1_000_000))
    found = pages.filter(mixed < int(share * 1_000_000)).mapInArrow(learn, "features array<double>, label boolean")
    found = found.toArrow()
    width = len(features([Node("", -1, 0)])[0])
    rows = np.asarray(found.column("features").combine_chunks().flatten()).reshape(-1, width)
    return BoostedTrees().fit(rows, np.asarray(found.column("label")).astype(float))


def extract_text(pages: DataFrame, model: BoostedTrees, into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html``; empty if the page has none or is null.

    White space within a block becomes one space, and blocks are joined by one
    space.  A column already called ``into`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for at in range(0, batch.num_rows, 200):
                parsed = [parse(html.as_py()) for html in batch.column("html")[at:at + 200]]
                odds = shared.value.predict(np.array([row for nodes in parsed for row in features(nodes)], float))
                cuts = np.cumsum([len(nodes) for nodes in parsed])[:-1]
                texts += map(chosen_text, parsed, np.split(odds, cuts))
            yield batch.set_column(batch.schema.get_field_index(into), into, pa.array(texts, pa.string()))

    blank = pages.withColumn(into, F.lit(None).cast("string"))
    return blank.mapInArrow(add, blank.schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, fit_extractor(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
