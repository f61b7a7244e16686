"""Extract the main text of web pages with boosted trees over the nodes of the page.

Every block element gets features of its tag, its class and id, its text and link
density, its depth and its siblings. Boosted trees say how likely the element belongs to
the article. Decoding then picks the most likely choice for the page as a whole in which
nothing inside a rejected element is kept.

The trees are fitted on pages laid out here from words of the given ones, because
crawled pages come without labels. The layouts vary in tags, class names and order, so
neither alone decides. At most ``SAMPLE_PAGES`` pages lend their words.

Scripts, styles, comments, forms and other unseen elements never hold main text, but a form
may be wrapped around a whole page. Text that stands in no element is judged like one. Null and
empty pages give an empty text; markup that is cut off or not closed is read as far as it goes.
"""

from __future__ import annotations

import html
import math
import random
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.sources.tables import read_table

SAMPLE_PAGES = 200
TRAINING_PAGES = 300

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = set(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
NEVER_MAIN = {"form", "button", "fieldset", "dialog", "menu"}
# A form around one of these is a wrapper of the page: only its own controls and labels go.
CONTENT = {"article", "main", "h1"}
LOOSE = "text"  # the tag of text that stands in no element
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
CLOSED_BY_SAME = {"li", "dd", "dt", "td", "th", "tr", "p"}

# Words in class names and ids, by what they usually mark.
MARKS = {
    "main": "article body content entry main post story text",
    "menu": "breadcrumb header masthead menu nav navbar navigation top toolbar",
    "side": "aside footer related sidebar side share social tags widget bottom",
    "notice": "ad ads advert advertisement banner consent cookie gdpr modal newsletter notice popup promo promoted sponsor sponsored subscribe",
    "reader": "comment comments discussion disqus replies reply respond review reviews",
}
MARK_OF = {word: kind for kind, words in MARKS.items() for word in words.split()}
TAGS = ["article", "main", "section", "div", "p", "nav", "header", "footer", "aside", "ul", "li"]


@dataclass
class Node:
    tag: str
    marks: frozenset[str]
    parent: int
    depth: int
    blocks: list[tuple[int, str]] = field(default_factory=list)  # own text with its place in the page
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked: int = 0
    elements: int = 1


def _marks(attributes: str) -> frozenset[str]:
    if not attributes or "=" not in attributes:
        return frozenset()
    words = (w.lower() for groups in ATTRIBUTE.findall(attributes) for value in groups for w in TOKEN.findall(value))
    return frozenset(MARK_OF[w] for w in words if w in MARK_OF)


def parse(page: str) -> list[Node]:
    """The block elements of a page in document order, the first being the page itself."""
    nodes = [Node("body", frozenset(), -1, 0)]
    at, links, place, run, linked = 0, 0, 0, [], 0

    def flush() -> None:
        nonlocal place, run, linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            node = nodes[at]
            if at == 0:  # loose text is judged like an element of its own
                node = Node(LOOSE, frozenset(), 0, 1)
                nodes[0].children.append(len(nodes))
                nodes.append(node)
            node.blocks.append((place, text))
            node.chars += len(text)
            node.linked += linked
            place += 1
        run, linked = [], 0

    position = 0
    for found in MARKUP.finditer(page):
        text = page[position : found.start()]
        position = found.end()
        if text:
            run.append(text)
            linked += len(text) * links
        tag = found[3]
        if not tag:
            continue
        tag, closing = tag.lower(), bool(found[2])
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            run.append(" ")
        if tag not in BLOCKS or tag == "body":
            continue
        flush()
        if closing:
            above = at
            while above > 0 and nodes[above].tag != tag:
                above = nodes[above].parent
            if above > 0:
                at, links = nodes[above].parent, 0
            continue
        if nodes[at].tag == "p" or (tag in CLOSED_BY_SAME and nodes[at].tag == tag):
            at = nodes[at].parent
        if tag in VOID:
            continue
        nodes.append(Node(tag, _marks(found[4]), at, nodes[at].depth + 1))
        nodes[at].children.append(len(nodes) - 1)
        at = len(nodes) - 1
    run.append(page[position:])
    flush()
    for node in reversed(nodes[1:]):
        above = nodes[node.parent]
        above.chars += node.chars
        above.linked += node.linked
        above.elements += node.elements
    return nodes


def _role(node: Node) -> int:
    """1 if tag, class or id speak for the article, -1 if they speak against it, 0 if they say nothing."""
    if node.tag in ("nav", "header", "footer", "aside") or node.marks - {"main"}:
        return -1
    return int(node.tag in ("article", "main") or "main" in node.marks)


def features(nodes: list[Node]) -> np.ndarray:
    """One row for each node but the page itself."""
    rows, inherited = [], [frozenset()] * len(nodes)
    role = [0] * len(nodes)  # of the nearest node upwards that has one
    total, before = max(nodes[0].chars, 1), 0
    for i, node in enumerate(nodes[1:], 1):
        above = nodes[node.parent]
        inherited[i] = inherited[node.parent] | above.marks | {above.tag}
        role[i] = _role(node) or role[node.parent]
        siblings = above.children
        rows.append(
            [node.tag == t for t in TAGS]
            + [m in node.marks for m in MARKS]
            + [m in inherited[i] for m in MARKS]
            + [t in inherited[i] for t in ("article", "main", "nav", "header", "footer", "aside")]
            + [
                role[i],
                node.depth,
                math.log1p(node.chars),
                node.linked / max(node.chars, 1),
                node.chars / node.elements,
                node.chars / total,
                before / total,
                len(siblings),
                sum(nodes[s].tag == node.tag for s in siblings[:50]) / min(len(siblings), 50),
                node.chars / max(above.chars, 1),
            ]
        )
        before += sum(len(t) for _, t in node.blocks)
    return np.array(rows, float).reshape(-1, len(TAGS) + 2 * len(MARKS) + 16)


@dataclass
class Trees:
    """Boosted trees as arrays: feature (-1 in leaves), threshold or value, right child; left children follow their parent."""

    trees: list[tuple[float, np.ndarray, np.ndarray, np.ndarray]]

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for weight, feature, value, right in self.trees:
            node, rows = np.zeros(len(x), int), np.arange(len(x))
            while (inner := feature[node] >= 0).any():
                left = x[rows, feature[node]] <= value[node]
                node = np.where(inner, np.where(left, node + 1, right[node]), node)
            total += weight * value[node]
        return total


def _read_trees(description: str) -> Trees:
    """The trees from the text that a fitted model prints about itself."""
    trees = []
    for part in re.split(r"\n\s*Tree \d+ ", description)[1:]:
        feature, value, right, open_nodes = [], [], [], []
        for line in part.splitlines()[1:]:
            if split := re.match(r"\s*If \(feature (\d+) <= (\S+)\)", line):
                open_nodes.append(len(feature))
                feature.append(int(split[1]))
                value.append(float(split[2]))
                right.append(0)
            elif "Else" in line:
                right[open_nodes.pop()] = len(feature)
            elif leaf := re.match(r"\s*Predict: (\S+)", line):
                feature.append(-1)
                value.append(float(leaf[1]))
                right.append(0)
        weight = float(re.match(r"\(weight (\S+)\)", part)[1])
        trees.append((weight, np.array(feature), np.array(value), np.array(right)))
    return Trees(trees)


class Layouts:
    """Pages laid out at random, with a mark at the start of each text that belongs to the article."""

    MAIN = "\ue000"

    def __init__(self, words: list[str], seed: int) -> None:
        self.words, self.random = words or ["word"], random.Random(seed)

    def text(self, low: int, high: int) -> str:
        return html.escape(" ".join(self.random.choices(self.words, k=self.random.randint(low, high))))

    def element(self, tag: str, kind: str, inside: str) -> str:
        """The tag, or a plain one; a telling class, or none. At least one of them tells."""
        how = self.random.random()
        name = self.random.choice(MARKS[kind].split())
        if how < 0.4:
            return f"<{tag}>{inside}</{tag}>"
        tag = tag if how < 0.6 else "div"
        return f'<{tag} {self.random.choice(["class", "id"])}="{name}">{inside}</{tag}>'

    def links(self) -> str:
        items = [f'<a href="#">{self.text(1, 4)}</a>' for _ in range(self.random.randint(3, 12))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.random.random() < 0.7 else " ".join(items)

    def extra(self) -> str:
        """Something that is not the article."""
        r = self.random
        paragraphs = "".join(f"<p>{self.text(2, 60)}</p>" for _ in range(r.randint(1, 4)))
        return r.choice(
            [
                lambda: self.element("nav", "menu", self.links()),
                lambda: self.element("aside", "side", r.choice([self.links(), f"<h3>{self.text(1, 4)}</h3>{paragraphs}"])),
                lambda: f'<div class="{r.choice(MARKS["notice"].split())}">{r.choice([self.text(3, 40), paragraphs])}</div>',
                lambda: f'<{r.choice(["div", "section"])} class="{r.choice(MARKS["reader"].split())}">{paragraphs}</div>',
            ]
        )()

    def page(self) -> str:
        r = self.random
        parts = [f"<h1>{self.MAIN}{self.text(3, 12)}</h1>"]
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.1:
                parts.append("<ul>" + "".join(f"<li>{self.MAIN}{self.text(1, 20)}</li>" for _ in range(r.randint(2, 6))) + "</ul>")
            elif kind < 0.2:
                parts.append(self.extra())
            else:
                parts.append(f"<{(tag := r.choice(['p', 'p', 'p', 'blockquote', 'h2']))}>{self.MAIN}{self.text(1, 150)}</{tag}>")
        if r.random() < 0.1:  # a plain page without an element around its article
            return "".join(f"{self.MAIN}{self.text(20, 150)}<hr>" if r.random() < 0.3 else part for part in parts)
        head = self.element("header", "menu", r.choice([f"<p>{self.text(1, 6)}</p>", self.links()])) if r.random() < 0.6 else ""
        before = "".join(self.extra() for _ in range(r.randint(0, 3)))
        after = "".join(self.extra() for _ in range(r.randint(0, 3)))
        foot = self.element("footer", "side", self.text(2, 30)) if r.random() < 0.8 else ""
        body = before + self.element(r.choice(["article", "main"]), "main", "".join(parts)) + after
        page = head + (f"<div>{body}</div>" if r.random() < 0.4 else body) + foot
        loose = " ".join(f'<a href="#">{self.text(1, 3)}</a>' for _ in range(r.randint(2, 8)))
        return (loose if r.random() < 0.15 else "") + page + (self.text(2, 12) if r.random() < 0.15 else "")


def _labelled(layouts: Layouts) -> list[tuple[list[float], float]]:
    rows = []
    for _ in range(TRAINING_PAGES):
        nodes = parse(layouts.page())
        main = [any(t.startswith(layouts.MAIN) for _, t in n.blocks) for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            main[nodes[i].parent] |= main[i]
        rows += [(x.tolist(), float(y)) for x, y in zip(features(nodes), main[1:])]
    return rows


def train(pages: DataFrame, page: str = "html", seed: int = 7) -> Trees:
    """Fit the trees on layouts filled with words of at most ``SAMPLE_PAGES`` of the given pages."""
    sample = pages.select(F.col(page).alias("html")).where("html is not null").orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES).collect()
    words = [w for r in sample for n in parse(r.html) for _, t in n.blocks for w in t.split()]
    rows = pages.sparkSession.createDataFrame(_labelled(Layouts(words, seed)), "x array<double>, label double").coalesce(1)
    model = GBTClassifier(featuresCol="features", maxIter=15, maxDepth=4, stepSize=0.3, seed=seed).fit(
        rows.select(array_to_vector("x").alias("features"), "label").cache()
    )
    return _read_trees(model.toDebugString)


def decode(nodes: list[Node], margins: np.ndarray) -> str:
    """The text of the most likely set of nodes in which no kept node has a rejected one above it."""
    main = -np.logaddexp(0, -2 * margins)
    other = -np.logaddexp(0, 2 * margins)
    keep, drop = np.append(0.0, main), np.append(-np.inf, other)
    holds = [node.tag in CONTENT for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        holds[nodes[i].parent] |= holds[i]
        if nodes[i].tag in NEVER_MAIN and not (nodes[i].tag == "form" and holds[i]):
            keep[i] = -np.inf
        above = nodes[i].parent
        keep[above] += max(keep[i], drop[i])
        drop[above] += drop[i]
    kept, blocks = [True] * len(nodes), []
    for i, node in enumerate(nodes):
        kept[i] = i == 0 or (kept[node.parent] and keep[i] > drop[i])
        if kept[i] and node.tag != "form":
            blocks += node.blocks
    return "\n\n".join(text for _, text in sorted(blocks))


def main_text(trees: Trees, page: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = []
        for at in range(0, len(pages), 200):
            parsed = [parse(p or "") for p in pages[at : at + 200]]
            x = [features(nodes) for nodes in parsed]
            margins = trees.margin(np.concatenate(x))
            ends = np.cumsum([len(f) for f in x])
            texts += [decode(nodes, m) for nodes, m in zip(parsed, np.split(margins, ends[:-1]))]
        return pd.Series(texts, dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(train(pages), F.col("html")).alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
