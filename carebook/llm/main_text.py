"""Main text of web pages by a tree-structured graphical model.

The block elements of a page are the nodes of a tree; each is main text or not.
A node has a potential from its tag, the words in its class, id and role, its
length and its share of links; each parent-child pair has one that favours equal
states.  Messages passed up the tree and down again give every node's exact
marginal.  Weights are fitted to labelled pages by maximum likelihood, whose
slope is the labels less those marginals.  In the pages to be read, the text
of the nodes that are more likely main text than not is the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carebook.llm.page_examples import EXAMPLES, TEXTS
from carebook.llm.text_batches import slices, widened

#: Elements that flow within a line, so that they belong to the block around them.
INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
                   # formulas
                   "math menclose mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics").split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template head title textarea select option button iframe object svg canvas audio video datalist annotation annotation-xml".split())
#: Elements that an opening tag of the named kind ends if they are open.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SIBLINGS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_NAMES = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
_SPACE = re.compile(r"\s+")


#: Elements that hold a whole page; their children have a bond of their own strength.
WHOLE = ("page", "html", "body")


class Block:
    """A block element: its features, its parent's number and how much text and link text it holds."""

    __slots__ = ("tag", "parent", "names", "length", "linked", "label")

    def __init__(self, tag: str, parent: int, names: list[str], label: int | None):
        self.tag, self.parent, self.names, self.label = tag, parent, names, label
        self.length = self.linked = 0


class PageTree(HTMLParser):
    """Blocks of a page in document order and its pieces of text with the block each is in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block("page", -1, [], None)]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.places: dict[str, list[int]] = {}
        self.hidden = self.links = 0
        self.feed(html)
        self.close()
        for k in range(len(self.blocks) - 1, 0, -1):
            up = self.blocks[self.blocks[k].parent]
            up.length += self.blocks[k].length
            up.linked += self.blocks[k].linked

    def _end(self, at: int) -> None:
        for tag, _ in reversed(self.open[at:]):
            self.places[tag].pop()
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def _last(self, tags: list[str]) -> int:
        """Place of the innermost open element of the named kinds, 0 if there is none."""
        return max(self.places[t][-1] if self.places.get(t) else 0 for t in tags)

    def _end_open(self, tags: list[str], within: list[str]) -> None:
        at = self._last(tags)
        if at > self._last(within):
            self._end(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end_open(["p"], ["td", "th", "button"])
        if tag in SIBLINGS:
            ends, within = SIBLINGS[tag]
            self._end_open(ends.split(), within.split())
        if tag == "wbr":
            return
        if tag in VOID:
            self.texts.append((self.open[-1][1], " "))
            return
        block = self.open[-1][1]
        if tag not in INLINE:
            values = dict(attrs)
            names = [n.lower() for k in ("class", "id", "role") for n in _NAMES.findall(values.get(k) or "")]
            label = 1 if "data-main" in values else 0 if "data-other" in values else self.blocks[block].label
            self.blocks.append(Block(tag, block, names, label))
            block = len(self.blocks) - 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, block))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        at = self._last([tag])
        if at:
            self._end(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            block = self.open[-1][1]
            self.texts.append((block, data))
            length = len(data.strip())
            self.blocks[block].length += length
            self.blocks[block].linked += length * (self.links > 0)


def features(block: Block) -> list[str]:
    size = 0 if not block.length else 1 + sum(block.length > n for n in (40, 160, 500))
    return ["any", f"<{block.tag}>", f"size {size}", *(f"name {n}" for n in set(block.names)), *(["links"] if 2 * block.linked > block.length else [])]


class MainTextModel:
    """Weights of node features and of the bond between parent and child."""

    def __init__(self, pages: list[str], steps: int = 300, rate: float = 0.3, shrink: float = 0.02):
        trees = [PageTree(p).blocks for p in pages]
        held = [[features(b) for b in t] for t in trees]
        self.number = {n: k for k, n in enumerate(sorted({f for t in held for b in t for f in b}))}
        rows = [[[self.number[f] for f in b] for b in t] for t in held]
        states = [[1 if b.label else 0 for b in t] for t in trees]
        weights, slopes = np.zeros(len(self.number) + 2), np.full(len(self.number) + 2, 1e-6)
        for _ in range(steps):
            self.weights, self.bonds = weights[:-2].tolist(), weights[-2:].tolist()
            slope = -shrink * weights
            for tree, row, state in zip(trees, rows, states, strict=True):
                odds, equal = self.beliefs(tree, row)
                for k, own in enumerate(row):
                    slope[own] += state[k] - 1 / (1 + math.exp(-max(-30.0, min(30.0, odds[k]))))
                    if k:
                        slope[self.kind(tree, k) - 2] += (1 if state[k] == state[tree[k].parent] else -1) - (2 * equal[k] - 1)
            slopes += slope**2
            weights += rate * slope / np.sqrt(slopes)
        self.weights, self.bonds = weights[:-2].tolist(), weights[-2:].tolist()

    @staticmethod
    def kind(blocks: list[Block], k: int) -> int:
        """Which bond ties a block to its parent: 0 if that holds the whole page."""
        return int(blocks[blocks[k].parent].tag not in WHOLE)

    def beliefs(self, blocks: list[Block], rows: list[list[int]]) -> tuple[list[float], list[float]]:
        """Log-odds that each block is main text, and the probability that it is in its parent's state, given the whole tree."""
        pull = [(math.exp(bond), math.exp(-bond)) for bond in self.bonds]

        def message(odds: float, toward: float, away: float) -> float:
            ratio = math.exp(max(-30.0, min(30.0, odds)))
            return math.log((ratio * toward + away) / (ratio * away + toward))

        up = [sum(self.weights[f] for f in row) for row in rows]
        sent, equal = [0.0] * len(blocks), [1.0] * len(blocks)
        for k in range(len(blocks) - 1, 0, -1):
            sent[k] = message(up[k], *pull[self.kind(blocks, k)])
            up[blocks[k].parent] += sent[k]
        for k in range(1, len(blocks)):
            above, (toward, away) = up[blocks[k].parent] - sent[k], pull[self.kind(blocks, k)]
            a, b = (math.exp(max(-30.0, min(30.0, x))) for x in (above, up[k]))
            equal[k] = toward * (a * b + 1) / (toward * (a * b + 1) + away * (a + b))
            up[k] += message(above, toward, away)
        return up, equal

    def marginals(self, blocks: list[Block]) -> list[float]:
        """Log-odds that each block is main text, given the whole tree."""
        return self.beliefs(blocks, [[self.number[f] for f in features(b) if f in self.number] for b in blocks])[0]

    def text(self, html: str) -> str:
        """Main text: white space within a block as one space, blocks joined by one space."""
        tree = PageTree(html)
        odds = self.marginals(tree.blocks)
        parts, last = [], -1
        for block, text in tree.texts:
            if odds[block] > 0:
                parts.append(text if block == last else " " + text)
                last = block
        return _SPACE.sub(" ", "".join(parts)).strip()


def example_pages() -> list[str]:
    """The labelled pages that come with the package."""
    return [re.sub("|".join(TEXTS), lambda m: TEXTS[m[0]], page) for page in EXAMPLES]


def with_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of its column ``html``.

    ``labelled`` are pages to learn from, marked like those in
    :mod:`carebook.llm.page_examples`, which are the default.  A null or empty
    page, or one without main text, has an empty text.  A column ``text`` is
    replaced; every row is read by itself, whatever its other columns hold.
    """
    model = MainTextModel(labelled or example_pages())
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, html in slices(batch, "html"):
                texts = pa.array([model.text(page) for page in html.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in range(part.num_columns)), texts], [*part.schema.names, "text"])

    return pages.mapInArrow(run, widened(pages, "text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the extract under ``root``."""
    return with_main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")) \
        .selectExpr("page_id", "url", "text", "cast(char_length(text) as bigint) n_chars")
