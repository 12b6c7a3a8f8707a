"""Extract the main text of web pages with a graphical model over the page tree.

Every element is content, clutter (menus, adverts, comments) or a frame around
the content.  What an element looks like (tag, class and id words, share of
link text, length) speaks for one of them; so does the state of its parent.
On a tree, messages sent once upward and once downward
give the exact probability of each element.  All potentials are learnt from
labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.labelled_pages import LABELLED_PAGES

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img br ruby rb rt rp".split()
)
# Their text is never shown as part of the page.
HIDDEN = frozenset("script style head title noscript template iframe object svg canvas select textarea button".split())
# All that a head can hold; anything else ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
# An element of the key closes an open one of the values, up to the nearest container.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
MAIN = frozenset(["article", "main"])
# Words in class, id or role that name something beside the text, wherever it stands.
BESIDE = frozenset("ad advert advertisement adverts ads comment comments promo related sponsored share social newsletter".split())
ASIDE = frozenset("nav aside footer header form dialog menu".split())


@dataclass
class Node:
    """An element with its place in the tree, and the blocks of text directly in it.

    beside says whether it or an element around it is named as something beside the text.
    """

    tag: str
    attributes: dict[str, str]
    parent: int
    letters: int = 0
    link_letters: int = 0
    titled: bool = False
    beside: bool = False
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)


@dataclass
class _Hidden:
    """An open element without shown text: how many elements are open around it, and the text found in it."""

    tag: str
    depth: int
    block: int
    texts: list[tuple[int, int, str, bool]] = field(default_factory=list)


class _Tree(HTMLParser):
    """Builds the nodes of a page in document order; unclosed and misplaced tags are forgiven."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", {}, -1)]
        self.open = [0]
        self.hidden: list[_Hidden] = []
        self.links = self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and self.hidden[-1].tag == "head" and tag not in IN_HEAD:
            self.hidden.pop()
        if tag == "body":
            if self.hidden and self.hidden[0].tag == "head":
                self.hidden.clear()
            self._end_hidden(0)
        if tag in HIDDEN:
            self.hidden.append(_Hidden(tag, len(self.open), self.block))
        elif tag == "a":
            self.links += 1
        named = {k: v or "" for k, v in attrs}
        if tag in INLINE or tag in HIDDEN:
            if tag in ("br", "img"):
                self._add(" ", self.open[-1], self.block, False)
            elif tag in INLINE and tag not in VOID and not BESIDE.isdisjoint(_names(named)):
                # An advert within a line is judged by itself.
                self.nodes.append(Node(tag, named, self.open[-1]))
                self.open.append(len(self.nodes) - 1)
            return
        while self.nodes[self.open[-1]].tag in INLINE - {"a", "ins"}:
            self.open.pop()
        self.block += 1
        self.links = 0
        if tag in VOID:
            return
        self._close(CLOSES.get(tag, set()) | {"p"}, stop=True)
        self.nodes.append(Node(tag, named, self.open[-1]))
        self.open.append(len(self.nodes) - 1)

    def _close(self, tags: set[str], stop: bool) -> None:
        """Close the innermost open element of these tags; with stop, only if nothing but its like is in the way."""
        # A start tag closes nothing around the hidden element that it is in.
        least = self.hidden[-1].depth if stop and self.hidden else 1
        for i in range(len(self.open) - 1, least - 1, -1):
            tag = self.nodes[self.open[i]].tag
            if tag in tags:
                del self.open[i:]
                self._end_hidden(i + 1)
                return
            if stop and tag != "p" and tag not in CLOSES:
                return

    def _end_hidden(self, depth: int) -> None:
        """End the hidden elements with so many open around them or more, which lack an end tag.

        Only their first block stays hidden: what follows was not meant to be in them.
        """
        while self.hidden and self.hidden[-1].depth >= depth:
            ended = self.hidden.pop()
            for at, block, data, linked in ended.texts:
                if block > ended.block and self.nodes[at].tag not in ("option", "optgroup"):
                    self._place(at, block, data, linked)

    def close(self) -> None:
        super().close()
        self._end_hidden(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            for i in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[i].tag == tag:
                    del self.open[self.hidden[i].depth :], self.hidden[i:]
                    break
        elif tag in INLINE:
            if tag == "a":
                self.links = max(0, self.links - 1)
            if self.nodes[self.open[-1]].tag == tag:
                self.open.pop()
        else:
            self.block += 1
            self._close({tag}, stop=False)

    def handle_data(self, data: str) -> None:
        if self.hidden and self.hidden[-1].tag == "head" and data.strip():
            self.hidden.pop()
        self._place(self.open[-1], self.block, data, self.links > 0)

    def _place(self, at: int, block: int, data: str, linked: bool) -> None:
        """Add text to an element, or keep it back while a hidden element is open."""
        if self.hidden:
            self.hidden[-1].texts.append((at, block, data, linked))
        else:
            self._add(data, at, block, linked)

    def _add(self, data: str, at: int, block: int, linked: bool) -> None:
        node = self.nodes[at]
        if not node.blocks or node.blocks[-1][0] != block:
            node.blocks.append((block, []))
        node.blocks[-1][1].append(data)
        n = len(data.strip())
        node.letters += n
        node.link_letters += n if linked else 0


def parse(html: str) -> list[Node]:
    """The elements of a page, parents before children."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    for node in reversed(tree.nodes[1:]):
        up = tree.nodes[node.parent]
        up.letters += node.letters
        up.link_letters += node.link_letters
        up.titled |= node.titled or node.tag in ("h1", "main")
    for node in tree.nodes[1:]:
        # A frame around the page's title may be named after what else it holds.
        named = not node.titled and not BESIDE.isdisjoint(_names(node.attributes))
        node.beside = named or tree.nodes[node.parent].beside
    return tree.nodes


def _names(attributes: dict[str, str]) -> list[str]:
    """The words in the names that a page gives an element."""
    names = " ".join(attributes.get(k, "") for k in ("class", "id", "role"))
    return re.findall(r"[a-z]{2,}", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())


def _features(node: Node) -> list[str]:
    words = _names(node.attributes)
    share = node.link_letters / node.letters if node.letters else 0
    return [
        f"tag {node.tag}",
        *(f"name {w.rstrip('s')}" for w in dict.fromkeys(words)),
        f"links {0 if share < 0.2 else 1 if share < 0.6 else 2}",
        f"length {min(4, int(math.log(node.letters + 1, 4)))}",
        f"beside {node.beside}",
    ]


def labels(nodes: list[Node]) -> list[bool]:
    """Whether each element is content: as data-main says, else by article and main elements.

    Comments, adverts and related links are no content, also inside an article or as articles themselves.
    """
    out = [False]
    for node in nodes[1:]:
        mark, inside = node.attributes.get("data-main"), out[node.parent]
        if mark is not None:
            out.append(mark == "yes")
        else:
            out.append(node.tag not in ASIDE and not node.beside and (inside or node.tag in MAIN))
    return out


FRAME, CONTENT, CLUTTER = STATES = (0, 1, 2)


def _states(nodes: list[Node]) -> list[int]:
    is_main = labels(nodes)
    out = [CONTENT if x else CLUTTER for x in is_main]
    for i in range(len(nodes) - 1, 0, -1):
        if out[i] != CLUTTER and out[nodes[i].parent] == CLUTTER:
            out[nodes[i].parent] = FRAME
    return [FRAME, *out[1:]]


@dataclass(frozen=True)
class PageModel:
    """log P(feature | state) for each feature, and log P(child state | parent state)."""

    features: dict[str, tuple[float, ...]]
    child: list[list[float]]


def train(pages: Iterable[str]) -> PageModel:
    """Learn from labelled pages: see labels for how a page is labelled."""
    seen, totals = [Counter() for _ in STATES], [0 for _ in STATES]
    pairs = [[0.5 if t == s or s == FRAME else 0.05 for t in STATES] for s in STATES]
    for html in pages:
        nodes = parse(html)
        states = _states(nodes)
        for node, state in zip(nodes[1:], states[1:]):
            seen[state].update(_features(node))
            totals[state] += 1
            pairs[states[node.parent]][state] += 1
    names = {f for counts in seen for f in counts}
    weights = {f: tuple(math.log((seen[s][f] + 0.5) / (totals[s] + 1)) for s in STATES) for f in names}
    return PageModel(weights, [[math.log(n / sum(row)) for n in row] for row in pairs])


def _log_sum(terms: list[float]) -> float:
    most = max(terms)
    return most + math.log(sum([math.exp(x - most) for x in terms]))


def marginals(nodes: list[Node], model: PageModel) -> list[float]:
    """The probability that each element is content, by sum-product message passing."""
    child, unseen = model.child, (0.0,) * len(STATES)
    below = []
    for node in nodes:
        weights = [model.features.get(f, unseen) for f in _features(node)]
        below.append([sum(w) for w in zip(*weights)])
    below[0] = [0.0, -50.0, -50.0]
    # Upward: what each element and all below it say about its parent.
    up = [unseen] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = tuple(_log_sum([child[s][t] + below[i][t] for t in STATES]) for s in STATES)
        above = below[nodes[i].parent]
        for s in STATES:
            above[s] += up[i][s]
    # Downward: what all the rest of the page says about each element.
    full = [below[0]]
    for i in range(1, len(nodes)):
        rest = [a - b for a, b in zip(full[nodes[i].parent], up[i])]
        full.append([below[i][t] + _log_sum([rest[s] + child[s][t] for s in STATES]) for t in STATES])
    return [math.exp(x[CONTENT] - _log_sum(x)) for x in full]


def main_text(html: str | None, model: PageModel) -> str:
    """The blocks of all content elements in page order, one a line; all text of a page without elements."""
    if not html:
        return ""
    nodes = parse(html)
    if len(nodes) == 1:
        return "\n".join(x for b in nodes[0].blocks if (x := " ".join("".join(b[1]).split())))
    kept = [b for node, p in zip(nodes, marginals(nodes, model)) if p > 0.5 for b in node.blocks]
    lines = (" ".join("".join(parts).split()) for _, parts in sorted(kept, key=lambda b: b[0]))
    return "\n".join(x for x in lines if x)


def train_on(pages: DataFrame, html: str = "html", sample_rows: int = 300) -> PageModel:
    """Learn from the labelled pages of this package and from pages that mark their article themselves.

    Of the latter at most sample_rows are used, the same in every run.
    """
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(F.col(html).alias("html"), F.xxhash64(html).alias("h"))
    chosen = [r.h for r in marked.select("h").distinct().orderBy("h").limit(sample_rows).collect()]
    sample = [r.html for r in marked.where(F.col("h").isin(chosen)).dropDuplicates(["h"]).orderBy("h").collect()] if chosen else []
    # Both kinds weigh about the same, however many pages were found.
    return train([*LABELLED_PAGES * max(1, len(sample) // len(LABELLED_PAGES)), *sample])


def extract_text(spark: SparkSession, html: Column, model: PageModel) -> Column:
    """The main text of each page; empty for a null or empty page, and where nothing is content."""
    shared = spark.sparkContext.broadcast(model)

    def run(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(x, shared.value) for x in batch], dtype=object)

    return F.pandas_udf(run, "string")(html)
