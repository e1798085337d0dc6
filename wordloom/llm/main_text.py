"""Main text of web pages, by a wrapper induced from the pages of each host.

A page becomes a tree of its blocks, in which repeated paragraphs, list items and the like are
one node. Simple tree matching aligns the trees of a host and merges them into its wrapper, so
that a place of the layout is the same node on every page. Nodes whose text keeps coming back
are template; nodes whose text varies are content. The names of elements settle what a
comparison cannot: menus and notices that differ from page to page, and hosts with few pages.

Trees of the same shape are aligned once. Trees and texts are merged and counted in parts, so
a host may have any share of all pages.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

# Text that stands at one place on this many pages, on average, belongs to the template.
LEAST_REPEATS = 10
# Inside the article, one text must be on this share of its pages.
LEAST_SHARE = 0.9
# The article is the smallest part with this share of a host's text outside the template.
MAIN_SHARE = 0.6
# Deeper elements count as part of the one at this depth.
DEPTH = 60
# Siblings with the same tag and names are one node from this one on.
SIBLINGS = 8
# Parts in which the trees of a host are merged first.
PARTS = 64

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("title base link meta style script noscript template".split())
UNSEEN = set("head script style template noscript iframe object svg math canvas audio video".split())
OUTSIDE = set("nav footer aside form button select textarea dialog menu".split())
# Parts of running text; the article is never one of these alone.
TEXT_PARTS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tr td th pre blockquote figure figcaption".split())
# An opening tag ends an open element of these tags in the same list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = set("ul ol dl table select".split())
# Words in classes, ids and roles that name parts outside the article.
OUTSIDE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo
    cookie cookies footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup
    promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split()
)
COMMENT_WORDS = set("comment comments disqus replies".split())

Tree = list[tuple[int, str]]  # the parent and the label of each node; parents come first, siblings in order


class PageParser(HTMLParser):
    """Collects the blocks of a page, and the tree of the elements that hold them.

    ``blocks`` holds (node, text, letters within links). Labels of nodes that can't hold
    the article start with "!".
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tree: Tree = [(-1, "page")]
        self.nodes: dict[tuple[int, str, int], int] = {}
        self.named: set[int] = set()
        self.blocks: list[tuple[int, str, int]] = []
        # Tag, node and the labels so far below each open element.
        self.open: list[tuple[str, int, Counter]] = [("page", 0, Counter())]
        self.pieces: list[tuple[str, bool]] = []
        self.linked = False
        self.feed(html)
        self.close()
        self.end_block()
        self.tree = [(up, "!" + label if k in self.named else label) for k, (up, label) in enumerate(self.tree)]

    def end_block(self) -> None:
        text = " ".join("".join(piece for piece, _ in self.pieces).split())
        if text and self.open[-1][0] not in UNSEEN:
            self.blocks.append((self.open[-1][1], text, sum(len(piece) for piece, linked in self.pieces if linked)))
        self.pieces = []

    def handle_data(self, data: str) -> None:
        self.pieces.append((data, self.linked))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.linked = self.linked or tag == "a"
        elif tag in ("br", "img"):
            self.handle_data(" ")
        elif tag not in ("html", "body"):
            self.end_block()
            if self.open[-1][0] == "p" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
                self.open.pop()
            for at in range(len(self.open) - 1, 0, -1):
                if tag not in ENDS or self.open[at][0] in LISTS:
                    break
                if self.open[at][0] in ENDS[tag]:
                    del self.open[at:]
                    break
            if tag not in EMPTY:
                self.open.append((tag, self.node(tag, dict(attrs)), Counter()))

    def node(self, tag: str, attrs: dict[str, str | None]) -> int:
        """The node for a new element: its parent's, if the parent is outside the article or very deep."""
        _, parent, before = self.open[-1]
        if self.tree[parent][1][0] == "!" or len(self.open) > DEPTH:
            return parent
        words = set(re.findall("[a-z]+", " ".join(attrs.get(k) or "" for k in ("class", "id", "role")).lower()))
        article = tag in ("article", "main", "h1")
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "")
        outside = hidden or tag in OUTSIDE | UNSEEN or words & COMMENT_WORDS
        outside = outside or tag == "header" and not any(t in ("article", "main") for t, *_ in self.open)
        # Long numbers name a page or an entry, not a place of the layout.
        names = {x for k in ("class", "id") for x in (attrs.get(k) or "").split() if not re.search(r"\d{3}", x)}
        label = "!" * bool(outside) + " ".join([tag, *sorted(names)])
        nth = 0 if tag in TEXT_PARTS else min(before[label], SIBLINGS - 1)
        before[label] += 1
        at = self.nodes.setdefault((parent, label, nth), len(self.tree))
        if at == len(self.tree):
            self.tree.append((parent, label))
            if words & OUTSIDE_WORDS and not outside and not article:
                self.named.add(at)
        if article and not outside:
            # Whatever the names of the elements around it say, they hold the article.
            self.named.difference_update(node for _, node, _ in self.open)
        return at

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.linked = self.linked and tag != "a"
        elif tag not in EMPTY and tag not in ("html", "body"):
            self.end_block()
            self.linked = False
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break


def outside_article(tree: Tree) -> set[int]:
    """Nodes that can't hold the article by their names or by those of a node above them."""
    found: set[int] = set()
    for k, (up, label) in enumerate(tree):
        if label[0] == "!" or up in found:
            found.add(k)
    return found


def dump(tree: Tree) -> str:
    return "\n".join(f"{up} {label}" for up, label in tree)


def load(text: str) -> Tree:
    return [(int(up), label) for up, label in (line.split(" ", 1) for line in text.split("\n"))]


def children(tree: Tree) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in tree]
    for k, (up, _) in enumerate(tree[1:], 1):
        below[up].append(k)
    return below


def match(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the largest mapping of nodes of ``a`` to nodes of ``b`` that keeps
    labels, parents and the order of siblings."""
    below_a, below_b = children(a), children(b)

    def pairs(i: int, j: int) -> tuple[int, list]:
        """Size of the best match below i and j, and its pairs as (i, j, pairs below them)."""
        places = defaultdict(list)
        for y, k in enumerate(below_b[j]):
            places[b[k][1]].append(y)
        # Chains of pairs in order: the larger a chain, the later it may end in b.
        ends, chains = [-1], [(0, None)]
        for x in below_a[i]:
            for y in reversed(places[a[x][1]]):
                size, inner = pairs(x, below_b[j][y])
                at = bisect_left(ends, y)
                chain = (chains[at - 1][0] + size + 1, ((x, below_b[j][y], inner), chains[at - 1][1]))
                last = at
                while last < len(ends) and chains[last][0] <= chain[0]:
                    last += 1
                if last > at or at == len(ends) or ends[at] > y:
                    ends[at:last], chains[at:last] = [y], [chain]
        found, chain = [], chains[-1][1]
        while chain:
            found.append(chain[0])
            chain = chain[1]
        return chains[-1][0], found

    mapped, waiting = {0: 0}, pairs(0, 0)[1]
    while waiting:
        x, y, inner = waiting.pop()
        mapped[x] = y
        waiting += inner
    return mapped


def merge(a: Tree, b: Tree) -> Tree:
    """``b`` with the nodes that only ``a`` has, each behind the sibling it follows in ``a``."""
    mapped, below_a, below_b = match(a, b), children(a), children(b)
    out: Tree = []
    waiting = [(-1, 0, 0)]
    while waiting:
        up, x, y = waiting.pop()
        at = len(out)
        out.append((up, b[y][1] if y is not None else a[x][1]))
        order = [(None, k) for k in below_b[y]] if y is not None else []
        spot = 0
        for k in below_a[x] if x is not None else []:
            if k in mapped:
                spot = order.index((None, mapped[k]))
                order[spot] = (k, mapped[k])
            else:
                order.insert(spot, (k, None))
            spot += 1
        waiting += [(at, *pair) for pair in reversed(order)]
    return out


def template(tree: Tree, counts: dict[int, tuple[int, int, int, int, int]]) -> set[int]:
    """Nodes of a wrapper whose text isn't content.

    ``counts`` gives for a node: pages with text, different texts, pages with the most
    frequent one, letters, and letters within links.
    """
    found = outside_article(tree)
    open_ = [k for k in counts if k not in found]
    repeated = {k for k in open_ if counts[k][0] >= LEAST_REPEATS * counts[k][1]}
    if len(repeated) == len(open_):
        # Where all pages are copies, repetition says nothing.
        repeated = set()
    letters = [0] * len(tree)
    for k in open_:
        letters[k] = counts[k][3] * (k not in repeated)
    for k in range(len(tree) - 1, 0, -1):
        letters[tree[k][0]] += letters[k]
    main, article = 0, {0}
    for k, (up, label) in enumerate(tree):
        if up == main and label.split()[0] not in TEXT_PARTS and letters[k] >= MAIN_SHARE * letters[0]:
            main, article = k, {k}
        elif up in article:
            article.add(k)
    for k in open_:
        pages, _, most, size, linked = counts[k]
        if (k in repeated and most >= LEAST_SHARE * pages) if k in article else (k in repeated or 2 * linked >= size):
            found.add(k)
    return found


def _parsed(pages: DataFrame) -> DataFrame:
    """(id, url, host, tree, blocks, places): the blocks that may be content, and what stands at each node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, blocks, places = [], [], []
            for html in batch.column("html").to_pylist():
                page = PageParser(html or "")
                outside = outside_article(page.tree)
                texts, linked = defaultdict(list), defaultdict(int)
                for node, text, in_links in page.blocks:
                    texts[node].append(text)
                    linked[node] += in_links
                trees.append(dump(page.tree))
                blocks.append([{"node": node, "text": text} for node, text, _ in page.blocks if node not in outside])
                places.append([
                    {"node": node, "hash": int.from_bytes(blake2b("\n".join(t).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True),
                     "letters": sum(map(len, t)), "linked": linked[node]}
                    for node, t in texts.items()
                ])
            columns = [pa.array(trees, pa.string()), pa.array(blocks, block_type), pa.array(places, place_type)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("id", "url", "host")), *columns], names=["id", "url", "host", "tree", "blocks", "places"])

    block_type = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
    place_type = pa.list_(pa.struct([("node", pa.int32()), ("hash", pa.int64()), ("letters", pa.int64()), ("linked", pa.int64())]))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.drop("html").schema.fields)
    blocks = "blocks array<struct<node: int, text: string>>"
    places = "places array<struct<node: int, hash: bigint, letters: bigint, linked: bigint>>"
    return pages.mapInArrow(run, f"{kinds}, tree string, {blocks}, {places}")


def _merged(trees: DataFrame, keys: list[str]) -> DataFrame:
    """(host, tree): the trees of each group of ``keys`` merged one by one, in their order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, tree = None, []
        for batch in batches:
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != group:
                    if group:
                        yield pa.RecordBatch.from_pydict({"host": [group[0]], "tree": [dump(tree)]})
                    group, tree = key, load(text)
                else:
                    tree = merge(load(text), tree)
        if group:
            yield pa.RecordBatch.from_pydict({"host": [group[0]], "tree": [dump(tree)]})

    rows = trees.select(*keys, "tree").repartition(*keys).sortWithinPartitions(*keys, "tree")
    return rows.mapInArrow(run, "host string, tree string")


def _placed(trees: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(host, tree, at): the node of the host's wrapper for each node of a tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for own, wrapper in zip(batch.column("tree").to_pylist(), batch.column("wrapper").to_pylist()):
                tree = load(own)
                mapped = match(tree, load(wrapper))
                for k, (up, _) in enumerate(tree[1:], 1):
                    # A node without a place of its own belongs to its parent's.
                    mapped.setdefault(k, mapped[up])
                found.append([mapped[k] for k in range(len(tree))])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(found, pa.list_(pa.int32()))], names=["host", "tree", "at"])

    joined = trees.join(wrappers.withColumnRenamed("tree", "wrapper"), "host").select("host", "tree", "wrapper")
    return joined.mapInArrow(run, "host string, tree string, at array<int>")


def _templates(wrappers: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, template): the nodes of each wrapper whose text isn't content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                sorted(template(load(tree), {row["place"]: tuple(row[k] for k in names) for row in rows}))
                for tree, rows in zip(batch.column("tree").to_pylist(), batch.column("rows").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.list_(pa.int32()))], names=["host", "template"])

    names = ["pages", "texts", "most", "letters", "linked"]
    # One row for each node of a wrapper.
    rows = counts.groupBy("host").agg(F.collect_list(F.struct("place", *names)).alias("rows"))
    return wrappers.join(rows, "host").select("host", "tree", "rows").mapInArrow(run, "host string, template array<int>")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, text) of every row of ``pages``: the article without menus, notices, forms, comments and the like.

    Character references are decoded. White space within a block becomes one space, and
    an empty line separates blocks. Pages that are NULL or empty, or that have no article,
    get an empty text; pages of any length are read whole. Pages without a host, by a NULL
    or odd address, are compared with each other. Rows that repeat an id or a page each get
    their text.
    """
    host = F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(host, F.lit("")).alias("host"), F.col(html_col).alias("html"))
    parsed = stored(_parsed(given), "page-blocks")
    trees = stored(parsed.select("host", "tree").distinct(), "page-trees")
    parts = trees.withColumn("part", F.pmod(F.xxhash64("tree"), F.lit(PARTS)).cast("int"))
    wrappers = stored(_merged(_merged(parts, ["host", "part"]), ["host"]), "wrappers")
    placed = stored(_placed(trees, wrappers), "page-places")

    seen = parsed.select("host", "tree", "places").join(placed, ["host", "tree"]).select("host", "at", F.inline("places"))
    seen = seen.groupBy("host", F.get("at", "node").alias("place"), "hash").agg(F.count("*").alias("pages"), F.sum("letters").alias("letters"), F.sum("linked").alias("linked"))
    counts = seen.groupBy("host", "place").agg(
        F.sum("pages").alias("pages"), F.count("*").alias("texts"), F.max("pages").alias("most"), F.sum("letters").alias("letters"), F.sum("linked").alias("linked")
    )
    kept = placed.join(_templates(wrappers, counts), "host", "left")
    content = F.filter(F.transform("at", lambda place, k: F.when(F.array_contains("template", place), -1).otherwise(k)), lambda k: k >= 0)
    kept = stored(kept.select("host", "tree", content.alias("content")), "page-content")

    blocks = F.filter("blocks", lambda block: F.array_contains("content", block["node"]))
    text = F.coalesce(F.array_join(F.transform(blocks, lambda block: block["text"]), "\n\n"), F.lit(""))
    found = parsed.select("id", "url", "host", "tree", "blocks").join(kept, ["host", "tree"])
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))
