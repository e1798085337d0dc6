"""Near-duplicate embeddings by navigable small-world graphs, one per shard.

Equal vectors are compared once. The distinct vectors are dealt into shards by hash, and
each shard gets a hierarchical navigable small-world graph. Every vector is searched for
in every shard by beam search. Per search task, the beams widen until audits pass: some
vectors are compared with the whole shard, whose links must all be found, and some vectors
of the shard are turned until they just link with themselves as they were, which must be
found too. Shards are as large as a task's memory allows, so that there are few of them to
search, but never fewer than eight, which share the work. A vector
whose beam holds nothing but links is compared with the whole shard. Links are verified
in double precision, and linked vectors form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import connected_components, stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

LEAST_COSINE = 0.95
#: Most bytes of a shard's vectors in double precision, and the least number of shards.
SHARD_BYTES, LEAST_SHARDS = 1 << 25, 8
NEIGHBORS = 12
BEAM = 24
AUDITS = 128
#: Share of the turned vectors whose link must be found.
LEAST_RECALL = 0.98
SEED = 5
#: Rounding of single precision, allowed for before a link is verified.
SLACK = 1e-4
#: Vectors that are searched for at once, and links held before they are thinned out. They bound a task's memory.
SEARCHED, HELD_LINKS = 256, 1 << 20


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and cosines of the best ``beam`` nodes that each query meets from its entry; -1 where there are fewer."""
    ids = np.full((len(queries), beam), -1)
    near = np.full((len(queries), beam), -np.inf, np.float32)
    opened = np.ones((len(queries), beam), bool)
    ids[:, 0], opened[:, 0] = entries, False
    near[:, 0] = np.einsum("qd,qd->q", queries, vectors[entries])
    while True:
        waiting = np.where(opened, -np.inf, near)
        pick = waiting.argmax(axis=1)
        rows = np.flatnonzero(waiting[np.arange(len(pick)), pick] > -np.inf)
        if not len(rows):
            return ids, near
        opened[rows, pick[rows]] = True
        met = links[ids[rows, pick[rows]]]
        cosines = np.matmul(vectors[met], queries[rows, :, None])[:, :, 0]
        known = (met[:, :, None] == ids[rows][:, None, :]).any(axis=2)
        cosines[known | (met < 0) | (cosines <= near[rows].min(axis=1)[:, None])] = -np.inf
        every = np.concatenate([near[rows], cosines], axis=1)
        best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(every, best, 1)
        ids[rows] = np.take_along_axis(np.concatenate([ids[rows], met], axis=1), best, 1)
        opened[rows] = np.take_along_axis(np.concatenate([opened[rows], cosines == -np.inf], axis=1), best, 1)


def _spread(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` neighbours a row: first those closer to the row's node than to a chosen one, then the closest."""
    order = np.argsort(-near, axis=1, kind="stable")
    ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
    own = vectors[ids]
    taken = np.full(near.shape, -np.inf, np.float32)
    rank = np.full(near.shape, np.inf)
    rank[near > -np.inf] = 1
    for c in range(ids.shape[1]):
        rows = np.flatnonzero((near[:, c] > -np.inf) & (taken[:, c] < near[:, c]))
        rank[rows, c] = 0
        taken[rows] = np.maximum(taken[rows], np.matmul(own[rows], own[rows, c, :, None])[:, :, 0])
    first = np.argsort(rank, axis=1, kind="stable")[:, :keep]
    return np.where(np.take_along_axis(rank, first, 1) < np.inf, np.take_along_axis(ids, first, 1), -1)


def _layer(vectors: np.ndarray, order: np.ndarray, entries: np.ndarray, width: int) -> np.ndarray:
    """Links of one layer over the nodes of ``order``, inserted in groups that double in size."""
    links = np.full((len(vectors), width), -1)
    start = 0
    while start < len(order):
        new = order[start : max(start + 1, min(2 * start, start + 1024))] if start else order[:1]
        if start:
            ids, near = beam_search(vectors, links, vectors[new], entries[new], BEAM)
            chosen = _spread(vectors, ids, near, min(NEIGHBORS, width))
            links[new, : chosen.shape[1]] = chosen
            node, to = np.repeat(new, chosen.shape[1]), chosen.ravel()
            node, to = node[to >= 0], to[to >= 0]
            close = np.einsum("nd,nd->n", vectors[node], vectors[to])
            by = np.lexsort((-close, to))
            node, to, close = node[by], to[by], close[by]
            hosts, first, at = np.unique(to, return_index=True, return_inverse=True)
            rank = np.arange(len(to)) - first[at]
            fits = rank < width
            offered = np.full((len(hosts), 2 * width), -1)
            offered[:, :width] = links[hosts]
            offered[at[fits], width + rank[fits]] = node[fits]
            for k in range(0, len(hosts), SEARCHED):
                host, ids = hosts[k : k + SEARCHED], offered[k : k + SEARCHED]
                near = np.matmul(vectors[ids], vectors[host][:, :, None])[:, :, 0]
                near[ids < 0] = -np.inf
                links[host] = _spread(vectors, ids, near, width)
        start += len(new)
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Layers from the top down; each holds about one in ``NEIGHBORS`` nodes of the layer below."""
    draws = np.random.default_rng(SEED).random(len(vectors))
    order = np.argsort(draws, kind="stable")
    sizes = [len(vectors)]
    while sizes[-1] > NEIGHBORS:
        sizes.append(-(-sizes[-1] // NEIGHBORS))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        entries = np.full(len(vectors), order[0])
        if layers:
            inserted = len(order[: -(-size // NEIGHBORS)])
            later = order[inserted:size]
            entries[later] = enter(vectors, layers, vectors[later], order[0])
        layers.append(_layer(vectors, order[:size], entries, 2 * NEIGHBORS))
    return layers


def enter(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, top: int) -> np.ndarray:
    """The closest node that each query reaches by walking down the layers."""
    at = np.full(len(queries), top)
    for k in range(0, len(queries), SEARCHED):
        some = slice(k, k + SEARCHED)
        for links in layers:
            at[some] = beam_search(vectors, links, queries[some], at[some], 1)[0][:, 0]
    return at


def _exact(vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    found = [np.nonzero(queries[rows[k : k + 512]] @ vectors.T >= least) for k in range(0, len(rows), 512)]
    left = [rows[k * 512 + i] for k, (i, _) in enumerate(found)]
    return np.concatenate([rows[:0], *left]), np.concatenate([rows[:0], *(j for _, j in found)])


def _turned(vectors: np.ndarray, nodes: np.ndarray, cosine: float) -> np.ndarray:
    """The vectors of ``nodes``, each turned in a random direction to ``cosine`` with itself."""
    own = vectors[nodes]
    aside = np.random.default_rng(SEED).normal(size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    return (cosine * own + np.sqrt(max(0.0, 1 - cosine**2)) * aside).astype(vectors.dtype)


def fitting_beam(vectors: np.ndarray, layers: list[np.ndarray], top: int, queries: np.ndarray, least: float) -> int:
    """The beam with which audits by some of ``queries`` and by turned vectors pass; the number of vectors if none does."""
    nodes = np.unique(np.linspace(0, len(vectors) - 1, AUDITS).astype(np.int64))
    turned = _turned(vectors, nodes, least)
    least -= SLACK
    n = min(AUDITS, len(queries))
    truth = len(_exact(vectors, queries, np.arange(n), least)[0])
    audits, beam = np.concatenate([queries[:n], turned]), BEAM
    entries = enter(vectors, layers[:-1], audits, top)
    while beam < len(vectors):
        ids, near = beam_search(vectors, layers[-1], audits, entries, beam)
        full = near.min(axis=1) >= least
        links = (near[:n][~full[:n]] >= least).sum() + len(_exact(vectors, queries, np.flatnonzero(full[:n]), least)[0])
        if links >= truth and ((ids[n:] == nodes[:, None]).any(axis=1) | full[n:]).mean() >= LEAST_RECALL:
            return beam
        beam *= 2
    return len(vectors)


def linked(
    vectors: np.ndarray, layers: list[np.ndarray], top: int, queries: np.ndarray, least: float, beam: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of about ``least`` or more; without a ``beam``, the fitting one is found first."""
    beam = fitting_beam(vectors, layers, top, queries, least) if beam is None else beam
    least -= SLACK
    if beam >= len(vectors):
        return _exact(vectors, queries, np.arange(len(queries)), least)
    ids, near = beam_search(vectors, layers[-1], queries, enter(vectors, layers[:-1], queries, top), beam)
    full = near.min(axis=1) >= least
    rows, columns = np.nonzero((near >= least) & ~full[:, None])
    more = _exact(vectors, queries, np.flatnonzero(full), least)
    return np.concatenate([rows, more[0]]), np.concatenate([ids[rows, columns], more[1]])


def shard_links(
    mine: np.ndarray, names: np.ndarray, theirs: np.ndarray, nodes: np.ndarray, copies: np.ndarray,
    layers: list[np.ndarray], least: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many rows each vector of ``mine`` links with in a shard, and edges that connect what these links connect.

    ``names`` and ``nodes`` name the vectors of both sides; ``copies`` counts the rows of each of ``theirs``.
    A part of the vectors is searched for at a time, and its links are thinned out before the next ones.
    """
    top = int(np.random.default_rng(SEED).random(len(theirs)).argmin())
    vectors, queries = theirs.astype(np.float32), mine.astype(np.float32)
    beam = fitting_beam(vectors, layers, top, queries, least)
    n_links = np.zeros(len(names), np.int64)
    a, b, held = [names[:0]], [names[:0]], 0
    for start in range(0, len(names), SEARCHED):
        i, j = linked(vectors, layers, top, queries[start : start + SEARCHED], least, beam)
        i += start
        sure = names[i] != nodes[j]
        for k in range(0, len(i), 65536):
            some = slice(k, k + 65536)
            sure[some] &= np.einsum("nd,nd->n", mine[i[some]], theirs[j[some]]) >= least
        i, j = i[sure], j[sure]
        np.add.at(n_links, i, copies[j])
        a.append(names[i])
        b.append(nodes[j])
        held += len(i)
        if held > HELD_LINKS:
            a, b = ([x] for x in _forest(np.concatenate(a), np.concatenate(b)))
            held = 0
    return n_links, *_forest(np.concatenate(a), np.concatenate(b))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what the pairs (a, b) connect, one for each vector at most."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(names))
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        for side in (i, j, root[i], root[j]):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == root).all():
            moved = root != np.arange(len(names))
            return names[moved], names[root[moved]]
        root = after


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return np.frombuffer(column.as_py(), np.float64).reshape(-1, dimension)


def near_duplicates(
    rows: DataFrame, least_cosine: float = LEAST_COSINE, shard_vectors: int | None = None,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """One row per row of ``rows``: (``id_col``, n_links, component_id).

    ``n_links`` counts the other rows with a cosine of ``least_cosine`` or more, and
    ``component_id`` is the smallest id reachable by such links. Vectors that are NULL,
    empty or zero, or that hold NULL or non-finite numbers link with nothing. Vectors of
    different lengths are not compared. Ids are whole numbers; rows that repeat an id or
    a vector count one by one. ``shard_vectors`` sets the size of a shard.
    """
    values = F.col(vector_col).cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = rows.select(F.col(id_col).alias("id"), values.alias("v"))
    usable = F.coalesce(~bad & F.exists("v", lambda x: x != 0), F.lit(False))
    given = given.select("id", F.when(usable, F.col("v")).alias("v"))
    classes = given.where("v is not null").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = classes.withColumn("node", F.xxhash64("v"))
    classes = stored(classes, "distinct-vectors")
    dimensions = [tuple(r) for r in classes.groupBy(F.size("v")).count().collect()]
    counts, edges = [], []
    for dimension, n in dimensions:
        n_shards = -(-n // shard_vectors) if shard_vectors else max(LEAST_SHARDS, -(-8 * dimension * n // SHARD_BYTES))
        own = classes.where(F.size("v") == dimension)

        def built(batches: Iterator[pa.RecordBatch], dimension: int = dimension) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, members in zip(batch.column(0), batch.column(1)):
                    parts = members.values
                    v = parts.field("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                    v = v / np.abs(v).max(axis=1, keepdims=True)
                    v /= np.linalg.norm(v, axis=1, keepdims=True)
                    layers = build_graph(v.astype(np.float32))
                    columns = [[shard.as_py()], [v.tobytes()], [[x.astype(np.int32).tobytes() for x in layers]]]
                    columns += [[parts.field(k).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()] for k in ("node", "copies")]
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], names=["shard", "vectors", "layers", "nodes", "copies"])

        dealt = own.groupBy(F.pmod("node", F.lit(n_shards)).cast("int").alias("shard"))
        shards = dealt.agg(F.collect_list(F.struct("v", "node", "copies")).alias("members"))
        graphs = shards.repartition(n_shards, "shard").mapInArrow(built, "shard int, vectors binary, layers array<binary>, nodes binary, copies binary")
        graphs = stored(graphs, "shard-graphs")

        def searched(batches: Iterator[pa.RecordBatch], dimension: int = dimension) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries, names, vectors, layers, nodes, copies in zip(*batch.columns):
                    mine, theirs = _matrix(queries, dimension), _matrix(vectors, dimension)
                    names, nodes, copies = (np.frombuffer(x.as_py(), np.int64) for x in (names, nodes, copies))
                    layers = [np.frombuffer(x, np.int32).reshape(len(theirs), -1) for x in layers.as_py()]
                    n_links, a, b = shard_links(mine, names, theirs, nodes, copies, layers, least_cosine)
                    some = n_links > 0
                    columns = [np.concatenate([names[some], a]), np.concatenate([names[some], b]), np.concatenate([n_links[some], np.zeros(len(a), np.int64)])]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["a", "b", "n"])

        queries = graphs.select(F.col("vectors").alias("queries"), F.col("nodes").alias("names"), F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
        tasks = queries.join(graphs, "shard").select("queries", "names", "vectors", "layers", "nodes", "copies")
        found = tasks.repartition(n_shards * n_shards).mapInArrow(searched, "a bigint, b bigint, n bigint")
        found = stored(found, "vector-links")
        counts.append(found.where("n > 0").select(F.col("a").alias("node"), "n"))
        edges.append(found.where("a != b").select("a", "b"))
    if not counts:
        return given.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    for more, edge in zip(counts[1:], edges[1:]):
        counts[0], edges[0] = counts[0].union(more), edges[0].union(edge)
    sums = counts[0].groupBy("node").agg(F.sum("n").alias("n"))
    roots = stored(connected_components(edges[0]), "vector-roots")
    marked = classes.join(sums, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    marked = stored(marked.select("node", "first", "root", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-classes")
    smallest = marked.groupBy("root").agg(F.min("first").alias("component_id"))
    marked = marked.join(smallest, "root").select("node", "n_links", "component_id")
    out = given.select("id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("node")).join(marked, "node", "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
