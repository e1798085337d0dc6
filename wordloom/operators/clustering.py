"""K-means over vectors, for any number of rows.

Rows stay where they are: every pass sends the centers to the tasks, which return one sum
of vectors for each cluster. Sums are whole numbers, so that the means do not depend on the
order of adding and a run can be repeated exactly. Only the centers and a few candidates
for each of them reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vectors as V
from ..functions.random import uniform
from ..session import scratch_path, ship_by_value

# Parts of 1 in which unit vectors are added; 2^31 of them fit into a long.
UNITS = 2.0**32
# Rounds that draw candidates for the first centers, each about SEEDS for each center.
SEED_ROUNDS = 5
SEEDS = 2
# Clustering ends when at most this share of the rows lies nearer to another cluster's mean.
MOVED_SHARE = 0.005
# Ends a clustering that rounding keeps in a cycle.
MOST_PASSES = 500


def unit_vector(vector: Column | str) -> Column:
    """The vector scaled to length 1, in double; NULL for one that is zero or not finite."""
    col = F.col(vector) if isinstance(vector, str) else vector
    length = V.norm(col)
    return F.when((length > 0) & (length < float("inf")), V.scale(col, 1.0 / F.when(length > 0, length)))


def distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of every vector to every center."""
    return np.maximum((vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centers.T + (centers**2).sum(axis=1), 0)


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _choose(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """At most ``k`` different candidates, far apart: each is drawn by weight times squared distance to those before."""
    rng = np.random.default_rng(seed)
    chosen = [int(weights.argmax())]
    gap = distances(candidates, candidates[chosen])[:, 0]
    while len(chosen) < k:
        gap[gap < 1e-12] = 0
        if not gap.any():
            break
        share = np.cumsum(gap * weights)
        chosen.append(int(np.searchsorted(share, rng.random() * share[-1], side="right")))
        gap = np.minimum(gap, distances(candidates, candidates[chosen[-1:]])[:, 0])
    return candidates[chosen]


def first_centers(rows: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """Centers to start from: rounds of draws by squared distance to the candidates so far, then a choice among these."""
    start = rows.orderBy(uniform(seed, "center", key), key).select("unit").first()
    if start is None:
        return np.zeros((0, 0))
    candidates = np.array([start[0]])

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_matrix(batch.column("unit"), candidates.shape[1]), candidates)
            columns = [batch.column("unit"), batch.column("u"), pa.array(found.argmin(axis=1), pa.int32()), pa.array(found.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["unit", "u", "nearest", "gap"])

    schema = "unit array<double>, u double, nearest int, gap double"
    for round_no in range(SEED_ROUNDS):
        measured = rows.select("unit", uniform(seed, "center", F.lit(round_no), key).alias("u")).mapInArrow(gaps, schema)
        total = measured.agg(F.sum("gap")).first()[0]
        if total < 1e-12:
            break
        drawn = measured.where(F.col("u") * total < F.col("gap") * (SEEDS * k)).select("unit").distinct().collect()
        candidates = np.unique(np.concatenate([candidates, *([r[0]] for r in drawn)]), axis=0)
    measured = rows.select("unit", F.lit(0.0).alias("u")).mapInArrow(gaps, schema)
    weights = np.zeros(len(candidates))
    for row in measured.groupBy("nearest").count().collect():
        weights[row[0]] = row[1]
    return _choose(candidates, weights, k, seed)


def _pass(rows: DataFrame, before: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, np.ndarray]:
    """(sums, counts, moved, far): by nearest center the sum and number of vectors, how many were nearest
    to another one ``before``, and for each center the vector farthest from it."""
    k, dimension = centers.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, moved = np.zeros((k, dimension), np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        gap, far = np.full(k, -1.0), np.zeros((k, dimension))
        for batch in batches:
            vectors = _matrix(batch.column("unit"), dimension)
            found = distances(vectors, centers)
            own, old = found.argmin(axis=1), distances(vectors, before).argmin(axis=1)
            np.add.at(sums, own, np.rint(vectors * UNITS).astype(np.int64))
            counts += np.bincount(own, minlength=k)
            moved += np.bincount(own[own != old], minlength=k)
            nearest = found[np.arange(len(own)), own]
            for row in np.lexsort((nearest, own))[np.flatnonzero(np.diff(np.sort(own), append=k))]:
                if nearest[row] > gap[own[row]]:
                    gap[own[row]], far[own[row]] = nearest[row], vectors[row]
        some = np.flatnonzero(counts)
        columns = [some.astype(np.int32), counts[some], moved[some], gap[some], list(far[some]), list(sums[some])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=arrow)

    arrow = pa.schema([
        ("cluster", pa.int32()), ("n", pa.int64()), ("moved", pa.int64()), ("gap", pa.float64()), ("far", pa.list_(pa.float64())), ("sums", pa.list_(pa.int64())),
    ])
    parts = rows.select("unit").mapInArrow(summed, "cluster int, n bigint, moved bigint, gap double, far array<double>, sums array<bigint>")
    zero = F.array_repeat(F.lit(0).cast("bigint"), dimension)
    # One list for each cluster, with an entry from each task.
    whole = F.reduce(F.collect_list("sums"), zero, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows_ = parts.groupBy("cluster").agg(F.sum("n"), F.sum("moved"), F.max(F.struct("gap", "far")), whole).collect()
    sums, counts = np.zeros((k, dimension), np.int64), np.zeros(k, np.int64)
    for cluster, n, _, _, total in rows_:
        counts[cluster], sums[cluster] = n, total
    far = np.array([r[3][1] for r in sorted(rows_, key=lambda r: (-r[3][0], r[0])) if r[3][0] > 1e-12]).reshape(-1, dimension)
    return sums, counts, sum(r[2] for r in rows_), far


def kmeans(rows: DataFrame, key: str, vector_col: str, k: int, seed: int = 42) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``unit``, ``cluster`` and ``distance``, and the means of the clusters.

    Clusters hold vectors scaled to length 1. Rows whose vector is NULL, zero or not finite
    are left out. At most ``MOVED_SHARE`` of the rows lie nearer to another cluster's mean.
    There are ``k`` clusters, none empty, or one for each different vector if these are fewer.
    ``key`` names the column that tells rows apart; it decides random draws.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    path = scratch_path(rows.sparkSession, "unit-vectors")
    rows.withColumn("unit", unit_vector(vector_col)).where("unit is not null").write.parquet(path)
    units = rows.sparkSession.read.parquet(path)
    centers = first_centers(units, key, k, seed)
    if not len(centers):
        return units.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")), centers
    # Centers that were not found take the worst fitting vectors, like those of empty clusters.
    centers = np.pad(centers, ((0, k - len(centers)), (0, 0)))
    before, filled = centers, False
    for _ in range(MOST_PASSES):
        sums, counts, moved, far = _pass(units, before, centers)
        if filled and moved <= MOVED_SHARE * counts.sum():
            break
        empty = np.flatnonzero(counts == 0)[: len(far)]
        means = sums / UNITS / np.maximum(counts, 1)[:, None]
        # An empty cluster starts again from the vector that its own cluster fits least.
        means[empty] = far[: len(empty)]
        before, centers, filled = centers, means, not len(empty)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("unit"), centers.shape[1])
            own = distances(vectors, before).argmin(axis=1)
            gap = np.linalg.norm(vectors - centers[own], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32()), pa.array(gap)], names=[*batch.schema.names, "cluster", "distance"])

    schema = units.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).schema
    return units.mapInArrow(placed, schema), centers


ship_by_value(__name__)
