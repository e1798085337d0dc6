"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Vectors become whole numbers, so scores are exact. Anchors and candidates are cut into
tiles, and every anchor tile meets every candidate tile in a task of its own, where
Strassen's method multiplies the two. A task keeps a short list for each anchor; Spark
merges the lists. The first pass finds each anchor's positives. Their scores bound the
windows in which the second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive, in percent.
LEAST_PERCENT = 80
# Rows of a tile; a task holds the scores of one anchor tile with one candidate tile.
ANCHOR_TILE = 1024
CANDIDATE_TILE = 4096
MOST_TASKS = 8192
# Strassen's method halves a product until a side is this short.
LEAF = 32
# Scores below this are exact in doubles, also in the sums that Strassen's method forms.
MOST_SCORE = 2**46
NO_SCORE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's seven products of their quarters.

    Odd sides get a row or column of zeros. Products of leaves run in doubles, which hold
    them exactly as long as no entry of the result can reach ``MOST_SCORE``.
    """
    rows, inner, columns = len(a), a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


def best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``k`` highest scores of each row; ties go to the first column."""
    n = scores.shape[1]
    # Score and column in one number, so that no two entries of a row are equal.
    keys = np.where(scores == NO_SCORE, NO_SCORE, scores * n + (n - 1 - np.arange(n)))
    if n > k:
        columns = np.argpartition(keys, n - k, axis=1)[:, n - k :]
    else:
        columns = np.broadcast_to(np.arange(n), scores.shape)
    rows, at = np.nonzero(np.take_along_axis(keys, columns, axis=1) != NO_SCORE)
    columns = columns[rows, at]
    return rows, columns, scores[rows, columns]


def _side(members: pa.StructScalar, dimension: int) -> dict[str, np.ndarray]:
    parts = members.values
    side = {f.name: parts.field(f.name) for f in parts.type if f.name != "v"}
    side = {name: column if pa.types.is_list(column.type) else column.to_numpy(zero_copy_only=False) for name, column in side.items()}
    return side | {"v": parts.field("v").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimension)}


def _scores(anchors: dict, candidates: dict) -> np.ndarray:
    a, b = anchors["v"], candidates["v"]
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] >= MOST_SCORE:
        raise ValueError("vector components are too large for exact scores")
    return multiply(a, np.ascontiguousarray(b.T))


def _positives(anchors: dict, candidates: dict, k: int) -> Iterator[tuple]:
    same = anchors["label"][:, None] == candidates["label"]
    same &= anchors["id"][:, None] != candidates["id"]
    i, j, score = best(np.where(same, _scores(anchors, candidates), NO_SCORE), k)
    yield anchors["id"][i], candidates["id"][j], score


def _negatives(anchors: dict, candidates: dict, k: int, least_percent: int) -> Iterator[tuple]:
    scores = _scores(anchors, candidates)
    scores[anchors["label"][:, None] == candidates["label"]] = NO_SCORE
    found = anchors["positives"]
    counts = found.value_lengths().to_numpy()
    ids, limits = (found.flatten().field(k).to_numpy(zero_copy_only=False) for k in ("id", "score"))
    first = np.cumsum(counts) - counts
    for nth in range(counts.max(initial=0)):
        own = np.flatnonzero(counts > nth)
        at = first[own] + nth
        limit = limits[at][:, None]
        near = scores[own]
        # Without a score a row lies below every window; it is never multiplied by 100.
        inside = (near != NO_SCORE) & (near <= limit)
        inside &= np.where(inside, near, 0) * 100 >= limit * least_percent
        i, j, score = best(np.where(inside, near, NO_SCORE), k)
        yield anchors["id"][own[i]], ids[at[i]], limits[at[i]], candidates["id"][j], score


def _tiles(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` (v, id, ...) dealt into tiles of about ``size`` vectors of one length, each in the order of ids."""
    counts = rows.groupBy(F.size("v").alias("dimension")).agg(F.ceil(F.count("*") / size).cast("int").alias(f"{name}s"))
    # One row for each length of vectors.
    dealt = rows.withColumn("dimension", F.size("v")).join(F.broadcast(counts), "dimension")
    dealt = dealt.groupBy("dimension", f"{name}s", F.pmod(F.xxhash64("id"), F.col(f"{name}s")).cast("int").alias(name))
    return dealt.agg(F.sort_array(F.collect_list(F.struct("id", *(c for c in rows.columns if c != "id")))).alias(f"{name}_rows"))


def _meet(anchors: DataFrame, candidates: DataFrame, work: Callable, schema: str) -> DataFrame:
    """``work`` on every anchor tile with every candidate tile of the same dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            for dimension, mine, theirs in zip(*(batch.column(k) for k in ("dimension", "anchor_rows", "candidate_rows"))):
                for columns in work(_side(mine, dimension.as_py()), _side(theirs, dimension.as_py())):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    counts = anchors.select("dimension", "anchors").distinct()
    repeated = candidates.join(F.broadcast(counts), "dimension").withColumn("anchor", F.explode(F.sequence(F.lit(0), F.col("anchors") - 1)))
    pairs = repeated.groupBy("dimension").agg(F.count("*").alias("n")).agg(F.sum("n")).first()[0] or 1
    met = repeated.drop("anchors").join(anchors.drop("anchors"), ["dimension", "anchor"])
    return met.select("dimension", "anchor_rows", "candidate_rows", "anchor", "candidate").repartition(
        min(pairs, MOST_TASKS), "dimension", "anchor", "candidate"
    ).mapInArrow(run, schema)


def _first(rows: DataFrame, group: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), name)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    A component x counts as floor(256 x), and a score is the inner product of two such
    vectors. An anchor's positives are the ``positives`` best rows of its label. For each
    of them the ``negatives`` best rows of other labels follow that score no more than the
    positive and at least ``least_percent`` of it. Ties go to the smaller id.

    Rows with a NULL id, label or vector, an empty vector, or a NULL or non-finite
    component take no part. Of rows that repeat an id, the one with the smallest label and
    vector counts. Vectors of different lengths do not meet. Anchors without a positive or
    a negative have no rows. Scores of 2^46 or more raise an error. Labels are compared by
    a hash of 64 bits.
    """
    given = rows.select(F.col(id_col).alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(anchor, F.lit(False)).alias("asks"), F.col(label_col).isNotNull().alias("labelled"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = given.where(F.col("id").isNotNull() & F.col("labelled") & (F.size("v") > 0) & ~odd)
    given = given.select("id", "asks", "label", F.transform("v", lambda x: F.floor(x * SCALE)).alias("v"))
    given = given.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.label", "row.v", "row.asks")
    given = stored(given, "whole-vectors")
    candidates = stored(_tiles(given.drop("asks"), CANDIDATE_TILE, "candidate"), "candidate-tiles").drop("candidates")
    asked = given.where("asks").drop("asks")

    tiles = stored(_tiles(asked, ANCHOR_TILE, "anchor"), "anchor-tiles")
    found = _meet(tiles, candidates, lambda a, c: _positives(a, c, positives), "anchor_id bigint, id bigint, score bigint")
    found = _first(found, ["anchor_id"], "score", "id", positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("id"), "score")).alias("positives"))

    tiles = stored(_tiles(asked.join(found, "id"), ANCHOR_TILE, "anchor"), "anchor-tiles")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _meet(tiles, candidates, lambda a, c: _negatives(a, c, negatives, least_percent), schema)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
