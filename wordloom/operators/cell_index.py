"""Approximate nearest words: an index of k-means cells, of which each query looks into a few.

Vectors that point the same way share a cell, so most neighbours of a word are in the cells
whose means are closest to it. How many cells a query needs is measured: the exact neighbours
of some words tell in which of their closest cells they would have been found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.random import uniform
from ..session import scratch_path, ship_by_value
from .clustering import distances, kmeans
from .similarity import topk_cosine

# Words whose exact neighbours are looked up, and the share of these that the cells must hold.
AUDITED = 256
LEAST_RECALL = 0.97


def _with_cells(rows: DataFrame, means: np.ndarray, n: int) -> DataFrame:
    """``rows`` with ``order``: the numbers of the ``n`` closest cells, the closest first."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").flatten().to_numpy(zero_copy_only=False).reshape(-1, means.shape[1])
            order = np.argsort(distances(units, means), axis=1, kind="stable")[:, :n].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(order), pa.list_(pa.int32()))], names=[*batch.schema.names, "order"])

    return rows.mapInArrow(ranked, rows.withColumn("order", F.array().cast("array<int>")).schema)


def _top(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """query_id, word_id, score, rank: the best ``k`` of each query over all its cells."""
    asked = queries.select("cell", F.col("word_id").alias("query_id"), F.col("vec").alias("qvec"), F.lit(k).alias("k"), F.array("word_id").alias("exclude"), "eps")
    best = topk_cosine(asked, candidates.select("cell", "word_id", "word", "vec"), ["cell"], ["query_id"])
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "word_id")
    return best.select("query_id", "word_id", "score", F.row_number().over(order).alias("rank")).where(F.col("rank") <= k)


def approx_topk(snap: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """word_id, rank, neighbor_id, score: about the ``k`` nearest others of every word of one snapshot.

    ``snap`` holds word_id, word, vec and eps. Scores are exact. Words for which the cells
    hold too few others, and zero vectors, which have no direction, are compared with all.
    """
    spark = snap.sparkSession
    n_words = snap.count()
    clustered, means = kmeans(snap, "word_id", "vec", max(1, round(n_words**0.5 / 2)), seed)
    path = scratch_path(spark, "cells")
    clustered.withColumnRenamed("cluster", "cell").drop("distance").write.parquet(path)
    cells = spark.read.parquet(path)

    whole = snap.withColumn("cell", F.lit(0))
    audited = cells.orderBy(uniform(seed, "audit", "word_id"), "word_id").limit(AUDITED)
    truth = _top(audited.withColumn("cell", F.lit(0)), whole, k)
    order = _with_cells(audited, means, len(means)).select(F.col("word_id").alias("query_id"), "order")
    found_in = truth.join(order, "query_id").join(cells.select("word_id", "cell"), "word_id")
    needed = found_in.agg(F.percentile(F.array_position("order", F.col("cell")), LEAST_RECALL)).first()[0]
    probes = int(np.ceil(needed or 1))

    queries = _with_cells(cells.drop("cell"), means, probes).withColumn("cell", F.explode("order"))
    path = scratch_path(spark, "cell-neighbors")
    _top(queries, cells, k).write.parquet(path)
    found = spark.read.parquet(path)
    full = found.where(F.col("rank") == min(k, n_words - 1)).select(F.col("query_id").alias("word_id"))
    rest = _top(whole.join(full, "word_id", "left_anti"), whole, k)
    found = found.join(full.withColumnRenamed("word_id", "query_id"), "query_id", "left_semi").unionByName(rest)
    return found.select(F.col("query_id").alias("word_id"), "rank", F.col("word_id").alias("neighbor_id"), "score")


ship_by_value(__name__)
