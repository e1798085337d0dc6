"""K-means and the neighbour index built on it, against plain scans."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.operators.cell_index import approx_topk
from wordloom.operators.clustering import kmeans


def _check_clusters(rows, k):
    """Means, distances and the share of rows nearer to another mean."""
    v = np.array([r.unit for r in rows])
    own = np.array([r.cluster for r in rows])
    assert sorted(set(own)) == list(range(k))
    means = np.array([v[own == c].mean(axis=0) for c in range(k)])
    gaps = np.linalg.norm(v[:, None] - means, axis=2)
    assert np.allclose(gaps[np.arange(len(v)), own], [r.distance for r in rows], atol=1e-6)
    assert (gaps.argmin(axis=1) != own).mean() <= 0.01


def test_clusters_are_settled_and_repeatable(spark):
    draw = np.random.default_rng(1)
    v = draw.normal(size=(9, 6))[np.arange(900) % 9] * 3 + draw.normal(size=(900, 6))
    rows = [(k, x.tolist()) for k, x in enumerate(v)] + [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6)]
    frame = spark.createDataFrame(rows, "id long, vec array<double>")
    first, _ = kmeans(frame.repartition(2), "id", "vec", 9)
    again, _ = kmeans(frame.repartition(5), "id", "vec", 9)
    first, again = first.orderBy("id").collect(), again.orderBy("id").collect()
    assert [r.id for r in first] == list(range(900))
    _check_clusters(first, 9)
    assert [(r.cluster, r.distance) for r in first] == [(r.cluster, r.distance) for r in again]


def test_few_different_vectors_have_a_cluster_each(spark):
    frame = spark.range(60).select("id", F.array((F.col("id") % 3).cast("double"), F.lit(1.0)).alias("vec"))
    rows = kmeans(frame, "id", "vec", 7)[0].collect()
    assert len({r.cluster for r in rows}) == 3 and max(r.distance for r in rows) < 1e-6
    assert kmeans(frame.limit(0), "id", "vec", 7)[0].count() == 0


@pytest.mark.parametrize("spread", [0.3, 3.0])
def test_most_nearest_words_are_found(spark, spread):
    draw = np.random.default_rng(2)
    v = (draw.normal(size=(40, 12))[np.arange(1500) % 40] + spread * draw.normal(size=(1500, 12))).astype(np.float32)
    v[7] = 0
    rows = [(k, f"w{k}", x.tolist(), 1e-12) for k, x in enumerate(v)]
    got = approx_topk(spark.createDataFrame(rows, "word_id int, word string, vec array<float>, eps double"), 10).collect()
    unit = v.astype(float) / np.maximum(np.linalg.norm(v.astype(float), axis=1), 1e-12)[:, None]
    scores = unit @ unit.T
    np.fill_diagonal(scores, -2)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert len(got) == 15_000 and {(r.word_id, r["rank"]) for r in got} == {(k, n) for k in range(1500) for n in range(1, 11)}
    assert np.allclose([r.score for r in got], [scores[r.word_id, r.neighbor_id] for r in got])
    assert np.mean([r.neighbor_id in best[r.word_id] for r in got]) > 0.93
