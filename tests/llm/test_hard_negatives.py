"""Hard negatives against a scan of all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import hard_negatives as H

ROWS = "vec_id long, embedding array<double>, label int, score string, anchor_id int"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (130, 67, 259), (40, 200, 1), (0, 64, 64)])
def test_products_are_exact(shape):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-300, 300, shape[:2]), draw.integers(-300, 300, shape[1:])
    assert (H.multiply(a, b) == a @ b).all()


def scan(rows, anchors, least_percent=80):
    """The answer by definition: {(anchor, positive, rank): (negative, positive score, negative score)}."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    out = {}
    for a in anchors & set(whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a and len(v) == len(whole[a][1])}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if whole[i][0] == whole[a][0]][:5]:
            near = [i for i in best if whole[i][0] != whole[a][0] and least_percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, rank): (i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)}
    return out


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    got = H.hard_negatives(frame, F.col("vec_id") % 10 == 0, **options).collect()
    out = {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in got}
    assert len(out) == len(got)
    return out


def test_negatives_match_a_scan_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHOR_TILE", 16)
    monkeypatch.setattr(H, "CANDIDATE_TILE", 50)
    draw = np.random.default_rng(2)
    v = draw.normal(size=(300, 40)) / 6 + draw.normal(size=(4, 40))[np.arange(300) % 4] / 5
    v[200:230] = v[10]
    rows = [(k, x.tolist(), int(draw.integers(3))) for k, x in enumerate(v)]
    rows += [(k, x[:3].tolist(), k % 2) for k, x in enumerate(v[:20], 400)]
    unusable = [(500, None, 1), (510, [1.0] * 40, None), (520, [None] * 40, 1), (530, [float("nan")] * 40, 1), (540, [float("inf")] * 40, 1), (None, [1.0] * 40, 1), (550, [], 1)]
    want = scan(rows, set(range(0, 600, 10)))
    assert len(want) > 300
    assert mined(spark, rows + unusable + rows[:40]) == want


def test_tables_without_anchors_or_rows_give_nothing(spark):
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 1)]) == {}
    assert mined(spark, [(10, [1.0], 1), (2, [1.0], 2)]) == {}
    empty = spark.createDataFrame([], ROWS)
    assert H.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
