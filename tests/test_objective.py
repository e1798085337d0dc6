"""Scores, loss, gradients and SGD steps against hand-computed and finite-difference values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from wordloom.functions import vectors as V

W_IN = {0: [0.20, -0.10], 1: [0.00, 0.30], 2: [-0.40, 0.25]}
W_OUT = {0: [0.30, 0.10], 1: [-0.20, 0.40], 2: [0.50, -0.30]}
BATCH_A = [(0, 1, [2, 2]), (2, 0, [1, 2])]
BATCH_B = [(0, 1, [2, 2]), (0, 1, [2, 1]), (2, 0, [1, 2])]


def _weights(spark):
    rows = [(1, 1, i, W_IN[i], W_OUT[i]) for i in range(3)]
    return spark.createDataFrame(rows, "run_id long, epoch int, word_id int, w_in array<double>, w_out array<double>")


def _examples(spark, batch):
    rows = [(n, 1, 1, 0, c, o, negs) for n, (c, o, negs) in enumerate(batch)]
    return spark.createDataFrame(
        rows, "example_id long, run_id long, base_epoch int, batch_id int, center_id int, context_id int, negative_ids array<int>"
    )


def _np_loss(w_in, w_out, batch):
    total = 0.0
    for c, o, negs in batch:
        total += -math.log(1 / (1 + math.exp(-np.dot(w_in[c], w_out[o]))))
        for n in negs:
            total += -math.log(1 / (1 + math.exp(np.dot(w_in[c], w_out[n]))))
    return total


def test_sigmoid_and_log_sigmoid_extremes(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "x double")
    got = df.select(V.sigmoid(F.col("x")).alias("s"), V.log_sigmoid(F.col("x")).alias("l")).collect()
    assert [r.s for r in got] == [0.0, 0.5, 1.0]
    assert got[0].l == -1000.0 and math.isclose(got[1].l, -math.log(2)) and got[2].l == 0.0
