"""Cosine scores, nearest neighbours, vector search and analogies."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from wordloom.functions import vectors as V


def _cands(spark, words):
    rows = [(1, i, w, [float(x) for x in v] if v is not None else None) for i, (w, v) in enumerate(words)]
    return spark.createDataFrame(rows, "run_id long, word_id int, word string, vec array<float>")


def _query(spark, qid, vec, k, exclude=(), eps=1e-12):
    rows = [(1, qid, [float(x) for x in vec], k, list(exclude), eps)]
    return spark.createDataFrame(rows, "run_id long, qid long, qvec array<double>, k int, exclude array<int>, eps double")


def test_zero_vector_scores_zero(spark):
    df = spark.createDataFrame([([0.0, 0.0], [2.0, 3.0])], "a array<double>, b array<double>")
    assert df.select(V.cosine("a", "b", 1e-12)).first()[0] == 0.0


def test_average_source_is_float32(spark):
    df = spark.createDataFrame([([1.0, 3.0], [5.0, 7.0])], "w_in array<float>, w_out array<float>")
    r = df.select(V.average_float("w_in", "w_out").alias("v")).first()
    assert r.v == [3.0, 5.0]
    assert df.select(V.average_float("w_in", "w_out")).schema.fields[0].dataType.simpleString() == "array<float>"


def test_cosine_nan_propagates(spark):
    df = spark.createDataFrame([([float("nan"), 1.0], [1.0, 1.0])], "a array<double>, b array<double>")
    assert math.isnan(df.select(V.cosine("a", "b", 1e-12)).first()[0])
