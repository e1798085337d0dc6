"""Repeated passages against a plain scan, and mixing and scoring of odd tables."""

from __future__ import annotations

import random

from wordloom.llm import line_dedup, mixing, suffix_tree_lm


def without_repeats(texts):
    """The answer by definition, for windows of three lines of few words."""
    windows = {}
    for doc, text in enumerate(texts):
        lines = [(k, line.strip()) for k, line in enumerate(text.split("\n")) if line.strip()]
        span = min(3, len(lines))
        for k in range(len(lines) - span + 1 if lines else 0):
            part = lines[k : k + span]
            windows.setdefault(tuple(line for _, line in part), []).append((doc, part[0][0], part[-1][0]))
    gone = set()
    for (doc, _, last), *later in windows.values():
        gone |= {(d, k) for d, a, b in later if d != doc or a > last for k in range(a, b + 1)}
    return ["\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone) for d, t in enumerate(texts)]


def test_overlapping_repeats_match_a_plain_scan(spark):
    draw = random.Random(1)
    texts = ["\n".join("aaaaa"), "\n".join("pqpqp"), "\n".join("b" * 8), "x\n\nb\nb\nb\ny"]
    texts += ["\n".join(draw.choices(["}", "{", "c", " c", "", "d"], k=draw.randint(1, 14))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0] == texts[0] and got[1] == texts[1] and got[2] == "b\nb\nb"
    assert got == dict(enumerate(without_repeats(texts)))


def test_mixing_keeps_all_columns(spark):
    docs = spark.range(500).selectExpr("id doc_id", "'t' text", "'s' source", "id + 1 _hash", "'x' _source", "id hash", "id row", "id order", "9 sums")
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    got = mixing.mix(docs, weights)
    assert got.columns == [*docs.columns, "copy"]
    rows = got.collect()
    assert rows and all(r._hash == r.doc_id + 1 and r._source == "x" and r.hash == r.row == r.order == r.doc_id for r in rows)


def test_scores_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    rows = suffix_tree_lm.score(docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(3, 0, 0), (1, 0, 0)]
    # Each of the ten letters and spaces and the end is one byte of 256.
    assert abs(rows[0].score / rows[1].score - 11) < 1e-3
    assert suffix_tree_lm.score(docs.limit(0), docs.limit(0)).count() == 0
