"""Each stage of the corpus pipeline on odd tables of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline as P

DOCS = "doc_id long, text string, lang string, source string, score string, lang_pred int"
GERMAN, ENGLISH = "der die und nicht ein von mit auf", "the and of not with from this that"


def text(draw, words, n=60):
    return " ".join(draw.choices(words.split(), k=n))


def test_languages_keep_all_columns(spark):
    draw = random.Random(1)
    rows = [(k, text(draw, (GERMAN, ENGLISH)[k % 2]), ("de", "en")[k % 2], "s", "own", k) for k in range(40)]
    rows += [(None, text(draw, GERMAN), None, None, None, None), (50, None, "de", "s", "own", 1), (51, "12 !", None, "s", "own", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = P.keep_known_languages(spark, docs, "")
    assert got.schema == docs.schema and sorted(map(tuple, got.collect()), key=str) == sorted(rows[:41], key=str)
    unlabelled = docs.withColumn("lang", docs.lang.substr(9, 9)).where("lang is null or lang = ''").selectExpr("doc_id", "text", "cast(null as string) lang")
    assert P.keep_known_languages(spark, unlabelled, "").count() == unlabelled.where(unlabelled.text.rlike("[a-z]")).count() > 0


def test_one_row_of_each_group_stays(spark):
    draw = random.Random(2)
    copies, alone = text(draw, ENGLISH), text(draw, GERMAN)
    rows = [(7, copies, "en", "s", "x", k) for k in range(5)] + [(None, copies, "en", "s", "x", 9), (None, alone, "de", "s", "x", 10)]
    got = P.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r.text for r in got) == sorted([copies, alone])


def test_all_stages_follow_each_other(spark, out_dir):
    draw = random.Random(3)
    passage = text(draw, ENGLISH, 12)
    texts = [text(draw, (GERMAN, ENGLISH)[k % 2]) for k in range(60)]
    rows = [(k, t, ("de", "en")[k % 2], "s", "x", 1) for k, t in enumerate(texts + texts[:5] + [f"{texts[1]} {passage} {texts[3]}", "123", None])]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    got = {r.doc_id for r in P.run(spark, out_dir).collect()}
    assert got and not got & {65, 66, 67}
    assert not any(k in got and k + 60 in got for k in range(5))
