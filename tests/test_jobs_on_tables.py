"""End-to-end jobs over the test tables, compared with plain-Python versions.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.001`` is the smallest scale.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

import plain_lookups as LR
import plain_text_jobs as TR
from line_rows import lines_frame
from pyspark.sql import functions as F
from wordloom.functions.text import tokens
from wordloom.operators import corpus as C
from wordloom.plans import corpus_jobs as CJ
from wordloom.plans import model_jobs as MJ
from wordloom.sources.tables import read_table

SCALES = ["odd", "sf0.001"]


def _same(expected: pd.DataFrame, got: pd.DataFrame, keys: list[str]) -> None:
    a = expected.sort_values(keys).reset_index(drop=True)
    b = got[list(a.columns)].sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b)
    for c in a.columns:
        assert (a[c].astype(str) == b[c].astype(str)).all(), c


@pytest.fixture(params=SCALES)
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "text_lines.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def test_tokenize(spark, tables):
    _same(TR.tokenize(tables), CJ.tokenize(spark, tables).toPandas(), ["doc_key", "pos"])


def test_vocab_and_encoding(spark, tables):
    _same(TR.vocab(tables), CJ.build_vocab(spark, tables).toPandas(), ["word_id"])
    _same(TR.encode(tables)[["doc_key", "pos", "src_pos", "word_id"]], CJ.encode_tokens(spark, tables).toPandas(),
          ["doc_key", "pos"])


def test_pairs_and_counts(spark, tables):
    pairs = TR.pairs(tables)
    _same(pairs, CJ.skipgram_pairs(spark, tables).toPandas(), ["doc_key", "pos", "offset"])
    per_doc = CJ.count_pairs(spark, tables).toPandas()
    assert per_doc.pairs.sum() == len(pairs)
    by_dist = CJ.pair_count_by_distance(spark, tables).toPandas()
    expected = pairs.offset.abs().value_counts()
    assert {r.distance: r.pairs for r in by_dist.itertuples()} == {d: int(expected.get(d, 0)) for d in range(1, 6)}


def test_top_context_words(spark, tables):
    pairs = TR.pairs(tables)
    vocab = TR.vocab(tables)
    counts = pairs[pairs.center_id < 20].groupby(["center_id", "context_id"]).size().reset_index(name="pairs")
    counts = counts.sort_values(["center_id", "pairs", "context_id"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("center_id").cumcount() + 1
    expected = counts[counts["rank"] <= 5]
    got = CJ.top_context_words(spark, tables).toPandas()
    _same(expected[["center_id", "rank", "context_id", "pairs"]], got, ["center_id", "rank"])
    words = dict(zip(vocab.word_id, vocab.word))
    assert all(words[r.center_id] == r.center and words[r.context_id] == r.context for r in got.itertuples())


def test_corpus_sequence_pairs_cross_documents(spark, tables):
    enc = TR.encode(tables).sort_values(["doc_key", "pos"])
    ids = enc.word_id.to_numpy()
    n = len(ids)
    got = CJ.corpus_sequence_pairs(spark, tables).toPandas()
    assert len(got) == sum(min(5, p) + min(5, n - 1 - p) for p in range(n))
    sample = got.sample(min(len(got), 2000), random_state=1)
    assert (ids[sample.gpos] == sample.center_id).all() and (ids[sample.gpos + sample.offset] == sample.context_id).all()


def test_read_corpus(spark, tables):
    lines = TR.lines(tables)
    lines = lines[lines.text.notna()].sort_values(["doc_key", "line_no", "line_id"])
    texts = lines.groupby("doc_key").text.apply(lambda s: "\n".join(s))
    got = CJ.read_corpus(spark, tables).toPandas().set_index("doc_key")
    assert set(got.index) == set(texts.index)
    assert all(got.loc[k, "text"] == v for k, v in texts.items())
    assert (got.n_lines == lines.groupby("doc_key").size().reindex(got.index)).all()


def test_ingest(spark, tables, out_dir):
    clean = CJ.ingest_text_lines(spark, tables, out_dir).toPandas()
    quarantine = spark.read.parquet(os.path.join(out_dir, "quarantine")).toPandas()
    lines = TR.lines(tables)
    blank = lines.text.isna() | lines.text.fillna("").map(lambda t: t.strip() == "" if t is not None else True)
    assert set(clean.line_id) == set(lines[~blank].line_id)
    assert set(quarantine.line_id) == set(lines[blank].line_id)
    assert set(quarantine[quarantine.reason == "null_text"].line_id) == set(lines[lines.text.isna()].line_id)


def test_model_summary_and_health(spark, tables):
    vr = pd.read_parquet(os.path.join(tables, "vector_rows.parquet"))
    got = MJ.model_summary(spark, tables).toPandas()
    sizes = vr.groupby(["run_id", "epoch"]).size()
    assert {(r.run_id, r.epoch): r.words for r in got.itertuples()} == sizes.to_dict()
    finals = vr.groupby("run_id").epoch.max().to_dict()
    assert all(r.is_final == (finals[r.run_id] == r.epoch) for r in got.itertuples())
    health = MJ.checkpoint_health(spark, tables).toPandas()
    assert health.words.sum() == len(vr)


def test_a_corpus_without_words_has_a_vocabulary_size(spark, out_dir):
    rows = [(1, "full", "a b a"), (2, "blank", "  "), (3, "blank", None)]
    spark.createDataFrame(rows, "line_id long, corpus string, text string").write.parquet(f"{out_dir}/text_lines.parquet")
    got = {r.corpus: r.distinct_words for r in CJ.approx_vocab_size(spark, out_dir).collect()}
    assert got == {"full": 2, "blank": 0, None: 2}


def test_estimated_word_counts_are_close(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    exact = C.clean_lines(read_table(spark, tables, "text_lines")).select(F.explode(tokens("text")).alias("word"))
    exact = {r.word: r["count"] for r in exact.groupBy("word").count().collect()}
    total, least = sum(exact.values()), sorted(exact.values())[-100]
    got = CJ.approx_frequent_words(spark, tables).collect()
    assert sorted(r["rank"] for r in got) == list(range(1, 101))
    assert all(abs(r["count"] - exact[r.word]) <= total / 1000 for r in got)
    assert {w for w, n in exact.items() if n > least + total / 500} <= {r.word for r in got}


def test_examples_turn_back_into_words(spark, tables):
    rows = pd.read_parquet(os.path.join(tables, "vector_rows.parquet"))
    words = {(r.run_id, r.epoch, r.word_id): r.word for r in rows.itertuples()}
    examples = pd.read_parquet(os.path.join(tables, "sgns_examples.parquet")).drop_duplicates("example_id")
    got = {r.example_id: r for r in MJ.decode_ids(spark, tables).collect()}
    assert len(got) == len(examples)
    for r in examples.itertuples():
        center, context, *noise = (words.get((r.run_id, r.base_epoch, k)) for k in [r.center_id, r.context_id, *r.negative_ids])
        assert (got[r.example_id].center_word, got[r.example_id].context_word, got[r.example_id].negative_words) == (center, context, noise)


def test_planned_epochs_follow_each_other(spark, tables):
    n = len(TR.pairs(tables))
    whole = CJ.plan_epochs(spark, tables, dynamic_window=False, subsample_t=1.0, epochs=2).collect()
    assert sorted(map(tuple, whole)) == [(1, n, 0, n), (2, n, n, 2 * n)]
    drawn = sorted(map(tuple, CJ.plan_epochs(spark, tables, subsample_t=1e-3).collect()))
    assert [r[0] for r in drawn] == [1, 2, 3, 4, 5] and len({r[1] for r in drawn}) > 1
    assert all(0 < pairs < n and after == start + pairs for _, pairs, start, after in drawn)
    assert [r[2] for r in drawn] == [0, *(r[3] for r in drawn[:-1])]


def test_document_stats_count_lines_tokens_and_pairs(spark, out_dir):
    rows = [(1, "a/x", 0, "one two one"), (2, "a/x", 1, None), (3, "a/x", 2, " "), (4, "a/y", 0, None), (5, "a/z", 0, "two rare")]
    lines_frame(spark, rows + rows[:1]).write.parquet(os.path.join(out_dir, "text_lines.parquet"))
    got = CJ.document_stats(spark, out_dir, min_count=2, window_size=1).collect()
    assert sorted(map(tuple, got)) == [("a/x", 2, 3, 2, 3, 0, 4), ("a/y", 0, 0, 0, 0, 0, 0), ("a/z", 1, 2, 2, 1, 1, 0)]
