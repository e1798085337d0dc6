"""Tokenizer, vocabulary and encoding on small hand-made corpora."""

from __future__ import annotations

from pyspark.sql import functions as F

from line_rows import lines_frame
from wordloom.functions.text import is_blank, tokens
from wordloom.operators import corpus as C


def _tokens(spark, text, lower=True):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(tokens("text", lower).alias("t")).first()["t"]


def test_tokenize_lowercases_and_splits(spark):
    assert _tokens(spark, "Hello WoRLD") == ["hello", "world"]
    assert _tokens(spark, "Hello WoRLD", lower=False) == ["Hello", "WoRLD"]


def test_tokenize_unicode_whitespace_like_python(spark):
    text = " a\tb c d　e\x0bf\rg  h​i \x1cj k "
    assert _tokens(spark, text, lower=False) == text.split()


def test_tokenize_keeps_punctuation_and_special_case(spark):
    text = "Word, WORD. İstanbul ΣΟΦΟΣ ﬁne"
    assert _tokens(spark, text) == text.lower().split()


def test_null_and_blank(spark):
    df = spark.createDataFrame([(None,), ("  \t　",), ("x",), ("​",)], "text string")
    got = df.select(F.size(tokens("text")).alias("n"), is_blank("text").alias("b")).collect()
    assert [r["n"] for r in got] == [0, 0, 1, 1]
    assert [r["b"] for r in got] == [None, True, False, False]


def test_build_vocab_orders_by_count_then_word(spark):
    lines = lines_frame(spark, [(1, "c/d", 0, "pear apple banana apple pear pear")])
    vocab = C.vocabulary(C.token_rows(lines), 2).orderBy("word_id").collect()
    assert [(r.word_id, r.word, r["count"]) for r in vocab] == [(0, "pear", 3), (1, "apple", 2)]


def test_vocab_ties_broken_by_code_point(spark):
    lines = lines_frame(spark, [(1, "c/d", 0, "b a B é z"), (2, "c/d", 1, "z é a b")])
    vocab = C.vocabulary(C.token_rows(lines), 1).orderBy("word_id").collect()
    assert [r.word for r in vocab] == sorted({"a", "b", "é", "z"}, key=lambda w: (-3 if w == "b" else -2, w))


def test_encode_closes_gaps_and_reads_lines_in_order(spark):
    rows = [
        (10, "c/d", 1, "banana apple"),
        (11, "c/d", 0, "pear banana"),
        (12, "c/d", 1, "pear"),  # same line_no: line_id breaks the tie
        (13, "c/e", 0, "kiwi"),
    ]
    lines = lines_frame(spark, rows)
    vocab = spark.createDataFrame([(0, "pear", 2), (1, "apple", 1)], "word_id int, word string, count long")
    enc = C.encode(lines, vocab).orderBy("doc_key", "pos").collect()
    # document c/d reads: pear banana | banana apple | pear
    assert [(r.doc_key, r.pos, r.src_pos, r.word_id) for r in enc] == [
        ("c/d", 0, 0, 0), ("c/d", 1, 3, 1), ("c/d", 2, 4, 0)
    ]


def test_tokenized_positions_cross_lines(spark):
    rows = [(1, "c/d", 0, "a b"), (2, "c/d", 1, None), (3, "c/d", 2, "  "), (4, "c/d", 3, "c")]
    got = C.tokenized(lines_frame(spark, rows)).orderBy("pos").collect()
    assert [(r.pos, r.word) for r in got] == [(0, "a"), (1, "b"), (2, "c")]


def test_long_document_spans_line_blocks(spark):
    rows = [(i, "c/d", i, f"w{i} x") for i in range(2 * C.LINE_BLOCK + 5)]
    got = C.tokenized(lines_frame(spark, rows))
    last = got.where(F.col("word") == f"w{2 * C.LINE_BLOCK + 4}").first()
    assert last.pos == 2 * (2 * C.LINE_BLOCK + 4)
    assert got.count() == 2 * len(rows)
