"""Streaming jobs over a landing folder of small made-up line files."""

from __future__ import annotations

import datetime as dt
import os
import time

from wordloom.streaming import lines as ST

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _land(spark, landing, batches):
    """Write each batch of (line_id, text, written hours, ingested hours) rows as one file, in order."""
    for rows in batches:
        full = [
            (lid, "crawl", "crawl/s/doc-1", lid, text, "en", BASE + dt.timedelta(hours=w), BASE + dt.timedelta(hours=i))
            for lid, text, w, i in rows
        ]
        spark.createDataFrame(full, ST.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.05)


BATCHES = [
    [(1, "a b a", 0, 0), (2, None, 0, 0), (3, "  ", 1, 1)],
    [(4, "B c", 30, 30), (1, "a b a", 0, 31)],  # line 1 redelivered later
    [(5, "c d", 2, 32), (6, "E", 29, 33)],  # line 5 is late: written 28 hours before the max seen
]


def test_word_counts_count_each_line_once(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, BATCHES)
    got = {r.word: r["count"] for r in ST.run_word_counts(spark, landing, os.path.join(out_dir, "counts")).collect()}
    assert got == {"a": 2, "b": 2, "c": 2, "d": 1, "e": 1}


def test_restart_neither_loses_nor_double_counts(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    out = os.path.join(out_dir, "counts")
    _land(spark, landing, BATCHES[:2])
    ST.run_word_counts(spark, landing, out)
    _land(spark, landing, BATCHES[2:])
    got = {r.word: r["count"] for r in ST.run_word_counts(spark, landing, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 2, "d": 1, "e": 1}


def test_tokenize_appends_once_per_line(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, BATCHES)
    toks = ST.run_tokenize(spark, landing, os.path.join(out_dir, "tokens"))
    got = sorted((r.line_id, r.pos, r.word) for r in toks.collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (4, 0, "b"), (4, 1, "c"), (5, 0, "c"), (5, 1, "d"), (6, 0, "e")]


def test_token_volume_drops_late_lines(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, BATCHES)
    out = os.path.join(out_dir, "volume")
    got = {r.window_start.hour: (r.lines, r.tokens) for r in ST.run_token_volume(spark, landing, out).collect()}
    assert got == {0: (2, 3), 1: (1, 0), 6: (1, 2), 5: (1, 1)}
    assert [r.line_id for r in ST.late_lines(spark, out).collect()] == [5]


def test_new_words_per_day(spark, out_dir):
    landing = os.path.join(out_dir, "landing")
    _land(spark, landing, BATCHES)
    got = {str(r.day): r.new_words for r in ST.run_new_words_per_day(spark, landing, os.path.join(out_dir, "nw")).collect()}
    assert got == {"2026-03-01": 2, "2026-03-02": 3}
