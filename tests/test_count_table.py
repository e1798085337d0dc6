"""Merging lines into the word count table."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from wordloom.plans import corpus_jobs as CJ
from wordloom.sources import count_table as CT
from wordloom.sources.tables import read_table


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def _table(rows) -> set:
    return {(r.word, r["count"], r.first_seen, r.last_seen) for r in rows.collect()}


def test_a_merge_that_breaks_off_counts_nothing(spark, out_dir, monkeypatch):
    schema = "line_id long, text string, written_at timestamp"
    first = spark.createDataFrame([(1, "a b a", _day(2)), (2, None, _day(3)), (1, "a b a", _day(2))], schema)
    second = spark.createDataFrame([(1, "a b a", _day(2)), (3, "A c", _day(1))], schema)
    assert _table(CT.read_counts(spark, out_dir)) == set()
    before = {("a", 2, _day(2), _day(2)), ("b", 1, _day(2), _day(2))}
    assert _table(CT.merge_lines(spark, out_dir, first)) == before

    def broken(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patch:
        patch.setattr(CT, "_publish", broken)
        with pytest.raises(OSError):
            CT.merge_lines(spark, out_dir, second)
    assert _table(CT.read_counts(spark, out_dir)) == before
    # A version without its mark of success does not count either.
    os.makedirs(f"{out_dir}/versions/{1:012d}/_temporary")
    assert _table(CT.read_counts(spark, out_dir)) == before
    after = {("a", 3, _day(1), _day(2)), ("b", 1, _day(2), _day(2)), ("c", 1, _day(1), _day(1))}
    for _ in range(2):
        assert _table(CT.merge_lines(spark, out_dir, second)) == after


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_merged_counts_equal_a_recount(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    seen, lines = defaultdict(list), {}
    for r in read_table(spark, tables, "text_lines").collect():
        lines[r.line_id] = r
    for r in lines.values():
        for word in (r.text or "").lower().split():
            seen[word].append(r.written_at)
    expected = {(w, len(t), min((x for x in t if x), default=None), max((x for x in t if x), default=None)) for w, t in seen.items()}
    assert _table(CJ.merge_word_counts(spark, tables)) == expected
