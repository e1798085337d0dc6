"""Removal of passages that repeat across documents, by windows of up to three lines.

Every three consecutive lines that are not blank form a window, and so do one or two lines
that hold over 50 words; windows overlap. Of a window that occurs several times, the first
occurrence in the order of document ids stays. The lines covered by later occurrences are
removed. One that overlaps the first, as in a run of equal lines, isn't a repetition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

WINDOW_LINES = 3
#: Fewer lines than a window are one too if they hold more words than this.
SHORT_WORDS = 50
#: Scripts written without spaces: each of their characters counts as a word.
UNSPACED = "".join(rf"\p{{Is{x}}}" for x in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"


def _word_count(line: Column) -> Column:
    """Words of a line; in plain ASCII these are what lies between white space."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.when(ascii_only, F.regexp_count(line, F.lit(r"\S+"))).otherwise(F.regexp_count(line, F.lit(WORD)))


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """(id, digest, window, first, last) with the places of each window's outer lines."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    hashed = F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(x["at"], F.xxhash64(x["line"]).alias("hash"), _word_count(x["line"]).alias("words")),
    )
    rows = docs.select("id", "digest", hashed.alias("lines")).where(F.size("lines") > 0)
    whole = F.least(F.size("lines"), F.lit(window_lines))

    def windows(span: int):
        def window(s):
            part = F.slice("lines", s, span)
            words = F.aggregate(part["words"], F.lit(0), lambda a, n: a + n)
            return F.struct(
                F.xxhash64(part["hash"]).alias("window"), part[0]["at"].alias("first"), part[span - 1]["at"].alias("last"), words.alias("words")
            )

        starts = F.when(F.size("lines") >= span, F.sequence(F.lit(1), F.size("lines") - span + 1))
        found = F.coalesce(F.transform(starts, window), F.array())
        return F.filter(found, lambda w: (whole == span) | (w["words"] > SHORT_WORDS))

    found = F.concat(*[windows(k + 1) for k in range(window_lines)])
    return rows.select("id", "digest", F.explode(found).alias("w")).select("id", "digest", "w.window", "w.first", "w.last")


def _without_lines(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    out = []
    for text, first, last in zip(texts, firsts, lasts):
        if text is None:
            out.append((None, 0, 0))
            continue
        lines = text.split("\n")
        if first is None or not len(first):
            out.append((text, len(lines), 0))
            continue
        steps = np.zeros(len(lines) + 1, np.int64)
        np.add.at(steps, np.asarray(first, np.int64), 1)
        np.add.at(steps, np.asarray(last, np.int64) + 1, -1)
        covered = np.cumsum(steps)[:-1] > 0
        kept = [line for line, gone in zip(lines, covered) if not gone]
        out.append(("\n".join(kept), len(lines), int(covered.sum())))
    return pd.DataFrame(out, columns=["text", "n_lines", "n_removed"])


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: (``id_col``, text, n_lines, n_removed).

    Repeated passages of fewer than ``window_lines`` lines go if they have over 50 words.
    A text with fewer lines than a window is one window, so a later copy of it becomes
    empty. White space around lines does not count. NULL texts stay NULL, blank texts stay
    as they are. Rows alike in id and text are one document: they keep the same lines.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    windows = stored(_windows(docs, window_lines), "line-windows")
    place = F.struct("id", "digest", "first", "last")
    repeated = windows.groupBy("window").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
    repeated = repeated.where("kept != latest").select("window", "kept")
    overlaps = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("digest") == F.col("kept.digest")) & (F.col("first") <= F.col("kept.last"))
    later = windows.join(repeated, "window").where(~overlaps)
    spans = later.groupBy(F.col("id").alias("own_id"), F.col("digest").alias("own_digest"))
    spans = spans.agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    joined = docs.join(spans, same, "left").select("id", "text", F.col("spans.first").alias("f"), F.col("spans.last").alias("l"))
    without_lines = F.pandas_udf(_without_lines, "struct<text string, n_lines bigint, n_removed bigint>")
    return joined.select(F.col("id").alias(id_col), without_lines("text", "f", "l").alias("kept")).select(id_col, "kept.*")
