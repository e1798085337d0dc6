"""Benchmark decontamination: find test passages in training texts by word windows.

A benchmark text is cut into all its windows of ten words. A document contains a window
of L words only if one of the document's own aligned blocks of (L + 1) / 2 words lies
inside it. So a document is cut into aligned blocks, the blocks are looked up in a
broadcast hash set of the benchmark's word sequences of that length, and only around the
hits are whole windows formed and compared with the benchmark as text.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored

WINDOW_WORDS = 10
#: Runs of these separate words: all of ASCII but digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows that are broadcast at most; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def normalised(text: Column) -> Column:
    """The text's lower-case words with one space between them; empty for NULL."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.trim(F.regexp_replace(folded, SEPARATORS, " "))


def _runs(words: Column, length: Column) -> Column:
    """All runs of ``length`` words, as text."""
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    return F.transform(starts, lambda s: F.array_join(F.slice(words, s, length), " "))


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS, item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """(window, length, items): distinct windows of the benchmark with the items that hold them.

    A text with fewer words than a window is one window; a text without words has none.
    """
    items = benchmark.select(F.col(item_col).alias("item"), normalised(F.col(text_col)).alias("line")).where("line != ''")
    items = items.select("item", F.split("line", " ").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    windows = items.select("item", "length", F.explode(_runs(F.col("words"), F.col("length"))).alias("window"))
    return windows.groupBy("window", "length").agg(F.collect_set("item").alias("items"))


def text_digest(text: Column) -> Column:
    return F.xxhash64(text)


def occurrences(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id", benchmark_text_col: str = "text",
) -> DataFrame:
    """(id, digest, first, end, items) for each benchmark window found in a document.

    ``first`` and ``end`` count the document's words from 0; ``digest`` is the hash of its
    text and tells rows that repeat an id apart. A row can appear twice.
    """
    windows = stored(benchmark_windows(benchmark, window_words, item_col, benchmark_text_col), "benchmark-windows")
    small = windows.count() <= BROADCAST_WINDOWS
    hinted = F.broadcast if small else lambda df: df
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    lines = docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"), normalised(F.col(text_col)).alias("line")
    )
    found = []
    for size in sorted({(n + 1) // 2 for n in lengths}):
        own = [n for n in lengths if (n + 1) // 2 == size]
        parts = windows.where(F.col("length").isin(own)).select(F.split("window", " ").alias("words"))
        keys = parts.select(F.explode(_runs(F.col("words"), F.lit(size))).alias("run"))
        keys = keys.select(F.xxhash64("run").alias("key")).distinct()
        block = F.lit("[^ ]++(?: [^ ]++){0,%d}" % (size - 1))
        blocks = lines.select("id", "digest", F.regexp_extract_all("line", block, F.lit(0)).alias("blocks"))
        blocks = blocks.select("id", "digest", "blocks", F.posexplode("blocks").alias("at", "block"))
        # The neighbours of a block hold the rest of any window around it.
        around = blocks.select(
            "id",
            "digest",
            F.xxhash64("block").alias("key"),
            (F.greatest(F.col("at") - 1, F.lit(0)) * size).alias("offset"),
            F.slice("blocks", F.greatest("at", F.lit(1)), F.when(F.col("at") > 0, 3).otherwise(2)).alias("near"),
        )
        hits = around.join(hinted(keys), "key").select("id", "digest", "offset", F.split(F.array_join("near", " "), " ").alias("words"))
        for length in own:
            runs = hits.where(F.size("words") >= length).select(
                "id", "digest", "offset", F.posexplode(_runs(F.col("words"), F.lit(length))).alias("at", "window")
            )
            first = F.col("offset") + F.col("at")
            found.append(
                runs.join(hinted(windows.where(F.col("length") == length)), "window").select(
                    "id", "digest", first.alias("first"), (first + length).alias("end"), "items"
                )
            )
    if not found:
        none = windows.select("items", F.lit(0).alias("first"), F.lit(0).alias("end"))
        return lines.select("id", "digest").limit(0).join(none.limit(0)).select("id", "digest", "first", "end", "items")
    return reduce(DataFrame.unionAll, found)


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted spans."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        zero,
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
        lambda a: a["n"],
    )


def leak_report(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, **columns: str) -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_hit, items).

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists
    the benchmark items that these windows come from. NULL and empty texts have no words;
    rows that repeat an id are judged by their own text; an empty benchmark hits nothing.
    ``columns`` are the column names that ``occurrences`` takes.
    """
    found = occurrences(docs, benchmark, window_words, **columns)
    hits = found.groupBy("id", "digest").agg(
        _covered(F.array_sort(F.collect_set(F.struct("first", "end")))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    text = F.col(columns.get("text_col", "text"))
    word = F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]++")
    rows = docs.select(
        F.col(columns.get("id_col", "doc_id")).alias("id"),
        text_digest(text).alias("digest"),
        F.coalesce(F.regexp_count(text, word), F.lit(0)).cast("bigint").alias("n_words"),
    )
    same = rows["id"].eqNullSafe(hits["id"]) & (rows["digest"] == hits["digest"])
    return rows.join(hits, same, "left").select(
        rows["id"], "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, **columns: str) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    found = occurrences(docs, benchmark, window_words, **columns).select("id", "digest").distinct()
    own = docs[columns.get("id_col", "doc_id")].eqNullSafe(found["id"])
    return docs.join(found, own & (text_digest(docs[columns.get("text_col", "text")]) == found["digest"]), "left_anti")
