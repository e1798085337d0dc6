"""From delivered corpus lines to tokens, a vocabulary and gap-free id sequences.

Everything is computed at line granularity where possible. A document is the
sequence of its lines ordered by (line_no, line_id); a token's position in its
document is the number of tokens in earlier lines plus its index in its line. Those
per-line offsets come from a blocked running sum over a narrow line table, so the
token rows themselves never need a shuffle to be numbered: they stay partitioned by
``line_id`` from the de-duplication shuffle onwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import tokens as token_array
from ..session import scratch_path, ship_by_value
from .indexing import blocked_running_sum, global_index

# Lines of a document are prefix-summed in blocks of this many consecutive line numbers.
LINE_BLOCK = 1024
# This many of the most frequent words are broadcast to the tokens that look them up.
# Only tokens of rarer words are shuffled, so no frequent word is one task's key.
BROADCAST_MAX_WORDS = 2_000_000


# Columns the tokenizing jobs read from a line.
TOKEN_LINE_COLUMNS = ("line_id", "doc_key", "line_no", "text")


def clean_lines(text_lines: DataFrame, corpus: str | None = None,
                columns: tuple[str, ...] = TOKEN_LINE_COLUMNS) -> DataFrame:
    """One row per line_id with ``columns``, optionally of one corpus.

    A redelivered line repeats its whole row, so any copy will do. Only the kept
    columns are read. De-duplicating by line_id alone is measurably faster than a
    distinct over all kept columns, which would hash and compare whole texts.
    """
    df = text_lines if corpus is None else text_lines.where(F.col("corpus") == F.lit(corpus))
    return df.select(*dict.fromkeys(["line_id", *columns])).dropDuplicates(["line_id"])


def with_tokens(lines: DataFrame, lower: bool = True) -> DataFrame:
    """Add ``tokens`` (array) and ``n_tokens`` to a line table that lacks them."""
    if "tokens" in lines.columns:
        return lines
    return lines.withColumn("tokens", token_array("text", lower)).withColumn("n_tokens", F.size("tokens").cast("long"))


def line_block() -> F.Column:
    return F.floor(F.col("line_no") / F.lit(LINE_BLOCK))


def line_starts(line_counts: DataFrame, values: list[str], extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """For a line table with count columns, add ``before_<v>``: the totals of earlier lines of the doc."""
    return blocked_running_sum(
        line_counts, [*extra_keys, "doc_key"], line_block(), ["line_no", "line_id"], values, prefix="before_"
    )


def token_rows(lines: DataFrame, lower: bool = True) -> DataFrame:
    """Exploded tokens: line_id, doc_key, line_no, i (index in line), word."""
    with_tok = with_tokens(lines, lower)
    return with_tok.select("line_id", "doc_key", "line_no", F.posexplode("tokens").alias("i", "word"))


def tokenized(lines: DataFrame, lower: bool = True) -> DataFrame:
    """doc_key, pos, word for every token, pos counting across the document's lines."""
    with_tok = with_tokens(lines, lower)
    starts = line_starts(with_tok.select("line_id", "doc_key", "line_no", "n_tokens"), ["n_tokens"])
    joined = with_tok.select("line_id", "tokens").join(
        starts.select("line_id", "doc_key", "before_n_tokens"), "line_id"
    )
    return joined.select(
        "doc_key", "before_n_tokens", F.posexplode("tokens").alias("i", "word")
    ).select("doc_key", (F.col("before_n_tokens") + F.col("i")).alias("pos"), "word")


def vocabulary(tokens: DataFrame, min_count: int = 5) -> DataFrame:
    """word_id, word, count: words seen at least ``min_count`` times, ids by count desc then word.

    Counting is a partial (map-side) aggregation; the id assignment is a range-partitioned
    global index, never a single-partition window. The result is checkpointed because
    every later stage reads it.
    """
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") >= F.lit(min_count))
    ranked = global_index(counts, [F.col("count").desc(), F.col("word").asc()], "_idx")
    return ranked.select(F.col("_idx").cast("int").alias("word_id"), "word", F.col("count").cast("long"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that the plan behind it runs once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(tokens: DataFrame, words: DataFrame, key: str, most: int | None = None) -> DataFrame:
    """``tokens`` joined with the rows of ``words`` (``word_id`` and others) on ``key``; tokens of other words go.

    Ids are in the order of frequency. The first ``most`` words are broadcast, which
    settles nearly all tokens; what is left is shuffled to the rarer words.
    """
    most = BROADCAST_MAX_WORDS if most is None else most
    first = F.broadcast(words.where(F.col("word_id") < most))
    if not words.where(F.col("word_id") >= most).limit(1).count():
        return tokens.join(first, key)
    marked = stored(tokens.join(first.withColumn("_known", F.lit(True)), key, "left"), "looked-up")
    rest = marked.where("_known is null").select(*tokens.columns).join(words.where(F.col("word_id") >= most), key)
    return marked.where("_known").drop("_known").unionByName(rest)


def packed(tokens: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each value of ``keys`` with an array of each of ``columns``, in the order of the first.

    The first key must be a number. Tokens of a line mostly follow each other, so tasks pack
    them as they come, and only the packed rows are grouped. Grouping single tokens would sort
    all of them, on disk where memory is short.
    """
    fields = [tokens.schema[k] for k in keys] + [T.StructField(c, T.ArrayType(tokens.schema[c].dataType)) for c in columns]

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pa.array(np.argsort(batch.column(keys[0]).fill_null(0).to_numpy(), kind="stable")))
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for k in keys:
                column = batch.column(k)
                new[1:] |= pc.not_equal(column[1:], column[:-1]).fill_null(True).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(new)
            ends = pa.array(np.append(starts, batch.num_rows), pa.int32())
            heads = [batch.column(k).take(pa.array(starts)) for k in keys]
            yield pa.RecordBatch.from_arrays(
                heads + [pa.ListArray.from_arrays(ends, batch.column(c)) for c in columns], names=[*keys, *columns]
            )

    runs = tokens.select(*keys, *columns).mapInArrow(pack, T.StructType(fields))
    parts = runs.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias("_parts"))
    rows = F.transform("_parts", lambda p: F.transform(p[columns[0]], lambda _, n: F.struct(*(p[c][n].alias(c) for c in columns))))
    joined, whole = F.array_sort(F.flatten(rows)), F.size("_parts") == 1
    return parts.select(*keys, *(F.when(whole, F.col("_parts")[0][c]).otherwise(joined[c]).alias(c) for c in columns))


def encode(lines: DataFrame, vocab: DataFrame, lower: bool = True, with_words: bool = False) -> DataFrame:
    """Gap-free id sequences: line_id, doc_key, line_no, i, pos, src_pos, word_id (and word).

    ``src_pos`` is the token's position among all tokens of the document, ``pos`` its
    position among the in-vocabulary ones. Out-of-vocabulary tokens leave no hole.

    Frequent words are looked up where the tokens are (see ``look_up``). Each line's kept
    tokens are packed into arrays before the shuffle (see ``packed``): only line-level rows
    move, and positions come from per-line offsets plus the index in those arrays.
    """
    with_tok = with_tokens(lines, lower)
    toks = with_tok.select("line_id", F.posexplode("tokens").alias("i", "word"))
    kept = look_up(toks, vocab.select("word", "word_id"), "word").select("line_id", "i", F.col("word_id").cast("int").alias("word_id"))
    line_counts = with_tok.select("line_id", "doc_key", "line_no", "n_tokens").join(
        packed(kept, ["line_id"], ["i", "word_id"]), "line_id", "left"
    )
    line_counts = line_counts.withColumn("n_kept", F.coalesce(F.when(F.col("i").isNotNull(), F.size("i")), F.lit(0)).cast("long"))
    starts = line_starts(line_counts, ["n_tokens", "n_kept"])
    out = starts.select(
        "line_id", "doc_key", "line_no", "before_n_tokens", "before_n_kept",
        F.posexplode(F.arrays_zip("i", "word_id")).alias("_r", "_t"),
    ).select(
        "line_id",
        "doc_key",
        "line_no",
        F.col("_t.i").alias("i"),
        (F.col("before_n_kept") + F.col("_r")).alias("pos"),
        (F.col("before_n_tokens") + F.col("_t.i")).alias("src_pos"),
        F.col("_t.word_id").alias("word_id"),
    )
    if with_words:
        out = look_up(out, vocab.select("word_id", "word"), "word_id").select(*out.columns, "word")
    return out


def renumber(kept: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Re-number a filtered token table gap-free per document (and per ``extra_keys``).

    ``kept`` needs line_id, doc_key, line_no and i. Returns its columns with ``pos``
    replaced by the new position. Like ``encode``, each line's surviving tokens are
    packed into arrays, so only line-level rows shuffle. They are stored, because both the
    totals of blocks and the positions read them.
    """
    keys = [*extra_keys, "line_id", "doc_key", "line_no"]
    carried = [c for c in kept.columns if c not in (*keys, "i", "pos")]
    if "i" not in kept.columns:
        raise ValueError("renumber needs the index i of each token in its line")
    per_line = stored(packed(kept, keys, ["i", *carried]).withColumn("n", F.size("i").cast("long")), "kept-tokens")
    starts = line_starts(per_line, ["n"], extra_keys)
    out = starts.select(*keys, "before_n", F.posexplode(F.arrays_zip("i", *carried)).alias("_r", "_t"))
    return out.select(
        *keys, *[F.col("_t")[c].alias(c) for c in ("i", *carried)], (F.col("before_n") + F.col("_r")).alias("pos")
    ).select(*[c for c in kept.columns if c != "pos"], "pos")


def doc_sizes(seq: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """doc_key (and extra keys) with ``n``: the number of tokens of each sequence."""
    return seq.groupBy(*extra_keys, "doc_key").agg(F.count(F.lit(1)).alias("n"))


def doc_order_starts(doc_counts: DataFrame, values: list[str]) -> DataFrame:
    """doc_key and ``start_<v>`` for each of ``values``: its sum over documents with a lower doc_key."""
    idx = global_index(doc_counts.select("doc_key", *values), [F.col("doc_key")], "_i")
    # Prefix over documents: blocks of 4096 consecutive documents in doc_key order.
    return blocked_running_sum(idx, [], F.floor(F.col("_i") / 4096), ["_i"], values, prefix="start_").select(
        "doc_key", *(f"start_{v}" for v in values)
    )


ship_by_value(__name__)
