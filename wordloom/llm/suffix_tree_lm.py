"""Language-model scores from a probabilistic suffix tree over bytes.

A state of the tree is a context of up to six bytes. A context becomes a state if it is
frequent enough and its next-byte distribution diverges from that of the context one
byte shorter; the suffixes of a state are states too. Distributions are smoothed with
those of the shorter contexts. Each byte of a text is scored by the longest state that
its past ends with.

Texts are lower-cased (A-Z) words with one space between them, and an end mark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.staging import stored
from wordloom.session import ship_by_value

ship_by_value(__name__)

DEPTH = 6
#: Bytes that UTF-8 never uses mark a text's end and what lies before its start.
END, START = 255, 254
#: Share of all bytes that a context must precede. At most 1 / LEAST_SHARE states a length.
LEAST_SHARE = 1e-5
LEAST_DIVERGENCE = 0.01
SMOOTHING = 8.0
#: Share of all tokens above which a word's count is sent to every task; at most 250,000 words.
FREQUENT_SHARE = 4e-6
#: Bytes or distinct words held before partial counts are passed on.
HELD_BYTES, HELD_WORDS = 1 << 22, 1 << 19


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def packed_steps(lines: list[bytes]) -> np.ndarray:
    """For each byte and end mark of the lines: the six bytes before it and itself, as one number."""
    data = np.frombuffer(b"".join(bytes([START]) * DEPTH + x + bytes([END]) for x in lines), np.uint8).astype(np.int64)
    steps = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        steps = steps << 8 | data[k : k + len(steps)]
    return steps[data[DEPTH:] != START]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the only column of ``texts``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(words_of(text.as_py()))
                if len(found) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
                    found = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_steps(texts: DataFrame) -> DataFrame:
    """(step, n): how often each byte follows each six bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, sums = [], 0, (np.empty(0, np.int64), np.empty(0, np.int64))

        def added() -> tuple[np.ndarray, np.ndarray]:
            steps, n = np.unique(packed_steps(held), return_counts=True)
            both, at = np.unique(np.concatenate([sums[0], steps]), return_inverse=True)
            return both, np.bincount(at, np.concatenate([sums[1], n]), len(both)).astype(np.int64)

        for batch in batches:
            for text in batch.column(0):
                held.append(b" ".join(words_of(text.as_py())))
                size += len(held[-1])
                if size > HELD_BYTES:
                    sums, held, size = added(), [], 0
                    if len(sums[0]) > HELD_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["step", "n"])
                        sums = (np.empty(0, np.int64), np.empty(0, np.int64))
        if held:
            sums = added()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], names=["step", "n"])

    return texts.mapInArrow(counted, "step bigint, n bigint").groupBy("step").agg(F.sum("n").alias("n"))


class SuffixTree:
    """States by context length, and the log10 probabilities of each state's next bytes."""

    def __init__(self, contexts: list[np.ndarray], table: np.ndarray) -> None:
        self.contexts, self.table = contexts, table

    def log_probabilities(self, steps: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(steps, return_inverse=True)
        state, first = np.zeros(len(distinct), np.int64), 1
        for length, own in enumerate(self.contexts, 1):
            if len(own):
                past = distinct >> 8 & ((1 << 8 * length) - 1)
                place = np.minimum(np.searchsorted(own, past), len(own) - 1)
                state = np.where(own[place] == past, first + place, state)
            first += len(own)
        return self.table[state, distinct & 255][at]


def learn(texts: DataFrame, least_share: float = LEAST_SHARE, least_divergence: float = LEAST_DIVERGENCE) -> SuffixTree:
    """The tree over all rows of ``texts``. Only contexts with the least share reach the driver."""
    steps = stored(count_steps(texts), "byte-steps")
    total = steps.agg(F.sum("n")).first()[0] or 0
    suffixes = F.explode(F.array(*[
        F.struct(F.lit(k).alias("length"), F.col("step").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("step")) for k in range(DEPTH + 1)
    ]))
    each = steps.select(suffixes.alias("s"), "n").groupBy("s.length", "s.step").agg(F.sum("n").alias("n"))
    past = F.shiftright("step", 8).alias("past")
    nexts = F.collect_list(F.struct(F.col("step").bitwiseAND(255).alias("next"), "n"))
    grouped = each.groupBy("length", past).agg(nexts.alias("nexts"), F.sum("n").alias("total"))
    rows = grouped.where(F.col("total") >= max(1.0, least_share * total)).select("length", "past", F.explode("nexts").alias("x"))
    found = rows.select("length", "past", "x.next", "x.n").toArrow()
    length, past, after, n = (found.column(k).to_numpy() for k in range(4))
    counts, seen = [], []
    for k in range(DEPTH + 1):
        own = length == k
        names, at = np.unique(past[own], return_inverse=True)
        sums = np.zeros((max(len(names), int(k == 0)), 256))
        np.add.at(sums, (at, after[own]), n[own])
        counts.append(sums)
        seen.append(names)
    root = (counts[0] + 0.01) / (counts[0].sum() + 2.56)
    chances, keep, parents = [root], [np.ones(1, bool)], [np.zeros(1, np.int64)]
    for k in range(1, DEPTH + 1):
        parent = np.searchsorted(seen[k - 1], seen[k] & ((1 << 8 * (k - 1)) - 1)) if k > 1 else np.zeros(len(seen[k]), np.int64)
        before = chances[k - 1][parent]
        own = (counts[k] + SMOOTHING * before) / (counts[k].sum(axis=1, keepdims=True) + SMOOTHING)
        chances.append(own)
        keep.append((own * np.log(own / before)).sum(axis=1) >= least_divergence)
        parents.append(parent)
    for k in range(DEPTH, 1, -1):
        keep[k - 1][parents[k][keep[k]]] = True
    table = np.log10(np.concatenate([c[k] for c, k in zip(chances, keep)])).astype(np.float32)
    return SuffixTree([s[k] for s, k in zip(seen[1:], keep[1:])], table)


def score(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` under models of ``training``.

    Returns (``id_col``, n_tokens, n_known, train_tokens, base_score, score). Tokens are the
    words and one end. ``base_score`` is the log10 probability by word counts plus 0.1,
    ``score`` that by the suffix tree. NULL and blank texts have the end alone. Rows that
    repeat an id are scored one by one. Without training rows every byte is equally likely.
    """
    texts = training.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = stored(count_words(texts), "word-counts")
    n_texts = texts.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + n_texts, distinct + (n_texts > 0)
    scale = total + 0.1 * (kinds + 1)
    often = max(1, int(FREQUENT_SHARE * total))
    session = docs.sparkSession.sparkContext
    frequent = counts.where(F.col("n") > often).toArrow()
    frequent = session.broadcast(dict(zip(frequent.column(0).to_pylist(), frequent.column(1).to_pylist())))
    tree = session.broadcast(learn(texts))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = frequent.value, tree.value
        logs = {w: float(np.log10((n + 0.1) / scale)) for w, n in known.items()}
        end = float(np.log10((n_texts + 0.1) / scale))

        def result(names: list, lines: list[list[bytes]]) -> pa.RecordBatch:
            joined = [b" ".join(x) for x in lines]
            starts = np.concatenate([[0], np.cumsum([len(x) + 1 for x in joined])[:-1]])
            chances = np.add.reduceat(model.log_probabilities(packed_steps(joined)).astype(np.float64), starts)
            rest = [[w for w in x if w not in logs] for x in lines]
            base = [sum(map(logs.get, [w for w in x if w in logs])) + end for x in lines]
            columns = [pa.array(names, names_type), pa.array([len(x) + 1 for x in lines], pa.int64())]
            columns += [pa.array(base), pa.array(chances), pa.array(rest, pa.list_(pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, names=["id", "n_tokens", "base", "score", "rest"])

        for batch in batches:
            names, lines, size, names_type = [], [], 0, batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                lines.append(words_of(text.as_py()))
                size += sum(map(len, lines[-1]))
                if size > HELD_BYTES:
                    yield result(names, lines)
                    names, lines, size = [], [], 0
            if names:
                yield result(names, lines)

    out = rows.mapInArrow(scored, f"id {kind}, n_tokens bigint, base double, score double, rest array<binary>")
    out = stored(out.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    # Rare words meet their counts in a join; no word of it is frequent in the training rows.
    rare = out.select("row", F.explode("rest").alias("word")).join(counts.where(F.col("n") <= often), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row").agg(
        F.sum(F.log10((n + 0.1) / F.lit(float(scale)))).alias("more"), F.sum((n == 0).cast("bigint")).alias("unknown")
    )
    end_unknown = int(n_texts == 0)
    return out.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - end_unknown).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
    )
