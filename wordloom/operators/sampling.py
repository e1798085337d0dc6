"""Random but repeatable sampling: subsampling, window radii, noise words, batches, init.

Every draw is a keyed hash (see ``functions.random``), so results do not depend on
partitioning and a retried task draws the same values.

Negative sampling uses integer noise weights so prefix sums are exact whatever the
summation order. Word ``i`` owns the interval ``[lo, hi)`` of ``[0, total)``. A draw
that must avoid word ``f`` takes ``r`` uniform in ``[0, total - w_f)`` and skips over
``f``'s interval, which is exactly the distribution rejection sampling gives. The
owner of ``r`` is found with an equi-join on fixed-width buckets of ``[0, total)``
(each interval is listed under every bucket it touches) followed by a range filter,
so there is no nested-loop join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.random import permuted, uniform
from .corpus import doc_order_starts, look_up, renumber
from .indexing import blocked_running_sum, global_index
from ..session import materialize, ship_by_value

CDF_BLOCK = 4096
MAX_INT_WEIGHT_TOTAL = 2**52
BROADCAST_MAX_BUCKET_ROWS = 4_000_000


def keep_probabilities(vocab: DataFrame, t: float) -> DataFrame:
    """word_id, word, count, freq, keep_prob = min(1, (sqrt(f/t) + 1) * t / f); 1 when t <= 0."""
    total = vocab.agg(F.sum("count").alias("_total"))
    # A word never seen (count 0, possible for a model's vocabulary) has no tokens to drop.
    freq = F.when(F.col("_total") > 0, F.col("count") / F.col("_total")).otherwise(F.lit(0.0))
    keep = F.when(freq > 0, F.least(F.lit(1.0), (F.sqrt(freq / F.lit(t)) + 1.0) * F.lit(t) / freq)).otherwise(
        F.lit(1.0)
    ) if t > 0 else F.lit(1.0)
    # The total is a single row, so broadcasting it is bounded.
    return vocab.crossJoin(F.broadcast(total)).select(
        "word_id", "word", "count", freq.alias("freq"), keep.cast("double").alias("keep_prob")
    )


def surviving(encoded: DataFrame, vocab: DataFrame, t: float, seed: int, epoch: int | F.Column = 1) -> DataFrame:
    """The tokens of ``encoded`` that subsampling keeps, as they are. The draw is keyed by (seed, epoch, doc_key, src_pos)."""
    kp = keep_probabilities(vocab, t).select("word_id", "keep_prob")
    ep = epoch if isinstance(epoch, F.Column) else F.lit(epoch)
    joined = look_up(encoded, kp, "word_id")
    return joined.where(uniform(seed, "subsample", ep, "doc_key", "src_pos") < F.col("keep_prob")).drop("keep_prob")


def subsample(encoded: DataFrame, vocab: DataFrame, t: float, seed: int, epoch: int | F.Column = 1) -> DataFrame:
    """Keep each token with its word's keep probability; renumber ``pos`` gap-free per document.

    ``encoded`` carries line_id, doc_key, line_no, i, pos, src_pos, word_id.
    """
    return renumber(surviving(encoded, vocab, t, seed, epoch), ("epoch",) if "epoch" in encoded.columns else ())


def window_radius(seed: int, window: int, epoch: int | F.Column = 1, keys: tuple[str, ...] = ("doc_key", "pos")) -> F.Column:
    """A radius uniform in 1..window keyed by (seed, epoch, keys)."""
    ep = epoch if isinstance(epoch, F.Column) else F.lit(epoch)
    return (F.lit(1) + F.floor(uniform(seed, "window", ep, *keys) * window)).cast("int")


def noise_weights(vocab: DataFrame, power: float = 0.75) -> DataFrame:
    """word_id, weight = count^power, prob = weight / sum(weight)."""
    w = vocab.select("word_id", F.pow(F.col("count").cast("double"), F.lit(power)).alias("weight"))
    total = w.agg(F.sum("weight").alias("_tw"))
    return w.crossJoin(F.broadcast(total)).select("word_id", "weight", (F.col("weight") / F.col("_tw")).alias("prob"))


def noise_cdf(vocab: DataFrame, power: float = 0.75) -> DataFrame:
    """word_id, cdf: running sum of prob in word_id order; the last row is exactly 1.0."""
    nw = noise_weights(vocab, power)
    run = blocked_running_sum(
        nw, [], F.floor(F.col("word_id") / CDF_BLOCK), ["word_id"], ["weight"], prefix="cum_", inclusive=True
    )
    agg = nw.agg(F.sum("weight").alias("_tw"), F.max("word_id").alias("_last"))
    out = run.crossJoin(F.broadcast(agg))
    return out.select(
        "word_id",
        F.when(F.col("word_id") == F.col("_last"), F.lit(1.0)).otherwise(F.col("cum_weight") / F.col("_tw")).alias("cdf"),
    )


def integer_noise(vocab: DataFrame, power: float = 0.75) -> tuple[DataFrame, int, int]:
    """Integer noise intervals: (word_id, lo, hi) plus the total and the bucket width.

    Weights are ``round(count^power * scale)`` with ``scale`` a power of two chosen so
    the total stays below 2^52 (exact in a double).
    """
    w = vocab.select("word_id", F.pow(F.col("count").cast("double"), F.lit(power)).alias("weight"))
    row = w.agg(F.sum("weight"), F.count(F.lit(1))).first()
    total_weight, n_words = float(row[0] or 0.0), int(row[1])
    if n_words == 0:
        raise ValueError("the vocabulary is empty")
    # Words that the corpus never uses weigh nothing; without any other word all weigh the same.
    scale = 2.0 ** min(30, math.floor(math.log2(MAX_INT_WEIGHT_TOTAL / (total_weight * 1.01)))) if total_weight else 1.0
    iw = w.select("word_id", F.greatest(F.lit(1), F.round(F.col("weight") * scale)).cast("long").alias("iw"))
    run = blocked_running_sum(iw, [], F.floor(F.col("word_id") / CDF_BLOCK), ["word_id"], ["iw"], prefix="before_")
    intervals = run.select("word_id", F.col("before_iw").alias("lo"), (F.col("before_iw") + F.col("iw")).alias("hi"))
    total = int(intervals.agg(F.max("hi")).first()[0])
    width = total // n_words + 1
    return intervals, total, width


def noise_buckets(intervals: DataFrame, width: int) -> DataFrame:
    """Each interval listed under every fixed-width bucket of [0, total) it overlaps."""
    first = F.floor(F.col("lo") / width)
    last = F.floor((F.col("hi") - 1) / width)
    return intervals.select("word_id", "lo", "hi", F.explode(F.sequence(first, last)).alias("bucket"))


def draw_avoiding(
    requests: DataFrame,
    intervals: DataFrame,
    total: int,
    width: int,
    forbidden_col: str,
    seed: int,
    tag: str,
    key_cols: list[str],
) -> DataFrame:
    """For each request row, one noise id drawn by weight over all ids except ``forbidden_col``.

    Returns the request columns plus ``noise_id``.
    """
    cols = requests.columns
    fb = intervals.select(
        F.col("word_id").alias(forbidden_col), F.col("lo").alias("_flo"), (F.col("hi") - F.col("lo")).alias("_fw")
    )
    if intervals.count() < 2:
        raise ValueError("noise sampling needs at least two vocabulary words")
    small = intervals.count() * 2 <= BROADCAST_MAX_BUCKET_ROWS
    req = requests.join(F.broadcast(fb) if small else fb, forbidden_col)
    u = uniform(seed, tag, *key_cols)
    r0 = F.floor(u * (F.lit(total) - F.col("_fw"))).cast("long")
    req = req.withColumn("_r", F.when(r0 >= F.col("_flo"), r0 + F.col("_fw")).otherwise(r0))
    req = req.withColumn("bucket", F.floor(F.col("_r") / width))
    buckets = noise_buckets(intervals, width).select(F.col("word_id").alias("noise_id"), "lo", "hi", "bucket")
    hit = req.join(F.broadcast(buckets) if small else buckets, "bucket").where(
        (F.col("_r") >= F.col("lo")) & (F.col("_r") < F.col("hi"))
    )
    return hit.select(*cols, F.col("noise_id").cast("int"))


# Vocabularies up to this size are looked up in-task from a broadcast array of interval
# ends (8 bytes a word, 160 MB at the bound); larger ones use the bucket join.
BROADCAST_MAX_NOISE_WORDS = 20_000_000


def _interval_ends(intervals: DataFrame, n_words: int) -> np.ndarray:
    """``hi`` of every word in id order; ids must be dense 0..V-1. At most V rows reach the driver."""
    ends = intervals.select("word_id", "hi").toPandas().sort_values("word_id")
    if len(ends) != n_words or int(ends["word_id"].iloc[-1]) != n_words - 1:
        raise ValueError("noise sampling needs dense word ids 0..V-1")
    return ends["hi"].to_numpy(dtype=np.int64)


def _draw_mapper(ends_b, total: int, k: int, forbidden_col: str, out_col: str, keep: list[str]):
    def run(batches):
        hi = ends_b.value
        lo = np.concatenate(([0], hi[:-1]))
        own = hi - lo
        for rb in batches:
            forbid = rb.column(forbidden_col).to_numpy(zero_copy_only=False).astype(np.int64)
            u = rb.column("_u").flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            avail = (total - own[forbid]).astype(np.float64)
            r = np.floor(u * avail[:, None]).astype(np.int64)
            r = np.where(r >= lo[forbid][:, None], r + own[forbid][:, None], r)
            ids = np.searchsorted(hi, r, side="right").astype(np.int32)
            offsets = pa.array(np.arange(0, (len(forbid) + 1) * k, k, dtype=np.int32))
            drawn = pa.ListArray.from_arrays(offsets, pa.array(ids.ravel()))
            yield pa.RecordBatch.from_arrays([rb.column(c) for c in keep] + [drawn], names=[*keep, out_col])

    return run


def attach_draws(
    df: DataFrame, vocab: DataFrame, k: int, forbidden_col: str, seed: int, tag: str,
    key_cols: list, power: float = 0.75, out_col: str = "negative_ids",
) -> DataFrame:
    """Add ``out_col``: k noise ids per row drawn by weight, never the row's ``forbidden_col``.

    Draws are keyed uniforms computed in the JVM; the owner of each draw is found with
    a binary search over the broadcast interval ends inside ``mapInArrow``, so the rows
    are never exploded, joined or regrouped. A vocabulary above
    ``BROADCAST_MAX_NOISE_WORDS`` falls back to the bucket join.
    """
    intervals, total, width = integer_noise(vocab, power)
    n_words = intervals.count()
    if n_words < 2:
        raise ValueError("noise sampling needs at least two vocabulary words")
    cols = df.columns
    if k < 1:
        return df.withColumn(out_col, F.array().cast("array<int>"))
    if n_words > BROADCAST_MAX_NOISE_WORDS:
        return _attach_by_join(df, intervals, total, width, k, forbidden_col, seed, tag, key_cols, out_col)
    spark = df.sparkSession
    ends_b = spark.sparkContext.broadcast(_interval_ends(intervals, n_words))
    u = F.transform(F.sequence(F.lit(1), F.lit(k)), lambda slot: uniform(seed, tag, *key_cols, slot))
    staged = df.withColumn("_u", u)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, T.ArrayType(T.IntegerType()))])
    return staged.mapInArrow(_draw_mapper(ends_b, total, k, forbidden_col, out_col, cols), schema)


def _attach_by_join(df, intervals, total, width, k, forbidden_col, seed, tag, key_cols, out_col):
    cols = df.columns
    req = df.select(*cols, F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_slot"))
    drawn = draw_avoiding(req, intervals, total, width, forbidden_col, seed, tag, [*key_cols, "_slot"])
    grouped = drawn.groupBy(*cols).agg(F.array_sort(F.collect_list(F.struct("_slot", "noise_id"))).alias("_d"))
    return grouped.select(*cols, F.transform("_d", lambda x: x["noise_id"]).alias(out_col))


def sample_noise_words(vocab: DataFrame, k: int, seed: int, power: float = 0.75) -> DataFrame:
    """word_id, slot 1..k, noise_id: k weighted draws per word, never the word itself."""
    words = vocab.select("word_id")
    drawn = attach_draws(words, vocab, k, "word_id", seed, "noise", ["word_id"], power, "_n")
    return drawn.select("word_id", F.posexplode("_n").alias("slot", "noise_id")).select(
        "word_id", (F.col("slot") + 1).cast("int").alias("slot"), F.col("noise_id").cast("int")
    )


def sample_negatives(
    pairs: DataFrame, vocab: DataFrame, k: int, seed: int, power: float = 0.75, epoch: int = 1,
    key_cols: tuple[str, ...] = ("doc_key", "pos", "offset"),
) -> DataFrame:
    """Attach ``negative_ids``: k draws per pair by noise weight, never the pair's context."""
    return attach_draws(pairs, vocab, k, "context_id", seed, "negative", [F.lit(epoch), *key_cols], power)


def assign_batches(pairs: DataFrame, batch_size: int) -> DataFrame:
    """batch_id of any pairs in the unshuffled order: |offset|, left before right, doc_key, pos."""
    order = [F.abs("offset"), (F.col("offset") > 0), F.col("doc_key"), F.col("pos")]
    idx = global_index(pairs, order, "_rank")
    return idx.withColumn("batch_id", F.floor(F.col("_rank") / batch_size).cast("long")).drop("_rank")


def window_ranks(pairs: DataFrame, doc_sizes: DataFrame, window: int) -> tuple[DataFrame, int]:
    """All pairs of a fixed window with ``_rank``, their place in the unshuffled order, and their number.

    ``doc_sizes`` holds doc_key and the number of tokens ``n``. A document has ``n - d``
    pairs at each side of distance ``d``, in the order of positions. So a pair's rank
    follows from its position and the sizes of the documents before its own, without a sort.
    """
    distances = range(1, window + 1)
    counts = doc_sizes.select("doc_key", *(F.greatest(F.col("n") - d, F.lit(0)).cast("long").alias(f"n{d}") for d in distances))
    before = materialize(doc_order_starts(counts, [f"n{d}" for d in distances]))
    totals = counts.agg(*(F.sum(c) for c in counts.columns[1:])).first()
    starts, done = {}, 0
    for d, total in zip(distances, totals):
        starts[-d], starts[d] = done, done + (total or 0)
        done += 2 * (total or 0)
    small = before.count() <= BROADCAST_MAX_DOCS
    joined = pairs.join(F.broadcast(before) if small else before, "doc_key")
    offset = F.col("offset")
    rank = F.coalesce(*(F.when(offset == o, F.lit(start) + F.col(f"start_n{abs(o)}") + F.col("pos") + min(o, 0)) for o, start in starts.items()), F.lit(0))
    return joined.select(*pairs.columns, rank.cast("long").alias("_rank")), done


def assign_window_batches(pairs: DataFrame, doc_sizes: DataFrame, window: int, batch_size: int) -> DataFrame:
    """As ``assign_batches``, for all pairs of a fixed window, without sorting them (see ``window_ranks``)."""
    if window < 1:
        return assign_batches(pairs, batch_size)
    ranked, _ = window_ranks(pairs, doc_sizes, window)
    return ranked.withColumn("batch_id", F.floor(F.col("_rank") / batch_size).cast("long")).drop("_rank")


def shuffle_window_batches(
    pairs: DataFrame, doc_sizes: DataFrame, window: int, batch_size: int, seed: int, epoch: int = 1
) -> DataFrame:
    """As ``shuffle_batches``, for all pairs of a fixed window, without moving them.

    The pairs' places in the unshuffled order are permuted by a keyed function.
    """
    if window < 1:
        return shuffle_batches(pairs, batch_size, seed, epoch)
    ranked, n_pairs = window_ranks(pairs, doc_sizes, window)
    mixed = permuted(ranked, "_rank", n_pairs, seed, "shuffle", F.lit(epoch))
    return mixed.withColumn("batch_id", F.floor(F.col("_rank") / batch_size).cast("long")).drop("_rank")


# Documents whose places in the order are broadcast to their pairs.
BROADCAST_MAX_DOCS = 1_000_000
# Pairs that are ranked together in a shuffled order.
SHUFFLE_BLOCK_PAIRS = 1 << 16


def shuffle_batches(pairs: DataFrame, batch_size: int, seed: int, epoch: int = 1, n_pairs: int | None = None) -> DataFrame:
    """batch_id after a uniform, repeatable permutation of all pairs of the epoch.

    The permutation is the order of a keyed uniform draw. Because the key is uniform,
    ``floor(key * blocks)`` cuts the order into blocks of about equal size: blocks are
    counted, their starts prefix-summed over the few block totals, and each pair's rank
    is its block's start plus its rank inside the block. One shuffle by block, no global
    sort. ``n_pairs``, counted if not given, sets the number of blocks.
    """
    blocks = max(1, (pairs.count() if n_pairs is None else n_pairs) // SHUFFLE_BLOCK_PAIRS)
    key = uniform(seed, "shuffle", F.lit(epoch), "doc_key", "pos", "offset")
    keyed = pairs.withColumn("_key", key).withColumn("_one", F.lit(1).cast("long"))
    ranked = blocked_running_sum(
        keyed, [], F.floor(F.col("_key") * blocks), ["_key", "doc_key", "pos", "offset"], ["_one"], prefix="_rank"
    )
    return ranked.withColumn("batch_id", F.floor(F.col("_rank_one") / batch_size).cast("long")).drop(
        "_rank_one", "_key", "_one"
    )


def init_vectors(seed: int, side: str, dim: int, scale: float) -> F.Column:
    """``dim`` float32 values uniform in [-scale/dim, scale/dim), keyed by (seed, side, word_id, d)."""
    bound = scale / dim
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda d: ((uniform(seed, "init-" + side, F.col("word_id"), d) * 2.0 - 1.0) * F.lit(bound)).cast("float"),
    )


def init_embeddings(vocab: DataFrame, dim: int, scale: float = 0.5, seed: int = 42) -> DataFrame:
    """word_id, word, w_in, w_out: both matrices random (w_out is not zero)."""
    if dim < 1:
        raise ValueError("embed_dim must be positive")
    return vocab.select("word_id", "word", init_vectors(seed, "in", dim, scale).alias("w_in"),
                        init_vectors(seed, "out", dim, scale).alias("w_out"))


ship_by_value(__name__)
