"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of all text over its present share. Each
document is repeated a number of times drawn from the Poisson distribution with that
mean: a hash of the document gives a uniform number, which is looked up in the inverted
distribution. The copies are then shuffled globally.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 17
#: Sources whose distributions are broadcast at most; more are joined by a shuffle.
BROADCAST_SOURCES = 50_000


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, size): characters of each source, each document counting one more."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)) + F.lit(1).cast("bigint"))
    return docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): sizes raised to ``power``, which lifts small sources over large ones."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def _distribution(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... with mean ``rate``, until they reach 1."""
    most = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.array(F.exp(-rate)).alias("sums"), (-rate).alias("log"))

    def more(a: Column, k: Column) -> Column:
        log = a["log"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + F.exp(log))).alias("sums"), log.alias("log"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, more, lambda a: a["sums"]))


def mix(
    docs: DataFrame, weights: DataFrame, sizes: DataFrame | None = None, seed: int = SEED,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """``docs`` with each row repeated to meet ``weights`` (source, weight), in random order.

    Weights are relative; the expected amount of text stays as it is. The column ``copy``
    numbers a row's copies from 1 and replaces a column of that name; all others stay. NULL is a source like
    any other. Sources without a positive weight are left out, rows with NULL or empty text
    are repeated like others, and rows alike in id and text get the same number of copies.
    The same seed gives the same copies.
    """
    sizes = source_sizes(docs, source_col, text_col) if sizes is None else sizes
    wanted = weights.where("weight > 0").select(F.col("source").alias("named"), "weight")
    rates = sizes.join(wanted, F.col("source").eqNullSafe(F.col("named"))).select("source", "size", "weight")
    total = rates.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"), F.count("*").alias("n")).first()
    rate = F.col("weight") / F.lit(float(total["weight"] or 1)) * F.lit(float(total["size"] or 1)) / F.col("size")
    rates = rates.select("source", _distribution(rate).alias("sums"))
    if total["n"] <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    docs = docs.drop("copy")
    own = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    uniform = (F.shiftrightunsigned(own, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    # The row is one column meanwhile, so that its names can't clash with those used here.
    drawn = docs.select(F.struct("*").alias("row"), docs[source_col].alias("named"), own.alias("hash"), uniform.alias("uniform"))
    drawn = drawn.join(rates, F.col("named").eqNullSafe(F.col("source")))
    copies = F.size(F.filter("sums", lambda p: p <= F.col("uniform")))
    drawn = drawn.select("row", "hash", copies.alias("copies")).where("copies > 0")
    out = drawn.select("row", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "hash", "copy")
    out = out.select("row", "copy", order.alias("order")).repartition("order").sortWithinPartitions("order")
    return out.select("row.*", "copy")
