"""Keyed random draws.

``rand(seed)`` depends on how rows are partitioned, so a re-run or a task retry on a
different layout would draw differently. Every random choice here is instead a hash
of the seed, a tag naming the purpose and the row's key, which gives the same value
wherever and whenever the row is processed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int | Column, tag: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by (seed, tag, keys)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("bigint")
    cols = [seed_col, F.lit(tag)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(*cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int | Column, tag: str, low: int | Column, high: int | Column, *keys: Column | str) -> Column:
    """A uniform integer in [low, high] determined by (seed, tag, keys)."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return (lo + F.floor(uniform(seed, tag, *keys) * (hi - lo + 1))).cast("int")


# Values of the smaller part of a permuted number, and how often both parts are moved.
_PART, _TURNS = 1024, 3


def permuted(rows: DataFrame, column: str, n: int, seed: int, tag: str, *keys: Column) -> DataFrame:
    """``rows`` with the numbers 0..n-1 in ``column`` exchanged by a random permutation of them.

    The permutation is a function of (seed, tag, keys), so no row needs to know another. A
    number is split into two parts, and each part in turn is moved by a draw keyed by the
    other one (a Feistel network). The parts cover fewer than ``_PART`` numbers from n on; one
    that lands there is moved on until it is below n. Where these end is found beforehand.
    """
    low = max(1, min(_PART, math.isqrt(n)))
    high = max(1, -(-n // low))

    def moved(part: Column, size: int, by: Column, turn: int) -> Column:
        # The inner hash is a constant; only one number a draw is hashed for every row.
        key = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(tag), *keys, F.lit(turn), F.lit(size))
        return F.pmod(part + F.pmod(F.xxhash64(key, by), F.lit(size)), F.lit(size))

    def mixed(numbers: DataFrame) -> DataFrame:
        x = F.col(column).cast("long")
        numbers = numbers.withColumns({"_a": F.pmod(x, F.lit(low)), "_b": F.floor(x / low)})
        for turn in range(_TURNS):
            numbers = numbers.withColumn("_a", moved(F.col("_a"), low, F.col("_b"), turn))
            numbers = numbers.withColumn("_b", moved(F.col("_b"), high, F.col("_a"), turn))
        return numbers.withColumn(column, F.col("_b") * low + F.col("_a")).drop("_a", "_b")

    if low * high == n:
        return mixed(rows)
    above = rows.sparkSession.range(n, low * high, 1, 1).select(F.col("id").alias(column))
    after = [r[0] for r in mixed(above).collect()]
    ends = []
    for x in after:
        # Numbers that only lead to each other are never asked for.
        for _ in after:
            x = x if x < n else after[x - n]
        ends.append(x)
    end = F.array(*map(F.lit, ends)).cast("array<bigint>")[(F.col(column) - n).cast("int")]
    return mixed(rows).withColumn(column, F.when(F.col(column) < n, F.col(column)).otherwise(end))
