"""Skip-gram pairs from id sequences.

A sequence is cut into chunks of consecutive positions. Each chunk also receives the
``window`` tokens on either side of it, as contexts only. Tokens are packed into arrays
before they are grouped by (sequence, chunk), so no single token is shuffled or sorted,
and a center's contexts are the values of its chunk's array moved by each offset. Task
size is bounded by the chunk, so one document holding a third of the corpus is still
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import packed

CHUNK = 8192


def _empty_pairs(tokens: DataFrame, seq_cols: Sequence[str], pos_col: str) -> DataFrame:
    return tokens.select(
        *seq_cols,
        F.col(pos_col).alias("pos"),
        F.lit(0).alias("offset"),
        F.lit(0).alias("center_id"),
        F.lit(0).alias("context_id"),
    ).where(F.lit(False))


def window_pairs(
    tokens: DataFrame,
    window: int,
    seq_cols: Sequence[str] = ("doc_key",),
    pos_col: str = "pos",
    id_col: str = "word_id",
    radius_col: str | None = None,
    center_filter: F.Column | None = None,
    chunk: int = CHUNK,
    id_type: str = "int",
    ahead_only: bool = False,
) -> DataFrame:
    """Every (center, context) pair at offsets -window..-1, 1..window within a sequence.

    ``pos_col`` must number each sequence gap-free from 0. With ``radius_col`` a center
    keeps only offsets with ``|offset| <= radius``. ``center_filter`` (over ``id_col``)
    restricts which centers emit pairs; all tokens still serve as contexts. ``id_type`` is
    the type of both ids in the result; a struct carries more of each token along. With
    ``ahead_only`` the offsets are 1..window.
    Returns seq cols, pos, offset, center_id, context_id.
    """
    seq_cols = list(seq_cols)
    if window < 1:
        return _empty_pairs(tokens, seq_cols, pos_col)
    c = max(int(chunk), 2 * window + 1)
    pos = F.col(pos_col)
    chunks = F.sequence(F.floor(F.greatest(pos - window, F.lit(0)) / c), F.floor((pos + window) / c))
    columns = ["pos", "center_id", *([radius_col] if radius_col else [])]
    rows = tokens.select(F.explode(chunks).alias("_chunk"), *seq_cols, pos.alias("pos"), F.col(id_col).alias("center_id"), *columns[2:])
    none = F.lit(None).cast(rows.schema["center_id"].dataType)
    moved, ctx = [], []
    for offset in (*(() if ahead_only else range(-window, 0)), *range(1, window + 1)):
        ids = F.slice("center_id", offset + 1, c + 2 * window) if offset > 0 else F.concat(F.array_repeat(none, -offset), "center_id")
        moved.append(ids.alias(f"_at{offset}"))
        context = F.col(f"_at{offset}")
        if radius_col:
            context = F.when(F.col(radius_col) >= abs(offset), context)
        ctx.append(F.struct(F.lit(offset).alias("offset"), context.alias("context_id")))
    centers = packed(rows, ["_chunk", *seq_cols], columns).select("_chunk", *seq_cols, F.inline(F.arrays_zip(*columns, *moved)))
    own = centers.where(F.floor(F.col("pos") / c) == F.col("_chunk")).select(*seq_cols, "pos", "center_id", F.array(*ctx).alias("_ctx"))
    if center_filter is not None:
        own = own.where(center_filter)
    # Offsets outside of the sequence or the radius have no context. Dropping them as rows is
    # faster than filtering every center's array.
    exploded = own.select(*seq_cols, "pos", "center_id", F.inline("_ctx")).where(F.col("context_id").isNotNull())
    return exploded.select(
        *seq_cols, "pos", F.col("offset").cast("int"), F.col("center_id").cast(id_type), F.col("context_id").cast(id_type)
    )


def pair_count_closed_form(n: F.Column, window: int) -> F.Column:
    """Pairs a fixed window gives in a sequence of n tokens: sum of min(W,p) + min(W,n-1-p)."""
    if window < 1:
        return F.lit(0).cast("long")
    m = F.least(F.lit(window).cast("long"), n - 1)
    return F.when(n >= 2, 2 * (m * n - m * (m + 1) / 2)).otherwise(0).cast("long")
