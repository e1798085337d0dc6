"""Ordered numbering without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. The helpers here
number rows in a global or per-group order while keeping the work spread out:

* ``global_index`` range-partitions the rows by the order (Spark samples the key
  distribution for the bounds), takes each row's rank inside its partition from a
  partition-stamped id, and adds the row counts of the earlier partitions. Only one
  count per partition reaches the driver side of the plan.
* ``blocked_running_sum`` adds to each row the total of a value over the rows before
  it in its group, using an order-preserving block key: block totals are summed
  first (map-side partial aggregation), prefix-summed over the few blocks of a group,
  and then finished inside each block. A group holding a third of all rows is still
  cut into many blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def global_index(df: DataFrame, order: Sequence[Column | str], out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ``order``.

    The order must be total (unique keys) for the result to be repeatable. The sorted
    rows are checkpointed, which freezes the partition-stamped ids.
    """
    cols = df.columns
    ordered = df.repartitionByRange(num_partitions, *order) if num_partitions else df.orderBy(*order)
    if num_partitions:
        ordered = ordered.sortWithinPartitions(*order)
    stamped = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    parts = stamped.groupBy(F.shiftright("_mid", _ROW_BITS).alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    parts = parts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    joined = stamped.join(F.broadcast(parts), F.shiftright(stamped["_mid"], _ROW_BITS) == parts["_part"])
    return joined.select(*cols, (F.col("_before") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))).alias(out_col))


def blocked_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    values: Sequence[str],
    prefix: str = "before_",
    inclusive: bool = False,
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its sum over earlier rows of the group.

    ``block`` must be an order-preserving coarsening of ``order`` within a group (rows
    of a lower block come first). With ``inclusive`` the row's own value is included.
    """
    cols = df.columns
    keyed = df.withColumn("_blk", block)
    totals = keyed.groupBy(*group_cols, "_blk").agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    wb = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *group_cols, "_blk", *[F.coalesce(F.sum(f"_bt_{v}").over(wb), F.lit(0)).alias(f"_bs_{v}") for v in values]
    )
    joined = keyed.join(starts, [*group_cols, "_blk"])
    end = 0 if inclusive else -1
    wr = Window.partitionBy(*group_cols, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return joined.select(
        *cols, *[(F.col(f"_bs_{v}") + F.coalesce(F.sum(v).over(wr), F.lit(0))).alias(prefix + v) for v in values]
    )
