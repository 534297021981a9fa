"""Consecutive ids in a sort order, without a global window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted; each row takes
``monotonically_increasing_id()`` (partition index in the upper bits, position
within the partition in the lower 33 bits), and that numbered table is
checkpointed to the shared checkpoint folder; the per-partition row counts (one
row per partition, a bounded table) give each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotematch.session import cut_lineage

_LOW_BITS = 33


def with_consecutive_ids(df: DataFrame, order_by: list, id_col: str, start: Column | int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position of the row in ``order_by`` order.

    Rows equal in every ``order_by`` column take consecutive ids in some order.
    ``start`` may be a column (for instance a scalar subquery of a current max id).
    """
    # The positions are read twice (counts, then the join); a reliable
    # checkpoint fixes them once, so a recomputation after executor loss
    # cannot renumber one side only.
    ordered = cut_lineage(df.sort(*order_by).withColumn("_mono", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftrightunsigned("_mono", _LOW_BITS)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    )
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition of the sorted data: small by construction.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (start_col + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")
    ).drop("_mono", "_part", "_pos", "_off")
