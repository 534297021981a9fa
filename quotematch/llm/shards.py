"""Spreading documents over shards by a hierarchical weighted hash tree.

Shards sit in racks, racks in regions.  A key descends the tree: at each level every
child draws an exponential number from a hash of key and child, divided by the child's
weight, and the smallest draw wins.  A child is so chosen in proportion to its weight,
and a change of weights moves rows only into or out of the subtrees whose weight changed.
A shard that opens a region of its own therefore takes rows into itself and moves no others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, text_or_empty

SHARDS = 40
# Rows numbered by one task.
ROWS_NUMBERED_TOGETHER = 100_000


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards, filled into racks and regions in order."""
    return [Shard(i // (per_rack * racks_per_region), i // per_rack, i) for i in range(shards)]


def grown_tree(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a new region of its own."""
    return [*tree, Shard(*(1 + max(getattr(s, level) for s in tree) for level in ("region", "rack", "shard")), weight)]


def choose_shard(tree: list[Shard], key: Column) -> Column:
    """The shard that ``key`` reaches from the top of ``tree``."""
    return _descend(tree, key, ["region", "rack", "shard"]).cast("int")


def _descend(shards: list[Shard], key: Column, levels: list[str]) -> Column:
    level, below = levels[0], levels[1:]
    children = {i: [s for s in shards if getattr(s, level) == i] for i in sorted({getattr(s, level) for s in shards})}
    if len(children) == 1:
        chosen = None
    else:
        chosen = F.array_min(F.array(*(
            F.struct(_draw(key, f"{level} {i}", sum(s.weight for s in own)).alias("draw"), F.lit(i).alias("child"))
            for i, own in children.items()
        )))["child"]
    if not below:
        return F.lit(next(iter(children))) if chosen is None else chosen
    if chosen is None:
        return _descend(shards, key, below)
    paths = [F.when(chosen == i, _descend(own, key, below)) for i, own in children.items()]
    return F.coalesce(*paths)


def _draw(key: Column, child: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(weight))


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    The key alone decides the shard; rows without a key share one.  Places follow the key
    within parts of a shard that are small enough for one task; rows with equal keys take
    neighbouring places in any order.  Columns named ``shard`` or ``slot`` are replaced.
    """
    parts = 1 + docs.count() // (len(tree) * ROWS_NUMBERED_TOGETHER)
    part = F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts))

    def placed(df: DataFrame) -> DataFrame:
        return df.withColumns({"shard": choose_shard(tree, F.col(key)), "_part": part})

    before = Window.partitionBy("_s").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(docs.select(key)).groupBy(F.col("shard").alias("_s"), F.col("_part").alias("_p")).count()
    starts = counts.select("_s", "_p", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    rows = placed(docs).withColumn("_within", within)
    return (
        rows.join(starts, (rows["shard"] == starts["_s"]) & (rows["_part"] == starts["_p"]))
        .withColumn("slot", F.col("_start") + F.col("_within") - 1)
        .drop("_part", "_within", "_s", "_p", "_start")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents over 40 equal shards by their id, and where each would be with one more."""
    tree = even_tree(SHARDS)
    sized = read_documents(spark, root).select(
        "doc_id",
        (F.octet_length(text_or_empty()) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(sized, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        choose_shard(grown_tree(tree), F.col("doc_id")).alias("grown_shard"),
    )
