"""Stored matches brought up to date after a catalog change, without matching everything anew.

Stored matches hold the best products of every request.  After a change:

* products that are new, or whose part number, origin or vector changed, are matched with all
  requests;
* they compete with the stored matches whose products stay as they were;
* a request may now lack a product that once came just behind its last match.  That can only
  be where its list was full and now ends lower than before.  Those requests alone are matched
  with the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.vectors import vector_key
from quotematch.operators import matching as M
from quotematch.session import cut_lineage

MATCH = ["request_id", "rank", "product_id", "price", "hybrid_score"]


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products of ``new`` that ``old`` lacks or has with another part number, origin or vector."""
    def content(products: DataFrame) -> DataFrame:
        return products.select("id", F.struct("part_number", "origin", vector_key("embedding").alias("vid")).alias("content"))

    before = content(old).withColumnsRenamed({"id": "old_id", "content": "before"})
    same = content(new).join(before, (F.col("id") == F.col("old_id")) & F.col("content").eqNullSafe(F.col("before")))
    return new.join(same.select("id"), "id", "left_anti")


def updated_matches(
    matches: DataFrame, requests: DataFrame, old: DataFrame, new: DataFrame, suppliers: DataFrame,
    name_vectors: DataFrame, params: M.MatchParams = M.MatchParams(),
) -> DataFrame:
    """The matches of ``requests`` with the products ``new``, from their ``matches`` with ``old``.

    Matches have ``request_id``, ``rank``, ``product_id``, ``price`` and ``hybrid_score``.
    """
    changed = cut_lineage(changed_products(old, new))
    prices = new.select(F.col("id").alias("product_id"), "price")
    stay = (
        matches.drop("price").join(changed.select(F.col("id").alias("product_id")), "product_id", "left_anti")
        .join(prices, "product_id").select("request_id", "product_id", "price", "hybrid_score")
    )
    fresh = M.match_items(requests, ["request_id"], changed, suppliers, name_vectors, params).select(*stay.columns)
    ranked = cut_lineage(M.top_k(stay.unionByName(fresh), params, ["request_id"]))

    # The last place of a full list, before and now: the lower, the later the product comes.
    def last_place(lists: DataFrame, name: str) -> DataFrame:
        return lists.where(F.col("rank") == params.top_k).select("request_id", F.struct("hybrid_score", -F.col("product_id")).alias(name))

    short = last_place(matches, "before").join(last_place(ranked, "now"), "request_id", "left").where(
        "now IS NULL OR now < before").select("request_id")
    short = cut_lineage(short)
    again = M.match_items(requests.join(short, "request_id", "left_semi"), ["request_id"], new, suppliers, name_vectors, params)
    return ranked.join(short, "request_id", "left_anti").select(*MATCH).unionByName(again.select(*MATCH))


def match_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of request and product that are new, gone, or have another rank or price."""
    keys = ["request_id", "product_id"]

    def side(matches: DataFrame, name: str) -> DataFrame:
        return matches.select(*keys, *(F.col(c).alias(f"{name}_{c}") for c in ("rank", "price", "hybrid_score")))

    change = (
        F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "dropped")
        .when(~F.col("old_rank").eqNullSafe(F.col("new_rank")) | ~F.col("old_price").eqNullSafe(F.col("new_price")), "changed")
    )
    return side(old, "old").join(side(new, "new"), keys, "full").withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change", "old_rank", "new_rank", "old_price", "new_price", F.coalesce("new_hybrid_score", "old_hybrid_score").alias("hybrid_score"))
