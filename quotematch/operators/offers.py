"""Offers of the same product by different suppliers, under other names and part numbers.

Two products are linked when name and part number are equal, or when their hybrid score (see
``matching``) reaches a high threshold.  Links are followed to the end: all products that hang
together are one product, however unlike its first and last offer are.

Such a score needs both a close name and a similar part number.  Names meet in groups of near
vectors (``vector_groups``); products of near names then meet only where their part numbers
share a rare trigram.  Neither a name with very many part numbers nor a part number under very
many names makes all its products meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import trigram_similarity_of_sets, trigrams
from quotematch.functions.vectors import is_usable_vector, vector_key
from quotematch.operators.components import connected_components
from quotematch.operators.matching import MatchParams
from quotematch.operators.similarity import prefix_grams
from quotematch.operators.vector_groups import VectorGroups
from quotematch.session import cut_lineage

SAME_PRODUCT = MatchParams(threshold=0.9)


def alike_products(products: DataFrame, params: MatchParams = SAME_PRODUCT) -> DataFrame:
    """Links ``a``, ``b`` that connect all products whose hybrid score reaches the threshold.

    Products with equal vector and part number travel as one.
    """
    min_similarity = (params.threshold - params.vector_weight) / params.pn_weight - 1e-8
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must ask for similar part numbers")
    worded = products.where(is_usable_vector("embedding") & (F.size(trigrams("part_number")) > 0)).select(
        "id", "part_number", "embedding", vector_key("embedding").alias("vid"))
    own = worded.groupBy("vid", "part_number").agg(F.min("id").alias("first"))
    copies = worded.select("id", "vid", "part_number").join(own, ["vid", "part_number"]).select(
        F.col("first").alias("a"), F.col("id").alias("b"))

    vectors = worded.groupBy(F.col("vid").alias("key")).agg(F.first("embedding").alias("vec"))
    near = cut_lineage(VectorGroups(vectors, params.block_rows).pairs(vectors, params.min_cosine(), left_rows=products.count()))

    texts = own.select(F.col("part_number").alias("text")).distinct().withColumn("grams", trigrams("text"))
    grams = texts.select("text", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    rare = prefix_grams(grams, grams.groupBy("gram").agg(F.count("*").alias("freq")), min_similarity)
    keyed = own.withColumnRenamed("part_number", "text").join(rare, "text")
    left = keyed.select(F.col("vid").alias("lkey"), F.col("first").alias("a"), F.col("text").alias("ltext"), "gram")
    right = keyed.select(F.col("vid").alias("rkey"), F.col("first").alias("b"), F.col("text").alias("rtext"), "gram")
    met = left.join(near, "lkey").join(right, ["rkey", "gram"]).where("a < b").drop("gram").distinct()
    scored = (
        met.join(texts.select(F.col("text").alias("ltext"), F.col("grams").alias("lgrams")), "ltext")
        .join(texts.select(F.col("text").alias("rtext"), F.col("grams").alias("rgrams")), "rtext")
        .withColumn("score", F.round(F.lit(params.vector_weight) * F.col("cosine")
                                     + F.lit(params.pn_weight) * trigram_similarity_of_sets("lgrams", "rgrams"), params.decimals))
    )
    return copies.unionByName(scored.where(F.col("score") >= params.threshold).select("a", "b"))


def product_groups(products: DataFrame, params: MatchParams = SAME_PRODUCT) -> DataFrame:
    """``id`` and ``group_id``, the smallest id among all offers of the same product.

    A NULL part number equals another NULL one, but is like no other.
    """
    first = products.groupBy("name", "part_number").agg(F.min("id").alias("a"))
    same = products.select("id", "name", "part_number").alias("p").join(
        first.alias("f"), F.col("p.name").eqNullSafe(F.col("f.name")) & F.col("p.part_number").eqNullSafe(F.col("f.part_number"))
    ).select("a", F.col("id").alias("b"))
    groups = connected_components(same.unionByName(alike_products(products, params)))
    return products.select("id").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))


def compare_prices(products: DataFrame, groups: DataFrame) -> DataFrame:
    """Every product against the cheapest offer in its group."""
    offers = products.select(F.col("id").alias("product_id"), "supplier_id", "price").join(
        groups.withColumnRenamed("id", "product_id"), "product_id")
    lowest = offers.groupBy("group_id").agg(F.countDistinct("supplier_id").alias("suppliers"), F.min("price").alias("lowest_price"))
    return offers.join(lowest, "group_id").select(
        "product_id", "group_id", "suppliers", "lowest_price", (F.col("price") - F.col("lowest_price")).alias("extra_cost"))
