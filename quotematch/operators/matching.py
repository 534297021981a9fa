"""Hybrid supplier matching: name-embedding cosine blended with part-number trigrams.

For a line item with a name, an optional part number and an optional delivery
region, every eligible catalog product gets

    hybrid_score = round(vector_weight * cosine + pn_weight * pn_score, 9)

and the best ``top_k`` products at or above ``threshold`` are its matches, ties
broken by product id.  ``cosine`` compares the item name's vector (looked up by
exact text) with the product's embedding; ``pn_score`` is the trigram similarity
of the part numbers, 0 when the item has none, and the pair is dropped when only
the product lacks one.  With a non-empty delivery region only products whose
origin equals it exactly are candidates.

How it scales
    * Items are reduced to distinct query keys (name, part number, region) and
      names to distinct vectors; products to distinct embeddings.  Scores are
      computed once per distinct pair and joined back to items and products.
    * Since pn_score <= 1, a pair can only reach the threshold when
      cosine >= (threshold - pn_weight) / vector_weight.  The blocked cosine join
      emits only such pairs, so the trigram work and the shuffle that follows
      see candidates, not the full product of items and catalog.
    * Top-k uses ``row_number`` under a window, which Spark plans as a
      ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotematch.functions.text import similarity_of_counts, trigrams
from quotematch.functions.vectors import is_usable_vector, vector_key
from quotematch.operators.similarity import BEST_BLOCK_ROWS, DEFAULT_BLOCK_ROWS, TASKS_PER_CORE, best_pair_scores, cosine_pairs
from quotematch.operators.vector_groups import VectorGroups

QUERY_KEY = ["q_name", "q_part_number", "q_region"]


@dataclass(frozen=True)
class MatchParams:
    """Scoring parameters; the defaults are the service's documented ones."""

    top_k: int = 5
    vector_weight: float = 0.7
    pn_weight: float = 0.3
    threshold: float = 0.6
    decimals: int = 9
    block_rows: int = DEFAULT_BLOCK_ROWS

    def min_cosine(self) -> float | None:
        """Smallest cosine that can still reach the threshold (lossless bound)."""
        if self.vector_weight <= 0 or self.pn_weight < 0:
            return None
        return (self.threshold - self.pn_weight) / self.vector_weight - 1e-9


def effective_region(c) -> F.Column:
    """A delivery region filters candidates only when non-NULL and non-empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def eligible_products(products: DataFrame, suppliers: DataFrame | None = None) -> DataFrame:
    """Products that can be matched: a usable embedding and, if given, a known supplier."""
    eligible = products.where(is_usable_vector("embedding"))
    if suppliers is not None:
        eligible = eligible.join(suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    return eligible


def name_vectors_for(names: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Usable vectors of the distinct non-NULL texts in ``names.q_name``."""
    distinct_names = names.select("q_name").where(F.col("q_name").isNotNull()).distinct()
    vectors = name_vectors.select(F.col("text").alias("q_name"), F.col("embedding").alias("vec"))
    return distinct_names.join(vectors, "q_name").where(is_usable_vector("vec"))


def query_keys(items: DataFrame) -> DataFrame:
    """Items reduced to their query columns; input must have name, part_number, delivery_region."""
    return items.select(
        F.col("name").alias("q_name"),
        F.col("part_number").alias("q_part_number"),
        effective_region("delivery_region").alias("q_region"),
    )


def scored_pairs(
    items: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    name_vectors: DataFrame,
    params: MatchParams = MatchParams(),
    bounded: bool = True,
) -> DataFrame:
    """Scores of (distinct query key, product) candidate pairs.

    ``items`` carries name, part_number and delivery_region.  With ``bounded``,
    pairs whose cosine cannot reach the threshold are never materialised; the
    threshold itself is not applied here.  Output columns: the query key
    (``q_name``, ``q_part_number``, ``q_region``), ``product_id``, ``supplier_id``,
    ``origin``, ``price``, ``vector_similarity``, ``pn_score``, ``hybrid_score``
    (NULL when the product lacks a part number the item has).
    """
    keys = query_keys(items).distinct()
    qvec = name_vectors_for(keys, name_vectors)
    prods = (
        eligible_products(products, suppliers)
        .select(
            F.col("id").alias("product_id"), "part_number", "supplier_id", "origin", "price", "embedding",
            vector_key("embedding").alias("vid"),
        )
    )
    pvec = prods.groupBy("vid").agg(F.first("embedding").alias("vec")).withColumnRenamed("vid", "key")
    min_cos = params.min_cosine() if bounded else None
    # Blocks are sized from the names and the distinct vectors that meet, not from whole tables:
    # each block of one side costs one more copy of the other.
    pairs = cosine_pairs(
        qvec.select(F.col("q_name").alias("key"), "vec"), pvec, min_cos, params.block_rows,
        left_rows=keys.select("q_name").distinct().count(), right_rows=prods.select("vid").distinct().count(),
    ).select(F.col("lkey").alias("q_name"), F.col("rkey").alias("vid"), F.col("cosine").alias("vector_similarity"))
    # Products with equal vectors and part numbers score alike, so they are scored once and joined
    # after the threshold.  A few bytes of pairs take long to score: the number of tasks is fixed.
    tasks = TASKS_PER_CORE * products.sparkSession.sparkContext.defaultParallelism
    parts = prods.select("vid", "part_number").distinct().withColumn("p_grams", trigrams("part_number"))
    keys_g = keys.withColumn("q_grams", trigrams("q_part_number"))
    alike = pairs.join(parts, "vid").repartition(tasks, "q_name").join(keys_g.repartition(tasks, "q_name"), "q_name")
    # As a generated column the shared trigrams are counted once, however often the scores are read.
    shared = F.explode(F.array(F.size(F.array_intersect("q_grams", "p_grams"))))
    pn = F.when(F.col("q_part_number").isNull(), F.lit(0.0)).otherwise(
        similarity_of_counts(F.size("q_grams"), F.size("p_grams"), F.col("shared"), F.col("part_number").isNull())
    )
    hybrid = F.round(
        F.lit(params.vector_weight) * F.col("vector_similarity") + F.lit(params.pn_weight) * F.col("pn_score"),
        params.decimals,
    )
    scored = alike.withColumn("shared", shared).withColumn("pn_score", pn).withColumn("hybrid_score", hybrid).select(
        *QUERY_KEY, "vid", F.col("part_number").alias("p_number"), "vector_similarity", "pn_score", "hybrid_score")
    return (
        scored.join(prods.drop("embedding").withColumnRenamed("vid", "p_vid"),
                    (F.col("vid") == F.col("p_vid")) & F.col("p_number").eqNullSafe(F.col("part_number")))
        .where(F.col("q_region").isNull() | (F.col("origin") == F.col("q_region")))
        .select(*QUERY_KEY, "product_id", "supplier_id", "origin", "price",
                "vector_similarity", "pn_score", "hybrid_score")
    )


def passing(scored: DataFrame, params: MatchParams = MatchParams()) -> DataFrame:
    """Pairs at or above the threshold; NULL and NaN scores never pass."""
    h = F.col("hybrid_score")
    return scored.where(h.isNotNull() & ~F.isnan(h) & (h >= F.lit(params.threshold)))


def top_k(scored: DataFrame, params: MatchParams = MatchParams(), keys: list[str] | None = None) -> DataFrame:
    """Best ``top_k`` rows per key by hybrid_score descending, then product_id; adds ``rank``."""
    keys = keys or QUERY_KEY
    order = Window.partitionBy(*keys).orderBy(F.col("hybrid_score").desc(), F.col("product_id").asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= params.top_k)


def attach_to_items(items: DataFrame, per_key: DataFrame) -> DataFrame:
    """Join per-query-key rows back to every item with that key (NULL-safe)."""
    tagged = items.select(
        "*",
        F.col("name").alias("q_name"),
        F.col("part_number").alias("q_part_number"),
        effective_region("delivery_region").alias("q_region"),
    )
    cond = [tagged[c].eqNullSafe(per_key[c]) for c in QUERY_KEY]
    joined = tagged.join(per_key, cond, "inner")
    return joined.drop(*[per_key[c] for c in QUERY_KEY]).drop(*QUERY_KEY)


def match_items(
    items: DataFrame,
    item_keys: list[str],
    products: DataFrame,
    suppliers: DataFrame,
    name_vectors: DataFrame,
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Ranked matches of every item: ``item_keys`` + rank, product and supplier fields, scores."""
    ranked = top_k(passing(scored_pairs(items, products, suppliers, name_vectors, params), params), params)
    base = items.select(*item_keys, "name", "part_number", "delivery_region").where(F.col("name").isNotNull())
    out = attach_to_items(base, ranked)
    sup = suppliers.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), F.col("email").alias("supplier_email")
    )
    return out.join(sup, "supplier_id").select(
        *item_keys,
        F.col("rank").cast("int").alias("rank"),
        "product_id", "supplier_id", "supplier_name", "supplier_email", "origin", "price",
        "vector_similarity", "pn_score", "hybrid_score",
    )


def threshold_pairs(
    items: DataFrame,
    item_keys: list[str],
    products: DataFrame,
    suppliers: DataFrame,
    name_vectors: DataFrame,
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Every (item, product) pair at or above the threshold, without the top-k cut."""
    scored = passing(scored_pairs(items, products, suppliers, name_vectors, params), params)
    base = items.select(*item_keys, "name", "part_number", "delivery_region").where(F.col("name").isNotNull())
    return attach_to_items(base, scored).select(
        *item_keys, "product_id", "vector_similarity", "pn_score", "hybrid_score"
    )


def gram_ids(grams) -> F.Column:
    """Trigram set as 64-bit ids (JVM-side hashing), NULL stays NULL."""
    g = F.col(grams) if isinstance(grams, str) else grams
    return F.transform(g, lambda x: F.xxhash64(x))


def best_scores(
    items: DataFrame,
    item_keys: list[str],
    products: DataFrame,
    suppliers: DataFrame,
    name_vectors: DataFrame,
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Each item's highest non-NULL hybrid_score over all candidates, no threshold.

    Distinct query keys meet distinct product groups (embedding, part number,
    origin) block by block; every block task keeps each key's best pair only
    (``similarity.best_pair_scores``), so the pairs themselves never leave the
    tasks.  Items without any scored candidate give no row.
    """
    keys = query_keys(items).distinct()
    keyed = keys.join(
        name_vectors.select(F.col("text").alias("q_name"), F.col("embedding").alias("vec")), "q_name"
    ).withColumn("key", F.xxhash64(*QUERY_KEY, *(F.col(c).isNull() for c in QUERY_KEY)))  # a hash skips NULLs
    left = keyed.select("key", "vec", gram_ids(trigrams("q_part_number")).alias("grams"),
                        F.col("q_region").alias("region"))
    groups = (
        eligible_products(products, suppliers)
        .select(F.col("embedding").alias("vec"), "part_number", "origin")
        .dropDuplicates(["vec", "part_number", "origin"])
    )
    right = groups.select("vec", gram_ids(trigrams("part_number")).alias("grams"), "origin")
    per_block = best_pair_scores(
        left, right, params.vector_weight, params.pn_weight,
        left_rows=items.count(), right_rows=products.count(),
        block_rows=min(params.block_rows, BEST_BLOCK_ROWS),
    )
    hybrid = F.round(F.lit(params.vector_weight) * F.col("cosine") + F.lit(params.pn_weight) * F.col("pn"),
                     params.decimals)
    best = per_block.select("key", hybrid.alias("score")).groupBy("key").agg(F.max("score").alias("best_score"))
    per_key = keyed.select(*QUERY_KEY, "key").join(best, "key").drop("key")
    base = items.select(*item_keys, "name", "part_number", "delivery_region").where(F.col("name").isNotNull())
    return attach_to_items(base, per_key).select(*item_keys, "best_score")


def region_candidate_counts(items: DataFrame, item_keys: list[str], products: DataFrame) -> DataFrame:
    """Number of products each item may be matched against once its region applies."""
    eligible = products.where(is_usable_vector("embedding")).select("origin")
    per_origin = eligible.where(F.col("origin").isNotNull()).groupBy("origin").agg(F.count("*").alias("candidates"))
    total = eligible.agg(F.count("*").alias("candidates")).select(
        F.lit(None).cast("string").alias("origin"), "candidates"
    )
    counts = per_origin.unionByName(total)
    tagged = items.select(*item_keys, effective_region("delivery_region").alias("q_region"))
    joined = tagged.join(counts, tagged["q_region"].eqNullSafe(counts["origin"]), "left")
    return joined.select(*item_keys, F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates"))


def _names_and_vectors(items: DataFrame, products: DataFrame, name_vectors: DataFrame, block_rows: int):
    """Vectors of the items' names, the products with a vector, and the groups of their vectors."""
    names = name_vectors_for(items.select(F.col("name").alias("q_name")), name_vectors).select(F.col("q_name").alias("key"), "vec")
    prods = products.where(is_usable_vector("embedding")).select(
        F.col("id").alias("product_id"), vector_key("embedding").alias("vid"), "embedding")
    vectors = prods.groupBy(F.col("vid").alias("key")).agg(F.first("embedding").alias("vec"))
    return names, prods, VectorGroups(vectors, block_rows)


def cosine_effort(
    items: DataFrame, products: DataFrame, name_vectors: DataFrame, min_cosine: float, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Which share of all pairs of vectors ``cosine_matches`` compares; see ``VectorGroups.effort``."""
    names, _, groups = _names_and_vectors(items, products, name_vectors, block_rows)
    return groups.effort(names, min_cosine)


def cosine_matches(
    items: DataFrame, item_keys: list[str], products: DataFrame, name_vectors: DataFrame,
    min_cosine: float, block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Exact cosine similarity join of item names against product embeddings."""
    names, prods, groups = _names_and_vectors(items, products, name_vectors, block_rows)
    pairs = groups.pairs(names, min_cosine, left_rows=items.count())
    pairs = pairs.select(F.col("lkey").alias("name"), F.col("rkey").alias("vid"), "cosine")
    return (
        items.select(*item_keys, "name")
        .join(pairs, "name")
        .join(prods.drop("embedding"), "vid")
        .select(*item_keys, "product_id", "cosine")
    )
