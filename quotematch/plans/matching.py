"""Supplier-matching jobs over a folder of service tables.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; nothing is collected.  Requests come from ``line_requests``; the
catalog is ``products`` joined to ``suppliers``; item-name vectors come from
``name_vectors`` by exact text.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.functions.text import trigram_similarity_of_sets, trigrams
from quotematch.functions.vectors import is_usable_vector, vector_key
from quotematch.operators import match_updates as U
from quotematch.operators import matching as M
from quotematch.operators import offers as O
from quotematch.operators.similarity import lsh_candidate_pairs, trigram_pairs
from quotematch.session import cut_lineage
from quotematch.sources.tables import Tables, read_current, replace_table

REQUEST_COLUMNS = ["request_id", "name", "part_number", "quantity", "delivery_region"]


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return (
        t.get("line_requests", *REQUEST_COLUMNS),
        t.get("products", "id", "part_number", "supplier_id", "origin", "price", "embedding", "name"),
        t.get("suppliers", "id", "name", "email"),
        t.get("name_vectors", "text", "embedding"),
    )


def match_suppliers(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """The five best supplier products for every line request."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    return M.match_items(requests, ["request_id"], products, suppliers, vectors, params).select(
        "request_id", "rank", "product_id", "supplier_name", "supplier_email", "origin", "price",
        "vector_similarity", "pn_score", "hybrid_score",
    )


def threshold_matches(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """Every request-product pair at or above the threshold, without the top-k cut."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    return M.threshold_pairs(requests, ["request_id"], products, suppliers, vectors, params)


def cosine_join(spark: SparkSession, root: str, min_cosine: float = 0.9) -> DataFrame:
    """Exact cosine similarity join of request names with product embeddings."""
    requests, products, _, vectors = _inputs(spark, root)
    return M.cosine_matches(requests, ["request_id"], products, vectors, min_cosine)


def cosine_join_effort(spark: SparkSession, root: str, min_cosine: float = 0.9) -> DataFrame:
    """How many pairs of vectors ``cosine_join`` compares, and their share of all pairs."""
    requests, products, _, vectors = _inputs(spark, root)
    return M.cosine_effort(requests, products, vectors, min_cosine)


def compare_offers(spark: SparkSession, root: str) -> DataFrame:
    """All offers of the same product together, with what each costs above the cheapest."""
    products = Tables(spark, root).get("products", "id", "name", "part_number", "supplier_id", "price", "embedding")
    groups = cut_lineage(O.product_groups(products))
    return O.compare_prices(products, groups)


def part_number_join(spark: SparkSession, root: str, min_similarity: float = 0.5) -> DataFrame:
    """Fuzzy join of request part numbers to catalog part numbers by trigram similarity."""
    requests, products, _, _ = _inputs(spark, root)
    pairs = trigram_pairs(
        requests.select(F.col("part_number").alias("text")),
        products.select(F.col("part_number").alias("text")),
        min_similarity,
    )
    return (
        requests.select("request_id", F.col("part_number").alias("ltext"))
        .join(pairs, "ltext")
        .join(products.select(F.col("id").alias("product_id"), F.col("part_number").alias("rtext")), "rtext")
        .select("request_id", "product_id", F.col("similarity").alias("pn_score"))
    )


def region_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Products each request may be matched against once its delivery region applies."""
    requests, products, _, _ = _inputs(spark, root)
    return M.region_candidate_counts(requests, ["request_id"], products)


def nest_matches(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """Each request with its ranked matches as one nested record (empty list when none)."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    matches = M.match_items(requests, ["request_id"], products, suppliers, vectors, params)
    return nest_by_request(requests, matches)


def nest_by_request(requests: DataFrame, matches: DataFrame) -> DataFrame:
    nested = matches.groupBy("request_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "product_id", "supplier_name", "supplier_email", "hybrid_score")
            )
        ).alias("matches")
    )
    empty = F.array().cast(nested.schema["matches"].dataType)
    return (
        requests.select("request_id", "name", "part_number", "quantity", "delivery_region")
        .join(nested, "request_id", "left")
        .select(
            "request_id", "name", "part_number", "quantity", "delivery_region",
            F.coalesce(F.col("matches"), empty).alias("matches"),
        )
    )


def write_nested_matches(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write nested match records as Parquet or JSON lines, replacing ``path``."""
    df.write.mode("overwrite").format(fmt).save(path)


def unmatched_requests(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """Why requests got no match: no vector, no candidates, or below the threshold.

    A request has a match exactly when its best hybrid score reaches the
    threshold, so one best-score computation answers both which requests are
    unmatched and how close they came.
    """
    requests, products, suppliers, vectors = _inputs(spark, root)
    best = M.best_scores(requests, ["request_id"], products, suppliers, vectors, params)
    matched = best.where(F.col("best_score") >= F.lit(params.threshold)).select("request_id")
    open_requests = requests.join(matched, "request_id", "left_anti")
    usable = vectors.where(is_usable_vector("embedding")).select(F.col("text").alias("name")).withColumn(
        "has_vec", F.lit(True)
    )
    counts = M.region_candidate_counts(open_requests, ["request_id"], products)
    tagged = (
        open_requests.join(usable, "name", "left")
        .join(counts, "request_id", "left")
        .join(best, "request_id", "left")
    )
    reason = (
        F.when(F.col("has_vec").isNull(), F.lit("no vector"))
        .when(F.col("candidates") == 0, F.lit("no candidates"))
        .otherwise(F.lit("below threshold"))
    )
    return tagged.select(
        "request_id",
        reason.alias("reason"),
        F.when(reason == "below threshold", F.col("best_score")).alias("best_score"),
    )


def supplier_match_share(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """How often each supplier holds first place or any top-k place."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    matches = M.match_items(requests, ["request_id"], products, suppliers, vectors, params)
    return matches.groupBy("supplier_id", "supplier_name").agg(
        F.count(F.when(F.col("rank") == 1, True)).alias("first_places"),
        F.countDistinct("request_id").alias("top5_requests"),
        F.count("*").alias("top5_rows"),
    )


QUANTILES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def approx_score_quantiles(
    spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams(), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of each request's best hybrid score (rank error 1/accuracy)."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    best = M.best_scores(requests, ["request_id"], products, suppliers, vectors, params)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = best.agg(
        F.percentile_approx("best_score", qs, accuracy).alias("scores"),
        F.count("*").alias("n"),
    )
    return summary.select(
        F.posexplode(qs).alias("i", "q"), "scores", "n"
    ).select("q", F.col("scores")[F.col("i")].alias("score"), "n")


def embed_names(spark: SparkSession, root: str) -> DataFrame:
    """The encoder vector of every distinct product and item name, once per text."""
    from quotematch.functions.text import py_strip

    t = Tables(spark, root)
    catalog_names = t.get("catalog_rows", "name").select(py_strip("name").alias("text"))
    request_names = t.get("line_requests", "name").select(F.col("name").alias("text"))
    texts = catalog_names.unionByName(request_names).where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    vectors = t.get("name_vectors", "text", "embedding")
    return texts.join(vectors, "text", "left").select(
        "text", "embedding", F.size("embedding").cast("int").alias("dims")
    ).withColumn("dims", F.when(F.col("embedding").isNull(), F.lit(None).cast("int")).otherwise(F.col("dims")))


def approx_match_suppliers(
    spark: SparkSession,
    root: str,
    params: M.MatchParams = M.MatchParams(),
    bands: int = 30,
    rows: int = 10,
    seed: int = 17,
) -> DataFrame:
    """Top-k matching that compares a name only with products it is likely to match.

    Name vectors and distinct product vectors get SimHash band keys
    (``bands`` bands of ``rows`` sign bits); a (name, product vector) pair is a
    candidate when any band key is equal.  Candidates are scored exactly, as in
    ``match_suppliers``, so every returned score is exact; only recall is
    approximate: pairs of low cosine, which rarely reach the threshold, are the
    ones most likely to be missed.
    """
    requests, products, suppliers, vectors = _inputs(spark, root)
    keys = M.query_keys(requests).distinct()
    qvec = M.name_vectors_for(keys, vectors)
    prods = M.eligible_products(products, suppliers).select(
        F.col("id").alias("product_id"), "part_number", "supplier_id", "origin", "embedding",
        vector_key("embedding").alias("vid"),
    )
    pvec = prods.groupBy("vid").agg(F.first("embedding").alias("vec"))
    proposed = lsh_candidate_pairs(
        qvec.select(F.col("q_name").alias("key"), "vec"), pvec.select(F.col("vid").alias("key"), "vec"),
        bands=bands, rows=rows, seed=seed,
    ).select(F.col("lkey").alias("q_name"), F.col("rkey").alias("vid"))
    dot = F.aggregate(F.zip_with("qv", "pv", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)

    def norm(c):
        return F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))

    exact = (
        proposed.join(qvec.select("q_name", F.col("vec").alias("qv")), "q_name")
        .join(pvec.select("vid", F.col("vec").alias("pv")), "vid")
        .select("q_name", "vid", (dot / (norm(F.col("qv")) * norm(F.col("pv")))).alias("vector_similarity"))
    )
    cand = (
        keys.withColumn("q_grams", trigrams("q_part_number"))
        .join(exact, "q_name")
        .join(prods.drop("embedding").withColumn("p_grams", trigrams("part_number")), "vid")
        .where(F.col("q_region").isNull() | (F.col("origin") == F.col("q_region")))
    )
    pn = F.when(F.col("q_part_number").isNull(), F.lit(0.0)).otherwise(trigram_similarity_of_sets("q_grams", "p_grams"))
    scored = cand.withColumn("pn_score", pn).withColumn(
        "hybrid_score",
        F.round(F.lit(params.vector_weight) * F.col("vector_similarity")
                + F.lit(params.pn_weight) * F.col("pn_score"), params.decimals),
    )
    ranked = M.top_k(M.passing(scored, params), params)
    base = requests.select("request_id", "name", "part_number", "delivery_region").where(F.col("name").isNotNull())
    return M.attach_to_items(base, ranked).select(
        "request_id", F.col("rank").cast("int").alias("rank"), "product_id", "hybrid_score"
    )


def region_demand_coverage(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """Requested delivery regions against the catalog: per region (NULL for
    requests without one), the requests, those whose name has a vector, those
    with at least one candidate product, those with a match, and the eligible
    products in that region."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    usable = vectors.where(is_usable_vector("embedding")).select(F.col("text").alias("name")).withColumn(
        "_vec", F.lit(True))
    counts = M.region_candidate_counts(requests, ["request_id"], products)
    matched = M.match_items(requests, ["request_id"], products, suppliers, vectors, params).select(
        "request_id").distinct().withColumn("_matched", F.lit(True))
    tagged = (
        requests.select("request_id", "name", M.effective_region("delivery_region").alias("region"))
        .join(usable, "name", "left").join(counts, "request_id", "left").join(matched, "request_id", "left")
    )
    return tagged.groupBy("region").agg(
        F.count("*").alias("requests"),
        F.count("_vec").alias("with_vector"),
        F.count(F.when(F.col("candidates") > 0, True)).alias("with_candidates"),
        F.count("_matched").alias("matched"),
        F.max("candidates").alias("eligible_products"),
    )


def match_explanations(spark: SparkSession, root: str, params: M.MatchParams = M.MatchParams()) -> DataFrame:
    """Why each product was ranked: the part-number trigrams it shares with the request, and
    the tenth in which the similarity of the names lies."""
    requests, products, suppliers, vectors = _inputs(spark, root)
    asked = requests.withColumn("asked_part", F.col("part_number"))
    matches = M.match_items(asked, ["request_id", "asked_part"], products, suppliers, vectors, params)
    parts = products.select(F.col("id").alias("product_id"), F.col("part_number").alias("offered_part")).dropDuplicates(
        ["product_id"])
    shared = F.array_sort(F.array_intersect(trigrams("asked_part"), trigrams("offered_part")))
    tenth = F.floor(F.col("vector_similarity").cast("decimal(12,9)") * 10)
    return matches.join(parts, "product_id").select(
        "request_id", "rank", "product_id", "vector_similarity", "pn_score",
        F.least(tenth, F.lit(9)).cast("int").alias("cosine_band"),
        F.coalesce(shared, F.array().cast("array<string>")).alias("shared_trigrams"),
    )


def evaluate_name_matching(
    spark: SparkSession, root: str, thresholds: tuple[float, ...] = (0.3, 0.4, 0.5, 0.6),
    params: M.MatchParams = M.MatchParams(),
) -> DataFrame:
    """How often names alone lead to the right product, per match threshold.

    Requests whose part number one of their candidates has are matched without it; the
    part number tells whether a match is right.  The best matches at the lowest threshold
    include those at the others, so one matching pass serves all.
    """
    requests, products, suppliers, vectors = _inputs(spark, root)
    offers = M.eligible_products(products, suppliers)
    has_part = F.col("part_number") != ""
    parts = offers.where(has_part).select(F.col("part_number").alias("answer"), "origin").distinct()
    region = M.effective_region("delivery_region")
    # Equal requests are matched once and counted as often as they occur.
    asked = requests.where(has_part).groupBy("name", F.col("part_number").alias("answer"), region.alias("region")).agg(
        F.count("*").alias("n"))
    anywhere = asked.where("region is null").join(parts.select("answer"), "answer", "left_semi")
    there = asked.where("region is not null").join(parts.withColumnRenamed("origin", "region"), ["answer", "region"], "left_semi")
    tests = anywhere.unionByName(there)
    items = tests.select("name", F.lit(None).cast("string").alias("part_number"), F.col("region").alias("delivery_region"),
                         F.struct("name", "answer", "region").alias("asked"), "n")
    # Without part numbers a score is the weighted cosine alone.
    by_name = replace(params, pn_weight=0.0, threshold=min(thresholds))
    right = F.col("part_number") == F.col("asked.answer")
    matches = M.match_items(items, ["asked", "n"], products, suppliers, vectors, by_name).join(
        products.select(F.col("id").alias("product_id"), "part_number").dropDuplicates(["product_id"]), "product_id")
    best = matches.groupBy("asked", "n").agg(
        F.max("hybrid_score").alias("answered"),
        F.max(F.when(right, F.col("hybrid_score"))).alias("hits"),
        F.max(F.when(right & (F.col("rank") == 1), F.col("hybrid_score"))).alias("first_hits"))
    levels = F.explode(F.array(*map(F.lit, thresholds))).alias("threshold")

    def reached(score: str):
        return F.sum(F.when(F.col(score) >= F.col("threshold"), F.col("n"))).alias(score)

    reports = best.select("*", levels).groupBy("threshold").agg(*map(reached, ("answered", "hits", "first_hits")))
    total = tests.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("requests")).select("requests", levels)
    return total.join(reports, "threshold", "left").fillna(0).select("threshold", "requests", "answered", "hits", "first_hits")


def update_matches(
    spark: SparkSession, matches_path: str, requests: DataFrame, old_products: DataFrame, products: DataFrame,
    suppliers: DataFrame, name_vectors: DataFrame, params: M.MatchParams = M.MatchParams(),
) -> DataFrame:
    """Bring the stored matches at ``matches_path`` from ``old_products`` to ``products``.

    Only changed products meet all requests (see ``operators.match_updates``).  The new
    matches become the table's next version; returns what changed.  A repeated run with the
    same products changes nothing.
    """
    stored = read_current(spark, matches_path)
    updated = cut_lineage(U.updated_matches(stored, requests, old_products, products, suppliers, name_vectors, params))
    changes = cut_lineage(U.match_changes(stored, updated))
    if not changes.isEmpty():
        replace_table(updated, matches_path)
    return changes
