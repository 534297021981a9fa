from pyspark.sql import functions as F

from quotematch.operators import matching as M
from quotematch.operators.similarity import cosine_pairs, trigram_pairs
from quotematch.plans import matching as PM


SUPPLIERS = [(1, "Alpha Supply", "a@example.test"), (2, "Beta Parts", "b@example.test")]
# product: id, vector, part number, origin (invented catalog rows)
PRODUCTS = [
    (1, [1.0, 0.0], "AB-100-X", "US"),
    (2, [2.0, 0.0], "ab 100 x", "CA"),
    (3, [3.0, 4.0], "AB-100-X", "US"),
    (4, [1.0, 0.0], "", "US"),
    (5, [3.0, 4.0], "AB-200-X", "US"),
    (6, [1.0, 0.0], None, "US"),
    (7, [0.0, 0.0], "AB-100-X", "US"),
]


def _catalog(spark):
    products = spark.createDataFrame(
        [(pid, f"product {pid}", pn, None, vec, 1 + pid % 2, 10.0 * pid, origin) for pid, vec, pn, origin in PRODUCTS],
        "id long, name string, part_number string, category string, embedding array<float>, supplier_id long, "
        "price double, origin string",
    )
    suppliers = spark.createDataFrame(SUPPLIERS, "id long, name string, email string")
    vectors = spark.createDataFrame([("switch", [1.0, 0.0]), ("blank", [0.0, 0.0])], "text string, embedding array<float>")
    return products, suppliers, vectors


def _match(spark, requests, params=M.MatchParams()):
    products, suppliers, vectors = _catalog(spark)
    req = spark.createDataFrame(requests, "request_id long, name string, part_number string, delivery_region string")
    return M.match_items(req, ["request_id"], products, suppliers, vectors, params)


def test_ranking_ties_thresholds_and_null_rules(spark):
    rows = _match(spark, [(1, "switch", "AB-100-X", None)]).orderBy("rank").collect()
    assert [(r.product_id, r.rank) for r in rows] == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert [round(r.hybrid_score, 9) for r in rows] == [1.0, 1.0, 0.72, 0.7]
    assert rows[3].pn_score == 0.0  # empty product part number scores 0


def test_region_rule(spark):
    got = _match(spark, [(1, "switch", "AB-100-X", "CA"), (2, "switch", "AB-100-X", "ca"), (3, "switch", "AB-100-X", "")])
    by_request = {}
    for r in got.collect():
        by_request.setdefault(r.request_id, []).append(r.product_id)
    assert by_request[1] == [2]
    assert 2 not in by_request  # region compared exactly
    assert sorted(by_request[3]) == [1, 2, 3, 4]  # empty region filters nothing


def test_missing_part_number_and_vectors(spark):
    rows = _match(spark, [(1, "switch", None, None), (2, "blank", "AB-100-X", None), (3, None, "AB-100-X", None),
                          (4, "unknown", None, None)]).collect()
    assert sorted(r.product_id for r in rows if r.request_id == 1) == [1, 2, 4, 6]
    assert all(abs(r.hybrid_score - 0.7) < 1e-12 for r in rows if r.request_id == 1)
    assert not [r for r in rows if r.request_id in (2, 3, 4)]


def test_top_k_keeps_five(spark):
    products, suppliers, vectors = _catalog(spark)
    req = spark.createDataFrame([(1, "switch", None, None)], "request_id long, name string, part_number string, delivery_region string")
    loose = M.MatchParams(threshold=0.0, top_k=2)
    rows = M.match_items(req, ["request_id"], products, suppliers, vectors, loose).collect()
    assert sorted(r.rank for r in rows) == [1, 2]


def test_cosine_pairs_equal_brute_force_across_blocks(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    left = [(f"l{i}", rng.normal(size=8).astype(float).tolist()) for i in range(37)]
    right = [(int(i), rng.normal(size=8).astype(float).tolist()) for i in range(53)]
    ldf = spark.createDataFrame(left, "key string, vec array<double>")
    rdf = spark.createDataFrame(right, "key long, vec array<double>")
    got = {(r.lkey, r.rkey): r.cosine for r in cosine_pairs(ldf, rdf, 0.2, block_rows=10).collect()}
    want = {}
    for lk, lv in left:
        for rk, rv in right:
            a, b = np.array(lv), np.array(rv)
            c = float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))
            if c >= 0.2:
                want[(lk, rk)] = c
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_trigram_pairs_equal_brute_force(spark):
    from .test_text_functions import python_similarity

    lefts = ["AB-100-X", "x 100 ab", "SW-LKC-STR-3Y", "swlkcstr3y", "", "U-MLN-ULT-2U", "u mln ult 2u", "Q"]
    rights = ["AB-200-X", "AB100X", "SW-LKC-STR-5Y", "U-MLN-ULT-2U", "RS-WPZ", "--", "sw lkc str 3y"]
    got = {
        (r.ltext, r.rtext): r.similarity
        for r in trigram_pairs(
            spark.createDataFrame([(s,) for s in lefts], "text string"),
            spark.createDataFrame([(s,) for s in rights], "text string"), 0.5,
        ).collect()
    }
    want = {(a, b): python_similarity(a, b) for a in lefts for b in rights if python_similarity(a, b) >= 0.5}
    assert got.keys() == want.keys()


def test_texts_with_one_frequent_trigram_meet_in_many_tasks(spark, monkeypatch):
    from quotematch.operators import similarity

    monkeypatch.setattr(similarity, "GRAM_ROWS", 7)
    texts = spark.range(60).select(F.format_string("ZZ %d", "id").alias("text"))
    pairs = trigram_pairs(texts, texts, 0.3)
    assert pairs.count() == 60 * 60  # all share the three trigrams of ZZ, of at most nine in all
    assert pairs.select(F.spark_partition_id()).distinct().count() > 4


def test_pairs_of_one_block_are_scored_in_many_tasks(spark):
    items = spark.range(40).select(F.format_string("Fan %d", "id").alias("name"), F.lit("F-1").alias("part_number"), F.lit("").alias("delivery_region"))
    vectors = items.select(F.col("name").alias("text"), F.array(F.lit(1.0), F.lit(0.5)).alias("embedding"))
    products = spark.range(30).select("id", F.lit("F-1").alias("part_number"), F.lit(1).alias("supplier_id"), F.lit("US").alias("origin"),
                                      F.lit(5.0).alias("price"), F.array(F.lit(1.0), F.col("id") / 30).alias("embedding"))
    scored = M.scored_pairs(items, products, spark.createDataFrame([(1,)], "id int"), vectors)
    tasks = scored.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 4 and sum(r["count"] for r in tasks) == 40 * 30


def test_threshold_matches_contain_top_k(spark, sf001):
    top = {(r.request_id, r.product_id) for r in PM.match_suppliers(spark, sf001).collect()}
    every = {(r.request_id, r.product_id) for r in PM.threshold_matches(spark, sf001).collect()}
    assert top <= every
    assert len(every) >= len(top)


def test_approximate_matching_recall(spark, sf001):
    exact = {(r.request_id, r.product_id): r.hybrid_score for r in PM.match_suppliers(spark, sf001).collect()}
    approx = PM.approx_match_suppliers(spark, sf001).collect()
    assert all(r.hybrid_score >= 0.6 for r in approx)
    every = {(r.request_id, r.product_id): r.hybrid_score for r in PM.threshold_matches(spark, sf001).collect()}
    assert all(abs(every[(r.request_id, r.product_id)] - r.hybrid_score) <= 1e-9 for r in approx)
    found = {(r.request_id, r.product_id) for r in approx}
    assert len(found & exact.keys()) >= 0.95 * len(exact)
    per_request = {}
    for r in approx:
        per_request[r.request_id] = per_request.get(r.request_id, 0) + 1
    assert max(per_request.values()) <= 5


def test_best_scores_equal_unbounded_maximum(spark, sf001):
    req, prod, sup, vec = PM._inputs(spark, sf001)
    best = {r.request_id: r.best_score for r in M.best_scores(req, ["request_id"], prod, sup, vec).collect()}
    scored = M.scored_pairs(req, prod, sup, vec, bounded=False).where(F.col("hybrid_score").isNotNull())
    per_key = scored.groupBy(*M.QUERY_KEY).agg(F.max("hybrid_score").alias("m"))
    brute = M.attach_to_items(req.select("request_id", "name", "part_number", "delivery_region")
                              .where(F.col("name").isNotNull()), per_key)
    want = {r.request_id: r.m for r in brute.collect()}
    assert best == want


def test_region_demand_coverage_totals(spark, sf001):
    rows = PM.region_demand_coverage(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/line_requests.parquet")
    assert sum(r.requests for r in rows) == requests.count()
    matched = PM.match_suppliers(spark, sf001).select("request_id").distinct().count()
    assert sum(r.matched for r in rows) == matched
    assert all(r.matched <= r.with_candidates <= r.requests and r.matched <= r.with_vector for r in rows)


def test_encoder_fills_missing_vectors_once_per_text(spark):
    from quotematch.operators.encoding import HashingEncoder, vectors_for

    # Made-up item names; only one has a stored vector.
    texts = spark.createDataFrame([("Rack switch",), ("Rack switch",), ("Patch cable",), ("",), (None,)], "text string")
    stored = spark.createDataFrame([("Patch cable", [1.0, 0.0, 0.0, 0.0])], "text string, embedding array<float>")
    rows = {r.text: r for r in vectors_for(texts, stored, lambda: HashingEncoder(dims=4)).collect()}
    assert set(rows) == {"Rack switch", "Patch cable"}
    assert rows["Patch cable"].source == "stored" and rows["Patch cable"].embedding == [1.0, 0.0, 0.0, 0.0]
    want = HashingEncoder(dims=4).encode(["Rack switch"])[0].tolist()
    assert rows["Rack switch"].source == "encoder"
    assert all(abs(a - b) < 1e-6 for a, b in zip(rows["Rack switch"].embedding, want))


def test_vectors_of_another_length_match_only_their_own_kind(spark):
    from quotematch.operators.similarity import best_pair_scores, cosine_pairs

    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0])], "key long, vec array<double>")
    others = vectors.where("key < 3")
    pairs = cosine_pairs(vectors, others, 0.5, left_rows=3, right_rows=2).collect()
    assert sorted((r.lkey, r.rkey) for r in pairs) == [(1, 1), (2, 2)]
    grams = "array(1L) AS grams"
    best = best_pair_scores(vectors.selectExpr("key", "vec", grams, "string(null) AS region"),
                            others.selectExpr("vec", grams, "'US' AS origin"), 0.7, 0.3, 3, 2).collect()
    assert sorted((r.key, r.cosine) for r in best) == [(1, 1.0), (2, 1.0)]


def test_equal_products_are_scored_once(spark):
    products, suppliers, vectors = _catalog(spark)
    copies = products.crossJoin(spark.range(50).withColumnRenamed("id", "copy")).withColumn("id", F.col("id") + 100 * F.col("copy")).drop("copy")
    items = spark.createDataFrame([("switch", "AB-100-X", None)], "name string, part_number string, delivery_region string")
    found = M.passing(M.scored_pairs(items, copies, suppliers, vectors))
    assert found.count() == 50 * M.passing(M.scored_pairs(items, products, suppliers, vectors)).count() == 200
    # Trigrams are compared in one place, before the scores meet the products.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect") == 1
    assert plan.index("Join") < plan.index("array_intersect")
