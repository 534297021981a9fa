"""Matching and mail reports, new name vectors and the catalog merge against plain Python."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from quotematch.plans import catalog as PC
from quotematch.plans import matching as PM
from quotematch.sources.tables import current_path


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {f"  {w} "[i:i + 3] for w in words for i in range(len(w) + 1)}


def test_explanations_name_the_shared_trigrams(spark, sf001):
    asked = {r.request_id: r.part_number for r in spark.read.parquet(f"{sf001}/line_requests.parquet").collect()}
    offered = {r.id: r.part_number for r in spark.read.parquet(f"{sf001}/products.parquet").select("id", "part_number").collect()}
    rows = PM.match_explanations(spark, sf001).collect()
    assert len(rows) == PM.match_suppliers(spark, sf001).count() > 0
    for r in rows:
        assert r.shared_trigrams == sorted(grams(asked[r.request_id]) & grams(offered[r.product_id]))
        assert (r.pn_score == 0) == (not r.shared_trigrams)
        assert r.cosine_band == min(9, int(round(r.vector_similarity, 9) * 10 + 1e-10))


def test_name_matching_equals_brute_force(spark, sf001):
    def table(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet").collect()

    vectors = {r.text: np.array(r.embedding) for r in table("name_vectors") if any(r.embedding or [])}
    suppliers = {r.id for r in table("suppliers")}
    offers = [(r, np.array(r.embedding)) for r in table("products") if any(r.embedding or []) and r.supplier_id in suppliers]
    want = {t: Counter() for t in (0.3, 0.4, 0.5, 0.6)}
    for request in table("line_requests"):
        own = [(p, v) for p, v in offers if not request.delivery_region or p.origin == request.delivery_region]
        if not request.part_number or all(p.part_number != request.part_number for p, _ in own):
            continue
        q = vectors.get(request.name)
        scored = [] if q is None else sorted(
            (-round(0.7 * float(q @ v) / float(np.linalg.norm(q) * np.linalg.norm(v)), 9), p.id, p.part_number) for p, v in own)
        for t, counts in want.items():
            right = [part == request.part_number for score, _, part in scored[:5] if -score >= t]
            counts.update(requests=1, answered=bool(right), hits=any(right), first_hits=right[:1] == [True])
    got = PM.evaluate_name_matching(spark, sf001).collect()
    assert {r.threshold: (r.requests, r.answered, r.hits, r.first_hits) for r in got} == {
        t: (c["requests"], c["answered"], c["hits"], c["first_hits"]) for t, c in want.items()}


def test_catalog_merge_updates_prices_and_adds_offers(spark, scratch):
    # Invented offers; product 5 repeats the offer of product 2.
    products = [(2, "Fan", "F-1", "hardware", [1.0, 0.0], 1, 9.0, "Canada"), (5, "Fan", "F-1", None, None, 1, 8.0, "Mexico"),
                (6, "Tray", None, "hardware", None, 2, 3.0, "Canada"), (7, "Rail", "R", "hardware", None, 2, 4.0, "")]
    spark.createDataFrame(products, "id long, name string, part_number string, category string, embedding array<float>, "
                          "supplier_id long, price double, origin string").write.parquet(scratch + "/p")
    rows = spark.createDataFrame([
        ("b.csv", 2, "Tray", "", "2", "software", "Peru", "5"), ("a.csv", 3, " Tray ", None, "2", "", None, "6"),
        ("a.csv", 4, "Bolt", "B", "1", "x", None, "1"), ("b.csv", 3, "Bolt", "B", "1", "y", "Peru", "2"),
        ("a.csv", 2, "Nut", "N", "1", "x", "", "1"), ("a.csv", 5, "Nut", "N", "9", "x", "", "1"), ("a.csv", 6, "Nut", "N", "1", "x", "", "?"),
    ], "file_name string, line_no int, name string, part_number string, supplier_id string, category string, origin string, price string")
    suppliers = spark.createDataFrame([(1,), (2,)], "id long")
    vectors = spark.createDataFrame([("Bolt", [0.0, 1.0])], "text string, embedding array<float>")

    def refresh():
        found = PC.refresh_supplier_catalog(spark, rows, scratch + "/p", suppliers, vectors, scratch + "/rejected").collect()
        return {r.id: (r.name, r.part_number, r.category, r.origin, r.price, r.change) for r in found}

    want = {2: ("Fan", "F-1", "hardware", "Canada", 8.0, "kept"), 6: ("Tray", "", "hardware", "Canada", 5.0, "updated"),
            7: ("Rail", "R", "hardware", "", 4.0, "kept"), 8: ("Nut", "N", "x", "", 1.0, "new"), 9: ("Bolt", "B", "y", "Peru", 2.0, "new")}
    assert refresh() == want
    assert {k: v[:-1] for k, v in refresh().items()} == {k: v[:-1] for k, v in want.items()}
    table = {r.id: r.embedding for r in spark.read.parquet(current_path(spark, scratch + "/p")).collect()}
    assert table == {2: [1.0, 0.0], 6: None, 7: None, 8: None, 9: [0.0, 1.0]}
    reasons = spark.read.parquet(scratch + "/rejected").where(F.col("name") == "Nut").collect()
    assert sorted(r.reason for r in reasons) == ["bad price", "unknown supplier"]
