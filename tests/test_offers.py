"""Offers of the same product, against a comparison of all pairs."""

import os
import re

import numpy as np
import pytest

from quotematch.operators.offers import compare_prices, product_groups
from quotematch.plans.matching import compare_offers
from quotematch.sources.tables import read_table

COLUMNS = ["id", "name", "part_number", "supplier_id", "price", "embedding"]


def _grams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {f"  {word} "[i:i + 3] for word in words for i in range(len(word) + 1)}


def expected(products):
    group = {p.id: p.id for p in products}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    units = {p.id: np.array(p.embedding, float) / np.linalg.norm(p.embedding) for p in products if p.embedding and any(p.embedding)}
    for a in products:
        for b in products:
            alike = (a.name, a.part_number) == (b.name, b.part_number)
            if not alike and a.id in units and b.id in units and a.part_number and b.part_number:
                x, y = _grams(a.part_number), _grams(b.part_number)
                alike = round(0.7 * float(units[a.id] @ units[b.id]) + 0.3 * (len(x & y) / len(x | y) if x and y else 0), 9) >= 0.9
            if alike:
                low, high = sorted((root(a.id), root(b.id)))
                group[high] = low
    out = {}
    for p in products:
        members = [q for q in products if root(q.id) == root(p.id)]
        lowest = min(q.price for q in members)
        out[p.id] = (root(p.id), len({q.supplier_id for q in members}), lowest, p.price - lowest)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_offers_equal_all_pairs(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    found = {r[0]: tuple(r)[1:] for r in compare_offers(spark, root).collect()}
    assert found == expected(read_table(spark, root, "products", COLUMNS).collect())


def test_chains_of_links_and_missing_parts(spark):
    # Made up for the test: 1-2-3 and 3-4 are alike, 1 and 4 are not.
    rows = [
        (1, "switch", "AB-100200300", 1, 9.0, [1.0, 0.0, 0.0]), (2, "Switch", "AB-100200300", 2, 7.0, [1.0, 0.2, 0.0]),
        (3, "switch 2", "AB-100200300", 3, 8.0, [1.0, 0.5, 0.0]), (4, "switch 3", "AB-100200300", 1, 5.0, [1.0, 1.0, 0.0]),
        (5, "cable", None, 1, 2.0, [0.0, 0.0, 1.0]), (6, "cable", None, 2, 1.5, None), (7, "cables", None, 2, 1.0, [0.0, 0.0, 1.0]),
        (8, "x", "--", 1, 1.0, [0.0, 0.0, 1.0]), (9, "y", "--", 1, 1.0, [0.0, 0.0, 1.0]), (10, "zero", "AB-100200300", 1, 3.0, [0.0, 0.0, 0.0])]
    products = spark.createDataFrame(rows, "id long, name string, part_number string, supplier_id long, price double, embedding array<float>")
    groups = product_groups(products)
    assert {r.id: r.group_id for r in groups.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9, 10: 10}
    found = {r[0]: tuple(r)[1:] for r in compare_prices(products, groups).collect()}
    assert found == expected(products.collect())
    assert product_groups(products.where("false")).count() == 0
