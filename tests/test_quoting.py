"""Draft quotes, inquiries to suppliers and inferred categories, on small rows and against plain Python."""

import random

import numpy as np
from quotematch.plans import item_categories as IC


def test_categories_are_inferred_from_other_names(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(2, 16))
    names = [(f"Item {i}", i % 2) for i in range(200)]
    vectors = [(name, (centres[label] + rng.normal(size=16) * 0.3).tolist()) for name, label in names]
    # "ODD  one" has the vector of software but is filed as hardware; its twin must not teach this either.
    odd = [("ODD  one", centres[1].tolist()), ("odd one", centres[1].tolist()), ("no direction", [0.0] * 16)]
    products = spark.createDataFrame(
        [(name, ("Hardware", "software")[label]) for name, label in names[:150]] + [("ODD  one", "hardware")] * 3 + [("odd one", "hardware")],
        "name string, category string")
    asked = spark.createDataFrame([(name,) for name, _ in [*names, *odd]] + [("unknown",), ("",), (None,), ("Item 1",)], "name string")
    stored = spark.createDataFrame(vectors + odd, "text string, embedding array<float>")
    rows = IC.infer_categories(asked, products, stored).collect()
    found = {r.name: r.category for r in rows}
    assert len(rows) == len(found) == 204
    assert all(found[name] == IC.CATEGORIES[label] for name, label in names)
    assert found["ODD  one"] == found["odd one"] == "software"
    assert found["no direction"] is None and found["unknown"] is None
    nothing_known = IC.infer_categories(asked, products.where("false"), stored).collect()
    assert len(nothing_known) == 204 and all(r.category is None for r in nothing_known)
