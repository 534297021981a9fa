"""The next document by descending id, against a sorted list."""

import pytest

from quotematch.llm.digests import with_next


@pytest.mark.parametrize("ids", [
    [(1 << 60) + i for i in range(8)], [-(1 << 62), -5, 0, 3, (1 << 53) + 1, 1 << 53, None], [4], list(range(0, 15_000, 3))])
def test_next_document(spark, ids):
    docs = spark.createDataFrame([(i, f"text {i}", "own") for i in ids], "doc_id long, text string, _part string").repartition(3)
    order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
    found = with_next(docs, ["text"]).collect()
    assert {row.doc_id: row.next_text for row in found} == {i: f"text {j}" for i, j in zip(order, order[1:] + order[:1], strict=True)}
    assert {row._part for row in found} == {"own"}
    assert len(found) == len(ids)
