"""Cosine joins over groups of vectors, against all pairs."""

import numpy as np
import pytest

from quotematch.operators import vector_groups
from quotematch.operators.vector_groups import VectorGroups


def _frame(spark, rows, kind):
    return spark.createDataFrame([(kind(i), None if v is None else v.tolist()) for i, v in enumerate(rows)],
                                 f"key {'string' if kind is str else 'long'}, vec array<double>")


@pytest.fixture(scope="module")
def sides():
    """Forty families of near vectors, single ones, and vectors without a direction."""
    rng = np.random.default_rng(8)
    bases = rng.normal(size=(40, 64))
    held = [base + rng.normal(size=64) * rng.choice([0.1, 0.5]) for base in bases for _ in range(8)]
    held += [*rng.normal(size=(30, 64)), np.zeros(64), None]
    asked = [3 * base + rng.normal(size=64) * 0.4 for base in bases] + [*rng.normal(size=(20, 64)), np.zeros(64), None]
    return asked, held


@pytest.mark.parametrize("min_cosine, sample, rounds, block_rows", [(0.9, 2048, 4, 8192), (0.8, 2048, 4, 5), (0.9, 16, 2, 50), (0.2, 2048, 4, 8192)])
def test_pairs_equal_all_pairs(spark, sides, monkeypatch, min_cosine, sample, rounds, block_rows):
    monkeypatch.setattr(vector_groups, "SAMPLE", sample)
    monkeypatch.setattr(vector_groups, "ROUNDS", rounds)
    asked, held = sides
    groups = VectorGroups(_frame(spark, held, int), block_rows)
    left = _frame(spark, asked, str)
    found = {(r.lkey, r.rkey): r.cosine for r in groups.pairs(left, min_cosine, len(asked)).collect()}
    expected = {}
    for i, a in enumerate(asked):
        for j, b in enumerate(held):
            if a is not None and b is not None and a.any() and b.any():
                cosine = a @ b / np.linalg.norm(a) / np.linalg.norm(b)
                if cosine >= min_cosine:
                    expected[str(i), j] = cosine
    assert found == pytest.approx(expected)
    effort = groups.effort(left, min_cosine).first()
    assert (effort.asked, effort.held) == (60, 350)
    if min_cosine == 0.9 and sample > 1000:
        assert effort.share < 0.3


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], "key long, vec array<double>")
    some = spark.createDataFrame([(1, [1.0, 0.0])], "key long, vec array<double>")
    assert VectorGroups(nothing).pairs(some, 0.9, 1).count() == 0
    assert VectorGroups(nothing).effort(some, 0.9).first().compared == 0
    assert VectorGroups(some).pairs(nothing, 0.9, 0).count() == 0
