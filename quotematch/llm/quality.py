"""A text-quality classifier: ordinal regression on graded ratings.

Each text has one score, the sum of the weights of its hashed features.  Ordered thresholds
on that score separate the grades (a cumulative-link model), so one set of weights serves all
grades.  The model gives an expected grade and the probability of reaching the best grade, by
which documents are selected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, text_or_empty
from quotematch.sources.tables import read_table

FEATURES = 1 << 20
# Labelled documents used to fit the model, at most.
SAMPLE = 10_000
# Labelled documents that a feature needs to get a weight.
LEAST_ROWS = 5
# Letters that words of one family begin with.
STEM = 5
ENDS = re.compile(r"^[^\w]+|[^\w]+$")
REMEMBERED = 300_000


def features(text: str) -> set[str]:
    """Words, the marks around them, word families, and coarse shares of repeated and capital words.

    Each form of an inflected or compound word may be rare, so families count too: beginnings
    shared by at least two distinct words and 1 % of them.
    """
    tokens = text.split()
    distinct = set(tokens)
    out = {f"repeated {10 * (len(tokens) - len(distinct)) // (len(tokens) + 1)}"}
    out.add(f"capitals {10 * sum(map(str.isupper, distinct)) // (len(distinct) + 1)}")
    words = set()
    for token in distinct:
        word = ENDS.sub("", token)
        words.add(word.lower())
        if word != token:
            out.add("marks " + token.replace(word, " ", 1) if word else token)
    families = Counter(word[:STEM] for word in words if len(word) > STEM)
    out.update(f"family {stem}" for stem, count in families.items() if count >= max(2, 0.01 * len(words)))
    return out | words


def place(feature: str) -> int:
    return xxhash.xxh64_intdigest(feature) % FEATURES


@dataclass
class OrdinalModel:
    """Weights by hashed feature and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up, or a better one."""
        return sigmoid(scores[:, None] - self.thresholds)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> OrdinalModel:
    """Fit by gradient steps (Adam) on the likelihood of the observed grades.

    Features found in fewer than ``LEAST_ROWS`` rows get no weight.  The penalty grows with the
    size of a weight, not its square: a few telling words then get large weights, which the many
    ordinary words of a long text don't outweigh.
    """
    best = int(grades.max(initial=1))
    used, column = np.unique(np.concatenate([*rows, np.zeros(0, np.int64)]), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    common = np.bincount(column, minlength=len(used)) >= LEAST_ROWS
    row, column = row[common[column]], column[common[column]]
    observed = grades[:, None] >= np.arange(1, best + 1)
    # Parameters: weights, the first threshold, and the logarithms of the gaps that follow.
    values = np.zeros(len(used) + best)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[len(used) + 1:])
        limits = values[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(row, values[column], len(rows))
        # Slope of the log-likelihood of a grade: its probability is a difference of two sigmoids.
        upper = np.hstack([np.ones((len(rows), 1)), sigmoid(scores[:, None] - limits), np.zeros((len(rows), 1))])
        at = np.arange(len(rows))
        above, below = upper[at, grades], upper[at, grades + 1]
        chance = np.maximum(above - below, 1e-9)
        by_limit = np.zeros((len(rows), best + 2))
        by_limit[at, grades] = above * (1 - above) / chance
        by_limit[at, grades + 1] -= below * (1 - below) / chance
        by_limit = by_limit[:, 1:-1]
        slope = np.zeros_like(values)
        slope[:len(used)] = np.bincount(column, by_limit.sum(axis=1)[row], len(used)) / len(rows)
        slope[:len(used)] -= penalty * values[:len(used)] / (np.abs(values[:len(used)]) + 0.02)
        down = -by_limit.mean(axis=0)
        slope[len(used)] = down.sum()
        slope[len(used) + 1:] = np.cumsum(down[::-1])[::-1][1:] * gaps
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        values += 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[used] = values[:len(used)]
    return OrdinalModel(weights, values[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(values[len(used) + 1:]))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit the model on at most ``sample`` rated documents, chosen by a hash of their id.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0.  Rows without either are left
    out.  Without any rated document every text has the same even chance.
    """
    chosen = ratings.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        return pa.array((sorted({place(f) for f in features(t.as_py())}) for t in texts), pa.list_(pa.int32()))

    rated = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rated.select("grade", places("text").alias("places")).toArrow()
    if not rows.num_rows:
        return OrdinalModel(np.zeros(FEATURES), np.zeros(1))
    grades = rows["grade"].to_numpy().astype(int)
    return fit([np.asarray(r.values, np.int64) for r in rows["places"]], grades)


def add_grades(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Add ``expected_grade`` and ``best_chance``, the probability of the best grade.

    Whole texts are read; null and empty texts are graded by the thresholds alone.  Columns
    of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))
    known: dict[str, float] = {}  # weights of tokens seen by this Python worker

    @F.arrow_udf("struct<expected_grade:double,best_chance:double>")
    def grade(texts: pa.Array) -> pa.Array:
        model = OrdinalModel(*shared.value)
        scores = []
        for text in texts:
            own = features(text.as_py())
            if len(known) >= REMEMBERED:
                known.clear()
            for feature in own.difference(known):
                known[feature] = float(model.weights[place(feature)])
            scores.append(sum(map(known.__getitem__, own)))
        reach = model.reach(np.array(scores, float))
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])], ["expected_grade", "best_chance"])

    kept = [c for c in docs.columns if c.lower() not in ("expected_grade", "best_chance")]
    return docs.select(*kept, grade(text_or_empty()).alias("_grades")).select(*kept, "_grades.*")


def keep_good(docs: DataFrame, labels: DataFrame, least_chance: float = 0.5) -> DataFrame:
    """Documents that probably have the best grade, with their grades.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic`` (1 is toxic).  A document's
    grade is the number of tests it passes: good text, and no abuse.
    """
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
    return add_grades(docs, fit_grades(docs, ratings)).where(F.col("best_chance") >= least_chance)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids and grades of the documents that the classifier keeps."""
    return keep_good(read_documents(spark, root), read_table(spark, root, "labels")).drop("text")
