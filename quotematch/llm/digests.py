"""Similarity digests of texts: quartiles of hashed byte triplets.

The triplets in every window of four bytes are hashed into 256 buckets.  A digest holds, for
each bucket, the quartile in which its count lies, and a logarithm of the length.  Two
digests differ by the distance of their quartiles and lengths, which has an upper bound;
``likeness`` is 1 for equal digests and 0 at that bound.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from quotematch.llm.documents import read_documents, text_or_empty, unused

BUCKETS = 256
# Places of a triplet's bytes in the window.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
# Distance of two buckets by the difference of their quartiles; opposite ends count double.
QUARTILE_DISTANCE = np.array([0, 1, 2, 6])
# Steps of length (30 % each) up to which lengths add to the difference, and their weight.
LENGTH_STEPS, LENGTH_WEIGHT = 12, 8
LARGEST_DIFFERENCE = int(QUARTILE_DISTANCE[-1]) * BUCKETS + LENGTH_STEPS * LENGTH_WEIGHT
# Documents in one part of the id order, and the most parts there are.
ROWS_IN_PART, MOST_PARTS = 2_000, 10_000


def digest(text: str) -> str:
    """Two hex digits for the length and 128 for the quartiles of the buckets."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    windows = len(data) - 3
    for kind, places in enumerate(TRIPLETS):
        if windows > 0:
            a, b, c = (data[i:i + windows] for i in places)
            mixed = ((a << np.uint32(16) | b << np.uint32(8) | c) + np.uint32(kind << 24)) * np.uint32(0x9E3779B1)
            counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(24), minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, None] > limits).sum(axis=1).reshape(-1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0])).sum(axis=1).astype(np.uint8)
    return f"{min(255, round(math.log1p(len(data)) / math.log(1.3))):02x}{packed.tobytes().hex()}"


@arrow_udf(T.StringType())
def digest_of(texts: pa.Array) -> pa.Array:
    """The digest of each text."""
    return pa.array((digest(text.as_py() or "") for text in texts), pa.string())


@arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How alike two digests are, from 0 to 1."""
    if not len(left):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(bytes.fromhex("".join(side.to_pylist())), np.uint8).reshape(len(side), -1).astype(np.int64)
            for side in (left, right))
    difference = LENGTH_WEIGHT * np.minimum(np.abs(a[:, 0] - b[:, 0]), LENGTH_STEPS)
    for shift in (0, 2, 4, 6):
        difference += QUARTILE_DISTANCE[np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3))].sum(axis=1)
    return pa.array(1 - difference / LARGEST_DIFFERENCE)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller ``doc_id``; the smallest
    is followed by the largest.

    The ids are cut into ranges of about equal size.  Each range is ordered by itself, with
    one more row at its end: the first of the range that follows.  Rows with one ``doc_id``
    follow each other in any order; a null ``doc_id`` comes last.
    """
    from pyspark.ml.feature import Bucketizer

    number, part, place, head, before = (unused(docs, name) for name in ("_number", "_part", "_place", "_head", "_before"))
    # Doubles only tell the ranges apart; ids that share one stay together.
    numbered = docs.withColumn(number, F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))
    rows = docs.select("doc_id").count()
    parts = min(MOST_PARTS, 1 + rows // ROWS_IN_PART)
    shares = [i / parts for i in range(1, parts)]
    cuts = numbered.where("doc_id IS NOT NULL").approxQuantile(number, shares, 0.1 / parts) if shares else []
    cuts = [-math.inf, *sorted({cut for cut in cuts if cut > -math.inf}), math.inf]
    if len(cuts) == 2:
        ranged = numbered.withColumn(part, F.lit(0.0))
    else:
        ranged = Bucketizer(splits=cuts, inputCol=number, outputCol=part).transform(numbered)

    # One row for each range: its largest id, and the range before it, which needs that row too.
    heads = [tuple(row) for row in ranged.groupBy(part).agg(F.max("doc_id")).orderBy(F.desc(part)).collect()]
    lookahead = docs.sparkSession.createDataFrame(
        [(largest, heads[i - 1][0]) for i, (_, largest) in enumerate(heads)], f"{head} long, {before} double")
    parts_of = F.array(
        F.struct(F.lit(False).alias("ahead"), F.col(part).alias("part")),
        F.struct(F.lit(True).alias("ahead"), F.col(before).alias("part")))
    placed = (
        ranged.join(F.broadcast(lookahead), F.col("doc_id").eqNullSafe(F.col(head)), "left")
        .withColumn(place, F.explode(F.filter(parts_of, lambda p: p["part"].isNotNull())))
        .select(*docs.columns, place)
    )
    following = Window.partitionBy(f"{place}.part").orderBy(f"{place}.ahead", F.desc("doc_id"))
    return (
        placed.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .where(~F.col(f"{place}.ahead")).drop(place)
    )


def add_digests(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the digest of each whole text.  Null and empty texts share one digest, as do texts
    of fewer than four bytes that have the same length.  A column of that name is replaced."""
    return docs.withColumn(name, digest_of(text_or_empty(text)))


def edited_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document and of an edited form, whose second half comes from the start
    of the next document, and how alike the document is to both."""
    docs = add_digests(read_documents(spark, root).withColumn("text", text_or_empty()))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = with_next(docs, ["text", "fingerprint"]).select(
        "doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", 1, size - half), F.substring("next_text", 1, half)).alias("edited"))
    return add_digests(edited, "edited", "edited_fingerprint").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
