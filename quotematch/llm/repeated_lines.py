"""Removal of lines that many documents share.

Most lines occur once, so they should not travel.  A first pass marks every line of every
document in two Bloom filters of fixed size: lines seen once, and lines seen again.  In a
second pass only lines that the second filter knows are sent on, as 128-bit hashes with
their document.  There the documents of each line are counted exactly and the one document
that keeps it is chosen.

The filters never lose a repeated line.  When a corpus has more lines than they can tell
apart, more lines are suspected and counted; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, slices, stored, text_or_empty, unused

BLANKS = " \t\n\x0b\x0c\r"
# Bits of each filter; both are cut into segments, so that many tasks can merge them.
FILTER_BITS = 1 << 26
SEGMENTS = 1024


def line_hashes(text: str, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each line's key; None for a line whose key is too short.

    The key is the line without blanks at its ends and with A-Z in lower case.
    """
    keys = (line.strip(BLANKS) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None for key in keys]


def filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each hash (given as pairs of 64-bit integers)."""
    return hashes[:, 0] % FILTER_BITS, hashes[:, 1] % FILTER_BITS


def repeated_line_filter(docs: DataFrame, min_chars: int) -> np.ndarray:
    """The filter of lines seen at least twice, as packed bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(FILTER_BITS, bool)
        again = np.zeros(FILTER_BITS, bool)
        for batch in slices(batches):
            found = [h for text in batch["text"].to_pylist() for h in set(line_hashes(text, min_chars)) if h]
            if found:
                hashes, counts = np.unique(
                    np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2), axis=0, return_counts=True)
                a, b = filter_bits(hashes)
                repeat = once[a] & once[b] | (counts > 1)
                for bits in (a, b):
                    again[bits[repeat]] = True
                for bits in (a, b):
                    once[bits] = True
        yield from segments(np.packbits(once), np.packbits(again))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FILTER_BITS // 8 // SEGMENTS
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, once, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, again = np.frombuffer(once, np.uint8), np.frombuffer(again, np.uint8)
                if segment not in merged:
                    merged[segment] = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
                all_once, all_again = merged[segment]
                all_again |= again | all_once & once
                all_once |= once
        yield pa.RecordBatch.from_pydict({
            "segment": pa.array(merged, pa.int32()),
            "again": pa.array([again.tobytes() for _, again in merged.values()], pa.binary())})

    def segments(once: np.ndarray, again: np.ndarray) -> Iterator[pa.RecordBatch]:
        once, again = once.reshape(SEGMENTS, -1), again.reshape(SEGMENTS, -1)
        full = np.flatnonzero(once.any(axis=1))
        for part in np.array_split(full, 16):
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array(part, pa.int32()),
                "once": pa.array([once[i].tobytes() for i in part], pa.binary()),
                "again": pa.array([again[i].tobytes() for i in part], pa.binary())})

    marked = docs.select(text_or_empty().alias("text")).mapInArrow(mark, "segment int, once binary, again binary")
    merged = marked.repartition("segment").mapInArrow(merge, "segment int, again binary")
    packed = np.zeros((SEGMENTS, FILTER_BITS // 8 // SEGMENTS), np.uint8)
    for row in merged.toLocalIterator():  # 8 MB in all, whatever the size of the corpus
        packed[row["segment"]] = np.frombuffer(row["again"], np.uint8)
    return packed.reshape(-1)


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines found in ``min_documents`` or more documents, except in the largest ``doc_id``.

    Lines are compared without blanks at their ends and without the case of A-Z; those of
    fewer than ``min_chars`` characters always stay.  ``text`` becomes the remaining lines,
    and ``n_lines`` (before) and ``n_dropped`` are added, replacing columns of those names.

    A null or empty text is one empty line and comes back as ''.  A line that repeats inside
    one document counts once there, as do rows that share a ``doc_id``; the document that
    keeps a line keeps all its copies.  A null ``doc_id`` is the smallest.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(repeated_line_filter(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = shared.value
        for batch in slices(batches):
            ids, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = {h for h in line_hashes(text, min_chars) if h}
                ids.extend([doc_id] * len(own))
                found.extend(own)
            if found:
                a, b = filter_bits(np.frombuffer(b"".join(found), np.uint64).reshape(-1, 2))
                known = (seen[a >> 3] >> (7 - (a & 7)).astype(np.uint8)) & (seen[b >> 3] >> (7 - (b & 7)).astype(np.uint8)) & 1
                keep = pa.array(known.astype(bool))
                yield pa.RecordBatch.from_pydict({
                    "line": pa.array(found, pa.binary()).filter(keep), "doc": pa.array(ids, pa.int64()).filter(keep)})

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    thin = docs.select(doc.alias("doc_id"), text_or_empty().alias("text"))
    pairs = stored(thin.mapInArrow(suspects, "line binary, doc long"), "suspected-lines")
    repeated = stored(
        pairs.distinct().groupBy("line").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents).select("line", "keeper"),
        "repeated-lines")
    lost = (
        pairs.join(repeated, "line").where(F.col("doc") != F.col("keeper"))
        .groupBy("doc").agg(F.collect_set("line").alias("lines"))
    )

    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def without(texts: pa.Array, lines: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for text, gone in zip(texts, lines, strict=True):
            text, gone = text.as_py(), gone.as_py()
            before.append(text.count("\n") + 1)
            dropped.append(0)
            if gone:
                gone = set(gone)
                stay = [line for line, h in zip(text.split("\n"), line_hashes(text, min_chars), strict=True) if h not in gone]
                text, dropped[-1] = "\n".join(stay), before[-1] - len(stay)
            kept.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    key, lines, result = unused(docs, "_doc"), unused(docs, "_lines"), unused(docs, "_result")
    lost = lost.select(F.col("doc").alias(key), F.col("lines").alias(lines))
    joined = docs.join(lost, doc == lost[key], "left").withColumn(result, without(text_or_empty(), F.col(lines)))
    return joined.withColumns({
        name: F.col(result)[name] for name in ("text", "n_lines", "n_dropped")
    }).drop(key, lines, result)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of what stays, for every document."""
    return drop_repeated_lines(read_documents(spark, root)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
