"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles differ in few.
Fingerprints are cut into blocks, three more than the bits by which two may differ, so any
close pair agrees on at least three whole blocks.  Distinct fingerprints meet under every
choice of three blocks, and the true distance is then measured.

Copies of a text have one fingerprint and travel as one row.  Fingerprints that meet in
great number are dealt over many tasks in tiles, each pair of tiles meeting once; a task
passes on only as many links as are needed to hold together what it found connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, stored
from quotematch.operators.components import connected_components

# Blocks on which two close fingerprints agree at least.
SHARED_BLOCKS = 3
# Fingerprints that meet in one tile.
TILE = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the text's word shingles, each hashed with XXH64 and seed 42.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = min(shingle_words, len(words)) - 1
    hashes = [xxhash.xxh64_intdigest(joined[i:j], 42)
              for i, j in zip(starts[:len(words) - first].tolist(), ends[first:].tolist(), strict=True)]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 10_000):
        part = np.array(hashes[at:at + 10_000], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return of(F.coalesce(text.cast("string"), F.lit("")))


def block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks of every choice of shared blocks."""
    blocks = max_bits + SHARED_BLOCKS
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << j) - (1 << i) for i, j in chosen)
             for chosen in combinations(list(zip(cuts, cuts[1:], strict=False)), SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all rows whose fingerprints differ by ``max_bits`` or fewer.

    ``prints`` has distinct fingerprints ``print`` and their ``id``.  Close pairs that are
    connected by other links already may have none of their own.
    """
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(block_masks(max_bits))))
    keyed = prints.select("id", "print", F.explode(keys).alias("key"))
    crowded = stored(keyed.groupBy("key").count().where(F.col("count") > TILE), "crowded-blocks")
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1))
    own, other = F.col("own"), F.col("other")
    meeting = (
        keyed.join(crowded, "key", "left")
        .withColumn("own", F.pmod(F.xxhash64("print"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
        .select("id", "print", F.xxhash64("key", F.least(own, other), F.greatest(own, other)).alias("tile"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            ids, prints, tiles = (np.concatenate([old, column.to_numpy()]) for old, column in zip(rest, batch.columns, strict=True))
            done = np.searchsorted(tiles, tiles[-1]) if len(tiles) else 0  # the last tile may go on
            rest = [ids[done:], prints[done:], tiles[done:]]
            yield from linked(ids[:done], prints[:done], tiles[:done])
        yield from linked(*rest)

    def linked(ids: np.ndarray, prints: np.ndarray, tiles: np.ndarray) -> Iterator[pa.RecordBatch]:
        root = np.arange(len(ids))
        at, step = root, 1
        while True:  # compare each row with the next, the one after, and so on within its tile
            at = at[at + step < len(ids)]
            at = at[tiles[at] == tiles[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= max_bits]
            unite(root, near, near + step)
            step += 1
        moved = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[root[moved]]), pa.array(ids[moved])], ["a", "b"])

    return (
        meeting.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a long, b long")
    )


def unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees of ``left[i]`` and ``right[i]``; every node points straight at its root."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        if len(left):
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root[:] = root[root]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included.  Null and empty texts have fingerprint 0 and are linked like any other.  Rows
    without a ``doc_id`` have a fingerprint, but no component, and link nothing.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    distinct = stored(
        prints.where(F.col("doc_id").isNotNull()).groupBy("print").agg(F.min("doc_id").cast("long").alias("id")),
        "distinct-fingerprints")
    components = connected_components(close_links(distinct, max_bits), lambda df: stored(df, "edges"))
    groups = stored(
        distinct.join(components, F.col("id") == F.col("node"), "left")
        .select("print", F.coalesce("component", "id").alias("component_id")),
        "near-duplicate-groups")
    return prints.join(groups, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near duplicates.

    Rows that share that ``doc_id``, and rows without one, all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_documents(spark, root))
