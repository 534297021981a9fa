"""Removal of passages that an earlier document already has.

A byte goes when it lies in a 50-byte string that also starts in a document with a smaller
id.  The strings are found as in suffix sorting by bucket-pointer refinement, limited to that
depth: suffixes first share a bucket when their first bytes agree, and buckets are refined by
the identifiers of the buckets that lie further on, so each step doubles the known length.
Identifiers are hashes, which every task computes alike.

Not every suffix has to take part.  In every 50-byte string the 16-byte piece with the
smallest hash is an anchor; equal strings have equal anchors at the same place.

1. Anchors meet in buckets of equal pieces.  Buckets with one document are done.
2. The others are sent on with the bytes around them, and all 50-byte strings that hold the
   anchor are refined there.  The first document of each final bucket keeps its bytes.

What a task can settle among its own documents does not add to a bucket: of many equal
anchors, or anchors in equal surroundings, it sends one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, slices, stored, text_or_empty, unused

LENGTH = 50
PIECE = 16
# Starts of a string that holds a given anchor, and bytes around the anchor that matter.
STARTS = LENGTH - PIECE + 1
AROUND = STARTS - 1 + LENGTH
# Anchors refined together, and documents whose anchors are compared before they are sent.
REFINED_ROWS, COMPARED_DOCUMENTS = 20_000, 4_000
# Odd factors for two sums that tell the bytes around anchors apart.
SUMS = np.random.default_rng(1).integers(1 << 62, size=(AROUND // 4, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of the bucket whose members are in buckets ``a`` here and ``b`` further on."""
    mixed = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers and places of the anchors of a text."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    eights = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()
    pieces = pair(eights[:-8], eights[8:])
    rank = (pieces >> np.uint64(32)).astype(np.uint32)
    edge = np.zeros(STARTS - 1, np.uint32)
    smallest = np.concatenate([edge, sliding(np.minimum, rank, STARTS), edge])
    places = np.flatnonzero(sliding(np.maximum, smallest, STARTS) == rank)
    return pieces[places].view(np.int64), places.astype(np.int32)


def refine(around: np.ndarray) -> np.ndarray:
    """Bucket identifiers of the strings at all starts, from rows of bytes around anchors."""
    known, depth = around.astype(np.uint64), 1
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        known = pair(known[:, :-step], known[:, step:])
        depth += step
    return known


def repeats_in_group(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its key is in several documents, and whether in a smaller one."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    group = np.cumsum(new) - 1
    first = docs[new][group]
    last = docs[np.append(np.flatnonzero(new)[1:], len(keys)) - 1][group] if len(keys) else docs
    several, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    several[order], later[order] = first < last, first < docs
    return several, later


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by their first column into tables of about ``rows`` rows or more
    that never split a value of it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            cut = int(np.searchsorted(table[0].to_numpy(), table[0][-1].as_py()))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def shared_anchors(docs: DataFrame) -> DataFrame:
    """``doc`` and ``place`` of anchors whose piece is in several documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, COMPARED_DOCUMENTS):
            found = [anchors(text.as_py().encode()) for text in batch["text"]]
            counts = [len(places) for _, places in found]
            doc = np.repeat(batch["doc"].to_numpy(), counts)
            key, place = (np.concatenate(column) for column in zip(*found, strict=True))
            several, later = repeats_in_group(key, doc)
            # Known to be shared: dealt out evenly, with places below zero.  The first document
            # stands for the others in the bucket.
            spread = pair(doc[several].view(np.uint64), place[several].astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[~later], spread])), pa.array(np.concatenate([doc[~later], doc[several]])),
                pa.array(np.concatenate([place[~later], -1 - place[several]]))], ["key", "doc", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 100_000):
            key, doc, place = (column.to_numpy() for column in table.columns)
            known = place < 0
            several, _ = repeats_in_group(key[~known], doc[~known])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([doc[known], doc[~known][several]])),
                pa.array(np.concatenate([-1 - place[known], place[~known][several]]))], ["doc", "place"])

    found = docs.mapInArrow(find, "key long, doc long, place int")
    return found.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, place int")


def repeated_spans(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """``doc``, ``start`` and ``end`` of spans that smaller documents have as well, found at
    the ``shared`` anchors."""

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, COMPARED_DOCUMENTS):
            rows, pieces, lows, highs = [], [], [], []
            for text, places in zip(batch["text"], batch["places"], strict=True):
                data = text.as_py().encode()
                places = np.unique(np.asarray(places.values))
                places = places[places <= len(data) - PIECE]
                padded = np.frombuffer(bytes(STARTS - 1) + data + bytes(LENGTH), np.uint8)
                rows.append(np.lib.stride_tricks.sliding_window_view(padded, AROUND)[places])
                pieces.append(places)
                lows.append(np.maximum(0, STARTS - 1 - places))
                highs.append(np.minimum(STARTS, len(data) - LENGTH - places + STARTS))
            around, place, low, high = map(np.concatenate, (rows, pieces, lows, highs))
            around = np.ascontiguousarray(around)
            doc = np.repeat(batch["doc"].to_numpy(), list(map(len, pieces)))
            eights = np.ascontiguousarray(around[:, STARTS - 1:STARTS - 1 + PIECE]).view("<u8")
            key = pair(eights[:, 0], eights[:, 1]).view(np.int64)
            # Equal surroundings, whole in both: a smaller document of this task has every string.
            whole = (low == 0) & (high == STARTS)
            sums = around.view("<u4").astype(np.uint64) @ SUMS
            sames = pair(pair(sums[:, 0], sums[:, 1]), np.where(whole, 0, np.arange(len(sums)) + 1).astype(np.uint64))
            _, later = repeats_in_group(sames, doc)
            key[later] = sames[later].view(np.int64) ^ doc[later]
            # What is settled needs no bytes and no bucket.
            bytes_around = np.ascontiguousarray(around[~later])
            ends = np.concatenate([[0], np.cumsum(np.where(later, 0, AROUND))]).astype(np.int32)
            valid = np.packbits(~later, bitorder="little")
            sent = pa.Array.from_buffers(pa.binary(), len(later), [pa.py_buffer(x) for x in (valid, ends, bytes_around)])
            starts = (low * 64 + high).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(doc), pa.array(place.astype(np.int32)), pa.array(starts), sent],
                ["key", "doc", "place", "starts", "around"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, REFINED_ROWS):
            doc, place, starts = (table[name].to_numpy() for name in ("doc", "place", "starts"))
            around = table["around"].combine_chunks()
            settled = around.is_null().to_numpy(zero_copy_only=False)
            repeated = np.zeros((len(doc), STARTS), bool)
            repeated[settled] = True
            open_rows = np.flatnonzero(~settled)
            if len(open_rows):
                ids = refine(np.frombuffer(b"".join(around.drop_null().to_pylist()), np.uint8).reshape(-1, AROUND))
                at = np.arange(STARTS)
                valid = (at >= starts[open_rows, None] // 64) & (at < starts[open_rows, None] % 64)
                row, start = np.nonzero(valid)
                _, later = repeats_in_group(ids[row, start], doc[open_rows[row]])
                repeated[open_rows[row], start] = later
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            base = place[row] - (STARTS - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[row]), pa.array((base + first).astype(np.int32)), pa.array((base + last - 1 + LENGTH).astype(np.int32))],
                ["doc", "start", "end"])

    places = shared.groupBy("doc").agg(F.collect_list("place").alias("places"))
    near = docs.join(places, "doc").select("doc", "text", "places")
    sent = near.mapInArrow(surround, "key long, doc long, place int, starts int, around binary")
    return sent.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, start int, end int")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 50-byte string that starts in a smaller ``doc_id`` too.

    Texts are UTF-8 bytes and strings are judged on the texts as given; matches never cross
    documents.  Adds ``kept`` (binary, the remaining bytes), ``n_removed`` (bytes) and
    ``n_spans`` (unbroken removed runs), replacing columns of these names.  Null and empty
    texts keep nothing and lose nothing.  Rows with one ``doc_id`` count as one document and
    never remove each other's bytes; if their texts differ, each loses the spans of both.  A
    null ``doc_id`` is the smallest.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(doc.alias("doc"), text_or_empty().alias("text"))
    shared = stored(shared_anchors(texts), "shared-anchors")
    # A copy of a whole text goes as one span; only the first document with it is searched.
    whole = stored(texts.select("doc", F.md5("text").alias("digest"), F.octet_length("text").alias("end")), "whole-texts")
    first = stored(whole.groupBy("digest").agg(F.min("doc").alias("doc")).select("doc").distinct(), "first-texts")
    copies = whole.where(F.col("end") >= LENGTH).join(first, "doc", "left_anti").select("doc", F.lit(0).alias("start"), "end")
    spans = stored(repeated_spans(texts, shared.join(first, "doc", "left_semi")), "repeated-spans").unionByName(copies)

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, own in zip(texts, spans, strict=True):
            data = text.as_py().encode()
            removed.append(0)
            runs.append(0)
            if own.is_valid:
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, np.minimum(own.values.field("start").to_numpy(), len(data)), 1)
                np.add.at(depth, np.minimum(own.values.field("end").to_numpy(), len(data)), -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed[-1] = int(gone.sum())
                runs[-1] = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            kept.append(data)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])

    key, own, result = unused(docs, "_doc"), unused(docs, "_spans"), unused(docs, "_result")
    by_doc = spans.groupBy(F.col("doc").alias(key)).agg(F.collect_set(F.struct("start", "end")).alias(own))
    joined = docs.join(by_doc, doc == by_doc[key], "left").withColumn(result, without(text_or_empty(), F.col(own)))
    return joined.withColumns({name: F.col(result)[name] for name in ("kept", "n_removed", "n_spans")}).drop(key, own, result)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, bytes and runs removed, and a digest of what stays."""
    return drop_repeated_passages(read_documents(spark, root)).select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
