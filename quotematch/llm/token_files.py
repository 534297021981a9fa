"""Token ids of a corpus as compressed binary blocks, written in order and read back.

Documents are ordered by ``doc_id`` and encoded.  Their ids run on from one document to the
next, as a training job reads them, and are compressed by the coder in ``id_codec``.  The
files are Parquet, so any store that Spark writes to will do.  Each row holds the blocks of
some millions of ids together with the documents that they belong to:

| column | what it holds |
| --- | --- |
| part | number of the part of the order that the row is in |
| before | ids in the part before this row |
| doc_ids, lengths | the documents, and how many ids each has |
| used, counts | each id that occurs, and how often |
| blocks | blocks of ``id_codec``: a checksum and the compressed ids |
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotematch.llm.documents import per_worker, read_documents, slices, text_or_empty
from quotematch.llm.id_codec import BLOCK_IDS, LANES, Shares, decode_ids, encode_ids
from quotematch.llm.word_ids import LowerCaseEncoder
from quotematch.session import work_dir

# Ids at which a row is full.  A longer document has a row of its own.
ROW_IDS = LANES * BLOCK_IDS
ROW = ("part int, before long, doc_ids array<long>, lengths array<long>, used array<int>, counts array<long>, blocks array<binary>")
ROW_ARROW = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("used", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the ids of all ``docs`` (doc_id, text), with ``end_id`` after each document.

    ``tokenizer_path`` is the JSON file of a tokenizer that drops white space; see
    ``LowerCaseEncoder``.  A null or empty text has the end id alone.  Documents without a
    ``doc_id`` come first; rows that share one are ordered by a hash of their text.  Other
    columns are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    name = f"lower-case encoder {zlib.crc32(definition.encode())}"
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(name, lambda: LowerCaseEncoder(definition))
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size = [], [], [], 0

        def row() -> pa.RecordBatch:
            together = np.frombuffer(b"".join(ids), "<u4")
            counts = np.bincount(together)
            used = np.flatnonzero(counts)
            blocks = encode_ids(together, Shares(counts))
            columns = [part, before, doc_ids, lengths, used, counts[used], blocks]
            return pa.RecordBatch.from_arrays(
                [pa.array([column], field.type) for column, field in zip(columns, ROW_ARROW, strict=True)], schema=ROW_ARROW)

        for batch in slices(batches):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = encoder.encode(text) + end
                if size + len(found) // 4 > ROW_IDS and size:
                    yield row()
                    before += size
                    doc_ids, lengths, ids, size = [], [], [], 0
                doc_ids.append(doc_id)
                lengths.append(len(found) // 4)
                ids.append(found)
                size += lengths[-1]
        if size:
            yield row()

    order = ["doc_id", F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(rows, ROW).write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in the files under ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.  A damaged block fails the read.
    """
    files = spark.read.schema(ROW).parquet(path)
    # One small row for each part.
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            row = batch.to_pylist()[0]
            counts = np.zeros(max(row["used"]) + 1, np.int64)
            counts[row["used"]] = row["counts"]
            ends = np.cumsum(row["lengths"])
            ids = decode_ids(row["blocks"], int(ends[-1]), Shares(counts)).astype("<u4").tobytes()
            starts = ends - row["lengths"]
            for at in range(0, len(ends), 1000):  # a thousand documents at a time
                cut = slice(at, at + 1000)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"][cut], pa.int64()),
                    pa.array(starts[cut] + row["start"]),
                    pa.array([ids[4 * i:4 * j] for i, j in zip(starts[cut].tolist(), ends[cut].tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return (
        files.join(F.broadcast(starts), "part")
        .select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "used", "counts", "blocks")
        .mapInArrow(documents, "doc_id long, start long, ids binary")
    )


def documents_in_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, and give each document's place, length and
    checksum as read back from the files.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR; id 2 ends
    each document.
    """
    path = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
