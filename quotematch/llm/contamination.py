"""Test items that occur in training documents.

The test items form an inverted index with BM25 weights, in blocks of a few items, and each
passage of each document is a query against it.  Adding the largest weights that the
passage's words have in a block bounds the score of all its items; only blocks whose bound
reaches the threshold are scored item by item.  An item that passes is then looked for word
by word: the document must hold most of its question and most of its answer.

Only the test items are sent to the tasks, in groups of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, slices, text_or_empty
from quotematch.sources.tables import read_table

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.?!])\s+")
SHINGLE_WORDS = 5
# Words of a passage at least; it is always twice as long as the longest item.
PASSAGE_WORDS = 256
# Items whose largest weights are kept together, and items searched for in one pass.
BLOCK_ITEMS, PASS_ITEMS = 4, 20_000
K1, B = 1.2, 0.75


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles(tokens: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(tokens[i:] for i in range(size)), strict=False))


class ItemCounts(NamedTuple):
    """What scores need to know of all items: how many have words, their mean and largest
    number of words, and in how many of them each word is."""

    items: int
    mean_length: float
    longest: int
    found: dict[str, int]


class ItemIndex:
    """Inverted index of test items; ``share`` of an item's own score is its threshold.

    If ``items`` are one group of many, ``counts`` has the counts over all groups, so that
    scores don't depend on the grouping.
    """

    def __init__(self, items: list[tuple[int, str]], share: float, counts: ItemCounts | None = None):
        split = [(item, *question_and_answer(text)) for item, text in items]
        self.items = [(item, question, answer) for item, question, answer in split if question or answer]
        texts = [Counter(question + answer) for _, question, answer in self.items]
        lengths = np.array([sum(text.values()) for text in texts], float)
        if counts is None:
            found = Counter(word for text in texts for word in text)
            counts = ItemCounts(len(texts), lengths.mean() if texts else 0.0, int(lengths.max(initial=0)), found)
        self.terms = {word: i for i, word in enumerate(counts.found)}
        idf = {word: np.log(1 + (counts.items - n + 0.5) / (n + 0.5)) for word, n in counts.found.items()}
        postings = sorted(
            (self.terms[word], i, idf[word] * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths[i] / counts.mean_length)))
            for i, text in enumerate(texts) for word, n in text.items())
        term, item, self.weight = (np.array(column) for column in zip(*postings, strict=True)) if postings else (np.zeros(0, int),) * 3
        self.item = item
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.threshold = share * np.bincount(item, self.weight, len(texts))
        # The same lists by block, with the largest weight of the block's items.
        cells, cell = np.unique(np.stack([term, item // BLOCK_ITEMS]), axis=1, return_inverse=True)
        self.block = cells[1]
        self.block_weight = np.zeros(len(self.block))
        np.maximum.at(self.block_weight, cell.reshape(-1), self.weight)
        self.block_first = np.searchsorted(cells[0], np.arange(len(self.terms) + 1))
        self.blocks = -(-len(texts) // BLOCK_ITEMS)
        self.block_threshold = np.array([self.threshold[i:i + BLOCK_ITEMS].min() for i in range(0, len(texts), BLOCK_ITEMS)])
        self.step = max(PASSAGE_WORDS // 2, counts.longest)

    def search(self, tokens: list[str]) -> dict[int, float]:
        """Best score over the document's passages of each item that reaches its threshold."""
        terms = np.array([self.terms.get(token, -1) for token in tokens], np.int64)
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return {}
        size, part = len(self.terms), at // self.step  # a passage is two neighbouring parts
        passage, term = np.divmod(np.unique(np.concatenate([part * size, (part + 1) * size]) + np.tile(terms[at], 2)), size)
        entries, row = postings_of(self.block_first, term)
        bounds = np.bincount(passage[row] * self.blocks + self.block[entries], self.block_weight[entries])
        likely = np.flatnonzero(bounds >= self.block_threshold[np.arange(len(bounds)) % self.blocks])
        best: dict[int, float] = {}
        for p in np.unique(likely // self.blocks):
            blocks = likely[likely // self.blocks == p] % self.blocks
            entries, _ = postings_of(self.first, term[passage == p])
            entries = entries[np.isin(self.item[entries] // BLOCK_ITEMS, blocks)]
            scores = np.bincount(self.item[entries], self.weight[entries], len(self.items))
            for i in np.flatnonzero((scores >= self.threshold) & (scores > 0)):
                best[i] = max(best.get(i, 0.0), scores[i])
        return best


def postings_of(first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all list entries of ``terms``, and for each the place of its term."""
    counts = first[terms + 1] - first[terms]
    row = np.repeat(np.arange(len(terms)), counts)
    return np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[terms][row], row


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The item's words up to its last sentence, and those of its last sentence."""
    *question, answer = SENTENCE_END.split(text.strip())
    return words(" ".join(question)), words(answer)


def count_words(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts over all items, in one row, and for each word its number of items and its groups.

    ``texts`` has ``text`` and the number of its ``group``.
    """

    @F.arrow_udf("array<string>")
    def item_words(texts: pa.Array) -> pa.Array:
        return pa.array((sum(question_and_answer(t.as_py()), []) for t in texts), pa.list_(pa.string()))

    split = texts.select("group", item_words("text").alias("words")).where(F.size("words") > 0)
    totals = split.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words")))
    found = split.select("group", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), F.collect_set("group").alias("groups"))
    return totals, found


def overlap(part: list[str], tokens: list[str]) -> float:
    """Share of the part's shingles that are in the document; 1 for a part without words."""
    size = min(SHINGLE_WORDS, len(part))
    own = shingles(part, size) if size else set()
    return len(own & shingles(tokens, size)) / len(own) if own else 1.0


def find_test_items(docs: DataFrame, items: DataFrame, share: float = 0.6, least_overlap: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``score``, ``question_overlap`` and ``answer_overlap`` for every
    document that holds a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  An item is
    retrieved when a passage reaches ``share`` of the score that the item's own text has, and
    reported when the document has ``least_overlap`` of the five-word shingles of its question
    and of its answer (its last sentence).  Texts without words match nothing.  Repeated rows
    are reported as often as they occur.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", text_or_empty().alias("text"))
    passes = max(1, -(-texts.count() // PASS_ITEMS))
    texts = texts.withColumn("group", F.pmod(F.xxhash64("text"), F.lit(passes)))
    if passes > 1:
        totals, found = count_words(texts)
        total, found = totals.first(), found.cache()
    result = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def one_pass(k: int) -> DataFrame:
        group = [tuple(row) for row in texts.where(F.col("group") == k).select("item_id", "text").collect()]
        counts = None
        if passes > 1 and total[0]:
            own = found.where(F.array_contains("groups", F.lit(k).cast("long"))).select("word", "n")
            counts = ItemCounts(*total, dict(map(tuple, own.collect())))
        shared = spark.sparkContext.broadcast((group, counts))
        indexes: list[ItemIndex] = []  # one for each Python worker, made on first use

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not indexes:
                indexes.append(ItemIndex(shared.value[0], share, shared.value[1]))
            own = indexes[0]
            for batch in slices(batches):
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    tokens = words(text)
                    for i, score in own.search(tokens).items():
                        item, question, answer = own.items[i]
                        overlaps = overlap(question, tokens), overlap(answer, tokens)
                        if min(overlaps) >= least_overlap:
                            rows.append((doc_id, item, float(score), *overlaps))
                if rows:
                    names = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

        return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(search, result)

    searches = [one_pass(k) for k in range(passes)]
    if passes > 1:
        found.unpersist()
    return reduce(DataFrame.unionAll, searches)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that hold none of the test items."""
    return docs.join(find_test_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_items_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_test_items(read_documents(spark, root), read_table(spark, root, "benchmark"))
