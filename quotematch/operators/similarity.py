"""Exact similarity joins that scale: cosine over dense vectors, trigram over strings.

Cosine join
    Both sides are cut into blocks of at most ``block_rows`` vectors.  Every left
    block meets every right block in one cogrouped task that multiplies the two
    blocks with NumPy and emits only the pairs reaching ``min_cosine``.  The work
    stays quadratic (the join is exact), but no task holds more than two blocks
    and only qualifying pairs leave the task.  Block counts come from the sizes
    of the two sides, so the same code runs a 500-row test and a billion-row
    catalog.

Trigram join
    Prefix filtering for Jaccard similarity: with trigrams ordered rarest first,
    two sets with similarity >= t share a trigram within the first
    ``|s| - ceil(t * |s|) + 1`` of either set.  Only those prefixes are joined, so
    frequent trigrams (which every part number shares) do not fan out, and each
    candidate pair is then verified exactly.  The texts that share a frequent trigram
    are cut into parts of about ``GRAM_ROWS``, so no task meets all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotematch.functions.text import trigram_similarity_of_sets, trigrams
from quotematch.functions.vectors import is_usable_vector

DEFAULT_BLOCK_ROWS = 8192
SMALLEST_BLOCK_ROWS = 512
# Blocks of the best-score reduction, which holds all scores of two blocks at once.
BEST_BLOCK_ROWS = 2048
# Left rows multiplied at once inside a task.
SLICE_ROWS = 1024
# Texts that meet the other side's texts with the same trigram in one part of the trigram join.
GRAM_ROWS = 1000
TASKS_PER_CORE = 8


def _blocks(df: DataFrame, rows: int | None, block_rows: int) -> int:
    """Blocks of at most ``block_rows`` vectors for ``df``.

    Without a known bound the side is persisted and counted, so the count's
    work is reused by the join that follows.
    """
    if rows is None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        rows = df.count()
    return max(1, math.ceil(rows / block_rows))


def by_length(compare):
    """``compare`` for two pandas tables whose vectors may differ in length.

    Vectors of different lengths have no cosine, so those of each length meet on their own.
    """
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        lengths, others = left["vec"].map(len), right["vec"].map(len)
        shared = sorted(set(lengths) & set(others))
        if len(shared) == 1 and lengths.nunique() == others.nunique() == 1:
            return compare(left, right)
        found = [compare(left[lengths == length], right[others == length]) for length in shared]
        return pd.concat(found, ignore_index=True) if found else compare(left.iloc[:0], right.iloc[:0])

    return run


def cosine_block(min_cosine: float | None):
    """A function that gives the pairs of two pandas tables (key, vec) with at least that cosine."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"lkey": pd.Series(dtype=object), "rkey": pd.Series(dtype=object),
                              "cosine": pd.Series(dtype="float64")})
        if left.empty or right.empty:
            return empty
        b = np.stack(right["vec"].to_numpy()).astype(np.float64)
        nb = np.sqrt(np.einsum("ij,ij->i", b, b))
        found = []
        for start in range(0, len(left), SLICE_ROWS):
            part = left.iloc[start:start + SLICE_ROWS]
            a = np.stack(part["vec"].to_numpy()).astype(np.float64)
            na = np.sqrt(np.einsum("ij,ij->i", a, a))
            with np.errstate(divide="ignore", invalid="ignore"):
                cos = (a @ b.T) / np.outer(na, nb)
            keep = np.isfinite(cos)
            if min_cosine is not None:
                keep &= cos >= min_cosine
            i, j = np.nonzero(keep)
            if i.size:
                found.append(pd.DataFrame({
                    "lkey": part["key"].to_numpy()[i],
                    "rkey": right["key"].to_numpy()[j],
                    "cosine": cos[i, j],
                }))
        return pd.concat(found, ignore_index=True) if found else empty

    return run


def cosine_pairs(
    left: DataFrame,
    right: DataFrame,
    min_cosine: float | None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    left_rows: int | None = None,
    right_rows: int | None = None,
) -> DataFrame:
    """All (left key, right key) pairs with cosine >= ``min_cosine``, exactly.

    ``left`` and ``right`` have columns ``key`` and ``vec`` (array of float or
    double); keys are unique per side.  The result has ``lkey``, ``rkey`` and
    ``cosine`` (double).  Zero and NULL vectors give no pairs.
    ``min_cosine=None`` keeps every pair.

    ``left_rows`` / ``right_rows`` are upper bounds on the sides' row counts
    (for instance the row counts of the tables they come from) used to size
    the blocks; a side without a bound is kept and counted.
    """
    left = left.where(is_usable_vector("vec")).select("key", "vec")
    right = right.where(is_usable_vector("vec")).select("key", "vec")
    lkey_type = left.schema["key"].dataType
    rkey_type = right.schema["key"].dataType
    nl = _blocks(left, left_rows, block_rows)
    nr = _blocks(right, right_rows, block_rows)
    if nl == 1 and right_rows is not None:
        # A single left block is cheap to repeat: spread the right side over the free tasks.
        tasks = left.sparkSession.sparkContext.defaultParallelism
        nr = max(nr, min(tasks, math.ceil(right_rows / SMALLEST_BLOCK_ROWS)))
    # Each left row goes to every right block and vice versa; (lb, rb) is one task.
    lrep = left.select(
        F.pmod(F.xxhash64("key"), F.lit(nl)).alias("lb"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nr - 1).cast("long"))).alias("rb"),
        "key", "vec",
    )
    rrep = right.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nl - 1).cast("long"))).alias("lb"),
        F.pmod(F.xxhash64("key"), F.lit(nr)).alias("rb"),
        "key", "vec",
    )
    schema = T.StructType([
        T.StructField("lkey", lkey_type),
        T.StructField("rkey", rkey_type),
        T.StructField("cosine", T.DoubleType()),
    ])
    fn = by_length(cosine_block(min_cosine))
    return (
        lrep.groupBy("lb", "rb")
        .cogroup(rrep.groupBy("lb", "rb"))
        .applyInPandas(lambda lpdf, rpdf: fn(lpdf, rpdf), schema=schema)
    )


def prefix_grams(grams: DataFrame, frequency: DataFrame, min_similarity: float) -> DataFrame:
    """The rarest trigrams of each text, of which two texts this similar share one at least.

    ``grams`` has ``text``, its number of trigrams ``n`` and each ``gram``; ``frequency`` has
    the ``freq`` of every ``gram``, the same for all texts that are to meet.
    """
    order = Window.partitionBy("text").orderBy("freq", "gram")
    # The product can come out a little above a whole number; that must not shorten the prefix.
    length = F.col("n") - F.ceil(F.col("n") * F.lit(min_similarity) - F.lit(1e-9)) + 1
    return (
        grams.join(frequency, "gram").withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= length)
        .select("text", "gram")
    )


def trigram_pairs(left: DataFrame, right: DataFrame, min_similarity: float) -> DataFrame:
    """All (left text, right text) pairs with trigram similarity >= ``min_similarity``.

    ``left`` and ``right`` each have a string column ``text``; NULLs are ignored
    and duplicates collapse.  Exact for any ``min_similarity`` > 0.  Output:
    ``ltext``, ``rtext``, ``similarity`` (double).
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be in (0, 1]")
    lsets = left.where(F.col("text").isNotNull()).select("text").distinct().withColumn("grams", trigrams("text"))
    rsets = right.where(F.col("text").isNotNull()).select("text").distinct().withColumn("grams", trigrams("text"))
    lsets = lsets.where(F.size("grams") > 0)
    rsets = rsets.where(F.size("grams") > 0)

    lgrams = lsets.select("text", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    rgrams = rsets.select("text", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    freq = lgrams.select("gram").unionAll(rgrams.select("gram")).groupBy("gram").agg(F.count("*").alias("freq"))

    # Left texts are dealt into the parts of their trigram, and right texts go to every part.
    parts = freq.select("gram", F.ceil(F.col("freq") / F.lit(GRAM_ROWS)).alias("parts"))
    lrare = prefix_grams(lgrams, freq, min_similarity).join(parts, "gram").select(
        "gram", F.pmod(F.xxhash64("text"), "parts").alias("part"), F.col("text").alias("ltext"))
    rrare = prefix_grams(rgrams, freq, min_similarity).join(parts, "gram").select(
        "gram", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("text").alias("rtext"))
    # A few bytes of trigrams make many pairs, so the number of tasks is fixed, not left to the size.
    tasks = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    cands = (
        lrare.repartition(tasks, "gram", "part").join(rrare.repartition(tasks, "gram", "part"), ["gram", "part"])
        .select("ltext", "rtext")
        .repartition(tasks, "ltext", "rtext")
        .distinct()
    )
    scored = (
        cands.join(lsets.select(F.col("text").alias("ltext"), F.col("grams").alias("lg")), "ltext")
        .join(rsets.select(F.col("text").alias("rtext"), F.col("grams").alias("rg")), "rtext")
        .select("ltext", "rtext", trigram_similarity_of_sets("lg", "rg").alias("similarity"))
    )
    return scored.where(F.col("similarity") >= F.lit(min_similarity))


_HYPERPLANES: dict[tuple[int, int, int], np.ndarray] = {}


def _hyperplanes(dims: int, count: int, seed: int) -> np.ndarray:
    key = (dims, count, seed)
    if key not in _HYPERPLANES:
        _HYPERPLANES[key] = np.random.default_rng(seed).standard_normal((dims, count))
    return _HYPERPLANES[key]


def band_keys_udf(bands: int, rows: int, seed: int):
    """Pandas UDF: vector -> ``bands`` band keys of ``rows`` sign bits each.

    Sign random projections (SimHash): two vectors at angle t agree on a bit
    with probability 1 - t/pi; a band key is equal when all its bits agree.
    The hyperplanes come from ``seed`` so every task draws the same ones.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=object)
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        bits = (x @ _hyperplanes(x.shape[1], bands * rows, seed)) > 0
        weights = (1 << np.arange(rows, dtype=np.int64))
        codes = (bits.reshape(len(x), bands, rows) * weights).sum(axis=2)
        keyed = codes + (np.arange(bands, dtype=np.int64) << rows)
        return pd.Series(list(keyed))

    return keys


def lsh_candidate_pairs(left: DataFrame, right: DataFrame, bands: int = 30, rows: int = 10,
                        seed: int = 17) -> DataFrame:
    """(lkey, rkey) pairs that share at least one SimHash band key.

    ``left`` and ``right`` have ``key`` and ``vec``.  Near-duplicate directions
    collide with high probability, unrelated ones rarely; the candidates are
    an equi-join on band keys, so no side is compared with all of the other.
    """
    keys = band_keys_udf(bands, rows, seed)
    lsig = left.where(is_usable_vector("vec")).select(F.col("key").alias("lkey"), F.explode(keys("vec")).alias("band"))
    rsig = right.where(is_usable_vector("vec")).select(F.col("key").alias("rkey"), F.explode(keys("vec")).alias("band"))
    return lsig.join(rsig, "band").select("lkey", "rkey").distinct()


def _best_block(vector_weight: float, pn_weight: float):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        cols = {"key": pd.Series(dtype="int64"), "cosine": pd.Series(dtype="float64"),
                "pn": pd.Series(dtype="float64")}
        if left.empty or right.empty:
            return pd.DataFrame(cols)
        a = np.stack(left["vec"].to_numpy()).astype(np.float64)
        b = np.stack(right["vec"].to_numpy()).astype(np.float64)
        na = np.sqrt(np.einsum("ij,ij->i", a, a))
        nb = np.sqrt(np.einsum("ij,ij->i", b, b))
        cos = (a @ b.T) / np.outer(na, nb)
        # Trigram overlap from incidence matrices over the block's trigram ids.
        lg, rg = left["grams"].to_numpy(), right["grams"].to_numpy()
        vocab = {}
        for arr in list(lg) + list(rg):
            if arr is not None:
                for g in arr:
                    vocab.setdefault(int(g), len(vocab))
        li = np.zeros((len(left), max(1, len(vocab))), dtype=np.float32)
        ri = np.zeros((len(right), max(1, len(vocab))), dtype=np.float32)
        for i, arr in enumerate(lg):
            if arr is not None and len(arr):
                li[i, [vocab[int(g)] for g in arr]] = 1.0
        for j, arr in enumerate(rg):
            if arr is not None and len(arr):
                ri[j, [vocab[int(g)] for g in arr]] = 1.0
        # Counts are small integers, exact in float32; the ratio is taken in float64.
        shared = (li @ ri.T).astype(np.float64)
        ln, rn = li.sum(axis=1).astype(np.float64), ri.sum(axis=1).astype(np.float64)
        union = ln[:, None] + rn[None, :] - shared
        with np.errstate(divide="ignore", invalid="ignore"):
            pn = np.where((ln[:, None] == 0) | (rn[None, :] == 0), 0.0, shared / union)
        l_has = np.array([g is not None for g in lg])
        r_has = np.array([g is not None for g in rg])
        pn = np.where(~l_has[:, None], 0.0, pn)
        valid = ~(l_has[:, None] & ~r_has[None, :])
        # Regions and origins as integer codes of one shared factorisation; -1 is NULL.
        codes, _ = pd.factorize(pd.concat([left["region"], right["origin"]], ignore_index=True))
        region, origin = codes[: len(left)], codes[len(left):]
        valid &= (region[:, None] == -1) | (region[:, None] == origin[None, :])
        score = np.where(valid, vector_weight * cos + pn_weight * pn, -np.inf)
        best = score.argmax(axis=1)
        rows = np.arange(len(left))
        found = np.isfinite(score[rows, best])
        return pd.DataFrame({
            "key": left["key"].to_numpy()[found],
            "cosine": cos[rows, best][found],
            "pn": pn[rows, best][found],
        })

    return run


def best_pair_scores(
    left: DataFrame, right: DataFrame, vector_weight: float, pn_weight: float,
    left_rows: int, right_rows: int, block_rows: int = BEST_BLOCK_ROWS,
) -> DataFrame:
    """Per left key, the cosine and trigram score of its best right row, exactly.

    ``left``: key (long), vec, grams (array<long> trigram ids, NULL when the
    left part number is NULL), region (NULL for any).  ``right``: vec, grams
    (NULL when its part number is NULL), origin.  A pair counts when the
    region is NULL or equals the origin, and not when only the right side
    lacks grams; its score is ``vector_weight * cosine + pn_weight * pn``.
    Each cogrouped block task keeps only its best pair per left key, so no
    pairs leave the tasks; the caller takes the maximum over blocks.
    Output: key, cosine, pn (one row per key and right block).
    """
    left = left.where(is_usable_vector("vec")).select("key", "vec", "grams", "region")
    right = right.where(is_usable_vector("vec")).select("vec", "grams", "origin")
    nl = max(1, math.ceil(left_rows / block_rows))
    nr = max(1, math.ceil(right_rows / block_rows))
    lrep = left.select(
        F.pmod(F.xxhash64("key"), F.lit(nl)).alias("lb"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nr - 1).cast("long"))).alias("rb"),
        "key", "vec", "grams", "region",
    )
    rrep = right.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(nl - 1).cast("long"))).alias("lb"),
        F.pmod(F.xxhash64("vec", "grams", "origin"), F.lit(nr)).alias("rb"),
        "vec", "grams", "origin",
    )
    schema = T.StructType([
        T.StructField("key", T.LongType()),
        T.StructField("cosine", T.DoubleType()),
        T.StructField("pn", T.DoubleType()),
    ])
    fn = by_length(_best_block(vector_weight, pn_weight))
    return (
        lrep.groupBy("lb", "rb").cogroup(rrep.groupBy("lb", "rb"))
        .applyInPandas(lambda lpdf, rpdf: fn(lpdf, rpdf), schema=schema)
    )
