"""Exact cosine joins that leave out most pairs: vectors in groups with a centre and a reach.

Vectors that point nearly the same way form a group.  A group knows its centre and the largest
angle between the centre and a member.  A vector that lies further from the centre than that
angle and the wanted one together can have no partner in the group, and never meets it.

Centres come from bounded samples: each round takes vectors that no centre is close to yet.
Vectors that stay without a close centre meet every vector of the other side, so the result is
complete however many kinds of vectors there are.

This pays for high thresholds.  In many dimensions unrelated vectors are nearly at right
angles, so groups are only left out while the wanted angle and their reach stay well below 90
degrees; for lower thresholds use ``similarity.cosine_pairs``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotematch.functions.vectors import is_usable_vector
from quotematch.operators.similarity import DEFAULT_BLOCK_ROWS, cosine_block
from quotematch.session import cut_lineage

# Vectors looked at in each round of finding centres, and the most rounds.
SAMPLE, ROUNDS = 2048, 4
# Cosine to the centre from which a vector is close to it.
CLOSE = 0.7
# Group of the vectors without a close centre.
ALONE = -1
# Angles are rounded; this much more, in radians, is always let through.
SLACK = 1e-6


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class VectorGroups:
    """Groups of the vectors in ``vectors`` (``key``, unique, and ``vec``).

    NULL and all-zero vectors are left out.
    """

    def __init__(self, vectors: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS):
        vectors = vectors.where(is_usable_vector("vec")).select("key", "vec")
        self.centres = self._find_centres(vectors)
        self.members = cut_lineage(vectors.withColumn("place", self._nearest()("vec")).select("key", "vec", "place.*"))
        found = self.members.groupBy("group").agg(F.count("*").alias("rows"), F.max("angle").alias("reach"))
        # At most one row for each centre.  Small groups share a block, large ones fill several.
        groups, self.blocks, room = [], 0, 0
        for group, rows, reach in sorted(map(tuple, found.collect())):
            if rows > room:
                first, self.blocks = self.blocks, self.blocks + math.ceil(rows / block_rows)
                room = block_rows
            else:
                first = self.blocks - 1
            room -= min(rows, room)
            groups.append((group, rows, reach, first, math.ceil(rows / block_rows)))
        self.groups = vectors.sparkSession.createDataFrame(
            groups, "group int, rows long, reach double, first_block int, group_blocks int")
        self.reach = np.full(len(self.centres), -np.inf)
        for group, _, reach, _, _ in groups:
            if group != ALONE:
                self.reach[group] = reach
        self.some_alone = any(group == ALONE for group, *_ in groups)
        self.block_rows = block_rows

    @staticmethod
    def _find_centres(vectors: DataFrame) -> np.ndarray:
        centres: np.ndarray | None = None
        for _ in range(ROUNDS):
            left = vectors
            if centres is not None:
                left = vectors.where(~_close_to(centres)("vec"))
            sample = left.orderBy(F.xxhash64("key"), "key").select("vec").limit(SAMPLE).toPandas()["vec"]
            if sample.empty:
                break
            rows = _unit(sample)
            open_rows = np.ones(len(rows), bool)
            chosen = []
            for i in range(len(rows)):
                if open_rows[i]:
                    chosen.append(i)
                    open_rows &= rows @ rows[i] < CLOSE
            centres = rows[chosen] if centres is None else np.concatenate([centres, rows[chosen]])
            if len(sample) < SAMPLE:
                break
        return centres if centres is not None else np.zeros((0, 1))

    def _nearest(self):
        centres = self.centres

        @F.pandas_udf("group int, angle double")
        def nearest(vectors: pd.Series) -> pd.DataFrame:
            if vectors.empty:
                return pd.DataFrame({"group": [], "angle": []})
            cosines = _unit(vectors) @ centres.T
            group, best = cosines.argmax(axis=1), cosines.max(axis=1)
            return pd.DataFrame({"group": np.where(best >= CLOSE, group, ALONE), "angle": np.arccos(np.clip(best, -1, 1))})

        return nearest

    def within_reach(self, left: DataFrame, min_cosine: float) -> DataFrame:
        """``left`` (key, vec) once for every group that may hold a partner for it."""
        centres, some_alone = self.centres, self.some_alone
        limit = self.reach + math.acos(min(1.0, max(-1.0, min_cosine))) + SLACK

        @F.pandas_udf(T.ArrayType(T.IntegerType()))
        def reachable(vectors: pd.Series) -> pd.Series:
            if vectors.empty:
                return pd.Series([], dtype=object)
            angles = np.arccos(np.clip(_unit(vectors) @ centres.T, -1, 1))
            always = [ALONE] if some_alone else []
            return pd.Series([[*always, *np.flatnonzero(row <= limit).tolist()] for row in angles])

        left = left.where(is_usable_vector("vec")).select("key", "vec")
        return left.withColumn("group", F.explode(reachable("vec")))

    def pairs(self, left: DataFrame, min_cosine: float, left_rows: int) -> DataFrame:
        """All pairs with cosine >= ``min_cosine``: ``lkey``, ``rkey`` and ``cosine``.

        ``left`` has ``key`` (unique) and ``vec``, and at most ``left_rows`` rows.
        """
        parts = max(1, math.ceil(left_rows / self.block_rows))
        groups = F.broadcast(self.groups.select("group", "first_block", "group_blocks"))
        asked = self.within_reach(left, min_cosine).join(groups, "group").select(
            F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"),
            F.explode(F.sequence("first_block", F.col("first_block") + F.col("group_blocks") - 1)).alias("block"), "group", "key", "vec")
        held = self.members.join(groups, "group").select(
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
            (F.col("first_block") + F.pmod(F.xxhash64("key"), F.col("group_blocks")).cast("int")).alias("block"), "group", "key", "vec")
        compare = cosine_block(min_cosine)

        def meet(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            members = dict(list(held.groupby("group")))
            found = [compare(some, members[group]) for group, some in asked.groupby("group") if group in members]
            return pd.concat(found, ignore_index=True) if found else compare(asked, held.iloc[:0])

        schema = T.StructType([
            T.StructField("lkey", left.schema["key"].dataType), T.StructField("rkey", self.members.schema["key"].dataType),
            T.StructField("cosine", T.DoubleType())])
        return asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInPandas(meet, schema)

    def effort(self, left: DataFrame, min_cosine: float) -> DataFrame:
        """How many pairs ``pairs`` compares: one row with ``asked`` and ``held`` vectors,
        ``groups``, ``compared`` pairs (those with centres included) and their ``share`` of all."""
        asked = left.where(is_usable_vector("vec")).agg(F.count("*").alias("asked"))
        held = self.groups.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("held"), F.count("*").alias("groups"))
        met = self.within_reach(left, min_cosine).select("group").join(F.broadcast(self.groups), "group").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("met"))
        compared = F.col("met") + F.col("asked") * F.lit(len(self.centres) if self.blocks else 0)
        return asked.crossJoin(held).crossJoin(met).select(  # three single rows
            "asked", "held", "groups", compared.alias("compared"),
            F.try_divide(compared, F.col("asked") * F.col("held")).alias("share"))


def _close_to(centres: np.ndarray):
    @F.pandas_udf("boolean")
    def close(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=bool)
        return pd.Series((_unit(vectors) @ centres.T).max(axis=1) >= CLOSE)

    return close
