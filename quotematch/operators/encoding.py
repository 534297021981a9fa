"""Text vectors from an injected encoder, once per distinct text.

Stored encoder output (``name_vectors``: text, embedding) is used where it
exists; texts without a stored vector are encoded by a caller-supplied encoder
inside an iterator pandas UDF, one encoder instance per task and one call per
Arrow batch.  An encoder is any object with ``encode(list[str]) -> array`` of
shape (n, dims).

``HashingEncoder`` is a deterministic lexical stand-in (hashed character
trigrams, L2-normalised) for tests and for running without a model; its
vectors measure spelling overlap, not meaning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class HashingEncoder:
    """Hashed character-trigram vectors (lexical, deterministic)."""

    def __init__(self, dims: int = 768):
        self.dims = dims

    def encode(self, texts: list[str]) -> np.ndarray:
        import xxhash

        out = np.zeros((len(texts), self.dims), dtype=np.float32)
        for i, text in enumerate(texts):
            padded = f"  {text.lower()} "
            for j in range(len(padded) - 2):
                h = xxhash.xxh64_intdigest(padded[j:j + 3])
                out[i, h % self.dims] += 1.0 if (h >> 63) == 0 else -1.0
            norm = np.linalg.norm(out[i])
            if norm > 0:
                out[i] /= norm
        return out


def encode_texts(texts: DataFrame, encoder_factory: Callable[[], object], text_col: str = "text") -> DataFrame:
    """``texts`` with ``embedding`` (array<float>) from the encoder, one call per batch."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_factory()
        for batch in batches:
            vectors = np.asarray(encoder.encode(batch.fillna("").tolist()), dtype=np.float32)
            yield pd.Series(list(vectors))

    return texts.withColumn("embedding", encode(F.col(text_col)))


def vectors_for(texts: DataFrame, name_vectors: DataFrame, encoder_factory: Callable[[], object] | None) -> DataFrame:
    """(text, embedding, source) for every distinct non-empty text.

    Stored vectors win; the rest are encoded when an encoder is given
    (``source`` = 'encoder'), else keep a NULL embedding (``source`` = NULL).
    """
    distinct = texts.select("text").where(F.col("text").isNotNull() & (F.col("text") != "")).distinct()
    stored = name_vectors.select("text", "embedding", F.lit("stored").alias("source"))
    known = distinct.join(stored, "text", "left")
    if encoder_factory is None:
        return known
    missing = known.where(F.col("embedding").isNull()).select("text")
    encoded = encode_texts(missing, encoder_factory).withColumn("source", F.lit("encoder"))
    return known.where(F.col("embedding").isNotNull()).unionByName(encoded)


def new_names(texts: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Distinct non-empty texts without a stored vector (an all-zero one counts as stored)."""
    wanted = texts.select("text").where(F.col("text") != "").distinct()
    return wanted.join(name_vectors.select("text"), "text", "left_anti")
