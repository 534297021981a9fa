"""Reading the ``documents`` table and handing its texts to Python tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.session import work_dir
from quotematch.sources.tables import read_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``doc_id`` and ``text`` (or the named columns) of the documents under ``root``."""
    return read_table(spark, root, "documents", list(columns or ("doc_id", "text")))


def text_or_empty(column: str = "text") -> Column:
    """The text as a string, with '' for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most ``rows`` rows, so that the Python
    objects made from long texts stay few at any moment."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def per_worker(name: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in each Python worker and kept for its later tasks.

    For vocabularies and caches that take long to build.  ``name`` must tell apart things
    made from different inputs.
    """
    kept = vars(sys.modules.setdefault("quotematch_worker", types.ModuleType("quotematch_worker")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


def unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have, for a column that only a job needs."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then neither repeat the work before this point nor lose it with an
    executor, and Spark knows the table's size when it picks a join.  Shuffle files of the
    work so far are not needed any more and go at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def spans_text(spans: Column | str) -> Column:
    """Spans (kind, start, end) written as ``kind:start:end`` and joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
