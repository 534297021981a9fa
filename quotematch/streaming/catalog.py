"""Catalog uploads as a stream: each new CSV file is cleaned, checked and loaded.

The upload folder is read as a file stream (whole files per micro-batch, the
processed-file list kept in the checkpoint).  Files that have piled up are loaded
together, since a load costs much the same for one file as for many.  Each
micro-batch runs the batch load's cleaning, foreign-key check and id assignment.  Loads are idempotent per
micro-batch: the batch's rows are staged once under ``staging_root``, and a replay
appends to the products table and to the quarantine only what each still lacks.
Staged ids that another load has taken in the meantime are assigned anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotematch.operators import catalog as C
from quotematch.sources.catalog_csv import catalog_cells, raw_catalog_records
from quotematch.sources.tables import append_rows, read_current


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def _missing(rows: DataFrame, table: DataFrame) -> bool:
    """Whether ``table`` lacks any of ``rows``; an append adds all of them or none."""
    marked = rows.select(F.xxhash64(*rows.columns).alias("row"))
    return not marked.join(table.select(F.xxhash64(*rows.columns).alias("row")), "row", "left_anti").isEmpty()


def load_batch(
    batch: DataFrame, epoch_id: int, *, upload_root: str, products_path: str, suppliers: DataFrame,
    name_vectors: DataFrame, quarantine_path: str, staging_root: str,
) -> None:
    spark = batch.sparkSession
    stage = f"{staging_root.rstrip('/')}/epoch={epoch_id}"
    loaded_stage, rejected_stage = stage + "/loaded", stage + "/rejected"
    staged = _exists(spark, loaded_stage) and _exists(spark, rejected_stage)
    appended = False
    if staged:
        loaded = spark.read.parquet(loaded_stage)
        taken = read_current(spark, products_path).join(loaded.select("id"), "id", "left_semi")
        appended = not _missing(loaded, taken)
        staged = appended or taken.isEmpty()
    if not staged:
        # As many paths as the stream takes files at a time.
        paths = [row["_path"] for row in batch.select("_path").distinct().collect()]
        if not paths:
            return
        rows = catalog_cells(raw_catalog_records(spark, paths), upload_root)
        products = read_current(spark, products_path)
        loaded, rejected = C.catalog_load(rows, suppliers, products, name_vectors)
        loaded.write.mode("overwrite").parquet(loaded_stage)
        rejected.write.mode("overwrite").parquet(rejected_stage)
    if not appended:
        append_rows(spark.read.parquet(loaded_stage), products_path)
    rejected = spark.read.parquet(rejected_stage)
    if not _exists(spark, quarantine_path) or _missing(rejected, spark.read.parquet(quarantine_path)):
        rejected.write.mode("append").parquet(quarantine_path)


def start_catalog_stream(
    spark: SparkSession, upload_root: str, *, products_path: str, suppliers: DataFrame, name_vectors: DataFrame,
    quarantine_path: str, staging_root: str, checkpoint_path: str, available_now: bool = True,
    files_per_trigger: int = 1_000,
) -> StreamingQuery:
    """Load catalog CSV files continuously as they land under ``upload_root``."""
    stream = raw_catalog_records(spark, upload_root, stream=True, files_per_trigger=files_per_trigger)

    def run(df, epoch):
        load_batch(df, epoch, upload_root=upload_root, products_path=products_path, suppliers=suppliers,
                   name_vectors=name_vectors, quarantine_path=quarantine_path, staging_root=staging_root)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def appended_since(spark: SparkSession, products_path: str, initial_max_id: int) -> DataFrame:
    """Products rows with ids above ``initial_max_id`` (what the stream appended)."""
    return read_current(spark, products_path).where(F.col("id") > initial_max_id)
