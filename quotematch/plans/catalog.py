"""Catalog jobs: reports over a folder of tables, and loads that write tables.

Report jobs take ``(spark, root)`` and return a DataFrame.  Load jobs take the
paths of the tables they change; each materialises its new rows (a reliable
checkpoint in the shared checkpoint folder) before appending them to a table it
read, so the append never re-reads its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.operators import catalog as C
from quotematch.operators.encoding import vectors_for
from quotematch.session import cut_lineage
from quotematch.sources.catalog_csv import read_catalog_files
from quotematch.sources.tables import Tables, append_rows, read_current, replace_table


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded catalog line trimmed and cast, with a reject reason when it fails."""
    return C.clean_catalog_rows(Tables(spark, root).catalog_rows)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean catalog lines whose supplier does not exist (quarantined, never fatal)."""
    t = Tables(spark, root)
    return C.unknown_supplier_rows(C.clean_catalog_rows(t.catalog_rows), t.get("suppliers", "id")).select(
        "file_name", "line_no", "supplier_id"
    )


def categorize_products(spark: SparkSession, root: str) -> DataFrame:
    """Product categories with NULLs filled from the part-number prefix."""
    return C.categorize(Tables(spark, root).get("products", "id", "part_number", "category"))


def catalog_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Existing suppliers and loaded/rejected line counts of a catalog load."""
    t = Tables(spark, root)
    return C.load_summary(t.catalog_rows, t.get("suppliers", "id"))


def products_with_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Each product with its supplier's name and e-mail."""
    t = Tables(spark, root)
    return C.with_suppliers(t.get("products", "id", "name", "part_number", "supplier_id"), t.suppliers)


def duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalog offers loaded more than once."""
    t = Tables(spark, root)
    return C.duplicate_offers(t.get("products", "id", "supplier_id", "name", "part_number", "price"))


def part_number_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Part numbers the catalog attaches to different names."""
    return C.conflicting_part_numbers(Tables(spark, root).get("products", "part_number", "name"))


def supplier_catalog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier: offers, part numbers, category mix and price range."""
    t = Tables(spark, root)
    return C.supplier_summary(t.get("products", "supplier_id", "part_number", "category", "price"), t.suppliers)


def duplicate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Line requests resubmitted with identical content, with their original."""
    return C.resubmitted_requests(Tables(spark, root).line_requests)


def product_embedding_updates(spark: SparkSession, root: str) -> DataFrame:
    """(id, embedding) for products that lack a usable embedding and can get one."""
    t = Tables(spark, root)
    return C.embedding_backfill(t.get("products", "id", "name", "embedding"), t.name_vectors)


# --- jobs that write -------------------------------------------------------


def backfill_product_embeddings(spark: SparkSession, products_path: str, name_vectors: DataFrame) -> DataFrame:
    """Merge embeddings for products without a usable one into the table at ``products_path``.

    Only the embedding column changes, and only for the updated ids.  The merged table
    becomes the table's next version (see ``sources.tables.replace_table``); returns the
    updates that were applied.
    """
    products = read_current(spark, products_path)
    updates = cut_lineage(C.embedding_backfill(products.select("id", "name", "embedding"), name_vectors))
    if not updates.isEmpty():
        replace_table(C.merge_embeddings(products, updates), products_path)
    return updates


def refresh_supplier_catalog(spark: SparkSession, rows: DataFrame, products_path: str, suppliers: DataFrame,
                             name_vectors: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge uploaded catalog lines into the products, one row per offer.

    An offer is a supplier, a name and a part number.  A line for a known offer updates
    its price; other offers are added.  Rejected lines replace those at
    ``quarantine_path``.  The merged catalog becomes the next version of the table at
    ``products_path``; returns it without embeddings, with ``change`` for each offer.
    """
    products = read_current(spark, products_path)
    outcome = C.with_load_outcome(C.clean_catalog_rows(rows), suppliers)
    outcome.where(F.col("outcome") != "loaded").withColumnRenamed("outcome", "reason").drop("reject_reason").write.mode(
        "overwrite").parquet(quarantine_path)
    merged = cut_lineage(C.merge_offers(products, outcome.where(F.col("outcome") == "loaded")))
    known = merged.where(F.col("change") != "new").join(products.select("id", "embedding"), "id")
    added = C.embed_catalog_rows(merged.where(F.col("change") == "new"), name_vectors)
    replace_table(known.unionByName(added).select(*C.PRODUCT_COLUMNS), products_path)
    return merged


def append_suppliers(spark: SparkSession, signups: DataFrame, suppliers_path: str) -> DataFrame:
    """Append ready sign-ups to the supplier table; returns them with their new ids."""
    suppliers = spark.read.parquet(suppliers_path)
    new = cut_lineage(C.new_suppliers(signups, suppliers))
    new.select("id", "name", "email").write.mode("append").parquet(suppliers_path)
    return new


def seed_suppliers_if_empty(spark: SparkSession, seeds: DataFrame, suppliers_path: str) -> DataFrame:
    """Append seed suppliers only when the supplier table has no row; returns them."""
    suppliers = spark.read.parquet(suppliers_path)
    rows = cut_lineage(C.seed_rows_if_empty(seeds, suppliers))
    if not rows.isEmpty():
        rows.write.mode("append").parquet(suppliers_path)
    return rows


class CatalogRejected(Exception):
    """Raised by a strict catalog load that found rejected rows; nothing was written."""


def load_supplier_catalog(
    spark: SparkSession,
    rows: DataFrame,
    products_path: str,
    suppliers_path: str,
    name_vectors: DataFrame,
    quarantine_path: str,
    summary_path: str,
    seeds: DataFrame | None = None,
    strict: bool = False,
    encoder_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """Load uploaded catalog lines into products.

    Seeds suppliers when the directory is empty, cleans and checks every line,
    appends the valid ones with new ids and their name vectors, writes rejected
    lines with their reason to ``quarantine_path`` and the outcome counts to
    ``summary_path``.  With ``strict`` any rejected line fails the load before
    anything is written.  With an encoder, names without a stored vector are encoded.
    Returns the appended rows.
    """
    if encoder_factory is not None:
        names = C.clean_catalog_rows(rows).select(F.col("name").alias("text"))
        name_vectors = cut_lineage(vectors_for(names, name_vectors, encoder_factory))
    existing = spark.read.parquet(suppliers_path)
    seeded = cut_lineage(C.seed_rows_if_empty(seeds, existing)) if seeds is not None else None
    suppliers = existing.select("id")
    if seeded is not None:
        suppliers = suppliers.unionByName(seeded.select("id"))
    products = read_current(spark, products_path)
    appended, rejected = C.catalog_load(rows, suppliers, products, name_vectors)
    rejected = cut_lineage(rejected)
    if strict and not rejected.isEmpty():
        raise CatalogRejected(f"{rejected.count()} catalog rows were rejected; nothing was loaded")
    appended = cut_lineage(appended)
    summary = cut_lineage(C.load_summary(rows, suppliers))
    # Every write happens after the checks above.
    if seeded is not None and not seeded.isEmpty():
        seeded.write.mode("append").parquet(suppliers_path)
    rejected.write.mode("append").parquet(quarantine_path)
    summary.write.mode("overwrite").parquet(summary_path)
    if not appended.isEmpty():
        append_rows(appended, products_path)
    return appended


def load_catalog_files(spark: SparkSession, csv_root: str, **kwargs) -> DataFrame:
    """``load_supplier_catalog`` over the CSV files under ``csv_root``."""
    return load_supplier_catalog(spark, read_catalog_files(spark, csv_root), **kwargs)


def read_catalog_csv(spark: SparkSession, csv_root: str) -> DataFrame:
    """The text cells of every uploaded catalog CSV file under ``csv_root``."""
    return read_catalog_files(spark, csv_root)

