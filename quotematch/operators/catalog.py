"""Catalog maintenance: clean uploads, enforce keys, assign ids, report.

Uploaded catalog lines arrive as text cells (see ``sources.catalog_csv``).
``clean_catalog_rows`` casts and trims them and gives every row that cannot be
loaded a ``reject_reason``; ``loadable_rows`` adds the foreign-key check;
``assign_product_ids`` numbers the rows after the current maximum id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import null_to_empty, py_strip
from quotematch.functions.vectors import is_usable_vector, is_zero_vector
from quotematch.operators.numbering import with_consecutive_ids

DEFAULT_ORIGIN = "United States"

REASON_SUPPLIER = "bad supplier_id"
REASON_PRICE = "bad price"
REASON_UNKNOWN = "unknown supplier"
OUTCOMES = ["existing suppliers", "loaded", REASON_SUPPLIER, REASON_PRICE, REASON_UNKNOWN]

# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Part-number prefixes that decide a missing category.
SOFTWARE_PREFIXES = ["SW"]
HARDWARE_PREFIXES = ["RS", "U-", "S-", "CNS"]


def clean_catalog_rows(rows: DataFrame) -> DataFrame:
    """Trim and cast catalog cells; ``reject_reason`` is NULL for loadable rows.

    Input: file_name, line_no and the text cells name, part_number, supplier_id,
    category, origin, price.  A NULL origin means the file had no origin column.
    """
    sid_text = py_strip(null_to_empty("supplier_id"))
    price_text = py_strip(null_to_empty("price"))
    sid_ok = sid_text.rlike(INTEGER_PATTERN)
    price_ok = price_text.rlike(DECIMAL_PATTERN)
    sid = F.when(sid_ok, sid_text.try_cast("bigint"))
    parsed_price = price_text.try_cast("double")
    price = F.when(price_ok & (F.abs(parsed_price) != F.lit(float("inf"))), parsed_price)
    cleaned = rows.select(
        "file_name",
        "line_no",
        py_strip(null_to_empty("name")).alias("name"),
        py_strip(null_to_empty("part_number")).alias("part_number"),
        py_strip(null_to_empty("category")).alias("category"),
        sid.alias("supplier_id"),
        price.alias("price"),
        F.when(F.col("origin").isNull(), F.lit(DEFAULT_ORIGIN)).otherwise(py_strip("origin")).alias("origin"),
    )
    reason = (
        F.when(F.col("supplier_id").isNull(), F.lit(REASON_SUPPLIER))
        .when(F.col("price").isNull(), F.lit(REASON_PRICE))
    )
    return cleaned.withColumn("reject_reason", reason)


def unknown_supplier_rows(cleaned: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Clean rows whose supplier_id is not a known supplier (foreign-key violations)."""
    known = suppliers.select(F.col("id").alias("supplier_id"))
    return cleaned.where(F.col("reject_reason").isNull()).join(known, "supplier_id", "left_anti")


def with_load_outcome(cleaned: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every cleaned row with ``outcome``: 'loaded' or its reject reason."""
    known = suppliers.select(F.col("id").alias("supplier_id"), F.lit(True).alias("_known")).distinct()
    joined = cleaned.join(known, "supplier_id", "left")
    outcome = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("_known").isNull(), F.lit(REASON_UNKNOWN)),
        F.lit("loaded"),
    )
    return joined.withColumn("outcome", outcome).drop("_known")


def embed_catalog_rows(rows: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """Attach the encoder vector of each row's cleaned name (NULL when absent)."""
    vectors = name_vectors.select(F.col("text").alias("name"), F.col("embedding"))
    return rows.join(vectors, "name", "left")


def assign_product_ids(rows: DataFrame, products: DataFrame) -> DataFrame:
    """id = current max products.id + position in (file_name, line_no) order."""
    current_max = products.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return with_consecutive_ids(rows, ["file_name", "line_no"], "id", start=current_max)


PRODUCT_COLUMNS = ["id", "name", "part_number", "category", "embedding", "supplier_id", "price", "origin"]


def catalog_load(
    rows: DataFrame, suppliers: DataFrame, products: DataFrame, name_vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(rows to append to products, rejected rows with reasons) of one upload."""
    outcome = with_load_outcome(clean_catalog_rows(rows), suppliers)
    loaded = outcome.where(F.col("outcome") == "loaded")
    rejected = outcome.where(F.col("outcome") != "loaded").withColumnRenamed("outcome", "reason").drop("reject_reason")
    appended = assign_product_ids(embed_catalog_rows(loaded, name_vectors), products).select(*PRODUCT_COLUMNS)
    return appended, rejected


def load_summary(rows: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Existing suppliers and loaded/rejected counts per reason, zeros included."""
    spark = rows.sparkSession
    counts = (
        with_load_outcome(clean_catalog_rows(rows), suppliers)
        .groupBy("outcome").agg(F.count("*").alias("row_count"))
        .unionByName(suppliers.agg(F.count("*").alias("row_count")).select(
            F.lit("existing suppliers").alias("outcome"), "row_count"))
    )
    labels = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return labels.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def categorize(products: DataFrame) -> DataFrame:
    """Backfill NULL categories from the part-number prefix; ``filled`` marks rule values."""
    pn = F.col("part_number")
    rule = F.when(pn.isNull(), F.lit(None).cast("string"))
    for p in SOFTWARE_PREFIXES:
        rule = rule.when(pn.startswith(p), F.lit("software"))
    for p in HARDWARE_PREFIXES:
        rule = rule.when(pn.startswith(p), F.lit("hardware"))
    filled = F.col("category").isNull() & rule.isNotNull()
    return products.select(
        "id", F.coalesce(F.col("category"), rule).alias("category"), filled.alias("filled")
    )


def new_suppliers(signups: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sign-ups with name and e-mail, numbered after the current max supplier id."""
    ready = signups.where(F.col("name").isNotNull() & F.col("email").isNotNull()).select("signup_id", "name", "email")
    current_max = suppliers.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return with_consecutive_ids(ready, ["signup_id"], "id", start=current_max).select(
        "signup_id", "id", "name", "email"
    )


def seed_rows_if_empty(signups: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Seed suppliers numbered from 1, or nothing when the directory has any row."""
    ready = signups.where(F.col("name").isNotNull() & F.col("email").isNotNull()).select("signup_id", "name", "email")
    ready = ready.where(~suppliers.exists())
    return with_consecutive_ids(ready, ["signup_id"], "id", start=0).select("id", "name", "email")


def with_suppliers(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    sup = suppliers.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), F.col("email").alias("supplier_email")
    )
    return products.select("id", "name", "part_number", "supplier_id").join(sup, "supplier_id").select(
        "id", "name", "part_number", "supplier_id", "supplier_name", "supplier_email"
    )


def duplicate_offers(products: DataFrame) -> DataFrame:
    """Offers (supplier, name, part number) present under two or more ids."""
    return (
        products.groupBy("supplier_id", "name", "part_number")
        .agg(
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.count("*").alias("copies"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where(F.col("copies") >= 2)
    )


def conflicting_part_numbers(products: DataFrame) -> DataFrame:
    """Part numbers attached to two or more distinct product names."""
    pn = products.where(F.col("part_number").isNotNull() & (F.col("part_number") != ""))
    return (
        pn.groupBy("part_number")
        .agg(F.array_sort(F.collect_set("name")).alias("names"), F.count("*").alias("products"))
        .where(F.size("names") >= 2)
    )


def supplier_summary(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier: offers, distinct part numbers, category mix, price range."""
    cat = F.lower(F.col("category"))
    good_pn = F.when((F.col("part_number").isNotNull()) & (F.col("part_number") != ""), F.col("part_number"))
    per_supplier = products.groupBy("supplier_id").agg(
        F.count("*").alias("offers"),
        F.countDistinct(good_pn).alias("part_numbers"),
        F.count(F.when(cat == "software", True)).alias("software"),
        F.count(F.when(cat == "hardware", True)).alias("hardware"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    joined = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name")).join(
        per_supplier, "supplier_id", "left"
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "supplier_id", "supplier_name",
        F.coalesce("offers", zero).alias("offers"),
        F.coalesce("part_numbers", zero).alias("part_numbers"),
        F.coalesce("software", zero).alias("software"),
        F.coalesce("hardware", zero).alias("hardware"),
        "min_price", "max_price",
    )


def embedding_backfill(products: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """(id, embedding) for products lacking a usable embedding whose name has one."""
    targets = products.where(F.col("embedding").isNull() | is_zero_vector("embedding")).select("id", "name")
    vectors = name_vectors.where(is_usable_vector("embedding")).select(F.col("text").alias("name"), "embedding")
    return targets.join(vectors, "name").select("id", "embedding")


def merge_embeddings(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Products with ``updates.embedding`` replacing the embedding of matching ids."""
    upd = updates.select("id", F.col("embedding").alias("_new"))
    merged = products.join(upd, "id", "left")
    return merged.withColumn("embedding", F.coalesce("_new", "embedding")).drop("_new").select(*products.columns)


OFFER = ["supplier_id", "name", "part_number"]


def merge_offers(products: DataFrame, accepted: DataFrame) -> DataFrame:
    """Products merged with accepted catalog lines: one row per offer, without embeddings.

    A known offer keeps its smallest id and that product's category and origin, and takes
    the price of its last line, or of its newest product if it has no line.  New offers are
    numbered after the largest id by their first line.  ``change`` is 'new', 'updated' or
    'kept'.  A missing part number counts as ''.
    """
    known = products.select("id", "supplier_id", "name", null_to_empty("part_number").alias("part_number"),
                            "category", "origin", "price").groupBy(*OFFER).agg(
        F.min(F.struct("id", "category", "origin")).alias("kept"), F.max(F.struct("id", "price")).alias("newest"))
    lines = accepted.groupBy(*OFFER).agg(
        F.min(F.struct("file_name", "line_no")).alias("first"),
        F.max(F.struct("file_name", "line_no", "price", "category", "origin")).alias("last"))
    old = known.join(lines, OFFER, "left").select(
        "kept.id", *OFFER, "kept.category", "kept.origin", F.coalesce("last.price", "newest.price").alias("price"),
        F.when(F.col("last").isNull(), "kept").otherwise("updated").alias("change"))
    new = lines.join(known, OFFER, "left_anti").select(
        *OFFER, "last.category", "last.origin", "last.price", F.lit("new").alias("change"), "first")
    largest = products.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return old.unionByName(with_consecutive_ids(new, ["first", *OFFER], "id", start=largest).drop("first"))


REQUEST_CONTENT = ["buyer", "name", "part_number", "quantity", "delivery_region"]


def resubmitted_requests(requests: DataFrame) -> DataFrame:
    """Later copies of requests with identical content, with the original's id.

    The original of a group is found by a (map-side combined) aggregation, not a
    window, so one very large group does not land in one task; it is then joined
    back NULL-safely to the requests.
    """
    originals = requests.groupBy(*REQUEST_CONTENT).agg(
        F.min(F.struct("submitted_at", "request_id")).alias("_first"), F.count("*").alias("_n")
    ).where(F.col("_n") >= 2).select(*REQUEST_CONTENT, F.col("_first.request_id").alias("original_id"))
    cond = [requests[c].eqNullSafe(originals[c]) for c in REQUEST_CONTENT]
    return (
        requests.join(originals, cond)
        .where(requests["request_id"] != originals["original_id"])
        .select(requests["request_id"], originals["original_id"])
    )
