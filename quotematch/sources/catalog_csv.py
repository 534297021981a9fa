"""Reading uploaded catalog CSV files by header name.

Uploads differ in their columns (the origin column is optional) and in column
order, so the files are read with an explicit all-text schema of positional
cells, header rows included, and each file's first record is used to pick cells
by name.  Files are read whole (``multiLine``) so quoted cells may hold commas,
quotes, tabs and line breaks; such a record counts as one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotematch.functions.text import py_strip

CATALOG_COLUMNS = ["name", "part_number", "supplier_id", "category", "origin", "price"]
OPTIONAL_COLUMNS = {"origin"}


def _relative(path_col, root: str):
    """File path relative to ``root`` with '/' separators."""
    root = root.rstrip("/")
    no_scheme = F.regexp_replace(path_col, r"^file:(//)?", "")
    bare_root = root.replace("file://", "").replace("file:", "")
    return F.regexp_replace(no_scheme, "^" + _quote_regex(bare_root) + "/", "")


def _quote_regex(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def _csv_reader(reader, glob: str):
    """Reader options for uploads: quoted cells may span lines, and the header is a record like others."""
    return (
        reader.option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
    )


def widest_header(spark: SparkSession, root: str | list[str], glob: str) -> int:
    """Most cells that the first record of any file can have (commas inside quotes count too)."""
    # With one column to fill, a record with more cells is kept as text.
    records = _csv_reader(spark.read, glob).schema("cell string, record string").option(
        "columnNameOfCorruptRecord", "record").csv(root)
    first = records.select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(F.monotonically_increasing_id(), F.size(F.split("record", ",")), "cell").alias("start"),
    ).groupBy("path").agg(F.min("start").alias("start"))
    return max(first.agg(F.max("start.col2")).first()[0] or 1, 1)


def raw_catalog_records(spark: SparkSession, root: str | list[str], glob: str = "*.csv", stream: bool = False,
                        files_per_trigger: int = 1) -> DataFrame:
    """CSV records of every file under ``root`` as positional text cells, with ``_path``.

    There are as many cells as the widest header has; what a line holds beyond has no name.

    With ``stream`` the folder is read as a file stream, ``files_per_trigger``
    files per micro-batch; whole files always land in one micro-batch.  The width of
    files to come is not known, so a stream has only the first cell; read the files of
    a micro-batch again by their ``_path`` to get them all.
    """
    width = 1 if stream else widest_header(spark, root, glob)
    reader = spark.readStream if stream else spark.read
    reader = _csv_reader(reader, glob).schema(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)]))
    if stream:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The path comes as a URL; a plus sign in it is meant as such.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.csv(root).select("*", path.alias("_path"))


def catalog_cells(raw: DataFrame, root: str) -> DataFrame:
    """Data lines of ``raw_catalog_records`` output with cells picked by header name.

    Columns: file_name (path relative to ``root``), line_no (the header is line 1; a
    record with line breaks in its cells is one line, and blank lines do not count)
    and the text cells name, part_number, supplier_id, category, origin, price.
    Empty cells read as ''; origin is NULL for files without that column.
    """
    cells = F.array(*[c for c in raw.columns if c != "_path"])
    # One task reads a file from start to end, so its records get consecutive numbers.
    records = raw.select("_path", cells.alias("cells"), F.monotonically_increasing_id().alias("_seq"))
    header = records.groupBy("_path").agg(F.min(F.struct("_seq", "cells")).alias("_first")).select(
        "_path", F.col("_first._seq").alias("_start"),
        F.transform("_first.cells", lambda c: F.lower(py_strip(c))).alias("header"),
    )
    data = records.join(header, "_path").where(F.col("_seq") > F.col("_start"))

    def cell(name: str):
        pos = F.array_position("header", name).cast("int")
        value = F.when(pos > 0, F.try_element_at("cells", pos))
        if name in OPTIONAL_COLUMNS:
            return F.when(pos > 0, F.coalesce(value, F.lit(""))).alias(name)
        return F.coalesce(value, F.lit("")).alias(name)

    return data.select(
        _relative(F.col("_path"), root).alias("file_name"),
        (F.col("_seq") - F.col("_start") + 1).cast("int").alias("line_no"),
        *[cell(c) for c in CATALOG_COLUMNS],
    )


def read_catalog_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """One row per data line of every CSV file under ``root`` (recursively); see
    ``catalog_cells`` for the columns."""
    return catalog_cells(raw_catalog_records(spark, root, glob), root)
