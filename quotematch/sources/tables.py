"""Reading the service's Parquet tables.

A folder holds one ``<name>.parquet`` per table.  Readers select the columns a job
needs so that Parquet scans prune columns; filters written after the read are
pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotematch.session import ship_package

# Columns of the service's own tables, in stored order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "mail_raw": ["source", "mailbox", "arrival_ts", "content"],
    "mailboxes": ["mailbox", "address", "source_type", "created_at"],
    "mail_log": ["message_id", "subject", "email_from", "logged_at", "status", "batch_id"],
    "llm_replies": ["message_id", "attempt", "replied_at", "reply"],
    "suppliers": ["id", "name", "email"],
    "supplier_signups": ["signup_id", "received_at", "name", "email"],
    "products": ["id", "name", "part_number", "category", "embedding", "supplier_id", "price", "origin"],
    "catalog_rows": ["file_name", "line_no", "name", "part_number", "supplier_id", "category", "origin", "price"],
    "line_requests": ["request_id", "submitted_at", "buyer", "name", "part_number", "quantity", "delivery_region"],
    "name_vectors": ["text", "embedding"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the present rows of table ``name`` under ``root``, optionally only ``columns``."""
    ship_package(spark)
    df = read_current(spark, table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Complete later versions of the table at ``path``, oldest first."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.versions/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def current_path(spark: SparkSession, path: str) -> str:
    """Where the present rows of the table at ``path`` are: its newest complete version."""
    return (_versions(spark, path) or [path])[-1]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The present rows of the table at ``path``."""
    return spark.read.parquet(current_path(spark, path))


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``, in the version that readers see."""
    df.write.mode("append").parquet(current_path(df.sparkSession, path))


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder.

    A version counts only once it is complete, so a stop at any point leaves readers of
    ``current_path`` with the old rows or the new ones, and ``df`` may read the table itself.
    """
    present = _versions(df.sparkSession, path)
    number = int(present[-1].rsplit("/", 1)[1]) + 1 if present else 1
    folder = f"{path.rstrip('/')}.versions/{number:08d}"
    df.write.mode("overwrite").parquet(folder)
    return folder


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).products``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, list(columns) if columns else None)
