"""Mail formats: listed items, routing, and a format added from outside."""

import datetime as dt
import re

from pyspark.sql import functions as F

from quotematch.operators import bids as B
from quotematch.operators.mime import decode_message
from quotematch.plans import mail as PM


def _listed(text):
    """Items of a body, read line by line."""
    out = []
    for line in text.split("\n"):
        found = re.fullmatch(r"- ([0-9]{1,18}) x (.*)", line.rstrip(), re.S)
        if found:
            name, part = found[2], None
            if name.endswith(")") and " (PN " in name:
                name, _, part = name[:-1].rpartition(" (PN ")
            out.append((len(out) + 1, name.strip(), part if part is None else part.strip(), int(found[1]), None))
    return out


def test_listed_items(spark):
    texts = [
        "Hello\n- 3 x Fan Tray (2U) (PN RS-7)\n- 12 x Rail  \n -1 x No\n- x No\n- 0 x A (PN ) \n- 5 x (PN X)\n- 5 x  (PN X)\n",
        "- 1234567890123456789 x Too long\n- 7 x A (PN B) C (PN D E)\r\n- 7 x same\n- 7 x same", "", None, "- 3 x \n-  3 x a\n- 3 x a(PN b)"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", B.listed_items(F.col("text")).alias("items")).collect()
    assert {r.i: [tuple(item) for item in r["items"]] for r in rows} == {i: _listed(text or "") for i, text in enumerate(texts)}


def test_gsa_bids_equal_a_line_by_line_reading(spark, sf001):
    gsa = [r.mailbox for r in spark.read.parquet(f"{sf001}/mailboxes.parquet").collect() if (r.source_type or "").upper() == "GSA"]
    sources = {r.source: r.message_id for r in PM.dedup_messages(spark, sf001).where(F.col("mailbox").isin(gsa)).collect()}
    raw = spark.read.parquet(f"{sf001}/mail_raw.parquet").where(F.col("source").isin(list(sources))).dropDuplicates(["source"]).collect()
    expected = {}
    for row in raw:
        parts = decode_message(bytes(row.content))["parts"] or []
        plain = "".join(p["text"] for p in parts if p["content_type"] == "text/plain" and "attachment" not in (p["disposition"] or ""))
        expected[sources[row.source]] = _listed(plain)
    found = {r.message_id: [tuple(item) for item in r["items"]] for r in PM.extract_gsa_bids(spark, sf001).collect()}
    assert found == expected and any(found.values())
