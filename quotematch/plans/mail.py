"""Mail jobs over a folder of tables: keys, dedup, decoding, text, bids, reports.

Two message sets are used:

* per landed file: the distinct ``mail_raw`` rows by ``source``;
* per message key: the first arrival (smallest arrival_ts, then source).

``message_view`` turns either set into one wide row per message (decoded
headers, classified parts, body, cleaned text, attachments, consolidated text,
due date, chosen item file); the jobs select from it, and Catalyst prunes what a
job does not use.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.operators import bids as B
from quotematch.operators import mail as ML
from quotematch.operators.html_text import html_to_text as markup_to_text
from quotematch.sources.tables import Tables

RAW_COLUMNS = ["source", "mailbox", "arrival_ts", "content"]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).get("mail_raw", *RAW_COLUMNS)


def _mailboxes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).get("mailboxes", "mailbox", "source_type")


def message_view(messages: DataFrame) -> DataFrame:
    """Decode and derive every per-message field the mail jobs use.

    ``messages`` has source and content (plus any columns to carry along).
    """
    view = ML.with_body(ML.with_roles(ML.decoded_messages(messages)))
    view = view.withColumn("attachments", ML.attachments_of(F.col("parts")))
    view = view.withColumn("html_free", markup_to_text("body"))
    view = view.withColumn("clean_text", ML.clean_body_text("html_free"))
    view = view.withColumn("text", ML.consolidated_text(F.col("clean_text"), F.col("attachments")))
    view = view.withColumn("due_date", ML.due_date("text"))
    return view.withColumn("item_file", B.chosen_item_file(F.col("attachments")))


def landed_view(spark: SparkSession, root: str) -> DataFrame:
    """``message_view`` of every distinct landed file."""
    return message_view(ML.distinct_messages(_raw(spark, root).select("source", "content")))


def keyed_view(spark: SparkSession, root: str, formats: Mapping[str, B.Extractor] = B.FORMATS) -> DataFrame:
    """``message_view`` of the first arrival of every message key, with its route."""
    firsts = ML.first_arrival_messages(_raw(spark, root))
    return message_view(with_route(firsts, _mailboxes(spark, root), formats))


def structured_view(spark: SparkSession, root: str, formats: Mapping[str, B.Extractor] = B.FORMATS) -> DataFrame:
    """``keyed_view`` of the messages that one of the formats reads; mail for the model is not decoded."""
    firsts = ML.first_arrival_messages(_raw(spark, root))
    return message_view(with_route(firsts, _mailboxes(spark, root), formats).where(F.col("parser") != B.MODEL))


def with_route(messages: DataFrame, mailboxes: DataFrame, formats: Mapping[str, B.Extractor] = B.FORMATS) -> DataFrame:
    """Add source_type (NULL for unlisted mailboxes) and parser (a format's name, or 'llm')."""
    joined = messages.join(mailboxes.select("mailbox", "source_type"), "mailbox", "left")
    return joined.withColumn("parser", B.parser_for(F.col("source_type"), formats))


# --- keys, dedup and log --------------------------------------------------------


def message_keys(spark: SparkSession, root: str) -> DataFrame:
    """The dedup key of every landed row (copies included)."""
    return ML.with_keys(_raw(spark, root)).select("source", "message_id", "has_header")


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message key: its first arrival."""
    return ML.first_arrivals(_raw(spark, root)).select("message_id", "source", "mailbox", "arrival_ts")


def unseen_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message keys not yet in the audit log, with their first arrival's source."""
    log = Tables(spark, root).get("mail_log", "message_id")
    return ML.first_arrivals(_raw(spark, root)).join(log, "message_id", "left_anti").select("message_id", "source")


def new_log_rows(messages: DataFrame, log: DataFrame | None, batch_time, batch_id: int) -> DataFrame:
    """Audit-log rows for decodable first arrivals whose key is not in ``log``.

    ``messages`` are first arrivals with content; ``batch_time`` is a timestamp
    column or literal.
    """
    fresh = messages if log is None else messages.join(log.select("message_id"), "message_id", "left_anti")
    decoded = ML.decoded_messages(fresh.select("message_id", "source", "content"))
    return decoded.where(F.col("error").isNull()).select(
        "message_id",
        F.coalesce("subject", F.lit("")).alias("subject"),
        F.coalesce("email_from", F.lit("")).alias("email_from"),
        F.lit(batch_time).cast("timestamp").alias("logged_at") if not isinstance(batch_time, F.Column)
        else batch_time.cast("timestamp").alias("logged_at"),
        F.lit("processed").alias("status"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


# --- decoding and text ------------------------------------------------------------


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Header fields of every landed file, or a decode error."""
    raw = ML.distinct_messages(_raw(spark, root).select("source", "content"))
    return ML.decoded_messages(raw).select("source", "subject", "email_from", "email_to", "date_raw", "error")


def classify_parts(spark: SparkSession, root: str) -> DataFrame:
    """Body, HTML and attachment parts of every landed file, in part order."""
    raw = ML.distinct_messages(_raw(spark, root).select("source", "content"))
    view = ML.with_roles(ML.decoded_messages(raw))
    return view.select("source", F.explode("parts").alias("p")).select(
        "source", "p.part_no", "p.role", "p.content_type", "p.filename", "p.size"
    )


def assemble_body(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's body: its HTML text if any, else its plain text."""
    raw = ML.distinct_messages(_raw(spark, root).select("source", "content"))
    view = ML.with_body(ML.with_roles(ML.decoded_messages(raw)))
    return view.select("source", F.coalesce("from_html", F.lit(False)).alias("from_html"),
                       F.coalesce("body", F.lit("")).alias("body"))


def collect_attachments(spark: SparkSession, root: str) -> DataFrame:
    """One attachment per file name per landed file: first position, last payload."""
    raw = ML.distinct_messages(_raw(spark, root).select("source", "content"))
    view = ML.with_roles(ML.decoded_messages(raw))
    return view.select("source", F.explode(ML.attachments_of(F.col("parts"))).alias("a")).select(
        "source", "a.filename", "a.pos", "a.payload"
    )


def html_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's body with markup removed."""
    return landed_view(spark, root).select("source", F.coalesce("html_free", F.lit("")).alias("text"))


def clean_body(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's body text without reply headers, signatures and blank runs."""
    return landed_view(spark, root).select("source", F.coalesce("clean_text", F.lit("")).alias("clean_text"))


def attachment_text(spark: SparkSession, root: str) -> DataFrame:
    """Text and read error of every kept attachment, by file suffix."""
    view = landed_view(spark, root)
    return view.select("source", F.explode("attachments").alias("a")).select(
        "source", "a.filename", "a.pos",
        F.col("a.text").alias("text"),
        F.coalesce(F.col("a.error"), F.lit("unsupported")).alias("error"),
    )


def consolidate_text(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's cleaned body and attachment blocks as one text."""
    return landed_view(spark, root).select("source", "text")


def due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's reply-by date (NULL when missing or invalid)."""
    return landed_view(spark, root).select("source", "due_date")


def pick_item_file(spark: SparkSession, root: str) -> DataFrame:
    """Each landed file's chosen line-item attachment, when it has one."""
    view = landed_view(spark, root)
    return view.where(F.col("item_file").isNotNull()).select("source", "item_file.filename", "item_file.pos")


def parse_line_items(spark: SparkSession, root: str) -> DataFrame:
    """Line items of each landed file's chosen item file."""
    files = landed_view(spark, root).where(F.col("item_file").isNotNull()).select(
        "source", F.col("item_file.payload").cast("string").alias("item_text")
    )
    return B.parse_item_lines(files, "source")


# --- bids --------------------------------------------------------------------------


def route_bids(spark: SparkSession, root: str) -> DataFrame:
    """Extractor per message key: 'sewp' for SEWP mailboxes, 'llm' otherwise."""
    firsts = ML.first_arrivals(_raw(spark, root))
    return with_route(firsts, _mailboxes(spark, root)).select("message_id", "mailbox", "source_type", "parser")


def extract_sewp_bids(spark: SparkSession, root: str) -> DataFrame:
    """One structured bid per SEWP-routed message key."""
    return B.structured_bids(structured_view(spark, root)).drop("parser")


def extract_gsa_bids(spark: SparkSession, root: str) -> DataFrame:
    """One structured bid per message key from a GSA mailbox, items read from the body."""
    formats = {"GSA": B.gsa_bids}
    return B.structured_bids(structured_view(spark, root, formats), formats).drop("parser")


def due_date_calendar(spark: SparkSession, root: str) -> DataFrame:
    """SEWP bids, items and requested quantity per reply-by date."""
    bids = extract_sewp_bids(spark, root).where(F.col("due_date").isNotNull())
    qty = F.aggregate("items", F.lit(0).cast("long"), lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0).cast("long")))
    return bids.groupBy("due_date").agg(
        F.count("*").alias("bids"),
        F.sum(F.size("items")).cast("long").alias("items"),
        F.sum(qty).cast("long").alias("total_quantity"),
    )


# --- reports ----------------------------------------------------------------------


def resent_messages(spark: SparkSession, root: str) -> DataFrame:
    """Message-IDs that landed with different contents."""
    raw = _raw(spark, root)
    with_id = raw.select(
        ML.header_message_id(F.col("content")).alias("message_id"),
        F.sha2("content", 256).alias("digest"),
        "arrival_ts",
    ).where(F.col("message_id").isNotNull())
    return with_id.groupBy("message_id").agg(
        F.countDistinct("digest").alias("versions"),
        F.count("*").alias("copies"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    ).where(F.col("versions") >= 2)


def sender_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages per sender address, with first and last arrival."""
    firsts = ML.first_arrival_messages(_raw(spark, root))
    decoded = ML.decoded_messages(firsts.select("message_id", "source", "arrival_ts", "content"))
    senders = decoded.select("message_id", "arrival_ts", ML.sender_address("email_from").alias("sender"))
    return senders.groupBy("sender").agg(
        F.count("*").alias("messages"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def utc_day(timestamp: Column | str) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(timestamp, F.current_timezone()))


def mail_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per mailbox and UTC day: files, distinct sources, distinct keys, new keys."""
    keyed = ML.with_keys(_raw(spark, root)).select(
        "mailbox", utc_day("arrival_ts").alias("day"), "source", "arrival_ts", "message_id"
    ).persist()
    volume = keyed.groupBy("mailbox", "day").agg(
        F.count("*").alias("files"),
        F.countDistinct("source").alias("sources"),
        F.countDistinct("message_id").alias("keys"),
    )
    firsts = keyed.groupBy("message_id").agg(F.min(F.struct("arrival_ts", "source", "mailbox")).alias("f"))
    new_keys = firsts.select("f.mailbox", utc_day("f.arrival_ts").alias("day")).groupBy("mailbox", "day").agg(
        F.count("*").alias("new_keys")
    )
    return volume.join(new_keys, ["mailbox", "day"], "left").select(
        "mailbox", "day", "files", "sources", "keys", F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys")
    )


def approx_distinct_messages(spark: SparkSession, root: str, lg_entries: int = 15) -> DataFrame:
    """Estimated distinct keys per mailbox, in one pass.

    A theta sketch of ``2 ** lg_entries`` entries per mailbox: exact up to that many keys,
    and within about 1 % (two standard errors) beyond.
    """
    return ML.with_keys(_raw(spark, root)).groupBy("mailbox").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("message_id", lg_entries)).cast("double").alias("approx_keys"),
        F.count("*").alias("rows"),
    )


def mailbox_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Intake backlog per mailbox: message keys that first landed there, how many
    are already in the audit log, how many wait, and the oldest waiting arrival."""
    firsts = ML.first_arrivals(_raw(spark, root))
    logged = Tables(spark, root).get("mail_log", "message_id").withColumn("_logged", F.lit(True))
    tagged = firsts.join(logged, "message_id", "left")
    waiting = F.col("_logged").isNull()
    return tagged.groupBy("mailbox").agg(
        F.count("*").alias("keys"),
        F.count(F.when(~waiting, True)).alias("logged"),
        F.count(F.when(waiting, True)).alias("waiting"),
        F.min(F.when(waiting, F.col("arrival_ts"))).alias("oldest_waiting"),
    )
