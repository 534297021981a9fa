"""Landed mail: message keys, first arrivals, parts, bodies, attachments, text.

Raw messages are ``mail_raw`` rows: source (landing path), mailbox, arrival_ts,
content (bytes).  Rows equal in ``source`` are copies of one landed file.

* Keys are computed in the JVM from the header block, so deduplication never
  sends message bytes through Python.
* First arrivals are chosen by a map-side-combined ``min`` per key rather than a
  window, so a key with very many copies does not land in one task.
* After the one Python decode (``operators.mime``), roles, bodies and
  attachments are array expressions inside each message's row: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotematch.functions.text import py_strip
from quotematch.operators import mime

# The line that introduces an attachment's text: prefix, file name, suffix.
BANNER_PREFIX = "\n--- BEGIN ATTACHMENT: "
BANNER_SUFFIX = " ---\n"


# --- keys and arrivals --------------------------------------------------------


def _header_block(content: Column) -> Column:
    """Header lines of a message (up to the first empty line), unfolded."""
    head = F.split(content.cast("string"), r"\r?\n\r?\n", 2)[0]
    return F.regexp_replace(head, r"(\r\n|\n|\r)(?=[ \t])", "")


def header_message_id(content: Column) -> Column:
    """First Message-ID header value, stripped; NULL when absent or empty."""
    value = F.regexp_extract(_header_block(content), r"(?im)^message-id[ \t]*:([^\r\n]*)", 1)
    return F.nullif(py_strip(value), F.lit(""))


def with_keys(raw: DataFrame) -> DataFrame:
    """Add ``message_id`` (Message-ID, else MD5 hex of the bytes) and ``has_header``."""
    hid = header_message_id(F.col("content"))
    return raw.withColumn("_hid", hid).select(
        "*",
        F.coalesce(F.col("_hid"), F.md5("content")).alias("message_id"),
        F.col("_hid").isNotNull().alias("has_header"),
    ).drop("_hid")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per source: exact duplicate rows count once.

    Duplicates are dropped map-side before the shuffle (partial aggregation),
    so a file landed many times costs one row per map task, not one per copy.
    """
    return raw.dropDuplicates(["source"])


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per message key, the row with the smallest (arrival_ts, source).

    Output: message_id, source, mailbox, arrival_ts.  ``raw`` may hold copies.
    """
    keyed = with_keys(raw.select("source", "mailbox", "arrival_ts", "content")).select(
        "message_id", "arrival_ts", "source", "mailbox"
    )
    first = keyed.groupBy("message_id").agg(F.min(F.struct("arrival_ts", "source", "mailbox")).alias("f"))
    return first.select("message_id", "f.source", "f.mailbox", "f.arrival_ts")


def first_arrival_messages(raw: DataFrame) -> DataFrame:
    """First arrivals with their content: message_id, source, mailbox, arrival_ts, content.

    One scan and one partially aggregated shuffle: each map task forwards only
    its earliest row per key (ties on arrival_ts and source are copies of one
    file, so their content is equal).
    """
    keyed = with_keys(raw.select("source", "mailbox", "arrival_ts", "content"))
    first = keyed.groupBy("message_id").agg(
        F.min(F.struct("arrival_ts", "source", "mailbox", "content")).alias("f")
    )
    return first.select("message_id", "f.source", "f.mailbox", "f.arrival_ts", "f.content")


def unlogged_messages(raw: DataFrame, logged: DataFrame) -> DataFrame:
    """``first_arrival_messages`` whose key is not among the ``message_id`` of ``logged``.

    First arrivals and the log meet on thin columns; only files of new keys then
    give their content, so known mail is never shuffled whole.
    """
    new = first_arrivals(raw).join(logged.select("message_id"), "message_id", "left_anti")
    # The key is a column of the files, not part of the join's condition, which would read the header again and again.
    files = with_keys(raw.select("source", "mailbox", "arrival_ts", "content")).alias("files")
    same_file = F.lit(True)
    for name in ("source", "mailbox", "arrival_ts", "message_id"):
        same_file &= F.col(f"files.{name}").eqNullSafe(F.col(f"new.{name}"))
    found = files.join(new.alias("new"), same_file)
    return found.select("new.message_id", "new.source", "new.mailbox", "new.arrival_ts", "files.content").dropDuplicates(["message_id"])


def arrivals_of(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Every landed file, copies once, whose key is among the ``message_id`` of ``keys``."""
    return with_keys(distinct_messages(raw.select("source", "mailbox", "arrival_ts", "content"))).drop("has_header").join(
        keys.select("message_id"), "message_id", "left_semi")


# --- decoded parts -------------------------------------------------------------


def decoded_messages(messages: DataFrame) -> DataFrame:
    """``messages`` (source, content, other columns) with decoded header columns,
    ``error`` and ``parts``; content is dropped after decoding."""
    return mime.decode(messages).select("*", "decoded.*").drop("decoded")


def part_role(p: Column) -> Column:
    """'body', 'html', 'attachment' or NULL (dropped), first rule wins."""
    is_attachment = F.coalesce(p["disposition"], F.lit("")).contains("attachment")
    return (
        F.when((p["content_type"] == "text/plain") & ~is_attachment, F.lit("body"))
        .when(p["content_type"] == "text/html", F.lit("html"))
        .when(
            is_attachment & p["filename"].isNotNull() & (p["filename"] != "") & (F.coalesce(p["size"], F.lit(0)) > 0),
            F.lit("attachment"),
        )
    )


def with_roles(decoded: DataFrame) -> DataFrame:
    """Keep classified parts only, each with its ``role``, in part order."""
    labelled = F.transform("parts", lambda p: p.withField("role", part_role(p)))
    return decoded.withColumn("parts", F.filter(labelled, lambda p: p["role"].isNotNull()))


def _concat_texts(parts: Column, role: str) -> Column:
    texts = F.transform(F.filter(parts, lambda p: p["role"] == role), lambda p: F.coalesce(p["text"], F.lit("")))
    return F.array_join(texts, "")


def with_body(classified: DataFrame) -> DataFrame:
    """Add ``plain_text`` (that of the plain parts), ``body`` (the HTML parts' text if there is
    any, else the plain text) and ``from_html``."""
    plain = F.coalesce(_concat_texts(F.col("parts"), "body"), F.lit(""))
    html = F.coalesce(_concat_texts(F.col("parts"), "html"), F.lit(""))
    return classified.withColumns({"plain_text": plain, "from_html": html != ""}).withColumn(
        "body", F.when(html != "", html).otherwise(plain)
    )


def attachments_of(parts: Column) -> Column:
    """One attachment per filename: first position, last payload.

    Returns array<struct<filename, pos, payload, text, error>> in position order;
    ``text`` is the document text of the kept payload ('' when it has none).
    """
    atts = F.filter(parts, lambda p: p["role"] == "attachment")
    names = F.array_distinct(F.transform(atts, lambda p: p["filename"]))

    def one(name):
        same = F.filter(atts, lambda p: p["filename"] == name)
        last = F.try_element_at(same, F.lit(-1))
        return F.struct(
            name.alias("filename"),
            F.try_element_at(same, F.lit(1))["part_no"].alias("pos"),
            last["payload"].alias("payload"),
            F.coalesce(last["doc_text"], F.lit("")).alias("text"),
            last["doc_error"].alias("error"),
        )

    return F.transform(names, one)


# --- text ----------------------------------------------------------------------


def clean_body_text(c) -> Column:
    """Reply headers emptied, '--' cuts, newline runs collapsed, stripped.

    Only '\\n' ends a line (the ``(?d)`` flag); the steps run in this order.
    """
    s = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(s, r"(?dim)^(?:from|sent):[^\n]*", "")
    s = F.regexp_replace(s, r"--[^\n]*", "")
    s = F.regexp_replace(s, r"\n+", "\n")
    return py_strip(s)


def consolidated_text(clean_text: Column, attachments: Column) -> Column:
    """Body, then a banner and text per attachment, joined by blank lines, stripped.

    ``attachments`` is array<struct<filename, pos, text>> in position order.
    """
    blocks = F.transform(
        attachments,
        lambda a: F.concat(
            F.lit(BANNER_PREFIX), a["filename"], F.lit(BANNER_SUFFIX), F.coalesce(a["text"], F.lit(""))
        ),
    )
    joined = F.array_join(F.concat(F.array(F.coalesce(clean_text, F.lit(""))), blocks), "\n\n")
    return py_strip(joined)


MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]
DUE_DATE_PATTERN = r"(?U)Reply by Date\s*:\s*([0-9]{2})-([A-Z]{3})-([0-9]{4})"


def due_date(text) -> Column:
    """Date of the first 'Reply by Date : DD-MON-YYYY' in ``text``; NULL if none or invalid."""
    s = F.col(text) if isinstance(text, str) else text
    day = F.regexp_extract(s, DUE_DATE_PATTERN, 1)
    mon = F.regexp_extract(s, DUE_DATE_PATTERN, 2)
    year = F.regexp_extract(s, DUE_DATE_PATTERN, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    iso = F.format_string("%s-%02d-%s", year, month_no.cast("int"), day)
    return F.when((day != "") & (month_no > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def sender_address(from_header) -> Column:
    """Address of a From header: inside angle brackets if any, stripped, lower-cased."""
    s = F.coalesce(F.col(from_header) if isinstance(from_header, str) else from_header, F.lit(""))
    inside = F.regexp_extract(s, r"<([^>]*)>", 1)
    has_brackets = s.rlike(r"<[^>]*>")
    return F.lower(py_strip(F.when(has_brackets, inside).otherwise(s)))
