"""Decoding raw RFC 822 messages, one Arrow batch at a time.

This is the only per-message Python step of the mail jobs: MIME structure,
transfer encodings, charsets and RFC 2047 headers are the standard library's
``email`` package's job, so one ``mapInArrow`` pass calls it and emits plain
columns.  Everything after it (roles, bodies, attachments, cleaning, dates, line
items) is Spark expressions over those columns.

Per message the pass emits the Subject, From, To and Date headers (decoded,
unfolded, stripped; '' when absent), a decode ``error`` (NULL when the message
parses), and ``parts``: every MIME part in depth-first order, numbered from 0
(the message itself), with its lower-cased content type, raw disposition,
filename, decoded payload size, its decoded text (text parts) and its payload
bytes (parts with a payload other than inline text).  Parts whose file name has a
document reader (``operators.documents``) also carry the document's text.
"""

from __future__ import annotations

from email import message_from_bytes, policy
from email.header import decode_header, make_header
from email.message import Message

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quotematch.operators import documents

PART_TYPE = T.StructType([
    T.StructField("part_no", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("is_text", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("doc_text", T.StringType()),
    T.StructField("doc_error", T.StringType()),
])

HEADER_FIELDS = [("subject", "Subject"), ("email_from", "From"), ("email_to", "To"), ("date_raw", "Date")]

DECODED_TYPE = T.StructType(
    [T.StructField(name, T.StringType()) for name, _ in HEADER_FIELDS]
    + [
        T.StructField("error", T.StringType()),
        T.StructField("parts", T.ArrayType(PART_TYPE)),
    ]
)


def _header(raw: str) -> str:
    """A header as written, but unfolded, stripped and with encoded words decoded.

    Every header is read as free text: reading dates and addresses by their own rules
    would rewrite them.  ASCII text without encoded words has nothing to decode.
    """
    if raw.isascii() and "=?" not in raw:
        return raw.replace("\r", "").replace("\n", "").strip()
    value = policy.default.header_fetch_parse("Subject", raw)
    return str(value).replace("\r\n", "").replace("\n", "").strip()


def _headers(msg: Message) -> dict[str, str]:
    """The first of each reported header; '' when absent."""
    first = {}
    for key, raw in msg.raw_items():
        first.setdefault(key.lower(), raw)
    return {name: _header(first.get(header.lower(), "")) for name, header in HEADER_FIELDS}


def _text_of(part: Message) -> str:
    """Decoded text of a text part, as ``get_content`` gives it, with \n line ends."""
    raw = part.get_payload(decode=True) or b""
    charset = part.get_param("charset", "ASCII")
    if isinstance(charset, tuple):
        charset = charset[2] if len(charset) == 3 else "ASCII"
    try:
        text = raw.decode(str(charset), errors="replace")
    except LookupError:
        text = raw.decode("utf-8", errors="replace")
    return text.replace("\r\n", "\n").replace("\r", "\n")


def _filename(part: Message) -> str | None:
    name = part.get_filename()
    if name is None:
        return None
    name = str(name)
    if "=?" in name:
        try:
            name = str(make_header(decode_header(name)))
        except Exception:  # an undecodable encoded word stays as written
            pass
    return name


def decode_message(content: bytes) -> dict:
    """Decode one message into headers, error and parts (see module doc).

    The MIME tree is walked with the light ``compat32`` representation; only the
    four reported headers go through ``policy.default``'s header parsing.
    """
    try:
        msg = message_from_bytes(content)
        headers = _headers(msg)
        parts = []
        for part_no, part in enumerate(msg.walk()):
            content_type = part.get_content_type()
            disposition = str(part.get("Content-Disposition", ""))
            filename = _filename(part)
            is_multipart = part.is_multipart()
            payload = None if is_multipart else part.get_payload(decode=True)
            is_text = content_type in ("text/plain", "text/html") and not is_multipart
            is_attached = "attachment" in disposition
            doc_text = doc_error = None
            if filename and payload and documents.has_extractor_for(filename):
                doc_text, doc_error = documents.extract_text(filename, payload)
            parts.append({
                "part_no": part_no,
                "content_type": content_type,
                "disposition": disposition,
                "filename": filename,
                "size": None if payload is None else len(payload),
                "is_text": is_text,
                "text": _text_of(part) if is_text else None,
                "payload": None if is_text and not is_attached else payload,
                "doc_text": doc_text,
                "doc_error": doc_error,
            })
        return {**headers, "error": None, "parts": parts}
    except Exception as exc:  # a malformed message is a row error, not a job failure
        reason = f"{type(exc).__name__}: {exc}".strip() or "undecodable message"
        return {**{name: None for name, _ in HEADER_FIELDS}, "error": reason, "parts": None}


_ARROW_DECODED = pa.struct([
    pa.field(name, pa.string()) for name, _ in HEADER_FIELDS
] + [
    pa.field("error", pa.string()),
    pa.field("parts", pa.list_(pa.struct([
        pa.field("part_no", pa.int32()),
        pa.field("content_type", pa.string()),
        pa.field("disposition", pa.string()),
        pa.field("filename", pa.string()),
        pa.field("size", pa.int64()),
        pa.field("is_text", pa.bool_()),
        pa.field("text", pa.string()),
        pa.field("payload", pa.binary()),
        pa.field("doc_text", pa.string()),
        pa.field("doc_error", pa.string()),
    ]))),
])


def _decode_batches(batches):
    for batch in batches:
        contents = batch.column("content").to_pylist()
        decoded = pa.array([decode_message(c if c is not None else b"") for c in contents], type=_ARROW_DECODED)
        keep = [name for name in batch.schema.names if name != "content"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in keep] + [decoded], names=keep + ["decoded"]
        )


# Decoding takes long for its bytes, so Spark's own choice of tasks, by size, would be too few.
TASKS_PER_CORE = 8


def decode(messages: DataFrame, batch_rows: int = 256) -> DataFrame:
    """Decode ``messages``: every column but ``content`` passes through, plus ``decoded``.

    Messages are dealt evenly, by ``source``, to ``TASKS_PER_CORE`` tasks for each core.
    Runs in Arrow batches of at most ``batch_rows`` messages so that large
    messages do not build huge batches.
    """
    spark = messages.sparkSession
    messages = messages.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "source")
    # Messages can be large: cap the Arrow batch, never raise a smaller setting.
    current = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", "10000"))
    if current <= 0 or current > batch_rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    fields = [f for f in messages.schema.fields if f.name != "content"]
    schema = T.StructType(fields + [T.StructField("decoded", DECODED_TYPE)])
    return messages.mapInArrow(_decode_batches, schema)
