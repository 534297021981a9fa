"""A Spark data source that fetches unseen mail from many IMAP mailboxes in parallel.

``spark.read.format("imap")`` with options:

* ``mailboxes``: comma-separated mailbox names;
* ``client_factory``: ``"package.module:function"`` taking the options and
  returning a client (below); subclasses may pass a factory callable instead;
* ``buckets``: read tasks per mailbox (default 4).

Each read task is one (mailbox, bucket); it asks the server for the UIDs of
unseen messages and fetches those with ``uid % buckets == bucket``, so no UID
list passes through the driver.  Messages are fetched with ``BODY.PEEK[]``,
which does not set the ``\\Seen`` flag: a failed or retried task re-reads the
same messages, and deduplication by message key (``operators.mail``) removes
repeats.

A client has ``unseen_uids(mailbox) -> list[int]`` and
``fetch(mailbox, uid) -> bytes`` and ``close()``; ``ImapClient`` implements them
over ``imaplib`` with TLS.
"""

from __future__ import annotations

import importlib
from datetime import datetime, timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

SCHEMA = StructType([
    StructField("mailbox", StringType()),
    StructField("uid", LongType()),
    StructField("content", BinaryType()),
    StructField("fetched_at", TimestampType()),
])


class ImapClient:
    """Unseen-message access over IMAP4 with TLS (``imaplib``)."""

    def __init__(self, host: str, user: str, password: str, port: int = 993):
        import imaplib

        self.conn = imaplib.IMAP4_SSL(host, port)
        self.conn.login(user, password)

    def unseen_uids(self, mailbox: str) -> list[int]:
        self.conn.select(mailbox, readonly=True)
        status, data = self.conn.uid("search", None, "UNSEEN")
        if status != "OK":
            raise RuntimeError(f"search failed for {mailbox}: {status}")
        return [int(u) for u in (data[0] or b"").split()]

    def fetch(self, mailbox: str, uid: int) -> bytes:
        self.conn.select(mailbox, readonly=True)
        status, data = self.conn.uid("fetch", str(uid), "(BODY.PEEK[])")
        if status != "OK" or not data or not isinstance(data[0], tuple):
            raise RuntimeError(f"fetch failed for {mailbox} uid {uid}: {status}")
        return data[0][1]

    def close(self) -> None:
        try:
            self.conn.logout()
        except Exception:  # closing a dead connection is not an error
            pass


def load_factory(spec: str):
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class MailboxBucket(InputPartition):
    def __init__(self, mailbox: str, bucket: int, buckets: int):
        super().__init__((mailbox, bucket))
        self.mailbox = mailbox
        self.bucket = bucket
        self.buckets = buckets


class ImapReader(DataSourceReader):
    def __init__(self, options: dict, factory=None):
        self.mailboxes = [m.strip() for m in options.get("mailboxes", "INBOX").split(",") if m.strip()]
        self.factory = factory or load_factory(options["client_factory"])
        self.buckets = int(options.get("buckets", "4"))
        self.options = dict(options)

    def partitions(self):
        return [MailboxBucket(m, b, self.buckets) for m in self.mailboxes for b in range(self.buckets)]

    def read(self, partition: MailboxBucket):
        client = self.factory(self.options)
        try:
            for uid in client.unseen_uids(partition.mailbox):
                if uid % partition.buckets != partition.bucket:
                    continue
                content = client.fetch(partition.mailbox, uid)
                yield (partition.mailbox, int(uid), content, datetime.now(timezone.utc))
        finally:
            client.close()


class ImapDataSource(DataSource):
    """``format("imap")``: unseen messages of the given mailboxes, one row each."""

    @classmethod
    def name(cls) -> str:
        return "imap"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return ImapReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(ImapDataSource)


def imap_client_factory(options: dict) -> ImapClient:
    """Client factory for ``client_factory`` using options host, user, password, port."""
    return ImapClient(options["host"], options["user"], options["password"], int(options.get("port", "993")))
