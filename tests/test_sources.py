import os
import sys
from hashlib import md5

from pyspark import cloudpickle
from quotematch.sources.imap import ImapDataSource, ImapReader


class FakeMailServer:
    """A made-up in-process mailbox server; reading never marks mail as seen."""

    BOXES = {"INBOX": [b"Message-ID: <1@x.test>\r\n\r\na", b"Message-ID: <2@x.test>\r\n\r\nb"],
             "quotes": [b"Subject: c\r\n\r\nc", b"Subject: d\r\n\r\nd", b"Subject: e\r\n\r\ne"]}

    def __init__(self, options):
        self.options = options

    def unseen_uids(self, mailbox):
        return list(range(1, len(self.BOXES[mailbox]) + 1))

    def fetch(self, mailbox, uid):
        return self.BOXES[mailbox][uid - 1]

    def close(self):
        pass


class FakeImapSource(ImapDataSource):
    @classmethod
    def name(cls):
        return "imap_fake_for_tests"

    def reader(self, schema):
        return ImapReader(self.options, factory=FakeMailServer)


def test_imap_source_reads_every_unseen_message_once(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeImapSource)
    df = spark.read.format("imap_fake_for_tests").option("mailboxes", "INBOX, quotes").option("buckets", "3").load()
    got = sorted((r.mailbox, r.uid, r.content) for r in df.collect())
    want = sorted((box, i + 1, c) for box, msgs in FakeMailServer.BOXES.items() for i, c in enumerate(msgs))
    assert got == want
    assert df.rdd.getNumPartitions() == 6
    again = sorted((r.mailbox, r.uid) for r in df.collect())
    assert again == [(m, u) for m, u, _ in want]


def test_catalog_csv_with_many_columns_and_a_space_in_its_name(spark, tmp_path):
    from quotematch.sources.catalog_csv import read_catalog_files

    names = ["name", "part_number", "supplier_id", "category", *(f"extra{i}" for i in range(14)), "price"]
    cells = ["Bolt", "B-1", "1", "hardware", *"x" * 14, "2.50"]
    (tmp_path / "new+more prices.csv").write_text(",".join(names) + "\n" + ",".join(cells) + "\n")
    row = read_catalog_files(spark, str(tmp_path)).first()
    assert (row.file_name, row.line_no, row.name, row.price) == ("new+more prices.csv", 2, "Bolt", "2.50")


def test_catalog_csv_is_as_wide_as_its_header(spark, tmp_path):
    from quotematch.sources.catalog_csv import raw_catalog_records, read_catalog_files

    many = "a," * 25_000
    (tmp_path / "a.csv").write_text(f'price,"part\n_number",name\n1.5,P-1,"{many}"\n2,P-2,Nut,more,cells\n')
    (tmp_path / "b.csv").write_text("\nname\nWasher\n")
    (tmp_path / "empty.csv").write_text("")
    assert len(raw_catalog_records(spark, str(tmp_path)).columns) == 3 + 1
    rows = {(r.file_name, r.name): r.price for r in read_catalog_files(spark, str(tmp_path)).collect()}
    assert rows == {("a.csv", many): "1.5", ("a.csv", "Nut"): "2", ("b.csv", "Washer"): ""}
