from email.message import EmailMessage
from hashlib import md5


from pyspark.sql import functions as F

from quotematch.operators import mime
from quotematch.operators import mail as ML
from quotematch.operators.html_text import markup_to_text
from quotematch.plans import mail as PM


def _message(msg_id=None, html=None, plain="Hello", attachments=(), subject="RFQ 1 - Test"):
    # A made-up request e-mail; addresses use reserved example domains.
    m = EmailMessage()
    if msg_id is not None:
        m["Message-ID"] = msg_id
    m["Subject"] = subject
    m["From"] = "Buyer One <buyer@agency.example>"
    m["To"] = "rfq@vendor.example"
    m["Date"] = "Thu, 15 Jan 2026 00:59:20 +0000"
    m.set_content(plain)
    if html is not None:
        m.add_alternative(html, subtype="html")
    for name, payload in attachments:
        m.add_attachment(payload, maintype="application", subtype="octet-stream", filename=name)
    return m.as_bytes()


def _raw(spark, rows):
    return spark.createDataFrame(rows, "source string, mailbox string, arrival_ts timestamp, content binary")


def test_keys_first_arrivals_and_log(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    a = _message("<a@x.example>")
    a_resent = _message("  <a@x.example>  ", plain="Revision : 1")
    no_id = _message(None)
    empty_id = _message("")
    raw = _raw(spark, [
        ("s1", "m", t + dt.timedelta(hours=2), a),
        ("s2", "m", t + dt.timedelta(hours=1), a_resent),
        ("s3", "m", t, no_id), ("s4", "m", t + dt.timedelta(hours=3), no_id),
        ("s5", "m", t, empty_id), ("s5", "m", t, empty_id),
    ])
    keys = {r.source: (r.message_id, r.has_header) for r in ML.with_keys(raw).collect()}
    assert keys["s1"] == ("<a@x.example>", True) and keys["s2"] == ("<a@x.example>", True)
    assert keys["s3"] == (md5(no_id).hexdigest(), False) and keys["s5"] == (md5(empty_id).hexdigest(), False)
    firsts = {r.message_id: r.source for r in ML.first_arrivals(raw).collect()}
    assert firsts == {"<a@x.example>": "s2", md5(no_id).hexdigest(): "s3", md5(empty_id).hexdigest(): "s5"}
    log = spark.createDataFrame([("<a@x.example>",)], "message_id string")
    rows = PM.new_log_rows(ML.first_arrival_messages(raw), log, "2026-07-07 00:00:00", 9).collect()
    assert sorted(r.message_id for r in rows) == sorted([md5(no_id).hexdigest(), md5(empty_id).hexdigest()])
    assert all(r.subject == "RFQ 1 - Test" and r.status == "processed" and r.batch_id == 9 for r in rows)


def test_roles_body_and_attachments(spark):
    import datetime as dt

    html = "<p>a</p><script>x</script><p>b &amp; c</p>"
    content = _message("<m@x.example>", html=html, attachments=[("a", b"one"), ("b", b"two"), ("a", b"three"),
                                                                 ("empty.txt", b"")])
    raw = _raw(spark, [("s", "m", dt.datetime(2026, 1, 1), content)])
    view = PM.message_view(raw.select("source", "content")).collect()[0]
    roles = [(p.role, p.filename) for p in view.parts]
    assert roles == [("body", None), ("html", None), ("attachment", "a"), ("attachment", "b"), ("attachment", "a")]
    assert view.from_html and view.html_free == "ab & c\n"  # the e-mail library ends parts with a newline
    atts = [(a.filename, a.pos, a.payload) for a in view.attachments]
    assert atts == [("a", 4, b"three"), ("b", 5, b"two")]
    assert view.text == "ab & c\n\n\n--- BEGIN ATTACHMENT: a ---\n\n\n\n--- BEGIN ATTACHMENT: b ---"


def test_clean_body_and_due_dates(spark):
    cases = [("Hi\nFROM: a\nTo: b\n\nAB--12\n-- \nSam", "Hi\nTo: b\nAB\nSam")]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(ML.clean_body_text("t").alias("got"), "want").collect():
        assert r.got == r.want
    again = spark.createDataFrame([(cases[0][1],)], "t string").select(ML.clean_body_text("t")).first()[0]
    assert again == cases[0][1]
    dates = spark.createDataFrame([
        ("Reply by Date : 03-MAR-2026 15:00",), ("Reply By Date: 03-MAR-2026",), ("Reply by Date : 03-Mar-2026",),
        ("Reply by Date : 31-FEB-2026",), ("Reply by Date: 04-APR-2026",), ("nothing",),
        ("Reply By Date : 01-JAN-2026\nReply by Date : 02-FEB-2026",),
    ], "t string")
    got = [r[0] for r in dates.select(ML.due_date("t")).collect()]
    import datetime as dt

    assert got == [dt.date(2026, 3, 3), None, None, None, dt.date(2026, 4, 4), None, dt.date(2026, 2, 2)]


def test_markup_to_text():
    assert markup_to_text("<p>a</p><script>x</script><p>b &amp; c</p>") == "ab & c"
    assert markup_to_text("<!-- c --><style>p{}</style>x&nbsp;y &#8211; z") == "x y – z"
    assert markup_to_text("plain text") == "plain text"


def test_keys_agree_with_python_parser(spark, sf001):
    from email import message_from_bytes, policy

    raw = spark.read.parquet(f"{sf001}/mail_raw.parquet")
    got = {r.source: r.message_id for r in ML.with_keys(raw).select("source", "message_id").collect()}
    for r in raw.select("source", "content").collect():
        header = message_from_bytes(r.content, policy=policy.default).get("Message-ID")
        value = str(header).strip() if header is not None else ""
        want = value if value else md5(r.content).hexdigest()
        assert got[r.source] == want, r.source


def test_mailbox_backlog_equals_python_count(spark, sf001):
    from email import message_from_bytes, policy

    raw = spark.read.parquet(f"{sf001}/mail_raw.parquet").collect()
    logged = {r.message_id for r in spark.read.parquet(f"{sf001}/mail_log.parquet").select("message_id").collect()}
    first = {}
    for r in raw:
        header = message_from_bytes(r.content, policy=policy.default).get("Message-ID")
        value = str(header).strip() if header is not None else ""
        key = value if value else md5(r.content).hexdigest()
        if key not in first or (r.arrival_ts, r.source) < (first[key].arrival_ts, first[key].source):
            first[key] = r
    want = {}
    for key, r in first.items():
        keys, done, waiting, oldest = want.get(r.mailbox, (0, 0, 0, None))
        if key in logged:
            done += 1
        else:
            waiting += 1
            oldest = r.arrival_ts if oldest is None or r.arrival_ts < oldest else oldest
        want[r.mailbox] = (keys + 1, done, waiting, oldest)
    got = {r.mailbox: (r.keys, r.logged, r.waiting, r.oldest_waiting) for r in PM.mailbox_backlog(spark, sf001).collect()}
    assert got == want


def test_markup_to_text_agrees_with_regex_form_on_pages(spark, sf001):
    import html
    import re

    def regex_form(page):
        page = re.sub(r"(?is)<script\b.*?</script\s*>", "", page)
        page = re.sub(r"(?is)<style\b.*?</style\s*>", "", page)
        page = re.sub(r"(?s)<!--.*?-->", "", page)
        page = re.sub(r"(?s)<[^>]*>", "", page)
        return html.unescape(page)

    from quotematch.operators.html_text import html_to_text

    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html")
    got = {r.page_id: r.text for r in pages.select("page_id", html_to_text("html").alias("text")).collect()}
    for r in pages.collect():
        assert got[r.page_id] == regex_form(r.html), r.page_id


def test_few_bytes_of_mail_are_decoded_in_many_tasks(spark):
    mail = spark.createDataFrame([(f"{i}.eml", b"Subject: made up") for i in range(500)], "source string, content binary").coalesce(1)
    counts = mime.decode(mail).groupBy(F.spark_partition_id()).count().collect()
    assert len(counts) > 4 and sum(r["count"] for r in counts) == 500


def test_mail_for_the_model_is_not_decoded_for_structured_bids(spark, tmp_path):
    import datetime as dt

    root = str(tmp_path)
    _raw(spark, [("s1", "sewp", dt.datetime(2026, 1, 1), _message("<a@x.example>")),
                 ("s2", "other", dt.datetime(2026, 1, 2), _message("<b@x.example>"))]).write.parquet(root + "/mail_raw.parquet")
    spark.createDataFrame([("sewp", "SEWP"), ("other", None)], "mailbox string, source_type string").write.parquet(
        root + "/mailboxes.parquet")
    assert [r.message_id for r in PM.structured_view(spark, root).collect()] == ["<a@x.example>"]
    assert [r.message_id for r in PM.extract_sewp_bids(spark, root).collect()] == ["<a@x.example>"]


def test_plain_headers_need_no_decoding(monkeypatch):
    monkeypatch.setattr(mime.policy, "default", None)  # decodes encoded words
    decoded = mime.decode_message(b"Subject: RFQ\r\n  7:  fans \r\nSubject: second\r\nFrom: a@x.example\r\n\r\nHello")
    assert (decoded["error"], decoded["subject"], decoded["email_from"], decoded["email_to"]) == (
        None, "RFQ  7:  fans", "a@x.example", "")


def test_new_mail_meets_its_files_without_reading_headers_in_the_join(spark):
    import datetime as dt

    raw = _raw(spark, [("s1", "m", dt.datetime(2026, 1, 1), _message("<a@x.example>")),
                       ("s2", "m", dt.datetime(2026, 1, 2), _message("<b@x.example>"))])
    new = ML.unlogged_messages(raw, spark.createDataFrame([("<b@x.example>",)], "message_id string"))
    assert [r.message_id for r in new.collect()] == ["<a@x.example>"]
    plan = new._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "regexp" in line]
