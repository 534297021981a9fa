"""Plan shapes the jobs rely on at scale."""

from quotematch.operators import bids as B
from quotematch.operators import mail as ML
from quotematch.plans import catalog as PC
from quotematch.plans import mail as PML
from quotematch.plans import matching as PM


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(PM.match_suppliers(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_catalog_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(PC.supplier_catalog_summary(spark, sf001))
    assert "ReadSchema: struct<part_number:string,category:string,supplier_id:bigint,price:double>" in plan
    assert "embedding" not in plan


def test_item_parsing_stays_in_the_jvm(spark):
    files = spark.createDataFrame([("m", "1 | A | B | 2")], "source string, item_text string")
    plan = _plan(B.parse_item_lines(files, "source"))
    assert "Python" not in plan and "Arrow" not in plan
    assert "Exchange" not in plan


def test_first_arrivals_shuffle_once(spark, sf001):
    plan = _plan(PML.dedup_messages(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_logged_mail_is_dropped_before_content_moves(spark, sf001):
    raw, log = spark.read.parquet(f"{sf001}/mail_raw.parquet"), spark.createDataFrame([("<a>",)], "message_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ML.unlogged_messages(raw, log))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    below = plan[plan.index("LeftAnti"):]
    assert "min(struct(arrival_ts" in below and "mailbox" in below
    assert not any("min(" in line and "content" in line for line in below.splitlines())
