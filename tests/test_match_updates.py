"""Updated matches equal a full match with the changed catalog."""

import random

import pytest
from pyspark.sql import functions as F

from quotematch.operators import matching as M
from quotematch.operators.match_updates import MATCH
from quotematch.plans.matching import update_matches
from quotematch.sources.tables import Tables, current_path


def _rows(df):
    return sorted(tuple(row) for row in df.select(*MATCH).collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    return t.line_requests, t.products, t.suppliers, t.name_vectors


def _full(requests, products, suppliers, vectors):
    return M.match_items(requests, ["request_id"], products, suppliers, vectors).select(*MATCH)


def test_updates_equal_a_full_match(spark, tables, scratch):
    requests, products, suppliers, vectors = tables
    path = scratch + "/matches"
    _full(requests, products, suppliers, vectors).write.parquet(path)
    pick = F.pmod(F.xxhash64("id"), F.lit(7))
    kept = products.where(pick != 0)  # losses open places in full lists
    prices = kept.withColumn("price", F.when(pick == 1, F.col("price") + 1).otherwise(F.col("price")))
    moved = prices.withColumn("origin", F.when(pick == 2, "Canada").otherwise(F.col("origin"))).withColumn(
        "part_number", F.when(pick == 3, F.coalesce("part_number", F.lit(""))).otherwise(F.col("part_number")))
    added = products.where(pick == 4).withColumn("id", F.col("id") + 100_000)
    changed = moved.unionByName(added)

    before = {(r.request_id, r.product_id): tuple(r) for r in spark.read.parquet(path).select(*MATCH).collect()}
    changes = update_matches(spark, path, requests, products, changed, suppliers, vectors).collect()
    after = spark.read.parquet(current_path(spark, path))
    assert _rows(after) == _rows(_full(requests, changed, suppliers, vectors))
    assert {r.change for r in changes} == {"added", "dropped", "changed"}
    for r in changes:  # applied to the old matches, the changes give the new ones
        before.pop((r.request_id, r.product_id), None)
        if r.change != "dropped":
            before[r.request_id, r.product_id] = (r.request_id, r.new_rank, r.product_id, r.new_price, r.hybrid_score)
    assert sorted(before.values()) == _rows(after)
    assert update_matches(spark, path, requests, changed, changed, suppliers, vectors).count() == 0


def test_only_requests_that_lost_a_place_meet_the_whole_catalog(spark, tables, scratch, monkeypatch):
    requests, products, suppliers, vectors = tables
    path = scratch + "/matches"
    _full(requests, products, suppliers, vectors).write.parquet(path)
    stored = spark.read.parquet(path)
    full_lists = [r.request_id for r in stored.where("rank = 5").select("request_id").collect()]
    gone = random.Random(1).choice(stored.where(F.col("request_id").isin(full_lists)).select("product_id").distinct().collect())[0]
    touched = {r.request_id for r in stored.where(f"product_id = {gone}").collect()} & set(full_lists)
    asked, match_items = [], M.match_items

    def watched(items, keys, catalog, *args):
        asked.append(({r.request_id for r in items.select("request_id").collect()}, catalog.count()))
        return match_items(items, keys, catalog, *args)

    monkeypatch.setattr(M, "match_items", watched)
    update_matches(spark, path, requests, products, products.where(f"id != {gone}"), suppliers, vectors)
    assert asked[0][1] == 0  # no changed products for all requests
    assert asked[1][0] == touched
