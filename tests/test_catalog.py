import os

from pyspark.sql import functions as F

from quotematch.operators import catalog as C
from quotematch.operators.numbering import with_consecutive_ids
from quotematch.plans import catalog as PC
from quotematch.streaming.catalog import start_catalog_stream
from quotematch.sources.tables import current_path

ROW_SCHEMA = ("file_name string, line_no int, name string, part_number string, supplier_id string, "
              "category string, origin string, price string")


def test_cleaning_rules(spark):
    # Invented upload lines covering each rule.
    rows = spark.createDataFrame([
        ("f.csv", 2, " Switch\t", " PN-1 ", " 1 ", "Hardware", None, " 12.50 "),
        ("f.csv", 3, "Cable", "PN-2", "S-12", "software", None, "3"),
        ("f.csv", 4, "Tray", None, "2", None, None, "abc"),
        ("f.csv", 5, "Fan", "PN-4", "9", "", None, "1.2e+03"),
        ("g.csv", 2, None, "PN-5", "+3", "x", "", "$45.00"),
        ("g.csv", 3, "Rail", "PN-6", "3", "x", " Canada ", "1,299.00"),
        ("g.csv", 4, "Rack", "PN-7", None, "x", "Mexico", "-7"),
    ], ROW_SCHEMA)
    got = {(r.file_name, r.line_no): r for r in C.clean_catalog_rows(rows).collect()}
    assert got[("f.csv", 2)].name == "Switch" and got[("f.csv", 2)].supplier_id == 1
    assert got[("f.csv", 2)].price == 12.5 and got[("f.csv", 2)].origin == "United States"
    assert got[("f.csv", 2)].reject_reason is None
    assert got[("f.csv", 3)].reject_reason == "bad supplier_id" and got[("f.csv", 3)].price == 3.0
    assert got[("f.csv", 4)].reject_reason == "bad price" and got[("f.csv", 4)].part_number == ""
    assert got[("f.csv", 5)].price == 1200.0 and got[("f.csv", 5)].reject_reason is None
    assert got[("g.csv", 2)].origin == "" and got[("g.csv", 2)].reject_reason == "bad price"
    assert got[("g.csv", 3)].origin == "Canada" and got[("g.csv", 3)].reject_reason == "bad price"
    assert got[("g.csv", 4)].reject_reason == "bad supplier_id"


def test_valid_plus_rejected_equals_input(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/catalog_rows.parquet")
    suppliers = spark.read.parquet(f"{sf001}/suppliers.parquet")
    products = spark.read.parquet(f"{sf001}/products.parquet")
    vectors = spark.read.parquet(f"{sf001}/name_vectors.parquet")
    appended, rejected = C.catalog_load(rows, suppliers, products, vectors)
    assert appended.count() + rejected.count() == rows.count()
    ids = [r.id for r in appended.select("id").collect()]
    top = products.agg(F.max("id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_consecutive_ids_follow_order_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("k"))
    numbered = with_consecutive_ids(df.repartition(5), ["k"], "id", start=100).collect()
    assert sorted((r.k, r.id) for r in numbered) == [(k, 101 + k) for k in range(1000)]


def test_seed_only_when_empty(spark, scratch):
    seeds = spark.createDataFrame([(2, "B", "b@x.test"), (1, "A", "a@x.test"), (3, None, "c@x.test")],
                                  "signup_id long, name string, email string")
    path = scratch + "/suppliers"
    spark.createDataFrame([], "id long, name string, email string").write.parquet(path)
    first = PC.seed_suppliers_if_empty(spark, seeds, path).collect()
    assert sorted((r.id, r.name) for r in first) == [(1, "A"), (2, "B")]
    second = PC.seed_suppliers_if_empty(spark, seeds, path).collect()
    assert second == []
    assert spark.read.parquet(path).count() == 2


def test_append_suppliers_numbers_after_max(spark, scratch):
    path = scratch + "/suppliers"
    spark.createDataFrame([(7, "Old", "o@x.test")], "id long, name string, email string").write.parquet(path)
    signups = spark.createDataFrame([(5, "E", ""), (4, "D", "d@x.test"), (6, None, "n@x.test")],
                                    "signup_id long, name string, email string")
    got = sorted((r.signup_id, r.id) for r in PC.append_suppliers(spark, signups, path).collect())
    assert got == [(4, 8), (5, 9)]
    assert spark.read.parquet(path).count() == 3


def test_backfill_runs_once(spark, scratch):
    products = spark.createDataFrame(
        [(1, "Fan", None), (2, "Rail", [0.0, 0.0]), (3, "Tray", [1.0, 0.0]), (4, "Unknown", None)],
        "id long, name string, embedding array<float>")
    vectors = spark.createDataFrame([("Fan", [0.5, 0.5]), ("Rail", [0.0, 1.0]), ("Tray", [9.0, 9.0])],
                                    "text string, embedding array<float>")
    path = scratch + "/products"
    products.write.parquet(path)
    updates = PC.backfill_product_embeddings(spark, path, vectors)
    assert sorted(r.id for r in updates.collect()) == [1, 2]
    merged = spark.read.parquet(current_path(spark, path))
    assert PC.backfill_product_embeddings(spark, path, vectors).count() == 0
    assert {r.id: r.embedding for r in merged.collect()}[3] == [1.0, 0.0]


def test_csv_round_trip(spark, scratch):
    import csv

    # Invented upload files: one with an origin column, one without, columns reordered.
    os.makedirs(scratch + "/up/a", exist_ok=True)
    with open(scratch + "/up/a/one.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\r\n")
        w.writerow(["name", "part_number", "supplier_id", "category", "origin", "price"])
        w.writerow(["Switch, 48 port", "PN-1", "1", "hardware", "Canada", "10"])
        w.writerow(['Cable "long"', "", "2", "", "", "abc"])
        w.writerow(["Two\nlines", "PN-3", "3", "x", "US", "1"])
        w.writerow(["After", "PN-4", "4", "x", "US", "2"])
    with open(scratch + "/up/two.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh, lineterminator="\r\n")
        w.writerow(["price", "name", "part_number", "supplier_id", "category"])
        w.writerow(["5", "Tray", "PN-9", "9", "software"])
    got = {(r.file_name, r.line_no): r for r in PC.read_catalog_csv(spark, scratch + "/up").collect()}
    assert got[("a/one.csv", 2)].name == "Switch, 48 port" and got[("a/one.csv", 2)].origin == "Canada"
    assert got[("a/one.csv", 3)].name == 'Cable "long"' and got[("a/one.csv", 3)].part_number == ""
    assert got[("a/one.csv", 4)].name == "Two\nlines"
    assert ("a/one.csv", 5) in got and got[("a/one.csv", 5)].name == "After"  # the record before is one line
    assert got[("two.csv", 2)].origin is None and got[("two.csv", 2)].price == "5"


def test_strict_load_writes_nothing_and_normal_load_appends(spark, scratch):
    import pytest

    # Made-up directory, catalog and upload lines.
    sup = scratch + "/suppliers"
    prod = scratch + "/products"
    spark.createDataFrame([(1, "Alpha", "a@x.test")], "id long, name string, email string").write.parquet(sup)
    spark.createDataFrame(
        [(10, "Fan", "F-1", "hardware", [1.0, 0.0], 1, 5.0, "US")],
        "id long, name string, part_number string, category string, embedding array<float>, supplier_id long, "
        "price double, origin string",
    ).write.parquet(prod)
    rows = spark.createDataFrame([
        ("u.csv", 2, "Rail", "R-1", "1", "hardware", None, "3.5"),
        ("u.csv", 3, "Tray", "T-1", "1", "hardware", None, "abc"),
        ("u.csv", 4, "Cable", "C-1", "9", "hardware", None, "1"),
    ], ROW_SCHEMA)
    vectors = spark.createDataFrame([("Rail", [0.0, 1.0])], "text string, embedding array<float>")
    seeds = spark.createDataFrame([(1, "Seed", "s@x.test")], "signup_id long, name string, email string")
    with pytest.raises(PC.CatalogRejected):
        PC.load_supplier_catalog(spark, rows, prod, sup, vectors, scratch + "/quarantine", scratch + "/summary",
                                 seeds=seeds, strict=True)
    assert spark.read.parquet(prod).count() == 1 and spark.read.parquet(sup).count() == 1
    assert not os.path.exists(scratch + "/quarantine") and not os.path.exists(scratch + "/summary")
    loaded = PC.load_supplier_catalog(spark, rows, prod, sup, vectors, scratch + "/quarantine",
                                      scratch + "/summary", seeds=seeds).collect()
    assert [(r.id, r.name, r.embedding) for r in loaded] == [(11, "Rail", [0.0, 1.0])]
    assert spark.read.parquet(prod).count() == 2 and spark.read.parquet(sup).count() == 1
    reasons = sorted(r.reason for r in spark.read.parquet(scratch + "/quarantine").collect())
    assert reasons == ["bad price", "unknown supplier"]
    summary = {r.outcome: r.row_count for r in spark.read.parquet(scratch + "/summary").collect()}
    assert summary == {"existing suppliers": 1, "loaded": 1, "bad supplier_id": 0, "bad price": 1,
                       "unknown supplier": 1}


def test_merges_loads_streams_and_readers_share_one_table(spark, scratch):
    # Made-up catalog and uploads.
    root = scratch + "/tables"
    products, suppliers_path = root + "/products.parquet", root + "/suppliers.parquet"
    suppliers = spark.createDataFrame([(1, "Alpha", "a@x.test")], "id long, name string, email string")
    suppliers.write.parquet(suppliers_path)
    spark.createDataFrame(
        [(i, name, "F-1", "hardware", [1.0, 0.0], 1, 5.0, "US") for i, name in [(10, "Fan"), (11, "Fan"), (12, "Rack")]],
        "id long, name string, part_number string, category string, embedding array<float>, supplier_id long, price double, origin string",
    ).write.parquet(products)
    vectors = spark.createDataFrame([("Rail", [0.0, 1.0])], "text string, embedding array<float>")

    def upload(name):
        return spark.createDataFrame([(f"{name}.csv", 2, name, "P-1", "1", "hardware", None, "3.5")], ROW_SCHEMA)

    def stored():
        return sorted((r.id, r.name) for r in PC.products_with_suppliers(spark, root).collect())

    PC.refresh_supplier_catalog(spark, upload("Rail"), products, suppliers, vectors, scratch + "/quarantine")
    merged = [(10, "Fan"), (12, "Rack"), (13, "Rail")]
    assert stored() == merged
    PC.load_supplier_catalog(spark, upload("Tray"), products, suppliers_path, vectors, scratch + "/quarantine", scratch + "/summary")
    assert stored() == [*merged, (14, "Tray")]
    os.makedirs(scratch + "/up")
    with open(scratch + "/up/more.csv", "w", encoding="utf-8") as fh:
        fh.write("name,part_number,supplier_id,category,price\nLamp,L-1,1,hardware,2\n")
    start_catalog_stream(
        spark, scratch + "/up", products_path=products, suppliers=suppliers, name_vectors=vectors, quarantine_path=scratch + "/stream-quarantine",
        staging_root=scratch + "/staging", checkpoint_path=scratch + "/checkpoint").awaitTermination()
    assert stored() == [*merged, (14, "Tray"), (15, "Lamp")]
    PC.refresh_supplier_catalog(spark, upload("Tray"), products, suppliers, vectors, scratch + "/quarantine")
    assert stored() == [*merged, (14, "Tray"), (15, "Lamp")]
