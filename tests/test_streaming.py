import datetime as dt
import glob
import os
import weakref

import pandas as pd
from quotematch.streaming import catalog as SC


def test_catalog_load_can_stop_anywhere(spark, scratch):
    uploads = scratch + "/uploads"
    os.makedirs(uploads)
    with open(uploads + "/new prices.csv", "w") as fh:
        fh.write("name,part_number,supplier_id,category,price\nPump,P-1,1,Tools,5\nValve,V-1,1,Tools,none\n")
    suppliers = spark.createDataFrame([(1, "Acme")], "id long, name string")
    vectors = spark.createDataFrame([("Pump", [1.0])], "text string, embedding array<float>")
    schema = "id long, name string, part_number string, category string, embedding array<float>, supplier_id long, price double, origin string"

    def products(name, *rows):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    def load(path, quarantine):
        batch = spark.createDataFrame([(uploads + "/new prices.csv",)], "_path string")
        SC.load_batch(batch, 0, upload_root=uploads, products_path=path, suppliers=suppliers, name_vectors=vectors,
                      quarantine_path=f"{scratch}/{quarantine}", staging_root=scratch + "/staging")
        return (sorted((r.id, r.name) for r in spark.read.parquet(path).collect()),
                spark.read.parquet(f"{scratch}/{quarantine}").count())

    old = (7, "Old", "O-1", "Tools", None, 1, 1.0, None)
    first = products("products", old)
    assert load(first, "quarantine") == ([(7, "Old"), (8, "Pump")], 1)
    assert load(first, "quarantine") == ([(7, "Old"), (8, "Pump")], 1)
    # Stopped after the products were written: only the rejected row is still to come.
    assert load(first, "late_quarantine") == ([(7, "Old"), (8, "Pump")], 1)
    # Another load took id 8 after the rows were staged.
    second = products("taken", old, (8, "Other", "O-2", "Tools", None, 1, 1.0, None))
    assert load(second, "quarantine") == ([(7, "Old"), (8, "Other"), (9, "Pump")], 1)


def test_catalog_files_that_piled_up_are_loaded_together(spark, scratch):
    # Made-up uploads: 40 files, every other one with an origin column.
    os.makedirs(scratch + "/uploads")
    for i in range(40):
        header, cell = (",origin", ",Japan") if i % 2 else ("", "")
        with open(f"{scratch}/uploads/{i}.csv", "w") as fh:
            fh.write(f"name,part_number,supplier_id,category,price{header}\nPump {i},P-{i},1,Tools,5{cell}\nValve,V-1,2,Tools,5{cell}\n")
    schema = "id long, name string, part_number string, category string, embedding array<float>, supplier_id long, price double, origin string"
    spark.createDataFrame([], schema).write.parquet(scratch + "/products")
    query = SC.start_catalog_stream(
        spark, scratch + "/uploads", products_path=scratch + "/products", suppliers=spark.createDataFrame([(1, "Acme")], "id long, name string"),
        name_vectors=spark.createDataFrame([("Pump 1", [1.0])], "text string, embedding array<float>"),
        quarantine_path=scratch + "/quarantine", staging_root=scratch + "/staging", checkpoint_path=scratch + "/checkpoint")
    query.awaitTermination()
    assert len(os.listdir(scratch + "/staging")) == 1
    loaded = spark.read.parquet(scratch + "/products").collect()
    assert sorted(r.id for r in loaded) == list(range(1, 41))
    assert {(r.name, r.origin) for r in loaded} == {(f"Pump {i}", "Japan" if i % 2 else "United States") for i in range(40)}
    assert spark.read.parquet(scratch + "/quarantine").count() == 40
