"""Hardware or software: the category of an item, learned from names in the catalog.

A classifier on name vectors learns from the products that have a category.  Names are dealt
into parts by their letters, without case and white space, and each part is predicted by a
model that learned from the other parts only.  So no product teaches the model that judges its
own name, and the accuracy on catalog names holds for new names too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.functions.vectors import is_usable_vector
from quotematch.plans import rfq as PR
from quotematch.session import cut_lineage
from quotematch.sources.tables import Tables

CATEGORIES = ("hardware", "software")
PARTS = 4


def part_of(name: Column) -> Column:
    """The part of a name; names that differ in case and white space only share it."""
    letters = F.regexp_replace(F.lower(F.upper(name)), r"(?U)[\s\x1c-\x1f]+", "")
    return F.pmod(F.xxhash64(letters), F.lit(PARTS))


def known_categories(products: DataFrame) -> DataFrame:
    """``name`` and ``label`` (1 for software) of products with a category; the more frequent one counts."""
    label = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.lower("category")) - 1
    return products.select("name", label.alias("label")).where("label >= 0").groupBy("name").agg(
        F.round(F.avg("label")).alias("label"))


def infer_categories(names: DataFrame, products: DataFrame, name_vectors: DataFrame) -> DataFrame:
    """``name`` and ``category`` of every distinct name; NULL and empty names are left out.

    The category is NULL for names without a usable vector, and where the other parts hold no
    product to learn from.
    """
    vectors = name_vectors.where(is_usable_vector("embedding")).select(
        F.col("text").alias("name"), array_to_vector("embedding").alias("features"))
    distinct = names.select("name").where("name <> ''").distinct()
    known = cut_lineage(distinct.join(vectors, "name", "left").join(known_categories(products), "name", "left").select(
        "name", "label", part_of(F.col("name")).alias("part"), "features"))
    taught = known.where("label IS NOT NULL AND features IS NOT NULL").cache()
    counts = {row.part: row["count"] for row in taught.groupBy("part").count().collect()}  # one row for each part
    learner = LogisticRegression(regParam=1e-3, maxIter=30, standardization=False)
    inferred = [known.where("features IS NULL").select("name", F.lit(None).cast("string").alias("category"))]
    for part in range(PARTS):
        asked = known.where((F.col("part") == part) & F.col("features").isNotNull())
        if sum(n for other, n in counts.items() if other != part):
            model = learner.fit(taught.where(F.col("part") != part))
            category = F.when(F.col("prediction") == 1, CATEGORIES[1]).otherwise(CATEGORIES[0])
            inferred.append(model.transform(asked).select("name", category.alias("category")))
        else:
            inferred.append(asked.select("name", F.lit(None).cast("string").alias("category")))
    taught.unpersist()
    return reduce(DataFrame.unionByName, inferred)


def infer_item_categories(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requested item and each product is hardware or software, by its name."""
    t = Tables(spark, root)
    products = t.get("products", "name", "category")
    names = products.select("name").unionByName(PR.bid_line_items(spark, root).select("name"))
    return infer_categories(names, products, t.name_vectors)
