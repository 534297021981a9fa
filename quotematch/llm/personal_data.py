"""Personal data in texts: patterns, and boosted trees for what patterns alone can't decide.

E-mail addresses, IP addresses, card numbers and international phone numbers have a strict
form and are found by pattern and check.  Looser patterns propose more spans, which may
overlap: local phone numbers, identity numbers and addresses with the "@" written out.  Many
of these are order numbers, dates or prices, so gradient-boosted trees judge each one by its
form and by the words before it.  Only spans above a threshold set on held-out examples count.

Everything here is DataFrame functions and Spark ML; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotematch.llm.documents import read_documents, spans_text, text_or_empty

# Patterns of strict kinds, in the order in which they are reported.  Possessive repeats and
# the checks before a match keep the time in proportion to the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "identity_number": r"(?<![0-9.-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9])",
    "written_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+\x20?[(\[]?\bat\b[)\]]?\x20?[a-z0-9-]{1,64}+\x20?[(\[]?\bdot\b[)\]]?\x20?[a-z]{2,10}",
}
KINDS = (*STRICT, *PROPOSED)
# Characters before a span that the trees see, earlier matches of its kind left out.
CONTEXT = 24
PERSONAL_WORDS = r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|reach|mail|write|ssn|social|security|passport|identity|born|patient)\b"
OTHER_WORDS = r"(?i)\b(?:order|invoice|item|part|model|version|ref|number of|total|price|page|meet|look|tracking|serial|isbn)\b"
# A match: its number among those of its kind, the characters since the previous one, itself, and the text before it.
MATCH = "struct<kind:string,number:int,gap:int,hit:string,near:string>"
# Made-up contexts from which labelled examples are composed.
PERSONAL_CONTEXTS = ("call me at ", "phone: ", "tel ", "my mobile is ", "contact ", "ssn ", "social security no. ",
                     "write to ", "mail me: ", "reach us on ", "patient id ", "", "and ")
OTHER_CONTEXTS = ("order ", "invoice no. ", "part ", "item ", "version ", "tracking ", "total ", "serial ", "ref. ",
                  "isbn ", "we meet ", "look ", "page ", "", "and ")
EXAMPLES = 4_000
LEAST_PRECISION = 0.95


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern``, from left to right, as an array of ``MATCH``."""
    found = F.arrays_zip(*(
        F.regexp_extract_all(text, F.lit(rf"\G((?s:.)*?)({pattern})"), F.lit(group)).alias(name)
        for group, name in ((1, "gap"), (2, "hit"))))
    numbered = F.transform(found, lambda match, number: F.struct(
        F.lit(kind).alias("kind"), number.alias("number"), F.char_length(match["gap"]).alias("gap"), match["hit"].alias("hit"),
        F.right(match["gap"], F.lit(CONTEXT)).alias("near")).cast(MATCH))
    return F.when(text.rlike(pattern), numbered).otherwise(F.array().cast(f"array<{MATCH}>"))


def placed(found: DataFrame) -> DataFrame:
    """Replace ``gap``, ``number`` and ``near`` of matches by ``start``, ``end`` and ``before``.

    A match without announcing words since the previous one, as in a list of numbers, also has
    the last such words as its context if they are near enough.  Running sums over a text's
    matches keep the time in proportion to their number.
    """
    so_far = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    announces = F.col("near").rlike(PERSONAL_WORDS) | F.col("near").rlike(OTHER_WORDS)
    sums = found.repartition("row").select(
        "*", F.sum(F.col("gap") + F.char_length("hit")).over(so_far).cast("int").alias("end"), F.sum("gap").over(so_far).alias("gaps"))
    told = sums.withColumn("told", F.last(F.when(announces, F.struct("near", "gaps")), ignorenulls=True).over(so_far))
    room = F.greatest(F.lit(0), CONTEXT - (F.col("gaps") - F.col("told.gaps"))).cast("int")
    earlier = F.when(~announces, F.right(F.col("told.near"), room))
    return told.select("row", "doc_id", "kind", (F.col("end") - F.char_length("hit")).alias("start"), "end", "hit",
                       F.concat(F.coalesce(earlier, F.lit("")), "near").alias("before"))


def passes() -> Column:
    """Whether a match of a strict pattern passes the check of its kind."""
    kind, hit, digits = F.col("kind"), F.col("hit"), F.regexp_replace("hit", "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", hit.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.char_length(digits).between(9, 15))
        .otherwise(F.lit(True))
    )


def with_features(spans: DataFrame) -> DataFrame:
    """Add the trees' feature vector for ``kind``, ``hit`` and ``before``."""
    hit, before = F.coalesce("hit", F.lit("")), F.coalesce("before", F.lit(""))
    numbers = [
        *(F.coalesce(F.col("kind") == kind, F.lit(False)) for kind in PROPOSED),
        F.char_length(hit), F.char_length(F.regexp_replace(hit, "[^0-9]", "")), hit.contains("("), hit.contains("."),
        hit.contains("["), hit.rlike("^0|[^0-9]0[^0-9]"), before.rlike(PERSONAL_WORDS), before.rlike(OTHER_WORDS),
        before.rlike(r"[:#]\s*$"), before.rlike(r"[$€£#]\s*$"),
    ]
    names = [f"_f{i}" for i in range(len(numbers))]
    wide = spans.select("*", *(n.cast("double").alias(name) for n, name in zip(numbers, names, strict=True)))
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def example_spans(spark: SparkSession) -> DataFrame:
    """Made-up spans in personal and other contexts, with ``label`` 1 and 0."""
    digits = F.lpad(F.pmod(F.xxhash64("id"), F.lit(10**10)).cast("string"), 10, "1")
    separator = F.element_at(F.array(*map(F.lit, " .-")), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) + 1).cast("int"))
    label = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2))

    def pick(values: tuple[str, ...]) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(len(values))) + 1).cast("int"))

    def groups(*cuts: tuple[int, int]) -> Column:
        return F.concat_ws("-", *(F.substring(digits, i, n) for i, n in cuts))

    kind = F.element_at(F.array(*map(F.lit, PROPOSED)), (F.pmod("id", F.lit(len(PROPOSED))) + 1).cast("int"))
    return spark.range(EXAMPLES, numPartitions=1).select(
        "id", label.cast("double").alias("label"), kind.alias("kind"),
        F.when(kind == "local_phone", F.regexp_replace(groups((1, 3), (4, 3), (7, 4)), F.lit("-"), separator))
        .when(kind == "identity_number", groups((1, 3), (4, 2), (6, 4)))
        .when(label == 1, F.concat(F.lit("ann.lee"), F.substring(digits, 1, 2), F.lit(" [at] mail [dot] com")))
        .otherwise(F.lit("look at the dot here")).alias("hit"),
        F.when(label == 1, pick(PERSONAL_CONTEXTS)).otherwise(pick(OTHER_CONTEXTS)).alias("before"))


_trained: dict[str, tuple[GBTClassificationModel, float]] = {}


def span_model(spark: SparkSession) -> tuple[GBTClassificationModel, float]:
    """The trees and the lowest threshold that is precise enough on held-out examples.

    Training data does not depend on the documents, so a session trains once.
    """
    session = spark.sparkContext.applicationId
    if session not in _trained:
        examples = with_features(example_spans(spark)).select("id", "label", "features").cache()
        model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(examples.where("id % 4 > 0"))
        held_out = [(row.chance, row.label) for row in model.transform(examples.where("id % 4 = 0"))
                    .select(vector_to_array("probability")[1].alias("chance"), "label").collect()]
        examples.unpersist()
        precise = [t for t in sorted({chance for chance, _ in held_out if chance >= 0.5})
                   if (above := [label for chance, label in held_out if chance >= t]) and sum(above) >= LEAST_PRECISION * len(above)]
        _trained[session] = model, min(precise, default=1.0)
    return _trained[session]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``personal_data``: an array of (kind, start, end) by kind, then start.

    Whole texts are searched; positions count characters.  Null and empty texts have no
    spans.  Every input row gives one row, repeated ids included.
    """
    model, threshold = span_model(docs.sparkSession)
    text, patterns = F.col("text"), STRICT | PROPOSED
    found = docs.select("doc_id", text_or_empty().alias("text"), F.monotonically_increasing_id().alias("row")).select(
        "row", "doc_id", F.explode_outer(F.concat(*(matches(text, kind, pattern) for kind, pattern in patterns.items()))).alias("match"))
    judged = model.transform(with_features(placed(found.select("row", "doc_id", "match.*"))))
    sure = F.when(F.col("kind").isin(*STRICT), passes()).otherwise(vector_to_array("probability")[1] >= threshold)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(sure, F.struct(order.alias("order"), "start", "end", "kind"))
    return judged.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans")).select(
        "doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("personal_data"))


def documents_with_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, root)).select(
        "doc_id",
        *map(count, STRICT),
        F.sha2(spans_text(F.filter("personal_data", lambda s: s["kind"].isin(*STRICT))), 256).alias("base_sha256"),
        spans_text("personal_data").alias("spans"),
    )
