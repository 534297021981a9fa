"""Learning to route mail: SEWP-format requests versus free-form requests.

Mail from mailboxes without a configured source type cannot be routed by the
mailbox directory.  This job learns the difference from mail whose mailbox is
configured, using only what the message itself says: its Subject and From
headers, its consolidated text and its attachments.  Features are computed as
column expressions (subject form, sender, item-file attachment, wanted-items
list, label lines, ...) and a Spark ML random forest is trained and applied as
distributed jobs.

Labels: for messages whose mailbox has a source type that is non-empty after
trimming, 'sewp' when it is SEWP (trimmed, upper-cased), else 'llm'.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotematch.plans import mail as PM


def label_of(source_type: Column) -> Column:
    trimmed = F.upper(F.trim(source_type))
    return F.when(source_type.isNull() | (trimmed == ""), F.lit(None).cast("double")).when(
        trimmed == "SEWP", F.lit(1.0)
    ).otherwise(F.lit(0.0))


FEATURES = [
    "rfq_subject", "portal_sender", "item_file", "item_named_attachment", "attachments", "bullets",
    "wanted_list", "reply_label_exact", "reply_label_other", "reply_lines", "request_id_line",
    "quoted_reply", "from_html", "log_length", "subject_reply", "subject_quote",
]


def message_features(view: DataFrame, *carried: Column) -> DataFrame:
    """Numeric features of each message from its headers, text and attachments only,
    and the ``carried`` columns.

    ``view`` is a ``plans.mail.message_view`` (subject, email_from, text,
    attachments, item_file, from_html).  Nothing about the mailbox or the
    landing path is used.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    subject = F.coalesce(F.col("subject"), F.lit(""))
    names = F.transform(F.coalesce(F.col("attachments"), F.array()), lambda a: F.lower(a["filename"]))
    def flag(c: Column) -> Column:
        return c.cast("double")

    return view.select(
        "message_id",
        flag(subject.rlike(r"^RFQ [0-9]+ -")).alias("rfq_subject"),
        flag(F.lower(F.coalesce(F.col("email_from"), F.lit(""))).contains("portal")).alias("portal_sender"),
        flag(F.col("item_file").isNotNull()).alias("item_file"),
        flag(F.exists(names, lambda n: n.contains("line"))).alias("item_named_attachment"),
        F.size(names).cast("double").alias("attachments"),
        flag(text.rlike(r"(?m)^- ")).alias("bullets"),
        flag(F.lower(text).contains("need quotes")).alias("wanted_list"),
        flag(text.contains("Reply by Date :")).alias("reply_label_exact"),
        flag(text.rlike(r"Reply [Bb]y Date(?! :)")).alias("reply_label_other"),
        F.size(F.regexp_extract_all(text, F.lit(r"(?i)reply by date"), 0)).cast("double").alias("reply_lines"),
        flag(text.contains("Request ID#")).alias("request_id_line"),
        flag(text.rlike(r"(?m)^> ")).alias("quoted_reply"),
        flag(F.coalesce(F.col("from_html"), F.lit(False))).alias("from_html"),
        F.log1p(F.length(text).cast("double")).alias("log_length"),
        flag(subject.startswith("RE:")).alias("subject_reply"),
        flag(F.lower(subject).contains("quote")).alias("subject_quote"),
        *carried,
    )


def pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=11)
    return Pipeline(stages=[assemble, forest])


def held_out(message_id: Column) -> Column:
    """Messages kept out of training: the MD5 of the key starts with 0 to 3."""
    return F.substring(F.md5(message_id), 1, 1).isin("0", "1", "2", "3")


def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Features and label (NULL when the mailbox gives none) of every message key."""
    return message_features(PM.keyed_view(spark, root), label_of(F.col("source_type")).alias("label"))


def fit_source_type_model(docs: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Train on labelled messages outside the held-out share; save when a path is given."""
    train = docs.where(F.col("label").isNotNull() & ~held_out(F.col("message_id")))
    model = pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_source_type(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """message_id, predicted ('sewp' or 'llm') and labelled for scored messages."""
    scored = model.transform(docs)
    return scored.select(
        "message_id",
        F.when(F.col("prediction") == 1.0, F.lit("sewp")).otherwise(F.lit("llm")).alias("predicted"),
        F.col("label").isNotNull().alias("labelled"),
    )


def detect_source_type(spark: SparkSession, root: str) -> DataFrame:
    """Predicted extractor ('sewp' or 'llm') for every message key's first arrival.

    Trained on labelled messages outside the held-out share; ``labelled`` says
    whether the message's mailbox gave it a label.  A saved model
    (``fit_source_type_model`` with a path, ``PipelineModel.load``) routes new
    mail with ``predict_source_type`` without retraining.
    """
    # Features are small numeric rows; keep them for the fitting passes and scoring.
    docs = labelled_features(spark, root).persist()
    return predict_source_type(fit_source_type_model(docs), docs)


def holdout_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Accuracy on held-out labelled messages: predictions joined to (message_id, label)."""
    joined = predictions.join(labels, "message_id").where(held_out(F.col("message_id")) & F.col("label").isNotNull())
    truth = F.when(F.col("label") == 1.0, F.lit("sewp")).otherwise(F.lit("llm"))
    return joined.agg(F.avg((F.col("predicted") == truth).cast("double")).alias("accuracy"), F.count("*").alias("n"))
