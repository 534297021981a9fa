from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quotematch.plans import source_type_model as S


def test_held_out_accuracy_and_saved_model(spark, sf001, scratch):
    docs = S.labelled_features(spark, sf001).persist()
    model = S.fit_source_type_model(docs, scratch + "/model")
    predicted = S.predict_source_type(model, docs)
    accuracy = S.holdout_accuracy(predicted, docs.select("message_id", "label")).first()
    assert accuracy.n > 0 and accuracy.accuracy >= 0.95
    reloaded = S.predict_source_type(PipelineModel.load(scratch + "/model"), docs)
    a = {r.message_id: r.predicted for r in predicted.collect()}
    b = {r.message_id: r.predicted for r in reloaded.collect()}
    assert a == b
    assert docs.where(F.col("label").isNull()).count() == predicted.where(~F.col("labelled")).count()
