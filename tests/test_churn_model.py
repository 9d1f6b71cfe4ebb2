"""The churn model ranks held-out holders better than chance."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from keepwell.plans import churn_model
from keepwell.functions.exprs import as_of_literal


def test_held_out_auc(spark, data_root):
    src = f"{data_root}/sf0.1"
    a = as_of_literal(None)
    data = churn_model.training_set(spark, src, a - dt.timedelta(days=churn_model.HORIZON_DAYS), a)
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = churn_model.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    assert auc > 0.7


def test_scores_every_live_holder(spark, sf01):
    from keepwell.plans import build
    from pyspark.sql import functions as F
    scored = churn_model.churn_classifier(spark, sf01)
    live = build.retention(spark, sf01).filter(F.col("customer_status").isin("Active", "Inactive")).count()
    assert scored.count() == live
    assert scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_out_of_time_evaluation(spark, data_root):
    row = churn_model.churn_model_evaluation(spark, f"{data_root}/sf0.1").first()
    assert row.test_holders > 0 and 0 < row.churn_rate < 1
    assert row.auc > 0.7 and row.top_decile_lift > 1.5
