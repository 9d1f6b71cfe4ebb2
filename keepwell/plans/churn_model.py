"""Churn classifier: learn from an earlier as-of moment which live holders left, score today's.

Training rows are the holders live (Active or Inactive) at ``train_as_of``
(default six months before the scoring moment), described by their features
at that moment; the label is whether they are Churned at the scoring moment.
The fitted pipeline (assembler, scaler, logistic regression; all distributed
MLlib stages) then scores every holder live at the scoring moment.

Features exclude the extract balance and the balance-derived low-balance days:
both are rebuilt from the balance at extract time, which would leak the future
into an earlier as-of moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.functions.exprs import as_of_literal, is_live
from keepwell.plans import build
from keepwell.sources.raw import RawTables
from keepwell.sources.store import stage

FEATURES = ["tenure_years", "has_investment", "has_credit_card",
            "num_txn_3m", "num_txn_6m", "num_txn_12m", "days_since_txn", "days_since_login",
            "complaint_count", "digital_banking_active", "last_branch_visit_days", "sig_txn_inactive", "sig_complaints", "sig_digital_inactive",
            "sig_low_nps", "avg_monthly_credits", "avg_monthly_debits"]
HORIZON_DAYS = 182


def model_inputs(df: DataFrame) -> DataFrame:
    """Numeric feature columns; a missing recommend score becomes a 0/1 indicator plus the mid value."""
    out = df.select("holder_id", "customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES],
                    F.coalesce(F.col("nps_score").cast("double"), F.lit(50.0)).alias("nps"),
                    F.col("nps_score").isNull().cast("double").alias("nps_missing"),
                    (F.col("days_since_txn") >= 9999).cast("double").alias("never_transacted"))
    return out


def training_set(spark: SparkSession, raw_dir: str, train_as_of, as_of) -> DataFrame:
    """Holders live at ``train_as_of`` with their features then and label = Churned at ``as_of``; a stored table, as fitting reads it often."""
    raw = RawTables(spark, raw_dir)
    t = as_of_literal(train_as_of)
    then = build.retention_frame(raw, t, daily=build.staged_daily(spark, raw, t)).filter(is_live())
    now = build.retention(spark, raw_dir, as_of).select(
        "holder_id", (F.col("customer_status") == "Churned").cast("double").alias("label"))
    return stage(spark, model_inputs(then).join(now, "holder_id"), "training")


def fit(train: DataFrame) -> PipelineModel:
    """Fit the scaling + logistic-regression pipeline on a training set with a ``label`` column."""
    cols = FEATURES + ["nps", "nps_missing", "never_transacted"]
    stages = [VectorAssembler(inputCols=cols, outputCol="raw_features", handleInvalid="keep"),
              StandardScaler(inputCol="raw_features", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                                 family="binomial")]
    return Pipeline(stages=stages).fit(train)


def churn_classifier(spark: SparkSession, raw_dir: str, as_of=None, train_as_of=None) -> DataFrame:
    """Each live holder's modelled chance of churning within the next six months."""
    a = as_of_literal(as_of)
    t = as_of_literal(train_as_of) if train_as_of else a - dt.timedelta(days=HORIZON_DAYS)
    model = fit(training_set(spark, raw_dir, t, a))
    live_now = build.retention(spark, raw_dir, a).filter(is_live())
    scored = model.transform(model_inputs(live_now))
    return (scored.select("holder_id", "customer_id",
                          vector_to_array("probability")[1].alias("churn_probability"))
            .join(live_now.select("holder_id", "risk_level"), "holder_id")
            .orderBy(F.col("churn_probability").desc(), "holder_id"))


def churn_model_evaluation(spark: SparkSession, raw_dir: str, as_of=None) -> DataFrame:
    """Out-of-time check of the churn model: one row of held-out quality figures.

    The model is trained at ``as_of`` - 364 days on labels observed at
    ``as_of`` - 182 days, then scores the holders live at ``as_of`` - 182 days,
    whose labels at ``as_of`` it never saw.  AUC comes from MLlib's evaluator;
    the top-decile lift uses an approximate 90th-percentile score cut-off
    (distributed quantile sketch), not a global sort.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    a = as_of_literal(as_of)
    mid = a - dt.timedelta(days=HORIZON_DAYS)
    start = a - dt.timedelta(days=2 * HORIZON_DAYS)
    model = fit(training_set(spark, raw_dir, start, mid))
    test = training_set(spark, raw_dir, mid, a)
    scored = stage(spark, model.transform(test).select("label", vector_to_array("probability")[1].alias("p")), "scored")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p", metricName="areaUnderROC").evaluate(scored)
    cut = scored.approxQuantile("p", [0.9], 0.001)[0]
    return scored.agg(
        F.lit(start.isoformat(sep=" ")).alias("train_as_of"),
        F.lit(mid.isoformat(sep=" ")).alias("test_as_of"),
        F.count(F.lit(1)).alias("test_holders"),
        F.avg("label").alias("churn_rate"),
        F.lit(float(auc)).alias("auc"),
        (F.avg(F.when(F.col("p") >= F.lit(cut), F.col("label"))) / F.avg("label")).alias("top_decile_lift"),
    )
