"""Arrears prediction for loan instalments.

Instalments that are already settled or in arrears are the training
examples (label: status ARREARS); every PENDING instalment is scored. The
features describe the loan, the instalment's place in it, the loan's arrears
history before that instalment, and the borrower's recent behaviour on
cards (overdue fees, rejected payments) and accounts (balance). Everything
is built with DataFrame joins and windows and the model is Spark MLlib's
logistic regression, so training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardbank.sources.tables import Tables, table_job

NUMERIC_FEATURES = ["principal_f", "annual_rate_f", "term_months", "progress", "amount_f",
                    "prior_arrears", "prior_arrears_share", "balance_total_f", "overdue_fees",
                    "rejected_payments", "days_from_disbursement"]


def instalment_rows(t: Tables) -> DataFrame:
    """One row per loan instalment with the loan's columns."""
    return t.loans.select("loan_id", "account_id", "loan_type", "principal", "annual_rate",
                          "term_months", "disbursed_on",
                          F.explode("instalments").alias("i")) \
        .select("loan_id", "account_id", "loan_type", "principal", "annual_rate", "term_months",
                "disbursed_on", F.col("i.n").alias("n"), F.col("i.due_on").alias("due_on"),
                F.col("i.amount").alias("amount"), F.col("i.status").alias("status"))


def borrower_features(t: Tables) -> DataFrame:
    """Per customer: total balance, overdue fees and rejected payments on their cards."""
    bal = t.accounts.groupBy("customer_id").agg(F.sum("balance").cast("double")
                                                .alias("balance_total_f"))
    holder = t.cards.select("card_id", "customer_id")
    od = t.fees.filter(F.col("status") == "OVERDUE").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n")).join(holder, "card_id").groupBy("customer_id").agg(
        F.sum("n").alias("overdue_fees"))
    rej = t.payments.filter(F.col("status") == "REJECTED").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n")).join(holder, "card_id").groupBy("customer_id").agg(
        F.sum("n").alias("rejected_payments"))
    return bal.join(od, "customer_id", "full").join(rej, "customer_id", "full")


@table_job
def instalment_features(t: Tables) -> DataFrame:
    """Feature rows for every instalment of a loan on a known account."""
    rows = instalment_rows(t)
    w = Window.partitionBy("loan_id").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("prior_arrears", F.coalesce(
        F.sum((F.col("status") == "ARREARS").cast("int")).over(w), F.lit(0))) \
        .withColumn("prior_count", F.coalesce(F.count(F.lit(1)).over(w), F.lit(0)))
    feats = rows.join(t.accounts.select("account_id", "customer_id"), "account_id") \
        .join(borrower_features(t), "customer_id", "left")
    return feats.select(
        "loan_id", "n", "customer_id", "loan_type", "due_on", "status",
        F.col("principal").cast("double").alias("principal_f"),
        F.col("annual_rate").cast("double").alias("annual_rate_f"),
        F.col("term_months").cast("double").alias("term_months"),
        (F.col("n") / F.col("term_months")).cast("double").alias("progress"),
        F.col("amount").cast("double").alias("amount_f"),
        F.col("prior_arrears").cast("double").alias("prior_arrears"),
        F.coalesce(F.col("prior_arrears") / F.when(F.col("prior_count") > 0, F.col("prior_count")),
                   F.lit(0.0)).cast("double").alias("prior_arrears_share"),
        F.coalesce("balance_total_f", F.lit(0.0)).alias("balance_total_f"),
        F.coalesce("overdue_fees", F.lit(0)).cast("double").alias("overdue_fees"),
        F.coalesce("rejected_payments", F.lit(0)).cast("double").alias("rejected_payments"),
        F.coalesce(F.datediff("due_on", "disbursed_on"), F.lit(0)).cast("double")
        .alias("days_from_disbursement"),
        (F.col("status") == "ARREARS").cast("double").alias("label"))


def arrears_pipeline() -> Pipeline:
    idx = StringIndexer(inputCol="loan_type", outputCol="loan_type_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["loan_type_idx"], outputCols=["loan_type_vec"])
    vec = VectorAssembler(inputCols=NUMERIC_FEATURES + ["loan_type_vec"], outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, scale, lr])


def training_rows(features: DataFrame) -> DataFrame:
    """Instalments with a known outcome (anything but PENDING)."""
    return features.filter(F.col("status").isNotNull() & (F.col("status") != "PENDING"))


def held_out(features: DataFrame, fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Split by loan, so no loan is in both parts: (train, test)."""
    bucket = F.abs(F.xxhash64("loan_id")) % 1000 < int(fraction * 1000)
    return features.filter(~bucket), features.filter(bucket)


def fit_arrears_model(features: DataFrame) -> PipelineModel:
    return arrears_pipeline().fit(training_rows(features))


def held_out_auc(features: DataFrame) -> float:
    """Area under the ROC curve on loans held out of training."""
    train, test = held_out(training_rows(features))
    model = arrears_pipeline().fit(train)
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return ev.evaluate(model.transform(test))


@table_job
def arrears_prediction(t: Tables, threshold: float = 0.5) -> DataFrame:
    """Probability of arrears for every PENDING instalment, from a model fit on past ones."""
    feats = instalment_features(t).cache()
    model = fit_arrears_model(feats)
    scored = model.transform(feats.filter(F.col("status") == "PENDING"))
    p = vector_to_array("probability")[1]
    return scored.select("loan_id", "n", "customer_id", "due_on",
                         F.round(p, 6).alias("arrears_probability"),
                         (p >= threshold).alias("predicted_arrears"))
