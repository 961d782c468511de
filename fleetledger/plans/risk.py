"""Learning from past ledger outcomes which invoices are likely to end in Error or Manual.

Each invoice is described by its header and line checks (see
:func:`fleetledger.plans.validation.invoice_signals`); ledger invoices with a
final status are the training set, labelled 1 for Error or Manual.  A logistic
regression (Spark ML, trained distributed) scores pending invoices so they can
be routed before the run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators import ledger as L
from fleetledger.operators.common import exact_in
from fleetledger.plans.validation import invoice_signals
from fleetledger.session import kept, scratch_path

FEATURES = ["vin_invalid", "credit_note", "pay_y", "pay_n", "pay_p", "pay_other", "log_lines",
            "company_failures", "conv_po_conflict", "header_conflict", "unknown_bucket", "no_lines",
            "area_missing", "po_missing"]
GOOD_OUTCOMES = ["Sent", "Paid"]
BAD_OUTCOMES = ["Error", "Manual"]


def features(signals: DataFrame) -> DataFrame:
    pay = F.col("payment")
    return signals.select(
        "invoice_id",
        *[F.col(c).cast("double").alias(c) for c in ["vin_invalid", "credit_note", "conv_po_conflict",
                                                      "header_conflict", "unknown_bucket", "no_lines",
                                                      "area_missing", "po_missing"]],
        F.when(pay == "Y", 1.0).otherwise(0.0).alias("pay_y"),
        F.when(pay == "N", 1.0).otherwise(0.0).alias("pay_n"),
        F.when(pay == "P", 1.0).otherwise(0.0).alias("pay_p"),
        F.when(~exact_in(pay, ["Y", "N", "P"]), 1.0).otherwise(0.0).alias("pay_other"),
        F.log1p(F.col("line_rows").cast("double")).alias("log_lines"),
        F.log1p(F.col("company_failures").cast("double")).alias("company_failures"))


def describe(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """The features of each invoice, written to a table: training passes over them many times."""
    return kept(features(invoice_signals(invoices, lines)), "invoice_features")


def outcomes(ledger: DataFrame) -> DataFrame:
    """Ledger invoices with a final status and their label."""
    return ledger.where(F.col("sent_status").isin(GOOD_OUTCOMES + BAD_OUTCOMES)).select(
        "invoice_id", F.when(exact_in(F.col("sent_status"), BAD_OUTCOMES), 1.0).otherwise(0.0).alias("label"))


def past_invoices(headers: DataFrame, labelled: DataFrame) -> DataFrame:
    """One header row of each invoice with an outcome."""
    return L.representative_headers(headers.join(labelled.select("invoice_id"), "invoice_id", "left_semi"))


def training_set(headers: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger invoices with a final status, their features and label."""
    labelled = outcomes(ledger)
    return describe(past_invoices(headers, labelled), lines).join(labelled, "invoice_id")


def train(training: DataFrame) -> PipelineModel:
    pipe = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    # A fitted model keeps its training summary and with it the session, which can't be sent to tasks; a stored one doesn't.
    path = scratch_path(training.sparkSession, "risk_model")
    pipe.fit(training).save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, described: DataFrame) -> DataFrame:
    """Risk of each invoice of :func:`describe`."""
    scored = model.transform(described)
    from pyspark.ml.functions import vector_to_array
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select("invoice_id", risk.alias("risk"), (risk >= 0.5).alias("likely_error"))
