"""Every validation outcome of pending invoices side by side, and features for the risk model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators import ledger as L
from fleetledger.operators import lines as LN
from fleetledger.operators import selection as S


def invoice_signals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Per invoice (one header row each): header checks and the checks of its own run's lines.

    ``invoices`` needs ``invoice_id``, ``oic_instance_id``, ``payment``, ``vin``
    and ``dealer_invoice_amt``.
    """
    keys = invoices.select("invoice_id", "oic_instance_id").distinct()
    own = lines.join(keys, ["invoice_id", "oic_instance_id"], "left_semi")
    per = LN.line_summary(LN.annotate_lines(own)).drop("last_conflict")
    j = invoices.join(per, ["invoice_id", "oic_instance_id"], "left")
    no_lines = F.coalesce(F.col("line_rows"), F.lit(0)) == 0
    po = L.strip_po_prefix(F.col("conv_po"), F.col("source_code"))
    return j.select(
        "invoice_id", "oic_instance_id", "payment",
        (~S.vin_ok()).alias("vin_invalid"),
        F.coalesce(F.col("dealer_invoice_amt") < 0, F.lit(False)).alias("credit_note"),
        F.coalesce(F.col("line_rows"), F.lit(0)).cast("long").alias("line_rows"),
        F.coalesce(F.col("company_failures"), F.lit(0)).cast("long").alias("company_failures"),
        F.coalesce(F.col("conv_po_conflict"), F.lit(False)).alias("conv_po_conflict"),
        F.coalesce(F.col("header_conflict"), F.lit(False)).alias("header_conflict"),
        F.coalesce(F.col("unknown_tag"), F.lit(False)).alias("unknown_bucket"),
        no_lines.alias("no_lines"),
        (~no_lines & (F.col("area").isNull() | (F.col("area") == schemas.DEFAULT_AREA))).alias("area_missing"),
        (~no_lines & (po.isNull() | po.startswith("0000"))).alias("po_missing"))


def validation_report(headers: DataFrame, lines: DataFrame, ledger: DataFrame, region: str, run: str) -> DataFrame:
    """One row per pending invoice of the run with all outcomes and the disposition the run would take."""
    pend = L.representative_headers(S.pending_reprocess(headers, ledger, region, run)
                                    .drop("ledger_status"))
    d = S.disposition(pend).select("invoice_id", "prior_status", "disposition")
    sig = invoice_signals(pend, lines)
    return d.join(sig, "invoice_id")
