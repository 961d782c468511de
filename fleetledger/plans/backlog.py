"""Reprocess a run's backlog: find the queued invoices, extract them again and report what became of each.

A queue row names an invoice by its number, and where it is known by VIN and region.  The staged header rows
that agree in all the texts a queue row states are its invoices; one number may stand for several, as vendors
number their invoices independently.  Each invoice goes through the extract under its latest staged run,
paid and manually handled ones included.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.plans.invoice_extract import run_extract
from fleetledger.session import ensure_checkpointing

QUEUE_COLUMNS = ["invoice_number", "vin", "region"]


class BacklogResult(NamedTuple):
    report: DataFrame  # one row per distinct queue row and invoice found for it
    ledger: DataFrame  # the next ledger, every row


def queued_invoices(backlog: DataFrame, run: str) -> DataFrame:
    """Distinct queue rows of ``run`` with the number of their copies; empty text is NULL."""
    rows = backlog.where(F.col("oic_instance_id") == F.lit(run))
    return rows.groupBy(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in QUEUE_COLUMNS]).agg(F.count(F.lit(1)).alias("queued_rows"))


def find_invoices(queue: DataFrame, headers: DataFrame) -> DataFrame:
    """Invoices of each queue row: its columns, ``invoice_id``, and the latest ``run`` with its region ``run_region``.

    A header row is looked up under each combination of VIN and region that a queue row may leave open.  So the
    join compares whole keys and yields matches only, also for a number that very many invoices share.
    """
    staged = (headers.where(F.col("region").isNotNull() & F.col("oic_instance_id").isNotNull())
              .join(queue.select("invoice_number").distinct(), "invoice_number", "left_semi")
              .groupBy("invoice_id", *QUEUE_COLUMNS).agg(F.max("oic_instance_id").alias("run")))

    def key(vin: Column, region: Column) -> Column:
        return F.struct(vin.alias("vin"), region.alias("region"))

    vin, region, unknown = F.col("vin"), F.col("region"), F.lit(None).cast("string")
    keys = F.array_distinct(F.array(key(vin, region), key(unknown, region), key(vin, unknown), key(unknown, unknown)))
    staged = staged.select("invoice_id", F.col("invoice_number").alias("__number"), "run", F.col("region").alias("run_region"),
                           F.explode(keys).alias("__key"))
    same = ((queue["invoice_number"] == staged["__number"]) & queue["vin"].eqNullSafe(staged["__key.vin"])
            & queue["region"].eqNullSafe(staged["__key.region"]))
    latest = F.max(F.struct("run", "run_region"))
    return queue.join(staged, same).groupBy(*QUEUE_COLUMNS, "invoice_id").agg(latest.alias("__l")).select(
        *QUEUE_COLUMNS, "invoice_id", "__l.run", "__l.run_region")


def reprocess_backlog(backlog: DataFrame, headers: DataFrame, lines: DataFrame, ledger: DataFrame, run: str, run_ts: Column) -> BacklogResult:
    """Extract the invoices queued in ``run`` again.

    The report's ``outcome`` is that of the extract (``valid``, ``credit_note``, ``bad_vin``, ``line_error``, ``skipped``),
    ``rejected`` for an invoice whose header doesn't fit the ledger, or ``not_staged`` for a queue row without an
    invoice.  ``old_status`` and ``new_status`` are the ledger's before and after.
    """
    ensure_checkpointing(headers.sparkSession, local_default=True)
    queue = queued_invoices(backlog, run).checkpoint(eager=True)
    found = find_invoices(queue, headers).checkpoint(eager=True)
    # Queue rows may find an invoice under different regions: it is extracted once, under the latest run.
    scope = found.groupBy("invoice_id").agg(F.max(F.struct("run", "run_region")).alias("__l")).select(
        "invoice_id", F.col("__l.run_region").alias("region"), "__l.run")
    result = run_extract(headers, lines, ledger, None, None, run_ts, scope=scope)

    before = ledger.join(scope, "invoice_id", "left_semi").select("invoice_id", F.col("sent_status").alias("old_status"))
    after = result.processed.select("invoice_id", "outcome", F.col("sent_status").alias("new_status"), "error_desc")
    outcomes = scope.select("invoice_id", F.col("run").alias("extracted_run")).join(before, "invoice_id", "left").join(after, "invoice_id", "left")
    outcomes = outcomes.withColumn("outcome", F.coalesce("outcome", F.lit("rejected")))
    matched = found.select(*[F.col(c).alias(f"__{c}") for c in QUEUE_COLUMNS], "invoice_id").join(outcomes, "invoice_id")
    same = F.lit(True)
    for c in QUEUE_COLUMNS:
        same = same & queue[c].eqNullSafe(matched[f"__{c}"])
    report = queue.join(matched, same, "left").select(
        *QUEUE_COLUMNS, "queued_rows", "invoice_id", "extracted_run", F.coalesce("outcome", F.lit("not_staged")).alias("outcome"),
        "old_status", "new_status", "error_desc")
    return BacklogResult(report, result.ledger)
