"""Selecting the headers an extract run works on, and the gates applied to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators.common import exact_eq, exact_in

TERMINAL = ["Paid", "Manual"]
PROFILE_REPROCESS = "reprocess"
PROFILE_OPEN_ONLY = "open_only"


def run_matches(col: str, run: str | None):
    """Run filter: a NULL ``run`` matches every non-NULL run id; a NULL run id never matches."""
    c = F.col(col)
    return c.isNotNull() if run is None else F.coalesce(c == F.lit(run), F.lit(False))


def header_run_scan(headers: DataFrame, region: str, run: str | None) -> DataFrame:
    """Headers of one region (exact text) and run; repeats are kept."""
    return headers.where(exact_eq(F.col("region"), region) & run_matches("oic_instance_id", run))


def ledger_state(ledger: DataFrame) -> DataFrame:
    return ledger.select("invoice_id", F.col("sent_status").alias("ledger_status"), F.lit(True).alias("in_ledger"))


def pending_reprocess(headers: DataFrame, ledger: DataFrame, region: str, run: str | None) -> DataFrame:
    """Distinct in-scope header rows with the status they are processed under.

    The terminal-status test belongs to the join condition, so Paid and Manual
    invoices come back with a NULL prior status and are processed again.
    """
    scoped = header_run_scan(headers, region, run).distinct()
    joined = scoped.join(ledger_state(ledger), "invoice_id", "left")
    prior = F.when(exact_in(F.col("ledger_status"), TERMINAL), F.lit(None).cast("string")) \
        .otherwise(F.col("ledger_status"))
    return (joined.withColumn("prior_status", prior)
            .withColumn("in_ledger", F.coalesce(F.col("in_ledger"), F.lit(False))))


def pending_open_only(headers: DataFrame, ledger: DataFrame, region: str, run: str | None) -> DataFrame:
    """Earlier profile: terminal invoices drop out; other runs' headers return while their status is NULL."""
    scoped = headers.where(exact_eq(F.col("region"), region)).distinct()
    joined = scoped.join(ledger_state(ledger), "invoice_id", "left")
    this_run = run_matches("oic_instance_id", run)
    keep = ~exact_in(F.col("ledger_status"), TERMINAL) & (this_run | F.col("ledger_status").isNull())
    return (joined.where(keep).withColumn("prior_status", F.col("ledger_status"))
            .withColumn("in_ledger", F.coalesce(F.col("in_ledger"), F.lit(False))))


def pending(headers: DataFrame, ledger: DataFrame, region: str, run: str | None,
            profile: str = PROFILE_REPROCESS) -> DataFrame:
    if profile == PROFILE_OPEN_ONLY:
        return pending_open_only(headers, ledger, region, run)
    return pending_reprocess(headers, ledger, region, run)


def invoice_count(headers: DataFrame, region: str, run: str | None) -> DataFrame:
    """Number of distinct invoices of a region and run (ledger status does not matter)."""
    return header_run_scan(headers, region, run).agg(
        F.count_distinct("invoice_id").cast("long").alias("invoice_count"))


def pending_counts_all(headers: DataFrame) -> DataFrame:
    """Invoice and header-row counts for every (region, run) at once."""
    return (headers.where(F.col("region").isNotNull() & F.col("oic_instance_id").isNotNull())
            .groupBy("region", "oic_instance_id")
            .agg(F.count_distinct("invoice_id").cast("long").alias("invoice_count"),
                 F.count(F.lit(1)).cast("long").alias("header_rows")))


def invoice_page(pending_rows: DataFrame, offset: int, limit: int) -> DataFrame:
    """One page in invoice id order; ties are broken by the returned columns for a stable page."""
    cols = ["invoice_id", "invoice_number", "payment", "prior_status"]
    ordered = pending_rows.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return ordered.offset(offset).limit(limit)


def disposition(pending_rows: DataFrame) -> DataFrame:
    """Gate outcome of each pending row, in the order the run applies the gates."""
    pay, prior = F.col("payment"), F.col("prior_status")
    d = (F.when(exact_eq(pay, "N") & exact_eq(prior, "Error"), F.lit("skip_error"))
         .when(F.coalesce(F.col("dealer_invoice_amt") < 0, F.lit(False)), F.lit("credit_note"))
         .when(exact_eq(pay, "N") & exact_eq(prior, "Sent"), F.lit("skip_sent"))
         .otherwise(F.lit("continue")))
    return pending_rows.withColumn("disposition", d)


def credit_notes(pending_rows: DataFrame) -> DataFrame:
    """Pending credit notes (negative dealer amount) routed to Manual with the fixed message."""
    d = disposition(pending_rows).where(F.col("disposition") == "credit_note")
    return d.select("invoice_id", F.lit("Manual").alias("sent_status"), F.lit("Y").alias("error_flag"),
                    F.lit(schemas.MSG_CREDIT_NOTE).alias("error_desc"))


def vin_ok(vin_col: str = "vin"):
    """A VIN passes when NULL or exactly 17 ASCII letters, digits or spaces."""
    return F.col(vin_col).isNull() | F.col(vin_col).rlike(r"\A[A-Za-z0-9 ]{17}\z")


def vin_message(number_col: str = "invoice_number"):
    head, tail = schemas.MSG_VIN.split("{n}")
    return F.concat(F.lit(head), F.coalesce(F.col(number_col), F.lit("")), F.lit(tail))


def vin_format_check(headers: DataFrame) -> DataFrame:
    bad = headers.where(~vin_ok()).select("invoice_id", "invoice_number", "vin").distinct()
    return bad.withColumn("error_desc", vin_message())


LINE_WORK_STATUSES = ["N", "Error"]


def allows_line_work(prior_col: str = "prior_status"):
    """Prior statuses whose invoices get line validation, sums and encoding."""
    return F.col(prior_col).isNull() | exact_in(F.col(prior_col), LINE_WORK_STATUSES)


def attach_lines(pending_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct lines of pending invoices on invoice id and the header's own run id."""
    keys = (pending_rows.where(allows_line_work() & F.col("oic_instance_id").isNotNull())
            .select("invoice_id", "oic_instance_id").distinct())
    return lines.select(*schemas.LINE_KEY_COLS).join(keys, ["invoice_id", "oic_instance_id"], "left_semi").distinct()


def orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose invoice has no header in any run, summed per (invoice, run)."""
    per_group = lines.groupBy("invoice_id", "oic_instance_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_rows"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).cast(schemas.WIDE_MONEY).alias("total_amount"))
    return per_group.join(headers.select("invoice_id").distinct(), "invoice_id", "left_anti")


def late_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose run id no header of their invoice carries, per (invoice, header run, line run)."""
    per_group = lines.groupBy("invoice_id", F.col("oic_instance_id").alias("line_run")) \
        .agg(F.count(F.lit(1)).cast("long").alias("line_rows"))
    header_runs = headers.select("invoice_id", F.col("oic_instance_id").alias("header_run")).distinct()
    carried = header_runs.where(F.col("header_run").isNotNull())
    late = per_group.join(carried, (per_group.invoice_id == carried.invoice_id)
                          & (per_group.line_run == carried.header_run), "left_anti")
    return late.join(header_runs, "invoice_id").select("invoice_id", "header_run", "line_run", "line_rows")
