"""Replaying extract runs over history, and paged extract runs that resume after a stop."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators import selection as S
from fleetledger.operators.sequence import running_total
from fleetledger.plans.invoice_extract import run_extract
from fleetledger.session import ensure_checkpointing
from fleetledger.sources import store


def run_occurrences(headers: DataFrame) -> DataFrame:
    """Each invoice's extract runs in run order: (invoice_id, region, run, step).

    ``step`` numbers an invoice's runs 1, 2, ... as a running count over
    (run, region) within the invoice, computed in bounded pieces so an invoice
    delivered in very many runs is still split across tasks.
    """
    occ = (headers.where(F.col("region").isNotNull() & F.col("oic_instance_id").isNotNull())
           .select("invoice_id", "region", F.col("oic_instance_id").alias("run")).distinct()
           .withColumns({"__k": F.struct("run", "region"), "__w": F.lit(1)}))
    return running_total(occ, ["invoice_id"], "__k", "__w", "step").drop("__k", "__w")


def replay_history(headers: DataFrame, lines: DataFrame, ledger: DataFrame, run_ts: Column,
                   profile: str = S.PROFILE_REPROCESS) -> DataFrame:
    """The ledger after replaying every (region, run) extract in run order.

    Invoices do not influence each other within a run, so the replay advances
    all invoices by one of their own runs per pass: the number of passes is the
    largest number of runs any invoice appears in, not the number of runs.
    """
    ensure_checkpointing(headers.sparkSession, local_default=True)
    occ = run_occurrences(headers).checkpoint(eager=True)
    steps = occ.agg(F.max("step")).collect()[0][0] or 0
    current = ledger
    for k in range(1, steps + 1):
        scope = occ.where(F.col("step") == k).select("invoice_id", "region", "run")
        current = run_extract(headers, lines, current, None, None, run_ts, profile, scope=scope) \
            .ledger.checkpoint(eager=True)
    return current


INVOICES_AT_ONCE = 1_000_000  # of a paged run: what a stop can lose


def _run_tag(region: str, run: str) -> str:
    """Label of one region's run, usable in a folder name."""
    return f"{quote(region, safe='')}~{quote(run, safe='')}"


def _page_ranges(headers: DataFrame, ledger: DataFrame, region: str, run: str, page_size: int, profile: str) -> DataFrame:
    """Ranges of invoice ids that hold ``page_size`` pending invoices each: (page, low, high)."""
    ids = S.pending(headers, ledger, region, run, profile).select("invoice_id").distinct().withColumn("__w", F.lit(1))
    ranked = running_total(ids, [], "invoice_id", "__w", "pos")
    return (ranked.groupBy(F.ceil(F.col("pos") / F.lit(page_size)).cast("int").alias("page"))
            .agg(F.min("invoice_id").alias("low"), F.max("invoice_id").alias("high")))


def _finished_pages(spark, changed_base: str) -> int:
    """Number of the run's first pages whose changes are committed."""
    return max([0, *(int(label.removeprefix("upto")) for label in store.labels(spark, changed_base, "a"))])


def run_extract_paged(spark, ledger_base: str, headers: DataFrame, lines: DataFrame, region: str, run: str,
                      run_ts: Column, page_size: int, work_base: str, max_pages: int | None = None,
                      profile: str = S.PROFILE_REPROCESS) -> DataFrame:
    """Extract one run in pages; returns the ledger that this leaves.

    The run's pending invoices are cut into ranges of ids once, in a committed table under
    ``work_base``.  Pages follow each other in id order and don't influence each other, so those of up to
    ``INVOICES_AT_ONCE`` invoices are extracted by one plan.  It reads the headers, lines and ledger rows of
    their range, and appends the ledger rows that it changes there.  Committed pages are skipped, so calling
    again after a stop finishes the run with the ledger that an uninterrupted call gives.  With the last page, the
    ledger at ``ledger_base`` gets its next version.  ``max_pages`` stops after that many new pages.
    """
    tag = _run_tag(region, run)
    base, pages_base = work_base.rstrip("/"), f"{work_base.rstrip('/')}/pages"
    if store.has_version(spark, ledger_base, tag):
        return store.read_snapshot(spark, ledger_base, schemas.INVOICE_LEDGER)
    ledger = store.read_snapshot(spark, ledger_base, schemas.INVOICE_LEDGER)
    if not store.has_version(spark, pages_base, tag):
        store.write_snapshot(_page_ranges(headers, ledger, region, run, page_size, profile), pages_base, version=tag)
    pages = spark.read.parquet(store.version_path(spark, pages_base, tag))
    changed_base = f"{base}/{tag}"
    done, last = _finished_pages(spark, changed_base), pages.agg(F.max("page")).first()[0] or 0
    stop = last if max_pages is None else min(last, done + max_pages)
    top = ledger.agg(F.max("record_id")).first()[0] or 0

    def merged() -> DataFrame:
        changed = store.read_appended(spark, changed_base, schemas.INVOICE_LEDGER)
        return ledger.join(changed.select("invoice_id"), "invoice_id", "left_anti").select(*changed.columns).unionByName(changed)

    while done < stop:
        upto = min(stop, done + max(1, INVOICES_AT_ONCE // page_size))
        ids = pages.where(F.col("page").between(done + 1, upto)).agg(F.min("low").alias("low"), F.max("high").alias("high")).first()
        own = F.col("invoice_id").between(ids.low, ids.high)
        newest = store.read_appended(spark, changed_base, schemas.INVOICE_LEDGER).agg(F.max("record_id")).first()[0] or 0
        result = run_extract(headers.where(own), lines.where(own), ledger.where(own), region, run, run_ts, profile,
                             top_record_id=max(top, newest))
        store.append(result.updated, changed_base, version=f"upto{upto:012d}")
        done = upto
    if done < last:
        return merged()
    store.write_snapshot(merged(), ledger_base, version=tag)
    return store.read_snapshot(spark, ledger_base, schemas.INVOICE_LEDGER)
