"""Backlog reprocessing, for made-up invoices worked out by hand and for the given queue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.jobs import params
from fleetledger.plans.backlog import find_invoices, queued_invoices, reprocess_backlog
from fleetledger.sources.tables import Tables
from tests.test_extract import HEADER, LINE, VIN, table


def test_each_queue_row_gets_its_outcome(spark):
    """1: paid before, paid again under its latest run.  2 and 3 share a number; only one has the stated region.
    4: a credit note, queued without VIN and region, twice.  5: doesn't fit the ledger.  6: other VIN than queued."""
    headers = [{**HEADER, "invoice_id": 1, "invoice_number": "A", "oic_instance_id": run} for run in ("A", "B")] + [
        {**HEADER, "invoice_id": 2, "invoice_number": "S"}, {**HEADER, "invoice_id": 3, "invoice_number": "S", "region": "US"},
        {**HEADER, "invoice_id": 4, "invoice_number": "C", "dealer_invoice_amt": Decimal(-1)},
        {**HEADER, "invoice_id": 5, "invoice_number": "W", "plate_number": "9" * 60},
        {**HEADER, "invoice_id": 6, "invoice_number": "V"}]
    queue = [("A", VIN, "EU"), ("S", VIN, "US"), ("C", None, ""), ("C", None, None), ("W", VIN, None), ("V", "other", "EU"), (None, VIN, "EU"), ("gone", None, None)]
    backlog = [{"oic_instance_id": "Q", "invoice_number": n, "vin": v, "region": r} for n, v, r in queue]
    backlog.append({"oic_instance_id": "other run", "invoice_number": "S", "region": "EU"})
    ledger = [{"record_id": 1, "invoice_id": 1, "region": "EU", "oic_instance_id": "A", "sent_status": "Manual", "error_flag": "Y"}]
    result = reprocess_backlog(table(spark, schemas.INVOICE_BACKLOG, backlog), table(spark, schemas.INVOICE_HEADERS, headers),
                               table(spark, schemas.INVOICE_LINES, [{**LINE, "invoice_id": k} for k in range(1, 7)]),
                               table(spark, schemas.INVOICE_LEDGER, ledger), "Q", F.lit("2025-04-01 00:00:00"))
    got = sorted((r.invoice_number or "", r.queued_rows, r.invoice_id, r.extracted_run, r.outcome, r.old_status, r.new_status) for r in result.report.collect())
    assert got == [("", 1, None, None, "not_staged", None, None), ("A", 1, 1, "B", "valid", "Manual", "Paid"), ("C", 2, 4, "B", "credit_note", None, "Manual"),
                   ("S", 1, 3, "B", "valid", None, "Paid"), ("V", 1, None, None, "not_staged", None, None),
                   ("W", 1, 5, "B", "rejected", None, None), ("gone", 1, None, None, "not_staged", None, None)]
    assert sorted(r.invoice_id for r in result.ledger.collect()) == [1, 3, 4]


def test_invoices_found_equal_a_walk(spark, odd):
    t = Tables(spark, odd)
    run = params.backlog_run(t.invoice_backlog)
    queue = queued_invoices(t.invoice_backlog, run)
    headers = [h for h in t.invoice_headers.collect() if h.region is not None and h.oic_instance_id is not None]
    want = set()
    for q in queue.collect():
        for i in {h.invoice_id for h in headers}:
            runs = [(h.oic_instance_id, h.region) for h in headers if h.invoice_id == i and h.invoice_number is not None and h.invoice_number == q.invoice_number
                    and q.vin in (None, h.vin) and q.region in (None, h.region)]
            want |= {(q.invoice_number, q.vin, q.region, i, *max(runs))} if runs else set()
    assert {tuple(r) for r in find_invoices(queue, t.invoice_headers).collect()} == want and want
