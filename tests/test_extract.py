"""Ledger rows after an extract, for invoices worked out by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.overpunch import encode_overpunch
from fleetledger.operators import selection as S
from fleetledger.plans import invoice_extract
from fleetledger.plans.invoice_extract import run_extract

VIN = "1HGCM82633A004352"
HEADER = {"region": "EU", "oic_instance_id": "B", "vin": VIN, "payment": "Y", "dealer_invoice_amt": Decimal(5), "org_id": 1}
LINE = {"line_type": "ITEM", "line_number": 1, "tag": "BO", "amount": Decimal(5), "conv_po_num": "77", "segment1": "1", "org_id": 1,
        "lookup_code": "00123", "po_segment1": "77", "oic_instance_id": "B"}


def table(spark, schema, rows):
    """Rows of named values; every other column is NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def extract(spark, headers, lines, ledger, profile=S.PROFILE_REPROCESS, region="EU", run="B"):
    return run_extract(table(spark, schemas.INVOICE_HEADERS, headers), table(spark, schemas.INVOICE_LINES, lines),
                       table(spark, schemas.INVOICE_LEDGER, ledger), region, run, F.lit("2025-04-01 00:00:00"), profile)


@pytest.fixture(scope="module")
def extracted(spark):
    # Made-up invoices: 1 was registered by run A and is paid in run B, which brings no lines for it; 2 is new and its line has no area.
    line = {k: v for k, v in LINE.items() if k not in ("org_id", "lookup_code", "po_segment1")}
    result = extract(spark, [{**HEADER, "invoice_id": k, "invoice_number": f"I{k}"} for k in (1, 2)],
                     [{**line, "invoice_id": 1, "oic_instance_id": "A"}, {**line, "invoice_id": 2}],
                     [{"record_id": 1, "invoice_id": 1, "invoice_number": "I1", "region": "EU", "oic_instance_id": "A", "sent_status": "N", "error_flag": "N"}])
    return {r.invoice_id: r for r in result.ledger.collect()}


def test_audit_covers_invoices_of_earlier_runs(extracted):
    row = extracted[1]
    assert row.oic_instance_id == "A" and row.payment_flag == "Y"
    assert row.sent_status is None and row.error_desc == schemas.MSG_NO_LINES


def test_missing_area_is_stored_as_zeros(extracted):
    assert extracted[2].area_nummber == schemas.DEFAULT_AREA


def at(day, **values):
    return {**HEADER, "last_update_date": datetime(2025, 1, day), **values}


@pytest.mark.parametrize("profile", [S.PROFILE_REPROCESS, S.PROFILE_OPEN_ONLY])
def test_header_rows_apply_in_turn(spark, profile):
    """Made-up invoices that arrive with several different header rows in one run.

    1: unpaid, then paid: registered with the first row's values, then paid with the second's date.
    2: paid, then unpaid: the second row requeues and sends it, the payment stays.
    3: paid, then a credit note: ends in Manual with its message, keeps what the first row encoded.
    4: the same row twice, but for its update date: one row.
    5: in the ledger as N; paid, then unpaid: nothing takes a payment back.
    6: the first row doesn't fit the ledger; the second registers the invoice.
    7: no row fits.
    """
    long = "9" * 60
    headers = [at(1, invoice_id=1, payment="N", invoice_number="first"), at(2, invoice_id=1, invoice_number="second", check_date="D2"),
               at(1, invoice_id=2, check_date="D1"), at(2, invoice_id=2, payment="N", check_date="D2"),
               at(1, invoice_id=3, dealer_invoice_amt=Decimal(7)), at(2, invoice_id=3, dealer_invoice_amt=Decimal(-7)),
               at(1, invoice_id=4, payment="N"), at(2, invoice_id=4, payment="N"),
               at(1, invoice_id=5, check_date="D1"), at(2, invoice_id=5, payment="N", check_date="D2"),
               at(1, invoice_id=6, plate_number=long, invoice_number="wide"), at(2, invoice_id=6, payment="N", invoice_number="fits"),
               at(1, invoice_id=7, plate_number=long), at(2, invoice_id=7, plate_number=long, check_date=long)]
    ledger = [{"record_id": 40, "invoice_id": 5, "region": "EU", "oic_instance_id": "A", "sent_status": "N", "error_flag": "N", "error_desc": "old"},
              {"record_id": 41, "invoice_id": 99, "region": "EU", "oic_instance_id": "A", "sent_status": "Sent", "error_flag": "N"}]
    result = extract(spark, headers, [{**LINE, "invoice_id": k} for k in range(1, 8)], ledger, profile)
    got = {r.invoice_id: r for r in result.ledger.collect()}
    want = {  # status, status code, payment flag, payment date, invoice number, message
        1: ("Paid", "A", "Y", "D2", "first", None),
        2: ("Sent", "A", "Y", "D1", None, None),
        3: ("Manual", "A", "Y", None, None, schemas.MSG_CREDIT_NOTE),
        4: ("Sent", "A", "N", None, None, None),
        5: ("Paid", None, "Y", "D1", None, "old"),
        6: ("Sent", "A", "N", None, "fits", None),
        99: ("Sent", None, None, None, None, None)}
    assert {k: (r.sent_status, r.inv_status_code, r.payment_flag, r.payment_date, r.invoice_number, r.error_desc) for k, r in got.items()} == want
    assert got[3].frm_dealer_invoice_amt == "70{" and got[3].error_flag == "Y" and got[3].bo == 5
    assert all(r.po_number == "77" and r.area_nummber == "00123" for k, r in got.items() if k != 99)
    assert sorted(r.record_id for r in got.values()) == [40, 41, 42, 43, 44, 45, 46]
    assert [tuple(r) for r in result.rejects.collect()] == [(7, "check_date,plate_number", 1)]
    assert result.counts == {"header_rows": 13, "rejected_rows": 2}
    assert result.processed.count() == 6


def test_rows_of_one_run_each_use_its_lines(spark):
    """Without a run, every run's rows are taken; a made-up invoice has a good line in run A and an unknown bucket in run B."""
    headers = [at(1, invoice_id=1, oic_instance_id="A", payment="N"), at(2, invoice_id=1, oic_instance_id="B", payment="N")]
    lines = [{**LINE, "invoice_id": 1, "oic_instance_id": "A"}, {**LINE, "invoice_id": 1, "tag": "??"}]
    row = extract(spark, headers, lines, [], run=None).ledger.first()
    assert (row.sent_status, row.error_desc, row.bo) == ("Error", schemas.MSG_UNKNOWN_BUCKET, 5)


def test_all_amounts_are_encoded_by_one_expression(spark, monkeypatch):
    # A made-up invoice. An expression for each amount makes the plan of every page slow to build.
    built = []
    monkeypatch.setattr(invoice_extract, "encode_overpunch", lambda amount: built.append(1) or encode_overpunch(amount))
    row = extract(spark, [{**HEADER, "invoice_id": 1, "dealer_invoice_amt": Decimal("7.01")}],
                  [{**LINE, "invoice_id": 1}, {**LINE, "invoice_id": 1, "tag": "IC", "amount": Decimal("-2.5")}], []).updated.first()
    assert len(built) == 1
    assert (row.bo, row.ic, row.ad) == (5, Decimal("2.5"), 0)
    assert (row.frm_bo, row.frm_ic, row.frm_ad, row.sum_of_amounts) == ("50{", "25}", schemas.ENCODED_ZERO, "50{")
    assert (row.frm_dealer_invoice_amt, row.frm_fact_invoice_rebate_amt) == ("70A", schemas.ENCODED_ZERO)
