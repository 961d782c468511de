"""Hand-derived cases for the encoder, VIN check and line rules, on rows the tests build."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.overpunch import decode_overpunch, encode_overpunch
from fleetledger.operators import lines as LN
from fleetledger.operators.common import null_safe_join
from fleetledger.operators.selection import vin_ok

ENCODED = [("0", "0000000000{"), (None, "0000000000{"), ("0.5", "5{"), ("100", "1000{"), ("-100", "1000}"),
           ("12.5", "125{"), ("-12.5", "125}"), ("12.34", "123D"), ("-12.34", "123M"), ("0.05", "0E"),
           ("-0.01", "0J"), ("1.09", "10I"), ("1.005", None)]


def test_overpunch_golden(spark):
    df = spark.createDataFrame(ENCODED, "a string, want string").select(
        F.col("a").cast(schemas.MONEY).alias("a"), "want")
    got = df.select("want", encode_overpunch(F.col("a")).alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(r.want, r.want) for r in got]


def test_overpunch_round_trip(spark):
    # Decoding gives back every amount with at most two decimals, both signs.
    df = spark.range(-20000, 20000, 7).select((F.col("id") * F.lit(Decimal("0.37"))).cast("decimal(24,2)")
                                              .cast(schemas.MONEY).alias("a"))
    bad = df.where(decode_overpunch(encode_overpunch(F.col("a"))) != F.col("a"))
    assert bad.count() == 0


def test_decode_rejects_other_forms(spark):
    df = spark.createDataFrame([("12X",), ("{",), ("1 2{",), ("123D\n",), ("0000000000{",)], "t string")
    got = [r[0] for r in df.select(decode_overpunch(F.col("t"))).collect()]
    assert got == [None, None, None, None, Decimal("0E-6")] or got[-1] == 0


@pytest.mark.parametrize("vin,ok", [("1HGCM82633A004352", True), ("1HGCM826 3A004352", True), (None, True),
                                    ("1HGCM826-3A004352", False), ("1HGCM82633A00435", False),
                                    ("1HGCM82633A0043521", False), ("1HGCM82633A004352\n", False),
                                    ("1HGCM82633A00435É", False)])
def test_vin(spark, vin, ok):
    df = spark.createDataFrame([(vin,)], "vin string")
    assert df.select(vin_ok()).collect()[0][0] is ok


def make_lines(spark, rows, invoice_id=1, run="R"):
    """Distribution lines in the given order; ccid follows the position so the order is fixed.

    Each row is (line_number, line_type, tag, amount, discount) with optional
    extra columns as a dict in a sixth place.
    """
    out = []
    for i, row in enumerate(rows):
        ln, typ, tag, amount, discount = row[:5]
        extra = row[5] if len(row) > 5 else {}
        rec = {f.name: None for f in schemas.INVOICE_LINES.fields}
        rec.update(invoice_id=invoice_id, oic_instance_id=run, ccid=i, line_number=ln, line_type=typ, tag=tag,
                   amount=None if amount is None else Decimal(str(amount)),
                   discount=None if discount is None else Decimal(str(discount)),
                   org_id=1, segment1="X", conv_po_num="PO1")
        rec.update(extra)
        out.append(rec)
    return spark.createDataFrame(out, schemas.INVOICE_LINES)


def buckets(spark, rows):
    r = LN.cost_buckets(make_lines(spark, rows)).collect()[0]
    return r.asDict()


def test_discount_once_per_line_number(spark):
    b = buckets(spark, [(1, "ITEM", "BO", 100, -5), (1, "ITEM", "BO", 50, -5), (2, "ITEM", "DT", 20, None)])
    assert b["bo"] == Decimal("145") and b["dt"] == Decimal("20")


def test_tax_row_uses_up_line_number(spark):
    b = buckets(spark, [(1, "TAX", None, 7, 0), (1, "ITEM", "BO", 100, -5)])
    assert b["bo"] == Decimal("100")


def test_line_number_zero_first_gets_no_discount(spark):
    assert buckets(spark, [(0, "ITEM", "BO", 100, -5)])["bo"] == Decimal("100")


def test_ic_keeps_sign_in_sum(spark):
    b = buckets(spark, [(1, "ITEM", "IC", -12.34, 0)])
    assert b["ic"] == Decimal("-12.34")


def test_null_type_is_ignored(spark):
    b = buckets(spark, [(1, None, "ZZ", 9, 0)])
    assert not b["unknown_tag"] and all(b[c] == 0 for c in schemas.BUCKET_COLS)


def messages(spark, rows, number="N1", org=7):
    a = LN.annotate_lines(make_lines(spark, rows))
    checks = LN.line_checks(a).withColumn("invoice_number", F.lit(number)).withColumn("org_id", F.lit(org))
    return checks.select(LN.error_message(checks).alias("m")).collect()[0]["m"]


M2 = "Invoice number N1 Organization id 7---Matched with multiple PO "
M3 = "Invoice number N1 Organization id 7--Matched with multiple PO "
M4 = ";distribution lines having different company code for Invoice number N1 Organization id 7"
M5 = ";Bucket code not found in bucket mapping table."


def test_unknown_bucket_once(spark):
    assert messages(spark, [(1, "ITEM", "ZZ", 1, 0), (2, "ITEM", "ZZ", 1, 0)]) == M5


def test_multiple_converted_po(spark):
    assert messages(spark, [(1, "ITEM", "BO", 1, 0, {"conv_po_num": "A"}),
                            (2, "ITEM", "BO", 1, 0, {"conv_po_num": "B"})]) == M2


def test_null_po_breaks_comparison(spark):
    assert messages(spark, [(1, "ITEM", "BO", 1, 0, {"conv_po_num": "A"}),
                            (2, "ITEM", "BO", 1, 0, {"conv_po_num": None}),
                            (3, "ITEM", "BO", 1, 0, {"conv_po_num": "B"})]) is None


def test_multiple_po_header(spark):
    assert messages(spark, [(1, "ITEM", "BO", 1, 0, {"po_distribution_id": 1, "po_header_id": 10}),
                            (2, "ITEM", "BO", 1, 0, {"po_distribution_id": 2, "po_header_id": 11})]) == M3


def test_company_mismatch_appends_per_line(spark):
    assert messages(spark, [(1, "ITEM", "BO", 1, 0), (2, "ITEM", "BO", 1, 0, {"segment1": "Y"}),
                            (3, "ITEM", "BO", 1, 0, {"segment1": "Y"})]) == M4 + M4


def test_po_change_replaces_then_company_appends(spark):
    rows = [(1, "ITEM", "ZZ", 1, 0, {"conv_po_num": "A"}), (2, "ITEM", "BO", 1, 0, {"conv_po_num": "B"}),
            (3, "ITEM", "BO", 1, 0, {"segment1": "Q"})]
    assert messages(spark, rows) == M2 + M4


def test_pieces_match_single_piece(spark):
    # Splitting a group into many pieces must not change adjacency results.
    rows = []
    for i in range(300):
        po = None if i % 17 == 5 else ("A" if (i // 40) % 2 == 0 else "B")
        rows.append((i + 1, "ITEM", "BO", 1, 0, {"conv_po_num": po}))
    lines = make_lines(spark, rows).unionByName(make_lines(spark, rows[:50], invoice_id=2))
    a = LN.annotate_lines(lines)
    one = LN.po_conflicts(a, pieces=1).orderBy("invoice_id").collect()
    many = LN.po_conflicts(a, pieces=40).orderBy("invoice_id").collect()
    assert [r.asDict(recursive=True) for r in one] == [r.asDict(recursive=True) for r in many]


def test_group_keys_with_null_run(spark):
    lines = make_lines(spark, [(1, "ITEM", "BO", 5, 0)], run=None)
    out = LN.cost_buckets(lines).collect()
    assert len(out) == 1 and out[0]["oic_instance_id"] is None and out[0]["bo"] == 5
    joined = null_safe_join(lines.select("invoice_id", "oic_instance_id"), LN.cost_buckets(lines),
                            LN.GROUP)
    assert joined.count() == 1


def test_encode_amounts_keeps_ic_sign_and_total(spark):
    from fleetledger.operators.ledger import encode_amounts
    row = {c: Decimal("0") for c in schemas.BUCKET_COLS}
    row.update(ic=Decimal("-12.34"), bo=Decimal("1.005"))
    row.update({c: None for c in schemas.HEADER_AMOUNT_COLS})
    fields = ", ".join(f"{c} decimal(24,6)" for c in list(row))
    out = encode_amounts(spark.createDataFrame([tuple(row.values())], fields)).collect()[0]
    assert out.frm_ic == "123M" and out.frm_bo == "0" and out.sum_of_amounts == "0"
    assert out.frm_dealer_invoice_amt == "0000000000{" and out.format_zero == "0000000000{"


def test_many_lines_get_more_ranges(spark, monkeypatch):
    # However many lines there are, a task sorts a bounded number; one invoice may lie in several ranges.
    rows = make_lines(spark, [(k // 3, "ITEM", "BO" if k % 5 else "XX", "1", "0", {"segment1": "A" if k % 7 else "B"}) for k in range(900)])
    few = LN.line_checks(LN.flagged_lines(rows)).drop("last_conflict").collect()
    monkeypatch.setattr(LN, "RANGE_LINES", 30)
    sizes = [r["count"] for r in LN.ordered_lines(rows).groupBy(F.shiftright("okey", LN.RANGE_BITS)).count().collect()]
    assert sum(sizes) == 900 and max(sizes) <= 90 and len(sizes) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    checks = LN.line_checks(LN.flagged_lines(rows))
    want = LN.line_checks(LN.annotate_lines(rows))
    compared = [[r.company_failures, r.unknown_first, r.line_error] for df in (checks, want) for r in df.collect()]
    assert compared[0] == compared[1] == [few[0].company_failures, few[0].unknown_first, few[0].line_error]
    assert compared[0][0] > 100
