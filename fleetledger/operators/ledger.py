"""The per-invoice ledger: registration, requeue, status, routing, audit and amount columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.overpunch import decode_overpunch, encode_overpunch
from fleetledger.functions.text import exceeds_width
from fleetledger.operators.common import exact_eq, exact_in, nulls_last_key
from fleetledger.operators.selection import TERMINAL
from fleetledger.operators.sequence import running_total

# Header text columns copied into the ledger, and the header-to-ledger renames.
LEDGER_COPIED_TEXT = ["invoice_number", "invoice_date", "inv_type", "payment", "segment1", "vendor_site_code",
                      "vendor_name", "org_name", "vin", "region", "check_date", "plate_number"]
HEADER_TO_LEDGER = {"segment1": "vendor_number", "org_name": "organization", "payment": "payment_flag",
                    "check_date": "payment_date"}


def ledger_width(col: str) -> int:
    return schemas.LEDGER_WIDTHS.get(col, schemas.LEDGER_DEFAULT_WIDTH)


def fits_ledger() -> Column:
    """True when every copied header text fits its ledger column (UTF-8 bytes)."""
    ok = F.lit(True)
    for c in LEDGER_COPIED_TEXT:
        ok = ok & ~exceeds_width(F.col(c), ledger_width(c))
    return ok


def width_rejects(df: DataFrame, widths: dict[str, int], default: int, text_cols: list[str]) -> DataFrame:
    """One row per (row, text column) whose value is longer than its width: ``reason`` too_long:<column>."""
    reasons = F.array(*[F.when(exceeds_width(F.col(c), widths.get(c, default)), F.lit(f"too_long:{c}"))
                        for c in text_cols])
    return (df.withColumn("__reasons", F.filter(reasons, lambda r: r.isNotNull()))
            .select("*", F.explode("__reasons").alias("reason")).drop("__reasons"))


def ledger_constraint_rejects(headers: DataFrame) -> DataFrame:
    """Distinct header rows that would break the ledger key or a ledger column width."""
    d = headers.distinct()
    ids = d.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("__rows"))
    dup = d.join(ids.where(F.col("__rows") > 1).select("invoice_id"), "invoice_id", "left_semi") \
        .select("invoice_id", F.lit("duplicate_key").alias("reason"))
    too_long = width_rejects(d, schemas.LEDGER_WIDTHS, schemas.LEDGER_DEFAULT_WIDTH, LEDGER_COPIED_TEXT) \
        .select("invoice_id", "reason")
    return dup.unionByName(too_long)


def representative_headers(headers: DataFrame) -> DataFrame:
    """One header row per invoice id: the latest by last update, ties by the row's own values."""
    cols = list(headers.columns)
    # Rows carrying the invoice's latest update date (all rows when none has one);
    # among those the smallest row, NULLs last, wins.
    latest = headers.groupBy("invoice_id").agg(F.max("last_update_date").alias("__latest"))
    j = headers.join(latest, "invoice_id")
    j = j.where(F.col("last_update_date").eqNullSafe(F.col("__latest")))
    best = j.groupBy("invoice_id").agg(F.min(nulls_last_key(cols)).alias("__best"))
    return best.select(*[F.col("__best")[f"k{i}v"].alias(c) for i, c in enumerate(cols)])


def registration_rows(scoped_headers: DataFrame, ledger: DataFrame, run: str | Column | None,
                      run_ts: Column | None = None) -> DataFrame:
    """New ledger rows, under run id ``run``, for in-scope invoices absent from the ledger.

    Headers that do not fit the ledger are skipped; when one id has several
    fitting rows, the smallest by the registered values supplies them.
    """
    fitting = scoped_headers.where(F.col("invoice_id").isNotNull() & fits_ledger())
    new = fitting.join(ledger.select("invoice_id").hint("merge"), "invoice_id", "left_anti")
    values = {
        "invoice_id": F.col("invoice_id"), "invoice_number": F.col("invoice_number"),
        "invoice_date": F.col("invoice_date"), "dealer_invoice_amt": F.col("dealer_invoice_amt"),
        "inv_type": F.col("inv_type"), "payment_flag": F.col("payment"), "vendor_id": F.col("vendor_id"),
        "vendor_number": F.col("segment1"), "vendor_site_code": F.col("vendor_site_code"),
        "vendor_name": F.col("vendor_name"), "po_header_id": F.col("po_header_id"), "org_id": F.col("org_id"),
        "organization": F.col("org_name"), "vin": F.col("vin"), "region": F.col("region"),
        "payment_date": F.col("check_date"), "plate_number": F.col("plate_number"), "oic_instance_id": F.lit(run),
        "error_flag": F.lit("N"), "created_by": F.lit(-1),
    }
    if run_ts is not None:
        values["creation_date"] = run_ts
        values["last_update_date"] = run_ts
    # Columns that a new row leaves empty don't take part in the choice.
    types = {f.name: f.dataType for f in schemas.INVOICE_LEDGER.fields if f.name in values}
    rows = new.select(*[values[c].cast(t).alias(c) for c, t in types.items()])
    order_cols = [c for c in types if c != "invoice_id"]
    best = rows.groupBy("invoice_id").agg(F.min(nulls_last_key(order_cols)).alias("b"))
    chosen = {"invoice_id": "invoice_id"} | {c: f"b.k{i}v" for i, c in enumerate(order_cols)}
    return best.selectExpr(*[f"CAST({chosen.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schemas.INVOICE_LEDGER.fields])


def describe_rejects(rejected: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices that can't be registered: (invoice_id, too_long, line_rows).

    ``rejected`` holds all their header rows in scope; ``too_long`` names the columns that are
    too long in any of them, ``line_rows`` counts the lines delivered in the same runs.
    """
    names = F.array_compact(F.array(*[F.when(exceeds_width(F.col(c), ledger_width(c)), F.lit(c)) for c in LEDGER_COPIED_TEXT]))
    too_long = rejected.select("invoice_id", F.explode(names).alias("name")).groupBy("invoice_id").agg(
        F.array_join(F.sort_array(F.collect_set("name")), ",").alias("too_long"))
    keys = rejected.select("invoice_id", "oic_instance_id").distinct()
    counts = (lines.join(keys, ["invoice_id", "oic_instance_id"], "left_semi").groupBy("invoice_id")
              .agg(F.count(F.lit(1)).alias("line_rows")))
    return too_long.join(counts, "invoice_id", "left").select(
        "invoice_id", "too_long", F.coalesce("line_rows", F.lit(0)).cast("long").alias("line_rows"))


def registration_rejects(scoped_headers: DataFrame, ledger: DataFrame, lines: DataFrame) -> DataFrame:
    """In-scope invoices absent from the ledger none of whose header rows fits it."""
    new = scoped_headers.where(F.col("invoice_id").isNotNull()).join(ledger.select("invoice_id"), "invoice_id", "left_anti")
    unfit = new.where(~fits_ledger()).join(new.where(fits_ledger()).select("invoice_id"), "invoice_id", "left_anti")
    return describe_rejects(unfit, lines)


def assign_record_ids(new_rows: DataFrame, ledger: DataFrame, highest: int | None = None) -> DataFrame:
    """Number new ledger rows in invoice id order, from ``highest`` or the ledger's greatest record id on.

    The rows are numbered within ranges of ids, so no task holds them all.
    """
    if highest is None:
        highest = ledger.agg(F.max("record_id")).first()[0] or 0
    numbered = running_total(new_rows.drop("record_id").withColumn("__one", F.lit(1)), [], "invoice_id", "__one", "record_id")
    return numbered.withColumn("record_id", F.col("record_id") + F.lit(highest)).drop("__one")


def requeue_rows(pending_rows: DataFrame, ledger: DataFrame, run: str) -> DataFrame:
    """Ledger invoices with an in-scope header whose selected prior status is NULL."""
    ids = pending_rows.where(F.col("in_ledger") & F.col("prior_status").isNull()).select("invoice_id").distinct()
    return ledger.join(ids, "invoice_id", "left_semi").select(
        "invoice_id", F.lit("N").alias("sent_status"), F.lit(run).alias("oic_instance_id"),
        F.lit(None).cast("string").alias("error_desc"))


def requeue(ledger: DataFrame, rows: DataFrame) -> DataFrame:
    """The next ledger with the status, run id and error text of ``rows`` (from :func:`requeue_rows`) put in place."""
    changed = ["sent_status", "oic_instance_id", "error_desc"]
    new = rows.select("invoice_id", F.struct(*changed).alias("__new"))
    return ledger.join(new, "invoice_id", "left").select(*[
        (F.when(F.col("__new").isNotNull(), F.col("__new")[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c))
        for c in ledger.columns])


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ledger rows whose status, status code or message differs between two snapshots, or that only one has."""
    compared = ["sent_status", "inv_status_code", "error_desc"]
    side = lambda df, name: df.select("record_id", F.struct("invoice_id", *compared).alias(name))
    both = side(before, "old").join(side(after, "new"), "record_id", "full")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.struct(*[F.col("old")[c] for c in compared]).eqNullSafe(F.struct(*[F.col("new")[c] for c in compared])), "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "record_id", F.when(F.col("new").isNull(), F.col("old.invoice_id")).otherwise(F.col("new.invoice_id")).alias("invoice_id"), "change",
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in compared for s in ("old", "new")])


def fleet_findings(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Ledger invoices whose VIN the vehicle master doesn't have (unknown), or only on de-fleeted vehicles (defleeted)."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    key = F.nullif(F.trim(F.translate("vin", letters, letters.upper())), F.lit(""))
    gone = master.select(key.alias("__vin"), F.col("status_code").eqNullSafe("D").alias("__gone")).groupBy("__vin").agg(F.min("__gone").alias("__gone"))
    found = ledger.withColumn("__vin", key).where(F.col("__vin").isNotNull()).join(gone, "__vin", "left")
    return found.where(F.coalesce("__gone", F.lit(True))).select(
        "record_id", "invoice_id", "vin", "sent_status", "dealer_invoice_amt",
        F.when(F.col("__gone").isNull(), "unknown").otherwise("defleeted").alias("finding"))


def merge_ledger(ledger: DataFrame, scoped_headers: DataFrame, run: str, run_ts: Column | None = None) -> DataFrame:
    """Next ledger after registering unseen invoices and requeueing NULL, Paid and Manual ones."""
    in_scope = scoped_headers.select("invoice_id").distinct().withColumn("__scoped", F.lit(True))
    j = ledger.join(in_scope, "invoice_id", "left")
    requeue = F.coalesce(F.col("__scoped"), F.lit(False)) & (
        F.col("sent_status").isNull() | exact_in(F.col("sent_status"), TERMINAL))
    updates = {"sent_status": F.lit("N"), "oic_instance_id": F.lit(run), "error_desc": F.lit(None)}
    if run_ts is not None:
        updates["last_update_date"] = run_ts
    existing = j.select(*[
        (F.when(requeue, updates[f.name]).otherwise(F.col(f.name)) if f.name in updates else F.col(f.name))
        .cast(f.dataType).alias(f.name)
        for f in schemas.INVOICE_LEDGER.fields])
    new = assign_record_ids(registration_rows(scoped_headers, ledger, run, run_ts), ledger)
    new = new.select(*[F.col(f.name).cast(f.dataType) for f in schemas.INVOICE_LEDGER.fields])
    return existing.unionByName(new)


def status_transition(rows: DataFrame, profile: str = "reprocess") -> DataFrame:
    """New status, status code and payment fields of valid invoices from prior status and payment.

    A NULL code means the stored code is kept.
    """
    prior, pay = F.col("prior_status"), F.col("payment")
    paid_pay = exact_in(pay, ["Y", "P"])
    error_other = F.lit("Sent") if profile == "open_only" else F.lit("Error")
    status = (F.when(prior.isNull() & paid_pay, F.lit("Paid"))
              .when(prior.isNull() & exact_eq(pay, "N"), F.lit("Sent"))
              .when(prior.isNull(), F.when(F.col("in_ledger"), F.lit("N")))
              .when(prior == "N", F.when(paid_pay, F.lit("Paid")).otherwise(F.lit("N")))
              .when(prior == "Sent", F.when(exact_eq(pay, "Y"), F.lit("Paid")).otherwise(F.lit("Sent")))
              .when(prior == "Error", F.when(exact_eq(pay, "Y"), F.lit("Sent")).otherwise(error_other))
              .otherwise(prior))
    code = (F.when(prior.isNull(), F.lit("A"))
            .when(prior == "Sent", F.lit("P"))
            .when((prior == "Error") & exact_eq(pay, "Y"), F.lit("A")))
    paid = exact_eq(status, "Paid")
    return (rows.withColumn("new_status", status.cast("string"))
            .withColumn("status_code", code.cast("string"))
            .withColumn("new_payment_flag", F.when(paid, pay))
            .withColumn("new_payment_date", F.when(paid, F.col("check_date"))))


def route_status(payment: Column, prior: Column) -> Column:
    """Status of an invoice with line errors: Manual for a paid new, errored or sent invoice, else Error."""
    return F.when(exact_eq(payment, "Y") & (prior.isNull() | exact_in(prior, ["Error", "Sent"])),
                  F.lit("Manual")).otherwise(F.lit("Error"))


def bucket_mapping_errors(lines: DataFrame) -> DataFrame:
    """(invoice, run) pairs with a non-tax line whose tag is not a bucket name."""
    bad = (F.col("line_type").isNotNull() & (F.col("line_type") != "TAX")
           & ~exact_in(F.col("tag"), schemas.BUCKETS))
    return lines.where(bad).select("invoice_id", "oic_instance_id").distinct()


def audit_message(line_rows: Column, profile: str) -> Column:
    """What a ledger row lacks: lines, a PO number or an area, in this order; NULL if nothing."""
    no_area = F.col("area_nummber").isNull() | (F.col("area_nummber") == schemas.DEFAULT_AREA)
    no_po = F.col("po_number").isNull() | F.col("po_number").startswith("0000")
    po_text = F.concat(F.coalesce(F.col("error_desc"), F.lit("")),
                       F.lit((" " if profile == "open_only" else "") + schemas.MSG_NO_PO))
    return (F.when(line_rows == 0, F.lit(schemas.MSG_NO_LINES))
            .when(no_po, po_text)
            .when(no_area, F.lit(schemas.MSG_NO_AREA)))


def audit_completeness(ledger: DataFrame, lines: DataFrame, region: str, run: str,
                       profile: str = "reprocess") -> DataFrame:
    """Checked ledger rows of the run and region missing lines, an area or a PO number.

    Returns ``invoice_id``, ``sent_status`` (NULL) and the new ``error_desc`` for changed rows.
    """
    checked = ledger.where((F.col("region") == F.lit(region)) & (F.col("oic_instance_id") == F.lit(run))
                           & F.col("error_flag").isNotNull() & (F.col("error_flag") != "Y"))
    counts = (lines.where(F.col("oic_instance_id") == F.lit(run)).groupBy("invoice_id")
              .agg(F.count(F.lit(1)).alias("__n")))
    j = checked.join(counts, "invoice_id", "left")
    return (j.withColumn("__desc", audit_message(F.coalesce("__n", F.lit(0)), profile)).where(F.col("__desc").isNotNull())
            .select("invoice_id", F.lit(None).cast("string").alias("sent_status"), F.col("__desc").alias("error_desc")))


def po_area_bounds(lines: DataFrame, *keys: str) -> DataFrame:
    """Per key: least and greatest ITEM PO number (``p_``) and area (``a_``), and the number of lines."""
    item_po = F.when(exact_eq(F.col("line_type"), "ITEM"), F.col("po_segment1"))
    return lines.groupBy(*keys).agg(
        F.min(item_po).alias("p_min"), F.max(item_po).alias("p_max"),
        F.min("lookup_code").alias("a_min"), F.max("lookup_code").alias("a_max"), F.count(F.lit(1)).alias("line_rows"))


def unambiguous() -> Column:
    """Whether PO number and area each have exactly one value, from their bounds."""
    return F.coalesce((F.col("p_min") == F.col("p_max")) & (F.col("a_min") == F.col("a_max")), F.lit(False))


def po_area_unique(lines: DataFrame) -> DataFrame:
    """Per invoice over every run: the PO and area when each has exactly one distinct value."""
    return po_area_bounds(lines, "invoice_id").select(
        "invoice_id", unambiguous().alias("resolved"),
        F.when(unambiguous(), F.col("p_min")).alias("po_number"),
        F.when(unambiguous(), F.col("a_min")).alias("area"))


def po_area_max(lines: DataFrame) -> DataFrame:
    """Earlier profile: the greatest ITEM PO number and greatest area of each invoice."""
    return lines.groupBy("invoice_id").agg(
        F.max(F.when(exact_eq(F.col("line_type"), "ITEM"), F.col("po_segment1"))).alias("po_number"),
        F.max("lookup_code").alias("area"))


def strip_po_prefix(conv_po: Column, source: Column) -> Column:
    """PO number sent downstream: the ARIBA source (any case) prefixes two characters to strip."""
    return F.when(exact_eq(F.upper(source), "ARIBA"), F.nullif(F.substr(conv_po, F.lit(3)), F.lit(""))) \
        .otherwise(conv_po)


def bucket_total(prefix: str = "") -> Column:
    total = F.lit(0)
    for b in schemas.TOTAL_BUCKET_COLS:
        total = total + F.coalesce(F.col(prefix + b), F.lit(0))
    return total


def bucket_totals(ledger: DataFrame) -> DataFrame:
    return ledger.select("record_id", "invoice_id", bucket_total().cast(schemas.MONEY).alias("total"),
                         F.abs(F.col("ic")).cast(schemas.MONEY).alias("ic_stored"))


def encoded_amount_check(ledger: DataFrame) -> DataFrame:
    """Ledger amounts whose stored overpunch text does not decode to the stored amount."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(schemas.MONEY).alias("stored"),
                               F.col(f"frm_{c}").alias("text")) for c in schemas.ENCODED_AMOUNT_COLS])
    x = ledger.select("record_id", F.explode(pairs).alias("p")).select("record_id", "p.*")
    x = x.where(F.col("stored").isNotNull() & F.col("text").isNotNull()).withColumn("decoded", decode_overpunch(F.col("text")))
    is_ic = F.col("column_name") == "ic"
    differs = F.when(is_ic, F.abs(F.col("decoded")) != F.abs(F.col("stored"))) \
        .otherwise(F.col("decoded") != F.col("stored"))
    return x.where(F.col("decoded").isNull() | differs).select("record_id", "column_name", "stored", "decoded")


def encode_amounts(df: DataFrame) -> DataFrame:
    """Encoded columns of the extract: 3 header amounts, 11 buckets, total and zero.

    Expects the summed (signed) buckets, so IC keeps its sign in ``frm_ic``.
    Buckets and the total store ``0`` when an amount has no encoding; header
    amounts stay NULL.
    """
    out = df
    for c in schemas.HEADER_AMOUNT_COLS:
        out = out.withColumn(f"frm_{c}", encode_overpunch(F.col(c)))
    for c in schemas.BUCKET_COLS:
        out = out.withColumn(f"frm_{c}", F.coalesce(encode_overpunch(F.col(c)), F.lit("0")))
    out = out.withColumn("sum_of_amounts", F.coalesce(encode_overpunch(bucket_total()), F.lit("0")))
    return out.withColumn("format_zero", F.lit(schemas.ENCODED_ZERO))


def migrate_run_id(df: DataFrame) -> DataFrame:
    """Bring a table to the text run id: add it when missing, cast a numeric one to its digits."""
    if "oic_instance_id" not in df.columns:
        return df.withColumn("oic_instance_id", F.lit(None).cast("string"))
    return df.withColumn("oic_instance_id", F.col("oic_instance_id").cast("long").cast("string"))
