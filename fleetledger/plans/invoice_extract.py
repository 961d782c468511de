"""One invoice extract run as a single Spark plan that yields the next ledger.

Order of the run, all as joins and per-invoice aggregates:

1. select the region's pending headers with the status that their invoice has before the run;
   an invoice may have several different header rows, taken in order of their last update;
2. register unseen invoices with their first header row that fits the ledger, and requeue
   ledger rows whose selected status is NULL; invoices without a fitting row are rejected;
3. gates: unpaid errors and unpaid sent invoices are skipped, credit notes go
   to Manual, a malformed VIN flags the invoice;
4. the lines of the header row's own run are checked (company code, multiple PO,
   bucket mapping), summed into buckets and their last attributes taken;
5. valid rows advance the status and set encoded amounts, invalid ones
   are routed to Manual or Error with the combined message;
6. PO number and area are resolved over all runs' lines;
7. every touched row of the region is audited for missing lines, area or PO.

What a header row sets in the ledger depends on that row, its lines and the status before
the run, never on what an earlier row has set.  So going through an invoice's rows in turn leaves,
in each group of columns that are set together, the values of the last row that sets them:
one aggregate, however many rows an invoice has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.overpunch import encode_overpunch
from fleetledger.operators import ledger as L
from fleetledger.operators import lines as LN
from fleetledger.operators import selection as S
from fleetledger.operators.common import exact_eq, exact_in
from fleetledger.session import ensure_checkpointing, kept

# Header rows that agree in these columns are one row.
HEADER_COLUMNS = ["invoice_id", "plate_number", "vendor_id", "segment1", "vendor_name", "vendor_site_code", "wfapproval_status",
                  "check_date", "inv_type", "payment", "po_header_id", "org_id", "org_name", "vin", "invoice_number", "dealer_invoice_amt",
                  "service_vehicle_tax_amt", "fact_invoice_rebate_amt", "invoice_date", "region", "oic_instance_id"]
ORDER = ["h_updated", "h_hash"]
NEVER = "0001-01-01"
MOST_REPEATS = 20  # of the company text in a message, which then fills its 2,000 characters


@dataclass
class ExtractResult:
    ledger: DataFrame        # the next ledger, every row
    updated: DataFrame       # its rows of the selected invoices only
    processed: DataFrame     # one row per selected invoice with the outcome of its last header row
    rejects: DataFrame       # invoices that no header row could register
    counts: dict[str, int]   # header rows selected, and those of rejected invoices


def _in_scope(headers: DataFrame, ledger: DataFrame, region: str | None, run: str | None, profile: str,
              scope: DataFrame | None) -> DataFrame:
    """Pending header rows with ``prior_status`` and ``in_ledger``, and the region and run (``x_``) under which they are processed."""
    rows = headers.select(*HEADER_COLUMNS, "last_update_date")
    if scope is None:
        return S.pending(rows, ledger, region, run, profile).drop("ledger_status").withColumns(
            {"x_region": F.lit(region).cast("string"), "x_run": F.lit(run).cast("string")})
    steps = scope.select("invoice_id", F.col("region").alias("x_region"), F.col("run").alias("x_run"))
    rows = rows.join(steps, "invoice_id").where(F.col("region") == F.col("x_region")).distinct()
    this_run, status = exact_eq(F.col("oic_instance_id"), F.col("x_run")), F.col("ledger_status")
    rows = rows.join(S.ledger_state(ledger), "invoice_id", "left").withColumn("in_ledger", F.coalesce("in_ledger", F.lit(False)))
    if profile == S.PROFILE_OPEN_ONLY:
        rows = rows.where(~exact_in(status, S.TERMINAL) & (this_run | status.isNull())).withColumn("prior_status", status)
    else:
        rows = rows.where(this_run).withColumn("prior_status", F.when(~exact_in(status, S.TERMINAL), status))
    return rows.drop("ledger_status")


def header_rows(headers: DataFrame, ledger: DataFrame, region: str | None, run: str | None, profile: str,
                scope: DataFrame | None = None) -> DataFrame:
    """Distinct pending header rows in processing order, and what each can do.

    ``h_updated`` and ``h_hash`` order the rows of an invoice.  ``registers`` marks the row that
    brings an unseen invoice into the ledger, ``applies`` it and all later ones, ``rejected`` all rows
    of an unseen invoice none of which fits.
    """
    rows = _in_scope(headers, ledger, region, run, profile, scope)
    rows = rows.groupBy(*[c for c in rows.columns if c != "last_update_date"]).agg(
        F.coalesce(F.max("last_update_date"), F.lit(NEVER).cast("timestamp_ntz")).alias("h_updated"))
    rows = rows.withColumn("h_hash", F.xxhash64(*HEADER_COLUMNS))
    first = rows.groupBy("invoice_id").agg(F.min(F.when(L.fits_ledger(), F.struct(*ORDER))).alias("__first"))
    fitted, known = F.col("__first").isNotNull(), F.col("in_ledger")
    return rows.join(first, "invoice_id").withColumns({
        "registers": ~known & F.coalesce(F.struct(*ORDER) == F.col("__first"), F.lit(False)),
        "applies": known | F.coalesce(F.struct(*ORDER) >= F.col("__first"), F.lit(False)),
        "rejected": ~known & ~fitted}).drop("__first")


def _gates() -> dict[str, Column]:
    """Outcome of the gates, in the order in which the run applies them."""
    pay, prior = F.col("payment"), F.col("prior_status")
    skip_error = exact_eq(pay, "N") & exact_eq(prior, "Error")
    credit = ~skip_error & F.coalesce(F.col("dealer_invoice_amt") < 0, F.lit(False))
    go = ~skip_error & ~credit & ~(exact_eq(pay, "N") & exact_eq(prior, "Sent"))
    good = go & S.vin_ok()
    return {"g_credit": credit, "g_bad_vin": go & ~S.vin_ok(), "g_go": good, "g_line_work": good & S.allows_line_work()}


def _last_set(when: Column, **values: Column) -> Column:
    """From all header rows of an invoice, the values of the last one that sets them; NULL if none does."""
    return F.max(F.when(when, F.struct(*ORDER, F.struct(*[v.alias(k) for k, v in values.items()]).alias("values"))))["values"]


# Amounts that a valid invoice gets: header amounts, buckets and the total.
AMOUNTS = [*schemas.ENCODED_AMOUNT_COLS, "total"]


def _amounts() -> Column:
    """The amounts of a header row, in the order of ``AMOUNTS``."""
    buckets = {b: f"coalesce(s_{b}, 0)" for b in schemas.BUCKET_COLS}
    total = " + ".join(buckets[b] for b in schemas.TOTAL_BUCKET_COLS)
    return F.expr(f"array({', '.join([*schemas.HEADER_AMOUNT_COLS, *buckets.values(), total])})").cast(f"array<{schemas.MONEY.simpleString()}>")


def _next_values() -> dict[str, str]:
    """SQL of the ledger columns that header rows set, from the groups of :func:`_settled`; a NULL group leaves its columns as they are."""
    groups = {"status": ["sent_status"], "message": ["error_desc"], "run": ["oic_instance_id"], "code": ["inv_status_code"],
              "payment": ["payment_flag", "payment_date"], "amounts": ["po_number"], "place": ["area_nummber"]}
    values = {c: (group, f"g_{group}.{c}") for group, names in groups.items() for c in names}
    for at, c in enumerate(AMOUNTS):
        stored, text = f"g_amounts.money[{at}]", f"g_texts[{at}]"
        if c in schemas.BUCKET_COLS:
            values[c] = ("amounts", f"abs({stored})" if c == "ic" else stored)
        values["sum_of_amounts" if c == "total" else f"frm_{c}"] = (
            "amounts", text if c in schemas.HEADER_AMOUNT_COLS else f"coalesce({text}, '0')")
    values["format_zero"] = ("amounts", f"'{schemas.ENCODED_ZERO}'")
    return {c: f"if(g_{group} IS NULL, {c}, {value})" for c, (group, value) in values.items()}


def _settled(rows: DataFrame, profile: str) -> DataFrame:
    """One row per invoice with what its header rows leave in the ledger, as groups of columns that are set together."""
    run = F.coalesce(F.col("x_run"), F.col("oic_instance_id"))
    credit, bad_vin, error, valid, encode = (F.col(c) for c in ("g_credit", "g_bad_vin", "g_line_error", "g_valid", "g_encode"))
    prior, new = F.col("prior_status"), F.col("new_status")
    requeued = prior.isNull() & ~F.col("registers")
    advanced = valid & new.isNotNull() & ~new.eqNullSafe(prior)
    paid = advanced & exact_eq(new, "Paid")
    outcome = (F.when(credit, "credit_note").when(bad_vin, "bad_vin").when(error, "line_error").when(valid, "valid").otherwise("skipped"))
    area_found = F.col("g_line_work") & F.col("area").isNotNull() & F.lit(profile != S.PROFILE_OPEN_ONLY)
    return rows.groupBy("invoice_id", "x_region", "x_run").agg(
        _last_set(requeued | credit | error | advanced, sent_status=F.when(credit, F.lit("Manual")).when(
            error, L.route_status(F.col("payment"), prior)).when(advanced, new).otherwise(F.lit("N"))).alias("g_status"),
        _last_set(requeued | credit | error | bad_vin, error_desc=F.when(credit, F.lit(schemas.MSG_CREDIT_NOTE)).when(
            bad_vin, S.vin_message()).when(error, F.col("g_msg"))).alias("g_message"),
        _last_set(requeued | (paid & exact_eq(prior, "Sent")), oic_instance_id=run).alias("g_run"),
        _last_set(valid & F.col("status_code").isNotNull(), inv_status_code=F.col("status_code")).alias("g_code"),
        _last_set(paid, payment_flag=F.col("new_payment_flag"), payment_date=F.col("new_payment_date")).alias("g_payment"),
        _last_set(encode, po_number=L.strip_po_prefix(F.col("conv_po"), F.col("source_code")), money=_amounts()).alias("g_amounts"),
        _last_set(encode | area_found, area_nummber=F.coalesce("area", F.lit(schemas.DEFAULT_AREA))).alias("g_place"),
        _last_set(F.lit(True), prior_status=prior, payment=F.col("payment"), outcome=outcome, encoded=encode).alias("last"),
        F.max(credit | bad_vin | error).alias("flagged"),
        F.max(F.col("registers") | requeued | credit | bad_vin | error | advanced).alias("touched"))


def run_extract(headers: DataFrame, lines: DataFrame, ledger: DataFrame, region: str | None, run: str | None,
                run_ts: Column, profile: str = S.PROFILE_REPROCESS,
                pieces: int | None = None, scope: DataFrame | None = None, top_record_id: int | None = None) -> ExtractResult:
    """Run the extract for one region and run, or for explicit steps.

    ``scope`` (columns ``invoice_id``, ``region``, ``run``) processes each listed
    invoice under its own region and run in the same plan; invoices are
    independent within a run, so many runs' invoices can be stepped at once.
    New ledger rows are numbered from ``top_record_id`` on, or from the greatest number in ``ledger``.
    """
    run_ts = run_ts.cast("timestamp_ntz")
    ensure_checkpointing(headers.sparkSession, local_default=True)
    ledger_cols = [f.name for f in schemas.INVOICE_LEDGER.fields]

    # 1. The selected headers are a small, reused input of every later step: write
    # them once to the shared checkpoint folder and cut the lineage there.
    seen = Observation("extract")
    rows = header_rows(headers, ledger, region, run, profile, scope).observe(
        seen, F.count(F.lit(1)).alias("header_rows"), F.count(F.when(F.col("rejected"), 1)).alias("rejected_rows")).checkpoint(eager=True)
    sel = rows.where("applies")
    # The lines are read once: those of the selected invoices, of every run.
    own_lines = kept(lines.select(*schemas.LINE_KEY_COLS).join(rows.select("invoice_id").distinct(), "invoice_id", "left_semi"), "own_lines")

    # 2. ledger rows of the selected invoices: existing rows plus registrations
    existing = ledger.join(sel.select("invoice_id"), "invoice_id", "left_semi")
    fresh = L.assign_record_ids(L.registration_rows(
        sel.where("registers"), ledger, F.coalesce(F.col("x_run"), F.col("oic_instance_id")), run_ts), ledger, top_record_id)
    base = existing.select(*ledger_cols).unionByName(fresh.select(*ledger_cols))

    # 3. and 4. gates, and the lines of each header row's own run
    gated = sel.withColumns(_gates())
    keys = gated.where("g_line_work").select("invoice_id", "oic_instance_id").distinct()
    work = LN.annotate_lines(own_lines.join(keys, ["invoice_id", "oic_instance_id"], "left_semi"))
    per_run = LN.line_summary(work, pieces).select(
        "invoice_id", "oic_instance_id", "last_conflict", "company_failures", "unknown_first", "line_error", "area", "conv_po", "source_code",
        *[F.col(b).alias(f"s_{b}") for b in schemas.BUCKET_COLS]).checkpoint(eager=True)
    w = gated.join(per_run, ["invoice_id", "oic_instance_id"], "left")
    error = F.col("g_line_work") & F.coalesce(F.col("line_error"), F.lit(False))
    w = w.withColumns({"g_line_error": error, "g_valid": F.col("g_go") & ~error, "g_encode": F.col("g_line_work") & ~error,
                       "in_ledger": ~F.col("registers")})
    w = L.status_transition(w, profile).withColumn("g_msg", LN.error_message(w, most=MOST_REPEATS))

    # 5. what the header rows leave in the ledger
    w = base.join(_settled(w, profile), "invoice_id").withColumn("g_texts", F.transform("g_amounts.money", encode_overpunch))
    values = _next_values()
    w = w.selectExpr(*[f"{values.get(c, c)} AS {c}" for c in ledger_cols], "x_region", "x_run", "last", "flagged", "touched").withColumns({
        "error_flag": F.when(F.col("flagged"), F.lit("Y")).otherwise(F.col("error_flag")),
        "last_update_date": F.when(F.col("touched"), run_ts).otherwise(F.col("last_update_date"))})

    # 6. PO and area over every run's lines, with the number of lines of this run
    bounds = L.po_area_bounds(own_lines, "invoice_id", "oic_instance_id").join(sel.select("invoice_id", "x_run").distinct(), "invoice_id")
    bounds = bounds.groupBy("invoice_id").agg(
        *[f(c).alias(c) for f, c in ((F.min, "p_min"), (F.max, "p_max"), (F.min, "a_min"), (F.max, "a_max"))],
        F.coalesce(F.sum(F.when(F.col("oic_instance_id") == F.col("x_run"), F.col("line_rows"))), F.lit(0)).alias("g_n"))
    w = w.join(bounds, "invoice_id", "left")
    if profile == S.PROFILE_OPEN_ONLY:
        w = w.withColumns({"po_number": F.coalesce("p_max", "po_number"), "area_nummber": F.coalesce("a_max", "area_nummber")})
    else:
        w = w.withColumns({"po_number": F.when(L.unambiguous(), F.col("p_min")).otherwise(F.col("po_number")),
                           "area_nummber": F.when(L.unambiguous(), F.col("a_min")).otherwise(F.col("area_nummber"))})

    # 7. audit of the region's touched rows, also those registered by an earlier run
    checked = (F.col("touched") & F.col("x_run").isNotNull() & F.coalesce(F.col("region") == F.col("x_region"), F.lit(False))
               & F.col("error_flag").isNotNull() & (F.col("error_flag") != "Y"))
    audit = F.when(checked, L.audit_message(F.coalesce("g_n", F.lit(0)), profile))
    w = w.withColumn("g_audit", audit)
    w = w.withColumns({"sent_status": F.when(F.col("g_audit").isNull(), F.col("sent_status")),
                       "error_desc": F.coalesce("g_audit", "error_desc")})

    updated = w.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.INVOICE_LEDGER.fields])
    processed = w.select("invoice_id", "last.prior_status", "last.payment", "sent_status", "inv_status_code", "error_flag", "error_desc",
                         "last.outcome", "last.encoded", F.col("g_audit").isNotNull().alias("audit_reset"))
    untouched = ledger.join(sel.select("invoice_id"), "invoice_id", "left_anti").select(*ledger_cols)
    return ExtractResult(untouched.unionByName(updated), updated, processed, L.describe_rejects(rows.where("rejected"), own_lines), seen.get)
