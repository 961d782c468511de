"""Invoice-side queries: header selection, gates, ledger upkeep, amounts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.overpunch import encode_overpunch
from fleetledger.jobs import params
from fleetledger.jobs.params import INVOICE_PARAMS_SQL, LEDGER_RUN_SQL
from fleetledger.operators import ledger as L
from fleetledger.operators import selection as S
from fleetledger.operators.common import exact_eq, exact_in
from fleetledger.sources import store
from fleetledger.sources.staging import load_invoice_staging
from fleetledger.sources.tables import Tables, read_table
from fleetledger.session import scratch_path


def _scope(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    headers = t.invoice_headers
    region, run = params.invoice_region_run(headers)
    return t, headers, region, run


def header_run_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Headers of the busiest region and run, as every extract call reads them."""
    t, headers, region, run = _scope(spark, folder)
    headers = t.scoped("invoice_headers", region=region, oic_instance_id=run)
    return S.header_run_scan(headers, region, run).select(
        "invoice_id", "invoice_number", "region", "oic_instance_id", "payment", "dealer_invoice_amt")


HEADER_RUN_SCAN_SQL = f"""WITH {INVOICE_PARAMS_SQL}
SELECT invoice_id, invoice_number, hdr.region, oic_instance_id, payment, dealer_invoice_amt
FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run"""


def pending_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    t, headers, region, run = _scope(spark, folder)
    return S.invoice_count(t.scoped("invoice_headers", region=region, oic_instance_id=run), region, run)


PENDING_INVOICE_COUNT_SQL = f"""WITH {INVOICE_PARAMS_SQL}
SELECT CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoice_count
FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run"""


def pending_counts_all(spark: SparkSession, folder: str) -> DataFrame:
    return S.pending_counts_all(Tables(spark, folder).invoice_headers)


PENDING_COUNTS_ALL_SQL = f"""WITH {params.HEADERS_CLEAN_SQL}
SELECT region, oic_instance_id, CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoice_count,
       CAST(count(*) AS BIGINT) AS header_rows
FROM hdr WHERE region IS NOT NULL AND oic_instance_id IS NOT NULL GROUP BY region, oic_instance_id"""


def _pending(spark: SparkSession, folder: str, profile: str = S.PROFILE_REPROCESS):
    t, headers, region, run = _scope(spark, folder)
    scan_run = run if profile == S.PROFILE_REPROCESS else None
    headers = t.scoped("invoice_headers", region=region, oic_instance_id=scan_run)
    return t, S.pending(headers, t.invoice_ledger, region, run, profile), region, run


# Distinct in-scope header rows with the prior status of the reprocess profile.
_PENDING_SQL = f"""WITH {INVOICE_PARAMS_SQL},
scoped AS (SELECT DISTINCT hdr.* FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run),
pend AS (SELECT s.*, CASE WHEN l.sent_status IN ('Paid', 'Manual') THEN NULL ELSE l.sent_status END AS prior_status,
                l.invoice_id IS NOT NULL AS in_ledger
         FROM scoped s LEFT JOIN invoice_ledger l ON s.invoice_id = l.invoice_id)"""


def pending_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    return p.select("invoice_id", "payment", "oic_instance_id", "prior_status", "in_ledger")


PENDING_REPROCESS_SQL = _PENDING_SQL + """
SELECT invoice_id, payment, oic_instance_id, prior_status, in_ledger FROM pend"""


def pending_open_only(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder, S.PROFILE_OPEN_ONLY)
    return p.select("invoice_id", "payment", "oic_instance_id", "prior_status")


PENDING_OPEN_ONLY_SQL = f"""WITH {INVOICE_PARAMS_SQL},
scoped AS (SELECT DISTINCT hdr.* FROM hdr, p WHERE hdr.region = p.region)
SELECT s.invoice_id, s.payment, s.oic_instance_id, l.sent_status AS prior_status
FROM scoped s LEFT JOIN invoice_ledger l ON s.invoice_id = l.invoice_id, p
WHERE coalesce(l.sent_status NOT IN ('Paid', 'Manual'), true)
  AND (coalesce(s.oic_instance_id = p.run, false) OR l.sent_status IS NULL)"""


def pending_invoice_page(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    return S.invoice_page(p, params.PAGE_OFFSET, params.PAGE_LIMIT)


PENDING_INVOICE_PAGE_SQL = _PENDING_SQL + f"""
SELECT invoice_id, invoice_number, payment, prior_status FROM pend
ORDER BY invoice_id NULLS LAST, invoice_number NULLS LAST, payment NULLS LAST, prior_status NULLS LAST
LIMIT {params.PAGE_LIMIT} OFFSET {params.PAGE_OFFSET}"""


def skip_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    return S.disposition(p).select("invoice_id", "payment", "prior_status", "disposition")


SKIP_UNCHANGED_SQL = _PENDING_SQL + """
SELECT invoice_id, payment, prior_status,
  CASE WHEN payment = 'N' AND prior_status = 'Error' THEN 'skip_error'
       WHEN dealer_invoice_amt < 0 THEN 'credit_note'
       WHEN payment = 'N' AND prior_status = 'Sent' THEN 'skip_sent'
       ELSE 'continue' END AS disposition
FROM pend"""


def credit_note_routing(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    return S.credit_notes(p)


CREDIT_NOTE_ROUTING_SQL = _PENDING_SQL + f"""
SELECT invoice_id, 'Manual' AS sent_status, 'Y' AS error_flag, '{schemas.MSG_CREDIT_NOTE}' AS error_desc
FROM pend WHERE NOT coalesce(payment = 'N' AND prior_status = 'Error', false) AND dealer_invoice_amt < 0"""


def vin_format_check(spark: SparkSession, folder: str) -> DataFrame:
    return S.vin_format_check(Tables(spark, folder).invoice_headers)


VIN_FORMAT_CHECK_SQL = f"""WITH {params.HEADERS_CLEAN_SQL}
SELECT DISTINCT invoice_id, invoice_number, vin,
  'Invoice number ' || coalesce(invoice_number, '') || '--VIN is not in correct format ' AS error_desc
FROM hdr WHERE vin IS NOT NULL AND NOT regexp_full_match(vin, '[A-Za-z0-9 ]{{17}}')"""


def _valid_rows(p: DataFrame) -> DataFrame:
    d = S.disposition(p)
    return d.where(F.col("disposition") == "continue")


def status_transition(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    out = L.status_transition(_valid_rows(p))
    return out.select("invoice_id", "prior_status", "payment", "new_status", "status_code",
                      F.col("new_payment_flag").alias("payment_flag"), F.col("new_payment_date").alias("payment_date"))


STATUS_TRANSITION_SQL = _PENDING_SQL + """,
v AS (SELECT * FROM pend WHERE NOT coalesce(payment = 'N' AND prior_status IN ('Error', 'Sent'), false)
      AND NOT coalesce(dealer_invoice_amt < 0, false)),
s AS (SELECT *,
  CASE WHEN prior_status IS NULL THEN
         CASE WHEN payment IN ('Y', 'P') THEN 'Paid' WHEN payment = 'N' THEN 'Sent'
              WHEN in_ledger THEN 'N' ELSE NULL END
       WHEN prior_status = 'N' THEN CASE WHEN payment IN ('Y', 'P') THEN 'Paid' ELSE 'N' END
       WHEN prior_status = 'Sent' THEN CASE WHEN payment = 'Y' THEN 'Paid' ELSE 'Sent' END
       WHEN prior_status = 'Error' THEN CASE WHEN payment = 'Y' THEN 'Sent' ELSE 'Error' END
       ELSE prior_status END AS new_status,
  CASE WHEN prior_status IS NULL THEN 'A' WHEN prior_status = 'Sent' THEN 'P'
       WHEN prior_status = 'Error' AND payment = 'Y' THEN 'A' ELSE NULL END AS status_code
  FROM v)
SELECT invoice_id, prior_status, payment, new_status, status_code,
  CASE WHEN new_status = 'Paid' THEN payment END AS payment_flag,
  CASE WHEN new_status = 'Paid' THEN check_date END AS payment_date
FROM s"""


def error_routing(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    rows = _valid_rows(p).where(S.allows_line_work())
    errs = L.bucket_mapping_errors(t.scoped("invoice_lines", oic_instance_id=run))
    j = rows.join(errs, ["invoice_id", "oic_instance_id"], "left_semi")
    return j.select("invoice_id", "payment", "prior_status",
                    L.route_status(F.col("payment"), F.col("prior_status")).alias("new_status"),
                    F.lit("Y").alias("error_flag"))


ERROR_ROUTING_SQL = _PENDING_SQL + """,
v AS (SELECT * FROM pend WHERE NOT coalesce(payment = 'N' AND prior_status IN ('Error', 'Sent'), false)
      AND NOT coalesce(dealer_invoice_amt < 0, false) AND (prior_status IS NULL OR prior_status IN ('N', 'Error')))
SELECT invoice_id, payment, prior_status,
  CASE WHEN payment = 'Y' AND (prior_status IS NULL OR prior_status IN ('Error', 'Sent')) THEN 'Manual' ELSE 'Error' END
    AS new_status, 'Y' AS error_flag
FROM v WHERE EXISTS (SELECT 1 FROM invoice_lines l WHERE l.invoice_id = v.invoice_id
  AND l.oic_instance_id = v.oic_instance_id AND l.line_type IS NOT NULL AND l.line_type <> 'TAX'
  AND (l.tag IS NULL OR l.tag NOT IN ('BO','DT','AD','HB','FI','FP','MC2','MT','LT','MD','IC')))"""


def line_attachment(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    return S.attach_lines(p, t.scoped("invoice_lines", oic_instance_id=run)).select(
        "invoice_id", "line_number", "tag", "amount", "discount", "line_type")


LINE_ATTACHMENT_SQL = _PENDING_SQL + f""",
k AS (SELECT DISTINCT invoice_id, oic_instance_id FROM pend
      WHERE (prior_status IS NULL OR prior_status IN ('N', 'Error')) AND oic_instance_id IS NOT NULL),
d AS (SELECT DISTINCT {", ".join("l." + c for c in schemas.LINE_KEY_COLS)} FROM invoice_lines l
      JOIN k ON l.invoice_id = k.invoice_id AND l.oic_instance_id = k.oic_instance_id)
SELECT invoice_id, line_number, tag, amount, discount, line_type FROM d"""


REGISTRATION_COLS = ["invoice_id", "invoice_number", "vin", "region", "invoice_date", "oic_instance_id",
                     "vendor_number", "organization", "payment_flag", "payment_date", "sent_status", "error_flag",
                     "created_by"]


def invoice_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Register unseen in-scope invoices and append them to a ledger table under the checkpoint folder."""
    t, _, region, run = _scope(spark, folder)
    scoped = S.header_run_scan(t.scoped("invoice_headers", region=region, oic_instance_id=run), region, run)
    ledger = t.invoice_ledger
    new = L.assign_record_ids(L.registration_rows(scoped, ledger, run), ledger)
    base = scratch_path(spark, "ledger")
    store.write_snapshot(ledger, base)
    written = spark.read.schema(schemas.INVOICE_LEDGER).parquet(store.append(new.select(*ledger.columns), base))
    return written.select(*REGISTRATION_COLS)


_LEDGER_FITS_SQL = " AND ".join(
    f"coalesce(octet_length(encode(hdr.{c})) <= {L.ledger_width(c)}, true)" for c in L.LEDGER_COPIED_TEXT)

INVOICE_REGISTRATION_SQL = f"""WITH {INVOICE_PARAMS_SQL},
c AS (SELECT hdr.invoice_id, invoice_number, vin, hdr.region, invoice_date, oic_instance_id,
             segment1 AS vendor_number, org_name AS organization, payment AS payment_flag,
             check_date AS payment_date
      FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run AND hdr.invoice_id IS NOT NULL
        AND {_LEDGER_FITS_SQL}
        AND hdr.invoice_id NOT IN (SELECT invoice_id FROM invoice_ledger WHERE invoice_id IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY invoice_number NULLS LAST, vin NULLS LAST,
        region NULLS LAST, invoice_date NULLS LAST, oic_instance_id NULLS LAST, vendor_number NULLS LAST,
        organization NULLS LAST, payment_flag NULLS LAST, payment_date NULLS LAST) AS rn FROM c)
SELECT invoice_id, invoice_number, vin, region, invoice_date, oic_instance_id, vendor_number, organization,
       payment_flag, payment_date, CAST(NULL AS VARCHAR) AS sent_status, 'N' AS error_flag,
       CAST(-1 AS BIGINT) AS created_by
FROM r WHERE rn = 1"""


def invoice_extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices of the busiest run that its extract can't register, written to a rejects table under the checkpoint folder."""
    t, _, region, run = _scope(spark, folder)
    scoped = S.header_run_scan(t.scoped("invoice_headers", region=region, oic_instance_id=run), region, run)
    rejects = L.registration_rejects(scoped, t.invoice_ledger, t.scoped("invoice_lines", oic_instance_id=run))
    return spark.read.schema(rejects.schema).parquet(store.append(rejects, scratch_path(spark, "extract_rejects")))


_TOO_LONG_SQL = ", ".join(f"CASE WHEN octet_length(encode({c})) > {L.ledger_width(c)} THEN '{c}' END" for c in sorted(L.LEDGER_COPIED_TEXT))

INVOICE_EXTRACT_REJECTS_SQL = f"""WITH {INVOICE_PARAMS_SQL},
new AS (SELECT invoice_id, oic_instance_id, list_filter([{_TOO_LONG_SQL}], lambda x: x IS NOT NULL) AS names
        FROM hdr WHERE region = (SELECT region FROM p) AND oic_instance_id = (SELECT run FROM p)
          AND invoice_id NOT IN (SELECT invoice_id FROM invoice_ledger)),
r AS (SELECT invoice_id, list_sort(list_distinct(flatten(list(names)))) AS names FROM new
      GROUP BY invoice_id HAVING min(len(names)) > 0)
SELECT invoice_id, array_to_string(names, ',') AS too_long,
       (SELECT count(*) FROM invoice_lines l WHERE l.invoice_id = r.invoice_id AND l.oic_instance_id = (SELECT run FROM p)) AS line_rows
FROM r"""


def invoice_requeue(spark: SparkSession, folder: str) -> DataFrame:
    t, p, region, run = _pending(spark, folder)
    rows = L.requeue_rows(p, t.invoice_ledger, run)
    base = scratch_path(spark, "ledger")
    store.write_snapshot(L.requeue(t.invoice_ledger, rows), base)
    after = store.read_snapshot(spark, base, t.invoice_ledger.schema)
    return after.join(rows, "invoice_id", "left_semi").select("invoice_id", "sent_status", "oic_instance_id", "error_desc")


INVOICE_REQUEUE_SQL = _PENDING_SQL + """
SELECT DISTINCT invoice_id, 'N' AS sent_status, (SELECT run FROM p) AS oic_instance_id,
       CAST(NULL AS VARCHAR) AS error_desc
FROM pend WHERE in_ledger AND prior_status IS NULL"""


def ledger_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Next ledger for the busiest run, written as a new snapshot and read back."""
    t, _, region, run = _scope(spark, folder)
    scoped = S.header_run_scan(t.scoped("invoice_headers", region=region, oic_instance_id=run), region, run)
    nxt = L.merge_ledger(t.invoice_ledger, scoped, run)
    base = scratch_path(spark, "ledger")
    written = store.write_snapshot(nxt, base)
    return spark.read.schema(schemas.INVOICE_LEDGER).parquet(written).select(
        "invoice_id", "sent_status", "oic_instance_id", "error_flag", "error_desc")


LEDGER_MERGE_SQL = f"""WITH {INVOICE_PARAMS_SQL},
scoped AS (SELECT DISTINCT hdr.invoice_id FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run),
fit AS (SELECT DISTINCT hdr.invoice_id FROM hdr, p WHERE hdr.region = p.region AND hdr.oic_instance_id = p.run
        AND hdr.invoice_id IS NOT NULL AND {_LEDGER_FITS_SQL})
SELECT l.invoice_id,
  CASE WHEN s.invoice_id IS NOT NULL AND (l.sent_status IS NULL OR l.sent_status IN ('Paid', 'Manual'))
       THEN 'N' ELSE l.sent_status END AS sent_status,
  CASE WHEN s.invoice_id IS NOT NULL AND (l.sent_status IS NULL OR l.sent_status IN ('Paid', 'Manual'))
       THEN (SELECT run FROM p) ELSE l.oic_instance_id END AS oic_instance_id,
  l.error_flag,
  CASE WHEN s.invoice_id IS NOT NULL AND (l.sent_status IS NULL OR l.sent_status IN ('Paid', 'Manual'))
       THEN NULL ELSE l.error_desc END AS error_desc
FROM invoice_ledger l LEFT JOIN scoped s ON l.invoice_id = s.invoice_id
UNION ALL
SELECT f.invoice_id, NULL, (SELECT run FROM p), 'N', NULL FROM fit f
WHERE f.invoice_id NOT IN (SELECT invoice_id FROM invoice_ledger)"""


def ledger_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    new = (t.invoice_headers.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
           .join(t.invoice_ledger.select("invoice_id"), "invoice_id", "left_anti"))
    return L.assign_record_ids(new, t.invoice_ledger).select("invoice_id", "record_id")


LEDGER_RECORD_IDS_SQL = """WITH n AS (SELECT DISTINCT invoice_id FROM invoice_headers WHERE invoice_id IS NOT NULL
  AND invoice_id NOT IN (SELECT invoice_id FROM invoice_ledger))
SELECT invoice_id, CAST(coalesce((SELECT max(record_id) FROM invoice_ledger), 0)
  + row_number() OVER (ORDER BY invoice_id) AS BIGINT) AS record_id FROM n"""


def ledger_constraint_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return L.ledger_constraint_rejects(Tables(spark, folder).invoice_headers)


LEDGER_CONSTRAINT_REJECTS_SQL = f"""WITH {params.HEADERS_CLEAN_SQL},
d AS (SELECT DISTINCT * FROM hdr),
dup AS (SELECT invoice_id FROM d WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1)
SELECT invoice_id, 'duplicate_key' AS reason FROM d WHERE invoice_id IN (SELECT invoice_id FROM dup)
""" + "".join(
    f"UNION ALL SELECT invoice_id, 'too_long:{c}' FROM d WHERE octet_length(encode({c})) > {L.ledger_width(c)}\n"
    for c in L.LEDGER_COPIED_TEXT)


def amount_encoding(spark: SparkSession, folder: str) -> DataFrame:
    h = Tables(spark, folder).invoice_headers
    amounts = h.select(F.explode(F.array(*[F.col(c) for c in schemas.HEADER_AMOUNT_COLS])).alias("amount")).distinct()
    return amounts.select("amount", encode_overpunch(F.col("amount")).alias("encoded"))


AMOUNT_ENCODING_SQL = """WITH a AS (
  SELECT dealer_invoice_amt AS amount FROM invoice_headers UNION SELECT service_vehicle_tax_amt FROM invoice_headers
  UNION SELECT fact_invoice_rebate_amt FROM invoice_headers),
c AS (SELECT amount, abs(amount) * 100 AS cents FROM a)
SELECT amount, CASE
  WHEN amount IS NULL OR amount = 0 THEN '0000000000{'
  WHEN cents <> floor(cents) THEN NULL
  ELSE CAST(CAST(floor(cents / 10) AS DECIMAL(38,0)) AS VARCHAR)
       || substr(CASE WHEN amount > 0 THEN '{ABCDEFGHI' ELSE '}JKLMNOPQR' END, CAST(cents % 10 AS INTEGER) + 1, 1)
  END AS encoded FROM c"""


def encoded_amount_check(spark: SparkSession, folder: str) -> DataFrame:
    return L.encoded_amount_check(Tables(spark, folder).invoice_ledger)


ENCODED_AMOUNT_CHECK_SQL = """WITH x AS (
""" + "\nUNION ALL ".join(
    f"SELECT record_id, '{c}' AS column_name, {c} AS stored, frm_{c} AS txt FROM invoice_ledger "
    f"WHERE {c} IS NOT NULL AND frm_{c} IS NOT NULL" for c in schemas.ENCODED_AMOUNT_COLS) + """),
y AS (SELECT *, CASE WHEN regexp_full_match(txt, '[0-9]+[{}A-R]') THEN
    CAST((CAST(substr(txt, 1, length(txt) - 1) AS DECIMAL(38,0)) * 10
      + (CASE WHEN instr('{ABCDEFGHI', right(txt, 1)) > 0 THEN instr('{ABCDEFGHI', right(txt, 1)) - 1
              ELSE instr('}JKLMNOPQR', right(txt, 1)) - 1 END))
      * (CASE WHEN instr('{ABCDEFGHI', right(txt, 1)) > 0 THEN 1 ELSE -1 END) / 100 AS DECIMAL(24,6))
  END AS decoded FROM x)
SELECT record_id, column_name, stored, decoded FROM y
WHERE decoded IS NULL OR (CASE WHEN column_name = 'ic' THEN abs(decoded) <> abs(stored) ELSE decoded <> stored END)"""


def bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    return L.bucket_totals(Tables(spark, folder).invoice_ledger)


BUCKET_TOTALS_SQL = """SELECT record_id, invoice_id,
  CAST(coalesce(bo,0) + coalesce(ad,0) + coalesce(dt,0) + coalesce(mc2,0) + coalesce(fp,0) + coalesce(fi,0)
       + coalesce(hb,0) AS DECIMAL(24,6)) AS total, CAST(abs(ic) AS DECIMAL(24,6)) AS ic_stored
FROM invoice_ledger"""


def vendor_bucket_totals(spark: SparkSession, folder: str) -> DataFrame:
    lg = Tables(spark, folder).invoice_ledger
    sums = [F.sum(F.coalesce(F.col(b), F.lit(0))).cast(schemas.WIDE_MONEY).alias(b)
            for b in schemas.BUCKET_COLS if b != "ic"]
    return lg.groupBy("vendor_id", "region").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"), *sums,
        F.sum(L.bucket_total()).cast(schemas.WIDE_MONEY).alias("total"),
        F.sum(F.coalesce(F.abs(F.col("ic")), F.lit(0))).cast(schemas.WIDE_MONEY).alias("ic_abs"))


VENDOR_BUCKET_TOTALS_SQL = "SELECT vendor_id, region, CAST(count(*) AS BIGINT) AS invoices, " + ", ".join(
    f"CAST(sum(coalesce({b},0)) AS DECIMAL(38,6)) AS {b}" for b in schemas.BUCKET_COLS if b != "ic") + """,
  CAST(sum(coalesce(bo,0) + coalesce(ad,0) + coalesce(dt,0) + coalesce(mc2,0) + coalesce(fp,0) + coalesce(fi,0)
      + coalesce(hb,0)) AS DECIMAL(38,6)) AS total,
  CAST(sum(coalesce(abs(ic),0)) AS DECIMAL(38,6)) AS ic_abs
FROM invoice_ledger GROUP BY vendor_id, region"""


def ledger_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    lg = Tables(spark, folder).invoice_ledger
    return lg.groupBy("region", "sent_status", "inv_status_code", "error_flag").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.sum("dealer_invoice_amt").cast(schemas.WIDE_MONEY).alias("dealer_amount"))


LEDGER_STATUS_SUMMARY_SQL = """SELECT region, sent_status, inv_status_code, error_flag,
  CAST(count(*) AS BIGINT) AS invoices, CAST(sum(dealer_invoice_amt) AS DECIMAL(38,6)) AS dealer_amount
FROM invoice_ledger GROUP BY region, sent_status, inv_status_code, error_flag"""


def po_area_unique(spark: SparkSession, folder: str) -> DataFrame:
    return L.po_area_unique(Tables(spark, folder).invoice_lines)


PO_AREA_UNIQUE_SQL = """WITH g AS (SELECT invoice_id,
  count(DISTINCT CASE WHEN line_type = 'ITEM' THEN NULLIF(po_segment1, '') END) AS np,
  min(CASE WHEN line_type = 'ITEM' THEN NULLIF(po_segment1, '') END) AS po,
  count(DISTINCT NULLIF(lookup_code, '')) AS na, min(NULLIF(lookup_code, '')) AS ar
  FROM invoice_lines GROUP BY invoice_id)
SELECT invoice_id, (np = 1 AND na = 1) AS resolved,
  CASE WHEN np = 1 AND na = 1 THEN po END AS po_number, CASE WHEN np = 1 AND na = 1 THEN ar END AS area FROM g"""


def po_area_max(spark: SparkSession, folder: str) -> DataFrame:
    return L.po_area_max(Tables(spark, folder).invoice_lines)


PO_AREA_MAX_SQL = """SELECT invoice_id, max(CASE WHEN line_type = 'ITEM' THEN NULLIF(po_segment1, '') END) AS po_number,
  max(NULLIF(lookup_code, '')) AS area FROM invoice_lines GROUP BY invoice_id"""


def po_prefix_strip(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).invoice_lines
    d = lines.select("invoice_id", "conv_po_num", "interface_source_code").distinct()
    return d.withColumn("po_number", L.strip_po_prefix(F.col("conv_po_num"), F.col("interface_source_code")))


PO_PREFIX_STRIP_SQL = """WITH d AS (SELECT DISTINCT invoice_id, NULLIF(conv_po_num, '') AS conv_po_num,
  NULLIF(interface_source_code, '') AS interface_source_code FROM invoice_lines)
SELECT invoice_id, conv_po_num, interface_source_code,
  CASE WHEN upper(interface_source_code) = 'ARIBA' THEN NULLIF(substr(conv_po_num, 3), '') ELSE conv_po_num END
    AS po_number FROM d"""


def completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    t, headers, region, _ = _scope(spark, folder)
    run = params.ledger_run(t.invoice_ledger, region)
    return L.audit_completeness(t.scoped("invoice_ledger", region=region, oic_instance_id=run),
                                t.scoped("invoice_lines", oic_instance_id=run), region, run)


COMPLETENESS_AUDIT_SQL = f"""WITH {LEDGER_RUN_SQL},
c AS (SELECT l.*, (SELECT count(*) FROM invoice_lines x WHERE x.invoice_id = l.invoice_id
        AND x.oic_instance_id = pl.run) AS n
      FROM invoice_ledger l, pl WHERE l.region = pl.region AND l.oic_instance_id = pl.run
        AND l.error_flag IS NOT NULL AND l.error_flag <> 'Y'),
m AS (SELECT invoice_id, CASE WHEN n = 0 THEN '{schemas.MSG_NO_LINES}'
        WHEN po_number IS NULL OR starts_with(po_number, '0000') THEN coalesce(error_desc, '') || '{schemas.MSG_NO_PO}'
        WHEN area_nummber IS NULL OR area_nummber = '00000' THEN '{schemas.MSG_NO_AREA}' END AS error_desc FROM c)
SELECT invoice_id, CAST(NULL AS VARCHAR) AS sent_status, error_desc FROM m WHERE error_desc IS NOT NULL"""


def orphan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.orphan_lines(t.invoice_lines, t.invoice_headers)


ORPHAN_INVOICE_LINES_SQL = """SELECT invoice_id, oic_instance_id, CAST(count(*) AS BIGINT) AS line_rows,
  CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,6)) AS total_amount
FROM invoice_lines WHERE invoice_id NOT IN (SELECT invoice_id FROM invoice_headers WHERE invoice_id IS NOT NULL)
GROUP BY invoice_id, oic_instance_id"""


def late_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return S.late_lines(t.invoice_lines, t.invoice_headers)


LATE_INVOICE_LINES_SQL = """WITH hr AS (SELECT DISTINCT invoice_id, NULLIF(oic_instance_id, '') AS header_run FROM invoice_headers),
ln AS (SELECT invoice_id, oic_instance_id AS line_run, count(*) AS n FROM invoice_lines GROUP BY ALL)
SELECT ln.invoice_id, hr.header_run, ln.line_run, CAST(ln.n AS BIGINT) AS line_rows
FROM ln JOIN hr ON ln.invoice_id = hr.invoice_id
WHERE NOT EXISTS (SELECT 1 FROM hr h2 WHERE h2.invoice_id = ln.invoice_id AND h2.header_run = ln.line_run)"""


def backlog_ledger_status(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    keys = t.invoice_backlog.where(F.col("invoice_number").isNotNull()) \
        .select("oic_instance_id", "invoice_number").distinct()
    per_number = t.invoice_ledger.where(F.col("invoice_number").isNotNull()).groupBy("invoice_number").agg(
        F.count(F.lit(1)).cast("long").alias("ledger_rows"),
        F.array_sort(F.collect_set("sent_status")).alias("__st"))
    j = keys.join(per_number, "invoice_number", "left")
    return j.select("oic_instance_id", "invoice_number",
                    F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("long").alias("ledger_rows"),
                    F.when(F.size(F.coalesce(F.col("__st"), F.array())) > 0, F.array_join("__st", ","))
                    .alias("statuses"))


BACKLOG_LEDGER_STATUS_SQL = """WITH k AS (SELECT DISTINCT oic_instance_id, invoice_number FROM invoice_backlog
  WHERE invoice_number IS NOT NULL)
SELECT k.oic_instance_id, k.invoice_number, CAST(count(l.invoice_id) AS BIGINT) AS ledger_rows,
  string_agg(DISTINCT l.sent_status, ',' ORDER BY l.sent_status) AS statuses
FROM k LEFT JOIN invoice_ledger l ON l.invoice_number = k.invoice_number
GROUP BY k.oic_instance_id, k.invoice_number"""


def approx_distinct_vins(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct VINs per region over headers and backlog, from mergeable HLL sketches."""
    t = Tables(spark, folder)
    both = t.invoice_headers.select("region", "vin").unionByName(t.invoice_backlog.select("region", "vin"))
    return both.groupBy("region").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("vin"), 21)), F.lit(0)).cast("long").alias("vins"))


def invoice_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load headers and lines into staging partitioned by run; return the quarantine table."""
    base = scratch_path(spark, "staging")
    return load_invoice_staging(spark, folder, base)


INVOICE_STAGING_LOAD_SQL = f"""WITH {params.HEADERS_CLEAN_SQL},
d AS (SELECT DISTINCT * FROM hdr),
dup AS (SELECT invoice_id FROM d WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1)
SELECT 'invoice_headers' AS table_name, invoice_id, 'null_key' AS reason FROM d WHERE invoice_id IS NULL
UNION ALL SELECT 'invoice_headers', invoice_id, 'duplicate_key' FROM d WHERE invoice_id IN (SELECT invoice_id FROM dup)
""" + "".join(
    f"UNION ALL SELECT 'invoice_headers', invoice_id, 'too_long:{f.name}' FROM d "
    f"WHERE octet_length(encode({f.name})) > "
    f"{schemas.HEADER_STAGING_WIDTHS.get(f.name, schemas.STAGING_DEFAULT_WIDTH)}\n"
    for f in schemas.INVOICE_HEADERS.fields if f.dataType.simpleString() == "string"
) + "".join(
    f"UNION ALL SELECT 'invoice_lines', invoice_id, 'too_long:{f.name}' FROM invoice_lines "
    f"WHERE octet_length(encode(NULLIF({f.name}, ''))) > {schemas.STAGING_DEFAULT_WIDTH}\n"
    for f in schemas.INVOICE_LINES.fields if f.dataType.simpleString() == "string")


def backlog_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the busiest backlog run with their batch of 200."""
    from fleetledger.operators.batching import backlog_batches as batches
    backlog = Tables(spark, folder).invoice_backlog
    return batches(backlog, params.backlog_run(backlog))


BACKLOG_ROWS_SQL = f"""{params.BACKLOG_RUN_SQL},
n AS (SELECT invoice_number, vin, region, row_number() OVER (ORDER BY invoice_number NULLS LAST, vin NULLS LAST,
        region NULLS LAST) AS rn
      FROM invoice_backlog b JOIN pb ON b.oic_instance_id = pb.run),
bb AS (SELECT invoice_number, vin, region, CAST(ceil(rn / 200) AS BIGINT) AS batch_id FROM n)"""

BACKLOG_BATCHES_SQL = f"""WITH {BACKLOG_ROWS_SQL}
SELECT invoice_number, vin, region, batch_id FROM bb"""


def backlog_region_lists(spark: SparkSession, folder: str) -> DataFrame:
    from fleetledger.operators.batching import backlog_lists
    backlog = Tables(spark, folder).invoice_backlog
    return backlog_lists(backlog, params.backlog_run(backlog))


BACKLOG_REGION_LISTS_SQL = f"""WITH {BACKLOG_ROWS_SQL}
SELECT batch_id, string_agg(DISTINCT invoice_number, ',' ORDER BY invoice_number) AS invoice_list,
  string_agg(DISTINCT vin, ',' ORDER BY vin) AS vin_list,
  string_agg(DISTINCT region, ',' ORDER BY region) AS region_list
FROM bb GROUP BY batch_id"""


def ledger_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose status, code or message the following run changed, with old and new values."""
    t = Tables(spark, folder)
    return L.snapshot_diff(t.invoice_ledger, t.invoice_ledger_next)


_DIFF_COLUMNS = ("sent_status", "inv_status_code", "error_desc")
LEDGER_SNAPSHOT_DIFF_SQL = "SELECT record_id, coalesce(n.invoice_id, o.invoice_id) AS invoice_id, " \
    "CASE WHEN o.invoice_id IS NULL THEN 'added' WHEN n.invoice_id IS NULL THEN 'removed' ELSE 'changed' END AS change, " \
    + ", ".join(f"nullif({s}.{c}, '') AS {w}_{c}" for c in _DIFF_COLUMNS for s, w in (("o", "old"), ("n", "new"))) \
    + " FROM invoice_ledger o FULL JOIN invoice_ledger_next n USING (record_id) WHERE o.invoice_id IS NULL OR n.invoice_id IS NULL OR " \
    + " OR ".join(f"nullif(o.{c}, '') IS DISTINCT FROM nullif(n.{c}, '')" for c in _DIFF_COLUMNS)


def invoice_fleet_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger invoices billed for vehicles that the master doesn't have, or has only as de-fleeted."""
    return L.fleet_findings(read_table(spark, folder, "invoice_ledger", normalise=False), Tables(spark, folder).vehicle_master)


INVOICE_FLEET_CHECK_SQL = """WITH m AS (SELECT upper(trim(vin, ' ')) AS k, bool_and(status_code IS NOT DISTINCT FROM 'D') AS gone
  FROM vehicle_master GROUP BY 1)
SELECT record_id, invoice_id, vin, sent_status, dealer_invoice_amt, CASE WHEN m.k IS NULL THEN 'unknown' ELSE 'defleeted' END AS finding
FROM invoice_ledger l LEFT JOIN m ON m.k = upper(trim(l.vin, ' '))
WHERE nullif(trim(l.vin, ' '), '') IS NOT NULL AND coalesce(m.gone, true)"""
