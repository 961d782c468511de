"""Table schemas and the fixed values the business rules depend on.

Money is ``decimal(24,6)`` so sub-cent digits stay visible to the encoder;
identifiers are 64-bit; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(24, 6)
WIDE_MONEY = DecimalType(38, 6)

AUDIT_COLS = ["creation_date", "created_by", "last_update_date", "last_updated_by", "last_update_login"]
ATTRIBUTE_COLS = [f"attribute{i}" for i in range(1, 6)]

# The eleven cost buckets, in ledger column order; a line's tag must equal one
# of these upper-case names exactly.
BUCKETS = ["BO", "DT", "AD", "HB", "FI", "FP", "MC2", "MT", "LT", "MD", "IC"]
BUCKET_COLS = [b.lower() for b in BUCKETS]
# Buckets that make up the invoice total (MT, LT, MD and IC are left out).
TOTAL_BUCKET_COLS = ["bo", "ad", "dt", "mc2", "fp", "fi", "hb"]
# Header amounts that are encoded next to the buckets.
HEADER_AMOUNT_COLS = ["dealer_invoice_amt", "service_vehicle_tax_amt", "fact_invoice_rebate_amt"]
ENCODED_AMOUNT_COLS = HEADER_AMOUNT_COLS + BUCKET_COLS

# Countries whose vehicles keep the org id found in the lookup list.
FLEET_COUNTRIES = ["A2", "NZ", "AU", "HA", "HF", "HL", "HN", "CN", "BJ", "SH", "SA", "AA", "AN",
                   "BE", "FR", "F3", "G2", "GE", "IT", "I2", "LU", "NE", "NF", "SP", "SZ", "UK"]
FLEET_LOOKUP_TYPE = "FLEET_COUNTRY_ORG"

# Fixed-width vehicle record layout: (field, 1-based start, length).  Position 114 is unused.
VEHICLE_LAYOUT = [
    ("country", 1, 2), ("unit", 3, 10), ("license", 13, 10), ("vin", 23, 18),
    ("model_yr", 41, 2), ("veh_desc", 43, 5), ("model", 48, 20), ("mileage", 68, 7),
    ("cv_indicator", 75, 1), ("area_num", 76, 5), ("type_code", 81, 1),
    ("safety_recall", 82, 10), ("delivery_date", 92, 8), ("mdl_code", 100, 4),
    ("rte_cls", 104, 3), ("engine_size", 107, 6), ("status_code", 113, 1),
    ("service_date", 115, 8),
]
VEHICLE_FIELDS = [name for name, _, _ in VEHICLE_LAYOUT]
VEHICLE_DATE_FIELDS = ["delivery_date", "service_date"]
# Characters 18-19 of a load file name give its file type; type 01 drives the feed.
FILE_TYPE_START, FILE_TYPE_FEED = 18, "01"

# Fixed message texts written to the ledger.  {n} is the invoice number, {o} the org id.
MSG_CREDIT_NOTE = "Credit notes set to Manual status in current instance of program"
MSG_VIN = "Invoice number {n}--VIN is not in correct format "
MSG_MULTI_CONV_PO = "Invoice number {n} Organization id {o}---Matched with multiple PO "
MSG_MULTI_PO_HEADER = "Invoice number {n} Organization id {o}--Matched with multiple PO "
MSG_COMPANY = ";distribution lines having different company code for Invoice number {n} Organization id {o}"
MSG_UNKNOWN_BUCKET = ";Bucket code not found in bucket mapping table."
MSG_NO_LINES = "No Lines Data imported to ATP tables"
MSG_NO_AREA = "Area Number Missing"
MSG_NO_PO = "PO Number Missing"
# Encoded form of zero (and of NULL).
ENCODED_ZERO = "0000000000{"
DEFAULT_AREA = "00000"

# Ledger column widths in UTF-8 bytes, keyed by the header column copied into them.
LEDGER_WIDTHS = {"invoice_date": 10, "region": 10, "inv_type": 25, "segment1": 30, "check_date": 30,
                 "plate_number": 40, "invoice_number": 150, "vin": 150, "payment": 1}
LEDGER_DEFAULT_WIDTH = 100
# Staging column widths in UTF-8 bytes.
HEADER_STAGING_WIDTHS = {"payment": 1, "region": 10, "invoice_date": 30, "check_date": 30,
                         **{a: 240 for a in ATTRIBUTE_COLS}}
STAGING_DEFAULT_WIDTH = 100


def _fields(spec: str) -> list[StructField]:
    types = {"long": LongType(), "str": StringType(), "money": MONEY, "ts": TimestampNTZType(),
             "date": DateType(), "bool": BooleanType()}
    out = []
    for item in spec.split():
        name, kind = item.split(":")
        out.append(StructField(name, types[kind], True))
    return out


AUDIT_SPEC = "creation_date:ts created_by:long last_update_date:ts last_updated_by:long last_update_login:long"

INVOICE_HEADERS = StructType(_fields(
    "invoice_id:long po_header_id:long org_id:long vendor_id:long dealer_invoice_amt:money "
    "service_vehicle_tax_amt:money fact_invoice_rebate_amt:money inv_type:str org_name:str vin:str "
    "invoice_number:str plate_number:str segment1:str vendor_name:str vendor_site_code:str "
    "wfapproval_status:str payment:str invoice_date:str check_date:str region:str attribute1:str "
    "attribute2:str attribute3:str attribute4:str attribute5:str " + AUDIT_SPEC + " oic_instance_id:str"))

INVOICE_LINES = StructType(_fields(
    "invoice_id:long ccid:long org_id:long po_distribution_id:long line_number:long po_header_id:long "
    "amount:money discount:money inv_line_type:str conv_po_num:str line_type:str segment1:str segment5:str "
    "segment6:str po_segment1:str cancel_flag:str interface_source_code:str lookup_code:str tag:str "
    + AUDIT_SPEC + " oic_instance_id:str"))

INVOICE_LEDGER = StructType(_fields(
    "record_id:long invoice_id:long vendor_id:long po_header_id:long org_id:long dealer_invoice_amt:money "
    "service_vehicle_tax_amt:money fact_invoice_rebate_amt:money "
    + " ".join(f"{b}:money" for b in BUCKET_COLS) + " "
    + " ".join(f"frm_{c}:str" for c in ENCODED_AMOUNT_COLS) + " sum_of_amounts:str format_zero:str "
    "vendor_name:str organization:str po_number:str area_nummber:str vendor_site_code:str sent_status:str "
    "inv_status_code:str payment_flag:str error_flag:str error_desc:str invoice_number:str vin:str "
    "invoice_date:str inv_type:str vendor_number:str plate_number:str payment_date:str region:str "
    "attribute1:str attribute2:str attribute3:str attribute4:str attribute5:str " + AUDIT_SPEC
    + " oic_instance_id:str"))

INVOICE_BACKLOG = StructType(_fields(
    "oic_instance_id:str sent_vision:str file_name:str invoice_number:str vin:str region:str load_status:str "
    "error_message:str creation_date:ts created_by:str last_update_date:ts last_updated_by:str"))

VEHICLE_RECORDS = StructType(_fields("record_id:long oic_instance_id:str vehicle_record:str"))

LOAD_RUNS = StructType(_fields("oic_instance_id:str file_name:str object_number:str invoked_by:str started_at:ts"))

VEHICLE_MASTER = StructType(_fields(
    " ".join(f"{f}:{'date' if f in VEHICLE_DATE_FIELDS else 'str'}" for f in VEHICLE_FIELDS)
    + " oracle_instance_id:str file_name:str object_number:str created_by:str last_updated_by:str org_id:str "
    "record_status:str data_retention_flag:str creation_date:ts last_update_date:ts"))

VEHICLE_FEED = StructType(_fields(
    "batch_id:str vs_value:str country:str action:str status:str err_message:str created_by:str "
    "creation_date:ts last_updated_by:str last_update_date:ts oracle_instance_id:str batch_no:long"))

RETENTION_REQUESTS = StructType(_fields("unit:str license:str"))

ORG_LOOKUPS = StructType(_fields("lookup_type:str lookup_code:str meaning:str"))

TABLES = {
    "invoice_headers": INVOICE_HEADERS,
    "invoice_lines": INVOICE_LINES,
    "invoice_ledger": INVOICE_LEDGER,
    "invoice_ledger_next": INVOICE_LEDGER,
    "invoice_backlog": INVOICE_BACKLOG,
    "vehicle_records": VEHICLE_RECORDS,
    "load_runs": LOAD_RUNS,
    "vehicle_master": VEHICLE_MASTER,
    "vehicle_feed": VEHICLE_FEED,
    "retention_requests": RETENTION_REQUESTS,
    "org_lookups": ORG_LOOKUPS,
}

# Line columns that identify a distribution line: everything but the audit columns.
LINE_KEY_COLS = [f.name for f in INVOICE_LINES.fields if f.name not in AUDIT_COLS]
# Tie-break order for lines sharing a line number: the other line columns in table order.
LINE_TIEBREAK_COLS = [c for c in LINE_KEY_COLS if c not in ("invoice_id", "line_number", "oic_instance_id")]
HEADER_KEY_COLS = [f.name for f in INVOICE_HEADERS.fields]
