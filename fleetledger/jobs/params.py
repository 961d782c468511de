"""Run parameters chosen from the data: the busiest region, run, load or backlog.

A production caller passes the run it wants; these choosers pick a run that
exists and carries the most rows, with ties broken by the smallest id, so the
same folder always yields the same parameters.  Each chooser returns a single
aggregated row to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators.vehicles import is_feed_file, parse_dates, parse_records

# Fixed parameters of the published queries.
PAGE_OFFSET = 3
PAGE_LIMIT = 5
FEED_BATCH_SIZE = 10
RUN_TS = "2025-04-01 00:00:00"
TODAY = "2025-04-01"


def _busiest(df: DataFrame, col: str):
    row = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(col).asc()).limit(1).collect())
    return row[0][col] if row else None


def invoice_region_run(headers: DataFrame) -> tuple[str, str]:
    """The region with the most header rows, and its run with the most header rows."""
    region = _busiest(headers, "region")
    run = _busiest(headers.where(F.col("region") == region), "oic_instance_id")
    return region, run


def ledger_run(ledger: DataFrame, region: str) -> str:
    """The run with the most ledger rows of ``region``."""
    return _busiest(ledger.where(F.col("region") == region), "oic_instance_id")


def backlog_run(backlog: DataFrame) -> str:
    return _busiest(backlog, "oic_instance_id")


def feed_load(feed: DataFrame) -> str:
    return _busiest(feed, "batch_id")


def load_run(records: DataFrame, load_runs: DataFrame) -> str:
    """The type 01 load run with the most raw records."""
    runs = load_runs.where(is_feed_file(F.col("file_name"))).select("oic_instance_id")
    return _busiest(records.join(runs, "oic_instance_id", "left_semi"), "oic_instance_id")


def loadable_run(records: DataFrame, load_runs: DataFrame) -> str:
    """The type 01 load run with the most raw records among those without an impossible date (or of all, if there is none)."""
    bad = parse_dates(parse_records(records)).where("date_error").select("oic_instance_id").distinct()
    return load_run(records.join(bad, "oic_instance_id", "left_anti"), load_runs) or load_run(records, load_runs)


def master_run(master: DataFrame, load_runs: DataFrame) -> str:
    """The type 01 load run with the most master rows."""
    runs = load_runs.where(is_feed_file(F.col("file_name"))).select(F.col("oic_instance_id").alias("oracle_instance_id"))
    return _busiest(master.join(runs, "oracle_instance_id", "left_semi"), "oracle_instance_id")


# The same choices in SQL, for the DuckDB statements of the query results.
HEADERS_CLEAN_SQL = "hdr AS (SELECT " + ", ".join(
    f"NULLIF({f.name}, '') AS {f.name}" if f.dataType.simpleString() == "string" else f.name
    for f in schemas.INVOICE_HEADERS.fields) + " FROM invoice_headers)"

INVOICE_PARAMS_SQL = HEADERS_CLEAN_SQL + """,
p_region AS (SELECT region FROM hdr WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1),
p AS (SELECT h.region, h.oic_instance_id AS run FROM hdr h JOIN p_region USING (region)
      WHERE h.oic_instance_id IS NOT NULL GROUP BY h.region, h.oic_instance_id
      ORDER BY count(*) DESC, h.oic_instance_id LIMIT 1)"""

LEDGER_RUN_SQL = INVOICE_PARAMS_SQL + """,
pl AS (SELECT l.region, l.oic_instance_id AS run FROM invoice_ledger l JOIN p_region USING (region)
       WHERE l.oic_instance_id IS NOT NULL GROUP BY l.region, l.oic_instance_id
       ORDER BY count(*) DESC, l.oic_instance_id LIMIT 1)"""

BACKLOG_RUN_SQL = """pb AS (SELECT oic_instance_id AS run FROM invoice_backlog WHERE oic_instance_id IS NOT NULL
       GROUP BY oic_instance_id ORDER BY count(*) DESC, oic_instance_id LIMIT 1)"""

FEED_LOAD_SQL = """pf AS (SELECT batch_id AS load FROM vehicle_feed WHERE batch_id IS NOT NULL
       GROUP BY batch_id ORDER BY count(*) DESC, batch_id LIMIT 1)"""

LOAD_RUN_SQL = """pv AS (SELECT r.oic_instance_id AS run FROM vehicle_records r
       WHERE r.oic_instance_id IN (SELECT oic_instance_id FROM load_runs WHERE substr(file_name, 18, 2) = '01')
       GROUP BY r.oic_instance_id ORDER BY count(*) DESC, r.oic_instance_id LIMIT 1)"""

MASTER_RUN_SQL = """pm AS (SELECT m.oracle_instance_id AS run FROM vehicle_master m
       WHERE m.oracle_instance_id IN (SELECT oic_instance_id FROM load_runs WHERE substr(file_name, 18, 2) = '01')
       GROUP BY m.oracle_instance_id ORDER BY count(*) DESC, m.oracle_instance_id LIMIT 1)"""
