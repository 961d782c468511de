"""Loading delivered invoice files into staging, with a quarantine for rows that break constraints."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fleetledger import schemas
from fleetledger.operators.ledger import width_rejects
from fleetledger.sources.tables import read_table

QUARANTINE_COLS = ["table_name", "invoice_id", "reason"]


def _text_cols(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def header_quarantine(headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` for headers: a NULL or repeated key, or text wider than staging.

    Identical repeated rows are loaded once and are not rejected.
    """
    d = headers.distinct()
    ids = d.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(F.count(F.lit(1)).alias("__n"))
    dup_ids = ids.where(F.col("__n") > 1).select("invoice_id")
    null_key = d.where(F.col("invoice_id").isNull()).select("invoice_id", F.lit("null_key").alias("reason"))
    dup = d.join(dup_ids, "invoice_id", "left_semi").select("invoice_id", F.lit("duplicate_key").alias("reason"))
    wide = width_rejects(d, schemas.HEADER_STAGING_WIDTHS, schemas.STAGING_DEFAULT_WIDTH,
                         _text_cols(schemas.INVOICE_HEADERS)).select("invoice_id", "reason")
    rejects = null_key.unionByName(dup).unionByName(wide).select(
        F.lit("invoice_headers").alias("table_name"), "invoice_id", "reason")
    too_long = F.lit(False)
    for c in _text_cols(schemas.INVOICE_HEADERS):
        width = schemas.HEADER_STAGING_WIDTHS.get(c, schemas.STAGING_DEFAULT_WIDTH)
        too_long = too_long | F.coalesce(F.octet_length(F.col(c)) > width, F.lit(False))
    accepted = (d.where(F.col("invoice_id").isNotNull() & ~too_long)
                .join(dup_ids, "invoice_id", "left_anti"))
    return accepted, rejects


def line_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejects)`` for lines: text wider than 100 bytes; every offending row is reported."""
    cols = _text_cols(schemas.INVOICE_LINES)
    too_long = F.lit(False)
    for c in cols:
        too_long = too_long | F.coalesce(F.octet_length(F.col(c)) > schemas.STAGING_DEFAULT_WIDTH, F.lit(False))
    rejects = width_rejects(lines, {}, schemas.STAGING_DEFAULT_WIDTH, cols).select(
        F.lit("invoice_lines").alias("table_name"), "invoice_id", "reason")
    return lines.where(~too_long), rejects


def load_invoice_staging(spark: SparkSession, folder: str, staging_dir: str) -> DataFrame:
    """Read delivered header and line files with declared schemas, write accepted rows to staging
    partitioned by run id and the rejects to a quarantine table; returns the quarantine."""
    headers = read_table(spark, folder, "invoice_headers")
    lines = read_table(spark, folder, "invoice_lines")
    ok_h, bad_h = header_quarantine(headers)
    ok_l, bad_l = line_quarantine(lines)
    ok_h.write.mode("errorifexists").partitionBy("oic_instance_id").parquet(os.path.join(staging_dir, "invoice_headers"))
    ok_l.write.mode("errorifexists").partitionBy("oic_instance_id").parquet(os.path.join(staging_dir, "invoice_lines"))
    qpath = os.path.join(staging_dir, "quarantine")
    bad_h.unionByName(bad_l).write.mode("errorifexists").parquet(qpath)
    return spark.read.parquet(qpath).select(*QUARANTINE_COLS)
