"""Declared-schema reads of the fleet tables.

Every table is read with its schema from :mod:`fleetledger.schemas`, never
inferred, so a file with a drifted column type fails at the scan instead of
deep inside a job.  Invoice tables come from a system where empty text means
NULL; their text columns are normalised on read so that the rules only ever
see NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetledger import schemas

# Tables whose empty strings stand for NULL.
BLANK_AS_NULL = {"invoice_headers", "invoice_lines", "invoice_ledger", "invoice_ledger_next"}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn empty strings into NULL in every text column."""
    return df.selectExpr(*[f"nullif(`{f.name}`, '') AS `{f.name}`" if isinstance(f.dataType, StringType) else f"`{f.name}`"
                           for f in df.schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, normalise: bool | None = None,
               where: dict[str, str] | None = None) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    ``where`` holds column equalities with non-empty text values.  They are
    applied to the stored columns before empty text becomes NULL, which is
    equivalent for a non-empty value and lets Parquet skip row groups and
    partitions.
    """
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))
    for col, value in (where or {}).items():
        if value is None or value == "":
            raise ValueError(f"scoped read needs a non-empty value for {col}")
        df = df.where(F.col(col) == F.lit(value))
    if normalise is None:
        normalise = name in BLANK_AS_NULL
    return blank_to_null(df) if normalise else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, folder).invoice_lines``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def scoped(self, name: str, **where: str) -> DataFrame:
        """The table restricted to rows whose columns equal the given values, filtered at the scan."""
        return read_table(self.spark, self.folder, name, where={k: v for k, v in where.items() if v is not None})
