"""Parquet tables kept across runs: snapshots that switch only after a complete write, and appends.

Parquet files cannot be updated in place, so a job computes the next state of
a table and writes it as a new version folder.  Spark's committer writes a
``_SUCCESS`` marker only when every task has committed, so readers take the
newest version that has the marker and never see half of a write.  Versions are
numbered in the order they are written, whatever their labels.  A failed
or lost job leaves at most an unmarked folder behind, which readers ignore;
re-running the job writes a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _children(spark: SparkSession, base: str, prefix: str) -> list[tuple[int, str, str, bool]]:
    """(number, label, path, committed) of every version folder with that prefix, by number."""
    fs, hpath, jvm = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        kind, _, rest = status.getPath().getName().partition("-")
        number, _, label = rest.partition("-")
        if status.isDirectory() and kind == prefix and number.isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(number), label, status.getPath().toString(), bool(done)))
    return sorted(out)


def _write(df: DataFrame, base: str, prefix: str, label: str | None, partition_by: list[str] | None) -> str:
    """Write the folder after the last one, committed or not, so a write that stopped half-way is never in the way."""
    last = max([0, *(number for number, *_ in _children(df.sparkSession, base, prefix))])
    path = f"{base.rstrip('/')}/{prefix}-{last + 1:012d}-{label or uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_snapshot(df: DataFrame, base: str, partition_by: list[str] | None = None,
                   version: str | None = None) -> str:
    """Write ``df`` as the next version of the table at ``base``; returns the version folder.

    ``version`` labels the folder (for example with a stream epoch) so that a
    replayed write can be recognised with :func:`has_version`.
    """
    return _write(df, base, "v", version, partition_by)


def latest_snapshot_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the committed version written last."""
    return next((path for *_, path, done in reversed(_children(spark, base, "v")) if done), None)


def version_path(spark: SparkSession, base: str, version: str, prefix: str = "v") -> str | None:
    """Committed folder with that label."""
    return next((path for _, label, path, done in _children(spark, base, prefix) if done and label == version), None)


def labels(spark: SparkSession, base: str, prefix: str = "v") -> set[str]:
    """Labels of all committed folders."""
    return {label for _, label, _, done in _children(spark, base, prefix) if done}


def read_labelled(spark: SparkSession, base: str, label: str, schema: str) -> DataFrame:
    """Rows of all committed versions whose label starts with ``label``."""
    parts = [path for _, name, path, done in _children(spark, base, "v") if done and name.startswith(label)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def has_version(spark: SparkSession, base: str, version: str, prefix: str = "v") -> bool:
    """True when a committed folder with that label exists."""
    return version_path(spark, base, version, prefix) is not None


def read_snapshot(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Newest complete version of the table at ``base`` (empty with ``schema`` when there is none)."""
    path = latest_snapshot_path(spark, base)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, base: str, partition_by: list[str] | None = None, version: str | None = None) -> str:
    """Add ``df`` to the append-only table at ``base`` as one new committed folder."""
    return _write(df, base, "a", version, partition_by)


def read_appended(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """Every committed append of the table at ``base``."""
    parts = [path for *_, path, done in _children(spark, base, "a") if done]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)
