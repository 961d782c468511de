"""Order-dependent computations that stay parallel when one group is huge.

A window partitioned by invoice would put a fleet invoice that carries a
large share of all lines into a single task.  Here the rows are range-partitioned
by group and key, so a huge group is spread over several consecutive *pieces*.
Work inside a piece uses ordinary windows; the piece boundaries, at most one per
partition, are stitched together with small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.common import null_safe_join
from fleetledger.session import ensure_checkpointing


def range_pieces(df: DataFrame, group_cols: Sequence[str], key_col: str, pieces: int | None = None) -> DataFrame:
    """Add an int column ``piece``: consecutive ranges in (group, key) order.

    Pieces are numbered in key order, so within one group a higher piece holds
    later keys.  The result is checkpointed: every branch of a plan, and a rerun
    after a lost executor, sees the same pieces.  ``pieces`` defaults to the
    session's number of shuffle partitions.
    """
    ensure_checkpointing(df.sparkSession, local_default=True)
    order = [*group_cols, key_col]
    ranged = df.repartitionByRange(pieces, *order) if pieces else df.repartitionByRange(*order)
    return ranged.withColumn("piece", F.spark_partition_id()).checkpoint()


def running_total(df: DataFrame, group_cols: Sequence[str], key_col: str, weight_col: str,
                  out_col: str = "running", pieces: int | None = None) -> DataFrame:
    """Sum of ``weight_col`` over rows of the same group with key at or before this row's.

    Keys must be unique within a group (aggregate repeats into a weight first).
    """
    group_cols = list(group_cols)
    p = range_pieces(df, group_cols, key_col, pieces)
    upto = Window.partitionBy(*group_cols, "piece").orderBy(key_col).rowsBetween(Window.unboundedPreceding, 0)
    piece_totals = p.groupBy(*group_cols, "piece").agg(F.sum(weight_col).alias("__pt"))
    before = Window.partitionBy(*group_cols).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = piece_totals.select(*group_cols, "piece",
                                  F.coalesce(F.sum("__pt").over(before), F.lit(0)).alias("__off"))
    local = p.withColumn("__loc", F.sum(weight_col).over(upto))
    out = null_safe_join(local, offsets, group_cols + ["piece"], "inner")
    return out.withColumn(out_col, (F.col("__off") + F.col("__loc")).cast("long")).drop("__off", "__loc", "piece")


def adjacent_change(df: DataFrame, group_cols: Sequence[str], key_col: str, val_col: str,
                    pieces: int | None = None) -> DataFrame:
    """Per group, whether two consecutive rows (in key order) hold different non-NULL values.

    A NULL value between two values breaks the comparison.  Returns the group
    columns, ``changed`` and ``last_change_key``: the key of the later row of
    the last such pair.  Rows that already have a ``piece`` are not dealt out again.
    """
    group_cols = list(group_cols)
    p = df if "piece" in df.columns else range_pieces(df, group_cols, key_col, pieces)
    w = Window.partitionBy(*group_cols, "piece").orderBy(key_col)
    prev = F.lag(F.col(val_col)).over(w)
    q = p.withColumn("__prev", prev)
    change = q["__prev"].isNotNull() & F.col(val_col).isNotNull() & (q["__prev"] != F.col(val_col))
    per_piece = q.groupBy(*group_cols, "piece").agg(
        F.min(F.struct(F.col(key_col).alias("k"), F.col(val_col).alias("v"))).alias("first"),
        F.max(F.struct(F.col(key_col).alias("k"), F.col(val_col).alias("v"))).alias("last"),
        F.max(F.when(change, F.col(key_col))).alias("inner_key"),
    )
    per_group = per_piece.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("piece", "first", "last", "inner_key"))).alias("__pieces"))
    arr = F.col("__pieces")
    n = F.size(arr)
    seams = F.zip_with(
        F.slice(arr, F.lit(1), F.greatest(n - 1, F.lit(0))),
        F.slice(arr, F.lit(2), F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.when(a["last"]["v"].isNotNull() & b["first"]["v"].isNotNull()
                            & (a["last"]["v"] != b["first"]["v"]), b["first"]["k"]))
    inner = F.transform(arr, lambda x: x["inner_key"])
    last_key = F.array_max(F.concat(inner, seams))
    return per_group.select(*group_cols, last_key.isNotNull().alias("changed"), last_key.alias("last_change_key"))
