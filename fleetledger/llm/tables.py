"""Steps shared by the operators: kept tables, running totals over sorted rows, linked groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.session import kept


def remainder(key: str, by: int) -> Column:
    """CRC-32 of a key's text modulo ``by``: a fixed split into training and held-out rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % by


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows up to and including each, in ``order``.

    Rows are dealt out by range, so that no task holds more than its share
    however the keys are spread; each range then starts from the total of the
    ranges before it.
    """
    parts = kept(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = parts.groupBy("_range").agg(F.sum(value).alias("_own"))
    before = totals.select("_range", (F.sum("_own").over(Window.orderBy("_range")) - F.col("_own")).alias("_before"))
    rows = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn(name, F.sum(value).over(rows)).join(before, "_range")
            .withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before"))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b long) with the least node that it is linked to: (node, label).

    Alternates two joins until nothing changes: every node takes the least
    label among its neighbours, then the label of that label, so long chains
    shrink by halves.  Each pass is a kept table; only a count reaches the driver.
    """
    pairs = edges.where("a <> b").select("a", "b").distinct()
    both = kept(pairs.union(pairs.select("b", "a")), "links")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        step = (labels.join(near, labels["node"] == near["a"])
                .select("node", "label", F.least("label", "near").alias("low")))
        # The label is a node too: what it has found now holds for all that carry it.
        found = step.groupBy(F.col("label").alias("root")).agg(F.min("low").alias("least"))
        step = kept(step.join(found, step["label"] == found["root"]).select("node", "label", F.col("least").alias("next")), "labels")
        jump = step.select(F.col("node").alias("to"), F.col("next").alias("far"))
        after = kept(step.join(jump, step["next"] == jump["to"]).select("node", "label", F.least("next", "far").alias("next")), "labels")
        changed = after.where("label <> next").limit(1).count()
        labels = after.select("node", F.col("next").alias("label"))
        if not changed:
            return labels
