"""Splitting backlogs and feeds into fixed-size batches without a single-task global sort.

Repeated rows are first counted, so a value with many copies is one row with a
weight.  A running total of weights over the sort order (see
:func:`fleetledger.operators.sequence.running_total`) gives each value the
span of positions its copies occupy; batch numbers follow from the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.operators.common import exact_eq, nulls_last_key
from fleetledger.operators.sequence import running_total

BACKLOG_BATCH_SIZE = 200
BACKLOG_ORDER = ["invoice_number", "vin", "region"]


def _positions(df: DataFrame, group_cols: list[str], order_cols: list[str], pieces: int | None) -> DataFrame:
    """Distinct (group, order) values with ``copies`` and their last position ``pos_end`` (1-based)."""
    counted = df.groupBy(*group_cols, *order_cols).agg(F.count(F.lit(1)).alias("copies"))
    keyed = counted.withColumn("__key", nulls_last_key(order_cols))
    out = running_total(keyed, group_cols, "__key", "copies", "pos_end", pieces)
    return out.drop("__key")


def backlog_batch_spans(backlog: DataFrame, run: str, size: int = BACKLOG_BATCH_SIZE,
                        pieces: int | None = None) -> DataFrame:
    """Per distinct (invoice number, VIN, region) of the run's backlog and per batch it falls in:
    ``batch_id`` and ``rows`` of its copies in that batch.

    Rows are numbered by invoice number (code-point order, NULL last), then VIN
    and region, so a run's copies of one invoice may span two batches.
    """
    rows = backlog.where(F.col("oic_instance_id") == F.lit(run)).select(*BACKLOG_ORDER)
    pos = _positions(rows, [], BACKLOG_ORDER, pieces)
    start = F.col("pos_end") - F.col("copies") + 1
    first_b = F.ceil(start / F.lit(size))
    last_b = F.ceil(F.col("pos_end") / F.lit(size))
    spans = pos.withColumn("batch_id", F.explode(F.sequence(first_b.cast("long"), last_b.cast("long"))))
    lo = F.greatest(start, (F.col("batch_id") - 1) * size + 1)
    hi = F.least(F.col("pos_end"), F.col("batch_id") * size)
    return spans.withColumn("rows", (hi - lo + 1).cast("int")).select(*BACKLOG_ORDER, "batch_id", "rows")


def backlog_batches(backlog: DataFrame, run: str, size: int = BACKLOG_BATCH_SIZE,
                    pieces: int | None = None) -> DataFrame:
    """Every backlog row of the run with its batch: ``batch_id = ceil(position / size)``."""
    spans = backlog_batch_spans(backlog, run, size, pieces)
    return spans.select(*BACKLOG_ORDER, "batch_id", F.explode(F.array_repeat(F.lit(1), F.col("rows"))).alias("__r")) \
        .drop("__r")


def backlog_lists(backlog: DataFrame, run: str, size: int = BACKLOG_BATCH_SIZE,
                  pieces: int | None = None) -> DataFrame:
    """Per batch: sorted, distinct, comma-joined invoice, VIN and region lists (NULL when empty)."""
    spans = backlog_batch_spans(backlog, run, size, pieces)

    def listed(c: str):
        values = F.array_sort(F.collect_set(F.col(c)))
        return F.when(F.size(values) > 0, F.array_join(values, ",")).alias(f"{c.split('_')[0]}_list")

    return spans.groupBy("batch_id").agg(listed("invoice_number"), listed("vin"), listed("region"))


def feed_batches(feed: DataFrame, batch_id: str, size: int, actions: tuple[str, ...] = ("I", "D"),
                 pieces: int | None = None) -> DataFrame:
    """Batch numbers for one load's in- and de-fleet rows; equal values share the highest batch.

    Rows of each action are numbered by ``vs_value`` and ``batch_no =
    ceil(number / size)``; all copies of one value take the batch of the last
    copy.  Other actions keep their stored batch number.
    """
    rows = feed.where(F.col("batch_id") == F.lit(batch_id))
    batched = rows.where(F.col("action").isin(*actions))
    pos = _positions(batched.select("action", "vs_value"), ["action"], ["vs_value"], pieces)
    numbers = pos.select("action", "vs_value", F.ceil(F.col("pos_end") / F.lit(size)).cast("long").alias("__new"))
    j = rows.join(numbers, ["action", "vs_value"], "left")
    return j.withColumn("batch_no", F.when(F.col("__new").isNotNull(), F.col("__new"))
                        .otherwise(F.col("batch_no"))).drop("__new")
