"""Mix sources to target weights by weighted fair queueing.

Every document is a packet of its source's queue, in shuffled order, and gets a
virtual finish time: the source's words up to it, divided by the source's target
(its own words count half, so that a source misses its target by half a document at
most).  All documents are then sorted by finish time and taken until the budget is used
up, so each source fills its target at the same pace.  A source with a target
above its size starts over, up to ``MAX_REPEATS`` times.

A null text has no words; documents without words are never taken.  Rows with a
null source form a source of their own.  Repeated document ids are separate
documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept, running_total

MAX_REPEATS = 3


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, budget: int) -> DataFrame:
    """Add ``target`` to sources with ``source_size`` and ``weight``.

    The budget is shared out by weight.  Targets stop at ``MAX_REPEATS`` times
    the source's size and the excess goes to the others by weight, until no
    target is above its limit.
    """
    limit, capped = F.col("source_size") * MAX_REPEATS, F.lit(False)
    level, before = 0.0, None
    while level != before:
        row = sizes.agg(F.sum(F.when(capped, limit).otherwise(0)).alias("used"),
                        F.sum(F.when(capped, 0).otherwise(F.col("weight"))).alias("open")).first()
        before, level = level, (budget - (row.used or 0)) / row.open if row.open else level
        capped = limit <= F.lit(level) * F.col("weight")
    return sizes.withColumn("target", F.least(limit.cast("double"), F.lit(level) * F.col("weight")))


def source_targets(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Size and target of each source of ``docs`` (source, size); the budget is the sum of all sizes.

    Sources take the ``weights`` in turn, in code point order with null last.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumns({"one": F.lit(1), "unnamed": F.col("source").isNull()})
    ranked = kept(running_total(sizes, ["unnamed", "source"], "one", "rank"), "sources")
    by_turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", by_turn.alias("weight"))
    budget = ranked.agg(F.sum("source_size")).first()[0] or 0
    return targets(ranked, budget)


def mix_sources(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
                shuffle_by: str | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns for every row its key, ``size``, ``source``, ``source_size``,
    ``target`` and ``repeats`` (0 to ``MAX_REPEATS``).  The same rows and seed
    give the same mix.  Documents are shuffled by a hash of ``shuffle_by``, or else of their key.
    """
    docs = kept(df.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                          F.xxhash64(F.lit(seed), F.col(shuffle_by or key)).alias("shuffled")), "sizes")
    goals = source_targets(docs)
    queued = running_total(docs.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source", "shuffled", "key"], "size", "done")
    starts = queued.groupBy("source").agg(F.min(F.col("done") - F.col("size")).alias("start"))
    lined = goals.withColumnRenamed("source", "_source").join(starts, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    queued = kept(queued.join(lined, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "unnamed")
                  .withColumn("row", F.monotonically_increasing_id()), "queue")
    rounds = F.greatest(F.lit(1), F.ceil(F.col("target") / F.col("source_size"))).cast("int")
    copies = (queued.where("size > 0 and target > 0")
              .withColumn("round", F.explode(F.sequence(F.lit(0), F.least(rounds, F.lit(MAX_REPEATS)) - 1)))
              .select("row", "size", "round", ((F.col("round") * F.col("source_size") + F.col("done") - F.col("start") - F.col("size") / 2) / F.col("target")).alias("finish")))
    budget = docs.agg(F.sum("size")).first()[0] or 0
    taken = (running_total(copies, ["finish", "row", "round"], "size", "sent").where(F.col("sent") <= budget)
             .groupBy("row").agg(F.count(F.lit(1)).alias("repeats")))
    return queued.join(taken, "row", "left").select(
        F.col("key").alias(key), "source", "size", "source_size", "target", F.coalesce("repeats", F.lit(0)).alias("repeats"))
