"""Running in-fleet and de-fleet counts per load as feed rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetledger import schemas
from fleetledger.sources import store

COUNTS_SCHEMA = StructType([StructField("batch_id", StringType()), StructField("in_count", LongType()),
                            StructField("de_count", LongType())])


def _epoch(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


def start_feed_action_counts(spark: SparkSession, source: str, sink_base: str, checkpoint: str,
                             files_per_trigger: int = 1, available_now: bool = True,
                             state_partitions: int = 8) -> StreamingQuery:
    """Count I and D actions per load over an arriving feed.

    The counts live in the stream's state store (one row per load, so bounded
    by the number of loads), spread over ``state_partitions`` partitions; that
    number is fixed in the checkpoint when the stream first starts.  Each
    micro-batch's updated loads are merged into the sink snapshot; there is no
    watermark because no row is ever late.
    """
    feed = (spark.readStream.schema(schemas.VEHICLE_FEED).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))
    counts = feed.groupBy("batch_id").agg(
        F.count(F.when(F.col("action") == "I", F.lit(1))).cast("long").alias("in_count"),
        F.count(F.when(F.col("action") == "D", F.lit(1))).cast("long").alias("de_count"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if store.has_version(spark, sink_base, _epoch(epoch_id)):
            return
        current = store.read_snapshot(spark, sink_base, COUNTS_SCHEMA)
        merged = current.join(batch.select("batch_id"), "batch_id", "left_anti").unionByName(batch)
        store.write_snapshot(merged, sink_base, version=_epoch(epoch_id))

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def read_feed_action_counts(spark: SparkSession, sink_base: str) -> DataFrame:
    return store.read_snapshot(spark, sink_base, COUNTS_SCHEMA)
