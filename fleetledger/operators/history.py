"""What is known of each vehicle over time and on both sides: delivery history, and master against change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.functions.text import concat_skip_null
from fleetledger.operators.common import exact_eq, exact_in
from fleetledger.operators.vehicles import KEY, parse_records

TRACKED = ["license", "status_code"]


def delivery_history(records: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Versions of each vehicle (vin, country): a new one starts with each run that delivers another licence or status.

    Of a vehicle's records in one run, the last counts.  So its window holds at most one row for each run, however
    often the vehicle was delivered.  Runs without the vehicle change nothing; ``valid_to`` is NULL for the last version.
    """
    parsed = parse_records(records.select("record_id", "oic_instance_id", "vehicle_record")).where(F.col("vin").isNotNull() & F.col("country").isNotNull())
    delivered = parsed.groupBy(*KEY, "oic_instance_id").agg(F.max(F.struct("record_id", *TRACKED)).alias("last"))
    delivered = delivered.join(load_runs.select("oic_instance_id", "started_at"), "oic_instance_id").select(
        *KEY, "started_at", "oic_instance_id", F.struct(*[f"last.{c}" for c in TRACKED]).alias("state"))
    vehicle = Window.partitionBy(*KEY)
    in_turn = vehicle.orderBy("started_at", "oic_instance_id")
    # NULL equals NULL here; the first run has no state before it and starts version 1.
    starts = ~F.col("state").eqNullSafe(F.lag("state").over(in_turn))
    versions = (delivered.withColumn("starts", starts.cast("long")).withColumn("version", F.sum("starts").over(in_turn))
                .groupBy(*KEY, "version").agg(F.max("state").alias("state"), F.min("started_at").alias("valid_from"), F.count(F.lit(1)).alias("runs")))
    return versions.select(*KEY, "version", *[f"state.{c}" for c in TRACKED], "valid_from",
                           F.lead("valid_from").over(vehicle.orderBy("version")).alias("valid_to"), "runs")


def _latest(rows: DataFrame, action: Column, name: str) -> DataFrame:
    """The latest ``I`` or ``D`` of each vehicle; at equal times it has left the fleet."""
    known = (F.col("vs_value") != "") & ~F.col("vs_value").startswith("-")
    last = F.max(F.struct("creation_date", exact_eq(action, "D").alias("out")))["out"]
    return rows.where(known & exact_in(action, ["I", "D"])).groupBy("vs_value").agg(F.when(last, "D").otherwise("I").alias(name))


def fleet_differences(master: DataFrame, feed: DataFrame) -> DataFrame:
    """Vehicles that only the master or only the change feed has in the fleet, with the latest state of each side."""
    held = master.where(~exact_eq(F.col("record_status"), "X")).withColumn(
        "vs_value", F.concat(concat_skip_null(F.col("vin")), F.lit("-"), concat_skip_null(F.col("license"))))
    both = _latest(held, F.col("status_code"), "master_status").join(_latest(feed, F.col("action"), "feed_action"), "vs_value", "full")
    return both.where(exact_eq(F.col("master_status"), "I") != exact_eq(F.col("feed_action"), "I"))
