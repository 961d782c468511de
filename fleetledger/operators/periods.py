"""Periods that vehicles spend in the fleet, from the in-fleet and de-fleet actions of all loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.common import exact_in
from fleetledger.operators.sequence import range_pieces

VEHICLE = "vs_value"


def fleet_periods(feed: DataFrame, pieces: int | None = None) -> DataFrame:
    """One row per period of each vehicle in the fleet: (vs_value, started, ended).

    A vehicle is outside the fleet at first.  Its actions count in order of creation, at equal times
    ``I`` before ``D``: an ``I`` outside the fleet starts a period, which the next ``D`` ends; ``ended`` is
    NULL as long as there is none.  Other actions, and values without a VIN, are left out.

    An action alone decides where it leaves the vehicle.  So a range of a vehicle's actions is summed up
    by its last action and its first ``D``, which is all that the ranges after and before it need to know:
    a vehicle with very many actions is spread over tasks.
    """
    actions = feed.where(exact_in(F.col("action"), ["I", "D"]) & (F.col(VEHICLE) != "") & ~F.col(VEHICLE).startswith("-"))
    # "I" sorts before "D" as false before true.
    actions = actions.select(VEHICLE, F.struct(F.col("creation_date").alias("at"), (F.col("action") == "D").alias("out")).alias("act")).distinct()
    ranged = range_pieces(actions, [VEHICLE], "act", pieces)
    left = F.when(F.col("act.out"), F.col("act.at"))

    ranges = ranged.groupBy(VEHICLE, "piece").agg(F.max("act").alias("last"), F.min(left).alias("first_out"))
    before = Window.partitionBy(VEHICLE).orderBy("piece")
    after = Window.partitionBy(VEHICLE).orderBy(F.desc("piece")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(VEHICLE, "piece", F.lag("last.out").over(before).alias("out_before"),
                           F.min("first_out").over(after).alias("out_after"))

    inside = Window.partitionBy(VEHICLE, "piece")
    following = inside.orderBy(F.desc("act")).rowsBetween(Window.unboundedPreceding, -1)
    steps = ranged.select(VEHICLE, "piece", "act", F.lag("act.out").over(inside.orderBy("act")).alias("was_out"),
                          F.min(left).over(following).alias("next_out"))
    starts = steps.where(~F.col("act.out") & F.coalesce("was_out", F.lit(True))).join(ranges, [VEHICLE, "piece"])
    return starts.where(F.coalesce("was_out", "out_before", F.lit(True))).select(
        VEHICLE, F.col("act.at").alias("started"), F.coalesce("next_out", "out_after").alias("ended"))
