"""Fleet vehicles that a malformed VIN was most likely meant for.

Two texts that are at most two edits apart become equal once at most two characters are left out of each.  So both sides
are listed with these characters left out and joined on what remains: a join on nearly unique keys, where a comparison of
first or last characters would bring all vehicles of a model together.  Candidates are then measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.selection import vin_ok

LENGTH, MOST_EDITS = 17, 2


def _without_one(text: Column) -> Column:
    """The text with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substr(text, F.lit(1), k - 1), F.substr(text, k + 1)))


def _shortened(text: Column) -> Column:
    """Hashes of a text of 3 characters or more and of all that is left of it without one or two characters."""
    once = F.array_distinct(_without_one(text))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))), lambda t: F.xxhash64(t)))


def propose_vins(headers: DataFrame, master: DataFrame) -> DataFrame:
    """The closest fleet VINs, at most two edits away, of each invoice's malformed VIN: (invoice_id, vin, fleet_vin, edits).

    Edits are counted from the VIN in capitals without other characters than letters and digits.  All VINs at the
    least distance are proposed; without one there is no row.
    """
    bad = headers.where((F.col("vin") != "") & ~vin_ok()).select("invoice_id", "vin").distinct().withColumn(
        "cleaned", F.upper(F.regexp_replace("vin", "[^A-Za-z0-9]", "")))
    texts = bad.select("cleaned").distinct().where(F.length("cleaned").between(LENGTH - MOST_EDITS, LENGTH + MOST_EDITS))
    fleet = master.where(F.col("vin").rlike(rf"\A[A-Z0-9]{{{LENGTH}}}\z")).select(F.col("vin").alias("fleet_vin")).distinct()
    # Each VIN has some 150 shortened forms.  Spark judges a side by its size before they are listed, so without the
    # hint it would collect all forms of a fleet on the driver.  Malformed VINs are few: each task looks up its share of them.
    near = (texts.withColumn("key", F.explode(_shortened(F.col("cleaned")))).hint("shuffle_hash")
            .join(fleet.withColumn("key", F.explode(_shortened(F.col("fleet_vin")))), "key").select("cleaned", "fleet_vin").distinct()
            .withColumn("edits", F.levenshtein("cleaned", "fleet_vin").cast("long")).where(F.col("edits") <= MOST_EDITS))
    least = near.withColumn("least", F.min("edits").over(Window.partitionBy("cleaned"))).where("edits = least")
    return bad.join(least, "cleaned").select("invoice_id", "vin", "fleet_vin", "edits")
