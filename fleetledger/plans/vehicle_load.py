"""One vehicle load run, restartable, over tables kept in a state folder.

Steps: parse the run's fixed-width records and their dates (a bad date
rejects the whole load), restrict the commercial-vehicle indicator, look up
org ids, stage the rows, replace master rows by (vin, country), for type 01 files
write the change feed, and purge the load from staging.

A load first records its runs and the master version that it starts from.  A load that
stopped part-way is finished by running it again: it begins from that version,
so the outcome is that of an uninterrupted load.  A run that has been loaded is not
loaded again, whatever runs come with it.  Staging has a folder for each load and feed rows
are appended, so a load rewrites no rows of other loads but the master's.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators import vehicles as V
from fleetledger.session import ensure_checkpointing
from fleetledger.sources import store


@dataclass
class LoadResult:
    accepted: bool
    master: DataFrame
    feed: DataFrame
    warnings: DataFrame


class VehicleState:
    """The kept tables of the vehicle load: staging, master and feed snapshots under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def path(self, name: str) -> str:
        return os.path.join(self.base, name)

    def read(self, name: str, schema) -> DataFrame:
        return store.read_snapshot(self.spark, self.path(name), schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        written = store.write_snapshot(df, self.path(name))
        return self.spark.read.schema(df.schema).parquet(written)

    def feed(self) -> DataFrame:
        """The feed as it was at first, and the rows that each load has added."""
        added = store.read_appended(self.spark, self.path("vehicle_feed"), schemas.VEHICLE_FEED)
        return self.read("vehicle_feed", schemas.VEHICLE_FEED).unionByName(added)

    def _loads(self) -> dict[str, list[str]]:
        """Runs of every load that has begun."""
        rows = store.read_labelled(self.spark, self.path("loads"), "begin-", "load string, runs array<string>, master string")
        return {r.load: r.runs for r in rows.select("load", "runs").collect()}

    def _ended(self) -> set[str]:
        return {x[4:] for x in store.labels(self.spark, self.path("loads")) if x.startswith("end-")}

    def loaded_runs(self) -> set[str]:
        ended = self._ended()
        return {run for load, runs in self._loads().items() if load in ended for run in runs}

    def unfinished(self) -> list[list[str]]:
        """Runs of loads that have begun but not ended."""
        ended = self._ended()
        return [runs for load, runs in self._loads().items() if load not in ended]

    def begin(self, load: str, runs: list[str]) -> DataFrame:
        """The master that this load starts from, recorded at its first start."""
        loads = self.path("loads")
        others = [x for x in self.unfinished() if sorted(x) != sorted(runs)]
        if others:
            raise RuntimeError(f"a load that stopped part-way must be finished first: {others}")
        if not store.has_version(self.spark, loads, f"begin-{load}"):
            master = store.latest_snapshot_path(self.spark, self.path("vehicle_master"))
            row = self.spark.createDataFrame([(load, runs, master)], "load string, runs array<string>, master string")
            store.write_snapshot(row, loads, version=f"begin-{load}")
        path = self.spark.read.parquet(store.version_path(self.spark, loads, f"begin-{load}")).first().master
        return self.spark.read.schema(schemas.VEHICLE_MASTER).parquet(path) if path else self.spark.createDataFrame([], schemas.VEHICLE_MASTER)

    def end(self, load: str) -> None:
        store.write_snapshot(self.spark.createDataFrame([(load,)], "load string"), self.path("loads"), version=f"end-{load}")

    def initialise(self, master: DataFrame, feed: DataFrame) -> None:
        self.write("vehicle_master", master.select(*schemas.VEHICLE_MASTER.fieldNames()))
        self.write("vehicle_feed", feed.select(*schemas.VEHICLE_FEED.fieldNames()))


def prepare_incoming(raw: DataFrame, lookups: DataFrame, load_runs: DataFrame, runs: list[str],
                     run_ts: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed, cleaned and looked-up rows of the given runs shaped as master rows, and their warnings.

    Each row carries its run's file name, object number and user from
    ``load_runs``; timestamps are ``run_ts`` or, when not given, the run's start.
    """
    parsed = V.parse_dates(V.parse_records(raw.where(F.col("oic_instance_id").isin(*runs))))
    parsed = parsed.withColumn("cv_indicator", V.restrict_cv_indicator())
    looked = V.lookup_org(parsed, lookups)
    lr = load_runs.select("oic_instance_id", "file_name", "object_number", F.col("invoked_by").alias("__by"),
                          F.col("started_at").alias("__started"))
    ts = (run_ts if run_ts is not None else F.col("__started")).cast("timestamp_ntz")
    staged = looked.join(lr, "oic_instance_id", "left").select(
        *[c for c in looked.columns if c != "oic_instance_id"],
        F.col("oic_instance_id").alias("oracle_instance_id"), "file_name", "object_number",
        F.col("__by").alias("created_by"), F.col("__by").alias("last_updated_by"),
        ts.alias("creation_date"), ts.alias("last_update_date"))
    warnings = looked.where(F.col("warning").isNotNull() | F.col("date_error")).select(
        "record_id", "oic_instance_id", "country", "warning", "date_error")
    rows = staged.select(*[F.col(f.name).cast(f.dataType) if f.name in staged.columns
                           else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in schemas.VEHICLE_MASTER.fields], "record_id", "date_error")
    return rows, warnings


def run_order(load_runs: DataFrame, runs: list[str]) -> DataFrame:
    """Load order of the given runs: by start time, then run id (runs missing from load_runs last)."""
    spark = load_runs.sparkSession
    given = spark.createDataFrame([(r,) for r in runs], "oracle_instance_id string")
    started = load_runs.select(F.col("oic_instance_id").alias("oracle_instance_id"), "started_at")
    ordered = given.join(started, "oracle_instance_id", "left")
    return ordered.select("oracle_instance_id", F.struct(F.col("started_at").isNull(), "started_at",
                                                         "oracle_instance_id").alias("run_rank"))


def replace_in_order(master: DataFrame, incoming: DataFrame, order: DataFrame) -> DataFrame:
    """The master after replacing by key run after run, in one pass.

    Loading runs one after another keeps, for each (vin, country), only the
    rows of the last run that delivers it, drops master rows of any delivered
    key and rows marked X, and keeps incoming rows with a NULL key part.
    """
    ranked = incoming.join(order, "oracle_instance_id")
    keyed = ranked.where(F.col("vin").isNotNull() & F.col("country").isNotNull())
    winners = keyed.groupBy("vin", "country").agg(F.max("run_rank").alias("__win"))
    kept_in = ranked.join(winners, ["vin", "country"], "left").where(
        F.col("__win").isNull() | (F.col("run_rank") == F.col("__win"))).drop("__win", "run_rank")
    return V.replace_by_key(master, kept_in)


def rebuild_master(master: DataFrame, raw: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The master (vin, country, license, status_code, oracle_instance_id) after loading all delivered runs, in one pass.

    Runs count in order of their start.  A run with an impossible date is refused as a whole, and records
    of unknown runs are left out.  How the records of a run are spread over files makes no difference.
    """
    order = load_runs.select(F.col("oic_instance_id").alias("oracle_instance_id"), F.struct("started_at", "oic_instance_id").alias("run_rank"))
    parsed = V.parse_dates(V.parse_records(raw)).withColumnRenamed("oic_instance_id", "oracle_instance_id")
    parsed = parsed.join(order.select("oracle_instance_id"), "oracle_instance_id", "left_semi")
    refused = parsed.where("date_error").select("oracle_instance_id").distinct()
    columns = ["vin", "country", "license", "status_code", "oracle_instance_id"]
    incoming = parsed.join(refused, "oracle_instance_id", "left_anti").select(*columns)
    if incoming.isEmpty():
        return master.select(*columns)  # no load, so rows marked X stay too
    return replace_in_order(master, incoming, order).select(*columns)


def run_vehicle_load(state: VehicleState, raw: DataFrame, lookups: DataFrame, load_runs: DataFrame,
                     run: str | list[str], run_ts: Column | None = None,
                     stop_after: str | None = None) -> LoadResult:
    """Load one run, or several runs as if one after another, into the kept tables.

    A run with an impossible date is rejected as a whole and changes nothing.
    ``stop_after`` ends early after ``stage``, ``master`` or ``feed`` (used to
    exercise restarts); running again completes the load.
    """
    ensure_checkpointing(state.spark, local_default=True)
    loaded = state.loaded_runs()
    runs = [r for r in ([run] if isinstance(run, str) else run) if r not in loaded]
    incoming, warnings = prepare_incoming(raw, lookups, load_runs, runs, run_ts)

    def result(accepted: bool) -> LoadResult:
        return LoadResult(accepted, state.read("vehicle_master", schemas.VEHICLE_MASTER), state.feed(), warnings)

    if not runs:
        return result(True)
    incoming = incoming.checkpoint(eager=True)
    bad = {r[0] for r in incoming.where("date_error").select("oracle_instance_id").distinct().collect()}
    runs = [r for r in runs if r not in bad]
    if not runs:
        return result(False)
    load = hashlib.sha256("\n".join(sorted(runs)).encode()).hexdigest()[:16]
    master = state.begin(load, runs)

    columns, staging = schemas.VEHICLE_MASTER.fieldNames(), os.path.join("vehicle_stage", load)
    staged = state.write(staging, incoming.where(F.col("oracle_instance_id").isin(*runs)).select(*columns))
    if stop_after == "stage":
        return result(True)

    state.write("vehicle_master", replace_in_order(master, staged, run_order(load_runs, runs)).select(*columns))
    if stop_after == "master":
        return result(True)

    feed_runs = load_runs.where(V.is_feed_file(F.col("file_name"))).select(F.col("oic_instance_id").alias("oracle_instance_id"))
    if not store.has_version(state.spark, state.path("vehicle_feed"), load, prefix="a"):
        store.append(V.change_feed(staged.join(feed_runs, "oracle_instance_id", "left_semi"), F.col("oracle_instance_id"),
                                   F.col("creation_date"), F.col("created_by")), state.path("vehicle_feed"), version=load)
    if stop_after == "feed":
        return result(True)

    state.write(staging, staged.limit(0))
    state.end(load)
    return result(True)
