"""Kept tables: stopped writes are never in the way, the newest version is read, loads keep every row they should."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.jobs import params
from fleetledger.jobs import pipeline_queries as PQ
from fleetledger.operators import ledger as L
from fleetledger.operators import vehicles as V
from fleetledger.plans import vehicle_load as VL
from fleetledger.plans.replay import _run_tag
from fleetledger.session import scratch_path
from fleetledger.sources import store
from fleetledger.sources.tables import Tables
from fleetledger.streaming.vehicle_loads import load_arrived_runs, start_vehicle_arrivals


def folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newest_version_is_read_whatever_its_label(spark):
    base = scratch_path(spark, "versions")
    for n, label in enumerate(["run-9", "run-10", None]):
        store.write_snapshot(spark.range(n, n + 1), base, version=label)
        assert store.read_snapshot(spark, base, spark.range(0).schema).first().id == n
    assert store.has_version(spark, base, "run-9") and not store.has_version(spark, base, "run-1")


def test_write_that_stopped_half_way_can_be_repeated(spark):
    base = scratch_path(spark, "stopped")
    store.write_snapshot(spark.range(1), base)
    os.makedirs(f"{base}/v-{2:012d}-epoch")  # no success marker
    assert not store.has_version(spark, base, "epoch")
    store.write_snapshot(spark.range(5, 6), base, version="epoch")
    assert store.read_snapshot(spark, base, spark.range(0).schema).first().id == 5


def test_regions_and_runs_have_labels_of_their_own():
    tags = {_run_tag(*x) for x in [("a", "b/c"), ("a/b", "c"), ("a", "b"), ("a~b", "c")]}
    assert len(tags) == 4 and not any("/" in t for t in tags)


def test_load_replaces_by_key_only(spark):
    t = Tables(spark, folder())
    run = params.loadable_run(t.vehicle_records, t.load_runs)
    incoming, _ = VL.prepare_incoming(t.vehicle_records, t.org_lookups, t.load_runs, [run], F.lit(params.RUN_TS))
    assert incoming.where("date_error").count() == 0 and incoming.count() > 0
    wanted = V.replace_by_key(t.vehicle_master, incoming.drop("record_id", "date_error"))
    loaded = PQ.vehicle_load(spark, folder())
    assert same(loaded, wanted.select(*loaded.columns))
    assert not same(loaded, t.vehicle_master)
    assert same(PQ.vehicle_load_restart(spark, folder()), loaded)


def test_run_in_several_files_loads_as_from_one(spark):
    t = Tables(spark, folder("sf0.001"))
    masters = []
    for files in (1, 3):
        source = scratch_path(spark, "delivered")
        t.vehicle_records.repartition(files).write.parquet(source)
        state = VL.VehicleState(spark, scratch_path(spark, "state"))
        state.initialise(t.vehicle_master, t.vehicle_feed)
        start_vehicle_arrivals(spark, source, state, scratch_path(spark, "offsets")).awaitTermination()
        load_arrived_runs(state, t.org_lookups, t.load_runs)
        masters.append(state.read("vehicle_master", schemas.VEHICLE_MASTER))
    assert same(*masters)


def test_runs_that_arrive_one_by_one_are_loaded_once(spark):
    """Two runs arrive in turn, the first in two files; a load follows each delivery, and one of them stops half-way."""
    t = Tables(spark, folder("sf0.001"))
    bad = V.parse_dates(V.parse_records(t.vehicle_records)).where("date_error").select("oic_instance_id")
    feeds = t.load_runs.where(V.is_feed_file(F.col("file_name")))
    good = t.vehicle_records.join(bad, "oic_instance_id", "left_anti").join(feeds, "oic_instance_id", "left_semi").cache()
    started = good.select("oic_instance_id").distinct().join(t.load_runs, "oic_instance_id").orderBy("started_at", "oic_instance_id")
    first, second = [r.oic_instance_id for r in started.limit(2).collect()]
    source, offsets = scratch_path(spark, "delivered"), scratch_path(spark, "offsets")
    state = VL.VehicleState(spark, scratch_path(spark, "state"))
    state.initialise(t.vehicle_master, t.vehicle_feed)
    runs = good.where(F.col("oic_instance_id") == first), good.where(F.col("oic_instance_id") == second)

    def deliver(rows):
        rows.coalesce(1).write.mode("append").parquet(source)
        start_vehicle_arrivals(spark, source, state, offsets).awaitTermination()

    deliver(runs[0].where("record_id % 2 = 0"))
    deliver(runs[0].where("record_id % 2 = 1"))
    assert load_arrived_runs(state, t.org_lookups, t.load_runs, quiet=1) is None  # the last delivery still brought records
    load_arrived_runs(state, t.org_lookups, t.load_runs)
    deliver(runs[1])
    raw = store.read_appended(spark, state.path("vehicle_raw"), schemas.VEHICLE_RECORDS)
    VL.run_vehicle_load(state, raw, t.org_lookups, t.load_runs, second, stop_after="master")
    for _ in range(2):
        load_arrived_runs(state, t.org_lookups, t.load_runs)
    assert state.loaded_runs() == {first, second} and not state.unfinished()

    once = VL.VehicleState(spark, scratch_path(spark, "state"))
    once.initialise(t.vehicle_master, t.vehicle_feed)
    whole = VL.run_vehicle_load(once, good, t.org_lookups, t.load_runs, [first, second])
    assert same(state.read("vehicle_master", schemas.VEHICLE_MASTER), whole.master) and same(state.feed(), whole.feed)
    added = runs[0].count() + runs[1].count()
    assert added > 0 and whole.feed.count() == t.vehicle_feed.count() + added
    assert whole.feed.where("created_by is not null").count() >= added


def test_requeue_changes_only_its_rows(spark):
    ledger = Tables(spark, folder()).invoice_ledger
    ids = ledger.orderBy("invoice_id").limit(3).select("invoice_id")
    rows = ids.select("invoice_id", F.lit("N").alias("sent_status"), F.lit("r").alias("oic_instance_id"), F.lit(None).cast("string").alias("error_desc"))
    after = L.requeue(ledger, rows)
    assert after.count() == ledger.count()
    assert same(after.join(ids, "invoice_id", "left_anti"), ledger.join(ids, "invoice_id", "left_anti"))
    assert after.where("oic_instance_id = 'r' and sent_status = 'N' and error_desc is null").count() == 3
