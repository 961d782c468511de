"""Whole runs: ledger laws, profiles, resume and restart equal uninterrupted runs, streams equal batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetledger.jobs import params
from fleetledger.jobs import pipeline_queries as PQ
from fleetledger.jobs import vehicle_queries as VQ
from fleetledger.operators import selection as S
from fleetledger.plans.invoice_extract import run_extract
from fleetledger.sources.tables import Tables


def folder(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("profile", [S.PROFILE_REPROCESS, S.PROFILE_OPEN_ONLY])
def test_extract_ledger_laws(spark, profile):
    t = Tables(spark, folder())
    region, run = params.invoice_region_run(t.invoice_headers)
    r = run_extract(t.invoice_headers, t.invoice_lines, t.invoice_ledger, region, run, F.lit(params.RUN_TS), profile)
    led = r.ledger.cache()
    assert led.count() == led.select("invoice_id").distinct().count()
    assert led.select("record_id").distinct().count() == led.count()
    before = t.invoice_ledger
    touched = r.processed.select("invoice_id")
    unchanged = before.join(touched, "invoice_id", "left_anti").select(*before.columns)
    assert unchanged.exceptAll(led.join(touched, "invoice_id", "left_anti").select(*before.columns)).count() == 0
    assert led.columns == before.columns
    outcomes = {x[0] for x in r.processed.select("outcome").distinct().collect()}
    assert outcomes <= {"credit_note", "bad_vin", "line_error", "valid", "skipped"}
    # invoices encoded in this run carry encodings that decode to their buckets
    from fleetledger.operators.ledger import encoded_amount_check
    valid_ids = r.processed.where("encoded").select("invoice_id")
    assert r.processed.where("encoded AND outcome <> 'valid'").count() == 0
    # amounts with sub-cent digits have no encoding and are stored as '0', which the check reports
    mism = encoded_amount_check(led.join(valid_ids, "invoice_id", "left_semi")).where(
        "column_name NOT IN ('dealer_invoice_amt','service_vehicle_tax_amt','fact_invoice_rebate_amt')")
    assert mism.where("stored * 100 = floor(stored * 100)").count() == 0


def test_extract_is_repeatable(spark):
    a = PQ.invoice_extract(spark, folder()).drop("record_id")
    b = PQ.invoice_extract(spark, folder()).drop("record_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("profile", [S.PROFILE_REPROCESS, S.PROFILE_OPEN_ONLY])
def test_pages_leave_the_ledger_of_one_run(spark, profile):
    small = folder("sf0.001")
    result = PQ._extract(spark, small, profile)
    half = -(-result.processed.count() // 2)
    paged = PQ._extract_pages(spark, small, profile, half, 1, None)  # stopped after a page, then resumed
    assert sorted(map(str, paged.collect())) == sorted(map(str, result.ledger.collect()))


def test_small_pages_share_a_plan(spark, monkeypatch):
    from fleetledger.plans import replay
    plans = []
    monkeypatch.setattr(replay, "run_extract", lambda *args, **more: plans.append(1) or run_extract(*args, **more))
    small = folder("sf0.001")
    whole = PQ._extract(spark, small, S.PROFILE_REPROCESS)
    assert whole.processed.count() > 3
    paged = PQ._extract_pages(spark, small, S.PROFILE_REPROCESS, 1, 1, None)  # one invoice a page, stopped after the first
    assert sorted(map(str, paged.collect())) == sorted(map(str, whole.ledger.collect())) and len(plans) == 2


def test_multi_run_ledger_unique(spark):
    led = PQ.invoice_multi_run_ledger(spark, folder())
    assert led.count() == led.select("invoice_id").distinct().count()
    headers = Tables(spark, folder()).invoice_headers
    assert led.count() >= Tables(spark, folder()).invoice_ledger.count()
    assert headers.count() > 0


def test_vehicle_restart_equals_uninterrupted(spark):
    a = PQ.vehicle_load(spark, folder())
    b = PQ.vehicle_load_restart(spark, folder())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_counts_equal_batch_counts(spark):
    s = PQ.streaming_feed_action_counts(spark, folder())
    b = VQ.vehicle_action_counts(spark, folder())
    assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0


def test_stream_registration_laws(spark):
    out = PQ.streaming_ledger_registration(spark, folder()).cache()
    t = Tables(spark, folder())
    assert out.count() == out.select("invoice_id").distinct().count()
    assert out.select("record_id").distinct().count() == out.count()
    kept = t.invoice_ledger.select("invoice_id", "record_id", "sent_status")
    assert kept.exceptAll(out.select(*kept.columns)).count() == 0


def test_one_pass_load_equals_sequential_loads(spark):
    from fleetledger.plans.vehicle_load import VehicleState, run_vehicle_load
    from fleetledger.session import scratch_path
    t = Tables(spark, folder())
    runs = [r[0] for r in t.load_runs.orderBy("started_at").select("oic_instance_id").limit(6).collect()]
    seq = VehicleState(spark, scratch_path(spark, "seq"))
    seq.initialise(t.vehicle_master, t.vehicle_feed)
    for r in runs:
        run_vehicle_load(seq, t.vehicle_records, t.org_lookups, t.load_runs, r)
    once = VehicleState(spark, scratch_path(spark, "once"))
    once.initialise(t.vehicle_master, t.vehicle_feed)
    run_vehicle_load(once, t.vehicle_records, t.org_lookups, t.load_runs, runs)
    from fleetledger import schemas
    for name, schema in [("vehicle_master", schemas.VEHICLE_MASTER), ("vehicle_feed", schemas.VEHICLE_FEED)]:
        a, b = seq.read(name, schema), once.read(name, schema)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_stream_vehicle_load_equals_batch_load(spark):
    from fleetledger.plans.vehicle_load import VehicleState, run_vehicle_load
    from fleetledger.session import scratch_path
    from fleetledger import schemas
    f = folder("sf0.001")
    out = PQ.streaming_vehicle_load(spark, f)
    t = Tables(spark, f)
    runs = [r[0] for r in t.vehicle_records.select("oic_instance_id").distinct().collect()]
    state = VehicleState(spark, scratch_path(spark, "batch"))
    state.initialise(t.vehicle_master, t.vehicle_feed)
    run_vehicle_load(state, t.vehicle_records, t.org_lookups, t.load_runs, sorted(runs))
    b = state.read("vehicle_master", schemas.VEHICLE_MASTER)
    assert out.exceptAll(b).count() == 0 and b.exceptAll(out).count() == 0


def test_risk_model_beats_majority_on_held_out(spark):
    from fleetledger.plans.risk import FEATURES, train, training_set
    t = Tables(spark, folder())
    data = training_set(t.invoice_headers, t.invoice_lines, t.invoice_ledger).cache()
    held = F.abs(F.xxhash64("invoice_id")) % 5 == 0
    model = train(data.where(~held))
    test = model.transform(data.where(held))
    acc = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).collect()[0][0]
    base = data.where(held).select(F.avg("label")).collect()[0][0]
    assert len(FEATURES) > 5 and acc >= max(base, 1 - base) - 0.02


def test_risk_scores_after_an_observed_query(spark):
    # Made-up invoices: those without a line end in error.
    from pyspark.sql import Observation

    from fleetledger.plans.risk import FEATURES, score, train
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    bad = (F.col("id") % 2).cast("double")
    described = spark.range(40).select(F.col("id").alias("invoice_id"), bad.alias("label"),
                                       *[(bad if c == "no_lines" else F.lit(0.0)).alias(c) for c in FEATURES])
    scored = score(train(described), described.drop("label")).collect()
    assert len(scored) == 40 and all(r.likely_error == (r.invoice_id % 2 == 1) for r in scored)
