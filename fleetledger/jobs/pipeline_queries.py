"""Whole-run queries: the invoice extract under both profiles, and the vehicle load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.jobs import params
from fleetledger.operators import selection as S
from fleetledger.plans.invoice_extract import run_extract
from fleetledger.sources.tables import Tables


def _extract(spark: SparkSession, folder: str, profile: str):
    t = Tables(spark, folder)
    region, run = params.invoice_region_run(t.invoice_headers)
    # The earlier profile also takes up headers of other runs.
    headers = t.scoped("invoice_headers", region=region, oic_instance_id=run if profile == S.PROFILE_REPROCESS else None)
    return run_extract(headers, t.invoice_lines, t.invoice_ledger, region, run,
                       F.lit(params.RUN_TS), profile)


def invoice_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The next ledger after one extract run of the busiest region and run (reprocess profile)."""
    return _extract(spark, folder, S.PROFILE_REPROCESS).ledger


def invoice_extract_open_only(spark: SparkSession, folder: str) -> DataFrame:
    """The next ledger after the same run under the earlier profile."""
    return _extract(spark, folder, S.PROFILE_OPEN_ONLY).ledger


def backlog_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every queued invoice after the busiest backlog run is extracted again."""
    from fleetledger.plans.backlog import reprocess_backlog
    t = Tables(spark, folder)
    run = params.backlog_run(t.invoice_backlog)
    return reprocess_backlog(t.scoped("invoice_backlog", oic_instance_id=run), t.invoice_headers, t.invoice_lines, t.invoice_ledger,
                             run, F.lit(params.RUN_TS)).report


def _vehicle_state(spark: SparkSession, folder: str):
    from fleetledger.plans.vehicle_load import VehicleState
    from fleetledger.session import ensure_checkpointing, scratch_path
    ensure_checkpointing(spark, local_default=True)
    t = Tables(spark, folder)
    state = VehicleState(spark, scratch_path(spark, "vehicle_state"))
    state.initialise(t.vehicle_master, t.vehicle_feed)
    return t, state, params.loadable_run(t.vehicle_records, t.load_runs)


def vehicle_load(spark: SparkSession, folder: str) -> DataFrame:
    """The next vehicle master after loading the busiest type 01 run that isn't refused."""
    from fleetledger.plans.vehicle_load import run_vehicle_load
    t, state, run = _vehicle_state(spark, folder)
    result = run_vehicle_load(state, t.vehicle_records, t.org_lookups, t.load_runs, run,
                              F.lit(params.RUN_TS))
    return result.master


def vehicle_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after staging and the master write, then run again to the end; returns the master."""
    from fleetledger.plans.vehicle_load import run_vehicle_load
    t, state, run = _vehicle_state(spark, folder)
    ts = F.lit(params.RUN_TS)
    run_vehicle_load(state, t.vehicle_records, t.org_lookups, t.load_runs, run, ts, stop_after="master")
    result = run_vehicle_load(state, t.vehicle_records, t.org_lookups, t.load_runs, run, ts)
    return result.master


def vehicle_master_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle master after every delivered run is loaded in order, but for refused ones; written as a table and read back."""
    from fleetledger.plans.vehicle_load import rebuild_master
    from fleetledger.session import scratch_path
    from fleetledger.sources import store
    t = Tables(spark, folder)
    master = rebuild_master(t.vehicle_master, t.vehicle_records, t.load_runs)
    return spark.read.schema(master.schema).parquet(store.write_snapshot(master, scratch_path(spark, "vehicle_master")))


VEHICLE_MASTER_REBUILD_SQL = """WITH r AS (
  SELECT oic_instance_id AS run, dense_rank() OVER (ORDER BY started_at, oic_instance_id) AS turn,
    NULLIF(trim(substr(vehicle_record, 1, 2)), '') AS country, NULLIF(trim(substr(vehicle_record, 13, 10)), '') AS license,
    NULLIF(trim(substr(vehicle_record, 23, 18)), '') AS vin, NULLIF(trim(substr(vehicle_record, 113, 1)), '') AS status_code,
    [NULLIF(trim(substr(vehicle_record, 92, 8)), ''), NULLIF(trim(substr(vehicle_record, 115, 8)), '')] AS dates
  FROM vehicle_records JOIN load_runs USING (oic_instance_id)),
refused AS (SELECT DISTINCT run FROM (SELECT run, unnest(dates) AS d FROM r)
  WHERE d <> '00000000' AND (NOT regexp_full_match(d, '[0-9]{8}') OR try_strptime(d, '%Y%m%d') IS NULL)),
loaded AS (SELECT * FROM r WHERE run NOT IN (SELECT run FROM refused)),
latest AS (SELECT vin, country, max(turn) AS turn FROM loaded WHERE vin IS NOT NULL AND country IS NOT NULL GROUP BY vin, country)
SELECT vin, country, license, status_code, run AS oracle_instance_id FROM loaded l
WHERE vin IS NULL OR country IS NULL OR turn = (SELECT turn FROM latest x WHERE x.vin = l.vin AND x.country = l.country)
UNION ALL
SELECT vin, country, license, status_code, oracle_instance_id FROM vehicle_master m
WHERE NOT (record_status IS NOT DISTINCT FROM 'X' AND EXISTS (SELECT 1 FROM loaded))
  AND NOT EXISTS (SELECT 1 FROM latest x WHERE x.vin = m.vin AND x.country = m.country)"""


def table_stream_path(folder: str, name: str) -> str:
    """Path pattern a file stream reads a table's arriving files from."""
    import os
    return os.path.join(folder, f"{name}.parque[t]")


def streaming_feed_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed counts per load, computed by a stream over the feed files and read from its sink."""
    from fleetledger.session import ensure_checkpointing, scratch_path
    from fleetledger.streaming.feeds import read_feed_action_counts, start_feed_action_counts
    ensure_checkpointing(spark, local_default=True)
    base = scratch_path(spark, "feed_counts")
    q = start_feed_action_counts(spark, table_stream_path(folder, "vehicle_feed"), f"{base}/sink", f"{base}/_ckpt")
    q.awaitTermination()
    return read_feed_action_counts(spark, f"{base}/sink")


def streaming_ledger_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids after registering every arriving header file into the starting ledger."""
    from fleetledger.session import ensure_checkpointing, scratch_path
    from fleetledger.sources import store
    from fleetledger.streaming.registration import current_ledger, start_ledger_registration
    ensure_checkpointing(spark, local_default=True)
    base = scratch_path(spark, "ledger_stream")
    store.write_snapshot(Tables(spark, folder).invoice_ledger, f"{base}/ledger")
    q = start_ledger_registration(spark, table_stream_path(folder, "invoice_headers"), f"{base}/ledger",
                                  f"{base}/_ckpt")
    q.awaitTermination()
    return current_ledger(spark, f"{base}/ledger").select("invoice_id", "record_id", "sent_status", "error_flag")


def streaming_vehicle_load(spark: SparkSession, folder: str) -> DataFrame:
    """The vehicle master after a stream loads every arriving run, one load per run id."""
    from fleetledger.session import scratch_path
    from fleetledger.streaming.vehicle_loads import load_arrived_runs, start_vehicle_arrivals
    t, state, _ = _vehicle_state(spark, folder)
    q = start_vehicle_arrivals(spark, table_stream_path(folder, "vehicle_records"), state, scratch_path(spark, "vehicle_stream_ckpt"))
    q.awaitTermination()
    load_arrived_runs(state, t.org_lookups, t.load_runs)
    from fleetledger import schemas
    return state.read("vehicle_master", schemas.VEHICLE_MASTER)


RESUME_PAGE_SIZE = 5
PAGE_SIZE = 50


def _extract_pages(spark: SparkSession, folder: str, profile: str, page_size: int, *stops: int | None) -> DataFrame:
    """Extract the busiest run in pages, with a call for each of ``stops`` (the pages after which it ends)."""
    from fleetledger.plans.replay import run_extract_paged
    from fleetledger.session import ensure_checkpointing, scratch_path
    from fleetledger.sources import store
    ensure_checkpointing(spark, local_default=True)
    t = Tables(spark, folder)
    region, run = params.invoice_region_run(t.invoice_headers)
    headers = t.scoped("invoice_headers", region=region, oic_instance_id=run if profile == S.PROFILE_REPROCESS else None)
    base = scratch_path(spark, "ledger_paged")
    store.write_snapshot(t.invoice_ledger, f"{base}/ledger", version="initial")
    for stop in stops:
        ledger = run_extract_paged(spark, f"{base}/ledger", headers, t.invoice_lines, region, run, F.lit(params.RUN_TS),
                                   page_size, f"{base}/work", stop, profile)
    return ledger


def invoice_extract_resume(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest run extracted in pages, stopped after the first page and resumed to the end."""
    return _extract_pages(spark, folder, S.PROFILE_REPROCESS, RESUME_PAGE_SIZE, 1, None)


def invoice_extract_page_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after the busiest run is extracted page by page under the earlier profile."""
    return _extract_pages(spark, folder, S.PROFILE_OPEN_ONLY, PAGE_SIZE, None)


def invoice_multi_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after replaying every region's extract runs in run order."""
    from fleetledger.plans.replay import replay_history
    from fleetledger.session import ensure_checkpointing
    ensure_checkpointing(spark, local_default=True)
    t = Tables(spark, folder)
    return replay_history(t.invoice_headers, t.invoice_lines, t.invoice_ledger, F.lit(params.RUN_TS))


def invoice_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every validation outcome of the busiest run's pending invoices, side by side."""
    from fleetledger.plans.validation import validation_report
    t = Tables(spark, folder)
    region, run = params.invoice_region_run(t.invoice_headers)
    return validation_report(t.invoice_headers, t.invoice_lines, t.invoice_ledger, region, run)


def invoice_error_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that each pending invoice of the busiest run ends in Error or Manual, learnt from the ledger."""
    from fleetledger.operators import ledger as L
    from fleetledger.plans.risk import describe, outcomes, past_invoices, score, train
    from fleetledger.session import kept
    t = Tables(spark, folder)
    region, run = params.invoice_region_run(t.invoice_headers)
    pending = kept(L.representative_headers(S.pending_reprocess(t.invoice_headers, t.invoice_ledger, region, run)
                                            .drop("ledger_status", "prior_status", "in_ledger")), "pending")
    ids = pending.select("invoice_id")
    past = outcomes(t.invoice_ledger.join(ids, "invoice_id", "left_anti"))
    # Past and pending invoices are described together, so their lines are checked in one pass.
    described = describe(pending.unionByName(past_invoices(t.invoice_headers, past)), t.invoice_lines)
    model = train(described.join(past, "invoice_id"))
    return score(model, described.join(ids, "invoice_id", "left_semi"))


def extract_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of one extract run per gate result and resulting status: what operations check after a run."""
    result = _extract(spark, folder, S.PROFILE_REPROCESS)
    return result.processed.groupBy("outcome", "sent_status", "inv_status_code").agg(
        F.count(F.lit(1)).cast("long").alias("invoices"),
        F.count(F.when(F.col("audit_reset"), F.lit(1))).cast("long").alias("audit_resets"),
        F.count(F.when(F.col("encoded"), F.lit(1))).cast("long").alias("encoded"))
