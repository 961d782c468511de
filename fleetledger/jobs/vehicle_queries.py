"""Vehicle-side queries: record parsing, lookups, staging, master replacement, feed, cleanup, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.jobs import params
from fleetledger.jobs.params import FEED_LOAD_SQL, LOAD_RUN_SQL, MASTER_RUN_SQL
from fleetledger.operators import batching as B
from fleetledger.operators import vehicles as V
from fleetledger.operators.history import delivery_history, fleet_differences
from fleetledger.operators.periods import fleet_periods
from fleetledger.operators.vin_repair import propose_vins
from fleetledger.session import scratch_path
from fleetledger.sources import store
from fleetledger.sources.tables import Tables


def _field_sql(name: str) -> str:
    start, length = next((s, n) for f, s, n in schemas.VEHICLE_LAYOUT if f == name)
    return f"NULLIF(trim(substr(vehicle_record, {start}, {length}), ' '), '')"


def vehicle_record_parse(spark: SparkSession, folder: str) -> DataFrame:
    return V.parse_records(Tables(spark, folder).vehicle_records)


VEHICLE_RECORD_PARSE_SQL = "SELECT record_id, oic_instance_id, " + ", ".join(
    f"{_field_sql(f)} AS {f.replace('_date', '_text') if f in schemas.VEHICLE_DATE_FIELDS else f}"
    for f in schemas.VEHICLE_FIELDS) + " FROM vehicle_records"


def vehicle_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    parsed = V.parse_dates(V.parse_records(Tables(spark, folder).vehicle_records))
    return parsed.select("record_id", "delivery_date", "service_date", "date_error")


def _date_sql(field: str) -> tuple[str, str]:
    t = _field_sql(field)
    ok = f"({t} IS NULL OR {t} = '00000000')"
    parsed = f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"
    return f"CASE WHEN NOT {ok} THEN {parsed} END", f"(NOT {ok} AND {parsed} IS NULL)"


_DD, _DE = _date_sql("delivery_date")
_SD, _SE = _date_sql("service_date")
VEHICLE_DATE_PARSE_SQL = f"""SELECT record_id, {_DD} AS delivery_date, {_SD} AS service_date,
  coalesce({_DE} OR {_SE}, false) AS date_error FROM vehicle_records"""


def cv_indicator_domain(spark: SparkSession, folder: str) -> DataFrame:
    parsed = V.parse_records(Tables(spark, folder).vehicle_records)
    return parsed.select("record_id", F.col("cv_indicator").alias("raw"),
                         V.restrict_cv_indicator().alias("cv_indicator"))


CV_INDICATOR_DOMAIN_SQL = f"""SELECT record_id, {_field_sql('cv_indicator')} AS raw,
  CASE WHEN {_field_sql('cv_indicator')} IN ('C', 'V') THEN {_field_sql('cv_indicator')} END AS cv_indicator
FROM vehicle_records"""


def file_type_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    runs = t.load_runs.where(V.is_feed_file(F.col("file_name"))).select("oic_instance_id", "file_name")
    counts = t.vehicle_records.groupBy("oic_instance_id").agg(F.count(F.lit(1)).alias("__n"))
    return runs.join(counts, "oic_instance_id", "left").select(
        "oic_instance_id", "file_name", F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("records"))


FILE_TYPE_GATE_SQL = """SELECT l.oic_instance_id, l.file_name,
  CAST((SELECT count(*) FROM vehicle_records r WHERE r.oic_instance_id = l.oic_instance_id) AS BIGINT) AS records
FROM load_runs l WHERE substr(l.file_name, 18, 2) = '01'"""


def org_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    parsed = V.parse_records(t.vehicle_records).select("record_id", "country")
    return V.lookup_org(parsed, t.org_lookups).select("record_id", "country", "org_id", "warning")


ORG_LOOKUP_SQL = f"""WITH v AS (SELECT record_id, {_field_sql('country')} AS country FROM vehicle_records),
m AS (SELECT lookup_code, count(*) AS n, min(meaning) AS meaning FROM org_lookups
      WHERE lookup_type = '{schemas.FLEET_LOOKUP_TYPE}' GROUP BY lookup_code)
SELECT v.record_id, v.country,
  CASE WHEN m.n = 1 AND v.country IN ({", ".join(f"'{c}'" for c in schemas.FLEET_COUNTRIES)}) THEN m.meaning END AS org_id,
  CASE WHEN m.n IS NULL THEN 'no_match' WHEN m.n > 1 THEN 'multiple' END AS warning
FROM v LEFT JOIN m ON v.country = m.lookup_code"""


def _run_ts():
    return F.lit(params.RUN_TS).cast("timestamp_ntz")


def vehicle_stage_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the busiest load run's vehicles into a staging table partitioned by run id."""
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    parsed = V.parse_records(t.vehicle_records)
    staged = V.stage_rows(parsed, t.load_runs, run, _run_ts())
    base = scratch_path(spark, "vehicle_stage")
    path = store.append(staged, base, partition_by=["oracle_instance_id"])
    stage_schema = staged.schema
    back = spark.read.schema(stage_schema).parquet(path).where(F.col("oracle_instance_id") == run)
    return back.select("record_id", "vin", "country", "oracle_instance_id", "file_name", "object_number",
                       "created_by", "last_updated_by", "creation_date", "last_update_date")


VEHICLE_STAGE_APPEND_SQL = f"""WITH {LOAD_RUN_SQL}
SELECT r.record_id, {_field_sql('vin')} AS vin, {_field_sql('country')} AS country,
  pv.run AS oracle_instance_id, l.file_name, l.object_number, l.invoked_by AS created_by,
  l.invoked_by AS last_updated_by, TIMESTAMP '{params.RUN_TS}' AS creation_date,
  TIMESTAMP '{params.RUN_TS}' AS last_update_date
FROM vehicle_records r JOIN pv ON r.oic_instance_id = pv.run LEFT JOIN load_runs l ON l.oic_instance_id = pv.run"""


def incoming_vehicles(t: Tables, run: str) -> DataFrame:
    """Parsed vehicles of one run shaped as master rows (dates parsed, run id set)."""
    parsed = V.parse_dates(V.parse_records(t.vehicle_records.where(F.col("oic_instance_id") == run)))
    cols = [F.col(f.name).cast(f.dataType) for f in schemas.VEHICLE_MASTER.fields if f.name in parsed.columns]
    return parsed.select(*cols, F.lit(run).alias("oracle_instance_id"))


def vehicle_master_replace(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    nxt = V.replace_by_key(t.vehicle_master, incoming_vehicles(t, run))
    base = scratch_path(spark, "vehicle_master")
    written = store.write_snapshot(nxt.select(*[f.name for f in schemas.VEHICLE_MASTER.fields]), base)
    return spark.read.schema(schemas.VEHICLE_MASTER).parquet(written).select(
        "vin", "country", "license", "status_code", "oracle_instance_id")


_INCOMING_SQL = f"""inc AS (SELECT {_field_sql('vin')} AS vin, {_field_sql('country')} AS country,
  {_field_sql('license')} AS license, {_field_sql('status_code')} AS status_code, pv.run AS oracle_instance_id
  FROM vehicle_records r JOIN pv ON r.oic_instance_id = pv.run)"""

VEHICLE_MASTER_REPLACE_SQL = f"""WITH {LOAD_RUN_SQL}, {_INCOMING_SQL}
SELECT vin, country, license, status_code, oracle_instance_id FROM vehicle_master m
WHERE m.record_status IS DISTINCT FROM 'X'
  AND NOT EXISTS (SELECT 1 FROM inc WHERE inc.vin = m.vin AND inc.country = m.country)
UNION ALL SELECT vin, country, license, status_code, oracle_instance_id FROM inc"""


def purge_loaded_run(spark: SparkSession, folder: str) -> DataFrame:
    """After the busiest load run succeeds: staging without it, and an empty retention list."""
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    keep = ~F.coalesce(F.col("oic_instance_id") == F.lit(run), F.lit(False))
    raw_left = t.vehicle_records.where(keep)
    parsed_left = V.parse_records(t.vehicle_records).where(keep)
    base = scratch_path(spark, "purge")
    raw_path = store.write_snapshot(raw_left, f"{base}/vehicle_records")
    store.write_snapshot(parsed_left, f"{base}/vehicle_stage")
    store.write_snapshot(t.retention_requests.where(F.lit(False)), f"{base}/retention_requests")
    return spark.read.schema(schemas.VEHICLE_RECORDS).parquet(raw_path).select("record_id", "oic_instance_id")


PURGE_LOADED_RUN_SQL = f"""WITH {LOAD_RUN_SQL}
SELECT record_id, oic_instance_id FROM vehicle_records WHERE oic_instance_id IS DISTINCT FROM (SELECT run FROM pv)"""


def vehicle_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of the busiest type 01 load, appended to a feed table under the checkpoint folder."""
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    gate = t.load_runs.where((F.col("oic_instance_id") == run) & V.is_feed_file(F.col("file_name"))) \
        .select("oic_instance_id")
    parsed = V.parse_records(t.vehicle_records.where(F.col("oic_instance_id") == run)).join(
        gate, "oic_instance_id", "left_semi")
    feed = V.change_feed(parsed, run)
    path = store.append(feed, scratch_path(spark, "vehicle_feed"))
    return spark.read.schema(schemas.VEHICLE_FEED).parquet(path).select(
        "batch_id", "vs_value", "country", "action", "status", "err_message", "oracle_instance_id", "batch_no")


VEHICLE_CHANGE_FEED_SQL = f"""WITH {LOAD_RUN_SQL}
SELECT pv.run AS batch_id, coalesce({_field_sql('vin')}, '') || '-' || coalesce({_field_sql('license')}, '') AS vs_value,
  {_field_sql('country')} AS country, {_field_sql('status_code')} AS action, 'N' AS status,
  CAST(NULL AS VARCHAR) AS err_message, CAST(NULL AS VARCHAR) AS oracle_instance_id, CAST(NULL AS BIGINT) AS batch_no
FROM vehicle_records r JOIN pv ON r.oic_instance_id = pv.run
WHERE EXISTS (SELECT 1 FROM load_runs l WHERE l.oic_instance_id = pv.run AND substr(l.file_name, 18, 2) = '01')"""


def vehicle_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return V.duplicate_keys(t.vehicle_master, params.master_run(t.vehicle_master, t.load_runs))


VEHICLE_DUPLICATE_KEYS_SQL = f"""WITH {MASTER_RUN_SQL}
SELECT vin, country, CAST(count(*) AS BIGINT) AS row_count FROM vehicle_master, pm
WHERE oracle_instance_id = pm.run GROUP BY vin, country HAVING count(*) > 1"""


def _feed_gate(t: Tables, run: str) -> bool:
    return not t.load_runs.where((F.col("oic_instance_id") == run) & V.is_feed_file(F.col("file_name"))).isEmpty()


def vehicle_duplicate_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """One cleanup pass for the busiest type 01 master run; the next master is written as a snapshot."""
    t = Tables(spark, folder)
    master = t.vehicle_master
    run = params.master_run(master, t.load_runs)
    report, removed = V.duplicate_cleanup(master, run)
    if not _feed_gate(t, run):
        return report.where(F.lit(False))
    store.write_snapshot(V.remove_rows(master, removed, run), scratch_path(spark, "vehicle_master"))
    return report


_MASTER_COLS = [f.name for f in schemas.VEHICLE_MASTER.fields]
_CLEANUP_ORDER = ", ".join(f"{c} NULLS LAST" for c in ["unit", "license"] + [
    c for c in _MASTER_COLS if c not in ("unit", "license")])

VEHICLE_DUPLICATE_CLEANUP_SQL = f"""WITH {MASTER_RUN_SQL},
r AS (SELECT m.*, CASE WHEN license = '99' THEN 1 WHEN status_code = 'D' THEN 2 END AS prio FROM vehicle_master m, pm
      WHERE m.oracle_instance_id = pm.run AND vin IS NOT NULL AND country IS NOT NULL
        AND EXISTS (SELECT 1 FROM load_runs l WHERE l.oic_instance_id = pm.run AND substr(l.file_name, 18, 2) = '01')),
k AS (SELECT vin, country, count(*) AS n FROM r GROUP BY vin, country HAVING count(*) >= 2),
c AS (SELECT r.*, row_number() OVER (PARTITION BY r.vin, r.country ORDER BY prio, {_CLEANUP_ORDER}) AS rn
      FROM r JOIN k USING (vin, country) WHERE prio IS NOT NULL)
SELECT k.vin, k.country, CAST(k.n AS BIGINT) AS rows_before,
  CAST(k.n - CASE WHEN c.vin IS NULL THEN 0 ELSE 1 END AS BIGINT) AS rows_after,
  c.license AS removed_license, c.status_code AS removed_status
FROM k LEFT JOIN c ON c.vin = k.vin AND c.country = k.country AND c.rn = 1"""


def duplicate_cleanup_fixpoint(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = params.master_run(t.vehicle_master, t.load_runs)
    out = V.cleanup_fixpoint(t.vehicle_master, run)
    return out if _feed_gate(t, run) else out.where(F.lit(False))


DUPLICATE_CLEANUP_FIXPOINT_SQL = f"""WITH {MASTER_RUN_SQL},
k AS (SELECT vin, country, count(*) AS n,
        count(*) FILTER (WHERE license = '99' OR status_code = 'D') AS m
      FROM vehicle_master, pm WHERE oracle_instance_id = pm.run AND vin IS NOT NULL AND country IS NOT NULL
        AND EXISTS (SELECT 1 FROM load_runs l WHERE l.oic_instance_id = pm.run AND substr(l.file_name, 18, 2) = '01')
      GROUP BY vin, country HAVING count(*) >= 2),
a AS (SELECT *, CASE WHEN m > 0 THEN greatest(n - m, 1) ELSE n END AS after FROM k)
SELECT vin, country, CAST(n AS BIGINT) AS rows_before, CAST(after AS BIGINT) AS rows_after,
  CAST(n - after AS BIGINT) AS passes FROM a"""


def vehicle_feed_batching(spark: SparkSession, folder: str) -> DataFrame:
    """Batch numbers for the busiest load's feed rows; the updated feed is written as a snapshot."""
    t = Tables(spark, folder)
    feed = t.vehicle_feed
    load = params.feed_load(feed)
    batched = B.feed_batches(feed, load, params.FEED_BATCH_SIZE)
    others = feed.where(~F.coalesce(F.col("batch_id") == F.lit(load), F.lit(False)))
    store.write_snapshot(others.unionByName(batched), scratch_path(spark, "vehicle_feed"))
    return batched.select("vs_value", "action", "batch_no")


VEHICLE_FEED_BATCHING_SQL = f"""WITH {FEED_LOAD_SQL},
f AS (SELECT v.* FROM vehicle_feed v, pf WHERE v.batch_id = pf.load),
c AS (SELECT action, vs_value, count(*) AS n FROM f WHERE action IN ('I', 'D') GROUP BY action, vs_value),
e AS (SELECT action, vs_value, sum(n) OVER (PARTITION BY action ORDER BY vs_value) AS pos_end FROM c)
SELECT f.vs_value, f.action,
  CAST(CASE WHEN f.action IN ('I', 'D') THEN ceil(e.pos_end / {params.FEED_BATCH_SIZE}) ELSE f.batch_no END AS BIGINT)
    AS batch_no
FROM f LEFT JOIN e ON f.action = e.action AND f.vs_value = e.vs_value"""


def vehicle_fleet_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each vehicle was in the fleet, from the actions of all loads."""
    return fleet_periods(Tables(spark, folder).vehicle_feed)


VEHICLE_FLEET_PERIODS_SQL = """WITH e AS (SELECT DISTINCT vs_value, creation_date AS moment, action = 'D' AS gone FROM vehicle_feed
  WHERE action IN ('I', 'D') AND vs_value <> '' AND NOT starts_with(vs_value, '-')),
s AS (SELECT *, lag(gone, 1, true) OVER (PARTITION BY vs_value ORDER BY moment, gone) AS was_gone FROM e),
c AS (SELECT vs_value, gone, moment, lead(moment) OVER (PARTITION BY vs_value ORDER BY moment, gone) AS next_moment FROM s WHERE gone <> was_gone)
SELECT vs_value, moment AS started, next_moment AS ended FROM c WHERE NOT gone"""


def vehicle_delivery_history(spark: SparkSession, folder: str) -> DataFrame:
    """Licence and status of each vehicle from run to run, over all delivered runs."""
    t = Tables(spark, folder)
    return delivery_history(t.vehicle_records, t.load_runs)


VEHICLE_DELIVERY_HISTORY_SQL = """WITH r AS (SELECT record_id, started_at, oic_instance_id AS run,
    NULLIF(trim(substr(vehicle_record, 23, 18)), '') AS vin, NULLIF(trim(substr(vehicle_record, 1, 2)), '') AS country,
    NULLIF(trim(substr(vehicle_record, 13, 10)), '') AS license, NULLIF(trim(substr(vehicle_record, 113, 1)), '') AS status_code
  FROM vehicle_records JOIN load_runs USING (oic_instance_id)),
t AS (SELECT *, row_number() OVER (PARTITION BY vin, country, run ORDER BY record_id DESC) AS place FROM r
  WHERE vin IS NOT NULL AND country IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS turn, lag(license) OVER w AS license_before, lag(status_code) OVER w AS status_before
  FROM (SELECT vin, country, run, started_at, license, status_code FROM t WHERE place = 1) WINDOW w AS (PARTITION BY vin, country ORDER BY started_at, run)),
v AS (SELECT *, count(*) FILTER (WHERE turn = 1 OR license IS DISTINCT FROM license_before OR status_code IS DISTINCT FROM status_before)
  OVER (PARTITION BY vin, country ORDER BY turn) AS version FROM o)
SELECT vin, country, version, any_value(license) AS license, any_value(status_code) AS status_code, min(started_at) AS valid_from,
  lead(min(started_at)) OVER (PARTITION BY vin, country ORDER BY version) AS valid_to, count(*) AS runs
FROM v GROUP BY vin, country, version"""


def fleet_status_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles that the master has in the fleet but the change feed doesn't, or the other way round."""
    t = Tables(spark, folder)
    return fleet_differences(t.vehicle_master, t.vehicle_feed)


FLEET_STATUS_RECONCILIATION_SQL = """WITH m AS (SELECT concat(vin, '-', license) AS vs_value, status_code AS state, creation_date FROM vehicle_master
  WHERE record_status IS DISTINCT FROM 'X'),
e AS (SELECT 'master' AS side, * FROM m UNION ALL SELECT 'feed', vs_value, action, creation_date FROM vehicle_feed),
l AS (SELECT * FROM e WHERE state IN ('I', 'D') AND vs_value <> '' AND NOT starts_with(vs_value, '-')
  QUALIFY row_number() OVER (PARTITION BY side, vs_value ORDER BY creation_date DESC, state) = 1)
SELECT vs_value, max(state) FILTER (WHERE side = 'master') AS master_status, max(state) FILTER (WHERE side = 'feed') AS feed_action
FROM l GROUP BY vs_value HAVING count(*) FILTER (WHERE state = 'I') = 1"""


def vin_repair_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet VINs closest to the malformed VIN of each invoice."""
    t = Tables(spark, folder)
    return propose_vins(t.invoice_headers, t.vehicle_master)


VIN_REPAIR_PROPOSALS_SQL = """WITH b AS (SELECT DISTINCT invoice_id, vin, upper(regexp_replace(vin, '[^A-Za-z0-9]', '', 'g')) AS cleaned FROM invoice_headers
  WHERE vin <> '' AND NOT regexp_full_match(vin, '[A-Za-z0-9 ]{17}')),
f AS (SELECT DISTINCT vin AS fleet_vin FROM vehicle_master WHERE regexp_full_match(vin, '[A-Z0-9]{17}')),
c AS (SELECT invoice_id, vin, fleet_vin, levenshtein(cleaned, fleet_vin) AS edits FROM b, f WHERE length(cleaned) BETWEEN 15 AND 19)
SELECT * FROM c WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY invoice_id, vin)"""


def vehicle_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    feed = Tables(spark, folder).vehicle_feed
    return feed.groupBy("batch_id").agg(
        F.count(F.when(F.col("action") == "I", F.lit(1))).cast("long").alias("in_count"),
        F.count(F.when(F.col("action") == "D", F.lit(1))).cast("long").alias("de_count"))


VEHICLE_ACTION_COUNTS_SQL = """SELECT batch_id, CAST(count(*) FILTER (WHERE action = 'I') AS BIGINT) AS in_count,
  CAST(count(*) FILTER (WHERE action = 'D') AS BIGINT) AS de_count FROM vehicle_feed GROUP BY batch_id"""


def retention_flag_update(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the master for retention, write it, and empty the request list."""
    t = Tables(spark, folder)
    flagged = V.flag_retention(t.vehicle_master, t.retention_requests)
    base = scratch_path(spark, "retention")
    written = store.write_snapshot(flagged.select(*_MASTER_COLS), f"{base}/vehicle_master")
    store.write_snapshot(t.retention_requests.where(F.lit(False)), f"{base}/retention_requests")
    return spark.read.schema(schemas.VEHICLE_MASTER).parquet(written).select(
        "unit", "license", "vin", "country", "data_retention_flag")


RETENTION_FLAG_UPDATE_SQL = """SELECT unit, license, vin, country,
  CASE WHEN unit IN (SELECT unit FROM retention_requests WHERE unit IS NOT NULL)
        AND license IN (SELECT license FROM retention_requests WHERE license IS NOT NULL)
       THEN 'Y' ELSE data_retention_flag END AS data_retention_flag
FROM vehicle_master"""


def _incoming_with_org(t: Tables, run: str) -> DataFrame:
    inc = incoming_vehicles(t, run)
    return V.lookup_org(inc.drop("org_id") if "org_id" in inc.columns else inc, t.org_lookups, countries=None) \
        .drop("warning")


def replace_by_org(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    nxt = V.replace_by_org(t.vehicle_master, _incoming_with_org(t, run))
    return nxt.select("vin", "country", "org_id", "oracle_instance_id")


_ORG_SQL = f"""om AS (SELECT lookup_code, CASE WHEN count(*) = 1 THEN min(meaning) END AS org_id FROM org_lookups
  WHERE lookup_type = '{schemas.FLEET_LOOKUP_TYPE}' GROUP BY lookup_code)"""

REPLACE_BY_ORG_SQL = f"""WITH {LOAD_RUN_SQL}, {_ORG_SQL},
inc AS (SELECT {_field_sql('vin')} AS vin, {_field_sql('country')} AS country, pv.run AS oracle_instance_id
        FROM vehicle_records r JOIN pv ON r.oic_instance_id = pv.run),
inc2 AS (SELECT inc.vin, inc.country, om.org_id, inc.oracle_instance_id FROM inc LEFT JOIN om ON om.lookup_code = inc.country)
SELECT vin, country, org_id, oracle_instance_id FROM vehicle_master
WHERE org_id IS NULL OR org_id NOT IN (SELECT org_id FROM inc2 WHERE org_id IS NOT NULL)
UNION ALL SELECT vin, country, org_id, oracle_instance_id FROM inc2"""


def supersede_plates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    run = params.load_run(t.vehicle_records, t.load_runs)
    return V.superseded_plates(t.vehicle_master, _incoming_with_org(t, run), params.TODAY)


SUPERSEDE_PLATES_SQL = f"""WITH {LOAD_RUN_SQL}, {_ORG_SQL},
inc AS (SELECT {_field_sql('license')} AS license, {_DD} AS delivery_date, {_field_sql('country')} AS country
        FROM vehicle_records r JOIN pv ON r.oic_instance_id = pv.run),
i2 AS (SELECT om.org_id, inc.license, max(coalesce(inc.delivery_date, DATE '{params.TODAY}')) AS latest
       FROM inc JOIN om ON om.lookup_code = inc.country
       WHERE om.org_id IS NOT NULL AND inc.license IS NOT NULL GROUP BY ALL),
g AS (SELECT org_id, license, min(coalesce(delivery_date, DATE '{params.TODAY}')) AS earliest, count(*) AS n
      FROM vehicle_master WHERE org_id IS NOT NULL AND license IS NOT NULL GROUP BY ALL)
SELECT g.org_id, g.license, CAST(g.n AS BIGINT) AS rows_removed FROM g JOIN i2 USING (org_id, license)
WHERE i2.latest > g.earliest"""


def fleet_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = Tables(spark, folder).vehicle_master
    return m.groupBy("country", "status_code").agg(
        F.count(F.lit(1)).cast("long").alias("vehicles"),
        F.count_distinct("vin").cast("long").alias("distinct_vins"),
        F.count(F.when(F.col("data_retention_flag") == "Y", F.lit(1))).cast("long").alias("retained"))


FLEET_COUNTRY_SUMMARY_SQL = """SELECT country, status_code, CAST(count(*) AS BIGINT) AS vehicles,
  CAST(count(DISTINCT vin) AS BIGINT) AS distinct_vins,
  CAST(count(*) FILTER (WHERE data_retention_flag = 'Y') AS BIGINT) AS retained
FROM vehicle_master GROUP BY country, status_code"""


def unbatched_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = Tables(spark, folder).vehicle_feed
    return f.where(F.col("batch_no").isNull()).groupBy("batch_id", "action").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("vs_value").cast("long").alias("distinct_values"),
        F.min("creation_date").alias("first_created"))


UNBATCHED_FEED_SUMMARY_SQL = """SELECT batch_id, action, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT vs_value) AS BIGINT) AS distinct_values, min(creation_date) AS first_created
FROM vehicle_feed WHERE batch_no IS NULL GROUP BY batch_id, action"""


def vehicle_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings and impossible dates of all loads, written to a rejects table, with the runs refused for them."""
    t = Tables(spark, folder)
    rejects = V.load_rejects(t.vehicle_records, t.org_lookups)
    base = scratch_path(spark, "vehicle_rejects")
    store.write_snapshot(rejects, base)
    return store.read_snapshot(spark, base, rejects.schema)


VEHICLE_LOAD_REJECTS_SQL = f"""WITH f AS (SELECT record_id, oic_instance_id, {_field_sql('country')} AS country,
    {_field_sql('delivery_date')} AS d, {_field_sql('service_date')} AS s, {_DE} AS de, {_SE} AS se FROM vehicle_records),
m AS (SELECT lookup_code, count(*) AS n FROM org_lookups WHERE lookup_type = 'FLEET_COUNTRY_ORG' GROUP BY 1),
r AS (SELECT record_id, oic_instance_id, CASE WHEN n IS NULL THEN 'no_match' ELSE 'multiple' END AS reason, country AS value
      FROM f LEFT JOIN m ON lookup_code = country WHERE n IS NULL OR n > 1
  UNION ALL SELECT record_id, oic_instance_id, 'bad_delivery_date', d FROM f WHERE de
  UNION ALL SELECT record_id, oic_instance_id, 'bad_service_date', s FROM f WHERE se)
SELECT record_id, reason, oic_instance_id, value, oic_instance_id IN (SELECT oic_instance_id FROM f WHERE de OR se) AS run_refused FROM r"""
