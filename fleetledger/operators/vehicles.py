"""Vehicle load rules: record parsing, lookups, master replacement, change feed, cleanup, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.functions.dates import parse_yyyymmdd
from fleetledger.functions.text import fixed_field
from fleetledger.operators.common import exact_eq, exact_in, nulls_last_key

KEY = ["vin", "country"]


def file_type(file_name: Column) -> Column:
    return F.substring(file_name, schemas.FILE_TYPE_START, 2)


def is_feed_file(file_name: Column) -> Column:
    """Type 01 files drive the change feed and duplicate cleanup."""
    return F.coalesce(file_type(file_name) == F.lit(schemas.FILE_TYPE_FEED), F.lit(False))


def parse_records(raw: DataFrame, record_col: str = "vehicle_record") -> DataFrame:
    """The eighteen trimmed text fields of each fixed-width record (dates as ``*_text``)."""
    rec = F.col(record_col)
    fields = []
    for name, start, length in schemas.VEHICLE_LAYOUT:
        alias = name.replace("_date", "_text") if name in schemas.VEHICLE_DATE_FIELDS else name
        fields.append(fixed_field(rec, start, length).alias(alias))
    keep = [c for c in raw.columns if c != record_col]
    return raw.select(*keep, *fields)


def parse_dates(parsed: DataFrame) -> DataFrame:
    """Delivery and service dates; placeholders are NULL and impossible dates set ``date_error``."""
    d_date, d_err = parse_yyyymmdd(F.col("delivery_text"))
    s_date, s_err = parse_yyyymmdd(F.col("service_text"))
    return (parsed.withColumn("delivery_date", d_date).withColumn("service_date", s_date)
            .withColumn("date_error", d_err | s_err))


def restrict_cv_indicator(col: str = "cv_indicator") -> Column:
    """Commercial-vehicle indicator kept only when exactly C or V."""
    return F.when(exact_in(F.col(col), ["C", "V"]), F.col(col))


def org_matches(lookups: DataFrame, lookup_type: str = schemas.FLEET_LOOKUP_TYPE) -> DataFrame:
    """Per lookup code of one type: number of rows and the meaning when there is exactly one."""
    return (lookups.where(exact_eq(F.col("lookup_type"), lookup_type))
            .groupBy(F.col("lookup_code").alias("country"))
            .agg(F.count(F.lit(1)).alias("__matches"), F.min("meaning").alias("__meaning")))


def lookup_org(vehicles: DataFrame, lookups: DataFrame, lookup_type: str = schemas.FLEET_LOOKUP_TYPE,
               countries: list[str] | None = schemas.FLEET_COUNTRIES) -> DataFrame:
    """Attach ``org_id`` and a ``warning`` (no_match / multiple) by country.

    With ``countries`` the org id is kept only for those countries; ``None``
    keeps every single match.

    The lookup side is aggregated to one row per code first, so the join never
    multiplies vehicles; adaptive execution broadcasts it when it is small.
    """
    m = org_matches(lookups, lookup_type)
    j = vehicles.join(m, "country", "left")
    n = F.coalesce(F.col("__matches"), F.lit(0))
    warning = F.when(n == 0, F.lit("no_match")).when(n > 1, F.lit("multiple"))
    single = n == 1
    if countries is not None:
        single = single & exact_in(F.col("country"), countries)
    org = F.when(single, F.col("__meaning"))
    return j.withColumn("org_id", org).withColumn("warning", warning).drop("__matches", "__meaning")


def stage_rows(parsed: DataFrame, load_runs: DataFrame, run: str, run_ts: Column) -> DataFrame:
    """Parsed vehicles of one run with run id, file name, object number, user and timestamps."""
    lr = load_runs.select("oic_instance_id", "file_name", "object_number", F.col("invoked_by").alias("__by"))
    rows = parsed.where(F.col("oic_instance_id") == run)
    j = rows.join(lr, "oic_instance_id", "left")
    return j.select(*[c for c in rows.columns if c != "oic_instance_id"], F.lit(run).alias("oracle_instance_id"), "file_name", "object_number",
                    F.col("__by").alias("created_by"), F.col("__by").alias("last_updated_by"),
                    run_ts.cast("timestamp_ntz").alias("creation_date"),
                    run_ts.cast("timestamp_ntz").alias("last_update_date"))


def replace_by_key(master: DataFrame, incoming: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Master rows not replaced by an incoming key nor marked X, followed by every incoming row.

    NULL key parts never match, so such master rows always stay; incoming
    duplicates are all kept.
    """
    incoming_keys = incoming.select(*keys).where(
        " AND ".join(f"{k} IS NOT NULL" for k in keys)).distinct()
    kept = master.where(~exact_eq(F.col("record_status"), "X")).join(incoming_keys, keys, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def change_feed(parsed_run: DataFrame, run: str | Column, run_ts: Column | None = None, user: Column | None = None) -> DataFrame:
    """In/de-fleet actions of type 01 runs: ``vs_value`` is VIN, dash, licence (NULL parts empty).

    ``run`` is the run id, or a column holding each row's run id.
    """
    ts = run_ts.cast("timestamp_ntz") if run_ts is not None else F.lit(None).cast("timestamp_ntz")
    run_col = run if isinstance(run, Column) else F.lit(run)
    return parsed_run.select(
        run_col.alias("batch_id"),
        F.concat_ws("", F.col("vin"), F.lit("-"), F.col("license")).alias("vs_value"),
        "country", F.col("status_code").alias("action"), F.lit("N").alias("status"),
        F.lit(None).cast("string").alias("err_message"), (F.lit(None) if user is None else user).cast("string").alias("created_by"),
        ts.alias("creation_date"), F.lit(None).cast("string").alias("last_updated_by"),
        ts.alias("last_update_date"), F.lit(None).cast("string").alias("oracle_instance_id"),
        F.lit(None).cast("long").alias("batch_no"))


def duplicate_keys(master: DataFrame, run: str) -> DataFrame:
    """(vin, country) groups of one run with more than one master row; NULLs group together."""
    return (master.where((F.col("oracle_instance_id") == F.lit(run))).groupBy(*KEY)
            .agg(F.count(F.lit(1)).cast("long").alias("row_count")).where(F.col("row_count") > 1))


def _removal_priority() -> Column:
    return (F.when(exact_eq(F.col("license"), "99"), F.lit(1))
            .when(exact_eq(F.col("status_code"), "D"), F.lit(2)))


def duplicate_cleanup(master: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """One pass of duplicate removal for one run: at most one row per repeated non-NULL key.

    Returns ``(report, removed)``: the per-key report and the removed rows.  A
    licence 99 row goes first, else a de-fleet row; among candidates the
    smallest by unit, licence and the other columns (NULLs last) goes.
    """
    rows = master.where((F.col("oracle_instance_id") == F.lit(run)) & F.col("vin").isNotNull()
                        & F.col("country").isNotNull())
    cols = master.columns
    order_cols = ["unit", "license"] + [c for c in cols if c not in ("unit", "license")]
    cand = F.when(_removal_priority().isNotNull(),
                  F.struct(_removal_priority().alias("p"), nulls_last_key(order_cols).alias("k"),
                           F.struct(*[F.col(c) for c in cols]).alias("row")))
    per_key = rows.groupBy(*KEY).agg(F.count(F.lit(1)).cast("long").alias("rows_before"),
                                     F.min(cand).alias("__c")).where(F.col("rows_before") >= 2)
    report = per_key.select(
        *KEY, "rows_before",
        (F.col("rows_before") - F.when(F.col("__c").isNotNull(), 1).otherwise(0)).cast("long").alias("rows_after"),
        F.col("__c.row.license").alias("removed_license"), F.col("__c.row.status_code").alias("removed_status"))
    removed = per_key.where(F.col("__c").isNotNull()).select("__c.row.*")
    return report, removed


def remove_rows(master: DataFrame, removed: DataFrame, run: str) -> DataFrame:
    """Master without the removed rows, one copy each; only the run's repeated keys are rewritten."""
    keys = removed.select(*KEY).distinct()
    in_run = exact_eq(F.col("oracle_instance_id"), run)
    untouched = master.where(~in_run | F.col("vin").isNull() | F.col("country").isNull())
    run_rows = master.where(in_run & F.col("vin").isNotNull() & F.col("country").isNotNull())
    unaffected = run_rows.join(keys, KEY, "left_anti")
    # exceptAll matches columns by position, so both sides use the master's order.
    affected = run_rows.join(keys, KEY, "left_semi").select(*master.columns) \
        .exceptAll(removed.select(*master.columns))
    return untouched.unionByName(unaffected).unionByName(affected)


def cleanup_fixpoint(master: DataFrame, run: str) -> DataFrame:
    """Where repeating the one-row cleanup ends: each pass removes one licence 99 or de-fleet row
    until none is left or the key has a single row."""
    rows = master.where((F.col("oracle_instance_id") == F.lit(run)) & F.col("vin").isNotNull()
                        & F.col("country").isNotNull())
    per_key = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("long").alias("rows_before"),
        F.count(_removal_priority()).cast("long").alias("__m")).where(F.col("rows_before") >= 2)
    after = F.when(F.col("__m") > 0, F.greatest(F.col("rows_before") - F.col("__m"), F.lit(1))) \
        .otherwise(F.col("rows_before")).cast("long")
    return per_key.select(*KEY, "rows_before", after.alias("rows_after"),
                          (F.col("rows_before") - after).cast("long").alias("passes"))


def flag_retention(master: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag rows whose unit is requested and whose licence is requested, possibly by different requests."""
    units = requests.where(F.col("unit").isNotNull()).select(F.col("unit").alias("__u")).distinct() \
        .withColumn("__unit_hit", F.lit(True))
    lics = requests.where(F.col("license").isNotNull()).select(F.col("license").alias("__l")).distinct() \
        .withColumn("__lic_hit", F.lit(True))
    j = master.join(units, master.unit == units.__u, "left").join(lics, master.license == lics.__l, "left")
    hit = F.coalesce(F.col("__unit_hit"), F.lit(False)) & F.coalesce(F.col("__lic_hit"), F.lit(False))
    return j.withColumn("data_retention_flag", F.when(hit, F.lit("Y")).otherwise(F.col("data_retention_flag"))) \
        .drop("__u", "__l", "__unit_hit", "__lic_hit")


def load_rejects(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """One row per record and reason: org lookup warnings and impossible dates, and whether the run is refused for its dates."""
    looked = lookup_org(parse_records(records), lookups)
    dated = lambda c, reason: F.when(parse_yyyymmdd(F.col(c))[1], F.struct(F.lit(reason).alias("reason"), F.col(c).alias("value")))
    reasons = F.array(F.when(F.col("warning").isNotNull(), F.struct(F.col("warning").alias("reason"), F.col("country").alias("value"))),
                      dated("delivery_text", "bad_delivery_date"), dated("service_text", "bad_service_date"))
    rows = looked.select("record_id", "oic_instance_id", F.explode(F.array_compact(reasons)).alias("__r")).select("record_id", "oic_instance_id", "__r.*")
    refused = rows.where(F.col("reason").startswith("bad_")).select("oic_instance_id").distinct().withColumn("run_refused", F.lit(True))
    return rows.join(refused, "oic_instance_id", "left").select(
        "record_id", "reason", "oic_instance_id", "value", F.coalesce("run_refused", F.lit(False)).alias("run_refused"))


def replace_by_org(master: DataFrame, incoming: DataFrame) -> DataFrame:
    """Master rows of orgs that do not arrive, plus every incoming row (org-wide refresh)."""
    orgs = incoming.where(F.col("org_id").isNotNull()).select("org_id").distinct()
    kept = master.join(orgs, "org_id", "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


def superseded_plates(master: DataFrame, incoming: DataFrame, today: str) -> DataFrame:
    """(org, licence) master groups with an incoming delivery later than one of the group's rows.

    NULL dates on either side count as ``today``.  Compares the latest incoming
    date of the group with the earliest master date, so no row pairs are built.
    """
    t = F.to_date(F.lit(today))
    inc = (incoming.where(F.col("org_id").isNotNull() & F.col("license").isNotNull())
           .groupBy("org_id", "license").agg(F.max(F.coalesce(F.col("delivery_date"), t)).alias("__latest_in")))
    groups = (master.where(F.col("org_id").isNotNull() & F.col("license").isNotNull())
              .groupBy("org_id", "license").agg(F.min(F.coalesce(F.col("delivery_date"), t)).alias("__earliest"),
                                                F.count(F.lit(1)).cast("long").alias("rows_removed")))
    j = groups.join(inc, ["org_id", "license"])
    return j.where(F.col("__latest_in") > F.col("__earliest")).select("org_id", "license", "rows_removed")
