"""Table-level cases: replacement, duplicate cleanup, retention, batching, feed values."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetledger import schemas
from fleetledger.operators import batching as B
from fleetledger.operators import vehicles as V
from fleetledger.operators.sequence import running_total


def master_rows(spark, rows, run="R1"):
    out = []
    for r in rows:
        rec = {f.name: None for f in schemas.VEHICLE_MASTER.fields}
        rec.update(oracle_instance_id=run, file_name="f", **r)
        out.append(rec)
    return spark.createDataFrame(out, schemas.VEHICLE_MASTER)


def test_replace_keeps_incoming_duplicates(spark):
    master = master_rows(spark, [dict(vin="V1", country="FR", license="OLD")])
    incoming = master_rows(spark, [dict(vin="V1", country="FR", license="A"),
                                   dict(vin="V1", country="FR", license="B")], run="R2")
    out = V.replace_by_key(master, incoming).select("license").orderBy("license").collect()
    assert [r[0] for r in out] == ["A", "B"]


def test_replace_never_matches_null_keys_and_drops_marked(spark):
    master = master_rows(spark, [dict(vin=None, country="FR", license="N"),
                                 dict(vin="V9", country="FR", license="X", record_status="X")])
    incoming = master_rows(spark, [dict(vin=None, country="FR", license="I")], run="R2")
    out = sorted(r[0] for r in V.replace_by_key(master, incoming).select("license").collect())
    assert out == ["I", "N"]


def cleanup(spark, pairs):
    m = master_rows(spark, [dict(vin="V", country="FR", unit=str(i), license=lic, status_code=st)
                            for i, (lic, st) in enumerate(pairs)])
    report, removed = V.duplicate_cleanup(m, "R1")
    return report.collect()[0], removed.collect()


def test_cleanup_prefers_licence_99(spark):
    rep, removed = cleanup(spark, [("99", "I"), ("AB", "D")])
    assert rep.rows_after == 1 and removed[0].license == "99"


def test_cleanup_removes_one_defleet(spark):
    rep, removed = cleanup(spark, [("AB", "I"), ("CD", "D"), ("EF", "D")])
    assert rep.rows_after == 2 and len(removed) == 1 and removed[0].status_code == "D"


def test_cleanup_removes_nothing_without_candidates(spark):
    rep, removed = cleanup(spark, [("AB", "I"), ("CD", "I")])
    assert rep.rows_after == 2 and rep.removed_license is None and removed == []


def test_fixpoint_matches_repeated_passes(spark):
    pairs = [("99", "I"), ("99", "D"), ("AB", "D"), ("CD", "I"), ("EF", "D")]
    m = master_rows(spark, [dict(vin="V", country="FR", unit=str(i), license=lic, status_code=st)
                            for i, (lic, st) in enumerate(pairs)])
    fix = V.cleanup_fixpoint(m, "R1").collect()[0]
    current, passes = m.checkpoint(eager=True), 0
    while True:
        report, removed = V.duplicate_cleanup(current, "R1")
        if removed.count() == 0:
            break
        current = V.remove_rows(current, removed, "R1").checkpoint(eager=True)
        passes += 1
    assert fix.passes == passes and fix.rows_after == current.count()


def test_retention_matches_across_requests(spark):
    m = master_rows(spark, [dict(unit="U1", license="L2"), dict(unit="U3", license="L1")])
    req = spark.createDataFrame([("U1", "L1"), ("U2", "L2")], "unit string, license string")
    out = {r.unit: r.data_retention_flag for r in V.flag_retention(m, req).collect()}
    assert out == {"U1": "Y", "U3": None}


def test_backlog_batches_of_200(spark):
    rows = [("R", f"INV{i:04d}", None, None) for i in range(401)]
    b = spark.createDataFrame(rows, "oic_instance_id string, invoice_number string, vin string, region string")
    counts = sorted((r[0], r[1]) for r in B.backlog_batches(b, "R").groupBy("batch_id").count().collect())
    assert counts == [(1, 200), (2, 200), (3, 1)]


def test_backlog_copies_span_batches_with_pieces(spark):
    # 150 copies of one invoice then 300 distinct: copies occupy positions 1..150.
    rows = [("R", "A", "V", "EU")] * 150 + [("R", f"B{i:03d}", None, "EU") for i in range(300)]
    b = spark.createDataFrame(rows, "oic_instance_id string, invoice_number string, vin string, region string")
    one = sorted(tuple(r) for r in B.backlog_batches(b, "R", pieces=1).collect())
    many = sorted(tuple(r) for r in B.backlog_batches(b, "R", pieces=13).collect())
    assert one == many and len(one) == 450
    lists = {r.batch_id: r for r in B.backlog_lists(b, "R", pieces=13).collect()}
    assert lists[1].invoice_list.startswith("A,B000") and lists[3].vin_list is None


def test_feed_batches_share_value(spark):
    rows = [("L", "v1", "I", None), ("L", "v2", "I", None), ("L", "v2", "I", None), ("L", "d1", "D", None),
            ("L", "x", "X", 9)]
    f = spark.createDataFrame(rows, "batch_id string, vs_value string, action string, batch_no long")
    out = sorted((r.vs_value, r.action, r.batch_no) for r in B.feed_batches(f, "L", 2).collect())
    assert out == [("d1", "D", 1), ("v1", "I", 1), ("v2", "I", 2), ("v2", "I", 2), ("x", "X", 9)]


def test_running_total_with_pieces_matches_window(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"),
                                     (F.col("id") % 5 + 1).alias("w"))
    many = running_total(df, ["g"], "k", "w", pieces=37).orderBy("g", "k").collect()
    one = running_total(df, ["g"], "k", "w", pieces=1).orderBy("g", "k").collect()
    assert [r.running for r in many] == [r.running for r in one]


def test_change_feed_value_with_missing_licence(spark):
    parsed = spark.createDataFrame([("V", None, "FR", "I"), (None, None, "FR", "D")],
                                   "vin string, license string, country string, status_code string")
    got = [r.vs_value for r in V.change_feed(parsed, "R").collect()]
    assert got == ["V-", "-"]
