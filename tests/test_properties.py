"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetledger.operators import batching as B
from fleetledger.operators import lines as LN
from fleetledger.sources.tables import Tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_line_rules_ignore_partitioning(spark):
    lines = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).invoice_lines
    shuffled = lines.repartition(7, F.xxhash64(*lines.columns)).sortWithinPartitions(F.rand(3))
    single = lines.coalesce(1)
    for rule in (LN.cost_buckets, LN.last_line_attributes, LN.company_consistency):
        assert same(rule(shuffled), rule(single)), rule.__name__
    a1, a2 = LN.annotate_lines(shuffled), LN.annotate_lines(single)
    c1 = LN.line_summary(a1, pieces=50).drop("last_conflict")
    c2 = LN.line_summary(a2).drop("last_conflict")
    assert same(c1, c2)


def test_backlog_lists_ignore_partitioning(spark):
    backlog = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).invoice_backlog
    run = backlog.groupBy("oic_instance_id").count().orderBy(F.desc("count"), "oic_instance_id").first()[0]
    a = B.backlog_lists(backlog.repartition(5), run, pieces=40)
    b = B.backlog_lists(backlog.coalesce(1), run)
    assert same(a, b)
