"""The VIN estimate per region stays within its error bounds and is exact for small regions."""

from __future__ import annotations

import os

from fleetledger.jobs.invoice_queries import approx_distinct_vins
from tests.duck_compare import duck

EXACT_SQL = """SELECT region, count(DISTINCT vin) AS n FROM (
  SELECT region, vin FROM invoice_headers UNION ALL SELECT region, vin FROM invoice_backlog) GROUP BY region"""


def test_estimate_within_bounds(spark):
    for scale in ("sf0.01", "sf0.1", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        _, rows = duck(folder, EXACT_SQL)
        exact = {r[0]: r[1] for r in rows}
        got = {r.region: r.vins for r in approx_distinct_vins(spark, folder).collect()}
        assert set(got) == set(exact)
        for region, n in exact.items():
            if n < 1000:
                assert got[region] == n, (scale, region)
            else:
                assert abs(got[region] - n) <= 0.05 * n, (scale, region)
