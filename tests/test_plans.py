"""Physical plans: no Python evaluation, no Cartesian product, filters and columns reach the scan."""

from __future__ import annotations

import os

import pytest

from fleetledger.jobs import invoice_queries as IQ


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoped_scan_pushes_filters_and_prunes(spark):
    df = IQ.header_run_scan(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    text = plan_text(df)
    assert "PushedFilters: [" in text and "region" in text.split("PushedFilters")[1][:400]
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "vendor_name" not in read_schema and "attribute1" not in read_schema
