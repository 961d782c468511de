"""Fleet periods against a walk through each vehicle's actions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from fleetledger.operators.periods import fleet_periods

DAY = datetime(2025, 1, 1)


def walk(rows):
    """Periods of all vehicles, action by action."""
    out, started = [], {}
    for vehicle, at, action in sorted({r for r in rows if r[0] and not r[0].startswith("-") and r[2] in ("I", "D")},
                                      key=lambda r: (r[0], r[1], r[2] == "D")):
        if action == "I":
            started.setdefault(vehicle, at)
        elif vehicle in started:
            out.append((vehicle, started.pop(vehicle), at))
    return sorted([*out, *((v, at, None) for v, at in started.items())], key=str)


@pytest.mark.parametrize("pieces", [1, 7])
def test_periods_equal_a_walk(spark, pieces):
    """Invented actions: one vehicle has most of them, many fall on the same time, some are no actions at all."""
    pick = random.Random(pieces)
    rows = [(pick.choice(["V1-A"] * 8 + ["V2-", "V3-B", "", "-", "-C", "v1-A"]), DAY + timedelta(hours=pick.randint(0, 400)),
             pick.choice(["I", "D", "I", "D", "i", "X", None])) for _ in range(900)]
    rows += [("V9-Z", DAY, "D"), ("V9-Z", DAY, "I"), ("V8-Z", DAY, "D"), *rows[:50]]
    feed = spark.createDataFrame(rows, "vs_value string, creation_date timestamp_ntz, action string")
    got = sorted((tuple(r) for r in fleet_periods(feed, pieces).collect()), key=str)
    assert got == walk(rows) and ("V9-Z", DAY, DAY) in got


def test_no_actions(spark):
    assert fleet_periods(spark.createDataFrame([], "vs_value string, creation_date timestamp_ntz, action string")).count() == 0
