"""Proposed VINs equal a comparison of all pairs, for made-up VINs with random edits."""

from __future__ import annotations

import random
import re

from fleetledger.operators.vin_repair import propose_vins

ALPHABET = "ABC123"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_proposals_equal_all_pairs(spark):
    draw = random.Random(3)
    stem = "".join(draw.choices(ALPHABET, k=12))
    fleet = {stem + "".join(draw.choices(ALPHABET, k=5)) for _ in range(60)}
    bad = ["", None, "-", "A" * 17, "İ" * 17, "1" * 400]
    for vin in sorted(fleet):
        text = list(vin)
        for _ in range(draw.randint(1, 3)):
            at = draw.randrange(len(text))
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "A", "b", "1", "A2"])
        bad.append("".join(text) + draw.choice(["", "-", "\n", "é"]))
    got = propose_vins(spark.createDataFrame(list(enumerate(bad)) * 2, "invoice_id long, vin string"),
                       spark.createDataFrame([(v,) for v in [*fleet, *fleet, None, "short", "a" * 17]], "vin string")).collect()
    want = []
    for k, vin in enumerate(bad):
        if vin and not re.fullmatch("[A-Za-z0-9 ]{17}", vin):
            near = {f: distance(re.sub("[^A-Za-z0-9]", "", vin).upper(), f) for f in fleet}
            want += [(k, vin, f, n) for f, n in near.items() if n == min(near.values()) <= 2]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 40


def test_shortened_forms_are_not_collected(spark):
    headers = spark.createDataFrame([(1, "ABC-123")], "invoice_id long, vin string")
    found = propose_vins(headers, spark.range(1000).selectExpr("lpad(id, 17, 'A') as vin"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [key" in plan and "BroadcastHashJoin [key" not in plan
