"""Phrase counts and scores against a plain count over all texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import Row

from fleetledger.llm import collocations as C

SCHEMA = "lang string, text string, rank int, words int"


def direct(rows, least, top=2000):
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:i + n]): True for p, a in candidates.items() for n in range(2, len(p) - 1) for i in range(1, len(p) - n + 1)
               if a >= counts[(p[0], *p[i:i + n])]}
    found = []
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in covered:
            cuts = [(1000 * a * totals[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])], totals[lang]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def made_up_texts():
    """Invented texts: few words, so that phrases repeat, shared passages, and odd ones."""
    pick = random.Random(5)
    words = ["the", "The", "of", "a", "cat", "sat", "mat", "éa", "New", "York", "x|y", "中文"]
    passage = "shared words of the passage, which stand here again and again in many texts and are always the same ones: " * 3
    rows = [(pick.choice(["en", "en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])
                                                            for _ in range(pick.randint(0, 90)))) for _ in range(150)]
    rows += [("en", passage + pick.choice(words)) for _ in range(20)]
    return rows + [("en", None), ("fr", ""), ("fr", " ., "), ("en", "a " * 3000), ("de", "one two three four five six"), (None, "und")]


def test_equals_direct_count(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in C.collocations(df, least=12).orderBy("lang", "rank").collect()]
    want = direct(rows, 12)
    assert len(want) > 50 and got == want
    first = [tuple(r) for r in C.collocations(df, least=12, top=3).orderBy("lang", "rank").collect()]
    assert first == direct(rows, 12, top=3)


def test_bitmap_only_saves_work(spark, monkeypatch):
    monkeypatch.setattr(C, "BITMAP_BITS", 64)  # full at once
    rows = made_up_texts()
    got = [tuple(r) for r in C.collocations(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA), least=12).orderBy("lang", "rank").collect()]
    assert got == direct(rows, 12)


def test_products_beyond_64_bits(spark):
    counts = spark.createDataFrame([Row(a=10**12, n=10**16, l=3 * 10**12, r=10**12 + 7)])
    got = counts.selectExpr("CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)) * 1000 div (CAST(l AS DECIMAL(17,0)) * CAST(r AS DECIMAL(17,0))) AS s").first().s
    assert got == 1000 * 10**12 * 10**16 // (3 * 10**12 * (10**12 + 7))


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
