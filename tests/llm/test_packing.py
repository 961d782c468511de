"""Packed sequences: exact round trip, cheapest cuts, and bounds of every sequence."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetledger.llm import packing as P
from fleetledger.llm.tokenids import ColumnEncoder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_column_ids_equal_the_library(name):
    """Texts of invented fragments, chosen to meet at every kind of boundary."""
    pick = random.Random(3)
    parts = ["a", "B", "é", "ß", "×", " ", "  ", "\n", "\n\n", "\t", "'s", "'", "don't", ".", ",", "<|endoftext|>", "<", "|", "1", "23", " ", "　",
             "́", "中", "文", "😀", "\x1c", "\x00", "-", "…", "\r\n", " word", "(", ")", "İ", "²", "\x85", "Ã"]
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(8000))]
    with open(file(name), encoding="utf-8") as f:
        encoder = ColumnEncoder(f.read())
    plain = Tokenizer.from_file(file(name))
    got = [p.ids[a:b].tolist() for p in encoder.encode(pa.array(texts)) for a, b in zip(p.first, p.first[1:])]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_cuts_are_the_cheapest():
    pick = random.Random(7)
    for _ in range(200):
        size = pick.choice([8, 16])
        at = np.cumsum([0] + [pick.randint(1, size // 2) for _ in range(pick.randint(1, 12))])
        penalty = np.array([pick.choice([0, 3, 9]) for _ in at])

        def paid(a, b, penalty=penalty, at=at, size=size):
            length = int(at[b] - at[a])
            return P.SEQUENCE_COST + int(penalty[b]) + (0 if length & (length - 1) == 0 else size - length)

        @lru_cache(None)
        def least(b, at=at, size=size, paid=paid):
            return 0 if b == 0 else min(least(a) + paid(a, b) for a in range(b) if at[b] - at[a] <= size)

        cuts = np.searchsorted(at, P.best_cuts(at, penalty, size)).tolist()
        assert cuts[0] == 0 and cuts[-1] == len(at) - 1
        assert sum(paid(a, b) for a, b in zip(cuts, cuts[1:])) == least(len(at) - 1)


def test_sequences_hold_every_token_once(spark):
    pick = random.Random(2)
    texts = [(i // 2, " ".join(pick.choices(["word", "other.", "Stop!", "long"], k=pick.choice([0, 3, 40, 900]))), "x") for i in range(120)]
    texts += [(7, None, "x"), (None, "no key", "x"), (500, "unbroken " * 9000, "x"), (501, "", "x")]
    df = spark.createDataFrame(texts, "doc_id long, text string, start string").repartition(3)
    rows = P.pack_documents(df, file(WORDS), end_id=2, size=512).collect()
    sequences, documents = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.sequence_id, r.offset, r.start, r.doc_tokens, ids))
    padding = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
        padding += 0 if end & (end - 1) == 0 else 512 - end
        total += end
    assert padding < 0.03 * total
    plain, want, got = Tokenizer.from_file(file(WORDS)), {}, {}
    for doc, text, _ in texts:
        want.setdefault(doc, []).append([*plain.encode(text or "", add_special_tokens=False).ids, 2])
    for doc, parts in documents.items():
        for *_, start, tokens, ids in sorted(parts):  # a document's pieces follow each other
            got.setdefault(doc, []).append([]) if start == 0 else None
            assert start == len(got[doc][-1])
            got[doc][-1] += ids
            assert len(got[doc][-1]) <= tokens
    assert {d: sorted(v) for d, v in got.items()} == {d: sorted(v) for d, v in want.items()}


def test_no_documents(spark):
    assert P.pack_documents(spark.createDataFrame([], "doc_id long, text string"), file(WORDS), end_id=2).count() == 0
