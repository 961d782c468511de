"""Pipeline stages on made-up documents whose ids are repeated or missing."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from fleetledger.sources.tables import table_path


def text(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))


@pytest.fixture(scope="module")
def stage(spark):
    def run(step, rows, folder=""):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return Counter((r.doc_id, r.text) for r in step(spark, docs, folder).collect())
    return run


def test_near_duplicates_with_equal_ids(stage):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(2), "a"), (None, text(2), "a"), (None, text(3), "a"), (None, text(3), "a")]
    assert stage(corpus_pipeline.drop_near_duplicates, rows) == Counter([(1, text(1)), (1, text(2)), (None, text(3))])


def test_contaminated_rows_with_equal_ids(spark, stage, tmp_path):
    spark.createDataFrame([(1, text(1))], "item_id long, text string").write.parquet(table_path(str(tmp_path), "benchmark"))
    rows = [(1, text(1), "a"), (1, text(2), "a"), (None, text(1), "a"), (None, text(3), "a")]
    assert stage(corpus_pipeline.drop_contaminated, rows, str(tmp_path)) == Counter([(1, text(2)), (None, text(3))])


def test_mix_with_equal_and_missing_ids(stage):
    # One source: its target is its size, so every row is taken once.
    rows = [(1, text(1), "a")] * 3 + [(None, text(2), "a"), (None, text(3), "a")]
    assert stage(corpus_pipeline.mix_to_weights, rows) == Counter((r[0], r[1]) for r in rows)


def test_extra_columns_keep_their_values(spark):
    # Made-up columns named like those that the stages work with.
    rows = [(k, text(k), "aa", "a", "mine", "own", k) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, _lang string, col long")
    for step in (corpus_pipeline.keep_known_languages, corpus_pipeline.mix_to_weights):
        assert sorted(map(tuple, step(spark, docs, "").collect())) == rows
