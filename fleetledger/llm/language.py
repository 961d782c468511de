"""Language identification with bit-sliced Bloom filters over character trigrams.

Training counts the trigrams of every labelled text and gives each language the
trigrams that are typical of it.  All languages share one filter table whose
rows are bitmasks of languages: the AND of the rows that a trigram hashes to
names every language that contains it.  A text's language is the one that
contains most of its trigrams, after taking off the share that the filter's
false positives would give.

In scripts of thousands of letters, where a letter stands for a syllable or a word, a
single letter tells as much as a trigram elsewhere, and is counted in its place.

Texts that are null or have no letter get ``und`` and score 0.  A trigram enters
a language's filter from a fixed rate upward, which bounds the filter's size
however large the training texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.tables import kept
from fleetledger.llm.textarrays import mix

UNDETERMINED = "und"
SLICE_CHARS = 1 << 18
LARGE_SCRIPTS = 0x2E80  # from here on lie the Chinese, Japanese, Korean and Yi scripts


class Filters(NamedTuple):
    """Language names in order, the table of bitmasks, and each language's false positive rate."""
    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Letter in lower case, or a space, for every code point."""
    chars = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in chars), dtype=np.uint32, count=0x110000)


def _trigrams(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts: their row range, the trigrams around each letter, and the text number of each."""
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size < SLICE_CHARS):
            size += len(texts[end] or "") + 1
            end += 1
        part = [t or "" for t in texts[row:end]]
        codes = _folded()[np.frombuffer(("\n" + "\n".join(part) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        codes = codes.astype(np.int64)
        middle = np.flatnonzero(codes[1:-1] != 32) + 1
        around = np.where(codes[middle] < LARGE_SCRIPTS, codes[middle - 1] << 42 | codes[middle + 1], 0)
        grams = around | codes[middle] << 21
        ends = np.cumsum([len(t) + 1 for t in part])
        yield slice(row, end), grams, np.searchsorted(ends, middle - 1, side="right")
        row = end


def trigram_counts(df: DataFrame, text: str, language: str) -> DataFrame:
    """Occurrences of each trigram by language: (language, gram, n)."""
    def count(batches):
        for batch in batches:
            frame = pd.DataFrame({"language": batch.column(1).to_pylist(), "text": batch.column(0).to_pylist()})
            for name, group in frame.groupby("language"):
                parts = [pd.Series(grams).value_counts(sort=False) for _, grams, _ in _trigrams(group["text"].tolist())]
                n = pd.concat(parts).groupby(level=0, sort=False).sum()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(n), pa.string()), pa.array(n.index.to_numpy(), pa.int64()),
                     pa.array(n.to_numpy(), pa.int64())], names=["language", "gram", "n"])

    rows = df.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(text, language)
    return rows.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))


def learn(df: DataFrame, text: str = "text", language: str = "lang", min_rate: float = 2e-5, min_ratio: float = 0.1) -> Filters:
    """Build the filters from labelled texts.

    A trigram belongs to a language if it makes up at least ``min_rate`` of its
    trigrams, and at least ``min_ratio`` of the rate in the language that uses it
    most.  So a language has at most ``1 / min_rate`` trigrams.
    """
    counts = kept(trigram_counts(df, text, language), "trigrams")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    typical = (counts.join(totals, "language").withColumn("rate", F.col("n") / F.col("total"))
               .where(F.col("rate") >= min_rate)
               .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
               .where(F.col("rate") >= min_ratio * F.col("top")).select("language", "gram").toPandas())
    names = sorted(typical["language"].unique())
    most = int(typical["language"].value_counts().max()) if names else 1
    table = np.zeros((1 << max(12, (16 * most).bit_length()), max(1, -(-len(names) // 64))), dtype=np.uint64)
    for k, name in enumerate(names):
        rows = _positions(typical.loc[typical["language"] == name, "gram"].to_numpy(), len(table))
        np.bitwise_or.at(table[:, k // 64], rows.ravel(), np.uint64(1) << np.uint64(k % 64))
    filled = np.array([_has(table, k).mean() for k in range(len(names))])
    return Filters(names, table, filled ** 3)


def _positions(grams: np.ndarray, size: int) -> np.ndarray:
    """The three table rows of each trigram."""
    h = mix(grams.astype(np.uint64))
    return np.stack([(h >> np.uint64(21 * k)) & np.uint64(size - 1) for k in range(3)]).astype(np.int64)


def _has(masks: np.ndarray, language: int) -> np.ndarray:
    return (masks[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def identify(df: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's trigrams that the language contains."""
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, table, false_rate = shared.value
        found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        for rows, grams, at in _trigrams(texts.tolist()) if names else ():
            hits = table[_positions(grams, len(table))]
            masks = hits[0] & hits[1] & hits[2]
            size = rows.stop - rows.start
            total = np.bincount(at, minlength=size)
            shares = np.stack([np.bincount(at, weights=_has(masks, k), minlength=size) for k in range(len(names))])
            shares = np.clip((shares / np.maximum(total, 1) - false_rate[:, None]) / (1 - false_rate[:, None]), 0, 1)
            best = shares.argmax(axis=0)
            known = total > 0
            found.loc[np.arange(rows.start, rows.stop)[known], "lang_pred"] = np.array(names, dtype=object)[best[known]]
            found.loc[np.arange(rows.start, rows.stop)[known], "score"] = shares.max(axis=0)[known]
        return found

    scored = df.withColumn("_found", F.pandas_udf(predict, "lang_pred string, score double")(text))
    return scored.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
