"""Score text quality with regularised quadratic discriminant analysis.

A document becomes a short vector of transformed statistics: its length, word
lengths, shares of capitals, digits, marks and line breaks, and how often words
repeat.  Each class (good or poor) is a normal distribution over these vectors,
with its covariance shrunk towards a diagonal one so that it can always be
inverted.  The score is the probability of the good class from the difference of
the two log densities, which need only the Cholesky factors kept in the model.

Means and covariances are sums over all labelled documents.  Null and empty texts
have a vector and so a score as well.  If a class has no documents, every score
is the share of good ones (0.5 without any labels).
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.textarrays import per_text, slices, sums, words

FEATURES = ["length", "word_length", "word_spread", "capitals", "digits", "marks", "inner_marks", "lines", "repeats", "distinct"]


def _byte_flags(chars: str) -> np.ndarray:
    flags = np.zeros(256, dtype=np.float32)
    flags[np.frombuffer(chars.encode(), dtype=np.uint8)] = 1
    return flags


_CAPITALS = _byte_flags("".join(map(chr, range(65, 91))))
_DIGITS = _byte_flags("0123456789")
_MARKS = _byte_flags("".join(c for c in map(chr, range(33, 127)) if not c.isalnum()))
_UNUSUAL = _byte_flags("".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in ".,;:'\"()-"))


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, kept finite by half a count on either side."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and one column for each of ``FEATURES``, for every row."""
    def measure(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part)
                counts, size = np.diff(found.first), np.diff(part.offsets)
                length = (found.end - found.start).astype(np.float64)
                mean = sums(length, found.first) / np.maximum(counts, 1)
                spread = np.sqrt(np.maximum(sums(length ** 2, found.first) / np.maximum(counts, 1) - mean ** 2, 0))
                of = per_text(found.first)
                same = np.zeros(len(of))
                same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])
                order = np.lexsort((found.hashes, of))
                new = np.ones(len(of))
                new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (of[1:] != of[:-1])
                flagged = lambda flags: sums(flags[part.data], part.offsets)
                values = [np.log1p(size), np.log1p(mean), np.log1p(spread), _share(flagged(_CAPITALS), size), _share(flagged(_DIGITS), size),
                          _share(flagged(_MARKS), size), _share(flagged(_UNUSUAL), size), _share(sums(part.data == 10, part.offsets), size),
                          _share(sums(same, found.first), counts), np.log((sums(new, found.first) + 1) / (counts + 1))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.rows], *map(pa.array, values)], names=[key, *FEATURES])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(measure, f"`{key}` {kind}, " + ", ".join(f"{c} double" for c in FEATURES))


class Model(NamedTuple):
    """Per class, poor then good: mean, inverse Cholesky factor of the covariance, and log of prior over volume."""
    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]
    share: float


def learn(statistics: DataFrame, label: str, shrinkage: float = 0.1) -> Model:
    """Fit both classes to rows of ``FEATURES`` with a 0 or 1 ``label``; rows without a label are left out.

    ``shrinkage`` is the weight of the diagonal in each covariance.
    """
    pairs = list(combinations_with_replacement(FEATURES, 2))
    rows = {r[label]: r for r in statistics.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in FEATURES],
        *[F.covar_samp(a, b).alias(f"{a}*{b}") for a, b in pairs]).collect()}
    total = sum(r.n for r in rows.values())
    share = rows[1].n / total if 1 in rows else 0.0 if total else 0.5
    if len(rows) < 2:
        return Model([], [], [], share)
    means, factors, offsets = [], [], []
    for k in (0, 1):
        covariance = np.zeros((len(FEATURES),) * 2)
        for a, b in pairs:
            i, j = FEATURES.index(a), FEATURES.index(b)
            covariance[i, j] = covariance[j, i] = rows[k][f"{a}*{b}"] or 0.0
        spread = np.diag(np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-6 * np.eye(len(FEATURES)))
        means.append(np.array([rows[k][c] for c in FEATURES]))
        factors.append(np.linalg.inv(factor))
        offsets.append(float(np.log(rows[k].n / total) - np.log(np.diag(factor)).sum()))
    return Model(means, factors, offsets, share)


def score(statistics: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows of ``FEATURES``."""
    def probability(*columns: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy() for c in columns], axis=1)
        if not model.means:
            return pd.Series(np.full(len(x), model.share))
        poor, good = (o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(model.means, model.factors, model.offsets, strict=True))
        return pd.Series(1 / (1 + np.exp(np.clip(poor - good, -500, 500))))

    return statistics.withColumn("score", F.pandas_udf(probability, "double")(*FEATURES))
