"""Score toxicity with logistic regression learnt by FTRL-proximal steps.

Features are hashed single words, pairs of neighbouring words, and pairs with one
word skipped between them; a feature counts once however often a text has it.
Each weight has its own learning rate, and the L1 penalty keeps all but the
telling ones at exactly zero, so the model is a short list of weights.

The model is fitted in one task to a bounded sample of the labelled rows, the
``max_rows`` documents (nearly) with the smallest hashed ids; features in fewer than
``MIN_TEXTS`` of them get no weight.  Null and empty texts
have no features and get the score of the intercept.  Without labels every score is 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.textarrays import ALPHANUMERIC, mix, per_text, slices, words

BITS = 22
MIN_TEXTS = 5
_PAIR, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


class Weights(NamedTuple):
    """The features with weights other than 0, in ascending order, and the intercept."""
    features: np.ndarray
    values: np.ndarray
    intercept: float


def _features(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, and the text number of each."""
    of = per_text(first)
    found = [(hashes, of)]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        inside = of[gap:] == of[:-gap]
        found.append((mix(hashes[:-gap] * factor + hashes[gap:])[inside], of[gap:][inside]))
    return np.concatenate([h for h, _ in found]) >> np.uint64(64 - BITS), np.concatenate([d for _, d in found])


def learn(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 20_000,
          passes: int = 4, alpha: float = 5.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.0) -> Weights:
    """Fit weights to the texts of ``df`` whose key has a 0 or 1 ``label`` in ``labels``."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("double").alias("_label"))
    share = min(1.0, max_rows / max(1, known.count()))
    order = F.xxhash64(F.lit("sample"), F.col(key))
    sample = F.broadcast(known.where(F.pmod(order, F.lit(1 << 30)) < share * (1 << 30)))  # about max_rows rows of two numbers
    rows = df.select(key, text).join(sample, key).select(order.alias("_order"), text, "_label")

    def present(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                found = words(part, ALPHANUMERIC)
                numbers, of = _features(found.hashes, found.first)
                pairs = np.unique(of.astype(np.int64) << BITS | numbers.astype(np.int64))
                cuts = np.searchsorted(pairs >> BITS, np.arange(len(found.first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs & (1 << BITS) - 1, pa.int32())),
                     batch.column(2)[part.rows]], names=["_order", "features", "_label"])

    def fit(batches):
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        documents = [(f.values.to_numpy(), y) for b in batches for f, y in zip(b.column(1), b.column(2).to_pylist(), strict=True)]
        texts = np.zeros(1 << BITS, dtype=np.int32)
        for features, _ in documents:
            texts[features] += 1
        documents = [(f[texts[f] >= MIN_TEXTS], y) for f, y in documents]

        def weights(at: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z[at]) <= l1 * (at < 1 << BITS), 0.0,
                            -(z[at] - np.sign(z[at]) * l1 * (at < 1 << BITS)) / ((beta + np.sqrt(n[at])) / alpha + l2))

        for features, y in documents * passes:
            at = np.append(features, 1 << BITS)  # the last place is the intercept, which has no L1 penalty
            w = weights(at)
            step = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] += step - (np.sqrt(n[at] + step * step) - np.sqrt(n[at])) / alpha * w
            n[at] += step * step
        w = weights(np.arange(len(z)))
        some = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(w[some])], names=["feature", "value"])

    features = rows.mapInArrow(present, "_order long, features array<int>, _label double")
    fitted = features.repartition(1).sortWithinPartitions("_order").mapInArrow(fit, "feature long, value double").toPandas().sort_values("feature")
    numbers, values = fitted["feature"].to_numpy(dtype=np.int64), fitted["value"].to_numpy(dtype=np.float64)
    return Weights(numbers[numbers < 1 << BITS], values[numbers < 1 << BITS], float(values[numbers == 1 << BITS].sum()))


def score(df: DataFrame, weights: Weights, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1."""
    shared = df.sparkSession.sparkContext.broadcast(weights)

    def probability(texts: pd.Series) -> pd.Series:
        dense = np.zeros(1 << BITS, dtype=np.float32)
        dense[shared.value.features] = shared.value.values
        out = []
        for part in slices(pa.array(texts, pa.large_string(), from_pandas=True)):
            found = words(part, ALPHANUMERIC)
            numbers, of = _features(found.hashes, found.first)
            telling = np.flatnonzero(dense[numbers])
            pairs = np.unique(of[telling].astype(np.int64) << BITS | numbers[telling].astype(np.int64))
            total = np.bincount(pairs >> BITS, weights=dense[pairs & (1 << BITS) - 1], minlength=len(found.first) - 1)
            out.append(1 / (1 + np.exp(-np.clip(total + shared.value.intercept, -500, 500))))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return df.withColumn("score", F.pandas_udf(probability, "double")(text))
