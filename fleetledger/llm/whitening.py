"""Whitening of embeddings: projection on leading components, scaled to unit variance.

Entries are rounded down to whole steps, so that equal vectors are recognised, counts and
sums are exact, and every vector is centred without loss.  Mean and covariance are taken
over the distinct vectors, in one pass each; only matrices as wide as a vector is long
reach the driver, which solves for the components and sends them back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.eigen import leading_pairs
from fleetledger.llm.tables import kept

STEPS_PER_UNIT = 64
SHIFT = 1_000_000
LARGEST = float(1 << 40)


class Whitening(NamedTuple):
    """``projection`` has one column per component, divided by the root of its eigenvalue."""
    count: int
    sums: np.ndarray
    projection: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def whole_steps(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, steps array<long>): each entry c as floor(64 c) + 1,000,000.

    Left out are vectors that are null or empty, hold a null, a number that is not finite
    or one beyond 2**40, or differ in length from most others (of equally many, the longer stay).
    """
    usable = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    rows = df.select(F.col(key), F.col(vector).cast("array<double>").alias(vector)).where((F.size(vector) > 0) & usable)
    usual = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).select("n").first()
    steps = F.transform(vector, lambda c: F.floor(c * STEPS_PER_UNIT) + F.lit(SHIFT).cast("long"))
    return rows.where(F.size(vector) == (usual[0] if usual else 0)).select(F.col(key), steps.alias("steps"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _deviations(steps: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``count * steps - sums``, exactly: as 64-bit numbers where they and their squares' sums fit, else as Python's."""
    reach = count * int(np.abs(steps).max(initial=0)) + int(max(map(abs, sums.tolist())))
    if reach < 1 << 62:
        out = count * steps - sums.astype(np.int64)
        if out.shape[1] * int(np.abs(out).max(initial=0)) ** 2 < 1 << 63:
            return out
        return out.astype(object)
    return count * steps.astype(object) - sums


def _products(steps: DataFrame, width: int, columns: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of the outer product of ``values`` with itself."""
    def partial(batches):
        total = np.zeros((columns, columns))
        for batch in batches:
            part = values(_matrix(batch.column(0), width))
            total += part.T @ part
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(columns), pa.int32()), "part": pa.array(total.tolist(), pa.list_(pa.float64()))})

    lines = steps.select("steps").mapInArrow(partial, "line int, part array<double>")
    summed = lines.groupBy("line").agg(F.array(*[F.sum(F.col("part")[j]) for j in range(columns)]).alias("total"))
    return np.array([row["total"] for row in summed.orderBy("line").collect()])


def learn(steps: DataFrame, components: int = 16) -> Whitening | None:
    """Components of the distinct vectors of ``steps``; None without any vector.

    Components without variance, which nothing can scale to one, are left out.
    """
    distinct = kept(steps.select("steps").distinct(), "vectors")
    sample = distinct.first()
    if sample is None:
        return None
    width = len(sample["steps"])
    row = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("steps")[j].cast("decimal(38,0)")) for j in range(width)]).first()
    count, sums = row[0], np.array([int(v) for v in row[1:]], dtype=object)

    def centred(part: np.ndarray) -> np.ndarray:
        return _deviations(part, count, sums).astype(np.float64) / count

    covariance = _products(distinct, width, width, centred) / count
    trace = float(np.trace(covariance))
    values, vectors = leading_pairs(covariance, components)
    real = values > width * np.finfo(np.float64).eps * trace
    values, projection = values[real], vectors[:, real] / np.sqrt(values[real])
    if not len(values):
        return Whitening(count, sums, projection, values, trace, 0.0)
    white = _products(distinct, width, len(values), lambda part: centred(part) @ projection) / count
    return Whitening(count, sums, projection, values, trace, float(np.abs(white - np.eye(len(values))).max()))


def apply(steps: DataFrame, model: Whitening) -> DataFrame:
    """Whiten every vector: (key, deviation decimal(38,0), whitened array<double>).

    ``deviation`` is the squared distance from the mean, times the squared number of distinct vectors.
    """
    shared = steps.sparkSession.sparkContext.broadcast(model)
    key = steps.columns[0]
    kind = steps.schema[0].dataType.simpleString()

    def whiten(batches):
        model = shared.value
        for batch in batches:
            away = _deviations(_matrix(batch.column(1), len(model.sums)), model.count, model.sums)
            white = away.astype(np.float64) / model.count @ model.projection
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(v) for v in (away * away).sum(axis=1).tolist()]),
                 pa.array(white.tolist(), pa.list_(pa.float64()))], names=[key, "deviation", "whitened"])

    out = steps.mapInArrow(whiten, f"`{key}` {kind}, deviation string, whitened array<double>")
    return out.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))
