"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL run id is its own group).

    The right side's key columns are dropped from the result.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def nulls_last_key(cols: Sequence[str], prefix: str = "k") -> Column:
    """Struct whose natural ordering is ``cols`` ascending with NULLs last.

    Each column contributes a NULL flag followed by the value, so struct
    comparison never has to order a NULL field itself.
    """
    fields = [f"`{c}` IS NULL AS {prefix}{i}n, `{c}` AS {prefix}{i}v" for i, c in enumerate(cols)]
    return F.expr(f"struct({', '.join(fields)})")


def exact_in(c: Column, values: Sequence[str]) -> Column:
    """``c IN values`` that is false, not NULL, for a NULL ``c``."""
    return F.coalesce(c.isin(*values), F.lit(False))


def exact_eq(c: Column, value) -> Column:
    """``c = value`` that is false, not NULL, for a NULL ``c``."""
    return F.coalesce(c == F.lit(value), F.lit(False))
