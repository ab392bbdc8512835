"""Which source wins: the first file holding a key, the first or last row per key, NULL-safe joins.

Every step here is an aggregate followed by a join, never a window over data rows, so a key that
holds a large share of all rows is combined map-side and, in the join, split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def keep_first_source(df: DataFrame, keys: Sequence[str], order: str = "load_order") -> DataFrame:
    """Every row of the first source (lowest ``order``) that holds each key; later sources' rows go."""
    # Few sources hold a key, so rows shrink to (key, source) by hashing before any source is compared.
    held = df.select(*keys, F.col(order).alias("__order")).distinct()
    first = held.groupBy(*keys).agg(F.min("__order").alias("__first"))
    joined = null_safe_join(df, first, keys)
    return joined.filter(F.col(order) == F.col("__first")).drop("__first")


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Exactly one row per key: the one with the lowest ``order``, taken whole."""
    o = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*others), o).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Exactly one row per key: the one with the highest ``order``, taken whole, NULLs included."""
    o = F.col(order) if isinstance(order, str) else order
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*others), o).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def new_against(df: DataFrame, loaded: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key the target does not hold yet (NULL-safe); all rows when no target."""
    if loaded is None:
        return df
    return null_safe_join(df, loaded.select(*keys).distinct(), keys, "left_anti")
