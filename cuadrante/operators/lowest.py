"""The first n rows of a table in a fixed order, without sorting the table.

The rows are counted in bins of the sort key, and the bin in which the n-th row lies is cut into bins
again until it holds a single value. Only counts of bins reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.session import materialize

BINS = 1 << 14
#: Keys lie between minus and plus this value, so that their differences fit a long.
EDGE = 1 << 62


def nth_lowest(df: DataFrame, key: str, n: int) -> tuple[int, int]:
    """The n-th lowest value of ``key``, from 1, and the number of rows below it; ``df`` has n rows or more."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        width = -(-(high - low + 1) // BINS)
        inside = df.where(F.col(key).between(low, high))
        place = F.expr(f"({key} - {low}L) div {width}L")
        for row in sorted(inside.groupBy(place.alias("bin")).count().collect()):
            if below + row["count"] >= n:
                low += row["bin"] * width
                high = min(high, low + width - 1)
                break
            below += row["count"]
    return low, below


def lowest_rows(df: DataFrame, n: int, by: Sequence[Column] = ()) -> DataFrame:
    """The ``n`` rows of ``df`` that come first by ``by``, integers, and then by a hash of the whole row.

    The same rows give the same result, however they are stored or split. Rows equal in every column are
    interchangeable, and as many of them stay as fit. NULL keys come first. A table with fewer rows is
    returned whole.
    """
    if n <= 0:
        return df.limit(0)
    names = df.columns
    # Positions name the columns, so a table may have columns of any name.
    keys = [*(F.coalesce(k.cast("long"), F.lit(-EDGE)) for k in by), F.shiftright(F.xxhash64(*df.columns), 1)]
    rest = materialize(df.select(F.struct(*df.columns).alias("row"), *(k.alias(f"k{i}") for i, k in enumerate(keys))), "keyed")
    if rest.count() <= n:
        return rest.select("row.*").toDF(*names)
    kept = []
    for i in range(len(keys)):
        value, below = nth_lowest(rest, f"k{i}", n)
        kept.append(rest.where(F.col(f"k{i}") < value))
        rest = rest.where(F.col(f"k{i}") == value)
        n -= below
    out = rest.limit(n)
    for part in kept:
        out = part.unionByName(out)
    return out.select("row.*").toDF(*names)
