"""Surrogate ids that continue from a target's maximum, without a global ordering pass over rows.

Rows are sorted only within their partitions, then stamped with their partition and position; the
stamped rows are written once, so the stamps never change on a retry. Counts per (period,
partition) give each block its first id, and every row's id is that base plus its position in the
block. One task sees the blocks of one period, or one row per period, never all blocks. Earlier periods always get
smaller ids; within a period the order is free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.operators.precedence import null_safe_join
from cuadrante.session import materialize


def assign_ids(df: DataFrame, periods: Sequence[str], start: int = 0, id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` numbered ``start + 1`` to ``start + n``, earlier periods first."""
    stamped = materialize(
        df.sortWithinPartitions(*periods)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__pos", F.monotonically_increasing_id()),
        "id_stamps",
    )
    blocks = stamped.groupBy(*periods, "__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__lo")
    )
    # Blocks are added up within their period, and periods over the short list of periods.
    earlier = lambda w: F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = blocks.groupBy(*periods).agg(F.sum("__n").alias("__n"))
    totals = totals.select(*periods, (earlier(Window.orderBy(*periods)) + F.lit(start)).alias("__start"))
    blocks = blocks.withColumn("__before", earlier(Window.partitionBy(*periods).orderBy("__part")))
    blocks = null_safe_join(blocks.drop("__n"), totals, periods)
    blocks = blocks.withColumn("__base", F.col("__start") + F.col("__before")).drop("__start", "__before")
    out = null_safe_join(stamped, blocks, [*periods, "__part"])
    ident = (F.col("__base") + F.col("__pos") - F.col("__lo") + 1).cast("long").alias(id_col)
    return out.select(ident, *df.columns)
