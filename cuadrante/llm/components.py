"""Connected components of a graph given as a table of links, by alternating star contraction.

Each pass points every node's larger neighbours at its smallest one, then does the same among smaller
neighbours. The links shrink to one star per component in a few passes. Smallest neighbours are
pre-aggregated before the shuffle, so a node with very many links costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that is not its component's smallest.

    Repeated links and links of a node to itself are harmless; without links the result is empty.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = materialize(ordered(links), "links")
    before = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        state = materialize(small.distinct(), "links")
        row = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = tuple(row)
