"""Append loaded rows into a relational database table, in batches, from the executors.

Each task opens its own connection and inserts its partition in batches of ``batch_size`` rows;
``max_connections`` caps how many tasks write at once (fewer partitions, never more rows per
batch). With ``keys``, rows whose key the database table already holds are left out first, so a
rerun adds nothing; the existing keys are read in parallel on a numeric ``split_column`` when given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cuadrante.operators.precedence import null_safe_join


def read_keys(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 16,
) -> DataFrame:
    """The key columns the database table holds, read with one query per partition when split."""
    reader = df.sparkSession.read.format("jdbc").option("url", url).option(
        "query", f"select {', '.join(keys)} from {table}"
    )
    if split_column and bounds:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load().select(*keys).distinct()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 5000,
    max_connections: int | None = None,
    keys: Sequence[str] = (),
) -> None:
    """Append ``df`` to ``table`` at ``url``; with ``keys``, only rows whose key the table lacks."""
    props = dict(properties or {})
    rows = df
    if keys:
        rows = null_safe_join(df, read_keys(df, url, table, keys, props), keys, "left_anti")
    writer = (
        rows.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
    )
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode("append").save()
