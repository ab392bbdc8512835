"""Idempotent appends to Parquet tables, so that a rerun adds nothing.

Three policies decide what counts as already loaded:

* ``append_new_periods`` - a period the target holds is skipped whole, with all its rows;
* ``append_new_keys``    - a row whose key columns the target holds is skipped;
* ``append_new_rows``    - a row equal in every column to one the target holds is skipped.

The last two compare a load only with those files of the target that may hold its keys, by an index.

Periods are written with dynamic partition overwrite of only the new partitions: Spark stages the
files of a job and moves each partition folder into place at commit, so a month becomes visible
only once all of its rows are written, and a failed run leaves no partial month behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from cuadrante.operators.precedence import new_against
from cuadrante.session import materialize
from cuadrante.sinks.footers import loaded_periods
from cuadrante.sinks.keyindex import may_hold


#: Hidden folder of a table that records its loads.
LOADS = "_loads"
LOADS_SCHEMA = StructType(
    [StructField("loaded_at", TimestampType()), *(StructField(c, LongType()) for c in ("read", "rejected", "known", "inserted"))]
)


def read_target(spark: SparkSession, target: str, schema: StructType) -> DataFrame | None:
    """The target table with a fixed schema, or None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(target)
    except Exception as exc:  # the path does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_back(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The table as written, columns in schema order; an absent table reads as empty."""
    df = read_target(spark, target, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def append_new_periods(
    spark: SparkSession, df: DataFrame, target: str, periods: Sequence[str], schema: StructType
) -> DataFrame:
    """Append the rows of periods the target lacks; each period is published whole."""
    existing = read_target(spark, target, schema)
    new = new_against(df, existing and loaded_periods(spark, target, existing.schema, periods), periods)
    # Rows of a period meet before the write, so files follow its size; large periods are split again.
    (
        new.select(*schema.fieldNames())
        .hint("rebalance", *periods)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*periods)
        .parquet(target)
    )
    return read_back(spark, target, schema)


def append_new_keys(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    keys: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rows whose key the target does not hold; rows sharing a new key all go in."""
    existing = read_target(spark, target, schema)
    if existing is not None:
        df = materialize(df.select(*schema.fieldNames()), "load")
        existing = may_hold(spark, existing, target, df, keys, partition_by)
    new = new_against(df, existing, keys)
    writer = new.select(*schema.fieldNames()).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return read_back(spark, target, schema)


def append_new_rows(
    spark: SparkSession, df: DataFrame, target: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows not equal in every column to a row the target holds."""
    return append_new_keys(spark, df, target, schema.fieldNames(), schema, partition_by)


def append_counted(
    spark: SparkSession, df: DataFrame, complete: Column, target: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows that are ``complete`` and new to the target, and record what became of all of ``df``.

    Rows are counted while they are written, so nothing is parsed twice. ``load_counts`` reads the record.
    """
    read, written = Observation(), Observation()
    complete = F.coalesce(complete, F.lit(False))
    seen = df.observe(read, F.count(F.lit(1)).alias("read"), F.count_if(~complete).alias("rejected"))
    rows = seen.where(complete).select(*schema.fieldNames())
    existing = read_target(spark, target, schema)
    if existing is not None:
        rows = materialize(rows, "load")
        existing = may_hold(spark, existing, target, rows, schema.fieldNames(), partition_by)
    new = new_against(rows, existing, schema.fieldNames()).observe(written, F.count(F.lit(1)).alias("inserted"))
    new.write.mode("append").partitionBy(*partition_by).parquet(target)
    n_read, rejected, inserted = read.get["read"], read.get["rejected"], written.get["inserted"]
    counts = (datetime.now(UTC), n_read, rejected, n_read - rejected - inserted, inserted)
    spark.createDataFrame([counts], LOADS_SCHEMA).write.mode("append").parquet(f"{target}/{LOADS}")
    return read_back(spark, target, schema)


def load_counts(spark: SparkSession, target: str) -> DataFrame:
    """One row per load of ``append_counted``: rows read, rejected, held before, and inserted."""
    return read_back(spark, f"{target}/{LOADS}", LOADS_SCHEMA)


def bring_up_to_date(
    spark: SparkSession, df: DataFrame, target: str, partition_by: Sequence[str], schema: StructType
) -> DataFrame:
    """Make the target's partitions that ``df`` has rows for hold exactly the rows of ``df``, repeats included.

    Where the target has no row that ``df`` lacks, what is missing is only appended, and files stay in
    place. A row that ``df`` holds more often than the target is appended as often as it is missing.
    """
    rows = df.select(*schema.fieldNames())
    existing = read_target(spark, target, schema)
    mode = "append"
    if existing is not None:
        held = existing.select(*schema.fieldNames())
        if held.exceptAll(rows).isEmpty():
            rows = rows.exceptAll(held)
        else:
            mode = "overwrite"
    writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(target)
    return read_back(spark, target, schema)
