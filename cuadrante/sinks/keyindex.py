"""A bitmap index of the keys in each file of a table, so that a load reads only files that may hold its keys.

Keys are hashed to places in a bitmap, and Spark's bitmap aggregates build one per file, in buckets. A
load builds the same bitmaps of its own keys. Files whose bitmaps have no place in common with them
hold none of these keys. Where the table's partition columns belong to the key, a file is compared only
with the load's keys of its own partition.

The index lies in a hidden folder of the table and names the files it covers. Files written by others
are added when the next load needs the index, and files that are gone no longer matter, so it never
has to be kept up by hand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Places of a bitmap; a file with many more keys than that is always read.
PLACES = 1 << 26


def bitmaps(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``by``, bucket and bits: the places of the keys of ``df``, per value of ``by``."""
    place = F.pmod(F.xxhash64(*keys), F.lit(PLACES))
    placed = df.select(*by, place.alias("place")).distinct()
    placed = placed.select(*by, F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
    return placed.groupBy(*by, "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))


def index_folder(target: str, keys: Sequence[str]) -> str:
    """One index per choice of key columns; readers of the table skip names that start so."""
    return f"{target.rstrip('/')}/_key_index/{hashlib.sha256(','.join(keys).encode()).hexdigest()[:16]}"


def covered(spark: SparkSession, table: DataFrame, target: str, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The index of all present files of ``table``, after adding those it lacked."""
    folder = index_folder(target, keys)
    schema = bitmaps(table.withColumn("file", F.lit("")), keys, ["file", *by]).schema
    file = F.col("_metadata.file_path")
    # An empty write makes the folder, so the first use is no special case.
    spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    index = spark.read.schema(schema).parquet(folder)
    known = [r["file"] for r in index.select("file").distinct().collect()]
    fresh = table.where(~file.isin(known)) if known else table
    added = bitmaps(fresh.select("*", file.alias("file")), keys, ["file", *by])
    added.write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def may_hold(
    spark: SparkSession, table: DataFrame, target: str, df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """The rows of ``table``, read from ``target``, in files that may hold a key of ``df``.

    Only the names of these files reach the driver, as when Spark lists a table. The condition on file
    names is applied before a file is opened.
    """
    by = [c for c in partition_by if c in keys]
    # The bitmaps of both sides lie under each other, and their common places are what is left of both.
    index = covered(spark, table, target, keys, by)
    # Equal values of different types have different hashes, so the load's keys take the table's types.
    df = df.withColumns({k: F.col(k).cast(table.schema[k].dataType) for k in keys})
    own = bitmaps(df, keys, by).select(*(F.col(c).alias(f"own_{c}") for c in [*by, "bucket", "bits"]))
    same = F.col("bucket") == F.col("own_bucket")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"own_{c}"))
    pairs = index.join(own, same).select("file", *by, "bucket", F.explode(F.array("bits", "own_bits")).alias("bits"))
    common = pairs.groupBy("file", *by, "bucket").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("n")).where("n > 0")
    files = [r["file"] for r in common.select("file").distinct().collect()]
    return table.where(F.col("_metadata.file_path").isin(files)) if files else table.where(F.lit(False))
