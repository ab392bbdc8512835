"""Bring an existing Parquet table to the current schema without losing data.

Missing columns are added with a default (NULL when none is given), columns are widened to the
current type where every value survives the cast (smaller to larger integers, integers and floats
to double, dates to timestamps, decimals to a wider precision), and every column becomes nullable.
Columns the current schema does not name are kept, after the named ones. A change that could lose
data (a narrowing or an unrelated type) is refused with a message and the table is left as it was.

The evolved rows are written to a new folder beside the table, which is then swapped in by a rename
on the table's file system. The previous folder is kept under a ``.before-…`` name; nothing is
deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampType,
)

# Integer types from narrowest to widest.
INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaChangeError(ValueError):
    """The requested schema would drop or alter data of the existing table."""


def widens(old: DataType, new: DataType) -> bool:
    """Whether every value of type ``old`` is kept exactly by a cast to ``new``."""
    if old == new:
        return True
    if old in INTEGERS and new in INTEGERS:
        return INTEGERS.index(old) <= INTEGERS.index(new)
    if old in INTEGERS[:3] and isinstance(new, DoubleType):
        return True
    if isinstance(old, FloatType) and isinstance(new, DoubleType):
        return True
    if isinstance(old, DateType) and isinstance(new, TimestampType):
        return True
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return new.scale >= old.scale and (new.precision - new.scale) >= (old.precision - old.scale)
    if old in INTEGERS and isinstance(new, DecimalType):
        digits = {0: 3, 1: 5, 2: 10, 3: 20}[INTEGERS.index(old)]
        return new.precision - new.scale >= digits
    return False


def evolution(current: StructType, wanted: StructType, defaults: Mapping[str, object] | None = None) -> list[Column]:
    """The projection that turns rows of ``current`` into rows of ``wanted`` plus the extra columns."""
    defaults = defaults or {}
    have = {f.name: f for f in current.fields}
    out, problems = [], []
    for f in wanted.fields:
        if f.name not in have:
            out.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
        elif widens(have[f.name].dataType, f.dataType):
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            problems.append(f"{f.name}: {have[f.name].dataType.simpleString()} cannot become {f.dataType.simpleString()}")
    if problems:
        raise SchemaChangeError("schema change would lose data: " + "; ".join(problems))
    names = set(wanted.fieldNames())
    out += [F.col(f.name) for f in current.fields if f.name not in names]
    return out


def _rename(spark: SparkSession, source: str, target: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not rename {source} to {target}")


def evolve_schema(
    spark: SparkSession,
    target: str,
    wanted: StructType,
    defaults: Mapping[str, object] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rewrite ``target`` under ``wanted`` (see the module notes); returns the evolved table."""
    existing = spark.read.option("mergeSchema", "true").parquet(target)
    columns = evolution(existing.schema, wanted, defaults)
    evolved = existing.select(*columns)
    if existing.schema == evolved.schema:
        return existing
    tag = uuid.uuid4().hex[:12]
    staged = f"{target.rstrip('/')}.evolved-{tag}"
    writer = evolved.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staged)
    _rename(spark, target, f"{target.rstrip('/')}.before-{tag}")
    _rename(spark, staged, target)
    return spark.read.parquet(target)


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable."""
    return StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])
