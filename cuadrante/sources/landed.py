"""The landed tables, read from a folder that holds one Parquet table per name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.functions.text import file_name


class Collection(NamedTuple):
    """The tables of one collection of publications: file inventory, text lines and sheet rows."""

    files: str
    lines: str
    rows: str


PUBLICATIONS = Collection("landed_files", "file_lines", "sheet_rows")
REPORTS = Collection("report_files", "report_lines", "report_rows")

LANDED_TABLES = (
    "landed_files",
    "file_lines",
    "sheet_rows",
    "feed_records",
    "cube_responses",
    "activity_codes",
    "portal_pages",
    "remote_listing",
    *REPORTS,
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table: ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def files(spark: SparkSession, root: str, source: Collection = PUBLICATIONS) -> DataFrame:
    """The inventory of landed files and archive members."""
    return read_table(spark, root, source.files)


def text_files(spark: SparkSession, root: str, source: Collection = PUBLICATIONS) -> tuple[DataFrame, DataFrame]:
    """The inventory of a collection and the lines of its text files."""
    return files(spark, root, source), read_table(spark, root, source.lines)


def edition_order(prefix: str = "") -> Column:
    """The load order of files: edition date, then file id, as one comparable struct."""
    return F.struct(F.col(f"{prefix}edition").alias("edition"), F.col(f"{prefix}file_id").alias("file_id"))


def member_or_path_name() -> Column:
    """File name of the archive member when there is one, else of the landed path."""
    return file_name(F.coalesce(F.col("member"), F.col("path")))


def select_files(landed: DataFrame, condition: Column) -> DataFrame:
    """The landed rows a feed reads, with ``name`` (member or path file name) and ``load_order``."""
    return landed.filter(condition).select(
        "file_id", "path", "member", "edition",
        member_or_path_name().alias("name"),
        edition_order().alias("load_order"),
    )
