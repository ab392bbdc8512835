"""Dialect report for every delimited file: encoding, byte-order mark, delimiter and header width."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadrante.sources import landed
from cuadrante.sources.lines import sniff_dialects as sniff


def sniff_dialects(spark: SparkSession, root: str) -> DataFrame:
    """One row per file that has lines, with the dialect a reader should use."""
    lines = landed.read_table(spark, root, "file_lines")
    return sniff(lines).select("file_id", "encoding", "has_bom", "delimiter", "header_fields")
