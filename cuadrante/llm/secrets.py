"""Secret scanning with a ledger of contents, so no content is scanned twice by the same rules.

Every version of a text is addressed by the SHA-256 of its content. The ledger holds the findings of
each content and rule version. A run scans only contents that the ledger lacks for the current rules,
adds them, and joins the findings back to every row that has the content.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadrante.llm.batches import with_struct
from cuadrante.session import ship_with_tasks
from cuadrante.sinks.append import read_back

ship_with_tasks(__name__)

#: By kind: the pattern, the group whose length counts, and the least length. Order breaks ties.
RULES = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
    "key_block": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 0, 1),
}
SPANS = "spans array<struct<kind:string,start:int,end:int>>"


def rule_version(rules: dict = RULES) -> str:
    return hashlib.sha256(repr(list(rules.items())).encode()).hexdigest()[:16]


def scan(df: DataFrame, text: str = "text", into: str = "secrets", rules: dict = RULES) -> DataFrame:
    """``df`` with a struct column ``into`` whose field spans lists kind, start and end of each secret.

    Matches of a kind are leftmost and don't overlap; those that are too short are dropped afterwards.
    Spans are in code points, end exclusive, ordered by start and then by the order of the rules. NULL
    and empty texts have none. Other columns pass through; one named ``into`` is replaced.
    """

    def prepare():
        # A run of hex digits below the least length can be no match, so it need not be looked at.
        found = [
            (kind, re.compile(f"{pattern[:-1]}{{{least},}}" if kind == "hex" else pattern, re.ASCII), group, least)
            for kind, (pattern, group, least) in rules.items()
        ]

        def spans(original: str | None) -> list[dict]:
            out = [
                (m.start(), place, m.end(), kind)
                for place, (kind, pattern, group, least) in enumerate(found)
                for m in pattern.finditer(original or "")
                if m.end(group) - m.start(group) >= least
            ]
            return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(out)]

        def work(texts: pa.Array) -> list[pa.Array]:
            span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            return [pa.array([spans(t) for t in texts.to_pylist()], pa.list_(span))]

        return work

    return with_struct(df, text, into, SPANS, prepare)


def findings(df: DataFrame, ledger: str, id: str = "doc_id", text: str = "text", rules: dict = RULES) -> DataFrame:
    """One row per row of ``df``: id, blob (the content's address) and spans, by way of the ledger.

    ``ledger`` is a folder that all executors reach; it is created when absent. Only contents that it
    lacks for these rules are scanned, once each however many rows share them. NULL counts as an
    empty text. Other columns are not read.
    """
    spark, version = df.sparkSession, rule_version(rules)
    held = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(id).alias("id"), held.alias("text"))
    rows = rows.withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))
    kind = StructType.fromDDL(f"blob string, {SPANS}, rules string")
    known = read_back(spark, ledger, kind).where(F.col("rules") == version)
    unseen = rows.select("blob", "text").join(known.select("blob"), "blob", "left_anti").dropDuplicates(["blob"])
    fresh = scan(unseen, rules=rules).select("blob", "secrets.spans", F.lit(version).alias("rules"))
    fresh.write.mode("append").partitionBy("rules").parquet(ledger)
    known = read_back(spark, ledger, kind).where(F.col("rules") == version)
    return rows.select("id", "blob").join(known.drop("rules"), "blob").select(F.col("id").alias(id), "blob", "spans")


def redact(df: DataFrame, spans: str, text: str = "text", length: str = "n_chars", mark: str = "[SECRET]") -> DataFrame:
    """``df`` with the characters inside ``spans`` (start, end) replaced by one mark per merged span.

    Rows without spans stay as they are; elsewhere ``length``, if there is one, becomes the new text's.
    """

    def merged(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        before = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.when(apart, F.concat(done["text"], before, F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.length(text)))
    found = F.size(F.coalesce(spans, F.array())) > 0
    df = df.withColumn(text, F.when(found, F.aggregate(spans, start, merged, rest)).otherwise(F.col(text)))
    return df.withColumn(length, F.when(found, F.length(text)).otherwise(F.col(length))) if length in df.columns else df
