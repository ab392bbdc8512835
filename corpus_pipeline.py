"""From raw documents to token ids: the stages of a training corpus, each written before the next.

Every stage takes (spark, docs, root) and works on all documents that the stage before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.llm import decontaminate, language, neardup, queries, secrets, transducer
from cuadrante.llm.batches import free_name
from cuadrante.session import fresh_folder, materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language the classifier can tell; those without letters or undecided go."""
    into = free_name(docs, "language")
    return language.identify(docs, language.train(docs), into=into).where(~F.col(f"{into}.rejected")).drop(into)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, on shingles of five words."""
    gone = neardup.group(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage.

    A text of the benchmark too short for a full passage, such as a one-word answer, stands in many
    clean documents. It counts only together with another short text of the same item, such as its
    question.
    """
    into = free_name(docs, "leaks")
    words = F.regexp_extract_all("text", F.lit(decontaminate.WORD.pattern), F.lit(0))
    # Short texts are told apart by a digest of 32 characters, the item's id behind it; all others have no name.
    short = F.concat(F.md5(F.lower(F.array_join(words, " "))), F.coalesce(F.col("item_id").cast("string"), F.lit("")))
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet").select(
        F.when(F.size(words) < decontaminate.LENGTH, short).otherwise("").alias("item_id"), "text"
    )
    found = F.col(f"{into}.items")
    ids = F.transform(F.filter(found, lambda name: name != ""), lambda name: F.substring(name, 33, 1 << 30))
    leaked = F.array_contains(found, "") | (F.size(ids) > F.size(F.array_distinct(ids)))
    return decontaminate.find_passages(docs, benchmark, into=into).where(~leaked).drop(into)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with every secret replaced by a mark; n_chars follows the new text."""
    found = secrets.findings(docs, fresh_folder(spark, "secret-ledger")).where(F.size("spans") > 0)
    found = found.select("doc_id", F.col("spans").alias(free_name(docs, "spans"))).dropDuplicates(["doc_id"])
    return secrets.redact(docs.join(found, "doc_id", "left"), found.columns[1]).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document."""
    encoded = transducer.encode(docs.select("doc_id", "text"), queries.vocabulary("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("encoded.ids").alias("n_tokens"), "encoded.ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages over ``documents`` under ``root``."""
    docs = queries.documents(spark, root)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
