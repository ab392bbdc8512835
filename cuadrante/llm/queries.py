"""Each operator of this package over a folder of tables, with its production parameters.

Every function takes (spark, root) and returns one row per document of the whole ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadrante.llm import (
    alignment,
    decontaminate,
    language,
    neardup,
    personal,
    quality,
    repeats,
    secrets,
    sharding,
    tokencount,
    toxicity,
    transducer,
)
from cuadrante.session import fresh_folder, materialize


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary(name: str) -> str:
    """The text of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str) -> bytes:
    """The content of a sentence-piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(parts: int) -> Column:
    """The part, from 0, that a document's id falls in; fixes which rows are held out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents that are not held out."""
    docs = documents(spark, root)
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.language").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = documents(spark, root).select("doc_id", "text")
    return tokencount.token_counts(docs, vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "tokens.n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > 512).alias("over_limit")
    )


def encoding_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    words = vocabulary("word_bpe_49k.json")
    encoded = transducer.encode(documents(spark, root).select("doc_id", "text"), words)
    decoded = transducer.decode(encoded.select("doc_id", "encoded.ids"), words)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("decoded.text")).alias("decoded_sha256"),
    )


def toxicity_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled documents that are not held out."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train(docs, labels=labels)
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
    )


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document, on shingles of two words."""
    return neardup.group(documents(spark, root), words=2)


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = decontaminate.find_passages(documents(spark, root).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        sha256(F.array_join("leaks.items", ",")).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document, found through a fresh ledger of contents."""
    found = secrets.findings(documents(spark, root), fresh_folder(spark, "secret-ledger"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        sha256(joined(of("assign", "access", "hex"))).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts, posterior quality and verdict of each document."""
    return quality.judge(documents(spark, root)).select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
    )


def shards_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """A shard from 0 to 39 for each document; the shards' row counts differ by one at most."""
    docs = documents(spark, root).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = sharding.place(docs, 40)
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def repeated_strings_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur elsewhere too."""
    found = repeats.remove_repeats(documents(spark, root).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("repeats.kept")).alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def token_links_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual these links are."""
    docs = documents(spark, root).select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    found = alignment.align(docs, vocabulary("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))
    groups = F.col("aligned.groups")
    found = found.select(
        *("row", "doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", "aligned.n_links"),
        F.when(groups == "", "").otherwise(sha256(groups)).alias("groups_sha256"),
        "aligned.pairs",
    )
    found = materialize(found, "token-links")
    return found.drop("pairs").join(alignment.common_links(found, "row", "pairs"), "row").drop("row")


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in each document: counts of the settled kinds, and all spans."""
    found = personal.find(documents(spark, root))
    settled = F.filter("spans", lambda s: s["settled"])
    count = lambda kind: F.size(F.filter(settled, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind) for kind in personal.SETTLED),
        sha256(joined(settled)).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
