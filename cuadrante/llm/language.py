"""Language identification with averaged subword embeddings and a linear softmax.

Each hashed character n-gram has an embedding; a text is the mean of its n-grams' embeddings, and a
linear softmax over it gives the language. Both layers are trained together by stochastic gradient
descent in numpy on a bounded sample of labelled rows. Part of the sample is held back to fit a
temperature, so scores are probabilities that hold, and to set the score below which a text's
language counts as undecided.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import with_struct
from cuadrante.llm.ngrams import Grams
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

UNKNOWN = "und"
SIZES, BITS = (2, 3, 4), 15
LETTER = regex.compile(r"\p{L}")


@dataclass
class Model:
    """Per language the score of every n-gram bucket, the temperature and the rejection score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def sample_of_labels(df: DataFrame, labels: DataFrame, label: str, text: str, id: str, rows: int) -> DataFrame:
    """As ``sample_per_label``, for labels that lie in a table of their own and belong to ``df`` by ``id``.

    The sample is chosen by ids and hashes of texts. Only the texts chosen are then looked up, so no
    others are shuffled.
    """
    hashed = df.where(F.col(text).isNotNull()).select(F.col(id).alias("id"), F.xxhash64(text).alias("text"))
    own = labels.select(F.col(id).alias("id"), F.col(label).alias("label"))
    chosen = sample_per_label(materialize(hashed.join(own, "id"), "labelled"), "label", "text", rows, keep=("id",))
    chosen = materialize(chosen.select("id", "label"), "chosen")
    return df.select(F.col(id).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("text", "label")


def sample_per_label(df: DataFrame, label: str, text: str, rows: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """About ``rows`` different texts of each label, chosen by a hash of the text.

    Returns columns text and label, and those named in ``keep``. Copies of one text with one label count once.
    """
    df = df.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).alias("label"), *keep
    )
    different = df.select("label", F.xxhash64("text")).distinct().groupBy("label").count()
    shares = [(r["label"], min(1.0, rows / r["count"])) for r in different.collect()]
    share: Column = F.lit(0.0)
    for value, part in shares:
        share = F.when(F.col("label") == value, part).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return df.where(place < share).dropDuplicates(["label", "text"])


def train(
    df: DataFrame,
    label: str = "lang",
    text: str = "text",
    rows_per_language: int = 1000,
    size: int = 8,
    epochs: int = 6,
    rate: float = 0.5,
    kept: float = 0.999,
) -> Model:
    """A model learnt from the labelled rows of ``df``; rows without text or label are left out.

    ``rows_per_language`` bounds what is gathered for training: the bucket counts of about that many
    whole texts per language. ``kept`` is the share of rightly labelled held-back texts that the
    rejection score must let pass; it never exceeds one half. Without labelled rows the model knows
    no language.
    """
    sample = sample_per_label(df, label, text, rows_per_language)

    def prepare():
        grams = Grams(SIZES, BITS)

        def work(texts: pa.Array) -> list[pa.Array]:
            found, bounds = grams.buckets(texts)
            ids, counts = [], []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                held = np.bincount(np.concatenate([x[a:b] for x in found]))
                held[0] = 0
                ids.append(np.flatnonzero(held).astype(np.int32))
                counts.append(held[ids[-1]].astype(np.float32))
            return [pa.array(ids, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))]

        return work

    rows = with_struct(sample, "text", "grams", "ids array<int>, counts array<float>", prepare)
    got = rows.select("label", "grams.ids", "grams.counts").orderBy(F.xxhash64("ids"), "label").toArrow()
    names = sorted(set(got["label"].to_pylist()))
    texts = [
        (np.asarray(i.values), np.asarray(c.values) / max(1.0, np.asarray(c.values).sum()), names.index(y))
        for i, c, y in zip(got["ids"], got["counts"], got["label"].to_pylist(), strict=True)
        if len(i)
    ]
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (1 << BITS, size))
    weights, bias = np.zeros((size, len(names))), np.zeros(len(names))
    held, used = texts[::5], [t for k, t in enumerate(texts) if k % 5]
    steps, total = 0, max(1, epochs * len(used))
    for _ in range(epochs):
        for k in rng.permutation(len(used)):
            ids, share, y = used[k]
            mean = share @ embeddings[ids]
            error = softmax(mean @ weights + bias)
            error[y] -= 1
            step = rate * (1 - steps / total)
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embeddings[ids] -= step * 20 * share[:, None] * back
            steps += 1
    model = Model(names, (embeddings @ weights).astype(np.float32), bias)
    model.table[0] = 0
    if held and len(names) > 1:
        logits = np.array([share @ model.table[ids] + bias for ids, share, _ in held])
        truth = np.array([y for *_, y in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
        model.temperature = min((2.0**k for k in np.arange(-4, 4.1, 0.25)), key=loss)
        scores = softmax(logits / model.temperature)
        right = scores.max(axis=1)[scores.argmax(axis=1) == truth]
        model.least = min(0.5, float(np.quantile(right, 1 - kept))) if len(right) else 0.0
    return model


def identify(df: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """``df`` with a struct column ``into``: language, score and rejected, from each whole text.

    language is ``und`` with score 0 where the text is NULL or has no letter, or the model knows no
    language; such rows are rejected, and so are those scoring below the model's rejection score,
    whose likeliest language is still given. Ties go to the first language in order. Other columns
    pass through; one named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    def prepare():
        model, grams = Model(**shared.value), Grams(SIZES, BITS)
        columns = [np.ascontiguousarray(c) for c in model.table.T]

        def work(texts: pa.Array) -> list[pa.Array]:
            known = np.array([bool(t and columns and LETTER.search(t)) for t in texts.to_pylist()])
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if known.any():
                found, bounds = grams.buckets(texts)
                total = sum(np.add.reduceat((x > 0).astype(np.float64), bounds[:-1]) for x in found)
                sums = [sum(np.add.reduceat(c[x], bounds[:-1], dtype=np.float64) for x in found) for c in columns]
                chances = softmax((np.array(sums).T / np.maximum(total, 1)[:, None] + model.bias) / model.temperature)
                best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            return [pa.array(names), pa.array(score), pa.array(~known | (score < model.least))]

        return work

    return with_struct(df, text, into, "language string, score double, rejected boolean", prepare)
