"""Toxicity scores from a linear classifier over character n-grams.

A feature is the presence of a hashed n-gram in a text. Each feature is scaled by its naive Bayes
log-count ratio between toxic and other texts, and a logistic regression is trained on the scaled
features. Only the n-grams whose shares in the two classes differ most are kept, so a few telling
words count in a long text as they do in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import with_struct
from cuadrante.llm.language import sample_of_labels, sample_per_label
from cuadrante.llm.ngrams import Grams
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

SIZES, BITS = (4, 5, 6), 18


@dataclass
class Model:
    """places: the feature of each bucket or -1; weights: one per feature, scaled by its ratio."""

    places: np.ndarray
    weights: np.ndarray
    bias: float


def present(grams: Grams, places: np.ndarray, width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each kept feature that a text holds, once each, by text."""
    found, bounds = grams.buckets(texts)
    keys = []
    for buckets in found:
        features = places[buckets]
        at = np.flatnonzero(features >= 0)
        keys.append((np.searchsorted(bounds, at, "right") - 1) * width + features[at])
    keys = np.unique(np.concatenate(keys))
    return keys // width, keys % width


def fit(rows: np.ndarray, truth: np.ndarray, share: np.ndarray, epochs: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression, each row weighing its ``share``."""
    rng = np.random.default_rng(7)
    weights, bias = np.zeros(rows.shape[1]), 0.0
    seen, seen_bias = np.full(rows.shape[1], 1e-8), 1e-8
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(truth)), max(1, len(truth) // 32)):
            if len(some):
                error = (1 / (1 + np.exp(-(rows[some] @ weights + bias))) - truth[some]) * share[some]
                slope = error @ rows[some] / len(some) + 1e-4 * weights
                seen += slope * slope
                seen_bias += error.mean() ** 2
                weights -= 0.05 * slope / np.sqrt(seen)
                bias -= 0.05 * error.mean() / np.sqrt(seen_bias)
    return weights, bias


def train(
    df: DataFrame,
    label: str = "toxic",
    text: str = "text",
    rows_per_class: int = 2000,
    features: int = 4096,
    epochs: int = 12,
    labels: DataFrame | None = None,
    id: str = "doc_id",
) -> Model:
    """A model learnt from rows of ``df`` whose ``label`` is 1 (toxic) or 0; other rows are left out.

    The label is a column of ``df``, or of ``labels``, which then names each row of ``df`` once at most
    by ``id``. Rows without a text teach nothing.

    ``rows_per_class`` bounds the sample of whole texts that training gathers features of. The two
    classes weigh as often as they occur in ``df``. With one class only, every text scores that
    class's share; with none, one half.
    """
    wanted = F.col(label).isin(0, 1)
    if labels is None:
        labelled = df.where(wanted & F.col(text).isNotNull())
    else:
        labels = labels.where(wanted)
        labelled = labels.join(df.where(F.col(text).isNotNull()).select(id), id, "left_semi")
    sizes = {int(r[label]): r["count"] for r in labelled.groupBy(label).count().collect()}
    if len(sizes) < 2:
        return Model(np.full(1 << BITS, -1, np.int32), np.zeros(1), {0: -9.0, 1: 9.0}.get(next(iter(sizes), -1), 0.0))
    if labels is None:
        sample = sample_per_label(labelled, label, text, rows_per_class)
    else:
        sample = sample_of_labels(df, labels, label, text, id, rows_per_class)
    sample = materialize(sample, "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, held, rows = Grams(SIZES, BITS), np.zeros((2, 1 << BITS), np.int32), [0, 0]
        for batch in batches:
            for k, y in enumerate(batch["label"].to_pylist()):
                held[y][np.unique(np.concatenate(grams.buckets(batch["text"].slice(k, 1))[0]))] += 1
                rows[y] += 1
        yield pa.RecordBatch.from_pydict({"label": [0, 1], "texts": rows, "held": [h.tobytes() for h in held]})

    texts, held = [0, 0], np.zeros((2, 1 << BITS))
    parts = sample.coalesce(8).mapInArrow(count, "label long, texts long, held binary")
    for part in parts.toLocalIterator():
        texts[part["label"]] += part["texts"]
        held[part["label"]] += np.frombuffer(part["held"], np.int32)
    ratio = np.log((held[1] + 0.5) / (texts[1] + 1)) - np.log((held[0] + 0.5) / (texts[0] + 1))
    both = held.sum(axis=0) / sum(texts)
    spread = np.sqrt(both * (1 - both) * (1 / texts[0] + 1 / texts[1]) + 1e-9)
    apart = np.abs(held[1] / texts[1] - held[0] / texts[0]) / spread
    apart[0] = 0
    chosen = np.argsort(-apart, kind="stable")[:features]
    places = np.full(1 << BITS, -1, np.int32)
    places[chosen] = np.arange(len(chosen))
    ratio = ratio[chosen].astype(np.float32)

    def prepare():
        grams = Grams(SIZES, BITS)

        def work(texts: pa.Array) -> list[pa.Array]:
            owner, feature = present(grams, places, features, texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))]

        return work

    rows = with_struct(sample, "text", "grams", "ids array<int>", prepare)
    got = rows.select("label", "grams.ids").orderBy(F.xxhash64("ids"), "label").toArrow()
    truth = np.array(got["label"].to_pylist())
    scaled = np.zeros((len(truth), len(chosen)), np.float32)
    for row, ids in zip(scaled, got["ids"], strict=True):
        held_ids = np.asarray(ids.values)
        row[held_ids] = ratio[held_ids]
    share = np.array([sizes[0] / max(1, (truth == 0).sum()), sizes[1] / max(1, (truth == 1).sum())])[truth]
    share /= share.mean()
    weights, bias = fit(scaled, truth, share, epochs)
    return Model(places, weights * ratio, float(bias))


def score(df: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with a struct column ``into`` whose field score is the chance that the text is toxic.

    NULL and empty texts hold no n-gram and score what the model gives such a text. Copies score the
    same. Other columns pass through; one named ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vars(model))

    def prepare():
        model, grams = Model(**shared.value), Grams(SIZES, BITS)

        def work(texts: pa.Array) -> list[pa.Array]:
            owner, feature = present(grams, model.places, len(model.weights), texts)
            sums = np.bincount(owner, model.weights[feature], len(texts)) + model.bias
            return [pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))]

        return work

    return with_struct(df, text, into, "score double", prepare)
