"""Removing long strings that occur more than once, found through a difference cover of their positions.

Positions are cut into symbols of 16 bytes, and two of three symbol classes are sampled. Sampled
positions are named by their triples of symbols, and the names again by triples of names, until a
name stands for hundreds of bytes. For any two positions a shift of at most two symbols brings both
into the sample, so comparing a few bytes and one name tells whether two suffixes share their first
400 bytes. Names that occur once are dropped at each level.

Only windows that can repeat are named at all: equal windows have equal smallest hashes, so a window
whose smallest hash occurs once in the whole table is out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import with_struct
from cuadrante.llm.shingles import BASE, U, scramble
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

LENGTH, SYMBOL, GRAM = 400, 16, 32
STEP = 3 * SYMBOL


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` (a power of two) bytes from each position on; zero bytes follow the end."""
    out, reach = scramble(data.astype(U) + U(BASE)), 1
    while reach < size:
        ahead = np.zeros_like(out)
        ahead[:-reach] = out[reach:] if len(out) > reach else ahead[:-reach]
        out, reach = scramble(out * U(BASE) + ahead), 2 * reach
    return out


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value among each ``width`` adjacent ones."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(U).max, U)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest hash: first and past window, the hash, its count in the text."""
    if len(text) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    hashes = gram_hashes(np.frombuffer(text, np.uint8), GRAM)[: len(text) - GRAM + 1]
    least = smallest_ahead(hashes, LENGTH - GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    ordered, value = np.sort(hashes), least[first]
    count = np.searchsorted(ordered, value, "right") - np.searchsorted(ordered, value)
    return first, np.concatenate([first[1:], [len(least)]]), value.view(np.int64), count


def sampled(text: bytes, spans: list[dict]) -> dict[str, np.ndarray]:
    """The sampled positions that the windows of ``spans`` need, with their symbols and edge bytes."""
    n = len(text)
    need = np.zeros(n + 1, np.int64)
    for span in spans:
        need[span["first"]] += 1
        need[min(n, span["past"] - 1 + LENGTH)] -= 1
    at = np.flatnonzero(np.cumsum(need)[:n] > 0)
    at = at[(at // SYMBOL % 3 > 0) & (at + STEP <= n)]
    codes = np.concatenate([np.zeros(2 * SYMBOL, U), gram_hashes(np.frombuffer(text, np.uint8), SYMBOL), np.zeros(LENGTH, U)])
    code = lambda shift: codes[at + 2 * SYMBOL + shift]
    fold = lambda *parts: scramble(sum(p * U(BASE + 2 * k) for k, p in enumerate(parts))).view(np.int64)
    return {
        "at": at,
        "left": n - at,
        "x": code(0).view(np.int64),
        "y": code(SYMBOL).view(np.int64),
        "z": code(2 * SYMBOL).view(np.int64),
        "past": code(8 * STEP).view(np.int64),
        "before": code(-SYMBOL).view(np.int64),
        "around": fold(code(-2 * SYMBOL), code(-SYMBOL), code(7 * STEP), code(7 * STEP + SYMBOL)),
    }


def named(rows: DataFrame, *key: str | Column) -> DataFrame:
    """(id, at, name) of the rows whose key occurs more than once; equal keys share a name."""
    rows = rows.select("id", "at", F.struct(*key).alias("key"))
    names = rows.groupBy("key").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    names = names.select("key", F.xxhash64("first.id", "first.at").alias("name"))
    return materialize(rows.join(names, "key").select("id", "at", "name"), "names")


def tripled(names: DataFrame, second: int, third: int) -> DataFrame:
    """Each position's name with those ``second`` and ``third`` bytes further on."""
    ahead = lambda by, name: names.select("id", (F.col("at") - by).alias("at"), F.col("name").alias(name))
    return names.join(ahead(second, "name2"), ["id", "at"]).join(ahead(third, "name3"), ["id", "at"])


def repeated_windows(df: DataFrame) -> DataFrame:
    """(id, at) of every string of 400 bytes in ``df`` (columns id, text) that starts elsewhere too."""

    def find():
        def work(texts: pa.Array) -> list[pa.Array]:
            found = [runs(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
            kind = pa.struct([(k, pa.int64()) for k in ("first", "past", "hash", "count")])
            offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32))
            columns = [pa.array(np.concatenate([f[k] for f in found]).astype(np.int64)) for k in range(4)]
            return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, fields=list(kind)))]

        return work

    struct = "runs array<struct<first:long,past:long,hash:long,count:long>>"
    held = materialize(with_struct(df, "text", "r", struct, find).select("id", F.inline("r.runs")), "runs")
    often = held.groupBy("hash").agg(F.sum("count").alias("n")).where("n > 1").select("hash")
    spans = held.join(often, "hash").groupBy("id").agg(F.collect_list(F.struct("first", "past")).alias("spans"))

    def cut():
        def work(rows: pa.Array) -> list[pa.Array]:
            found = [sampled(r["text"].encode(), r["spans"]) for r in rows.to_pylist()]
            offsets = pa.array(np.cumsum([0, *(len(f["at"]) for f in found)]).astype(np.int32))
            columns = {k: pa.array(np.concatenate([f[k] for f in found])) for k in found[0]}
            return [pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), names=list(columns)))]

        return work

    fields = ("at", "left", "x", "y", "z", "past", "before", "around")
    struct = f"cut array<struct<{','.join(f'{k}:long' for k in fields)}>>"
    rows = df.join(spans, "id").select("id", F.struct("text", "spans").alias("row"))
    rows = materialize(with_struct(rows, "row", "c", struct, cut).select("id", F.inline("c.cut")), "sample")
    names = named(rows, "x", "y", "z")
    names = named(tripled(names, STEP, 2 * STEP), "name", "name2", "name3")
    eight = named(tripled(names, 3 * STEP, 5 * STEP), "name", "name2", "name3")
    seven = named(tripled(names, 3 * STEP, 4 * STEP), "name", "name2", "name3")
    eight = eight.join(rows.select("id", "at", "left", "past", "before"), ["id", "at"])
    seven = seven.join(rows.select("id", "at", "left", "around"), ["id", "at"])

    def starts(found: DataFrame, shift: int, *key: str) -> DataFrame:
        """Windows that begin ``shift`` bytes before the named positions and end inside the text."""
        inside = found.where((F.col("at") >= shift) & (F.col("left") >= LENGTH - shift))
        return named(inside, *key).select("id", (F.col("at") - shift).alias("at"))

    return (
        starts(eight, 0, "name", "past")
        .unionByName(starts(eight, SYMBOL, "before", "name"))
        .unionByName(starts(seven, 2 * SYMBOL, "around", "name"))
        .distinct()
    )


def remove_repeats(df: DataFrame, id: str = "doc_id", text: str = "text", into: str = "repeats") -> DataFrame:
    """``df`` with a struct column ``into``: spans, the removed byte ranges, and kept, the other bytes.

    A byte is removed if a string of 400 bytes that covers it also starts anywhere else in ``df``,
    the same text included. Strings never cross texts and are judged on the input. NULL counts as an
    empty text, and texts under 400 bytes stay whole. Ids must be unique and not NULL. Other columns
    pass through; one named ``into`` is replaced.
    """
    starts = repeated_windows(df.select(F.col(id).alias("id"), F.col(text).alias("text")))
    starts = starts.groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("at")).withColumnRenamed("id", id)
    df = df.drop(into, "_at", "_row").join(starts.withColumnRenamed("at", "_at"), id, "left")

    def prepare():
        def keep(row: dict) -> tuple[list[dict], bytes]:
            data, at = (row["text"] or "").encode(), np.array(row["at"] or [], np.int64)
            if not len(at):
                return [], data
            first = np.concatenate([[True], at[1:] > at[:-1] + LENGTH])
            begin, end = at[first], at[np.concatenate([first[1:], [True]])] + LENGTH
            edges = zip([0, *end.tolist()], [*begin.tolist(), len(data)], strict=True)
            spans = [{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            return spans, b"".join(data[a:b] for a, b in edges)

        def work(rows: pa.Array) -> list[pa.Array]:
            spans, kept = zip(*map(keep, rows.to_pylist()), strict=True)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(spans, kind), pa.array(kept, pa.binary())]

        return work

    df = df.withColumn("_row", F.struct(F.col(text).alias("text"), F.col("_at").alias("at"))).drop("_at")
    return with_struct(df, "_row", into, "spans array<struct<start:long,end:long>>, kept binary", prepare).drop("_row")
