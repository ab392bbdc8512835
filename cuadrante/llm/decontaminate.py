"""Finding benchmark passages in texts with one Aho-Corasick automaton.

Benchmark questions and answers are normalised to lower-case words, and every run of ten words goes
into one automaton. Each text is normalised the same way and scanned once, whatever the number of
passages. Hits are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import free_name, with_struct
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

#: Digits and letters stay, A-Z lower-cased, and so do bytes beyond ASCII; the rest parts words.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words in a full passage.
LENGTH = 10
FIELDS = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS).split(b" ")


def normalised(text: str | None) -> tuple[str, int]:
    """The words joined by single spaces, one space around them, a character per byte; their number."""
    words = [w for w in words_of(text) if w]
    return f" {b' '.join(words).decode('latin-1')} ", len(words)


def windows(text: str | None, length: int) -> list[tuple[str, int]]:
    """Every run of ``length`` words of an item, or all of its words if it has fewer, and its length."""
    words = normalised(text)[0].split()
    size = min(length, len(words))
    return [(f" {' '.join(words[i : i + size])} ", size) for i in range(len(words) - size + 1)] if words else []


def parts(items: Iterable[tuple[str | None, str]], most_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most ``most_bytes`` of text, or of one longer item; one list at least."""
    held, size = [], 0
    for name, passage in items:
        more = len(passage.encode())
        if held and size + more > most_bytes:
            yield held
            held, size = [], 0
        held.append((name or "", passage))
        size += more
    yield held


def find_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    into: str = "leaks",
    item: str = "item_id",
    item_text: str = "text",
    length: int = LENGTH,
    most_bytes: int = 32 << 20,
) -> DataFrame:
    """``df`` with a struct column ``into``: n_words, n_hit, items and spans of benchmark passages.

    n_hit counts the words inside any passage, items lists the ids (as strings, sorted, each once) of
    the items with a passage in the text, and spans gives the merged passages as code points, end
    exclusive. NULL and empty texts have no words and no hits; items without words are never found.
    A task holds ``most_bytes`` of the benchmark's text at a time. A larger benchmark is scanned for in
    parts, and the rows are written to the shared folder between them. Other columns pass through; one
    named ``into`` is replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    rows = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string"), item_text).distinct()
    rows = rows.collect() if size <= most_bytes else rows.toLocalIterator()
    for k, items in enumerate(parts(rows, most_bytes)):
        if k == 0:
            df = scanned(df, items, text, into, length)
            continue
        df = materialize(df, "passages")
        both = free_name(df, "both")
        df = df.withColumn(both, F.struct(F.col(text).alias("text"), F.col(into).alias("before")))
        df = scanned(df, items, both, into, length).drop(both)
    return df


def scanned(df: DataFrame, passages: list[tuple[str, str]], text: str, into: str, length: int) -> DataFrame:
    """``df`` with what ``find_passages`` gives for these (id, text) items.

    Column ``text`` holds texts, or structs of a text and what was found ``before``, which is added to.
    """
    items = df.sparkSession.sparkContext.broadcast(passages)

    def prepare():
        held: dict[str, tuple[int, set[str]]] = {}
        for name, passage in items.value:
            for window, size in windows(passage, length):
                held.setdefault(window, (size, set()))[1].add(name)
        automaton = ahocorasick.Automaton()
        for window, found in held.items():
            automaton.add_word(window, found)
        automaton.make_automaton()

        def scan(original: str | None, before: dict | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
            before = before or {"n_hit": 0, "items": [], "spans": []}
            line, count = normalised(original)
            hits = list(automaton.iter(line)) if held and count else []
            if not hits:
                return count, before["n_hit"], before["items"], before["spans"]
            gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
            past = np.searchsorted(gaps, [end for end, _ in hits])
            edges = np.zeros(count + 1, int)
            np.add.at(edges, past - [size for _, (size, _) in hits], 1)
            np.add.at(edges, past, -1)
            hit = np.cumsum(edges)[:-1] > 0
            places = [m.span() for m in WORD.finditer(original)]
            for span in before["spans"]:
                a, b = np.searchsorted([start for start, _ in places], [span["start"], span["end"]])
                hit[a:b] = True
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
            spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(turns[::2], turns[1::2], strict=True)]
            return count, int(hit.sum()), sorted(set(before["items"]).union(*(names for _, (_, names) in hits))), spans

        def work(texts: pa.Array) -> list[pa.Array]:
            if pa.types.is_struct(texts.type):
                rows = zip(texts.field("text").to_pylist(), texts.field("before").to_pylist(), strict=True)
            else:
                rows = ((t, None) for t in texts.to_pylist())
            columns = list(zip(*(scan(*row) for row in rows), strict=True))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            kinds = pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(span)
            return [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]

        return work

    return with_struct(df, text, into, FIELDS, prepare)
