"""How the tokens of two tokenizers correspond: a byte-level vocabulary against a sentence-piece model.

Both tokenizers say which characters each token covers. Where a token ends with a character, that is
a coarse cut. A token that ends inside a character, as one of its bytes, is placed by the bytes that
the tokens since the last coarse cut decode to. Tokens between two cuts that both sides share form a
group, and each token of a group is linked with each of the other side.

No token of either side crosses from a word to the space after it, so a text is taken in chunks that
start with a space, and each different chunk is aligned once.
"""

from __future__ import annotations

import gc
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cuadrante.llm.batches import with_struct
from cuadrante.llm.vocabulary import SPACE, byte_letters
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a:int,b:int,links:int>>"
#: Chunks whose alignment a task remembers, and chunks given to the tokenizers at once.
REMEMBERED, AT_ONCE = 300_000, 10_000
#: Bytes of text aligned at once; cutting, pairing and counting take some fifty times as much memory.
AT_ONCE_BYTES = 1 << 19
#: Pairs whose counts are sent to every task; those of all others are joined by a shuffle.
FREQUENT = 1 << 20


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, one run behind the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def byte_ends(whole: np.ndarray, coarse: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes: at its coarse cut, or by decoded lengths since the last one."""
    total = np.concatenate([[0], np.cumsum(lengths)])
    anchor = np.maximum.accumulate(np.where(whole, np.arange(1, len(whole) + 1), 0))
    coarse = np.concatenate([[0], coarse])
    return coarse[anchor] + total[1:] - total[anchor]


class Aligner:
    """Aligns chunks, and remembers those it has seen."""

    def __init__(self, letters: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(letters)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte_of = {c: k for k, c in enumerate(byte_letters())}
        size_a, size_b = self.a.get_vocab_size(), self.b.get_piece_size()
        names = (self.a.id_to_token(i) or "" for i in range(size_a))
        self.bytes_a = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in names]
        self.is_byte = np.array([self.b.is_byte(i) for i in range(size_b)])
        names = [self.b.id_to_piece(i) for i in range(size_b)]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a piece holds the space after a word, so texts can't be cut there")
        self.bytes_b = [
            bytes([int(name[1:-1], 16)]) if byte else name.replace("▁", " ").encode()
            for name, byte in zip(names, self.is_byte, strict=True)
        ]
        self.space = {"ids": [names.index("▁")], "offsets": [(0, 0)]}
        self.length_a, self.length_b = (np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b))
        self.names = [str(i) for i in range(max(size_a, size_b))]
        self.cut = re.compile(f"(?<=[^{SPACE}])(?= )").split
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.fine = np.zeros(0, bool)
        self.counts = np.zeros((0, 4), np.int64)
        self.pairs, self.links, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, chunks: list[str]) -> None:
        """Align chunks that are not known yet; each starts with a space."""
        found_a = self.a.encode_batch(chunks, add_special_tokens=False)
        ids_a = [e.ids for e in found_a]
        # The model puts a space before a text itself, but none before an empty one.
        found_b = self.b.encode([c[1:] for c in chunks], return_type="offset_mapping", num_threads=1)
        found_b = [e if len(c) > 1 else self.space for c, e in zip(chunks, found_b, strict=True)]
        ids_b = [e["ids"] for e in found_b]
        texts = [c.encode() for c in chunks]
        joined = lambda side, rows: [b"".join([side[i] for i in ids]) for ids in rows]
        given_back = zip(texts, joined(self.bytes_a, ids_a), joined(self.bytes_b, ids_b), strict=True)
        fine = np.array([a == t == b for t, a, b in given_back])
        good = np.flatnonzero(fine)
        points = np.frombuffer("".join([chunks[k] for k in good]).encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        width = np.array([len(chunks[k]) for k in good], np.int64)
        first = np.cumsum(width) - width
        flat = lambda rows: np.fromiter(chain.from_iterable(rows), np.int64)
        n_a, n_b = (np.array([len(ids[k]) for k in good], np.int64) for ids in (ids_a, ids_b))
        a, b = (flat(ids[k] for k in good) for ids in (ids_a, ids_b))
        span_a = flat(chain.from_iterable(found_a[k].offsets) for k in good).reshape(-1, 2) + np.repeat(first, n_a)[:, None]
        span_b = flat(chain.from_iterable(found_b[k]["offsets"]) for k in good).reshape(-1, 2) + np.repeat(first, n_b)[:, None] + 1
        # A token of the one side ends inside a character if the next token starts before its end; one of
        # the other side if it is a byte that covers no character yet.
        whole_a = np.append(span_a[1:, 0] >= span_a[:-1, 1], True)[: len(a)]
        whole_b = ~(self.is_byte[b] & (span_b[:, 0] == span_b[:, 1]))
        end_a = byte_ends(whole_a, byte_at[span_a[:, 1]], self.length_a[a])
        end_b = byte_ends(whole_b, byte_at[span_b[:, 1]], self.length_b[b])
        cuts = np.intersect1d(end_a, end_b)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        chunk_of = np.searchsorted(byte_at[first + width], cuts)
        held_a, held_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        per_chunk = lambda weights: np.bincount(chunk_of, weights, len(good)).astype(np.int64)
        counts = np.zeros((len(chunks), 4), np.int64)
        counts[good] = np.stack([n_a, n_b, per_chunk(None), per_chunk(held_a * held_b)], axis=1)
        # Different ids of a group, with how often it holds them, are paired; so a long group of equal tokens is one pair.
        (key_a, often_a), (key_b, often_b) = (
            np.unique(g << 32 | i, return_counts=True) for g, i in ((group_a, a), (group_b, b))
        )
        sides_b = np.bincount(key_b >> 32, minlength=len(cuts))
        start_b = np.cumsum(sides_b) - sides_b
        at_a = key_a >> 32
        left = np.repeat(np.arange(len(key_a)), sides_b[at_a])
        right = spread(start_b[at_a], sides_b[at_a])
        low = (1 << 32) - 1
        self.pairs = np.concatenate([self.pairs, (key_a[left] & low) * len(self.bytes_b) + (key_b[right] & low)])
        self.links = np.concatenate([self.links, often_a[left] * often_b[right]])
        sizes = np.zeros(len(chunks), np.int64)
        sizes[good] = np.bincount(chunk_of[at_a[left]], minlength=len(good))
        self.sizes = np.concatenate([self.sizes, sizes])
        self.counts = np.concatenate([self.counts, counts])
        self.fine = np.concatenate([self.fine, fine])
        # The groups as text: ids joined by commas, sides by a bar, groups by semicolons.
        place = np.concatenate([group_a * 2, group_b * 2 + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a, b])[order]
        after = np.append(place[1:], -1)[: len(place)]
        marks = np.where(after == place, 0, np.where(place % 2 == 0, 1, 2))
        written = [self.names[i] + ",|;"[m] for i, m in zip(ids.tolist(), marks.tolist(), strict=True)]
        ends = iter(np.cumsum(n_a + n_b).tolist())
        at = 0
        for ok in fine.tolist():
            to = next(ends) if ok else at
            self.groups.append("".join(written[at:to]))
            at = to
        for chunk in chunks:
            self.known[chunk] = len(self.known)

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The fields of ``FIELDS`` for each text."""
        cut = [self.cut(" " + t) if t else [] for t in texts.to_pylist()]
        new = [c for c in dict.fromkeys(chain.from_iterable(cut)) if c not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = list(dict.fromkeys(chain.from_iterable(cut)))
        if new:
            # The many small results form no cycles, so looking for those would only take time.
            gc.disable()
            for k in range(0, len(new), AT_ONCE):
                self.learn(new[k : k + AT_ONCE])
            gc.enable()
        chunks = [[self.known[c] for c in row] for row in cut]
        held = np.array([len(row) for row in chunks])
        flat = np.fromiter(chain.from_iterable(chunks), np.int64)
        row_of = np.repeat(np.arange(len(chunks)), held)
        bad = np.bincount(row_of, ~self.fine[flat], len(chunks)) > 0
        keep = ~bad[row_of]
        flat, row_of = flat[keep], row_of[keep]
        counts = [pa.array(np.bincount(row_of, self.counts[flat, k], len(chunks)).astype(np.int64)) for k in range(4)]
        groups = ["" if b else "".join([self.groups[k] for k in row])[:-1] for b, row in zip(bad.tolist(), chunks, strict=True)]
        sizes = self.sizes[flat]
        at = spread((np.cumsum(self.sizes) - self.sizes)[flat], sizes)
        span = len(self.bytes_a) * len(self.bytes_b)
        keys, place = np.unique(np.repeat(row_of, sizes) * span + self.pairs[at], return_inverse=True)
        links = np.bincount(place, self.links[at], len(keys)).astype(np.int32)
        bounds = np.searchsorted(keys, np.arange(len(chunks) + 1) * span).astype(np.int32)
        a, b = np.divmod(keys % span, len(self.bytes_b))
        fields = [pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(links)]
        pairs = pa.StructArray.from_arrays(fields, names=["a", "b", "links"])
        return [*counts, pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(bounds), pairs)]


def align(df: DataFrame, letters: str, pieces: bytes, text: str = "text", into: str = "aligned") -> DataFrame:
    """``df`` with a struct column ``into``: the groups of tokens that cover the same bytes of each text.

    ``letters`` is the JSON of a byte-level tokenizer, which is given a space and the text; ``pieces``
    a sentence-piece model, which adds that space itself. Strings of special tokens are plain text.
    Fields: n_a and n_b, the tokens of each side; n_groups; n_links, all pairs of tokens from one
    group; groups, as text such as ``1,2|3;4|5``, ids of the one side before those of the other; and
    pairs, the different id pairs with their links. A text that is NULL or empty, or that one of the
    tokenizers doesn't give back byte for byte, has none. Other columns pass through; one named
    ``into`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((letters, pieces))
    return with_struct(df, text, into, FIELDS, lambda: Aligner(*shared.value).align, AT_ONCE_BYTES)


def common_links(df: DataFrame, id: str, pairs: str) -> DataFrame:
    """How usual the links of each row are: id, n_best and count_sum.

    A pair of ids counts once for each row that links it. count_sum adds up that count over a row's
    links. n_best is the number of links whose pair has the highest count of all pairs with its id of
    the first side, ties included. ``df`` is read several times, so give a written table; ids are
    different. Rows without links give zeros.

    Counts of the most frequent pairs go to every task, a million at most. A pair that occurs in one
    row only needs no count. The rest, few links by nature, is joined by a shuffle.
    """
    rows = df.select(F.col(id).alias("id"), F.explode(F.col(pairs)).alias("p")).select("id", "p.*")
    counts = materialize(rows.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1"), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = materialize(counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-counts")
    # Powers of two of the count, from the top, while all pairs above still fit.
    power = F.floor(F.log2("n")).cast("int").alias("power")
    least, held = 64, 0
    for row in counts.groupBy(power).count().orderBy(F.desc("power")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["power"]
    frequent = F.col("n") >= F.lit(2.0**least)
    found = rows.join(F.broadcast(counts.where(frequent)), ["a", "b"], "left")
    # The ids of the first side are bounded by its vocabulary.
    repeated = F.broadcast(highest.select("a", F.lit(True).alias("repeated")))
    scores = lambda part: part.join(repeated, "a", "left").groupBy("id").agg(
        F.sum(F.when(F.coalesce("best", F.col("repeated").isNull()), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.coalesce("n", F.lit(1))).alias("count_sum"),
    )
    if counts.where(~frequent).isEmpty():
        out = scores(found)
    else:
        rare = found.where("n IS NULL").drop("n", "best").join(counts.where(~frequent), ["a", "b"], "left")
        both = scores(found.where("n IS NOT NULL")).unionByName(scores(rare))
        out = both.groupBy("id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return df.select(F.col(id).alias("id")).join(out, "id", "left").select(F.col("id").alias(id), zero("n_best"), zero("count_sum"))
