"""Byte-pair encoding as a transducer with bounded lookahead, and incremental decoding.

Whether a token boundary holds depends only on a bounded stretch of symbols to its right.
``lookahead`` derives that bound from the merge list. Encoding then works in a window: it merges the
window, emits the tokens that end at least the bound before the window's end, and moves on. A piece
of any length needs no more memory than the window. Decoding feeds each token's bytes to a state
machine that emits text as soon as characters are complete.
"""

from __future__ import annotations

import codecs
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuadrante.llm.batches import with_struct
from cuadrante.llm.vocabulary import Vocabulary, byte_letters
from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

#: Chunks whose ids a worker remembers before it starts anew, and the longest chunk that it remembers.
REMEMBERED, LONGEST = 400_000, 64


def lookahead(merges: list[tuple[str, str]], suffix: str = "") -> int:
    """Symbols to the right of a token boundary that suffice to know that the boundary holds.

    A boundary after token t falls only if t, or a part at t's right edge, merges to the right
    instead. Such a merge (x, w) needs w to be formed, which in turn may fall to an earlier merge at
    w's right edge. Ranks fall strictly along this chain, so one pass over the merges in order
    adds up the longest chain that each merge can depend on.
    """
    size = lambda token: len(token.removesuffix(suffix)) if suffix else len(token)
    made: dict[str, tuple[int, str]] = {}
    ranks: dict[str, list[int]] = {}
    reach: dict[str, list[int]] = {}  # by left part: the longest chain among merges up to each rank
    most = 0
    for rank, (left, right) in enumerate(merges):
        chain, part, before = 0, right, rank
        while True:
            at = bisect_left(ranks.get(part, ()), before)
            chain = max(chain, reach[part][at - 1] if at else 0)
            if part not in made:
                break
            before, part = made[part]
        total = size(right) + chain
        if made.get(left, (-1,))[0] >= rank or left + right in made:
            raise ValueError("a merge uses a token that a later merge makes")
        made[left + right] = rank, right
        ranks.setdefault(left, []).append(rank)
        reach.setdefault(left, []).append(max(total, reach[left][-1] if reach.get(left) else 0))
        most = max(most, total)
    return most


class Encoder:
    """Streams the symbols of a piece through a window and emits ids once they are stable."""

    def __init__(self, words: Vocabulary) -> None:
        self.words = words
        self.inner, self.last = words.inner.tolist(), words.last.tolist()
        ids = words.ids
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(words.merges)}
        self.made = [ids[a + b] for a, b in words.merges]
        self.bound = lookahead(words.merges, words.suffix)
        self.window = 2 * self.bound + max(map(len, ids))
        self.lengths = {i: len(t.removesuffix(words.suffix)) if words.suffix else len(t) for t, i in ids.items()}

    def merge(self, symbols: list[int]) -> list[int]:
        """The ids that a short run of symbols merges to: the lowest rank first, from the left."""
        rank, none = self.ranks.get, len(self.made)
        found = [rank(pair, none) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) < none:
            i = found.index(best)
            symbols[i : i + 2] = [self.made[best]]
            del found[i]
            if i:
                found[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(found):
                found[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def stream(self, piece: bytes) -> Iterator[int]:
        """The ids of a piece; holds one window of symbols at a time."""
        at, end = 0, len(piece)
        while at < end:
            stop = min(end, at + self.window)
            symbols = [self.inner[b] for b in piece[at:stop]]
            if stop == end:
                symbols[-1] = self.last[piece[-1]]
                yield from self.merge(symbols)
                return
            stable = stop - self.bound
            for token in self.merge(symbols):
                if at + self.lengths[token] > stable:
                    break
                yield token
                at += self.lengths[token]

    def encode(self, chunk: str) -> Iterator[int]:
        """The ids of one chunk."""
        if chunk in self.words.special:
            yield self.words.special[chunk]
        else:
            for piece in self.words.cut_chunk(chunk):
                yield from self.stream(piece)


class Decoder:
    """Turns ids into text piece by piece; bytes of an unfinished character wait for the next id.

    A vocabulary file without a decoder joins its token strings by spaces. Otherwise tokens stand for
    raw bytes, and bytes that form no character become U+FFFD.
    """

    def __init__(self, words: Vocabulary) -> None:
        back = {c: b for b, c in enumerate(byte_letters())}
        if words.joined:
            self.table = {i: b" " + t.encode() for i, t in words.names.items()}
        else:
            self.table = {i: t.encode() if t in words.special else bytes(back[c] for c in t) for i, t in words.names.items()}
        self.skip = int(words.joined)

    def stream(self, ids: list[int], every: int = 4096) -> Iterator[str]:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        skip = self.skip
        for at in range(0, len(ids), every):
            yield machine.decode(b"".join(map(self.table.__getitem__, ids[at : at + every]))[skip:])
            skip = 0
        yield machine.decode(b"", final=True)


def encode(df: DataFrame, vocabulary: str, text: str = "text", into: str = "encoded") -> DataFrame:
    """``df`` with a struct column ``into`` whose field ids holds the token ids of each whole text.

    ``vocabulary`` is the JSON text of a tokenizer file. No begin or end tokens are added. NULL and
    empty texts get an empty list. Other columns pass through; one named ``into`` is replaced.
    """
    source = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        encoder = Encoder(Vocabulary(source.value))
        special = {t: np.int32(i).tobytes() for t, i in encoder.words.special.items()}
        chunks, pieces = dict(special), {}

        def piece_ids(piece: bytes) -> bytes:
            found = pieces.get(piece)
            if found is None:
                found = array("i", encoder.stream(piece)).tobytes()
                if len(piece) <= LONGEST:
                    pieces[piece] = found
            return found

        def work(texts: pa.Array) -> list[pa.Array]:
            if len(chunks) > REMEMBERED:
                chunks.clear()
                chunks.update(special)
                pieces.clear()
            rows = [encoder.words.split(t) if t else [] for t in texts.to_pylist()]
            new = set().union(*rows) - chunks.keys()
            chunks.update((c, b"".join(map(piece_ids, encoder.words.cut_chunk(c)))) for c in new)
            rows = [b"".join(map(chunks.__getitem__, r)) for r in rows]
            for chunk in new:
                if len(chunk) > LONGEST:
                    del chunks[chunk]
            offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))]

        return work

    return with_struct(df, text, into, "ids array<int>", prepare)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``df`` with a struct column ``into`` whose field text holds what each list of ids stands for.

    A NULL or empty list gives an empty text. An id that the vocabulary lacks is an error. Other
    columns pass through; one named ``into`` is replaced.
    """
    source = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        decoder = Decoder(Vocabulary(source.value))

        def work(lists: pa.Array) -> list[pa.Array]:
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends, flat = np.cumsum(sizes), lists.flatten().to_numpy()
            parts = (flat[end - size : end].tolist() for size, end in zip(sizes, ends, strict=True))
            return [pa.array(["".join(decoder.stream(ids)) for ids in parts], pa.string())]

        return work

    return with_struct(df, ids, into, "text string", prepare)
