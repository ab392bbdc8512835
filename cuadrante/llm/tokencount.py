"""Token counts by merging all new words of a batch at once in ragged numpy arrays.

The symbols of many pieces lie in one flat array. In each round every piece applies its own
lowest-ranked adjacent pair, wherever that pair occurs in it; pieces without a mergeable pair leave
the arrays, and what is left of them is their token count. The number of rounds follows the merges
in one piece, not the number of pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadrante.llm.batches import with_struct
from cuadrante.llm.vocabulary import Vocabulary
from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

NONE = np.iinfo(np.int64).max
STALE = -1
#: Pieces merged side by side; their arrays then fit a core's cache.
BLOCK = 8192
#: Chunks whose count a worker remembers at most; beyond it the memory starts anew.
REMEMBERED = 400_000


class RankMerger:
    """Merges the symbols of many pieces side by side."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self.inner, self.last, self.width = vocabulary.inner, vocabulary.last, max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in vocabulary.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.made = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or NONE."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def counts(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each piece has once no pair in it can be merged."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        out = sizes.copy()
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[data]
        symbols[ends[sizes > 0] - 1] = self.last[data[ends[sizes > 0] - 1]]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ranks = np.full(len(symbols), NONE)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lengths = np.diff(np.concatenate([first, [len(owner)]]))
            best = np.minimum.reduceat(ranks, first)
            done = best == NONE
            out[owner[first[done]]] = lengths[done]
            hit = np.flatnonzero((ranks == np.repeat(best, lengths)) & (ranks != NONE))
            if not len(hit):
                break
            # Of overlapping occurrences (x x x) every other one counts, from the left.
            new_run = np.concatenate([[True], hit[1:] != hit[:-1] + 1])
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            symbols[hit] = self.made[ranks[hit]]
            keep = np.repeat(~done, lengths)
            keep[hit + 1] = False
            # The pairs that begin or end at a merged symbol get a new rank.
            ranks[hit] = STALE
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            stale = ranks == STALE
            stale[:-1] |= stale[1:]
            again = np.flatnonzero(stale)
            ranks[again] = NONE
            again = again[:-1] if len(again) and again[-1] == len(symbols) - 1 else again
            again = again[owner[again] == owner[again + 1]]
            ranks[again] = self.rank(symbols[again], symbols[again + 1])
        return out


def token_counts(df: DataFrame, vocabulary: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``df`` with a struct column ``into``: n_bytes (UTF-8) and n_tokens of each whole text.

    ``vocabulary`` is the JSON text of a tokenizer file. No begin or end tokens are counted; a special
    token's string inside a text counts as that one token. NULL and empty texts count 0 and 0.
    Repeated rows each get their counts. Other columns pass through; one named ``into`` is replaced.
    """
    source = df.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        words = Vocabulary(source.value)
        merger = RankMerger(words)
        known = dict.fromkeys(words.special, 1)

        def work(texts: pa.Array) -> list[pa.Array]:
            if len(known) > REMEMBERED:
                known.clear()
                known.update(dict.fromkeys(words.special, 1))
            rows = [words.split(t) if t else [] for t in texts.to_pylist()]
            cut = {c: words.cut_chunk(c) for c in set().union(*rows) - known.keys()}
            pieces = list(set().union(*cut.values()))
            blocks = (merger.counts(pieces[i : i + BLOCK]).tolist() for i in range(0, len(pieces), BLOCK))
            counts = dict(zip(pieces, (n for block in blocks for n in block), strict=True))
            known.update((c, sum(map(counts.__getitem__, p))) for c, p in cut.items())
            sizes = [len(t) if t else 0 for t in texts.cast(pa.binary()).to_pylist()]
            return [pa.array(sizes, pa.int64()), pa.array([sum(map(known.__getitem__, r)) for r in rows], pa.int64())]

        return work

    return with_struct(df, text, into, "n_bytes long, n_tokens long", prepare)
