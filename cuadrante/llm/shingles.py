"""Word shingles of texts as 64-bit hashes, computed for many texts at once with numpy.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased. A word's hash is a
polynomial over random byte codes modulo 2**64, taken from one running sum over the whole slice, and
then scrambled. A shingle's hash folds the hashes of its words in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

U = np.uint64
BASE = 0x9E3779B97F4A7C15
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


class Shingler:
    """Hashes the word shingles of slices of texts; powers of the base are kept between slices."""

    def __init__(self, words: int) -> None:
        self.words = words
        codes = np.arange(256, dtype=U)
        codes[65:91] += U(32)
        self.codes = scramble(codes + U(BASE))
        self.space = np.zeros(256, bool)
        self.space[list(SPACES)] = True
        self.up = self.down = np.ones(1, U)

    def powers(self, n: int) -> None:
        if len(self.up) < n:
            inverse = pow(BASE, -1, 1 << 64)
            self.up = np.cumprod(np.concatenate([[U(1)], np.full(n, BASE, U)]), dtype=U)
            self.down = np.cumprod(np.concatenate([[U(1)], np.full(n, inverse, U)]), dtype=U)

    def word_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words, and per text where its words start (one more entry at the end)."""
        raw = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
        self.powers(len(data) + 1)
        blank = self.space[data]
        change = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).view(np.int8)))
        starts, ends = change[::2], change[1::2]
        running = np.zeros(len(data) + 1, U)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=running[1:])
        hashes = scramble((running[ends] - running[starts]) * self.down[starts])
        firsts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in raw])])
        return hashes, np.searchsorted(starts, firsts)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Per text the sorted distinct hashes of its shingles; positive 63-bit integers.

        A text with fewer words than a shingle has its whole sequence as the only one; a text
        without words has none.
        """
        hashes, bounds = self.word_hashes(texts)
        k, n = self.words, len(hashes)
        folded = hashes[: max(0, n - k + 1)].copy()
        for i in range(1, k):
            folded = scramble(folded * U(BASE) + hashes[i : i + len(folded)])
        folded = (folded >> U(1)).astype(np.int64)
        out = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= k:
                out.append(np.unique(folded[a : b - k + 1]))
            elif b > a:
                one = hashes[a : a + 1]
                for i in range(a + 1, b):
                    one = scramble(one * U(BASE) + hashes[i : i + 1])
                # Another constant keeps a short text's sequence apart from a full shingle's fold.
                out.append((scramble(one + U(b - a)) >> U(1)).astype(np.int64))
            else:
                out.append(np.zeros(0, np.int64))
        return out
