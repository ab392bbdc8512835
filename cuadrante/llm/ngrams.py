"""Hashed character n-grams of many texts at once, shared by the text classifiers.

Texts are lower-cased, everything that is no letter becomes one space, and a space stands before and
after each text, so n-grams know where words begin and end. N-grams are taken over UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

U = np.uint64
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class Grams:
    """Buckets of the n-grams of the given sizes; bucket 0 is never used and may weigh nothing."""

    def __init__(self, sizes: tuple[int, ...], bits: int) -> None:
        self.sizes, self.bits = sizes, bits

    def buckets(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Per size the bucket of the n-gram at each position, and where each text starts.

        Positions whose n-gram would reach into the next text hold bucket 0.
        """
        rows = [b" %b " % b" ".join((t or "").lower().encode().translate(LETTERS).split()) for t in texts.to_pylist()]
        ends = np.cumsum([len(r) for r in rows])
        data = np.frombuffer(b"".join(rows) + bytes(8), np.uint8).astype(U)
        n, packed, out = len(data) - 8, np.zeros(len(data) - 8, U), []
        for size in range(1, max(self.sizes) + 1):
            packed = (packed << U(8)) | data[size - 1 : size - 1 + n]
            if size in self.sizes:
                mixed = (packed + U(size)) * U(0x9E3779B97F4A7C15)
                found = ((mixed ^ (mixed >> U(29))) * U(0xBF58476D1CE4E5B9) >> U(64 - self.bits)).astype(np.int32)
                found[found == 0] = 1
                for back in range(1, size):
                    found[np.maximum(ends - back, 0)] = 0
                out.append(found)
        return out, np.concatenate([[0], ends])
