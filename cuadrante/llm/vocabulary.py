"""Byte-pair vocabularies read from tokenizer files, and the cutting of text into pieces.

A text is cut at special tokens first, then into chunks at white space. Chunks repeat often, so
callers keep what they computed per chunk. A chunk is normalised and cut into pieces by the file's
own pattern; merging happens inside a piece.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import regex

from cuadrante.session import ship_with_tasks

ship_with_tasks(__name__)

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern that a byte-level pre-tokenizer applies when its file names none.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Marks that often follow a word and are neither letters, numbers nor apostrophes.
MARKS = ".,;:!?#$%&*|"


def byte_letters() -> list[str]:
    """The character that stands for each byte: visible Latin-1 ones for themselves, others from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def normalizer(spec: dict | None) -> Callable[[str], str]:
    """The text normalisation that a tokenizer file asks for."""
    if spec is None:
        return lambda text: text
    kind = spec["type"]
    if kind == "Sequence":
        steps = [normalizer(s) for s in spec["normalizers"]]

        def run(text: str) -> str:
            for step in steps:
                text = step(text)
            return text

        return run
    if kind in ("NFC", "NFD", "NFKC", "NFKD"):
        return lambda text: unicodedata.normalize(kind, text)
    if kind == "Lowercase":  # letter by letter, so a capital sigma never becomes a final one
        return lambda text: text.replace("Σ", "σ").lower()
    if kind == "Replace":
        pattern = spec["pattern"]
        found = regex.compile(unicode_space(pattern["Regex"]) if "Regex" in pattern else re.escape(pattern["String"]))
        return lambda text: found.sub(lambda _: spec["content"], text)
    raise ValueError(f"unsupported normalizer {kind}")


def unicode_space(pattern: str) -> str:
    """The pattern with white space as Unicode defines it; Python's own class holds four more."""
    return pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")


class Vocabulary:
    """Merges, ids and cutting rules of one tokenizer file, given as its JSON text."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("continuing_subword_prefix"):
            raise ValueError("only byte-level byte-pair vocabularies are supported")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in letters], np.int64)
        self.last = np.array([self.ids[c + self.suffix] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.joined = spec.get("decoder") is None
        self.normalize = normalizer(spec.get("normalizer"))
        before = spec["pre_tokenizer"]
        splits = [p for p in before.get("pretokenizers", []) if p["type"] == "Split"]
        self.spaced = not splits
        self.pieces = regex.compile(unicode_space(splits[0]["pattern"]["Regex"] if splits else BYTE_LEVEL)).findall
        # White space is either dropped, or kept so that a single space stays with the chunk after it.
        self.chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+" if self.spaced else f"[^{SPACE}]+").findall
        self.cut = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")

    def split(self, text: str) -> list[str]:
        """The chunks of a text in order; a special token is a chunk of its own."""
        if not self.cut.search(text):
            return self.chunks(text)
        out, at = [], 0
        for found in self.cut.finditer(text):
            out += [*self.chunks(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self.chunks(text[at:])

    def cut_chunk(self, chunk: str) -> list[bytes]:
        """The pieces of one chunk that is no special token, as UTF-8."""
        text = self.normalize(chunk)
        # Letters, and marks after them, are one piece each in every pattern; most chunks are such.
        word = text.rstrip(MARKS)
        if word.isalpha() or word[:1] == " " and word[1:].isalpha():
            return [word.encode(), text[len(word) :].encode()] if len(word) < len(text) else [text.encode()]
        return [p.encode() for p in self.pieces(text)]
