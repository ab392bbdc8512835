"""Plain restatements of what the text operators return, for comparison on small inputs."""

from __future__ import annotations

import re
from collections import Counter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None, words: int) -> frozenset:
    found = WORDS.findall(fold(text or ""))
    if 0 < len(found) < words:
        return frozenset([tuple(found)])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def near_groups(rows: list[tuple[int, str | None]], words: int) -> dict[int, int]:
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in sets}


def passages(text: str | None, items: list[tuple[int, str | None]], length: int) -> tuple[int, int, list[str]]:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t or ""))
    words, hit, names = cut(text), set(), set()
    for name, passage in items:
        item = cut(passage)
        size = min(length, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


def counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def repeated_bytes(texts: dict[int, bytes], length: int) -> dict[int, set[int]]:
    seen = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    return {
        k: {i + j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(length)}
        for k, t in texts.items()
    }
