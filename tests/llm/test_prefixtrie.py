"""The prefix trie against a listing of every prefix, with containers so small that they burst."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from cuadrante.llm import prefixtrie


def listed(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes of the trie over conversations of (role, text)."""
    members = defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append((c, len(turns[c]) == d))
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, held in members.items():
        own = (len(held) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            saved[node[:d]] += own
            leaves[node[:d]] += not children[node]
    digest = lambda held: hashlib.sha256(",".join(str(c) for c, end in held if end).encode()).hexdigest()
    return {
        (held[0][0], len(node), members[node[:-1]][0][0] if node else None, len(held), children[node], leaves[node], saved[node], digest(held))
        for node, held in members.items()
    }


@pytest.mark.parametrize("limit", [1, 3, 512])
def test_nodes_match_a_listing_of_all_prefixes(spark, limit):
    r = random.Random(6)
    turns = {}
    for c in range(400):  # made-up chats; many copies, and openings that others continue
        size = r.choice([1, 2, 3, 6])
        turns[c * 40_000 - 9] = [("user" if k % 2 else "system", r.choice(["", "a b", "c  d e\n"]) if k else "hi") for k in range(size)]
    rows = [(c, k, role, text, 0) for c, ts in turns.items() for k, (role, text) in enumerate(ts)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head int")
    got = [tuple(n) for n in prefixtrie.nodes(prefixtrie.sequences(df), limit).collect()]
    assert len(got) == len(set(got)) and set(got) == listed(turns)


def test_odd_rows_have_a_place(spark):
    rows = [
        (1, 0, "user", "b"), (1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "user", "lost"),
        (2, None, "", ""), (2, 5, "user", "a"), (3, 1, "user", "x" * 100_000),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("", ""), ("user", "a")], 3: [("user", "x" * 100_000)]}
    assert {tuple(n) for n in prefixtrie.nodes(prefixtrie.sequences(df)).collect()} == listed(want)
    assert prefixtrie.nodes(prefixtrie.sequences(df.limit(0))).collect() == []
