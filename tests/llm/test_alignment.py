"""Token links against a restatement that encodes whole texts and lists all pairs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from cuadrante.llm import alignment, queries
from cuadrante.llm.vocabulary import byte_letters
from cuadrante.session import materialize

#: Made-up texts with what splits characters and spaces in odd ways.
TEXTS = [
    None, "", " ", "  ", "a ", "a  ", "日本𠀀 x  é\n<s>", "<|endoftext|> x <s></s>", "a▁b", "a\x00b", "  x",
    " \n x \t y\r\n  ", "=" * 3000, "é" * 50 + " 🙂🙂 x̀", "a\n\n  b", "ﬁ x", *[f"the same words {i % 3}" for i in range(9)],
]


def restated(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: k for k, c in enumerate(byte_letters())}
    bytes_two = lambda i: bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
    links, shapes = [], []
    for text in texts:
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes_two(i)) for i in two.encode(text or "")]
        same = text and b"".join(t for _, t in a) == (" " + text).encode() == b"".join(t for _, t in b)
        ends = lambda side: {sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))}
        cuts = sorted(ends(a) & ends(b)) if same else []
        groups = [([], []) for _ in cuts]
        for place, side in enumerate((a, b) if same else ()):
            at = group = 0
            for i, token in side:
                at += len(token)
                groups[group][place].append(i)
                group += at == cuts[group]
        links.append(Counter((i, j) for left, right in groups for i in left for j in right))
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        shapes.append((len(a) if same else 0, len(b) if same else 0, len(groups), sum(links[-1].values()), written))
    held = Counter(pair for row in links for pair in row)
    best = defaultdict(int)
    for (i, _), n in held.items():
        best[i] = max(best[i], n)
    return [
        (*shape, sum(n for p, n in row.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in row.items()))
        for shape, row in zip(shapes, links, strict=True)
    ]


def aligned(spark, texts):
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, pairs string")
    return alignment.align(df, queries.vocabulary("byte_bpe_50k.json"), queries.piece_model("piece_bpe_32k.model"))


def test_links_match_a_listing_of_all_pairs(spark, monkeypatch):
    found = materialize(aligned(spark, TEXTS).select("id", "pairs", "aligned"), "aligned")
    shapes = {r["id"]: r for r in found.selectExpr("id", "pairs", "aligned.*").drop("pairs").collect()}
    want = restated(TEXTS)
    for frequent in (alignment.FREQUENT, 3, 0):  # the counts of all pairs, of a few, and of none go to every task
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        scores = {r["id"]: r for r in alignment.common_links(found, "id", "aligned.pairs").collect()}
        for i, row in enumerate(want):
            shape, score = shapes[i], scores[i]
            assert (shape["n_a"], shape["n_b"], shape["n_groups"], shape["n_links"], shape["groups"]) == row[:5], TEXTS[i]
            assert (score["n_best"], score["count_sum"]) == row[5:], TEXTS[i]


def test_no_documents_give_no_links(spark):
    found = aligned(spark, TEXTS[:1]).where("id < 0").select("id", "aligned.pairs")
    assert alignment.common_links(found, "id", "pairs").collect() == []


def test_texts_are_aligned_a_little_at_a_time(spark, monkeypatch):
    """Each text is far below the bound, all of them together far above it."""

    class Counting:
        def __init__(self, *vocabularies):
            pass

        def align(self, texts):
            n, size = len(texts), sum(map(len, texts.to_pylist()))
            none = pa.array([[]] * n, pa.list_(pa.struct([(k, pa.int32()) for k in ("a", "b", "links")])))
            return [*(pa.array([size] * n, pa.int64()) for _ in range(4)), pa.array([""] * n), none]

    monkeypatch.setattr(alignment, "Aligner", Counting)
    df = spark.createDataFrame([("made up " * 1000,)] * 400, "text string").coalesce(1)
    sizes = {r["n_a"] for r in alignment.align(df, "", b"").select("aligned.n_a").collect()}
    assert max(sizes) <= 1 << 19
