"""Personal data in text, found by labelers that vote and a classifier trained on their verdict.

Patterns propose spans. Five labelers look at each: its form, a checksum, lists of known codes, the
words before it, and the characters around it. Each votes for, against, or not at all. How often they
agree, over all texts, tells expectation-maximisation how reliable each is, without labels. A logistic
regression then learns the resulting chances from the spans' own features and decides on every span
that its pattern alone doesn't settle.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import with_struct
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

#: Kinds in the order of the result. The first four are settled by their pattern and a plain check.
SETTLED = ("email", "ip", "card", "phone")
KINDS = (*SETTLED, "local_phone", "account", "national_id")
#: Kinds whose form is all that can be checked.
UNCHECKED = ("email", "local_phone")
LABELERS = ("form", "checksum", "codes", "context", "border")
#: Features are hashed to this many places, and about this many spans are learnt from.
PLACES, SAMPLE = 1 << 12, 20_000
#: Characters before a span that may hold a word announcing it.
BEFORE = 40

#: Top-level domains that many addresses end in.
DOMAINS = set("com org net edu gov info io eu de fr es it uk us ca br mx ar co cl ec pe uy ch at be nl pt se no dk fi pl".split())
#: Country calling codes.
CALLING = tuple("1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 51 52 54 55 56 57 58 61 81 82 86 91 351 593".split())
#: Length of an international bank account number by country.
ACCOUNTS = {
    "AT": 20, "BE": 16, "CH": 21, "DE": 22, "DK": 18, "ES": 24, "FI": 18, "FR": 27, "GB": 22,
    "IE": 22, "IT": 27, "LU": 20, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "SE": 24,
}
#: Words that announce a kind of span, in English, Spanish, French and German.
WORDS = {
    "email": "email e-mail mail correo courriel contact contacto kontakt",
    "ip": "ip address host server dirección adresse servidor serveur",
    "card": "card visa mastercard credit tarjeta carte karte kreditkarte",
    "phone": "phone tel telephone call mobile fax teléfono móvil llamar téléphone appeler telefon handy anrufen",
    "account": "iban account bank cuenta compte konto",
    "national_id": "ssn security passport cédula dni pasaporte passeport ausweis",
}
WORDS["local_phone"] = WORDS["phone"]
#: Words before numbers that are something else.
OTHER = set("page version total price isbn order invoice página versión precio pedido factura prix seite preis rechnung".split())

#: Characters of a mail address before its @.
CLASS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A run of digits matches from its start or not at all, so later starts need no look.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
DIGIT = re.compile("[0-9]")
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)?")

CANDIDATES = "list array<struct<kind:int,start:int,end:int,settled:boolean,votes:array<int>,places:array<int>>>"
SPAN = "array<struct<kind:string,start:int,end:int,settled:boolean,score:double>>"


def addresses(text: str) -> list[tuple[int, int]]:
    """The leftmost mail addresses that don't overlap, found from each @ so that long runs cost little."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(CLASS))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def checked(kind: str, span: str) -> bool:
    """Whether a span keeps the rule that goes with its kind."""
    digits = "".join(DIGIT.findall(span))
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in span.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "account":
        plain = span.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    if kind == "national_id":
        return span[:3] not in ("000", "666") and span[0] != "9" and span[4:6] != "00" and span[7:] != "0000"
    return kind == "email" or 7 <= len(digits) <= 11


def known_code(kind: str, span: str) -> int:
    """The vote of the lists: 1 if the span starts or ends with a known code, -1 if not, 0 without a list."""
    if kind == "email":
        return 1 if span.rpartition(".")[2].lower() in DOMAINS else -1
    if kind == "phone":
        return 1 if "".join(DIGIT.findall(span)).startswith(CALLING) else -1
    if kind == "account":
        return 1 if ACCOUNTS.get(span[:2]) == len(span.replace(" ", "")) else -1
    if kind == "card":
        return 1 if span[0] in "3456" else -1
    if kind == "ip":
        return -1 if span.split(".")[0] in ("0", "127", "255") else 1
    return 0


def candidates(text: str | None) -> list[dict]:
    """Each proposed span of a text with its votes and hashed features."""
    text = text or ""
    spans = [("email", *span) for span in addresses(text)]
    if DIGIT.search(text):
        spans += [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in pattern.finditer(text)]
    rows, taken = [], []
    for kind, start, end in spans:
        span = text[start:end]
        if kind == "card" and not 12 <= len(DIGIT.findall(span)) <= 19:
            continue  # too short or long for a card, whatever stands around it
        fine = checked(kind, span)
        settled = kind in SETTLED and fine
        if settled:
            taken.append((start, end))
        words = [w.lower() for w in WORD.findall(text[max(0, start - BEFORE) : start])]
        near = set(words[-5:])
        left, right = text[start - 1 : start], text[end : end + 1]
        inside = left.isalnum() or right.isalnum() or left in ("=", "_", "-", "/") and left != ""
        context = 1 if near & set(WORDS[kind].split()) else -1 if near & OTHER else 0
        votes = [
            1 if len(set(span)) > 4 else -1,
            0 if kind in UNCHECKED else 1 if fine else -1,
            known_code(kind, span),
            context,
            -1 if inside else 1,
        ]
        shape = re.sub(r"[0-9]+", lambda m: str(min(9, len(m[0]))), re.sub(r"[^\W\d_]+", "a", span))[:24]
        features = [f"kind {kind}", f"{kind} shape {shape}", f"{kind} fine {fine}", f"inside {inside}", f"context {context}"]
        features += [f"{kind} code {votes[2]}", f"after {right if not right.isalnum() else 'a'}"]
        rows.append({
            "kind": KINDS.index(kind), "start": start, "end": end, "settled": settled, "votes": votes,
            "places": sorted({zlib.crc32(f.encode()) % PLACES for f in features}),
        })
    free = lambda r: r["settled"] or all(r["end"] <= a or r["start"] >= b for a, b in taken)
    return sorted(filter(free, rows), key=lambda r: (r["kind"], r["start"]))


def chances(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The chance that a span is personal data for each pattern (kind and votes), from how often each occurs.

    Each labeler has its own rates of voting for, against and not at all, for personal data and for
    other spans; these rates are its reliability, estimated without labels. The search starts from
    the votes as they are, a checksum counting three times, since chance seldom meets it.
    """
    if not patterns:
        return {}
    seen = np.array([p for p, _ in patterns])
    counts = np.array([n for _, n in patterns], float)
    chance = 1 / (1 + np.exp(-(seen[:, 1:].sum(axis=1) + 2.0 * seen[:, 1 + LABELERS.index("checksum")])))
    for _ in range(rounds):
        odds = np.log((counts @ chance + 1) / (counts @ (1 - chance) + 1)) * np.ones(len(seen))
        for column in seen.T:
            values, place = np.unique(column, return_inverse=True)
            for sign, part in ((1, counts * chance), (-1, counts * (1 - chance))):
                held = np.bincount(place, part) + 0.5
                odds += sign * np.log(held / held.sum())[place]
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return {p: float(c) for (p, _), c in zip(patterns, chance, strict=True)}


def learn(spans: DataFrame, chance: dict[tuple[int, ...], float], epochs: int = 20) -> np.ndarray:
    """Weights of all places and a bias, learnt from the chance that each span's votes give it.

    ``spans`` has one row per span; about ``SAMPLE`` of them are gathered, chosen by a hash.
    """
    total = spans.count()
    part = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / max(total, 1)) * (1 << 30)))
    rows = spans.where(part).select("kind", "votes", "places").orderBy("row", "kind", "start").toArrow().to_pylist()
    weights = np.zeros(PLACES + 1)
    used = [(np.array([*r["places"], PLACES]), chance[(r["kind"], *r["votes"])]) for r in rows]
    rng = np.random.default_rng(7)
    for epoch in range(epochs):
        for k in rng.permutation(len(used)):
            places, truth = used[k]
            error = truth - 1 / (1 + np.exp(-weights[places].sum()))
            weights[places] += 0.2 / (1 + epoch) * error
    return weights


def find(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: id and spans, the personal data in each whole text.

    A span has kind, start and end (code points, end exclusive), settled and score. Mail addresses, IP
    addresses, card numbers and international phone numbers are settled by their pattern and check,
    and always stay. Others are kept if the classifier gives them one half or more, unless they touch a
    settled one or begin inside another that is kept. Spans are ordered by kind, as in ``KINDS``, then by
    start. NULL and empty texts have none; repeated rows are treated alike; other columns of ``df`` are
    not read.
    """

    def prepare():
        kind = pa.list_(pa.struct([
            ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("settled", pa.bool_()),
            ("votes", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())),
        ]))
        return lambda texts: [pa.array([candidates(t) for t in texts.to_pylist()], kind)]

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = materialize(with_struct(rows, "text", "found", CANDIDATES, prepare).select("row", "id", "found.list"), "candidates")
    spans = found.select("row", F.explode("list").alias("s")).select("row", "s.*")
    # Per kind at most three to the power of five patterns of votes reach the driver.
    counted = spans.groupBy("kind", "votes").count().collect()
    chance = chances(sorted(((r["kind"], *r["votes"]), r["count"]) for r in counted))
    weights = learn(spans, chance)

    def decide():
        kind = pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("settled", pa.bool_()), ("score", pa.float64()),
        ]))

        def judged(span: dict) -> dict:
            score = float(1 / (1 + np.exp(-weights[[*span["places"], PLACES]].sum())))
            return {"kind": KINDS[span["kind"]], **{c: span[c] for c in ("start", "end", "settled")}, "score": score}

        def kept(row: list[dict]) -> list[dict]:
            out, free = [], 0
            for span in sorted(map(judged, row), key=lambda s: (s["start"], -s["end"])):
                if span["settled"]:
                    out.append(span)
                elif span["score"] >= 0.5 and span["start"] >= free:
                    out.append(span)
                    free = span["end"]
            return sorted(out, key=lambda s: (KINDS.index(s["kind"]), s["start"]))

        def work(lists: pa.Array) -> list[pa.Array]:
            return [pa.array([kept(row or []) for row in lists.to_pylist()], kind)]

        return work

    return with_struct(found, "list", "kept", f"spans {SPAN}", decide).select(F.col("id").alias(id), "kept.spans")
