"""Personal data: the settled kinds against plain patterns, and the classifier on spans it alone decides."""

from __future__ import annotations

import hashlib
import random
import re

from cuadrante.llm import personal, queries

SETTLED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Made up for the test; none belongs to anybody.
ODD = [
    None, "", "@", "a@b", "a@b.c@d.e", "a@b.c.@d.e x@@y.z", "..@-.-", "1.2.3.4.5.6.7.8", "256.1.1.1 01.002.3.4 1.2.3",
    "4111 1111 1111 1111", "4111-1111-1111-1112 4111 1111  1111 1111", "+1 (286) 555-5136 1.2.3.4", "+1 2 +44 20 7946 0958.",
    "++12345678 +1234567", "é+33 1 23 45 67 89é", "9" * 5000, "a" * 5000 + "@", "+1" + " " * 3000, "١٢٣.1.1.1",
]


def plain(text: str | None) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in SETTLED.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(digits[::-1])]
            fine = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fine[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_settled_spans_match_plain_patterns(spark, odd):
    r = random.Random(3)
    texts = [*ODD, *("".join(r.choice("1239a@.+- (") for _ in range(40)) for _ in range(600))]
    texts += [row["text"] for row in queries.documents(spark, odd).select("text").collect()]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    for row in personal.find(df).collect():
        got = [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["settled"]]
        assert got == plain(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_the_classifier_keeps_what_the_labelers_agree_on(spark):
    r = random.Random(4)
    digits = lambda n: "".join(r.choice("0123456789") for _ in range(n))
    texts = [f"my phone is +1 ({digits(3)}) 555-{digits(4)} or mail a.{digits(2)}@mail.example.com" for _ in range(60)]
    texts += [f"order {digits(16)} of page" for _ in range(60)]
    texts += ["please call my phone 593 555 0199 today", "bank account IBAN DE89 3704 0044 0532 0130 00 please"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: {s["kind"] for s in row["spans"]} for row in personal.find(df).collect()}
    assert found[120] == {"local_phone"} and found[121] == {"account"}
    assert all(found[i] == {"email", "phone"} for i in range(60))
    wrong = [i for i in range(60, 120) if any(k != "card" for k, *_ in plain(texts[i])) or (found[i] and not plain(texts[i]))]
    assert wrong == []


def test_rows_without_spans(spark):
    df = spark.createDataFrame([(1, None), (None, ""), (1, "no data")], "doc_id long, text string")
    assert [len(r["spans"]) for r in personal.find(df).collect()] == [0, 0, 0]
    assert personal.find(df.limit(0)).collect() == []


def test_counts_and_digests_of_the_query(spark, odd):
    texts = {r["doc_id"]: r["text"] for r in queries.documents(spark, odd).select("doc_id", "text").dropDuplicates(["doc_id"]).collect()}
    repeated = {r["doc_id"] for r in queries.documents(spark, odd).groupBy("doc_id").count().where("count > 1").collect()}
    for row in queries.personal_data_in_documents(spark, odd).collect():
        if row["doc_id"] in repeated:
            continue
        want = plain(texts[row["doc_id"]])
        assert [row[f"n_{k}"] for k in SETTLED] == [sum(kind == k for kind, *_ in want) for k in SETTLED]
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
