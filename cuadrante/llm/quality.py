"""Text quality by weak supervision: rules vote, and their agreement says how far to trust each.

Each rule votes good, bad or abstains on every text. Expectation-maximisation over the counts of vote
patterns estimates, without any labels, how often each rule is right on good texts and on poor ones.
The two differ: most rules know one kind of poor text and pass all others, so their good votes say
little and their bad votes much. A text's posterior chance of being good weighs its votes by these
rates. All work on texts is built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules over the counts of ``measured``: 1 good, -1 bad, 0 abstains."""
    width = share("word_chars", "n_words")
    return {
        "length": vote(F.col("n_words") >= 50, F.col("n_words") < 20),
        "width": vote((width >= 3) & (width <= 10), (width < 2) | (width > 15)),
        "symbols": vote(share("n_symbols", "n_words") < 0.02, share("n_symbols", "n_words") > 0.2),
        "lines": vote((F.col("n_dup_lines") == 0) & (F.col("n_lines") > 2), share("n_dup_lines", "n_lines") > 0.3),
        "repeats": vote(F.col("n_repeat_words") == 0, share("n_repeat_words", "n_words") > 0.3),
        "capitals": vote(share("n_capitals", "word_chars") < 0.1, share("n_capitals", "word_chars") > 0.4),
        "sentences": vote(share("n_words", "n_stops") <= 40, share("n_words", "n_stops") > 120),
        "letters": vote(share("n_letters", "word_chars") > 0.9, share("n_letters", "word_chars") < 0.75),
        "marks": vote(share("n_marks", "n_words") < 0.05, share("n_marks", "n_words") > 0.3),
        "wordless": vote(share("n_wordless", "n_words") < 0.05, share("n_wordless", "n_words") > 0.3),
    }


def measured(df: DataFrame, id: str, text: str) -> DataFrame:
    """Counts of each whole text: words and their characters, symbols, repeated lines and words.

    A word counts as repeated if it lies in a run of eight words that occurs twice or more in the
    text. Run hashes are sorted once per text, and only where a text repeats one at all.
    """
    held = F.coalesce(F.col(text), F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    df = df.select(F.col(id).alias("id"), held.alias("text"))
    df = df.select("id", "text", F.array_remove(F.split("text", SPACES), "").alias("words"))
    df = df.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"\P{Lu}+").alias("n_capitals"),
        kept(r"[^.!?]+").alias("n_stops"),
        kept(r"\P{L}+").alias("n_letters"),
        # Marks in a row or on their own, as in "what!!" or "one | two".
        (F.length("text") - kept(r"\p{Punct}{2,}|(?<!\S)\p{Punct}(?!\S)")).alias("n_marks"),
        F.size(F.filter("words", lambda w: ~w.rlike(r"\p{L}"))).cast("long").alias("n_wordless"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    run = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))
    last = F.col("n_words").cast("int") - WINDOW
    df = df.withColumn("runs", F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)))
    df = df.withColumn(
        "runs",
        F.when(
            F.size(F.array_distinct("runs")) < F.size("runs"),
            F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: F.coalesce(F.get("runs", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("runs", lambda x, k: same(x, k - 1) | same(x, k + 1))
    df = df.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform(
        "starts", lambda i, k: F.least(F.coalesce(F.get("starts", k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return df.select(
        *("id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_stops", "n_letters", "n_marks", "n_wordless"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def weights(good: float, rates: list[tuple[float, float]]) -> tuple[float, list[dict[int, float]]]:
    """The log odds of a good text before any vote, and what each rule's votes add to them."""
    added = [{1: math.log(g / (1 - b)), -1: math.log((1 - g) / b), 0: 0.0} for g, b in rates]
    return math.log(good / (1 - good)), added


def accuracies(patterns: list[tuple[tuple[int, ...], int]], width: int, rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts, and how often each rule is right on good and on poor ones.

    Both are estimated from how often each vote pattern occurs. A rule is held to be right on most good
    texts, and to vote bad more often on poor texts than on good ones, which tells the classes apart.
    """
    good, rates = 0.8, [(0.95, 0.5)] * width
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        start, added = weights(good, rates)
        # Per rule and class: votes that were right, and all votes; one of each kind is assumed at first.
        right, votes, mass = [[1.0, 1.0] for _ in rates], [[2.0, 2.0] for _ in rates], 0.0
        for pattern, n in patterns:
            chance = 1 / (1 + math.exp(-(start + sum(w[v] for w, v in zip(added, pattern, strict=True)))))
            mass += n * chance
            for k, v in enumerate(pattern):
                if v:
                    votes[k][0] += n * chance
                    votes[k][1] += n * (1 - chance)
                    right[k][v < 0] += n * (chance if v > 0 else 1 - chance)
        good = min(0.99, max(0.01, mass / total))
        on_good = [min(0.999, max(0.55, r[0] / v[0])) for r, v in zip(right, votes, strict=True)]
        rates = [(g, min(0.999, max(1.001 - g, r[1] / v[1]))) for g, r, v in zip(on_good, right, votes, strict=True)]
    return good, rates


def judge(df: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: id, the counts, the votes, good (the posterior) and kept.

    kept is false for texts under 20 words, for those with over 30 % of their words in repeated runs,
    and where good is under one half. NULL counts as an empty text. Repeated rows are judged alike;
    other columns of ``df`` are not read. Only the counts of vote patterns, at most three to the
    power of the number of rules, reach the driver.
    """
    votes = rules()
    found = materialize(measured(df, id, text).withColumns({f"vote_{k}": v for k, v in votes.items()}), "quality")
    names = [f"vote_{k}" for k in votes]
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in found.groupBy(*names).count().collect()]
    start, added = weights(*accuracies(sorted(patterns), len(votes)))
    odds = F.lit(start)
    for name, weight in zip(names, added, strict=True):
        odds = odds + F.when(F.col(name) > 0, weight[1]).when(F.col(name) < 0, weight[-1]).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    found = found.withColumns({"base_failed": failed, "good": 1 / (1 + F.exp(-odds))})
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5)).withColumnRenamed("id", id)
