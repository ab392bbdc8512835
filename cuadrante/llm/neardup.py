"""Near-duplicate texts from bottom-k sketches of their word shingles.

One hash function orders all shingles, and a text's sketch is its k smallest hashes. Inverted lists
of sketch values bring together texts that share one. The bottom k of two sketches' union estimates
their similarity, and pairs that may pass are confirmed on their full shingle sets.

Texts with equal sets form one class first. A class is listed under its rarest sketch values only,
as many as any similar class must share one of, so values that very many texts hold list few.
Long lists are not paired off: members are compared with a few pivots, and only what stays outside
the list's main group is compared with all others. No link between groups is lost by that, since
whatever lies in one group is connected already.

Where a list is so long that even this grows too fast, its classes are listed anew by their rarest
shingles, now out of their full sets. A variant with a fifth of its shingles to itself resembles
nothing else, and is then in no list at all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.llm.batches import with_struct
from cuadrante.llm.components import components
from cuadrante.llm.shingles import Shingler, scramble
from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

#: Sketch size; the overlap of two full sketches that similar texts reach but for one pair in 10^7;
#: the estimate below which a pair is given up, five standard errors under the threshold of 0.8.
KEPT, SHARED, LEAST = 40, 18, 0.48
#: Listed values that similar texts must have in common, or all that short texts must.
MATCHES = 4
PIVOTS = 8
#: Classes of a list beyond which they are listed by their full sets.
LONG = 64
#: The bitmap of ids that full sets are made of holds two to this power bytes.
FILTER_BYTES = 20
#: Shingles of full sets are counted in two to this power places.
COUNT_BITS = 22
PERCENT = 80


def sketches(df: DataFrame, id: str, text: str, words: int) -> DataFrame:
    """id, size, two hashes of the whole shingle set, and the sketch, for every row."""

    def prepare():
        shingler = Shingler(words)

        def work(texts: pa.Array) -> list[pa.Array]:
            sets = shingler.sets(texts)
            marks = [scramble(s.astype(np.uint64)).view(np.int64) for s in sets]
            return [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum()) for s in sets], pa.int64()),
                pa.array([int(m.sum()) for m in marks], pa.int64()),
                pa.array([s[:KEPT] for s in sets], pa.list_(pa.int64())),
            ]

        return work

    rows = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return with_struct(rows, "text", "s", "size long, h1 long, h2 long, sketch array<long>", prepare).select("id", "s.*")


def listed(classes: DataFrame) -> DataFrame:
    """(value, class, need): each class under its rarest sketch values, where another is listed too.

    Two sets that share at least c of their values share t of the first n - c + t in any common
    order. Values held once come first in the order and need no list. A similar class is met in
    ``need`` lists at least, so pairs that share a value or two by chance are dropped early.
    """
    held = classes.select("class", "size", F.explode("sketch").alias("value"))
    often = held.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    most = KEPT * PERCENT // 100
    shared = F.when(F.col("size") <= most, F.ceil(F.col("size") * PERCENT / 100)).otherwise(SHARED)
    rows = held.join(often, "value").groupBy("class", "size").agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("v"))
    need = F.least(shared, F.lit(MATCHES))
    first = F.greatest(F.size("v") - shared + need, F.lit(0)).cast("int")
    rows = rows.select("class", need.cast("int").alias("need"), F.explode(F.slice("v", F.lit(1), first)).alias("v"))
    rows = rows.select("class", "need", "v.value")
    return rows.join(rows.groupBy("value").count().where("count > 1").select("value"), "value")


def met(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that occur in as many lists as similar classes do."""
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.least("need", "least")).alias("m")).where("n >= m")


def likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose union sketch lets them be similar, with the estimate."""
    side = lambda name: classes.select(F.col("class").alias(name), F.col("size").alias(f"n{name}"), F.col("sketch").alias(f"s{name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    both = both.where((100 * F.col("na") >= PERCENT * F.col("nb")) & (100 * F.col("nb") >= PERCENT * F.col("na")))
    union = both.withColumn("union", F.slice(F.array_sort(F.array_union("sa", "sb")), 1, KEPT))
    common = F.size(F.array_intersect(F.array_intersect("union", "sa"), "sb"))
    return union.withColumn("estimate", common / F.size("union")).where(F.col("estimate") >= LEAST).select("a", "b", "estimate")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets have at least the threshold's similarity."""
    both = pairs.select("a", "b").join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("sa", "sb")))
    return both.where(100 * F.col("common") >= PERCENT * (F.size("sa") + F.size("sb") - F.col("common"))).select("a", "b")


def shingle_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, set): the full shingle sets of the texts (id, text) whose id is in ``ids``.

    A bitmap of hashed ids, of one fixed size, goes to every task, so other texts are neither hashed
    nor shuffled. However full it is, the join afterwards keeps exactly the ids asked for.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(8 << FILTER_BYTES)).alias("place")

    def mark(batches):
        held = np.zeros(8 << FILTER_BYTES, bool)
        for batch in batches:
            held[batch["place"].to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"held": [np.packbits(held).tobytes()]})

    ids = materialize(ids, "ids")
    held = np.zeros(1 << FILTER_BYTES, np.uint8)
    for row in ids.select(place).coalesce(8).mapInArrow(mark, "held binary").toLocalIterator():
        held |= np.frombuffer(row["held"], np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(held)

    def prepare():
        shingler, wanted = Shingler(words), np.unpackbits(shared.value).view(bool)

        def work(rows: pa.Array) -> list[pa.Array]:
            inside = wanted[rows.field("place").to_numpy()]
            found = iter(shingler.sets(rows.field("text").filter(pa.array(inside))))
            return [pa.array([next(found) if i else None for i in inside], pa.list_(pa.int64()))]

        return work

    rows = texts.where("id IS NOT NULL").select("id", F.struct("text", place).alias("row"))
    found = with_struct(rows, "row", "s", "set array<long>", prepare).select("id", "s.set").where("set IS NOT NULL")
    return materialize(found.join(ids, "id", "left_semi"), "sets")


def frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each of 2 ** COUNT_BITS places by their hash; 255 stands for more.

    The table has one fixed size, so shingles are counted where their sets lie and none is shuffled.
    """

    def count(batches):
        held = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            held += np.bincount(batch["set"].flatten().to_numpy() & ((1 << COUNT_BITS) - 1), minlength=len(held))
        yield pa.RecordBatch.from_pydict({"held": [np.minimum(held, 255).astype(np.uint8).tobytes()]})

    total = np.zeros(1 << COUNT_BITS, np.uint16)
    for row in sets.select("set").coalesce(8).mapInArrow(count, "held binary").toLocalIterator():
        total = np.minimum(total + np.frombuffer(row["held"], np.uint8), 255)
    return total.astype(np.uint8)


def listed_in_full(sets: DataFrame) -> DataFrame:
    """(value, class, size, rest): each class under the rarest shingles that any similar one must share.

    A similar set holds at least the threshold's share of this one, so it holds one of the rarest
    shingles left when that many, less one, are put aside. Those that no other set holds need no list.
    rest counts the set's shingles from this one on, in order of rarity. Shingles that share a place
    of the counts look more frequent than they are; the order is still the same for all sets, which
    is all that the rule asks for.
    """
    shared = sets.sparkSession.sparkContext.broadcast(frequencies(sets))

    def prepare():
        often = shared.value

        def work(rows: pa.Array) -> list[pa.Array]:
            sizes = rows.value_lengths().to_numpy().astype(np.int64)
            values, row = rows.flatten().to_numpy(), np.repeat(np.arange(len(rows)), sizes)
            df = often[values & (len(often) - 1)]
            values, row, df = values[df > 1], row[df > 1], df[df > 1]
            order = np.lexsort((values, df, row))
            held = np.bincount(row, minlength=len(rows))
            rest = np.repeat(np.cumsum(held), held) - np.arange(len(values))
            # Of the last ones, one less than a similar set must hold are left out.
            keep = rest >= -(-sizes * PERCENT // 100)[row]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(row[keep], minlength=len(rows)))]).astype(np.int32)
            columns = [pa.array(values[order][keep]), pa.array(rest[keep])]
            return [pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, names=["value", "rest"]))]

        return work

    found = with_struct(sets, "set", "s", "lists array<struct<value:long,rest:long>>", prepare)
    found = found.select(F.col("id").alias("class"), F.size("set").alias("size"), F.inline("s.lists"))
    return found.select("value", "class", "size", "rest")


def grouped(lists: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lists`` with each class's group so far (root), and per list with several groups its largest and its length."""
    now = lists.join(components(links).withColumnRenamed("node", "class"), "class", "left")
    now = materialize(now.withColumn("root", F.coalesce("root", "class")), "grouped")
    sizes = now.groupBy("value", "root").count()
    main = sizes.groupBy("value").agg(
        F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n"), F.sum("count").alias("length")
    )
    return now, materialize(main.where("n > 1").drop("n"), "main-groups")


def between_groups(now: DataFrame, main: DataFrame, keep: dict[str, str], rule: str = "true") -> DataFrame:
    """Pairs (a, b), a below b, of classes that share a list but no group, one of them outside its main group.

    ``keep`` renames columns of the class outside, so that ``rule`` can compare those of both.
    """
    outside = now.join(main, "value").where("root <> main").select(
        "value", F.col("class").alias("a"), F.col("root").alias("other"), *(F.col(c).alias(name) for c, name in keep.items())
    )
    # Two classes outside the main group meet from both sides; one side is enough.
    pairs = outside.join(now.withColumnRenamed("class", "b").join(main, "value"), "value")
    pairs = pairs.where(f"root <> other AND (a < b OR root = main) AND {rule}")
    # Which of two classes is outside differs from list to list, so each pair is put in one order to be counted.
    return pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def group(df: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """One row per row of ``df``: id, n_shingles, component_id and kept.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of 0.8 or
    more. component_id is the smallest id that a chain of links reaches; kept marks the row that has
    it. A text with fewer words than a shingle has its whole sequence as the only one. NULL texts and
    those without words link with nothing and are kept. Ids are integers; rows without one, and rows
    that repeat an id, get the component of their text. Other columns are not read.
    """
    rows = materialize(sketches(df, id, text, words), "sketches")
    key = ["size", "h1", "h2"]
    classes = rows.where("size > 0 AND id IS NOT NULL").groupBy(*key).agg(F.min("id").alias("class"), F.first("sketch").alias("sketch"))
    classes = materialize(classes, "classes")
    lists = materialize(listed(classes), "lists")
    ranked = lambda turn: F.struct(F.xxhash64("class", F.lit(turn)).alias("place"), F.col("class").alias("b"), F.col("need").alias("least"))
    part = lambda turn: F.pmod(F.xxhash64("class", F.lit(turn)), F.lit(PIVOTS))
    picks = [F.min(F.when(part(turn) == k, ranked(turn))) for turn in range(2) for k in range(PIVOTS)]
    pivots = lists.groupBy("value").agg(F.array(*picks).alias("p")).select("value", F.explode(F.array_distinct(F.array_compact("p"))).alias("p"))
    pairs = lists.withColumnRenamed("class", "a").join(pivots.select("value", "p.b", "p.least"), "value").where("a <> b")
    pairs = materialize(likely(met(pairs), classes), "pairs")
    texts = df.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sets = shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), words)
    best = materialize(pairs.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")), "pairs")
    links = materialize(confirmed(best, sets), "similar")
    # In each list the largest group is connected; all others are compared with every other group.
    now, main = grouped(lists, links)
    pairs = met(between_groups(now, main.where(F.col("length") <= LONG), {"need": "least"})).select("a", "b")
    crowd = now.join(main.where(F.col("length") > LONG), "value").select(F.col("class").alias("id")).distinct()
    full = shingle_sets(texts, crowd, words)
    now, main = grouped(listed_in_full(full), links)
    # From the rarest shingle that two sets share, enough must be left of both for the threshold.
    enough = f"{100 + PERCENT} * least(rest, rest_a) >= {PERCENT} * (size + size_a)"
    crowded = between_groups(now, main, {"size": "size_a", "rest": "rest_a"}, enough)
    pairs = pairs.unionByName(crowded.select("a", "b")).distinct()
    pairs = materialize(likely(pairs, classes), "pairs")
    more = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id", "left_anti")
    if not more.isEmpty():
        sets = sets.unionByName(shingle_sets(texts, more, words))
    links = links.unionByName(materialize(confirmed(pairs, sets), "similar"))
    found = components(links).withColumnRenamed("node", "class")
    named = classes.select(*key, "class").join(found, "class", "left").select(*key, F.coalesce("root", "class").alias("component"))
    out = rows.join(named, key, "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
