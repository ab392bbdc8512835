"""Which conversations begin with the same turns: a prefix trie, built as a burst trie.

Each node stands for the first turns that some conversations share. Conversations are kept in
containers, one under each head of the trie. A container with too many different ones bursts: its
head becomes a node, and its conversations move to containers by their next turn. Containers that
stay small are sorted and swept, which yields the nodes inside them. So no task holds more than one
small container, however many conversations share an opening.

A turn is known by a digest of its role and text; texts themselves are not shuffled. Equal
conversations are counted once, with all their ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadrante.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

SPACES = r"[\x20\x09-\x0D]+"
#: Different conversations that a container may hold.
LIMIT = 512
#: Ids are gathered in blocks of two to this power.
BLOCK = 16
#: Nodes that the sweep hands on at once.
NODES = 20_000
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def digest(*parts: Column | str) -> Column:
    """Sixteen bytes that stand for the parts in a row."""
    return F.unhex(F.md5(F.concat(*parts)))


def sequences(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: id and turns, an array of (id, words) in order.

    A turn's id stands for its role and text, NULL counting as empty; words is the number of words in
    the text. Turns are ordered by ``turn``, NULL first, then by role and text; repeated rows are
    repeated turns. Rows without a conversation are left out, other columns are not read. A
    conversation is one row, with some thirty bytes for each of its turns.
    """
    held = df.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("id"),
        F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    # Only where a conversation repeats a turn's number is the text needed to order it.
    again = held.groupBy("id", "turn").count().where("count > 1").select("id", F.lit(True).alias("again")).distinct()
    held = held.join(materialize(again, "repeated-turns"), "id", "left")
    one = F.struct(
        digest(F.length("role").cast("string"), F.lit(":"), "role", "text").alias("id"),
        F.size(F.array_remove(F.split("text", SPACES), "")).alias("words"),
    )
    placed = held.select("id", F.struct("turn", "role", F.when(F.col("again"), F.col("text")).alias("text"), one.alias("one")).alias("t"))
    return placed.groupBy("id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["one"]).alias("turns"))


def joined(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, comma-joined, from blocks of ids that arrive in order."""
    key, state = None, None
    for batch in blocks:
        done: list[tuple[bytes, str]] = []
        for now, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if now != key:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "ends": [e for _, e in done]}, ENDS)
    if state:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends": [state.hexdigest()]}, ENDS)


ENDS = pa.schema([("key", pa.binary()), ("ends", pa.string())])


def different(rows: DataFrame) -> DataFrame:
    """The different sequences of ``rows`` (id, turns): turns, n, least (id) and ends, the digest of all ids.

    Ids of one sequence are joined in blocks first, so a sequence that very many conversations have
    reaches a single task as a few long texts, which it reads as a stream.
    """
    whole = digest(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("key")
    blocks = rows.select(whole, "id", F.shiftright("id", BLOCK).alias("block")).groupBy("key", "block").agg(
        F.count("*").alias("n"),
        F.min("id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids"),
    )
    blocks = materialize(blocks, "id-blocks")
    found = blocks.groupBy("key").agg(F.sum("n").alias("n"), F.min("least").alias("least"))
    ordered = blocks.select("key", "block", "ids").repartition("key").sortWithinPartitions("key", "block")
    found = found.join(ordered.select("key", "ids").mapInArrow(joined, "key binary, ends string"), "key")
    return found.join(rows.select(F.col("id").alias("least"), "turns"), "least").drop("key")


class Container:
    """The nodes of one container, from its different sequences in order."""

    def __init__(self, at: int, words: int) -> None:
        self.at = at
        self.before: list[bytes] | None = None
        self.path: list[int] = []
        self.depth, self.words, self.up = [at], [words], [-1]
        self.n, self.least, self.ends = [0], [None], [None]
        self.path = [0]

    def add(self, ids: list[bytes], words: list[int], n: int, least: int, ends: str) -> None:
        shared = self.at
        if self.before is not None:
            while shared < min(len(ids), len(self.before)) and ids[shared] == self.before[shared]:
                shared += 1
        del self.path[shared - self.at + 1 :]
        for k in range(shared, len(ids)):
            self.up.append(self.path[-1])
            self.path.append(len(self.depth))
            self.depth.append(k + 1)
            self.words.append(words[k])
            self.n.append(0)
            self.least.append(None)
            self.ends.append(None)
        last = self.path[-1]
        self.n[last], self.least[last], self.ends[last] = n, least, ends
        self.before = ids

    def nodes(self, parent: int | None, above: list[bytes]) -> list[tuple]:
        """One row per node; totals flow from the last node up, as every node follows its parent."""
        size = len(self.depth)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for i in range(size - 1, -1, -1):
            leaves[i] = leaves[i] or 1
            saved[i] += (self.n[i] - 1) * self.words[i]
            if i:
                p = self.up[i]
                self.n[p] += self.n[i]
                self.least[p] = self.least[i] if self.least[p] is None else min(self.least[p], self.least[i])
                children[p] += 1
                leaves[p] += leaves[i]
                saved[p] += saved[i]
        parents = [parent, *(self.least[p] for p in self.up[1:])]
        heads = [above, *[None] * (size - 1)]
        return list(zip(self.least, self.depth, parents, self.n, children, leaves, saved, self.ends, heads, strict=True))


SWEPT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("above", pa.list_(pa.binary()))]
)


def swept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of a partition, whose rows come sorted by head and turns."""
    out: list[tuple] = []
    head, held, parent, above = None, None, None, None
    batch_of = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SWEPT, strict=True)], schema=SWEPT
    )
    for batch in batches:
        turns = batch["turns"]
        flat, bounds = turns.flatten(), turns.offsets.to_pylist()
        bounds = [b - bounds[0] for b in bounds]
        ids, words = flat.field("id").to_pylist(), flat.field("words").to_pylist()
        rows = zip(*(batch[c].to_pylist() for c in ("head", "depth", "words", "parent", "above", "n", "least", "ends")), strict=True)
        for k, (now, depth, own, parent_now, above_now, n, least, ends) in enumerate(rows):
            if now != head:
                if held:
                    out += held.nodes(parent, above)
                head, held, parent, above = now, Container(depth, own), parent_now, above_now
            held.add(ids[bounds[k] : bounds[k + 1]], words[bounds[k] : bounds[k + 1]], n, least, ends)
            if len(out) >= NODES:
                yield batch_of(out)
                out = []
    if held:
        yield batch_of(out + held.nodes(parent, above))


def nodes(rows: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row per node of the trie over ``rows``, which hold id and turns as ``sequences`` gives them.

    conv_id is the smallest id among the conversations that begin with the node's turns, depth the
    number of those turns, and parent_conv_id the parent's conv_id, NULL for the root. n_convs counts
    these conversations, n_children the nodes one turn longer, n_leaves the nodes without children
    from here on. saved_tokens is what a cache of prefixes would save here and below: for each node,
    the words of its last turn times its conversations but one. ends_sha256 is the digest of the ids
    that end here, ascending and joined by commas, or that of nothing.

    Ids are different integers. A conversation without turns ends at the root; without conversations
    there is no node. Where more than ``limit`` different conversations share their first turns, the
    container over each of those turns is burst in a pass of its own.
    """
    state = different(materialize(rows.select("id", "turns"), "conversations")).select(
        F.lit(b"").alias("head"),
        F.lit(0).alias("depth"),
        F.lit(0).alias("words"),
        F.lit(None).cast("long").alias("parent"),
        F.array().cast("array<binary>").alias("above"),
        *("turns", "n", "least", "ends"),
    )
    state = materialize(state, "containers")
    small, burst = [], []
    while True:
        alike = [F.first(c).alias(c) for c in ("depth", "words", "parent", "above")]
        sizes = state.groupBy("head").agg(
            F.count("*").alias("held"),
            F.sum("n").alias("n_convs"),
            F.min("least").alias("conv_id"),
            F.max(F.when(F.size("turns") == F.col("depth"), F.col("ends"))).alias("ends"),
            *alike,
        )
        # The root always bursts, so that the conversations spread over many containers.
        full = materialize(sizes.where((F.col("held") > limit) | (F.col("depth") == 0)), "burst")
        if full.isEmpty():
            small.append(state)
            break
        small.append(state.join(full.select("head"), "head", "left_anti"))
        burst.append(full)
        after = F.get("turns", F.col("depth"))
        down = state.where(F.size("turns") > F.col("depth")).join(full.select("head", F.col("conv_id").alias("top")), "head")
        state = materialize(
            down.select(
                digest("head", after["id"]).alias("head"),
                (F.col("depth") + 1).alias("depth"),
                after["words"].alias("words"),
                F.col("top").alias("parent"),
                F.array_append("above", F.col("head")).alias("above"),
                *("turns", "n", "least", "ends"),
            ),
            "containers",
        )
    rest = small[0]
    for more in small[1:]:
        rest = rest.unionByName(more)
    rest = rest.repartition("head").sortWithinPartitions("head", "turns")
    inner = materialize(rest.mapInArrow(swept, f"{NODE}, above array<binary>"), "trie-nodes")
    if not burst:
        return inner.drop("above")
    heads = burst[0]
    for more in burst[1:]:
        heads = heads.unionByName(more)
    own = (F.col("n_convs") - 1) * F.col("words")
    # What lies below a burst node: the containers swept under it, and the nodes burst under it.
    under = inner.where("above IS NOT NULL").select("above", "n_leaves", "saved_tokens")
    under = under.unionByName(heads.select("above", F.lit(0).alias("n_leaves"), own.alias("saved_tokens")))
    direct = F.col("head") == F.element_at("above", -1)
    under = under.select("above", "n_leaves", "saved_tokens", F.explode("above").alias("head")).groupBy("head").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"), F.count_if(direct).alias("n_children")
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    heads = heads.join(under, "head", "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        zero("n_children").alias("n_children"),
        F.greatest(zero("n_leaves"), F.lit(1)).alias("n_leaves"),
        (own + zero("below")).alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )
    both = inner.drop("above").unionByName(heads)
    return both.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
