"""Placing rows into shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Each shard owns several of them as virtual nodes, and a row belongs
to the next virtual node clockwise from its key's cell. A shard takes rows up to its capacity; rows
beyond it continue clockwise to the next shard with room. Only the row counts of the cells reach the
driver, where the walk is done; rows then find their shard by their rank within their cell.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadrante.llm.batches import free_name

CELL_BITS = 14


def cell(*key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - CELL_BITS).cast("int")


def walk(counts: dict[int, int], nodes: list[tuple[int, int]], room: list[int]) -> list[dict[str, int]]:
    """Which ranks of each cell go to which shard, and from which slot on.

    ``nodes`` are (cell, shard) in ring order, ``room`` is each shard's capacity. Every cell first
    offers its rows to its own shard; what is left then continues clockwise, in ring order.
    """
    room, used, onward = list(room), [0] * len(room), list(range(1, len(nodes) + 1))
    places = [c for c, _ in nodes]
    out: list[dict[str, int]] = []

    def take(at: int, start: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            out.append({"cell": at, "first": start, "past": start + taken, "shard": shard, "slot": used[shard]})
            room[shard] -= taken
            used[shard] += taken
        return taken

    left = []
    for at in sorted(counts):
        node = bisect_left(places, at) % len(nodes)
        taken = take(at, 0, counts[at], nodes[node][1])
        if taken < counts[at]:
            left.append((at, taken, node))
    for at, start, node in left:
        passed = []
        while start < counts[at]:
            start += take(at, start, counts[at] - start, nodes[node][1])
            if start < counts[at]:  # this shard is full for good: later walks skip its node
                passed.append(node)
                node = onward[node] % len(nodes)
        for full in passed:
            onward[full] = node if node > full else node + len(nodes)
    return out


def place(df: DataFrame, shards: int, id: str = "doc_id", nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """``df`` with columns shard (from 0) and slot (gapless from 0 within each shard).

    ``nodes`` is the number of virtual nodes per shard. With ``slack`` 0 the shards' row counts differ
    by one at most; with 0.1, say, a shard may hold a tenth more than the mean, and fewer rows move
    when the number of shards changes. Rows without an id are placed by a hash of the whole row, and
    equal rows get different slots. An empty table gives an empty result. Existing columns named
    shard or slot are replaced.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    at, part = free_name(df, "at"), free_name(df, "part")
    whole = F.when(F.col(id).isNull(), F.xxhash64(*df.columns))
    key = F.struct(cell(F.col(id), whole).alias("cell"), F.xxhash64(F.col(id), whole).alias("order"))
    df = df.withColumn(at, key)
    # Nodes are hashed with a name before them, so that small ids don't fall on the nodes of the same number.
    ring = spark.range(shards * nodes).select((F.col("id") / nodes).cast("int").alias("shard"), cell(F.lit("node"), "id").alias("cell"))
    ring = sorted((r["cell"], r["shard"]) for r in ring.collect())
    counts = {r["cell"]: r["count"] for r in df.groupBy(F.col(f"{at}.cell").alias("cell")).count().collect()}
    total = sum(counts.values())
    if slack:
        room = [int(-(-total * (1 + slack) // shards))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    held = {s for _, s in ring}
    ring += [((1 << CELL_BITS) - 1, s) for s in range(shards) if s not in held]
    kind = "array<struct<cell:int,first:long,past:long,shard:int,slot:long>>"
    # One row per cell and shard it feeds: bounded by the numbers of cells and virtual nodes.
    parts = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(walk(counts, ring, room))), kind)).alias(part))
    rank = F.row_number().over(Window.partitionBy(f"{at}.cell").orderBy(f"{at}.order", id)) - 1
    ranked = df.withColumn(at, F.struct(f"{at}.cell", rank.alias("rank")))
    mine = F.col(f"{at}.cell") == F.col(f"{part}.cell")
    mine &= (F.col(f"{at}.rank") >= F.col(f"{part}.first")) & (F.col(f"{at}.rank") < F.col(f"{part}.past"))
    slot = F.col(f"{part}.slot") + F.col(f"{at}.rank") - F.col(f"{part}.first")
    placed = ranked.join(F.broadcast(parts), mine)
    return placed.withColumns({"shard": F.col(f"{part}.shard"), "slot": slot}).drop(at, part)
