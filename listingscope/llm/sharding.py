"""Moving documents between shards so that the shards' sizes match new capacities.

The documents of a shard are grouped into blocks by a hash of id and text.  A
minimum-cost flow from the old shards' sizes to the new capacities tells how
many bytes should go where with the fewest bytes moved, and blocks fill these
transfers.  Only shards that gain or lose blocks need new files.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: About so many rows go to a file, and to the task that writes it.
FILE_ROWS = 50_000


def cheapest_flow(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard, with the fewest bytes changing shard.

    Augments along the cheapest path while there is one; a byte that stays in
    its shard costs nothing, one that moves costs one.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the capacities are smaller than the shards together")
    room: dict = defaultdict(dict)  # what an arc can still carry
    cost: dict = defaultdict(dict)

    def arc(tail, head, most, price):
        room[tail][head], room[head][tail] = most, 0
        cost[tail][head], cost[head][tail] = price, -price

    for old, size in sizes.items():
        arc("source", ("old", old), size, 0)
        for new in capacities:
            arc(("old", old), ("new", new), size, int(old != new))
    for new, capacity in capacities.items():
        arc(("new", new), "sink", capacity, 0)
    while True:
        price, before, waiting = {"source": 0}, {}, ["source"]
        for tail in waiting:
            for head, most in room[tail].items():
                if most and price[tail] + cost[tail][head] < price.get(head, 1 << 60):
                    price[head], before[head] = price[tail] + cost[tail][head], tail
                    waiting.append(head)
        if "sink" not in price:
            break
        path = ["sink"]
        while path[-1] != "source":
            path.append(before[path[-1]])
        arcs = list(zip(path[1:], path))
        sent = min(room[tail][head] for tail, head in arcs)
        for tail, head in arcs:
            room[tail][head] -= sent
            room[head][tail] += sent
    return {(old, new): room["new", new]["old", old] for old in sizes for new in capacities
            if room["new", new]["old", old]}


def place_blocks(blocks: list[tuple[int, int, int]], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """The new shard of each block ``(old shard, block, bytes)``.

    Large blocks first, each goes where the flow from its shard has most left.
    Then blocks move from the fullest to the emptiest shard, measured against
    capacity, while that brings the two closer together.
    """
    sizes: dict[int, int] = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    left: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), sent in cheapest_flow(sizes, capacities).items():
        left[old][new] = sent
    place, free, held = {}, dict(capacities), defaultdict(dict)
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        new = max(left[old] or free, key=lambda n: (left[old].get(n, free[n]), n == old, -n))
        if new in left[old]:
            left[old][new] -= size
        free[new] -= size
        place[old, block] = new
        held[new][old, block] = size
    while True:
        full, empty = min(free, key=free.get), max(free, key=free.get)
        gap = free[empty] - free[full]
        moved = min((b for b, size in held[full].items() if 0 < size < gap),
                    key=lambda b: abs(gap - 2 * held[full][b]), default=None)
        if moved is None:
            return place
        size = held[empty][moved] = held[full].pop(moved)
        free[full] += size
        free[empty] -= size
        place[moved] = empty


def reshard(docs: DataFrame, old_shard: Column, shares: dict[int, float],
            row_bytes: int = 8, blocks: int = 1024) -> DataFrame:
    """The documents with ``size``, ``old_shard``, their new ``shard`` and their ``slot`` there.

    A document's size is the UTF-8 bytes of its text (null: none) plus
    ``row_bytes``.  ``shares`` gives each new shard's part of all bytes.  Slots
    count from 0 without gaps.  A null old shard becomes -1, a shard of its own.  All columns stay, but for earlier ones of these
    names.  Null ids are placed like any others; exact repeats of a row stay together.

    Old shards are few (a row for each of their ``blocks`` blocks reaches the
    driver); the documents may be any number.
    """
    new = ("size", "old_shard", "shard", "slot")
    sized = docs.select(
        *(docs[name] for name in docs.columns if name not in new),
        (F.coalesce(F.octet_length(docs["text"]), F.lit(0)) + row_bytes).cast("long").alias("size"),
        F.coalesce(old_shard.cast("int"), F.lit(-1)).alias("old_shard"),
        F.xxhash64(docs["doc_id"], docs["text"]).alias("_hash")).withColumn("_block", F.pmod("_hash", F.lit(blocks)).cast("int"))
    found = sized.groupBy("old_shard", "_block").agg(F.sum("size"), F.count("*")).collect()
    total = sum(row[2] for row in found)
    # Rounded up, so that the capacities hold everything.
    capacities = {shard: int(total * share / sum(shares.values())) + 1 for shard, share in shares.items()}
    place = place_blocks([tuple(row)[:3] for row in found], capacities)
    rows, next_slot = [], defaultdict(int)
    for old, block, _, count in sorted(map(tuple, found)):
        shard = place[old, block]
        rows.append((old, block, shard, next_slot[shard] // FILE_ROWS, next_slot[shard]))
        next_slot[shard] += count
    spark = docs.sparkSession
    places = spark.createDataFrame(rows, "old_shard int, _block int, shard int, _file int, _first long")
    # Texts are dealt once, by shard and file; blocks are numbered where they arrive.
    within = Window.partitionBy("shard", "_file", "old_shard", "_block").orderBy("doc_id", "_hash")
    return (sized.join(F.broadcast(places), ["old_shard", "_block"]).repartition("shard", "_file")
            .withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
            .select(*(name for name in sized.columns if name not in ("_block", "_hash")), "shard", "slot"))


def write_affected_shards(placed: DataFrame, path: str) -> list[int]:
    """Write new files, a folder for each shard that gains or loses documents; return these shards.

    ``placed`` comes from ``reshard``; ``path`` is a new folder.  Files of all
    other shards can stay as they are.
    """
    moved = placed.filter("shard != old_shard").select(F.explode(F.array("shard", "old_shard")).alias("shard"))
    affected = sorted(row.shard for row in moved.distinct().collect())
    placed.filter(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(path)
    return affected
