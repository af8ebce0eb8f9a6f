"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring of hash values.  A row belongs
to the next node clockwise; rows that a full shard cannot take go on clockwise
to the next shard with room.  Shards hold as many rows as an even split allows,
so counts differ by one at most, and most rows stay where the ring alone would
put them when shards or rows are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pingscope.llm.store import small_table

#: Virtual nodes of each shard.
NODES = 128
#: The ring is cut into this many cells to look up a row's node.
_CELL_BITS = 12


def fill(owners: list[int], counts: list[int], shards: int) -> list[dict]:
    """Where each node's rows go: ranges ``first <= rank < last`` of a node's rows.

    ``owners`` are the nodes' shards and ``counts`` their rows, clockwise.  A
    shard takes the rows of its own nodes first, then the overflow of others in
    the order in which it comes by.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    out: list[dict] = []

    def take(node: int, shard: int, first: int, last: int) -> int:
        n = min(last - first, room[shard] - used[shard])
        if n:
            out.append({"node": node, "first": first, "last": first + n, "shard": shard, "slot": used[shard]})
            used[shard] += n
        return first + n

    over = [take(node, shard, 0, counts[node]) for node, shard in enumerate(owners)]
    moving: list[tuple[int, int]] = []
    for step in range(2 * len(owners)):
        node = step % len(owners)
        waiting, moving = moving, []
        for origin, first in waiting:
            first = take(origin, owners[node], first, counts[origin])
            if first < counts[origin]:
                moving.append((origin, first))
        if step < len(owners) and over[node] < counts[node]:
            moving.append((node, over[node]))
    return out


def assign_shards(docs: DataFrame, shards: int, nodes: int = NODES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a shard (from 0) and a slot in it (gapless from 0).

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``.  A null text counts as empty.  Rows with equal ids
    share a place on the ring and are told apart by checksum and size; rows
    without an id share one place too.

    The driver handles one count per virtual node, never rows.
    """
    spark = docs.sparkSession
    ring = spark.range(shards * nodes).select(F.xxhash64(F.lit("node"), "id").alias("at"), F.floor(F.col("id") / nodes).cast("int").alias("shard"))
    ring = sorted((r.at, r.shard) for r in ring.collect())
    cells: dict[int, list[int]] = {}
    for at, _ in ring:
        cells.setdefault(at >> (64 - _CELL_BITS), []).append(at)
    before, lookup = 0, []
    for cell in range(-(1 << (_CELL_BITS - 1)), 1 << (_CELL_BITS - 1)):
        lookup.append({"cell": cell, "before": before, "ats": cells.get(cell, [])})
        before += len(cells.get(cell, []))
    lookup = F.broadcast(small_table(spark, lookup, "cell:bigint,before:int,ats:array<bigint>"))

    def placed(*columns):
        text = F.coalesce(F.col(text_col), F.lit(""))
        rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit("row"), id_col).alias("at"), *(
            {"size": (F.octet_length(text) + 16).cast("bigint"), "text_crc32": F.crc32(F.encode(text, "UTF-8"))}[c].alias(c) for c in columns))
        rows = rows.withColumn("cell", F.shiftright("at", 64 - _CELL_BITS)).join(lookup, "cell")
        passed = F.size(F.filter("ats", lambda a: a < F.col("at")))
        return rows.select("id", "at", *columns, ((F.col("before") + passed) % len(ring)).alias("node"))

    counts = [0] * len(ring)
    for r in placed().groupBy("node").count().collect():
        counts[r.node] = r["count"]
    ranges = small_table(spark, fill([s for _, s in ring], counts, shards), "node:int,first:bigint,last:bigint,shard:int,slot:bigint")
    order = Window.partitionBy("node").orderBy("at", "id", "text_crc32", "size")
    rows = placed("size", "text_crc32").withColumn("rank", F.row_number().over(order) - 1)
    return rows.join(F.broadcast(ranges.withColumnRenamed("node", "of")), (F.col("node") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))).select(
        "id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot"))
