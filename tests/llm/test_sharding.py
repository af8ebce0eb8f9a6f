"""Balance, slots and movement of ring shards."""

import random
import zlib

from pingscope.llm.sharding import assign_shards, fill

SCHEMA = "doc_id long, text string, shard string"


def test_counts_slots_and_columns(spark):
    docs = [(i, random.Random(i).choice([None, "", "é", "text " * (i % 9)]), "s") for i in range(1003)] + [(5, "twice", "s"), (5, "twice", None), (None, "no id", None)]
    got = assign_shards(spark.createDataFrame(docs, SCHEMA), 40).collect()
    assert sorted((r.id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in docs)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {1006 // 40, 1006 // 40 + 1}
    assert assign_shards(spark.createDataFrame([], SCHEMA), 40).count() == 0


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'' as text")
    old = assign_shards(docs, 10).select("id", "shard")
    new = assign_shards(docs, 11).selectExpr("id", "shard as grown")
    moved = old.join(new, "id").where("shard != grown").count()
    assert moved < 0.35 * 20_000  # a new split by remainder would move nine tenths


def test_overflow_goes_on_clockwise():
    got = fill([0, 1, 2], [6, 0, 0], 3)
    assert [(r["first"], r["last"], r["shard"]) for r in got] == [(0, 2, 0), (2, 4, 1), (4, 6, 2)]
    got = fill([0, 1, 0, 2], [0, 0, 0, 7], 3)
    assert sorted((r["shard"], r["last"] - r["first"]) for r in got) == [(0, 3), (1, 2), (2, 2)]
