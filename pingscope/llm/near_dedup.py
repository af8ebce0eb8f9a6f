"""Near duplicates: SuperMinHash signatures, banding, verification, union-find.

Documents are compared as sets of word shingles.  Each element of a set draws
one random rank for each signature slot, without replacement, so that slots
fill evenly and later draws of an element can be skipped once no slot could
still sink (SuperMinHash).  Documents that agree on a whole band of slots
become candidates; candidate clusters are then compared exactly, on full sets.

A large cluster is cut into blocks.  At first each block is compared with a few
members that meet all blocks, which joins the near copies of one text.  Only
sets that share a band with a set of another group are then compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from pingscope.llm.components import components
from pingscope.llm.store import keep
from pingscope.llm.words import mix, shingles, words_of

#: 42 bands of 6 slots: two sets of similarity 0.8 share no band with a
#: probability of 3e-6; sets of similarity 0.3 share one with 0.03.
BANDS, BAND_SLOTS = 42, 6
#: Documents and shingles that one comparison block holds at most, on average.
BLOCK_DOCS, BLOCK_SHINGLES = 512, 1 << 20
#: One member that meets all blocks of its cluster for so many that meet one.
MEMBERS_PER_HUB = 16

_U = np.uint64


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature (one row of ``slots`` <= 256 values) of each set.

    ``elements[bounds[i]:bounds[i + 1]]`` are the hashed members of set ``i``.
    The value of draw j lies in [j, j + 1), as fixed-point number with 24
    fractional bits; a set is finished once all its slots hold less than j.
    """
    n = len(bounds) - 1
    out = np.full(n * slots, 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = None
    for j in range(slots):
        draw = mix(elements + _U(j * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = j + (((draw >> _U(32)) * _U(slots - j)) >> _U(32)).astype(np.int64)
        value = (draw & _U(0xFFFFFF)).astype(np.uint32) | np.uint32(j << 24)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
        np.minimum.at(out, owner * slots + slot, value)
        open_sets = out.reshape(n, slots).max(axis=1) >= (j + 1) << 24
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:  # the swap of draw 0, for sets that go on
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(going.sum()), 1))
            order[np.arange(len(order)), pick[going]] = 0
            elements, owner = elements[going], owner[going]
        elif not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
    return out.reshape(n, slots)


def band_keys(signature: np.ndarray, bands: int, size: int) -> np.ndarray:
    """One 64-bit key for each band of each signature; bands never share keys."""
    slots = signature[:, :bands * size].reshape(len(signature), bands, size).astype(_U)
    key = np.broadcast_to(np.arange(bands, dtype=_U), slots.shape[:2])
    for i in range(size):
        key = mix(key * _U(3) + slots[:, :, i])
    return key


def distinct_shingles(texts: pa.Array, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(sorted distinct shingles of all rows, bounds by row), slice by slice."""
    for words in words_of(texts):
        hashes, bounds = shingles(words, k)
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def _sign(k: int, bands: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for elements, bounds in distinct_shingles(batch.column(1), k):
                n = len(bounds) - 1
                keys = band_keys(signatures(elements, bounds, bands * size), bands, size)
                sums = [np.concatenate([[_U(0)], np.cumsum(mix(elements ^ _U(salt)), dtype=_U)])[bounds] for salt in (1, 2)]
                low, high = (np.diff(s).view(np.int64) for s in sums)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(bounds)), pa.array(low), pa.array(high),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "low", "high", "bands"])
                first += n
    return run


def linked_sets(elements: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest set reachable over links inside this block.

    Two sets are linked when 100 * |intersection| >= percent * |union|.
    Intersections of all pairs come from products of 0/1 matrices, a slab of
    shared elements at a time.
    """
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    _, code, count = np.unique(elements, return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[code]], column[code][shared[code]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, (1 << 21) // n)
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        slab = np.zeros((n, min(width, int(shared.sum()) - at)), np.float32)
        slab[owner[a:b], column[a:b] - at] = 1
        common += slab @ slab.T
    sizes = np.diff(bounds)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root[None, :], n).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(k: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        parts = list(distinct_shingles(table.column("text"), k))
        sizes = np.concatenate([np.diff(b) for _, b in parts])
        root = linked_sets(np.concatenate([e for e, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), percent)
        moved = np.flatnonzero(root != np.arange(len(root)))
        node = table.column("node")
        return pa.table({"node": node.take(moved), "other": node.take(root[moved])})
    return run


def _blocks(docs: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(docs / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES), F.lit(1)).cast("int")


def first_meetings(clusters: DataFrame) -> DataFrame:
    """Blocks (component, a, b) in which the ``node`` of each cluster are compared first.

    Every member has a block of its own, its ``home``; the few hubs are in all blocks.
    """
    sizes = clusters.groupBy("component").agg(F.count("*").alias("members"), _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"))
    hubs = F.ceil(F.col("members") / (MEMBERS_PER_HUB * F.col("blocks")))
    is_hub = (F.col("node") == F.col("component")) | (F.pmod(F.xxhash64("node", F.lit(1)), "members") < hubs)
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    met = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    placed = clusters.join(sizes, "component").select("node", "component", "blocks", F.explode(met).alias("a"))
    return placed.select("node", "component", "blocks", "a", F.col("a").alias("b"), (F.col("a") == own).alias("home"))


def further_meetings(members: DataFrame) -> DataFrame:
    """Blocks in which sets that share a band with sets of another group are compared.

    ``members`` has node, n_shingles, ``joined`` (the group so far) and band.
    Sets of a cluster's largest group meet all others, but not each other.
    """
    mixed = members.groupBy("band").agg(F.min("node").alias("other"), F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    apart = keep(members.join(mixed, "band").select("node", "n_shingles", "joined", "other").distinct(), "apart")
    clusters = keep(components(apart.select("node", "other")).join(apart.select("node", "n_shingles", "joined").distinct(), "node"), "clusters")
    groups = clusters.groupBy("component", "joined").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    sizes = groups.groupBy("component").agg(
        F.max(F.struct("docs", "shingles", "joined")).alias("main"), F.sum("docs").alias("docs"), F.sum("shingles").alias("shingles")).select(
        "component", F.col("main.joined").alias("main"), _blocks(F.col("main.docs"), F.col("main.shingles")).alias("main_blocks"),
        _blocks(F.col("docs") - F.col("main.docs"), F.col("shingles") - F.col("main.shingles")).alias("other_blocks"))
    in_main, spread = F.col("joined") == F.col("main"), F.xxhash64("node")
    own = F.when(in_main, F.pmod(spread, "main_blocks")).otherwise(F.col("main_blocks") + F.pmod(spread, "other_blocks")).cast("int")
    met = F.sequence(F.when(in_main, F.col("main_blocks")).otherwise(0), F.col("main_blocks") + F.col("other_blocks") - 1)
    return clusters.join(sizes, "component").select("node", "component", own.alias("own"), F.explode(met).alias("met")).where("own != met").select(
        "node", "component", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"))


def compare_blocks(met: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (node, other) that span the similar texts of each block (component, a, b) of ``met``."""
    id_type = met.schema["node"].dataType.simpleString()
    return met.select("component", "a", "b", "node", "text").groupBy("component", "a", "b").applyInArrow(
        _compare(k, percent), f"node {id_type}, other {id_type}")


def near_duplicates(docs: DataFrame, k: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                    bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles are similar.

    Returns one row per input row: ``id``, ``n_shingles`` (distinct), and
    ``component``: the smallest id reachable over links of at least the given
    Jaccard similarity (whole percents).  Words end at ASCII white space and
    A-Z count as lower case; a text of fewer than ``k`` words is one shingle.

    Null, empty and blank texts have no shingles and form no group.  Rows
    with equal ids count as one document; a row without an id gets the
    component of its equals, or null.

    Equal sets are merged first, so a group of copies of any size costs one
    comparison.  A cluster of near copies is compared in blocks, each in a
    task of its own, and only a spanning tree of its links leaves a task.  The
    work grows with the cluster; only candidates that turn out not to be
    similar are compared in all pairs of their blocks.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = keep(rows.mapInArrow(_sign(k, bands, band_slots),
                                  f"id {id_type}, n_shingles bigint, low bigint, high bigint, bands array<bigint>"), "signatures")
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("low", "high").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = keep(classes, "classes")

    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("other"), F.max("node").alias("last")).where("other < last")
    clusters = components(banded.join(shared, "band").where("node > other").select("node", "other"))

    percent = round(100 * similarity)
    meetings = first_meetings(clusters.join(classes.select("node", "n_shingles"), "node"))
    met = keep(rows.join(meetings.hint("shuffle_hash"), F.col("id") == F.col("node")).drop("id"), "met")
    linked = components(compare_blocks(met, k, percent))
    large = met.where("blocks > 1 and home").select("node", "text")  # no other text is needed again
    if not large.isEmpty():
        joined = large.select("node").distinct().join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("joined"))
        members = classes.join(joined, "node").select("node", "n_shingles", "joined", F.explode("bands").alias("band"))
        more = compare_blocks(large.join(further_meetings(members).hint("shuffle_hash"), "node"), k, percent)
        linked = components(linked.select("node", F.col("component").alias("other")).unionByName(more))

    groups = classes.select("low", "high", "node").join(linked, "node", "left").select(
        "low", "high", F.coalesce("component", "node").alias("component"))
    groups = keep(groups, "groups")
    return signed.select("id", "n_shingles", "low", "high").join(groups, ["low", "high"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
