"""Benchmark passages inside documents, found by winnowing.

A text's fingerprints are the smallest hashes of ``gram`` words in each run of
consecutive grams that spans ``window`` words.  Two texts that share a window
choose the same gram in it, so every shared window shows up as an equal
fingerprint.  Fingerprints of documents and benchmark are joined and each hit
is extended word by word to the passage that both texts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from pingscope.llm.store import keep
from pingscope.llm.words import ALNUM, Words, grams, words_of

WINDOW, GRAM = 13, 8
#: Bits of the filter that holds the benchmark's fingerprints (8 MB at any size).
FILTER_BITS = 1 << 26

_PRINT = "struct<span:int,print:bigint,at:int,before:array<bigint>,after:array<bigint>>"


def winnow(words: Words, span: int, gram: int) -> np.ndarray:
    """Positions of the words that start a fingerprint for shared spans of ``span`` words.

    In each span the gram with the smallest hash counts, the last one of equals.
    """
    n = len(words.hashes)
    width = span - gram + 1
    if n < span:
        return np.zeros(0, np.int64)
    starts = np.arange(n - gram + 1)
    hashes = grams(words.hashes, starts, starts + gram)
    spans = len(hashes) - width + 1
    best, least = np.zeros(spans, np.int64), hashes[:spans].copy()
    for j in range(1, width):
        lower = hashes[j:j + spans] <= least
        best[lower] = j
        np.minimum(least, hashes[j:j + spans], out=least)
    inside = np.arange(spans) + span <= np.repeat(words.bounds[1:], np.diff(words.bounds))[:spans]
    chosen = np.zeros(len(hashes), bool)
    chosen[(np.arange(spans) + best)[inside]] = True
    return np.flatnonzero(chosen)


def _list(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.reshape(-1)))


def _context(words: Words, at: np.ndarray, gram: int, reach: int, edge: int) -> tuple[pa.Array, pa.Array]:
    """Hashes of the words before (nearest first) and after each gram; ``edge`` beyond the text."""
    row = np.searchsorted(words.bounds, at, side="right") - 1
    low, high = words.bounds[row], words.bounds[row + 1]
    sides = []
    for where in (at[:, None] - 1 - np.arange(reach), at[:, None] + gram + np.arange(reach)):
        inside = (where >= low[:, None]) & (where < high[:, None])
        near = words.hashes[np.clip(where, 0, len(words.hashes) - 1)].view(np.int64) if len(words.hashes) else where
        sides.append(_list(np.where(inside, near, edge)))
    return sides[0], sides[1]


def _prints(words: Words, spans: list[int], gram: int, reach: int, edge: int, known: np.ndarray | None = None) -> pa.Array:
    """Fingerprints of each row as a list; ``known`` is the filter they must pass."""
    found = []
    for span in spans:
        size = min(gram, span)
        at = winnow(words, span, size)
        hashes = grams(words.hashes, at, at + size)
        if known is not None:
            bit = hashes & np.uint64(FILTER_BITS - 1)
            passed = (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
            at, hashes = at[passed], hashes[passed]
        before, after = _context(words, at, size, reach, edge)
        row = np.searchsorted(words.bounds, at, side="right") - 1
        found.append((row, pa.StructArray.from_arrays(
            [pa.array(np.full(len(at), span, np.int32)), pa.array(hashes.view(np.int64)), pa.array((at - words.bounds[row]).astype(np.int32)), before, after],
            ["span", "print", "at", "before", "after"])))
    rows = np.concatenate([r for r, _ in found])
    order = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(words.rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays([s for _, s in found]).take(pa.array(order)))


def _benchmark_prints(window: int, gram: int, reach: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1), ALNUM):
                for i, n in enumerate(np.diff(words.bounds)):
                    if n:
                        a, b = words.bounds[i], words.bounds[i + 1]
                        own = Words(0, words.data, words.offsets, words.starts[a:b], words.ends[a:b], words.hashes[a:b], np.array([0, n]))
                        yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first + i, 1), _prints(own, [min(int(n), window)], gram, reach, 1)], ["item", "prints"])
    return run


def _document_prints(spans: list[int], gram: int, reach: int, known):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for words in words_of(batch.column(1), ALNUM):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + words.rows)), batch.column(0).slice(words.first, words.rows), pa.array(np.diff(words.bounds)), _prints(words, spans, gram, reach, 2, known.value)],
                    ["row", "id", "n_words", "prints"])
                row += words.rows
    return run


def _run(mine: str, other: str):
    """How many words agree before the first difference of two lists."""
    same = F.array_position(F.zip_with(mine, other, lambda a, b: a == b), False)
    return F.when(same == 0, F.size(mine)).otherwise(same - 1).cast("int")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in passages of benchmark items.

    A passage is an occurrence of ``window`` consecutive words of an item, or
    of a whole item that has fewer.  Words are runs of ASCII letters and digits
    and non-ASCII characters, A-Z as lower case.  Returns one row per input
    row: ``id``, ``n_words``, ``n_hit`` (words inside any passage), ``items``
    (sorted distinct ids, as text, of the items found) and ``spans`` (start
    and end word of each passage, merged where they touch).

    Null and empty texts have no words and no hits, on either side; an item
    without an id counts for hits but is not listed.  Repeated documents are
    judged one by one, repeated items count once.

    The benchmark's fingerprints pass through a filter of fixed size, which
    every task holds; only document fingerprints that pass it are shuffled.
    """
    spark = docs.sparkSession
    reach = max(window - gram, gram - 1)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    items = keep(items.mapInArrow(_benchmark_prints(window, gram, reach), f"item string, prints array<{_PRINT}>")
                 .select("item", F.inline("prints")).distinct(), "benchmark-prints")
    spans = [r.span for r in items.select("span").distinct().collect()]
    bit = F.col("print").bitwiseAND(FILTER_BITS - 1)
    known = np.zeros(FILTER_BITS // 64, np.uint64)
    for r in items.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toLocalIterator():
        known[r.word] = np.int64(r.bits).view(np.uint64)

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _document_prints(sorted(spans) or [window], gram, reach, spark.sparkContext.broadcast(known)),
        f"row bigint, id {docs.schema[id_col].dataType.simpleString()}, n_words bigint, prints array<{_PRINT}>")
    found = keep(found, "document-prints")

    hits = found.select("row", F.inline("prints")).join(
        items.select("item", "span", "print", F.col("before").alias("item_before"), F.col("after").alias("item_after")), ["span", "print"])
    size = F.least("span", F.lit(gram))
    hits = hits.select("row", "item", "span", (F.col("at") - _run("before", "item_before")).alias("start"),
                       (F.col("at") + size + _run("after", "item_after")).alias("end")).where("end - start >= span")
    merged = F.aggregate(
        F.array_sort("spans"), F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"), F.collect_set(F.struct("start", "end")).alias("spans"))
    hits = hits.select("row", "items", merged.alias("spans"))
    return found.select("row", "id", "n_words").join(hits, "row", "left").select(
        "id", "n_words", F.coalesce(F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"), F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"))
