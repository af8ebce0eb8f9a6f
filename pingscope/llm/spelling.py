"""Spelling variants: words of the corpus within one edit of a more frequent word.

Edit distances are read off a sorted word list.  Words that share a beginning
share the rows of their edit matrices down to its end, so the longest common
prefix of neighbours tells which rows to keep, and a whole range of the list is
skipped once its shared beginning is more than one edit away.  Rows are banded:
three cells around the diagonal, each 0, 1 or more.

No task sees the whole list.  Two words within one edit agree on all but one of
any number of parts that they are cut into, so lists are made of words that
agree outside of one part; a list that grows too long is cut into finer parts.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pingscope.llm.store import keep
from pingscope.llm.words import boundaries, span_hashes, text_slices

#: Words of one sorted list, at most, unless all its words agree on everything but a letter or two.
LIST_WORDS = 10_000
#: Letters, as the longest word has them, that a task scans at once.
SCAN_LETTERS = 1 << 18

_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: First byte of all characters from U+00C0 to U+00FF in UTF-8.
_LATIN = 0xC3


def _zero_bytes() -> np.ndarray:
    """Lookup tables of how 1, 2, 4, ... further bytes change a CRC-32, apart from what those bytes are."""
    values = (np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32))
    base = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    tables = [(values >> np.uint32(8)) ^ base[values & np.uint32(255)]]
    while len(tables) < 31:
        tables.append(_advance(tables[-1], tables[-1]))
    return np.stack(tables)


def _advance(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_TABLES = _zero_bytes()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts joined, from the CRC-32 of each and the bytes of the second."""
    first = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> bit & 1)
        first[longer] = _advance(_TABLES[bit], first[longer])
    return first ^ second


def _count_words(min_letters: int, typo_every: int):
    """Words and their counts, a slice of texts at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.string()).fill_null("").to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                latin = data == _LATIN
                inside = _LETTERS[data] | latin
                inside[1:] |= latin[:-1]
                starts, ends = boundaries(inside, offsets)
                letters = np.diff(np.concatenate([[0], np.cumsum(~latin)])[np.stack([starts, ends])], axis=0)[0]
                starts, ends, letters = (x[letters >= min_letters] for x in (starts, ends, letters))
                lower = _LOWER[data]
                _, at, code = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                words = [lower[a:b].tobytes() for a, b in zip(starts[at], ends[at])]
                row = np.searchsorted(offsets, starts, side="right") - 1
                before = np.array([zlib.crc32(f"{i}:".encode()) for i in ids[first:first + len(offsets) - 1]], np.uint32)
                crc = joined_crc(before[row], np.array([zlib.crc32(w) for w in words], np.uint32)[code], ends - starts)
                typo = crc % typo_every == 0 if typo_every else np.zeros(len(crc), bool)
                found = [w.decode() for w in words]
                for word, gone in zip(code[typo].tolist(), (crc[typo] % letters[typo]).tolist()):
                    found.append(found[word][:gone] + found[word][gone + 1:])
                counts = np.concatenate([np.bincount(code[~typo], minlength=len(words)), np.ones(int(typo.sum()), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(counts.astype(np.int64))], ["word", "n"])
    return run


def vocabulary(docs: DataFrame, min_letters: int = 5, min_count: int = 3, typo_every: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n) of all words of at least ``min_letters`` letters that occur ``min_count`` times.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case.
    With ``typo_every`` about one word in so many loses a letter, for measuring
    how variants are found: the CRC-32 of ``<id>:<word>`` tells which word of
    which document, and which letter.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(_count_words(min_letters, typo_every), "word string, n bigint").where((F.length("word") >= min_letters) & (F.col("n") > 0))
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _next_rows() -> np.ndarray:
    """Following row of each banded row, given which of three letters match; -1 once all cells exceed one edit.

    A row is a number of three digits to the base 3: the distances to the
    beginning that is one letter shorter, as long and one letter longer.
    """
    after = np.full((27, 8), -1, np.int8)
    for row in range(27):
        shorter, same, longer = row // 9, row // 3 % 3, row % 3
        for match in range(8):
            a = min(shorter + (not match & 1), same + 1, 2)
            b = min(same + (not match & 2), longer + 1, a + 1, 2)
            c = min(longer + (not match & 4), b + 1, 2)
            if min(a, b, c) < 2:
                after[row, match] = 9 * a + 3 * b + c
    return after.reshape(-1)


_NEXT = _next_rows()
_FIRST_ROW = 9 * 2 + 3 * 0 + 1


def near_words(letters: np.ndarray, lengths: np.ndarray, lists: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked word, other word of its list) that are one edit apart.

    ``letters`` has a row of code points for each word, filled up with zeros;
    ``lists`` numbers the lists, which follow each other, each sorted.  All
    words in ``asked`` scan their lists side by side, letter by letter.
    """
    n, width = letters.shape
    padded = np.zeros((n, width + 3), letters.dtype)
    padded[:, 1:width + 1] = letters
    same = (letters[1:] == letters[:-1]) & (np.arange(width) < np.minimum(lengths[1:], lengths[:-1])[:, None])
    prefix = np.concatenate([[-1], np.where(lists[1:] == lists[:-1], np.cumprod(same, axis=1, dtype=np.int8).sum(axis=1), -1)])
    low, high = np.searchsorted(lists, lists[asked]), np.searchsorted(lists, lists[asked], side="right")
    word, row = asked, np.full(len(asked), _FIRST_ROW, np.int8)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(width + 1):
        ended = np.flatnonzero(lengths[low] == depth)
        cell = lengths[word[ended]] - depth
        near = ended[(abs(cell) <= 1) & (row[ended] // 3 ** (1 - np.clip(cell, -1, 1)) % 3 == 1)]
        found.append((word[near], low[near]))
        low = low.copy()
        low[ended] += 1
        going = low < high
        word, low, high, row = word[going], low[going], high[going], row[going]
        if not len(word) or depth == width:
            break
        branch = np.flatnonzero(prefix == depth)  # words that part from the one before at this letter
        upto = np.cumsum(prefix == depth)
        ways = upto[high - 1] - upto[low] + 1
        parent = np.repeat(np.arange(len(word)), ways)
        way = np.arange(len(parent)) - np.repeat(np.cumsum(ways) - ways, ways)
        start = low[parent]
        later = np.flatnonzero(way)
        start[later] = branch[upto[start[later]] + way[later] - 1]
        stop = np.append(start[1:], 0)
        last = np.cumsum(ways) - 1
        stop[last] = high
        word, row = word[parent], row[parent].astype(np.int64)
        letter = letters[start, depth]
        match = sum((padded[word, depth + i] == letter).astype(np.int64) << i for i in range(3))
        row = _NEXT[row * 8 + match]
        going = row >= 0
        word, low, high, row = word[going], start[going], stop[going], row[going]
    return tuple(np.concatenate(x) for x in zip(*found))


def _scan(table: pa.Table) -> pa.RecordBatch:
    """For each word of some whole lists: near words that this list answers for, and the most frequent of them."""
    words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
    shorter, parts, part, key = (table.column(c).to_numpy() for c in ("letters", "parts", "part", "key"))
    lengths = np.array([len(w) for w in words])
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters = np.zeros((len(words), int(lengths.max())), np.uint16)
    letters[np.repeat(np.arange(len(words)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    new = np.ones(len(words), bool)
    new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (parts[1:] != parts[:-1]) | (shorter[1:] != shorter[:-1])
    a, b = near_words(letters, lengths, np.cumsum(new), np.flatnonzero(lengths == shorter))
    edit = np.minimum((letters[a] != letters[b]).argmax(axis=1), shorter[a] - 1)
    own = (edit >= part[a] * shorter[a] // parts[a]) & (edit < (part[a] + 1) * shorter[a] // parts[a]) & (lengths[b] >= shorter[a])
    a, b = a[own], b[own]
    longer = lengths[b] > shorter[a]
    a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else a
    at = pa.array(a[first])
    return pa.RecordBatch.from_arrays([table.column("word").combine_chunks().take(at), pa.array(np.diff(np.append(first, len(a)))), pa.array(n[b[first]]),
                                       table.column("word").combine_chunks().take(pa.array(b[first]))], ["word", "n_near", "form_n", "form"])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted lists as they come, several at once but never cutting one apart."""
    held: pa.Table | None = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        if held is None or not held.num_rows:
            continue
        key, letters = held.column("key").to_numpy(), held.column("letters").to_numpy()
        ends = np.flatnonzero((key[1:] != key[:-1]) | (letters[1:] != letters[:-1])) + 1
        if batch is None:
            ends = np.append(ends, len(key))
        at = 0
        while len(ends) and (batch is None or (ends[-1] - at) * letters[ends[-1] - 1] >= SCAN_LETTERS):
            fits = max(1, int(np.searchsorted((ends - at) * letters[ends - 1], SCAN_LETTERS)))
            yield _scan(held.slice(at, int(ends[fits - 1]) - at))
            at, ends = int(ends[fits - 1]), ends[fits:]
        held = held.slice(at)


def _deal(words: DataFrame) -> DataFrame:
    """``words`` (word, n, letters, parts, part) with ``key``: what the word is outside of that part.

    Words of ``letters`` and of one more letter meet.
    """
    begin = F.expr("part * letters div parts").cast("int")
    rest = (F.col("letters") - F.expr("(part + 1) * letters div parts")).cast("int")
    return words.withColumn("key", F.xxhash64("letters", "parts", "part", F.substr("word", F.lit(1), begin), F.substr("word", F.length("word") - rest + 1, rest)))


def _lists(words: DataFrame) -> DataFrame:
    """All words dealt into lists, those that would be too long into finer ones."""
    pairs = words.withColumn("letters", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    dealt = keep(_deal(pairs.withColumn("parts", F.lit(2)).withColumn("part", F.explode(F.array(F.lit(0), F.lit(1))))), "word-lists")
    done = []
    while True:
        long = dealt.groupBy("key").agg(F.count("*").alias("size"), F.max(F.col("parts") < F.col("letters")).alias("divisible"))
        long = keep(long.where(F.col("divisible") & (F.col("size") > LIST_WORDS)).select("key"), "long-lists")
        done.append(dealt.join(long, "key", "left_anti"))
        if long.isEmpty():
            break
        finer = dealt.join(long, "key", "left_semi").withColumn("parts", 2 * F.col("parts"))
        dealt = keep(_deal(finer.withColumn("part", F.explode(F.array(2 * F.col("part"), 2 * F.col("part") + 1)))), "word-lists")
    lists = done[0]
    for more in done[1:]:
        lists = lists.unionByName(more)
    return lists


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form: forms are replaced by their own forms until none has one."""
    tree = keep(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        above = tree.select(F.col("word").alias("root"), F.col("root").alias("above"))
        tree = keep(tree.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "forms")
        moved, tree = tree.where("moved"), tree.select("word", "root")
        if moved.isEmpty():
            return tree


def spelling_variants(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n): ``n_near``, ``form``, ``form_n`` and ``root``.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    character.  ``form`` is the most frequent of them (ties: the first in
    code-point order) if it is at least twice as frequent as the word, else
    null.  ``root`` is where following the forms ends; the word itself if it has none.

    Words must be distinct, not null, of at least five characters and below
    U+10000.  An empty table gives an empty result; words of any length are
    compared whole.
    """
    words = keep(words.select("word", "n"), "vocabulary")
    lists = _lists(words).repartition("key").sortWithinPartitions("letters", "key", "word")
    found = lists.select("word", "n", "letters", "parts", "part", "key").mapInArrow(_scan_lists, "word string, n_near bigint, form_n bigint, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    is_variant = -F.col("best.less") >= 2 * F.col("n")
    near = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_variant, F.col("best.form")).alias("form"), F.when(is_variant, -F.col("best.less")).alias("form_n")), "near-words")
    return near.join(_roots(near.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
