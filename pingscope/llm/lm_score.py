"""Log probabilities of texts under an n-gram model of the corpus.

Counts of word pairs live in a log-frequency Bloom filter: a pair whose count
has n binary digits is entered n times, once for each level, and its count is
read back, rounded, by asking for level after level until one is missing.  The
filter grows with the number of distinct pairs, which keeps its error the same
at any size of the corpus.  It is cut into slices by hash, and each slice lies
with one worker, which answers for its pairs; no worker holds the whole filter.
Counts of single words are exact.

Texts are handled in chunks of some million words.  A chunk knows each distinct
word and pair once, so what is shuffled are distinct words and pairs by chunk,
packed into arrays and dealt out by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from pingscope.llm.store import keep
from pingscope.llm.words import mix, words_of

#: Words of a chunk.
CHUNK_WORDS = 1 << 20
#: Bits of the filter for each entry, and bits that an entry sets: a level that was never entered is found in 0.7 % of cases.
ENTRY_BITS, PROBES = 12, 4
#: Most weight that pair counts get, and the word count at which they get half of it.
PAIR_WEIGHT, PAIR_HALF = 0.6, 10

_U = np.uint64
#: Stands for the end of a text, which is a token and the context of the first word.
_END = 0x656E64
#: Tells the levels of a pair apart.
_STRIDE = 0x9E3779B97F4A7C15


def _pack(values: np.ndarray) -> bytes:
    """First bytes of all values, then all second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).reshape(-1)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of words and ends, bounds by row) slice by slice."""
    for words in words_of(texts):
        bounds = words.bounds + np.arange(words.rows + 1)
        hashes = np.full(bounds[-1], _END, _U)
        hashes[np.arange(len(words.hashes)) + words.row_of_word()] = words.hashes
        yield words.first, hashes, bounds


def _chunks(batches: Iterator[pa.RecordBatch], chunk_words: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, whether each row is learned from, tokens, bounds) of each chunk."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for first, hashes, bounds in _tokens(batch.column(1)):
            rows = len(bounds) - 1
            held.append((batch.column(0).slice(first, rows), batch.column(2).slice(first, rows).to_numpy(zero_copy_only=False).astype(bool), hashes, np.diff(bounds)))
            size += len(hashes)
            if size >= chunk_words:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    ids, learned, hashes, sizes = zip(*held)
    return pa.concat_arrays(ids), np.concatenate(learned), np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _encode(chunk_words: int):
    """Each chunk as one row: its distinct words with their counts, and its texts as codes of these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for ids, learned, hashes, bounds in _chunks(batches, chunk_words):
            words, codes = np.unique(hashes, return_inverse=True)
            counts = np.bincount(codes[np.repeat(learned, np.diff(bounds))], minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([_pack(x)], pa.binary()) for x in (learned, bounds.astype(np.int64), codes.astype(np.uint32), words, counts.astype(np.int64)))],
                ["chunk", "ids", "learned", "bounds", "codes", "words", "counts"])
            chunk += 1
    return run


def _dealt(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Parts that sorted hashes fall into by their first ``bits`` bits, and their bounds."""
    part = (hashes >> _U(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    return part[starts], np.append(starts, len(part))


def _pairs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each token with the one before it, and their codes; the end precedes the first."""
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[bounds[:-1]] = _END
    return np.unique(mix(before * _U(3) + hashes), return_inverse=True)


def _deal(bits: int):
    """Counts of each chunk's distinct words, in parts from 0, and pairs, in as many parts after these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = batch.column(0)[row].as_py()
                learned, bounds, codes, words, counts = (_unpack(batch.column(i)[row].as_buffer(), t) for i, t in enumerate((bool, np.int64, np.uint32, _U, np.int64), 1))
                pairs, pair_codes = _pairs(words[codes], bounds)
                pair_counts = np.bincount(pair_codes[np.repeat(learned, np.diff(bounds))], minlength=len(pairs))
                for first, hashes, own in ((0, words, counts), (1 << bits, pairs, pair_counts.astype(np.int64))):
                    parts, cuts = _dealt(hashes, bits)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first + parts), pa.array(np.full(len(parts), chunk)), *(pa.array([_pack(x[i:j]) for i, j in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (hashes, own))], ["part", "chunk", "hashes", "counts"])
    return run


def _together(table: pa.Table, name: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    parts = [_unpack(x, dtype) for x in table.column(name).to_pylist()]
    return np.concatenate(parts), np.cumsum([len(p) for p in parts])[:-1]


def levels_of(counts: np.ndarray) -> np.ndarray:
    """Level of each count: its number of binary digits."""
    return np.frexp(counts)[1] * (counts > 0)


def typical_counts(levels: np.ndarray) -> np.ndarray:
    """Count that stands for a level: 0, 1, and above these a third more than the level's smallest."""
    return np.where(levels < 2, levels, 2.0 ** (levels - 1) * 4 / 3)


class PairFilter:
    """A slice of the Bloom filter, which holds these pairs (hashes) with their levels."""

    def __init__(self, pairs: np.ndarray, levels: np.ndarray, entry_bits: int = ENTRY_BITS):
        self.size = max(8, entry_bits * int(levels.sum()))
        filled = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            filled[self._places(pairs[levels >= level], level)] = True
        self.bits = np.packbits(filled, bitorder="little")

    def _places(self, pairs: np.ndarray, level: int) -> np.ndarray:
        """Bits that stand for a level of each pair, a row for each probe."""
        first = mix(pairs + _U(level * _STRIDE % (1 << 64)))
        step = mix(first) | _U(1)
        return np.stack([((first + _U(i) * step) % _U(self.size)).astype(np.int64) for i in range(PROBES)])

    def levels(self, pairs: np.ndarray) -> np.ndarray:
        """Highest level up to which all are found, for each pair."""
        found, going, level = np.zeros(len(pairs), np.uint8), np.arange(len(pairs)), 0
        while len(going):
            level += 1
            at = self._places(pairs[going], level)
            going = going[(self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)]
            found[going] = level
        return found


def _sum_counts(bits: int, entry_bits: int):
    """Corpus counts of a part's words, or levels of its pairs, for each chunk that asked; sums over the part on the first row."""
    def run(table: pa.Table) -> pa.Table:
        hashes, cuts = _together(table, "hashes", _U)
        distinct, code = np.unique(hashes, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, code, _together(table, "counts", np.int64)[0])
        answers = total
        if table.column("part")[0].as_py() >= 1 << bits:
            seen = total > 0
            answers = PairFilter(distinct[seen], levels_of(total[seen]), entry_bits).levels(distinct)
        first = np.arange(table.num_rows) == 0
        return pa.table({"part": table.column("part"), "chunk": table.column("chunk"), "totals": pa.array([_pack(x) for x in np.split(answers[code], cuts)], pa.binary()),
                         "tokens": first * total.sum(), "distinct": first * (total > 0).sum(), "once": first * (total == 1).sum()})
    return run


def _score(bits: int, tokens: int, distinct: int, once: int):
    """Base and model scores of a chunk's texts."""
    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        bounds, codes, words = (_unpack(chunk.column(c)[0].as_buffer(), t) for c, t in (("bounds", np.int64), ("codes", np.uint32), ("words", _U)))
        found = found.sort_by("part")
        of_words = int((found.column("part").to_numpy() < 1 << bits).sum())
        count = _together(found.slice(0, of_words), "totals", np.int64)[0][codes]
        levels = _together(found.slice(of_words), "totals", np.uint8)[0][_pairs(words[codes], bounds)[1]]

        def per_row(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, bounds[:-1])
        base = np.log10((count + 1) / (tokens + distinct + 1))
        unseen = (once + 1) / (tokens + 2)
        single = np.where(count > 0, count / max(tokens, 1) * (1 - unseen), unseen)
        before = np.empty_like(count)
        before[1:] = count[:-1]
        before[bounds[:-1]] = count[bounds[1:] - 1]  # every text ends with the end token
        share = np.minimum(typical_counts(levels), np.minimum(before, count)) / np.maximum(before, 1)
        weight = PAIR_WEIGHT * before / (before + PAIR_HALF)
        score = np.log10((1 - weight) * single + weight * share)
        return pa.table({"id": chunk.column("ids").combine_chunks().flatten(), "n_tokens": np.diff(bounds), "n_known": per_row((count > 0).astype(np.int64)), "base_score": per_row(base), "score": per_row(score)})
    return run


def score_texts(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                chunk_words: int = CHUNK_WORDS, entry_bits: int = ENTRY_BITS) -> DataFrame:
    """Score all texts with a model of those for which ``learn_from`` is true.

    Returns one row per input row: ``id``, ``n_tokens`` (words between ASCII
    white space, A-Z as lower case, and one end), ``n_known`` (tokens that
    occur in the texts learned from), ``train_tokens``, ``base_score`` (log10
    probability with add-one word counts) and ``score`` (with pairs).

    In the model an unknown word has the probability that words seen once have
    together; a known word mixes its own frequency with its frequency after
    the word before it, which counts for more the more often that word occurs.
    Frequencies of pairs are rounded to powers of two, see :func:`typical_counts`.

    Null and empty texts are a single end.  Repeated rows count and are scored
    each, also those without an id.  With nothing to learn from all is unknown.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    chunks = keep(rows.mapInArrow(_encode(chunk_words), f"chunk bigint, ids array<{id_type}>, learned binary, bounds binary, codes binary, words binary, counts binary"), "chunks")
    bits = max(1, chunks.count().bit_length())  # parts as large as chunks

    dealt = chunks.drop("ids").mapInArrow(_deal(bits), "part bigint, chunk bigint, hashes binary, counts binary")
    counts = keep(dealt.groupBy("part").applyInArrow(_sum_counts(bits, entry_bits), "part bigint, chunk bigint, totals binary, tokens bigint, distinct bigint, once bigint"), "counts")
    words = counts.where(F.col("part") < 1 << bits)
    tokens, distinct, once = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first())

    scored = chunks.select("chunk", "ids", "bounds", "codes", "words").groupBy("chunk").cogroup(counts.select("chunk", "part", "totals").groupBy("chunk")).applyInArrow(
        _score(bits, tokens, distinct, once), f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(tokens).cast("bigint"))
