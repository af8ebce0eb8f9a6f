"""Text quality from heuristics that vote, without hand-made labels.

Overlapping heuristics each call a text good, bad or neither.
Expectation-maximisation over how often every combination of votes occurs in
the whole corpus estimates how reliable each heuristic is, and with that the
probability that a text is good.  These probabilities are the labels that a
linear scorer on hashed features is trained with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pingscope.llm.words import ALNUM, Words, words_of

#: Texts that the scorer is trained on, at most; votes are counted on all.
SAMPLE_ROWS = 3_000
HASH_BITS = 14
#: Weight of a text's letter patterns against its votes; more lets the patterns of one repeated word outvote all heuristics.
GRAM_SCALE = 2.0

BAD, GOOD, NEITHER = 0, 1, 2
_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#$%&*+<=>@\\^_`{|}~"))
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_MARKS = np.isin(_BYTES, list(b".,;:!?)\"'"))
_STOPS = np.isin(_BYTES, list(b".!?:;\"')"))

# Each heuristic: what it measures, and up to (or from) which value a text is good or bad.
HEURISTICS = (
    ("distinct_words", "above", 0.45, 0.3),
    ("repeated_words", "below", 0.05, 0.15),
    ("upper_case", "below", 0.2, 0.5),
    ("symbols", "below", 0.01, 0.04),
    ("exclamations", "below", 0.01, 0.05),
    ("ended_lines", "above", 0.5, 0.1),
    ("plain_endings", "above", 0.9, 0.7),
    ("letters", "above", 0.85, 0.75),
    ("word_length", "below", 12.0, 20.0),
    ("words", "above", 30.0, 4.0),
)


def _plain(words: Words) -> np.ndarray:
    """Words that end in a letter or digit, followed by one mark at most."""
    end = words.data[words.ends - 1]
    before = words.data[np.maximum(words.ends - 2, 0)]
    return ALNUM[end] | (_MARKS[end] & ALNUM[before] & (words.ends - words.starts > 1))


def measures(words: Words) -> np.ndarray:
    """The value of each heuristic for each row."""
    def per_row(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[words.offsets])

    data, n = words.data, np.diff(words.bounds)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])], float)
    row = words.row_of_word()
    again = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    size = np.maximum(per_row(np.ones(len(data), np.int64)), 1)
    newline = data == 0x0A
    stops = np.zeros(len(data), bool)
    stops[:-1] = _STOPS[data[:-1]] & newline[1:]
    last = words.offsets[1:][np.diff(words.offsets) > 0] - 1
    stops[last] = _STOPS[data[last]]
    many = np.maximum(n, 1)
    return np.column_stack([
        distinct / np.minimum(many, 200 + many / 4),  # long texts repeat their words
        np.bincount(row[1:][again], minlength=words.rows) / many,
        per_row(_UPPER[data]) / np.maximum(per_row(_LETTER[data]), 1),
        per_row(_SYMBOLS[data]) / size,
        per_row(data == ord("!")) / size,
        per_row(stops) / (per_row(newline) + 1),
        np.bincount(row[_plain(words)], minlength=words.rows) / many,
        per_row(_LETTER[data] | (data >= 0x80)) / np.maximum(np.bincount(row, words.ends - words.starts, minlength=words.rows), 1),
        np.bincount(row, words.ends - words.starts, minlength=words.rows) / many,
        n,
    ])


def votes(values: np.ndarray) -> np.ndarray:
    """GOOD, BAD or NEITHER for each row and heuristic."""
    out = np.full(values.shape, NEITHER)
    for i, (_, side, good, bad) in enumerate(HEURISTICS):
        sign = 1 if side == "above" else -1
        out[sign * values[:, i] >= sign * good, i] = GOOD
        out[sign * values[:, i] <= sign * bad, i] = BAD
    return out


def pattern_of(ballots: np.ndarray) -> np.ndarray:
    """One number for each combination of votes."""
    return ballots @ 3 ** np.arange(ballots.shape[1])


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns, for every possible pattern, the probability that a text with
    these votes is good, and P(vote | bad or good text) of every heuristic.
    Votes are taken as independent for texts of equal quality; the first
    guess is the share of good votes.
    """
    every = np.arange(3 ** len(HEURISTICS))[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    ballots, counts = every[patterns], counts.astype(float)
    good = ((ballots == GOOD).sum(axis=1) + 0.5) / ((ballots != NEITHER).sum(axis=1) + 1)
    good = np.where((ballots == BAD).any(axis=1), np.minimum(good, 0.3), good)
    index = np.arange(len(HEURISTICS))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * counts, good * counts])
        tables = np.stack([[np.bincount(ballots[:, i], w, minlength=3) + 0.5 for i in index] for w in weight])
        tables /= tables.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)

        def posterior(of: np.ndarray) -> np.ndarray:
            log = np.log(prior)[:, None] + np.log(tables[:, index, of]).sum(axis=2)
            return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        good = posterior(ballots)
    return posterior(every), tables


@dataclass
class QualityModel:
    """Probability by vote pattern, reliability of the heuristics, and the scorer's weights."""

    good: np.ndarray
    tables: np.ndarray
    weights: np.ndarray


def _codes(data: np.ndarray) -> np.ndarray:
    """Hash of the three bytes from each position on."""
    x = data.astype(np.uint32)
    return (((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)).astype(np.int64) if len(x) > 2 else np.zeros(0, np.int64)


def _vote_codes(ballots: np.ndarray) -> np.ndarray:
    """Features after the hashed ones: one for each heuristic and vote."""
    return (1 << HASH_BITS) + 3 * np.arange(ballots.shape[1]) + ballots


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    return words.offsets[:-1], np.maximum(words.offsets[:-1], words.offsets[1:] - 2)


def fit(codes: np.ndarray, values: np.ndarray, bounds: np.ndarray, target: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Logistic regression with soft targets on sparse rows, by adaptive gradient steps."""
    size = (1 << HASH_BITS) + 3 * len(HEURISTICS)
    row = np.repeat(np.arange(len(target)), np.diff(bounds))
    w, seen = np.zeros(size), np.full(size, 1e-8)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[codes] * values, minlength=len(target)), -30, 30)))
        slope = np.bincount(codes, values * (p - target)[row], minlength=size) / max(len(target), 1) + 1e-5 * w
        seen += slope ** 2
        w -= 0.3 * slope / np.sqrt(seen)
    return w


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in words_of(batch.column(0)):
            patterns, counts = np.unique(pattern_of(votes(measures(words))), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], ["pattern", "n"])


def _featurise(good: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0)):
                codes, ballots = _codes(words.data), votes(measures(words))
                extra, target = _vote_codes(ballots), good[pattern_of(ballots)]
                found = []
                for i, (a, b) in enumerate(zip(*_grams(words))):
                    own, counts = np.unique(codes[a:b], return_counts=True)
                    found.append((np.concatenate([own, extra[i]]), np.concatenate([GRAM_SCALE * counts / max(b - a, 1), np.ones(extra.shape[1])])))
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found]), pa.array([v for _, v in found]), pa.array(target)], ["codes", "values", "target"])
    return run


def train(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Weigh the heuristics by their votes on all texts, then fit the scorer on a
    sample of at most ``sample_rows``, chosen by a hash of the id."""
    texts = docs.select(F.col(text_col).alias("text"))
    tally = texts.mapInArrow(_vote, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    good, tables = estimate(np.array([r.pattern for r in tally], np.int64), np.array([r.n for r in tally], np.int64))
    chosen = docs.select(F.col(id_col).alias("id")).na.drop().distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("text")
    rows = sample.mapInArrow(_featurise(good), "codes array<bigint>, values array<double>, target double").toArrow().combine_chunks()
    codes, values = (rows.column(c).combine_chunks() for c in ("codes", "values"))
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype(np.int64)
    return QualityModel(good, tables, fit(codes.flatten().to_numpy(), values.flatten().to_numpy(), bounds, rows.column("target").to_numpy()))


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                sums = np.concatenate([[0.0], np.cumsum(model.weights[_codes(words.data)]), [0.0, 0.0]])
                a, b = _grams(words)
                ballots = votes(measures(words))
                linear = GRAM_SCALE * (sums[b] - sums[a]) / np.maximum(b - a, 1) + model.weights[_vote_codes(ballots)].sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, words.rows), pa.array(1 / (1 + np.exp(-np.clip(linear, -30, 30)))),
                     pa.array(["".join("-+."[v] for v in ballot) for ballot in ballots]), pa.array(model.good[pattern_of(ballots)])],
                    ["id", "score", "votes", "vote_score"])
    return run


def quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``score`` (0 to 1, higher is better),
    ``votes`` (``+``, ``-`` or ``.`` of each heuristic) and ``vote_score``, the
    probability from the votes alone.

    Null and empty texts are scored as texts without words.  Repeated rows
    and rows without an id are scored like all others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model), f"id {docs.schema[id_col].dataType.simpleString()}, score double, votes string, vote_score double")
