"""Toxicity from a learned lexicon, matched with one spelling error allowed.

Labelled texts teach which words and word beginnings mark toxic texts.  These
terms form a trie; its intersection with a Levenshtein automaton accepts every
word within one edit of a term, unless clean texts commonly use that word
("closer" is no misspelled "loser").  Each match is weighed by its term and by the
words around it, which tell a quotation from abuse, and a logistic regression
turns the sums into a score.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pingscope.llm.store import keep
from pingscope.llm.words import ALNUM, Words, words_of

log = logging.getLogger(__name__)

#: Labelled rows that the lexicon and the weights are learned from, at most.
SAMPLE_ROWS = 20_000
#: Letters of the word beginnings that may be terms.
BEGINNINGS = range(3, 10)
#: Evidence (log likelihood ratio) that a term needs.
EVIDENCE = 25.0
#: Shortest term that may be misspelled, and words around a match that count as its context.
FUZZY_LETTERS, CONTEXT = 5, 8
#: Clean texts that make a word a common one, which is no misspelling.
COMMON_TEXTS = 3
FEATURES = ("direct", "density", "misspelled", "quoted")

_END = "$"
_WORDS_REMEMBERED = 300_000


class Matcher:
    """Finds the term that a word spells, or nearly spells.

    States are sets of (trie node, edits so far); transitions are worked out
    when first needed.  A term that ends in ``$`` fits whole words, any other
    fits words that start with it.  Words in ``common`` misspell nothing.
    """

    def __init__(self, terms: list[str], common: Iterable[str] = ()):
        self.terms, self.common = terms, frozenset(common)
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.term_at[node] = number
        start = frozenset({(0, 0)})
        self.states, self.numbers = [start], {start: 0}
        self.next: list[dict[str, int]] = [{}]
        self.accepts = [0]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.states[state]:
            below = self.children[node]
            if letter in below:
                reached.add((below[letter], edits))
            if not edits:
                if letter != _END:
                    reached.add((node, 1))
                for other, child in below.items():
                    if other != _END:
                        if letter != _END:
                            reached.add((child, 1))
                        if letter in self.children[child]:
                            reached.add((self.children[child][letter], 1))
        reached = frozenset(reached)
        if reached not in self.numbers:
            exact = [self.term_at[n] for n, e in reached if not e and n in self.term_at]
            near = [self.term_at[n] for n, e in reached if e and n in self.term_at and len(self.terms[self.term_at[n]].rstrip(_END)) >= FUZZY_LETTERS]
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.next.append({})
            self.accepts.append(min(exact) + 1 if exact else -min(near) - 1 if near else 0)
        self.next[state][letter] = self.numbers[reached]
        return self.numbers[reached]

    def match(self, word: str) -> int:
        """Number of the term plus one, negative if misspelled, 0 for none."""
        state, found = 0, 0
        for letter in word + _END:
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if self.accepts[state] > 0:
                return self.accepts[state]
            found = found or self.accepts[state]
            if not self.states[state]:
                break
        return 0 if word in self.common else found


@dataclass
class ToxicityModel:
    """Terms with their weights, common words that resemble them, and the regression over :data:`FEATURES`."""

    terms: list[str]
    weights: list[float]
    coefficients: list[float] = field(default_factory=lambda: [0.0] * (len(FEATURES) + 1))
    common: list[str] = field(default_factory=list)


_matchers: dict[tuple[tuple[str, ...], ...], tuple[Matcher, dict[int, int]]] = {}


def _terms_of(words: Words, matcher: Matcher, seen: dict[int, int]) -> np.ndarray:
    """:meth:`Matcher.match` of every word; each spelling is looked up once."""
    distinct, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
    if len(seen) > _WORDS_REMEMBERED:
        seen.clear()
    found = [seen.get(h) for h in distinct.tolist()]
    for i, term in enumerate(found):
        if term is None:
            found[i] = seen[int(distinct[i])] = matcher.match(words.text(at[i]).decode("utf-8", "replace").lower())
    return np.array(found, np.int64)[back] if found else np.zeros(0, np.int64)


def _is_quoted(words: Words, at: int, row: int) -> bool:
    """Whether quotation marks open before the word and close after it, within its context."""
    first, last = words.bounds[row], words.bounds[row + 1] - 1
    begin = words.starts[at - CONTEXT] if at - CONTEXT > first else words.offsets[row]
    end = words.ends[at + CONTEXT] if at + CONTEXT < last else words.offsets[row + 1]
    before, after = (words.data[a:b].tobytes().decode("utf-8", "replace") for a, b in ((begin, words.starts[at]), (words.ends[at], end)))
    opened = before.count('"') % 2 == 1 or max(map(before.rfind, "“«„")) > max(map(before.rfind, "”»"))
    return opened and any(mark in after for mark in '"”“»')


def features(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(:data:`FEATURES` of each row, counts of direct, misspelled and quoted terms)."""
    key = tuple(model.terms), tuple(model.common)
    if key not in _matchers:  # a worker process remembers the words of one model
        _matchers.clear()
        _matchers[key] = Matcher(model.terms, model.common), {}
    matcher, seen = _matchers[key]
    for words in words_of(texts, ALNUM):
        terms = _terms_of(words, matcher, seen)
        sums, counts = np.zeros((words.rows, 3)), np.zeros((words.rows, 3), np.int64)
        hits = np.flatnonzero(terms)
        for at, row in zip(hits.tolist(), (np.searchsorted(words.bounds, hits, side="right") - 1).tolist()):
            kind = 2 if _is_quoted(words, at, row) else int(terms[at] < 0)
            sums[row, kind] += model.weights[abs(int(terms[at])) - 1]
            counts[row, kind] += 1
        density = np.minimum(5, 100 * sums[:, 0] / np.maximum(np.diff(words.bounds), 20))
        yield np.column_stack([np.log1p(sums[:, 0]), density, np.log1p(sums[:, 1]), np.log1p(sums[:, 2])]), counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each word and word beginning."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for words in words_of(batch.column(0), ALNUM):
            for row in range(words.rows):
                a, b = words.bounds[row], words.bounds[row + 1]
                own = {words.text(i).decode("utf-8", "replace").lower() for i in a + np.unique(words.hashes[a:b], return_index=True)[1]}
                (toxic if labels[words.first + row] else clean).update({w[:n] for w in own for n in BEGINNINGS if n <= len(w)} | {w + _END for w in own})
    terms = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([clean[t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def choose_terms(counted: list[tuple[str, int, int]], toxic: int, clean: int) -> tuple[list[str], list[float]]:
    """Terms with the strongest evidence, none of which starts another."""
    def evidence(a: int, b: int) -> float:
        def part(x: int, n: int, p: float) -> float:
            return (x * math.log(x / n / p) if x else 0) + ((n - x) * math.log((n - x) / n / (1 - p)) if n > x else 0)
        p = (a + b) / (toxic + clean)
        return 2 * (part(a, toxic, p) + part(b, clean, p)) if 0 < p < 1 else 0.0

    terms, weights, chosen, taken = [], [], set(), set()
    for term, a, b in sorted(counted, key=lambda t: (-round(evidence(t[1], t[2]), 6), -len(t[0]), t[0])):
        begins = {term[:n] for n in range(1, len(term) + 1)}
        if evidence(a, b) < EVIDENCE:
            break
        if term not in taken and not begins & chosen:
            terms.append(term)
            chosen.add(term)
            taken |= begins
            weights.append(math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1)))
    return terms, weights


def _resembling(terms: list[str]):
    """Words (with their end marks) that would count as misspelled terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            yield batch.filter(pa.array([matcher.match(w.removesuffix(_END)) < 0 for w in batch.column(0).to_pylist()], pa.bool_()))
    return run


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients (intercept first) of a logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
        w -= step
        if abs(step).max() < 1e-6:
            break
    return w


def _features_of(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for values, _ in features(batch.column(0), model):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(values)), *(pa.array(v) for v in values.T)], ["label", *FEATURES])
                first += len(values)
    return run


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled rows, chosen by a hash of their id.

    One half teaches the terms, the other the weights.  Rows without id, label
    or text teach nothing; without labelled rows of both kinds all scores are 0.5.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).na.drop()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).na.drop().join(F.broadcast(chosen), "id")
    sample = keep(sample.select("text", "label", F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).alias("half")), "labelled-texts")
    first = sample.where("half = 0").select("text", "label")
    totals = {r.label: r["count"] for r in first.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counted = first.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = keep(counted, "term-counts")
    lift = F.col("toxic") * (clean + 1) > 3 * (F.col("clean") + 1) * (toxic + 1)
    telling = counted.where(lift & (F.col("toxic") >= 3)).collect()  # words of the labelled sample, which is bounded
    model = ToxicityModel(*choose_terms([tuple(r) for r in telling], toxic, clean)) if toxic and clean else ToxicityModel([], [])
    common = counted.where(F.col("term").endswith(_END) & (F.col("clean") >= COMMON_TEXTS) & ~lift).select("term")
    model.common = sorted(r.term.removesuffix(_END) for r in common.mapInArrow(_resembling(model.terms), "term string").collect())
    rows = sample.where("half = 1").select("text", "label").mapInArrow(_features_of(model), "label int, " + ", ".join(f"{f} double" for f in FEATURES)).collect()
    if len({r.label for r in rows}) == 2:
        values = np.array([tuple(r) for r in rows], float)
        model.coefficients = fit_logistic(values[:, 1:], values[:, 0]).tolist()
    return model


def scores(values: np.ndarray, model: ToxicityModel) -> np.ndarray:
    """Probability of the label for rows of :data:`FEATURES`."""
    return 1 / (1 + np.exp(-np.clip(model.coefficients[0] + values @ model.coefficients[1:], -30, 30)))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for values, counts in features(batch.column(1), model):
                score = scores(values, model)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(values)), pa.array(score), *(pa.array(c) for c in counts.T)],
                                                 ["id", "score", "direct", "misspelled", "quoted"])
                first += len(values)
    return run


def toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``score`` (0 to 1, higher is more toxic) and
    how many terms it holds as they are, misspelled and inside quotations.

    Null and empty texts hold none and get the score of a text without terms.
    Repeated rows and rows without an id are scored like all others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_score(model), f"id {docs.schema[id_col].dataType.simpleString()}, score double, direct bigint, misspelled bigint, quoted bigint")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``limit``.

    A model that had nothing to learn from tells no texts apart: all rows stay, with a warning.
    """
    if not any(model.coefficients):
        log.warning("no labelled texts of both kinds to learn toxicity from: all documents stay")
        return docs
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = np.concatenate([scores(values, model) for values, _ in features(batch.column(at), model)])
                yield batch.filter(pa.array(score < limit))
    return docs.mapInArrow(run, docs.schema)
