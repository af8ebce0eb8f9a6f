"""Reliability of votes, and quality of held-out texts without labels."""

import random

import numpy as np

from pingscope.llm.quality import HEURISTICS, estimate, pattern_of, quality, train


def test_expectation_maximisation_finds_unreliable_voters():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    right = np.array([0.95] * (len(HEURISTICS) - 1) + [0.5])
    ballots = np.where(rng.random((len(good), len(right))) < right, good[:, None], ~good[:, None]).astype(int)
    patterns, counts = np.unique(pattern_of(ballots), return_counts=True)
    posterior, tables = estimate(patterns, counts)
    assert ((posterior[pattern_of(ballots)] > 0.5) == good).mean() > 0.99
    assert tables[1, 0, 1] > 0.9 and abs(tables[1, -1, 1] - 0.5) < 0.05


def test_junk_is_told_from_prose(spark):
    # Prose and junk made up for the test.
    rng = random.Random(3)

    def text(i):
        words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(80)]
        return {0: " ".join([words[0]] * 80), 1: " ".join(w.upper() + "!!" for w in words), 2: " ".join(w + "#$%" for w in words)}.get(i % 12, " ".join(words) + ".")
    docs = spark.createDataFrame([(i, text(i), "v") for i in range(1200)], "doc_id long, text string, votes string")
    model = train(docs.where("doc_id < 900"))
    got = quality(docs.where("doc_id >= 900"), model).collect()
    assert sum((r.score >= 0.5) == (r.id % 12 > 2) for r in got) > 0.97 * len(got)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a\n" * 100_000), (3, "é")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality(odd, model).collect())
    assert quality(odd.limit(0), train(odd.limit(0))).count() == 0
