"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pingscope.llm import near_dedup
from pingscope.llm.near_dedup import linked_sets, near_duplicates, signatures

WORDS = [f"w{i}" for i in range(400)]


def shingle_set(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(docs, k, percent=80):
    sets = {i: shingle_set(t, k) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.mark.parametrize("k", [4, 5])
def test_groups_equal_those_of_all_pairs(spark, k):
    # Texts made up for the test: copies, near copies, short and odd ones.
    rng = random.Random(k)
    docs = [(0, None), (1, ""), (2, "  \t\n"), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "É è"), (7, "é è")]
    for base in range(6):
        words = rng.choices(WORDS, k=rng.choice([8, 60, 150]))
        docs += [(100 * (base + 1) + i, " ".join(edited(rng, words, rng.randrange(12)))) for i in range(25)]
        docs += [(100 * (base + 1) + 50 + i, " ".join(words).upper()) for i in range(3)]
    docs += [(5000 + i, " ".join(rng.choices(WORDS, k=50))) for i in range(30)]
    rng.shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), k=k).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute_force(docs, k)
    assert len(got) == len(docs)


def test_blocks_of_a_large_cluster_are_joined(spark, monkeypatch):
    monkeypatch.setattr("pingscope.llm.near_dedup.BLOCK_DOCS", 7)
    rng = random.Random(3)
    words = rng.choices(WORDS, k=100)
    docs = [(i, " ".join(edited(rng, words, i % 6))) for i in range(60)]
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), k=4).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute_force(docs, 4)


def test_texts_are_copied_in_proportion_to_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 16)
    copies, compare = [], near_dedup.compare_blocks
    monkeypatch.setattr(near_dedup, "compare_blocks", lambda met, *rest: copies.append(met.count()) or compare(met, *rest))
    words = random.Random(5).choices(WORDS, k=200)
    for n in (100, 400):
        # Near copies of one text and, among them, a few texts that are only somewhat alike.
        rng = random.Random(n)
        docs = [(i, " ".join(edited(rng, words, 12 if i % 100 == 7 else 2))) for i in range(n)]
        copies.clear()
        got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), k=4).collect()
        assert {r.id: (r.n_shingles, r.component) for r in got} == brute_force(docs, 4)
        assert n < sum(copies) < 4 * n


def test_odd_rows(spark):
    schema = "component string, doc_id long, text string, n_shingles int"
    rows = [("x", 4, "a b c d e f", 1), ("x", 4, "a b c d e f", 1), (None, None, "a b c d e f", None), ("y", 2, "A b c d e f", 2),
            (None, None, None, None)]
    got = near_duplicates(spark.createDataFrame(rows, schema), k=4).collect()
    assert sorted(((r.id, r.component) for r in got), key=str) == [(2, 2), (4, 2), (4, 2), (None, 2), (None, None)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [pool[:1000], pool[200:1200], pool[2000:2010], pool[2001:2011]]
    got = signatures(np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets]), 252)
    assert abs((got[0] == got[1]).mean() - 800 / 1200) < 0.1
    assert abs((got[2] == got[3]).mean() - 9 / 11) < 0.1
    assert (got[0] == got[2]).mean() < 0.05


def test_links_at_the_threshold():
    a = np.arange(9)
    sets = [a, a[:-1], np.arange(100, 105), np.arange(100, 104), np.arange(101, 106)]
    got = linked_sets(np.concatenate(sets).astype(np.uint64), np.cumsum([0] + [len(s) for s in sets]), 80)
    assert list(got) == [0, 0, 2, 2, 4]
