"""Benchmark passages against a search for every window in every text."""

import random
import re

from pingscope.llm.decontaminate import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_hits_equal_those_of_every_window(spark):
    # Items and documents made up for the test; a small vocabulary forces chance hits.
    rng = random.Random(5)
    vocabulary = ["a", "b", "été", "x1", "Zed"]
    items = [(i, " ".join(rng.choices(vocabulary, k=n))) for i, n in enumerate([1, 5, 7, 8, 9, 12, 13, 14, 20, 40, 40])]
    items += [(90, "Only, here! and-nowhere else"), (91, None), (92, ""), (93, "..."), (9, items[9][1])]
    docs = [(0, None), (1, ""), (2, "!!"), (3, "only here and nowhere else"), (4, "only here and nowhere"), (5, "x " * 5000 + items[10][1])]
    for i in range(6, 60):
        parts = [" ".join(rng.choices(["m", "n", "o", "p"], k=rng.randrange(20)))]
        for _ in range(rng.randrange(4)):
            w = words(rng.choice(items)[1])
            a = rng.randrange(len(w) + 1)
            parts += [" ".join(w[a:a + rng.choice([6, 12, 13, 30])]).upper(), rng.choice(["p", ",", "q q"])]
        docs.append((i, " ".join(parts)))
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: brute_force(t, items) for i, t in docs}
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = [("a", None, passage, 7), ("a", 3, passage, 7), ("a", 3, passage, 7), (None, 4, None, None)]
    docs = spark.createDataFrame(docs, "item string, doc_id long, text string, n_words int")
    items = spark.createDataFrame([(None, passage), (7, passage), (7, passage)], "item_id long, text string")
    got = contamination(docs, items).collect()
    assert sorted(((r.id, r.n_hit, r["items"]) for r in got), key=str) == [(3, 13, ["7"]), (3, 13, ["7"]), (4, 0, []), (None, 13, ["7"])]
    assert contamination(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in contamination(docs, items.limit(0)).collect()] == [0] * 4
