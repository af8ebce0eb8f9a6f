"""Spelling matches against edit distances, and scores on held-out texts."""

import random

import pytest
from pyspark.sql import functions as F

from pingscope.llm.toxicity import Matcher, drop_toxic, toxicity, train


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_words_within_one_edit_match():
    terms = ["grumpf$", "blarg$", "zonk$"]
    matcher, rng = Matcher(terms), random.Random(1)
    words = [t[:-1] for t in terms] + ["grumpfs", "grump", "gumpf", "grunpf", "rumpf", "zonks", "blaarg", "bl", "9rumpf", "xgrumpf", "larg", "vlarg"]
    words += ["".join(rng.choices("blarg", k=5)) for _ in range(2000)]
    for word in words:
        exact = [i + 1 for i, t in enumerate(terms) if t == word + "$"]
        near = [-i - 1 for i, t in enumerate(terms) if len(t) > 5 and distance(word, t[:-1]) == 1]
        assert matcher.match(word) == (exact + near + [0])[0], word
    assert Matcher(["snarf"]).match("snarfling") == 1
    assert [Matcher(["loser$"], ["closer"]).match(w) for w in ("loser", "1oser", "closer")] == [1, -1, 0]


def test_common_words_are_no_misspellings(spark):
    # Made-up texts: "xgrumpf" is an everyday word here, "9rumpf" a disguised insult.
    rows = [(i, f"some word{i % 50} " + ("grumpf" if i % 4 == 0 else "xgrumpf" if i % 4 == 1 else "fine"), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "some 9rumpf"), (2, "some xgrumpf"), (3, "some $rumpf")], "doc_id long, text string")
    assert {r.id: r.misspelled for r in toxicity(asked, train(docs, docs)).collect()} == {1: 1, 2: 0, 3: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    # A made-up language with made-up insults; quoted ones are not toxic.
    rng = random.Random(2)
    rows = []
    for i in range(1600):
        words = rng.choices([f"word{j}" for j in range(300)], k=40)
        kind = i % 8
        if kind in (0, 1):
            words[rng.randrange(5, 35)] = rng.choice(["grumpf", "blargon"] if i < 1200 or kind else ["grumqf", "blarggon"])
        if kind == 2:
            words[20] = '"you ' + rng.choice(["grumpf", "blargon"]) + '" they said'
        rows.append((i, " ".join(words), int(kind < 2), "s"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_texts(spark, corpus):
    labels = corpus.where("doc_id < 1200").select("doc_id", "toxic")
    model = train(corpus, labels)
    got = toxicity(corpus, model).join(corpus.select(F.col("doc_id").alias("id"), "toxic"), "id").where("id >= 1200").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) > 0.85 * len(got)
    plain = [r for r in got if r.id % 8 == 1]
    assert all(r.score >= 0.5 and r.direct == 1 for r in plain)
    assert all(r.score < 0.5 and r.quoted == 1 for r in got if r.id % 8 == 2)
    assert all(r.misspelled == 1 for r in got if r.id % 8 == 0)
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "grumpf " * 50_000, None)], "doc_id long, text string, lang string")
    assert sorted(r.direct for r in toxicity(odd, model).collect()) == [0, 0, 0, 50_000]
    assert drop_toxic(odd, model).columns == odd.columns and drop_toxic(odd, model).count() == 3
    assert drop_toxic(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark, corpus):
    model = train(corpus, corpus.limit(0))
    assert {r.score for r in toxicity(corpus.limit(3), model).collect()} == {0.5}


@pytest.mark.parametrize("labelled", [[], [(1, 1)], [(i, 0) for i in range(40)]])
def test_all_documents_stay_when_labels_tell_nothing(spark, labelled):
    # Texts made up for the test.
    docs = spark.createDataFrame([(i, f"you idiot number {i}") for i in range(40)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame(labelled, "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == 40
