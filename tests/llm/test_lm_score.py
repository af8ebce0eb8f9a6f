"""Word statistics against plain counting, and the pair model on held-out texts."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingscope.llm import lm_score
from pingscope.llm.lm_score import PairFilter, score_texts

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_scores_equal_plain_counts(spark):
    # Texts made up for the test, in many small chunks.
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(["The", "the", "a", "É", "é", f"w{i}", "b\tc", "x\x00"], k=rng.randrange(80))), "s") for i in range(200)]
    docs += [(200, None, None), (201, "", "s"), (202, "the " * 30_000, "s"), (5, docs[5][1], "s"), (None, "a b", "s")]
    got = score_texts(spark.createDataFrame(docs, SCHEMA).repartition(3), F.col("doc_id") % 3 != 0, chunk_words=300).collect()
    count = collections.Counter(t for i, text, _ in docs if i is not None and i % 3 for t in tokens(text))
    total = sum(count.values())
    want = collections.Counter()
    for i, text, _ in docs:
        own = tokens(text)
        base = sum(math.log10((count[t] + 1) / (total + len(count) + 1)) for t in own)
        want[i, len(own), sum(count[t] > 0 for t in own), round(base, 6)] += 1
    assert collections.Counter((r.id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {total}
    assert all(r.score < 0 for r in got)


def test_pairs_help_on_unseen_texts(spark):
    # A made-up language in which each word is followed by one of two others.
    rng = random.Random(1)

    def text():
        word, out = rng.randrange(300), []
        for _ in range(80):
            out.append(f"w{word}")
            word = (word * 7 + rng.choice([1, 2])) % 300
        return " ".join(out)
    docs = spark.createDataFrame([(i, text(), "") for i in range(600)], SCHEMA)
    got = score_texts(docs, F.col("doc_id") < 500).where("id >= 500").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > 0.75 * got[1]


def rounded(count):
    """The count that is read back for a pair: exact up to 1, else a third above the power of two below it."""
    return count if count < 2 else 2 ** (count.bit_length() - 1) * 4 / 3


def test_filter_error_is_as_stated():
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, 1 << 63, 120_000).astype(np.uint64)
    counts = rng.zipf(2, 60_000)
    levels = lm_score.levels_of(counts)
    assert levels[counts == 1].max() == 1 and levels[counts == 5].tolist() == [3] * (counts == 5).sum()
    found = PairFilter(pairs[:60_000], levels).levels(pairs)
    assert (found[:60_000] >= levels).all()
    assert (found[:60_000] > levels).mean() < 0.01 and 0.003 < (found[60_000:] > 0).mean() < 0.01


def test_scores_equal_rounded_pair_counts(spark):
    # Texts made up for the test: frequent, rare and unseen pairs, in many small chunks.
    rng = random.Random(7)
    docs = [(i, " ".join(rng.choices([f"w{j}" for j in range(60)], [1 / (j + 1) for j in range(60)], k=rng.randrange(60))), "s") for i in range(300)]
    got = {r.id: r.score for r in score_texts(spark.createDataFrame(docs, SCHEMA).repartition(3), F.col("doc_id") % 3 != 0, chunk_words=300, entry_bits=2000).collect()}
    learned = [tokens(text) for i, text, _ in docs if i % 3]
    count = collections.Counter(t for own in learned for t in own)
    pairs = collections.Counter(p for own in learned for p in zip([None, *own], own))
    total, once = sum(count.values()), sum(n == 1 for n in count.values())
    unseen = (once + 1) / (total + 2)
    for i, text, _ in docs:
        want = 0
        for a, b in zip([None, *tokens(text)], tokens(text)):
            weight = lm_score.PAIR_WEIGHT * count[a] / (count[a] + lm_score.PAIR_HALF)
            single = count[b] / total * (1 - unseen) if count[b] else unseen
            want += math.log10((1 - weight) * single + weight * min(rounded(pairs[a, b]), count[a], count[b]) / max(count[a], 1))
        assert got[i] == pytest.approx(want)


def test_a_pair_seen_once_scores_above_an_unseen_one(spark):
    # Words made up for the test; "rare" occurs once, "often" twice, and all that follow them once.
    docs = [(1, "rare b", ""), (2, "often c", ""), (3, "often d", ""), (4, "x e", "")]
    asked = [(11, "rare b", ""), (12, "rare e", ""), (13, "often c", ""), (14, "often e", "")]
    got = {r.id: r.score for r in score_texts(spark.createDataFrame(docs + asked, SCHEMA), F.col("doc_id") < 10).collect()}
    assert got[11] > got[12] and got[13] > got[14]


@pytest.mark.parametrize("learn", [True, False])
def test_empty_tables_and_nothing_learned(spark, learn):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(learn)).count() == 0
    got = score_texts(spark.createDataFrame([(1, "a b", "")], SCHEMA), F.lit(learn)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens) == ((3, 3, 3) if learn else (3, 0, 0))
