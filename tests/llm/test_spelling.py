"""Spelling variants against a comparison of all word pairs."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pingscope.llm import spelling


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_vocabulary(docs, typo_every):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if typo_every and h % typo_every == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += len(word) >= 5
    return {w: n for w, n in counts.items() if n >= 3}


def brute_variants(words):
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b is not None and words[b] >= 2 * words[a] else None for a, b in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])
    return {a: (words[a], len(near[a]), form[a], words.get(form[a]), root(a)) for a in words}


def variants(spark, words):
    df = spark.createDataFrame(list(words.items()), "word string, n bigint")
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(df).collect()}


@pytest.mark.parametrize("typo_every", [0, 5])
def test_vocabulary_counts_whole_texts(spark, typo_every):
    rng = random.Random(3)
    words = ["Straße", "déjà", "naïveté", "HOUSE", "house", "houses", "a", "ÀÉÎÕÜ", "x×y÷zz", "long" * 300]
    docs = [(i, " ".join(rng.choices(words, k=60)) + rng.choice(["", "é", "houseĀhouse", "\n1house2"])) for i in range(40)]
    docs += [(None, "house HOUSE house"), (90, None), (91, ""), (92, "1234 --- 中文"), (0, docs[0][1])]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, word string")
    got = {r.word: r.n for r in spelling.vocabulary(df, typo_every=typo_every).collect()}
    assert got == brute_vocabulary(docs, typo_every)


@pytest.mark.parametrize("list_words", [10_000, 3])
def test_variants_match_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)
    monkeypatch.setattr(spelling, "SCAN_LETTERS", 500)
    rng = random.Random(5)
    words = {}
    for _ in range(700):
        words["".join(rng.choices("abé", k=rng.randint(5, 9)))] = rng.choice([3, 3, 4, 6, 12, 40])
    words |= {"aaaaa" * 50: 3, "aaaaa" * 50 + "b": 6, "ÿ" * 5: 3, "ÿ" * 6: 12, "alone": 5}
    assert variants(spark, words) == brute_variants(words)


def test_without_words(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert variants(spark, {}) == {}
    assert spelling.vocabulary(empty).count() == 0


def test_checksums_of_joined_texts():
    pairs = [(b"17:", b"word"), (b"", b""), (b"x", b"y" * 1000), (b"-1:", "é".encode())]
    crc = spelling.joined_crc(np.array([zlib.crc32(a) for a, _ in pairs], np.uint32), np.array([zlib.crc32(b) for _, b in pairs], np.uint32), np.array([len(b) for _, b in pairs]))
    assert crc.tolist() == [zlib.crc32(a + b) for a, b in pairs]
