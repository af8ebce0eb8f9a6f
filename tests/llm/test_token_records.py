"""Record files: round trips, order, damage."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pingscope.llm.token_records import Encoder, read_records, write_records
from pingscope.session import new_run_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for the test.
ODD = [None, "", " \n", "it's, don't!!'s ''s 'x.y' a.'s", "Ünï—çödé… «x»", "é. áb ≮ ≠x 'S", "x1y22z_3-4", "ΑΣ. ΑΣ", "İI ı　z", "👍🏽ok.ok", "a\x00b\x1cc",
       "www.a-b.com/?q=1&r=%20", "ñ,́x",
       "<|endoftext|>", "One.<|startoftext|>two <|endoftext|>, it's", "<|EndOfText|> <|STARTOFTEXT|>x", "<|endof text|>"]


def test_words_encode_like_whole_texts():
    rng = random.Random(2)
    pieces = ["it's", "The", "the,", "'", "'ll", "9", "é", "É.", "́", "x", "##", ".", "-", "$5", "…", "Σ", "  ", "\t", "ß!"]
    texts = ODD + ["".join(rng.choices(pieces + [" "] * 4, k=60)) for _ in range(500)]
    texts += [f"{t}{added}{t}" for t in texts[-50:] for added in ("<|endoftext|>", "<|startoftext|>")]
    whole = Tokenizer.from_file(WORDS)
    got = list(Encoder(WORDS, 2, True).encode(pa.array(texts)))
    assert [g.tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


@pytest.mark.parametrize("tokenizer, by_word", [(WORDS, True), (BYTES, False)])
def test_round_trip_in_order(spark, tokenizer, by_word):
    docs = [(i * 7 % 101, ODD[i % len(ODD)], "f") for i in range(101)] + [(500, "long text " * 20_000, None)]
    folder = new_run_dir(spark, "records")
    index = write_records(spark.createDataFrame(docs, "doc_id long, text string, file string"), folder, tokenizer, 2, by_word)
    got = {r.id: r for r in read_records(index.orderBy("n_tokens"), folder, tokenizer, 2).collect()}
    whole, start = Tokenizer.from_file(tokenizer), 0
    assert len(got) == len(docs)
    for i, text, _ in sorted(docs):
        want = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert (got[i].start, got[i].n_tokens) == (start, len(want))
        start += len(want)


def test_odd_tables_and_damage(spark):
    folder = new_run_dir(spark, "records")
    docs = spark.createDataFrame([(None, "a"), (1, "b c"), (1, "b c")], "doc_id long, text string")
    index = write_records(docs, folder, WORDS, 2, True)
    assert sorted((r.id or 0, r.start) for r in index.collect()) == [(0, 0), (1, 2), (1, 5)]
    assert write_records(docs.limit(0), new_run_dir(spark, "records"), WORDS, 2, True).count() == 0
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), "r+b") as file:
            file.seek(13)
            file.write(b"\xff")
    with pytest.raises(Exception, match="damaged record"):
        read_records(index, folder, WORDS, 2).collect()
