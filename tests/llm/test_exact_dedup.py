"""Exact deduplication over one batch and over several."""

import hashlib

from pingscope.llm.exact_dedup import deduplicate, open_index
from pingscope.session import new_run_dir

SCHEMA = "doc_id long, text string, digest int"


def test_batches_against_a_persistent_index(spark):
    index = open_index(spark, new_run_dir(spark, "index"), 4)
    first = [(1, "Same", 0), (5, "sAME", None), (3, "same", 0), (7, "ÉTÉ", 0), (8, "été", 0), (9, None, 0), (2, "", 0), (None, "same", 0), (None, "x", 0)]
    got = {(r.id, bytes(r.digest).hex()): (r.keep_id, r.copies) for r in deduplicate(spark.createDataFrame(first, SCHEMA), index, 4).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {(1, sha("same")): (5, 4), (5, sha("same")): (5, 4), (3, sha("same")): (5, 4), (7, sha("ÉtÉ")): (7, 1), (8, sha("été")): (8, 1),
                   (9, sha("")): (9, 2), (2, sha("")): (9, 2), (None, sha("same")): (5, 4), (None, sha("x")): (None, 1)}
    second = [(10, "SAME", 0), (11, "new", 0), (11, "new", 0), (12, "x" * 200_000, 0)]
    got = deduplicate(spark.createDataFrame(second, SCHEMA), index, 4).collect()
    assert sorted((r.id, r.keep_id) for r in got) == [(10, 5), (11, 11), (11, 11), (12, 12)]
    assert deduplicate(spark.createDataFrame([], SCHEMA), index, 4).count() == 0
    assert spark.table(index).count() == 7


def test_new_texts_are_found_without_shuffling_the_index(spark):
    index = open_index(spark, new_run_dir(spark, "index"), 8)
    deduplicate(spark.createDataFrame([(1, "a", 0)], SCHEMA), index, 8)
    plan = spark.table(index).select("digest").hint("merge").join(spark.table(index).select("digest"), "digest", "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
