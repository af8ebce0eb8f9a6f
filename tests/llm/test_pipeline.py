"""The five stages over a small folder of tables."""

import random

import corpus_pipeline
from pingscope.session import new_run_dir


def test_each_stage_decides_and_clean_documents_stay(spark):
    # Documents, labels and a benchmark made up for the test.
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = prose(30)
    rows = [(i, prose(60) + (" vile grumpf" if i % 10 == 0 else ""), "big" if i % 3 else "small") for i in range(600)]
    rows += [(1000, rows[1][1], "big"), (1001, rows[2][1] + " more", "big"), (1002, prose(20) + " " + item, "big"), (1003, None, None), (1004, "", "big")]
    folder = new_run_dir(spark, "tables")
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    clean = {i for i in range(600) if i % 10} | {1003, 1004}
    assert set(got) == clean
    assert max(got.count(i) for i in (3, 6, 9)) == 2 and got.count(1) == 1
