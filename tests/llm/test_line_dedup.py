"""Repeated lines against a plain scan of all lines."""

import random
import re

import pytest

from pingscope.llm.line_dedup import LineRuns, drop_repeated_lines
from pingscope.session import new_run_dir

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def brute_force(docs, held=()):
    """Rows are (id, text); ``held`` are keys of earlier deliveries."""
    last = float("inf")
    first = {k: -1 for k in held}
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), last), last if i is None else i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if first.get(key(x), i) == (last if i is None else i) or len(key(x)) < 10]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def dropped(spark, docs, runs, **options):
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, line int, cuts int")
    return sorted((tuple(r) for r in drop_repeated_lines(df, runs, **options).select("id", "text", "n_lines", "n_dropped").collect()), key=str)


def line_runs(spark):
    return LineRuns(spark, new_run_dir(spark, "line-runs"), 4)


def made_up_docs(seed, first_id, n=60):
    rng = random.Random(seed)
    lines = [f"a line that many documents share {i}" for i in range(25)] + ["short", "", "   ", "ten chars!", "nine char", "Über die Straße gehen"]
    docs = []
    for i in range(first_id, first_id + n):
        own = [rng.choice([" ", "", "\t"]) + rng.choice([str.upper, str])(rng.choice(lines)) + rng.choice(["", "\r", "  "]) for _ in range(rng.randint(1, 9))]
        docs.append((i, "\n".join(own + [f"only in document {i}"] * rng.randint(0, 2))))
    return docs


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_plain_scan(spark, batches):
    docs = made_up_docs(1, 0) + [(900, None), (901, ""), (902, "\n\n"), (903, "a very long line " * 20_000 + "\nA VERY LONG LINE"), (904, "a very long line")]
    assert dropped(spark, docs, line_runs(spark), batches=batches) == brute_force(docs)


def test_rows_without_id_and_repeated_rows(spark):
    docs = [(1, "the same line here\nx"), (1, "the same line here\nx"), (2, "the same line here"), (None, "the same line here"), (None, "nobody else has this\nnobody else has this")]
    assert dropped(spark, docs, line_runs(spark), batches=2) == brute_force(docs)


def test_later_deliveries_meet_merged_runs(spark):
    runs, held = line_runs(spark), set()
    for delivery in range(4):
        docs = made_up_docs(delivery, 1000 - 100 * delivery, 20)
        expected = brute_force(docs, held)
        assert dropped(spark, docs, runs, first_batch=delivery) == expected
        # A delivery that is repeated meets only what came before it.
        assert dropped(spark, docs, runs, first_batch=delivery) == expected
        held |= {key(x) for _, t in docs for x in t.split("\n") if len(key(x)) >= 10}
    assert [(a, b) for a, b, _ in runs.covering(4)] == [(0, 2), (3, 3)]
    lines = [r.line for _, _, path in runs.covering(4) for r in runs.lines(path).collect()]
    assert len(lines) == len(set(lines)) == len(held)


def test_runs_are_joined_without_a_shuffle(spark):
    runs = line_runs(spark)
    dropped(spark, made_up_docs(1, 0), runs)
    lines = spark.createDataFrame([(b"x",)], "line binary").repartition(4, "line")
    plan = runs.unseen(lines, 1)._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert "SortMergeJoin" in physical and physical.count("Exchange") == 1


def test_empty_table(spark):
    assert dropped(spark, [], line_runs(spark), batches=3) == []
