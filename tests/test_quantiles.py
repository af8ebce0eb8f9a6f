"""Distributed exact quantiles against a brute-force computation."""

import random

import numpy as np

from pingscope.operators.quantiles import approx_quantiles, exact_quantiles


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in [("hot", 3000), ("warm", 300), ("one", 1), (None, 50), ("ties", 400)]:
        for _ in range(n):
            v = float(rnd.choice([0.0, 0.0, 5.0])) if g == "ties" else round(rnd.expovariate(1 / 100), 2)
            rows.append((g, v))
    rows += [("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    for size in (8, 200, 2000):
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, [f"p{i}" for i in range(6)], sketch_size=size).collect()}
        for g in ["hot", "warm", "one", None, "ties"]:
            vals = np.array([v for k, v in rows if k == g and v is not None and v == v])
            assert got[g].n == len(vals)
            for i, q in enumerate(probs):
                assert abs(got[g][f"p{i}"] - float(np.quantile(vals, q))) < 1e-9


def test_few_values_of_a_large_group_are_ranked(spark):
    rnd = random.Random(1)
    values = [rnd.random() for _ in range(200_000)]
    result = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), [], "v", [0.5], ["p50"])
    assert result.first().p50 == float(np.median(values))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Scan parquet" not in plan  # nothing is written in between


def test_values_are_not_sorted_to_find_their_group(spark):
    result = exact_quantiles(spark.createDataFrame([(i % 3, float(i)) for i in range(300)], "g int, v double"), ["g"], "v", [0.5], ["p50"])
    assert sorted((r.g, r.p50) for r in result.collect()) == [(0, 148.5), (1, 149.5), (2, 150.5)]
    assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.random() * 1000) for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], rank_error=0.001).collect()[0]
    vals = sorted(v for _, v in rows)
    n = len(vals)
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        rank = vals.index(r[name]) + 1
        assert abs(rank - q * n) <= 0.01 * n + 1
