"""Weights, budgets and order of the mixture."""

import collections

import pytest

from pingscope.llm.mixing import entropy, find_exponent, mix_sources, passes, weights

SCHEMA = "doc_id long, text string, source string, weight string"


def docs(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else None, "x") for i in range(3000)] + [(i, "w " * 5, "small", "x") for i in range(3000, 3060)]
    return spark.createDataFrame(rows, SCHEMA), sum(1 + i % 7 for i in range(3000)) + 300


def test_exponent_meets_its_target():
    tokens = [1000.0, 100.0, 10.0]
    a = find_exponent(tokens, max_repeats=4)
    assert max(passes(tokens, a, None)) == pytest.approx(4) and min(passes(tokens, a, None)) == 1
    assert entropy(weights(tokens, find_exponent(tokens, target_entropy=0.8))) == pytest.approx(0.8)
    assert entropy(weights(tokens, find_exponent(tokens, target_entropy=0.1))) == pytest.approx(0.1)
    assert find_exponent([5.0, 5.0]) == 0
    alike = find_exponent([1000.0, 10.0], max_repeats=4, sources=[1, 200])
    assert alike == pytest.approx(find_exponent([1000.0] + [10.0] * 200, max_repeats=4))
    with pytest.raises(ValueError):
        find_exponent([5.0, 5.0], target_entropy=0.1)
    with pytest.raises(ValueError):
        find_exponent(tokens, max_repeats=2, budget=3000)


def test_every_document_is_used_and_repetition_is_limited(spark):
    table, _ = docs(spark)
    got = mix_sources(table, max_repeats=3, block_tokens=2000).collect()
    uses = collections.Counter(r.id for r in got)
    assert set(uses) == set(range(3060)) and max(uses.values()) == 3
    assert len({(r.id, r.use) for r in got}) == len(got)
    spent, share = collections.Counter(), {}
    for r in got:
        spent[r.source] += r.n_tokens
        share[r.source] = r.weight
    for source, n in spent.items():
        assert n / sum(spent.values()) == pytest.approx(share[source], abs=0.002)
    full = max(r.block for r in got) - 1
    for block in (0, full // 2, full):
        inside = [r for r in got if r.block == block]
        for source, w in share.items():
            assert sum(r.n_tokens for r in inside if r.source == source) == pytest.approx(w * 2000, abs=14)


def test_budget_is_spent_by_weight(spark):
    table, total = docs(spark)
    got = mix_sources(table, target_entropy=0.7, max_repeats=9, budget=total // 3).collect()
    assert sum(r.n_tokens for r in got) == pytest.approx(total // 3, abs=21)


def test_odd_rows(spark):
    rows = [(1, None, "a", None), (1, None, "a", None), (2, "", None, None), (None, "x y", "b", "w"), (4, "z " * 100_000, "b", "w")]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.id, r.n_tokens) for r in got} == {(1, 0), (2, 0), (None, 2), (4, 100_000)}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert {r.id for r in mix_sources(spark.createDataFrame(rows[:3], SCHEMA)).collect()} == {1, 2}


def test_uses_follow_weights_worked_out_by_hand(spark):
    # 64 and 4 tokens; at most two passes over the small source: weights 64 : 8, exponent log(8) / log(16).
    rows = [(i, "w w", "a", "") for i in range(32)] + [(100 + i, "w", "b", "") for i in range(4)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(r.id for r in got) == {**{i: 1 for i in range(32)}, **{100 + i: 2 for i in range(4)}}
    assert {(r.source, round(r.weight, 9)) for r in got} == {("a", round(8 / 9, 9)), ("b", round(1 / 9, 9))}
