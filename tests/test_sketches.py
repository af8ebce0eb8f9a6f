"""Approximate and sampled answers stay within their stated bounds."""

import math

import pytest

from pingscope.plans import endpoints
from tests.helpers import data_root, duck


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_distinct_endpoints_within_five_percent(spark, root):
    con = duck(root)
    exact = dict(con.sql("""SELECT make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000) AS h,
                               count(DISTINCT url) FROM raw_pings WHERE timestamp IS NOT NULL AND url IS NOT NULL
                               GROUP BY 1""").fetchall())
    got = {r.hour: r for r in endpoints.approx_distinct_urls(spark, root).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h].endpoints - n) <= 0.05 * n


def test_top_failing_urls_bounds(spark, root):
    con = duck(root)
    exact = dict(con.sql("""SELECT url, count(*) FROM raw_pings WHERE url IS NOT NULL AND status_code IS NOT NULL
                            AND status_code <> 200 GROUP BY url""").fetchall())
    e_total = sum(exact.values())
    got = {r.url: r.errors for r in endpoints.approx_top_failing_urls(spark, root).collect()}
    assert len(got) == min(10, len(exact))
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    for u, c in got.items():
        assert abs(c - exact[u]) <= 0.001 * e_total
    for u, c in exact.items():
        if c > tenth + 0.002 * e_total:
            assert u in got


def test_sampled_uptime_bound(spark, root):
    con = duck(root)
    true = dict(con.sql("""SELECT url, (count(*) - count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200))
                           / count(*) * 100 FROM raw_pings WHERE url IS NOT NULL GROUP BY url""").fetchall())
    for r in endpoints.sampled_uptime_estimate(spark, root).collect():
        if r.sampled >= 400:
            p = true[r.url] / 100
            assert abs(r.uptime_est - true[r.url]) <= 4 * 100 * math.sqrt(p * (1 - p) / r.sampled) + 0.5
        assert 0 <= r.uptime_est <= 100


def test_approx_latency_quantiles_rank_bound(spark, root):
    con = duck(root)
    groups = {}
    for url, h, v in con.sql("""SELECT url, make_timestamp(epoch_us(timestamp) // 3600000000 * 3600000000), latency_ms
                                FROM raw_pings WHERE timestamp IS NOT NULL AND url IS NOT NULL
                                AND latency_ms IS NOT NULL AND NOT isnan(latency_ms)""").fetchall():
        groups.setdefault((url, h), []).append(v)
    got = endpoints.approx_latency_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.url, r.hour)])
        n = len(vals)
        assert r.pings == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = vals.index(r[name]) + 1
            hi = n - vals[::-1].index(r[name])
            target = q * n
            slack = 0.01 * n + 1
            assert lo - slack <= target <= hi + slack
