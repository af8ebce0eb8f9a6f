"""Url parts and rules against plain string code, and the learned verdict."""

import pytest

from pingscope.llm.url_filter import judge_urls, labelled_urls, train

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
URLS = [None, "", "no scheme", "http://", "https://Example.ORG/es/1?x=/en/", "http://a.example.org/en/17", "http://notexample.org/es/", "http://example.org",
        "ftp://x.COM/de/#top", "http://x.com/De/", "http://x.com?/de/", "a://b://c/d", "http://h/p\nq", "http://ünï.com/fr/é", "http://x.com/" + "y" * 50_000]


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    path = rest[cut:]
    return "".join(c.lower() if c < "\x80" else c for c in rest[:cut]), path[:min([i for i, c in enumerate(path) if c in "?#"], default=len(path))]


def best_rule(host, path):
    fits = [r for r in RULES for d, p in [r[0].split("/", 1)] if (host == d or host.endswith("." + d)) and path.startswith("/" + p)]
    return max(fits, key=lambda r: len(r[0]), default=(None, None))


@pytest.fixture(scope="module")
def model(spark):
    return train(labelled_urls(spark))


def test_parts_and_rules(spark, model):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(URLS)] + [(None, URLS[4], None)] * 2, "page_id long, url string, host string")
    got = judge_urls(pages, model, RULES).collect()
    assert len(got) == len(URLS) + 2
    for r in got:
        host, path = parts(URLS[4 if r.id is None else r.id])
        rule, verdict = best_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow"))
    assert judge_urls(pages.limit(0), model).count() == 0


def test_verdicts_on_unseen_urls(spark, model):
    # Hosts made up for the test; none is in the training table.
    bad = ["casino-bonus.io/play", "cheap-viagra.biz", "www.freeporn.example/x", "poker-win.example.net/en/4", "adult-casino.test/fr/1"]
    good = ["kellerton.example.com/en/12", "www.sciencenews.test/2020/", "cityparks.test", "m.therhe.example.org/fr/9.html", "schoolbooks.test/"]
    pages = spark.createDataFrame([(i, "https://" + u) for i, u in enumerate(bad + good)], "page_id long, url string")
    assert {r.id for r in judge_urls(pages, model).collect() if r.verdict == "block"} == set(range(len(bad)))


def test_held_out_hosts(spark):
    """Each fifth url is judged by a model of the others, which hold none of its host."""
    rows = [(i, r.url, r.blocked) for i, r in enumerate(labelled_urls(spark).collect())]
    wrong = {"allow": 0, "block": 0}
    for fold in range(5):
        model = train(spark.createDataFrame([r for r in rows if r[0] % 5 != fold], "i long, url string, blocked int"))
        judged = judge_urls(spark.createDataFrame([r for r in rows if r[0] % 5 == fold], "page_id long, url string, blocked int"), model).collect()
        for r in judged:
            wrong[r.verdict] += (r.verdict == "block") != rows[r.id][2]
    # Few words recur in so small a table: most that is blocked is rightly so, but much is missed.
    assert wrong["block"] <= 5 and wrong["allow"] <= 80
