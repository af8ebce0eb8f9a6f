"""Dashboard reports on the sample screen of five one-minute windows."""

import datetime as dt

from pingscope.operators import reports as R
from pingscope.operators.uptime import overall_uptime

ROWS = [(dt.datetime(2025, 11, 28, 5, m - 1), dt.datetime(2025, 11, 28, 5, m), "https://svc/health/", lat, 60, err)
        for m, lat, err in [(40, 145.23, 0), (41, 152.67, 0), (42, 148.91, 2), (43, 156.45, 0), (44, 162.73, 0)]]
SCHEMA = ("start_time timestamp, end_time timestamp, url string, avg_latency double, "
          "total_pings long, error_count long")


def test_sample_screen(spark):
    m = spark.createDataFrame(ROWS, SCHEMA)
    report = R.qos_report(m).collect()
    assert [r.end_time.minute for r in report] == [40, 41, 42, 43, 44]
    assert [r.uptime_pct for r in report] == [100.0, 100.0, 96.67, 100.0, 100.0]
    assert R.window_count(m).collect()[0].windows == 5
    view = R.terminal_dashboard(m)
    s = view.state.collect()[0]
    assert (s.windows_processed, s.status, s.uptime_pct, s.latency_text, s.errors) == (5, "OK", 100.0, "162.73 ms", 0)
    assert overall_uptime(m).collect()[0].overall_uptime == 99.33
    k = R.kpi_snapshot(m).collect()[0]
    assert (k.last_update, k.latency, k.errors, k.uptime, k.delta) == ("05:44:00", 162.73, 0, 100.0, "OK")
    web = R.web_dashboard(m)
    assert web.kpis.collect()[0].uptime_text == "100.0 %"
    assert web.latency.count() == 5 and web.uptime.count() == 5 and web.table.count() == 5


def test_ties_on_end_time_break_on_url(spark):
    t0, t1 = dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 0, 1)
    rows = [(t0, t1, u, 1.0, 1, 0) for u in ["b", None, "a", "c"]]
    m = spark.createDataFrame(rows, SCHEMA)
    assert [r.url for r in R.recent_windows(m, 3, newest_first=True).collect()] == ["a", "b", "c"]
    assert [r.url for r in R.recent_windows(m, 3).collect()] == ["c", "b", "a"]
    assert R.latest_window(m).collect()[0].url == "a"
    per = R.recent_windows_per_url(m.union(m), 1).collect()
    assert sorted((r.url or "", r.rank) for r in per) == [("", 1), ("a", 1), ("b", 1), ("c", 1)]


def test_describe_quartiles_interpolate(spark):
    rows = [(dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 1), "a", v, n, 0)
            for v, n in [(1.0, 1), (2.0, 2), (3.0, 3), (10.0, 10), (float("nan"), 4), (None, 5)]]
    d = {r.measure: r for r in R.describe_metrics(spark.createDataFrame(rows, SCHEMA)).collect()}
    a = d["avg_latency"]
    assert (a["count"], a.min, a.q1, a.median, a.q3, a.max) == (4, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert d["total_pings"]["count"] == 6 and d["error_count"].std == 0.0


def test_per_endpoint_forms_match_the_global_ones_per_endpoint(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i + 1), u, float(i), 2, i % 2)
            for i in range(12) for u in ("a", "b", None)]
    m = spark.createDataFrame(rows, SCHEMA)
    per = R.recent_windows(m, 3, by=("url",)).collect()
    for u in ("a", "b", None):
        mine = [r for r in per if r.url == u]
        alone = R.recent_windows(m.where(m.url.eqNullSafe(u)), 3).collect()
        assert [tuple(r) for r in mine] == [tuple(r) for r in alone]
    latest = {r.url: r.end_time.minute for r in R.latest_window(m, by=("url",)).collect()}
    assert latest == {"a": 12, "b": 12, None: 12}
    k = {r.url: r for r in R.kpi_snapshot(m, by=("url",)).collect()}
    assert k["a"].last_update == "00:12:00" and k["a"].delta == "-50.0%"
    assert R.latency_series(m, 5, by=("url",)).count() == 15
    assert R.uptime_series(m, 5, by=("url",)).count() == 15


def test_sketched_statistics_stay_close_to_exact(spark):
    import random
    rnd = random.Random(5)
    t0 = dt.datetime(2025, 1, 1)
    rows = [(t0, t0, "a", rnd.expovariate(1 / 150), rnd.randint(1, 60), rnd.randint(0, 3)) for _ in range(5000)]
    m = spark.createDataFrame(rows, SCHEMA)
    exact = {r.measure: r for r in R.describe_metrics(m).collect()}
    quick = {r.measure: r for r in R.describe_metrics(m, exact=False).collect()}
    lat = sorted(r[3] for r in rows)
    for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        rank = lat.index(quick["avg_latency"][name])
        assert abs(rank - q * len(lat)) <= 0.01 * len(lat) + 1
    for k in ("count", "mean", "std", "min", "max"):
        assert quick["total_pings"][k] == exact["total_pings"][k]


def test_terminal_view_keeps_one_row_per_task(spark):
    from pingscope.operators.reports import terminal_dashboard
    from pingscope.schemas import METRIC
    state = terminal_dashboard(spark.createDataFrame([], METRIC)).state
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
