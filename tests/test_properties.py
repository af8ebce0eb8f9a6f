"""Properties of window metrics over generated pings, odd values included."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pingscope.functions.health import uptime_pct
from pingscope.operators.uptime import overall_uptime, weighted_uptime
from pingscope.operators.windows import rollup_windows, window_metrics

pings = st.lists(st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2025, 4, 5), max_value=dt.datetime(2025, 4, 5, 3))),
    st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a/", " a"])),
    st.one_of(st.none(), st.sampled_from([0, 200, 204, 404, 503])),
    st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-5, max_value=5000)),
), min_size=1, max_size=60)

SCHEMA = "timestamp timestamp, url string, status_code int, latency_ms double"


@settings(max_examples=4, deadline=None)
@given(pings)
def test_counts_add_up_and_uptime_stays_in_range(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    m = window_metrics(df, "1 minute")
    got = m.agg(F.sum("total_pings"), F.sum("error_count"), F.max(F.col("error_count") - F.col("total_pings")),
                F.min(uptime_pct()), F.max(uptime_pct())).collect()[0]
    timed = [r for r in rows if r[0] is not None]
    errors = [r for r in timed if r[2] is not None and r[2] != 200]
    assert (got[0] or 0) == len(timed) and (got[1] or 0) == len(errors)
    if timed:
        assert got[2] <= 0 and 0.0 <= got[3] <= got[4] <= 100.0
    hourly = rollup_windows(m, 3600).agg(F.sum("total_pings"), F.sum("error_count")).collect()[0]
    assert tuple(hourly) == (got[0], got[1])
    total = [r for r in weighted_uptime(m).collect() if r.is_total]
    if timed:
        assert total[0].pings == len(timed) and total[0].errors == len(errors)
        u = overall_uptime(m, digits=None).collect()[0].overall_uptime
        assert 0.0 <= u <= 100.0
