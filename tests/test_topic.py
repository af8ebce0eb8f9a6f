"""Decoding and encoding topic messages."""

import datetime as dt
import json
import math

from hypothesis import given, settings, strategies as st
from pingscope.sources.topic import decode_pings, encode_pings

# Made-up messages for the test: broken, mistyped and well-formed pings.
MESSAGES = [
    b"junk", b"", None, b"{}", b'[{"url":"a"}]', b'{"timestamp": "2025-04-05T15:56:10.5',
    b'{"url":"a","status_code":"200","latency_ms":0}',
    b'{"url":"a","db_status":true,"extra":1}',
    b'{"url":"a","db_status":{"ok":true}}',
    b'{"url":"a","latency_ms":NaN}',
    b'{"timestamp":"2025-11-28T02:39:00.123456-03:00","url":"a","status_code":200,"latency_ms":1.5,"db_status":"ok"}',
    b'{"timestamp":"junk","URL":"b","status_code":200.0}',
]


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary")
    return [tuple(r)[1:] for r in decode_pings(df, keep=("offset",)).orderBy("offset").collect()]


def test_bad_messages_become_nulls_not_errors(spark):
    got = _decode(spark, MESSAGES)
    for row in got[:6]:
        assert row == (None, None, None, None, None)
    assert got[6] == (None, "a", None, 0.0, None)
    assert got[7] == (None, "a", None, None, "true")
    assert got[8] == (None, "a", None, None, '{"ok":true}')
    assert got[9][1] == "a" and math.isnan(got[9][3])
    assert got[10] == (dt.datetime(2025, 11, 28, 5, 39, 0, 123456), "a", 200, 1.5, "ok")
    assert got[11] == (None, None, None, None, None)


ping_rows = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2037, 12, 31))),
    st.one_of(st.none(), st.text(max_size=30)),
    st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.text(max_size=20)),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(ping_rows, min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, rows):
    schema = "timestamp timestamp, url string, status_code int, latency_ms double, db_status string"
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i long, " + schema)
    enc = encode_pings(df, "America/Santiago", keep=("i",))
    for r in enc.collect():
        assert set(json.loads(r.value.decode("utf-8"))) == {"timestamp", "url", "status_code", "latency_ms", "db_status"}
    back = decode_pings(enc, keep=("i",)).orderBy("i").collect()
    for src, out in zip(rows, back):
        got = tuple(out)[1:]
        for a, b in zip(src, got):
            if isinstance(a, float) and math.isnan(a):
                assert math.isnan(b)
            else:
                assert a == b


def test_with_event_time_parses_in_place(spark):
    from pingscope.sources.topic import with_event_time
    df = spark.createDataFrame([("2025-07-01T00:00:00-04:00",), ("junk",)], "timestamp string")
    assert [r[0] for r in with_event_time(df).collect()] == [dt.datetime(2025, 7, 1, 4, 0), None]
