"""Column helpers on small hand-built rows, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F


from pingscope.functions import (
    elapsed_ms, health_field, is_json_object, latency_text, parse_iso_instant, round_half_even,
    service_status, status_text, uptime_delta, uptime_pct, zoned_iso_text,
)


def test_round_half_even_matches_pandas_display(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (-0.125,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[:4] == [0.12, 1.0, 2.68, -0.12]
    assert got[4] is None and math.isnan(got[5])


def test_elapsed_ms_rounds_ties_to_even(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(base, base + dt.timedelta(microseconds=us)) for us in (123456, 123455, 123465, 5, 15)]
    rows.append((base + dt.timedelta(seconds=1), base))  # negative difference is kept
    rows.append((base, None))
    df = spark.createDataFrame(rows, "s timestamp, f timestamp")
    got = [r[0] for r in df.select(elapsed_ms("s", "f")).collect()]
    assert got == [123.46, 123.46, 123.46, 0.0, 0.02, -1000.0, None]


def test_status_rules_first_match_wins(spark):
    rows = [(2, 0, 150.0), (1, 0, 300.0), (1, 0, 300.01), (2, 1, 450.0), (1, 1, 0.0),
            (1, 0, None), (1, 0, float("nan"))]
    df = spark.createDataFrame(rows, "total_pings long, error_count long, avg_latency double")
    s = df.withColumn("uptime_pct", uptime_pct()).withColumn("status", service_status())
    s = s.withColumn("status_text", status_text()).withColumn("latency_text", latency_text())
    got = [(r.uptime_pct, r.status, r.status_text, r.latency_text) for r in s.collect()]
    assert got == [
        (100.0, "OK", "OK", "150.00 ms"),
        (100.0, "OK", "OK", "300.00 ms"),
        (100.0, "SLOW", "SLOW", "300.01 ms"),
        (50.0, "DOWN", "DOWN (uptime 50.0%)", "450.00 ms"),
        (0.0, "DOWN", "DOWN (uptime 0.0%)", "N/A (Timeout)"),
        (100.0, "OK", "OK", None),
        (100.0, "OK", "OK", None),
    ]


def test_uptime_is_null_without_pings_and_delta_text(spark):
    df = spark.createDataFrame([(0, 0), (60, 2), (3, 0)], "total_pings long, error_count long")
    got = [(r[0], r[1]) for r in df.select(uptime_pct().alias("u"), uptime_delta(uptime_pct())).collect()]
    assert got[0] == (None, "OK")
    assert math.isclose(got[1][0], 96.66666666666667) and got[1][1] == "-3.3%"
    assert got[2] == (100.0, "OK")


def test_iso_parse_honours_offsets_and_never_fails(spark):
    texts = ["2025-11-28T02:39:00.123456-03:00", "2025-07-01T00:00:00-04:00", "2025-04-06T08:33:14.780160+05:30",
             "junk", "", None, "2025-13-45T25:61:00-03:00", "2025-04-06", "2025-04-06T01:02:03", "12345"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_instant("t")).collect()]
    assert got[0] == dt.datetime(2025, 11, 28, 5, 39, 0, 123456)
    assert got[1] == dt.datetime(2025, 7, 1, 4, 0, 0)
    assert got[2] == dt.datetime(2025, 4, 6, 3, 3, 14, 780160)
    assert got[3:] == [None] * 7


def test_iso_parse_takes_times_without_seconds(spark):
    df = spark.createDataFrame([("2025-11-28T02:39-03:00",), ("2025-11-28T02:39Z",), ("2025-11-28T02-03:00",), ("2025-11-28T02:39",)], "t string")
    got = [r[0] for r in df.select(parse_iso_instant("t")).collect()]
    assert got == [dt.datetime(2025, 11, 28, 5, 39), dt.datetime(2025, 11, 28, 2, 39), None, None]


def test_zoned_text_follows_daylight_saving(spark):
    ts = [dt.datetime(2025, 4, 6, 2, 30), dt.datetime(2025, 4, 6, 3, 30), dt.datetime(2025, 4, 6, 2, 59, 59, 999999),
          dt.datetime(2025, 1, 1, 0, 0, 0, 10)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [r[0] for r in df.select(zoned_iso_text("ts", "America/Santiago")).collect()]
    assert got == ["2025-04-05T23:30:00-03:00", "2025-04-05T23:30:00-04:00",
                   "2025-04-05T23:59:59.999999-03:00", "2024-12-31T21:00:00.000010-03:00"]
    back = df.select(zoned_iso_text("ts", "America/Santiago").alias("t")).select(parse_iso_instant("t")).collect()
    assert [r[0] for r in back] == ts


def test_health_field_defaults_and_nulls(spark):
    bodies = ['{"database":"ok"}', '{"database": null}', "{}", '{"Database":"ok"}', '{"database": {"ok": true}}',
              '{"database": 3}', "[1]", "<html>502</html>", "", None, '  {"database" : "down"} ']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [(r[0], r[1]) for r in df.select(is_json_object("b"), health_field("b")).collect()]
    assert got == [(True, "ok"), (True, None), (True, "unknown"), (True, "unknown"), (True, '{"ok":true}'),
                   (True, "3"), (False, None), (False, None), (False, None), (False, None), (True, "down")]


def test_calendar_fields_do_not_depend_on_session_zone(spark):
    from pingscope.functions import clock_text, utc_day, utc_hour_of_day, utc_literal
    ts = [dt.datetime(2025, 4, 6, 2, 30, 5), dt.datetime(2025, 4, 5, 23, 59, 59, 999999), dt.datetime(1970, 1, 1)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")

    def run():
        cols = [utc_day("ts"), utc_hour_of_day("ts"), clock_text("ts"), zoned_iso_text("ts", "America/Santiago"),
                F.unix_micros(utc_literal("2025-04-06 00:00:00"))]
        return [tuple(r) for r in df.select(*cols).collect()]

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        in_santiago = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == in_santiago
    assert in_utc[0][:3] == (dt.date(2025, 4, 6), 2, "02:30:05")
    assert in_utc[1][:3] == (dt.date(2025, 4, 5), 23, "23:59:59")
    assert in_utc[0][4] == 1743897600000000
