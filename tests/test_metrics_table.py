"""Upserts into the bucketed metrics table."""

import datetime as dt

from pingscope.operators.windows import window_metrics
from pingscope.schemas import METRIC
from pingscope.session import new_run_dir
from pingscope.sources.metrics_table import compact_metrics_table, current_metrics, open_metrics_table, upsert_metrics
from pingscope.sources.tables import read_table
from tests.helpers import assert_same_rows, data_root, spark_rows

T0 = dt.datetime(2025, 4, 5)


def window(minute, url, pings, latency=5.0):
    start = T0 + dt.timedelta(minutes=minute)
    return start, start + dt.timedelta(minutes=1), url, latency, pings, 0


def test_later_upserts_replace_rows_of_their_keys(spark):
    folder = new_run_dir(spark, "metrics-table")
    table = open_metrics_table(spark, f"{folder}/a", 4)
    assert current_metrics(spark, table).count() == 0
    first = [window(0, "a", 1), window(0, None, 2), window(1, "a", 3), window(1, "", 4)]
    second = [window(0, None, 20, None), window(1, "a", 30), window(2, "b", 5)]
    for rows in (first, second, second):
        upsert_metrics(spark.createDataFrame(rows, METRIC), table, 4)
    want = [first[0], first[3], *second]
    assert_same_rows(spark_rows(current_metrics(spark, table)), want)
    compact = compact_metrics_table(spark, table, f"{folder}/b", 8)
    assert spark.table(compact).count() == len(want)
    assert_same_rows(spark_rows(current_metrics(spark, compact)), want)


def test_stored_rows_are_not_shuffled(spark):
    table = open_metrics_table(spark, f"{new_run_dir(spark, 'metrics-table')}/a", 4)
    windows = window_metrics(read_table(spark, data_root("odd"), "raw_pings"))
    upsert_metrics(windows, table, 4)
    current = current_metrics(spark, table)
    assert_same_rows(spark_rows(current), spark_rows(windows))
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
