"""Plan shape: no Python in the hot path, no cross joins, filters and
column pruning reach the Parquet scan."""

import pytest

from pingscope.plans import endpoints, views
from tests.helpers import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_and_pruning_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(views.filter_time_range(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(end_time), GreaterThanOrEqual(end_time" in plan
    assert "ReadSchema: struct<start_time:timestamp,end_time:timestamp,url:string,avg_latency:double,total_pings:bigint,error_count:bigint>" in plan
    plan = _plan(endpoints.approx_distinct_urls(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<timestamp:timestamp,url:string>" in plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_per_endpoint_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(views.recent_windows_per_url(spark, data_root("sf0.001")))
    lines = [line for line in plan.split("\n") if "WindowGroupLimit" in line or "Exchange" in line]
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("WindowGroupLimit" in line for line in lines[first_exchange + 1:])


BOUNDED_GLOBAL_WINDOWS = {"worst_endpoints"}  # k ranked rows


def _unpartitioned_window(line: str) -> bool:
    """A physical Window node prints [functions], [partition keys], [order];
    without partition keys the middle group is missing."""
    at = line.find("Window [")
    if at < 0 or "WindowGroupLimit" in line:
        return False
    groups, depth = 0, 0
    for ch in line[at + len("Window "):]:
        if ch == "[":
            depth += 1
            if depth == 1:
                groups += 1
        elif ch == "]":
            depth -= 1
    return groups == 2
