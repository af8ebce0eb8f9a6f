"""What jobs write beside their result, read back from the shared folder."""

import glob
import json

import pytest

from pingscope.operators import reports as R
from pingscope.plans import metrics_jobs, views
from pingscope.session import shared_dir
from pingscope.sources.lake import read_current_version
from pingscope.sources.tables import read_table
from tests.helpers import assert_same_rows, data_root, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def root(request):
    return data_root(request.param)


def run(spark, job, root, folder):
    """(result, the run's new folder)"""
    pattern = f"{shared_dir(spark)}/{folder}-*"
    before = set(glob.glob(pattern))
    result = job(spark, root)
    (made,) = set(glob.glob(pattern)) - before
    return result, made


def test_terminal_report(spark, root):
    _, made = run(spark, views.terminal_dashboard, root, "terminal-dashboard")
    assert_same_rows(spark_rows(spark.read.parquet(f"{made}/report")), spark_rows(views.qos_report(spark, root)))


def test_web_series_and_table(spark, root):
    _, made = run(spark, views.web_dashboard, root, "web-dashboard")
    whole = R.web_dashboard(views._lake(spark, root))
    for name, want in {"latency": whole.latency, "uptime": whole.uptime, "recent": whole.table}.items():
        assert_same_rows(spark_rows(spark.read.parquet(f"{made}/{name}")), spark_rows(want))


def test_analysis_preview_and_statistics(spark, root):
    _, made = run(spark, views.lake_analysis_report, root, "lake-analysis")
    assert_same_rows(spark_rows(spark.read.parquet(f"{made}/preview")), spark_rows(views.raw_preview(spark, root)))
    assert spark.read.parquet(f"{made}/statistics").count() == len(R.MEASURES)


def test_skipped_files(spark, root):
    _, made = run(spark, views.tolerant_scan, root, "tolerant-scan")
    assert_same_rows(spark_rows(spark.read.parquet(f"{made}/skipped")), spark_rows(views.skipped_lake_files(spark, root)))


@pytest.mark.parametrize("job,folder", [(metrics_jobs.metrics_backfill, "metrics-backfill"), (metrics_jobs.metrics_upsert, "metrics-upsert")])
def test_metric_tables_by_date(spark, root, job, folder):
    result, made = run(spark, job, root, folder)
    assert glob.glob(f"{made}/v=*/date=*")
    assert_same_rows(spark_rows(result), spark_rows(read_current_version(spark, made).drop("date")))
