"""Every job that has a DuckDB SQL twin returns the same rows as the twin,
on the regular tables and on the small tables with nulls, repeats and
repeated keys."""

import importlib

import pytest

from tests.helpers import assert_same_rows, data_root, duck, duck_rows, spark_rows

MODULES = ("metrics_jobs", "views", "endpoints", "ingest", "streams")
ORDERED = {"recent_windows", "qos_report", "recent_table"}


def _twins():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"pingscope.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                out.append((m, attr[:-4].lower()))
    return out


TWINS = _twins()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_root(request.param)
    return root, duck(root)


@pytest.mark.parametrize("module,name", TWINS, ids=[n for _, n in TWINS])
def test_job_matches_sql_twin(spark, scale, module, name):
    root, con = scale
    mod = importlib.import_module(f"pingscope.plans.{module}")
    got = spark_rows(getattr(mod, name)(spark, root))
    want = duck_rows(con, getattr(mod, name.upper() + "_SQL"))
    assert_same_rows(got, want, ordered=name in ORDERED)
