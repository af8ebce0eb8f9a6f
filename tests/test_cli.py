"""The command-line runner finds every job and runs one."""

from pingscope.__main__ import main
from tests.helpers import data_root


def test_run_prints_a_count(spark, capsys):
    assert main(["run", "window_count", data_root("sf0.001")]) == 0
    assert capsys.readouterr().out.strip() == "1"


def test_run_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "status")
    assert main(["run", "fleet_status_board", data_root("sf0.001"), "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns[:2] == ["url", "end_time"] and back.count() > 0
