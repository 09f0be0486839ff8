"""The command-line runner lists jobs and runs one over a table folder."""
from shopfloor.__main__ import main
from tests.conftest import data_dir


def test_runs_a_job(spark, capsys):
    assert main(["kpi_totals", data_dir("sf0.001"), "--show", "1"]) == 0
    assert "total_revenue" in capsys.readouterr().out
