"""The command-line entry point runs a job and saves its rows."""

from __future__ import annotations

import os

from cardaudit import jobs
from cardaudit.__main__ import main


def test_cli_saves_a_report(spark, sf0001, tmp_path, capsys):
    assert main(["--list"]) == 0
    assert "missing_first_calls" in capsys.readouterr().out.split()
    out = str(tmp_path / "sla")
    assert main(["sla_breaches", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == jobs.sla_breaches(spark, sf0001).count()
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
