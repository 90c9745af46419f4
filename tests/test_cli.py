"""The command-line runner."""

from __future__ import annotations

import os

from riskmart.__main__ import main


def test_unknown_job_is_rejected(capsys):
    assert main(["no_such_job", "/nowhere"]) == 2
    assert main(["_stored", "/nowhere"]) == 2
    assert "python -m riskmart" in capsys.readouterr().err


def test_job_prints_its_table(spark, data_root, capsys):
    assert main(["month_spine", os.path.join(data_root, "sf0.001"), "3"]) == 0
    out = capsys.readouterr().out
    assert "snapshot_date" in out and "n_ledger_rows" in out
