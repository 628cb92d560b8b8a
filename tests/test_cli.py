"""The command line lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from burstscope import cli
from tests.conftest import data_dir


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "hourly_tag_counts" in names and "flag_bursts" in names and len(names) >= 60


def test_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    assert cli.main(["word_counts", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).columns == ["word", "n"]
