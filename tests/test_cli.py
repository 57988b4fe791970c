"""The command line lists jobs and writes a job's result as a table."""

from __future__ import annotations

import tempfile

from funnelscope.__main__ import job_names, main
from funnelscope.plans import jobs


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "funnel_breakdown" in listed and "executive_summary" in listed
    assert listed == job_names()


def test_write_reads_back(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-out-") + "/reps"
    assert main(["rep_performance", small_dir, "--write", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    want = jobs.rep_performance(spark, small_dir)
    assert back.count() == want.count()
    assert back.columns == want.columns
