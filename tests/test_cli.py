"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from launchframe.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("quick_reuse", "normalize_all", "dq_report", "daily_launch_load", "pad_turnaround"):
        assert expected in names


def test_runs_a_job_into_a_folder(spark, data_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="launchframe-cli-"), "most_reused")
    assert main(["most_reused_core", f"{data_dir}/sf0.01", "--out", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0].reuse_count > 0
