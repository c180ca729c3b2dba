"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from shrinkscope.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "benchmark_by_location" in listed and "question_prompts" in listed
    assert set(listed) == set(jobs())


def test_runs_a_job_into_a_folder(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "benchmark")
    assert main(["benchmark_by_location", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["location", "shrinkage_value"]
    assert written.count() > 0


def test_unknown_job_is_a_usage_error(capsys):
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2
