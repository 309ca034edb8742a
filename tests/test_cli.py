"""The command-line runner finds the jobs and runs one."""

from __future__ import annotations

from fleetlens.__main__ import jobs, main


def test_runs_a_job_to_files(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["kind_counts", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
