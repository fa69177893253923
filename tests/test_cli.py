"""The command-line entry point."""

from scarcity.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_manufacturers" in listed and listed == job_names()


def test_writes_a_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_manufacturers", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
