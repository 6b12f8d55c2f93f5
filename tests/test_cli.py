from feedkit.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 40
    assert all("\t" in line and line.split("\t", 1)[1] for line in lines)


def test_runs_a_job_and_writes_its_result(spark, tables_dir, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["reject_reason_counts", tables_dir, "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() == 5
