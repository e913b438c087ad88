"""The command-line runner writes a job's result."""

from caresift.__main__ import main


def test_runs_a_job_to_parquet_and_csv(spark, small, tmp_path):
    main(["program_counts_by_clinic", "--tables", small, "--out", str(tmp_path / "pq"), "--as-of", "2026-12-31"])
    assert spark.read.parquet(str(tmp_path / "pq")).count() > 0
    main(["late_rows_report", "--tables", small, "--out", str(tmp_path / "csv"), "--format", "csv"])
    assert any(p.name.startswith("clinic=") for p in (tmp_path / "csv").iterdir())
