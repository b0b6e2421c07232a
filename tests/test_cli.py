"""The command-line runner lists the jobs and writes a job's result."""

from eventide.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert "user_preference_features" in jobs and "timed_late_lines" in jobs
    assert all(callable(f) for f in jobs.values())


def test_run_writes_parquet(spark, small_dir, scratch):
    main(["orders_per_user", "--data", small_dir, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").columns == ["user_id", "n_orders"]
