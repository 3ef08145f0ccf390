"""Session helpers and the command-line runner."""

import os

import pytest

from shoplens import __main__ as cli
from shoplens.jobs import ALL_JOBS, BATCH_JOBS, STREAM_JOBS
from shoplens.session import run_dir, shared_dir, shuffle_partitions, state_partitions


def test_shared_dir_comes_from_the_session(spark):
    root = shared_dir(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(root)


def test_shuffle_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert state_partitions(spark) == spark.sparkContext.defaultParallelism
    assert state_partitions(spark, 5) == 5


def test_job_names_are_unique_and_complete():
    assert not set(BATCH_JOBS) & set(STREAM_JOBS)
    assert len(ALL_JOBS) == len(BATCH_JOBS) + len(STREAM_JOBS)


def test_cli_writes_a_report(spark, small_dir, tmp_path):
    out = os.path.join(str(tmp_path), "top")
    assert cli.main(["top_categories", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_cli_rejects_unknown_jobs(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", small_dir])
