"""Intermediate tables: one is left of a job, and none of those it made on the way."""

import os

import pytest

from anemo.session import checkpoint_root, discard, settled, stage


def staged(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    return {name for name in os.listdir(folder) if name.startswith("anemo-stage-")}


def test_a_job_leaves_only_its_result(spark):
    def job():
        first = stage(spark.range(10))
        return stage(first.union(first)).distinct()

    checkpoint_root(spark)
    before = staged(spark)
    kept = settled(spark, job)
    assert kept.count() == 10 and len(staged(spark) - before) == 1
    discard(kept)
    assert staged(spark) == before


def test_a_broken_off_job_leaves_nothing(spark):
    def job():
        stage(spark.range(10))
        raise RuntimeError("made up for the test")

    before = staged(spark)
    with pytest.raises(RuntimeError):
        settled(spark, job)
    assert staged(spark) == before


def test_jobs_within_jobs_and_other_tables_stay(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/own")
    before = staged(spark)
    outer = settled(spark, lambda: settled(spark, lambda: stage(spark.range(5))).filter("id > 1"))
    assert outer.count() == 3 and len(staged(spark) - before) == 1
    discard(spark.read.parquet(f"{tmp_dir}/own"))
    assert spark.read.parquet(f"{tmp_dir}/own").count() == 3
