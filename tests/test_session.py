"""Tests for running independent Spark jobs concurrently."""

import threading

import pytest

from reviewloom.session import run_concurrently
from tests.builders import Stopped


def test_concurrent_jobs_inherit_scheduler_pool_and_finish_before_error_is_raised(
    spark,
):
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=60)
    results = {}

    def count_rows(name, df):
        barrier.wait()
        if name == "failing":
            raise Stopped(name)
        results[name] = (df.count(), sc.getLocalProperty("spark.scheduler.pool"))

    inputs = {"failing": spark.range(1), "two": spark.range(2), "three": spark.range(3)}
    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        with pytest.raises(Stopped):
            run_concurrently(spark, count_rows, inputs)
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == {"two": (2, "nightly"), "three": (3, "nightly")}
