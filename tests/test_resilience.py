"""Jobs produce the same result when shuffle output is lost, as happens on executor failure."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from ipanchor.registry import QUERIES
from tests.comparing import assert_matches_definition

_FAILURE_INTERVAL_SECONDS = 1.5


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering the only executor's shuffle output."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(_FAILURE_INTERVAL_SECONDS):
            tracker.removeOutputsOnExecutor("driver")

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


def count_retried_stages(spark: SparkSession, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return sum(stage.currentAttemptId > 0 for stage in stages if stage)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", ["locate_ips_all_countries", "dense_name_clusters"])
def test_result_is_correct_after_shuffle_output_loss(
    spark, as_at_scale, awkward_dir, name
):
    spark.sparkContext.setJobGroup(name, "under repeated losses")
    with losing_shuffle_output(spark):
        result_df = QUERIES[name](spark, awkward_dir).checkpoint()
    assert count_retried_stages(spark, name) > 0
    assert_matches_definition(result_df, name, awkward_dir)
