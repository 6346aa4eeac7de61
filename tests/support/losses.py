"""Run queries with injected shuffle output loss to simulate executor failures."""

from __future__ import annotations

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import collect_rows
from tests.support.exports import Query
from tests.support.rows import Row


@contextmanager
def _inject_shuffle_loss(spark):
    """Simulate executor loss by unregistering all shuffle output once per job, while a stage is partly complete.

    Yields a function that returns whether any stage has been retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    affected_job_ids = set()

    def get_stages(job_id):
        job_info = status_tracker.getJobInfo(job_id)
        return filter(
            None,
            map(status_tracker.getStageInfo, job_info.stageIds if job_info else []),
        )

    def drop_shuffle_outputs():
        while not stop_event.wait(0.005):
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                if any(
                    0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks
                    for stage in get_stages(job_id)
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.add(job_id)

    injector_thread = threading.Thread(target=drop_shuffle_outputs)
    injector_thread.start()
    try:
        yield lambda: any(
            stage.currentAttemptId
            for job_id in list(affected_job_ids)
            for stage in get_stages(job_id)
        )
    finally:
        stop_event.set()
        injector_thread.join()


def run_with_shuffle_loss(
    spark: SparkSession, data_dir: str, query: Query
) -> list[Row]:
    """Run a query repeatedly until shuffle loss triggers a stage retry, and return the rows from that run."""
    # Stages must have more tasks than can run concurrently.
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for _ in range(20):
        with _inject_shuffle_loss(session) as has_stage_retry:
            rows = collect_rows(query(session, data_dir))
            if has_stage_retry():
                return rows
    pytest.fail("every stage finished before its input could be taken away")
