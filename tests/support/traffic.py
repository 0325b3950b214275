"""Measure an action's shuffle volume and result size using Spark task metrics."""

from contextlib import suppress
from types import SimpleNamespace
from uuid import uuid4

from py4j.protocol import Py4JJavaError


def measure_data_transfer(spark, action):
    """Run ``action`` and return its shuffled row count and the result bytes sent to the driver."""
    sc = spark.sparkContext
    status_store = sc._jsc.sc().statusStore()

    def run_marker_job():
        job_group = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(job_group)
        return max(sc.statusTracker().getJobInfo(job_id).stageIds)

    start_stage_id, stages = run_marker_job(), []
    action()
    for stage_id in range(start_stage_id + 1, run_marker_job()):
        with suppress(Py4JJavaError):
            stages.append(status_store.lastStageAttempt(stage_id))
    # Spark evicts skipped stages first, then the oldest. If the start marker is still in the
    # status store, none of the action's executed stages has been evicted.
    assert status_store.lastStageAttempt(start_stage_id).stageId() == start_stage_id
    return SimpleNamespace(
        shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
        result_bytes=sum(stage.resultSize() for stage in stages),
    )
