"""Collect per-task metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    shuffled_bytes: int
    rows_received: int
    peak_memory: int
    rows_scanned: int


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with the metrics of every task run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    tasks = []
    sc.addJobTag(job_tag)
    try:
        yield tasks
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = (
        sc.statusTracker().getJobInfo(job_id)
        for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for metrics in (
            stage_tasks.apply(index).taskMetrics().get()
            for index in range(stage_tasks.size())
        ):
            shuffle_write = metrics.shuffleWriteMetrics()
            shuffle_read = metrics.shuffleReadMetrics()
            rows_scanned = metrics.inputMetrics().recordsRead()
            tasks.append(
                TaskMetrics(
                    shuffle_write.bytesWritten(),
                    shuffle_read.recordsRead(),
                    metrics.peakExecutionMemory(),
                    rows_scanned,
                )
            )
    assert tasks, "no task was recorded"
