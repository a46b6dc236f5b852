"""Helpers for collecting Spark task metrics from a block of test code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Row counts for total input, total shuffle write and the largest shuffle read by a single task."""

    rows_read: int = 0
    rows_shuffled: int = 0
    busiest_task: int = 0


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for the jobs started within the block. Values are populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = WorkloadMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(
            stage_id, 0, tracker.getStageInfo(stage_id).numTasks
        )
        for index in range(tasks.size()):
            task_metrics = tasks.apply(index).taskMetrics().get()
            metrics.rows_read += task_metrics.inputMetrics().recordsRead()
            metrics.rows_shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.busiest_task = max(
                metrics.busiest_task, task_metrics.shuffleReadMetrics().recordsRead()
            )
