"""Helpers that collect input and shuffle metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    read: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics summed over all stages run in the ``with`` block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    first_stage_id = _get_next_stage_id(spark)
    yield metrics
    for stage_id in range(first_stage_id, _get_next_stage_id(spark)):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = context.statusStore().lastStageAttempt(stage_id)
            metrics.read += attempt.inputRecords()
            metrics.shuffled += attempt.shuffleWriteRecords()
            metrics.shuffled_bytes += attempt.shuffleWriteBytes()


def measure_max_task_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the maximum number of input plus shuffle rows read by any task."""
    store = spark.sparkContext._jsc.sc().statusStore()
    first_stage_id = _get_next_stage_id(spark)
    max_rows = 0
    action()
    for stage_id in range(first_stage_id, _get_next_stage_id(spark)):
        tasks = store.taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            if (metrics_option := tasks.next().taskMetrics()).isDefined():
                metrics = metrics_option.get()
                max_rows = max(
                    max_rows,
                    metrics.inputMetrics().recordsRead()
                    + metrics.shuffleReadMetrics().recordsRead(),
                )
    return max_rows


def _get_next_stage_id(spark: SparkSession) -> int:
    """Run a trivial job with an empty result to determine the next stage ID."""
    spark.range(0, 1, 1, 1).filter("id < 0").collect()
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().jobsList(None).head().stageIds().head() + 1
