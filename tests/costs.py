"""Helpers for measuring shuffle volume and memory usage from Spark stage metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """A stage's task count, shuffle write records and bytes, and peak execution memory summed across tasks."""

    tasks: int
    shuffled_rows: int
    shuffled_bytes: int
    memory: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the metrics of each stage it executed."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Skipped stages may already have been evicted from the status store.
    attempts = (
        store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    )
    return [
        StageMetrics(
            attempt.numCompleteTasks(),
            attempt.shuffleWriteRecords(),
            attempt.shuffleWriteBytes(),
            attempt.peakExecutionMemory(),
        )
        for attempt in attempts
    ]


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to reproduce the query plans of large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
