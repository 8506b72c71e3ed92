"""Collect shuffle and memory metrics for the Spark jobs run in a `with` block."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    # Highest peak execution memory of any stage, summed over that stage's tasks.
    memory: int = 0


@contextmanager
def measured(spark):
    """Yield an ExecutionMetrics instance that is populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.memory = max(metrics.memory, stage.peakExecutionMemory())
