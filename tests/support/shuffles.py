"""Helpers for measuring Spark shuffle writes."""

import uuid


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the shuffle bytes written by its jobs, excluding jobs from other threads."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = [
        context.statusTracker().getJobInfo(job)
        for job in jvm_context.statusTracker().getJobIdsForTag(tag)
    ]
    assert jobs, "the action ran no job"
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if context.statusTracker().getStageInfo(stage)
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
    )
