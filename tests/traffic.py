"""Test helper for collecting Spark shuffle and output metrics."""

from collections import Counter
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def traffic(spark):
    """Yield a Counter populated on exit with the block's `shuffled_bytes` and `written_rows`."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # Spark evicts skipped stages from its status store early, so ignore those no longer tracked.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled_bytes=stage.shuffleWriteBytes(), written_rows=stage.outputRecords()
        )
