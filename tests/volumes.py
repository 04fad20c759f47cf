"""Collect Spark shuffle metrics for a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def shuffled(spark) -> Iterator[Counter]:
    """Yield a counter that is populated with shuffle metrics when the block exits.

    ``rows`` and ``bytes`` are shuffle write totals. ``tasks`` is the highest task count of any
    stage, and ``share`` is the highest average of shuffle records read per task in any stage.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, and those shuffled no data.
        if (
            stage_info := tracker.getStageInfo(stage_id)
        ) and stage_info.numCompletedTasks:
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
            metrics["tasks"] = max(metrics["tasks"], stage_info.numTasks)
            metrics["share"] = max(
                metrics["share"], stage.shuffleReadRecords() // stage_info.numTasks
            )
