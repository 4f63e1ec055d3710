"""Context managers that collect Spark stage metrics for a block of code."""

from contextlib import contextmanager
from uuid import uuid4


def track_shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_input_rows(spark):
    """Yield a list that is filled on exit with the number of rows each stage read from files."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(spark, measure):
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    counts.extend(
        measure(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids
    )
    assert counts
