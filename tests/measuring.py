"""Test helper for collecting Spark shuffle-write and output record counts."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``shuffled`` and ``stored`` by enclosed jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }:
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            shuffled=metrics.shuffleWriteRecords(), stored=metrics.outputRecords()
        )
