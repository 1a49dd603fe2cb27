"""Measure the input and shuffle volume of a block of code using Spark's stage metrics."""

import contextlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import SparkSession


@contextlib.contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``rows_read`` and ``bytes_shuffled`` on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = map(spark.sparkContext.statusTracker().getJobInfo, job_ids)
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
