"""Helpers for collecting Spark stage metrics and generating benchmark data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter filled on exit with completed ``tasks`` and shuffled ``rows``/``bytes``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, so they may be missing.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(),
                rows=stage.shuffleWriteRecords(),
                bytes=stage.shuffleWriteBytes(),
            )


def make_mostly_disjoint_vectors(
    spark: SparkSession, n_vectors: int, n_terms: int = 20
) -> DataFrame:
    """Generate unit vectors with 128-character terms. Only the first two share any terms."""
    terms = f"transform(sequence(1, {n_terms}), n -> sha2(concat(greatest(id, 1), '-', n), 512))"
    weights = f"map_from_arrays({terms}, array_repeat(sqrt(1 / {n_terms}), {n_terms})) AS weights"
    vectors = spark.range(n_vectors)
    return vectors.selectExpr(
        "id AS vector_id", "id AS `group`", "1L AS copies", weights
    )
