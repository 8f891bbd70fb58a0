"""SparkSession setup and default configuration for text workloads."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Cap file listing parallelism. Spark would otherwise launch one task per file in a micro-batch,
# and each task result is far larger than the file status it contains.
LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}

# Settings that can be changed at runtime. None of them affect results.
RUNTIME_DEFAULTS = {
    # Size estimates ignore the growth from exploding text, so broadcast only on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "2MB",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A megabyte of compressed text is a lot of work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # This rule adds a non-empty filter before each explode, which would tokenise every text twice.
    "spark.sql.optimizer.excludedRules": (
        "org.apache.spark.sql.catalyst.optimizer.InferFiltersFromGenerate"
    ),
    # Lets identical stages reuse generated code across iterations.
    "spark.sql.codegen.useIdInClassName": "false",
    # Cap Arrow batches so that long texts don't need large buffers in the JVM or in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
    **LISTING_DEFAULTS,
}

# Streaming state retains every key seen, so use RocksDB to keep it off the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings that are fixed once a session has started.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Number of active contexts using each temporary setting, keyed by (session id, setting name).
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding explicitly configured settings."""
    defaults = dict(RUNTIME_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset settings and restore the session configuration on exit.

    Contexts may overlap across threads; a setting is unset when the last one using it exits.
    """
    with _settings_lock:
        keys = [(id(spark), name) for name in defaults]
        keys = [
            key
            for key in keys
            if key in _setting_ref_counts or spark.conf.get(key[1], None) is None
        ]
        _setting_ref_counts.update(keys)
        for _, name in keys:
            spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts.subtract(keys)
            for key in keys:
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(key[1])


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("phrasemill")
    if master is not None:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_DEFAULTS, **(settings or {})})
    spark = builder.getOrCreate()
    distribute_package(spark)
    return apply_defaults(spark)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the PYTHONPATH of local workers. On a cluster, use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            Path(__file__).parents[1],
        ]
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(map(str, filter(None, paths)))
        )
