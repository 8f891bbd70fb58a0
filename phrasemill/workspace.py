"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from phrasemill.session import is_local, temporary_defaults
from phrasemill.sources.filesystem import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once a table is written. Without this setting they would
# accumulate on executor disks until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_folders: dict[str, str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, made ready for checkpoints.

    A local session without the setting gets a temporary folder. A cluster does not, because its
    executors could not read each other's files there.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="phrasemill-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary data that is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_folders:
        scratch_dir = new_shared_path(spark, "scratch")
        HadoopPath(spark, scratch_dir).create_temporary_folder()
        _scratch_folders[app_id] = scratch_dir
    return f"{_scratch_folders[app_id]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def cached(*dfs: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        for df in dfs:
            df.persist()
        yield
    finally:
        for df in dfs:
            df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, for reuse or to truncate a long lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but uses Parquet for compression, column pruning and size statistics.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With iterative
    self-joins, the estimates quickly grow to millions of digits and query planning stalls.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def loop_state() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize_as_table`` variant that retains only the latest iteration's state.

    Each table has its own directory, deleted once the next table is written or the block exits.
    """
    with ExitStack() as current_cleanup:

        def materialize_state(df: DataFrame) -> DataFrame:
            state_dir = scratch_path(df.sparkSession, "state")
            with ExitStack() as next_cleanup:
                next_cleanup.enter_context(
                    HadoopPath(df.sparkSession, state_dir).passing_folder()
                )
                state_df = _write_and_reload(df, f"{state_dir}/table")
                current_cleanup.close()
                current_cleanup.push(next_cleanup.pop_all())
            return state_df

        yield materialize_state


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
