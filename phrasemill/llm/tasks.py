"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.llm.ragged import run_offsets
from phrasemill.session import distribute_package, task_count

# Keep batches small: intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 20

Columns = dict[str, object]
Batches = Iterator[pa.RecordBatch]


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *extra_cols
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in batches of at most ``batch_bytes`` plus one row."""
    distribute_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
        ):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a stateless ``func`` to each batch, with the same batching as ``map_partitions``."""
    return map_partitions(df, partial(map, func), schema, batch_bytes)


def map_column(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Array],
    result_type: str,
    *input_cols: Column,
) -> Column:
    """Build a column for ``df`` by applying ``func`` to batches of the named ``input_cols``.

    All other columns stay in the JVM, regardless of their names and types.
    """
    distribute_package(df.sparkSession)

    def process_batch(values: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(values)
        return pa.concat_arrays(
            [func(chunk) for chunk in _split_batch(batch, BATCH_BYTES)]
        )

    return arrow_udf(process_batch, result_type)(struct(*input_cols))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    min_tasks: int = 1,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    The caller must bound the group size. Multiple small groups are batched into one call.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
                yield func(pa.concat_batches([*pending, batch[:last_group_start]]))
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield func(pa.concat_batches(pending))

    n_tasks = max(task_count(df.sparkSession), min_tasks)
    partitioned = df.repartition(n_tasks, key).sortWithinPartitions(key)
    return map_partitions(partitioned, process_groups, schema)


def _replace_invalid_utf8(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace invalid UTF-8 sequences, which Spark strings can contain, with U+FFFD."""
    for index, column in enumerate(batch.columns):
        try:
            column.validate(full=column.type in (pa.string(), pa.large_string()))
        except pa.ArrowInvalid:
            values = column.cast(pa.binary()).to_pylist()
            sanitized = pa.array(
                [v and v.decode(errors="replace") for v in values], column.type
            )
            batch = batch.set_column(index, batch.field(index), sanitized)
    return batch


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Batches:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets((np.cumsum(row_bytes) - row_bytes) // batch_bytes)
    ):
        yield _replace_invalid_utf8(batch[start:end])
