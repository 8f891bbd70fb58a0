"""Partition rows into bounded-size blocks and cogroup them with a second DataFrame.

Joining every term of every document to a term table shuffles one row per term occurrence, twice.
A block of documents needs each distinct term only once, and the documents are never exploded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasemill.llm.ragged import run_offsets
from phrasemill.llm.tasks import Columns
from phrasemill.session import distribute_package

# Minimum number of entries that justifies the overhead of a separate task.
_MIN_ENTRIES = 50_000
_RESULT_ROWS = 10_000


def choose_block_count(spark: SparkSession, n_entries: int, block_entries: int) -> int:
    """Choose a block count that caps blocks near ``block_entries`` and keeps the cores busy."""
    cores = spark.sparkContext.defaultParallelism
    core_aligned_count = math.ceil(n_entries / block_entries / cores) * cores
    return max(
        min(
            core_aligned_count, math.ceil(n_entries / min(_MIN_ENTRIES, block_entries))
        ),
        1,
    )


def hash_block_id(key: str, n_blocks: int) -> Column:
    """Return a ``block`` id column computed from the hash of ``key``."""
    return pmod(xxhash64(key), lit(n_blocks)).cast("int").alias("block")


def partition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition so that each zero-based ``block`` id has its own partition."""
    return df.repartitionById(n_blocks, "block")


def map_cogrouped_blocks(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each ``left`` block and its matching, possibly empty, ``right`` block."""
    distribute_package(left.sparkSession)
    result_schema = StructType.fromDDL(schema)
    process_block = partial(_run, work, to_arrow_schema(result_schema))
    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    cogrouped = left.groupBy("block").cogroup(
        right.toDF(*right.columns).groupBy("block")
    )
    return cogrouped.applyInArrow(
        lambda lhs, rhs: process_block(lhs, rhs), result_schema
    )


def map_each_block(
    df: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``work`` to each block. Single-input version of ``map_cogrouped_blocks``."""
    distribute_package(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    process_block = partial(_run, work, to_arrow_schema(result_schema))
    return df.groupBy("block").applyInArrow(
        lambda block: process_block(block), result_schema
    )


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices whose total cost exceeds ``budget`` by at most one item."""
    slice_ids = (np.cumsum(costs) - costs) // budget
    return (slice(*bounds) for bounds in pairwise(run_offsets(slice_ids)))


def _run(
    work: Callable[..., Columns], schema: pa.Schema, *tables: pa.Table
) -> pa.Table:
    if not tables[0].num_rows:
        return schema.empty_table()
    result = pa.table(work(*map(_to_record_batch, tables)), schema=schema)
    return pa.Table.from_batches(result.to_batches(_RESULT_ROWS), schema)


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
