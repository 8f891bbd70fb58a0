"""Parquet folders that are partitioned and sorted by a key, so that lookups read little."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from phrasemill.operators.joins import build_key_prefilter
from phrasemill.session import task_count
from phrasemill.workspace import materialize

# The name of the partition column says how many shards there are, and by which key.
_SHARD_COLUMN_PATTERN = re.compile(r"shard_of_(\d+)_by_(\w+)")


def write(rows: DataFrame, path: str, keys: Sequence[str]) -> StructType:
    """Write one sorted shard for each task of a shuffle; returns the schema to read them with."""
    if not keys:
        rows.write.parquet(path)
        return rows.schema
    n_shards = task_count(rows.sparkSession)
    name = f"shard_of_{n_shards}_by_{'_'.join(keys)}"
    # Unlike a plain shuffle, this splits the shard of a hot key over several tasks.
    placed = rows.hint("rebalance", n_shards, *keys).withColumn(
        name, _shard_id(keys, n_shards)
    )
    placed.sortWithinPartitions(name, *keys).write.partitionBy(name).parquet(path)
    # Without rows there would be no file to hold the schema.
    rows.limit(0).write.mode("ignore").parquet(f"{path}/{name}=0")
    return placed.schema


def write_sorted(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write rows that are too few to shard, each file in order of ``keys``."""
    (rows.sortWithinPartitions(*keys) if keys else rows).write.parquet(path)


def drop_shard_columns(rows: DataFrame) -> DataFrame:
    """The table's own columns."""
    return rows.drop(*filter(_SHARD_COLUMN_PATTERN.fullmatch, rows.columns))


def build_pruning_filter(
    stored: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """A step that cuts ``stored``, or changes to it, down to at least the ``wanted`` keys.

    Their shards become a partition filter and their range a filter on the files' statistics.
    """
    wanted = materialize(
        wanted.select(
            *(col(k).cast(stored.schema[k].dataType) for k in keys)
        ).distinct()
    )
    layouts = filter(None, map(_SHARD_COLUMN_PATTERN.fullmatch, stored.columns))
    counts = {
        layout[0]: int(layout[1]) for layout in layouts if layout[2] == "_".join(keys)
    }
    touched = (
        collect_set(_shard_id(keys, count)).alias(name)
        for name, count in counts.items()
    )
    leading = col(keys[0])
    extent = wanted.agg(F.min(leading), F.max(leading), *touched).first()
    in_range = leading.between(extent[0], extent[1]) | leading.isNull()
    narrow = build_key_prefilter(wanted, keys)

    def prune(rows: DataFrame) -> DataFrame:
        for name in counts.keys() & rows.columns:
            rows = rows.where(
                f"{name} IN ({', '.join(map(str, extent[name] or [-1]))})"
            )
        return narrow(drop_shard_columns(rows).where(in_range))

    return prune


def _shard_id(keys: Sequence[str], n_shards: int) -> Column:
    """The task that a shuffle by ``keys`` chooses, so that a shard is mostly a single file."""
    return pmod(F.hash(*keys), lit(n_shards))
