"""Sorting, top-k and consecutive row numbering, without moving a whole group into one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    when,
)

from phrasemill.functions.expressions import ColumnOrName, array_literal, as_column
from phrasemill.operators.joins import broadcast_if_small, join_dimension
from phrasemill.workspace import materialize, materialize_as_table

_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition id
# in the bits above them.
_ROW_OFFSET_BITS = 33

RowEnricher = Callable[[DataFrame], DataFrame]


def sort_descending(
    df: DataFrame, measure: ColumnOrName, *tie_breakers: str
) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tie_breakers`` ascending, with nulls last."""
    return df.orderBy(as_column(measure).desc(), *map(asc_nulls_last, tie_breakers))


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each ``by`` group in ``order``, with a one-based ``rank``.

    Every task limits each group to ``k`` rows before the shuffle, so a large group never lands in
    a single partition. Spark does this automatically for small ``k`` (``WindowGroupLimit`` in the
    plan); for larger ``k`` the groups are first salted with the input partition id.
    """

    def limit_per_group(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("rank", rank).where(col("rank") <= k)

    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        salted_df = df.withColumn("_salt", spark_partition_id())
        df = limit_per_group(materialize(salted_df), [*by, "_salt"]).drop(
            "_salt", "rank"
        )
    return limit_per_group(df, by)


def number_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    output_column: str,
    enrich: RowEnricher | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order as ``output_column``.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected, to compute each partition's starting offset. The numbered rows are checkpointed,
    along with any columns that ``enrich`` adds after the shuffle.
    """
    indexed_df = _with_monotonic_id(df, order, output_column)
    return _make_ids_consecutive(
        materialize(enrich(indexed_df) if enrich else indexed_df), output_column
    )


def collect_row_numbers_by_key(
    df: DataFrame, order: Sequence[ColumnOrName], key: str, output_column: str
) -> DataFrame:
    """Collect each non-null ``key``'s row numbers into a sorted array in ``output_column``.

    Numbering matches ``number_rows``. Rows with a null key are counted, but only the last one in
    each partition is stored.
    """
    dedup_key = when(isnotnull(key), col(output_column)).otherwise(
        shiftright(output_column, _ROW_OFFSET_BITS)
    )
    deduped_df = (
        _with_monotonic_id(df, order, output_column)
        .groupBy(key, dedup_key)
        .agg(F.max(output_column).alias(output_column))
        .select(key, output_column)
    )
    numbered_df = _make_ids_consecutive(
        materialize_as_table(deduped_df), output_column
    ).where(isnotnull(key))
    # A key's rows are spread across partitions, so map-side aggregation would not help.
    return (
        numbered_df.repartition(key)
        .groupBy(key)
        .agg(sort_array(collect_list(output_column)).alias(output_column))
    )


def _with_monotonic_id(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(output_column, monotonically_increasing_id())


def _make_ids_consecutive(df: DataFrame, id_column: str) -> DataFrame:
    partition_id = shiftright(id_column, _ROW_OFFSET_BITS).cast("int")
    row_offset = col(id_column).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    sizes = dict(df.groupBy(partition_id).agg(F.max(row_offset) + 1).collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return df.withColumn(
        id_column, array_literal(list(offsets), "long")[partition_id] + row_offset
    )


def number_within_groups(
    df: DataFrame,
    group: str,
    order: Sequence[ColumnOrName],
    within_group_column: str,
    global_column: str,
    enrich: RowEnricher | None = None,
) -> DataFrame:
    """Add zero-based row numbers, both within each group and globally, with the null group last.

    A large group spans many range partitions, so ``within_group_column`` is computed by
    subtracting the group's first global row number from ``global_column``.
    """
    numbered_df = number_rows(
        df, [asc_nulls_last(group), *order], global_column, enrich
    )
    group_offsets = broadcast_if_small(
        numbered_df.groupBy(group).agg(F.min(global_column).alias(within_group_column))
    )
    return join_dimension(numbered_df, group_offsets, group).withColumn(
        within_group_column, col(global_column) - col(within_group_column)
    )
