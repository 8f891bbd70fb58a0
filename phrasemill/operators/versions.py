"""Deduplication and change detection for redelivered and versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    when,
)

_SALT_BUCKETS = 256


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``keys``, keeping the first row seen."""
    return (deduplicate_with_salt(df, keys) if df.isStreaming else df).dropDuplicates(
        list(keys)
    )


def deduplicate_with_salt(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partially deduplicate a stream on ``keys``, keeping one row per key and salt bucket.

    Unlike batch queries, streaming queries do not drop duplicates before the shuffle, so a heavily
    redelivered row would overload one task. Salting by input partition spreads out that skew.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS)
    return salted.dropDuplicates([*keys, "_lane"]).drop("_lane")


def digest(*columns: str) -> Column:
    """Hash ``columns`` with SHA-256 into a compact key for streaming state."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def get_latest_versions(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each ``key``.

    Using an aggregate rather than a window reduces keys with many versions before the shuffle.
    """
    latest_row = max_by(struct(*df.columns), struct(*order_by)).alias("row")
    return df.groupBy(key).agg(latest_row).select("row.*")


def detect_changes(
    stored: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return ``old`` and ``new`` structs for each key that ``incoming`` inserts or updates.

    ``old`` is null for inserts. Versions no newer than the stored one are ignored, so late and
    duplicate deliveries are safe. Nulls in ``order_by`` sort as oldest.
    """

    def get_version(side: str) -> Column:
        return struct(*(col(side)[name].alias(name) for name in order_by))

    new = get_latest_versions(incoming, key, order_by).select(
        key, struct(*incoming.columns).alias("new")
    )
    old = stored.select(key, struct(*stored.columns).alias("old"))
    joined = new.join(old, key, "left")
    return joined.where(
        isnull("old") | (get_version("new") > get_version("old"))
    ).select("old", "new")


def to_signed_deltas(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from each old row with ``sign`` -1 and each new row with ``sign`` 1.

    Sum these deltas to update counts incrementally. Updates that leave ``columns`` unchanged
    produce no rows.
    """

    def project_columns(side: str) -> Column:
        projected = struct(*(col(side)[name].alias(name) for name in columns))
        return when(isnotnull(side), projected)

    relevant_changes = changes.where(
        ~project_columns("old").eqNullSafe(project_columns("new"))
    )
    rows_by_sign = create_map(
        lit(-1), project_columns("old"), lit(1), project_columns("new")
    )
    deltas = relevant_changes.select(explode(rows_by_sign).alias("sign", "row"))
    return deltas.where(isnotnull("row")).select("row.*", "sign")
