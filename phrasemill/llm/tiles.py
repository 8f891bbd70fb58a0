"""Split arbitrarily large buckets into bounded-size tiles that cover every pair in a bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from phrasemill.operators.joins import join_dimension

# The side of every row in a single-block tile. Two-block tiles use sides 1 and 2.
BOTH_SIDES = 3


def replicate_to_tiles(
    members: DataFrame, block_rows: int, settled: Column | None = None
) -> DataFrame:
    """Replicate each ``(bucket, node)`` row to every ``tile`` that needs it, with its ``side``.

    Each bucket is hash-partitioned into blocks of about ``block_rows`` rows, and a tile holds one
    or two blocks. Two rows should be compared only in the tile where the bitwise OR of their sides
    is ``BOTH_SIDES``. Rows where ``settled`` is true are not paired with each other, so their cost
    grows linearly with their count. Buckets with no pairs to compare are dropped.
    """
    members = members.withColumn("_settled", lit(False) if settled is None else settled)
    bucket_sizes = members.groupBy("bucket").agg(
        count_if(~col("_settled")).alias("open"), count_if("_settled").alias("closed")
    )
    block_counts = bucket_sizes.where("open > 0 AND open + closed > 1").select(
        "bucket",
        ceil(col("open") / block_rows).alias("_open"),
        ceil(col("closed") / block_rows).alias("_closed"),
    )
    n_unsettled_blocks = col("_open")
    n_settled_blocks = col("_closed")
    is_settled = col("_settled")
    row_hash = xxhash64("node", "bucket")
    block_id = when(is_settled, n_unsettled_blocks + pmod(row_hash, n_settled_blocks))
    n_replicas = when(is_settled, n_unsettled_blocks).otherwise(
        n_unsettled_blocks + n_settled_blocks
    )
    replicated = join_dimension(members, block_counts, "bucket").select(
        "*",
        block_id.otherwise(pmod(row_hash, n_unsettled_blocks)).alias("_own"),
        explode(sequence(lit(0), n_replicas - 1)).alias("_other"),
    )
    side = when(expr("_own < _other"), 1).when(expr("_own > _other"), 2)
    tile_id = xxhash64("bucket", least("_own", "_other"), greatest("_own", "_other"))
    tiles = replicated.withColumns(
        {"tile": tile_id, "side": side.otherwise(BOTH_SIDES)}
    )
    return tiles.drop("_settled", "_open", "_closed", "_own", "_other")
