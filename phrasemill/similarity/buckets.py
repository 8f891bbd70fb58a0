"""Generate pairs of vectors that share a bucket, with bounded work per join key.

A *posting* assigns one vector's signature to one bucket. To handle skew, an oversized bucket is
split into blocks, and each pair of blocks (a *tile*) becomes a separate join key. This distributes
the bucket across the cluster without skipping any pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from phrasemill.operators.joins import (
    collect_if_small,
    join_dimension,
    canonicalize_pair,
    with_suffix,
)
from phrasemill.session import task_count
from phrasemill.workspace import materialize

TILE_SIDE = 2048
PAIR = ("vector_id_a", "vector_id_b")

_TILE = ["bucket", "row", "column"]


def to_postings(vectors: DataFrame) -> DataFrame:
    """Explode ``buckets`` to a row per ``bucket``, with its index ``at`` and ``previous`` bucket."""
    exploded = vectors.select("*", posexplode("buckets").alias("at", "bucket"))
    return exploded.withColumn("previous", get("buckets", col("at") - 1)).drop(
        "buckets"
    )


@dataclass(frozen=True)
class Buckets:
    """Bucketed ``postings`` with skew-aware pair generation.

    ``crowded`` holds the ``bucket`` and ``size`` of buckets larger than ``tile_side``, if any.
    A join ``condition`` can reference the columns of both postings, suffixed ``_a`` and ``_b``.
    """

    postings: DataFrame
    crowded: DataFrame | None
    tile_side: int

    @classmethod
    def of(cls, postings: DataFrame, tile_side: int = TILE_SIDE) -> Buckets:
        """Count postings per bucket to identify oversized buckets."""
        sizes = postings.groupBy("bucket").agg(count("*").alias("size"))
        oversized = sizes.where(col("size") > tile_side)
        collected = collect_if_small(oversized)
        if collected is None:
            return cls(postings, materialize(oversized), tile_side)
        return cls(
            postings, None if collected.isEmpty() else broadcast(collected), tile_side
        )

    def pairs(self, condition: Column) -> DataFrame:
        """Return distinct pairs that share a bucket and satisfy ``condition``, smaller id first."""
        is_ordered = col(PAIR[0]) < col(PAIR[1])
        if self.crowded is None:
            return _join_postings(
                self.postings, self.postings, ["bucket"], is_ordered & condition
            ).distinct()

        unskewed = join_dimension(self.postings, self.crowded, "bucket", "anti")
        blocks = self._with_blocks(self.postings, "blocks").where("blocks > 1")
        left = _replicate_to_tiles(
            blocks, "row", "column", sequence(_hash_block_id(), col("blocks") - 1)
        )
        right = _replicate_to_tiles(
            blocks, "column", "row", sequence(lit(0), _hash_block_id())
        )
        is_unique_pair = is_ordered | (col("row_a") < col("column_a"))
        tiled_pairs = _join_postings(
            left, right, _TILE, is_unique_pair & condition
        ).select(*canonicalize_pair(*PAIR))
        return (
            _join_postings(unskewed, unskewed, ["bucket"], is_ordered & condition)
            .union(tiled_pairs)
            .distinct()
        )

    def pairs_with(self, other: Buckets, condition: Column) -> DataFrame:
        """Like ``pairs``, but pair these vectors (``_a``) with those of ``other`` (``_b``)."""
        if self.crowded is None and other.crowded is None:
            return _join_postings(
                self.postings, other.postings, ["bucket"], condition
            ).distinct()

        def tile_postings(source: Buckets, target: Buckets, *axes: str) -> DataFrame:
            blocks = target._with_blocks(
                source._with_blocks(source.postings, "blocks"), "far_blocks"
            )
            return _replicate_to_tiles(
                blocks, *axes, sequence(lit(0), col("far_blocks") - 1)
            )

        left = tile_postings(self, other, "row", "column")
        right = tile_postings(other, self, "column", "row")
        return _join_postings(left, right, _TILE, condition).distinct()

    def thinned(self, group_size: int, deals: int) -> Buckets:
        """Salt each oversized bucket into random groups of about ``group_size``, ``deals`` times.

        Pairing the result takes linear time, but on its own misses most pairs in those buckets.
        """
        with_sizes = join_dimension(self.postings, self.crowded, "bucket", "left")
        n_rounds = when(isnull("size"), 1).otherwise(deals)
        replicated = with_sizes.withColumn("deal", explode(sequence(lit(1), n_rounds)))
        n_groups = ceil(col("size") / group_size)
        salt = pmod(xxhash64("bucket", "deal", "vector_id"), n_groups)
        salted = replicated.withColumn("bucket", xxhash64("bucket", "deal", salt))
        return Buckets(salted.drop("size", "deal"), None, self.tile_side)

    def _with_blocks(self, postings: DataFrame, output_column: str) -> DataFrame:
        if self.crowded is None:
            return postings.withColumn(output_column, lit(1))
        n_blocks = ceil(col("size") / self.tile_side).cast("int").alias(output_column)
        with_counts = join_dimension(
            postings, self.crowded.select("bucket", n_blocks), "bucket", "left"
        )
        return with_counts.fillna(1, [output_column])


def _hash_block_id() -> Column:
    return pmod(F.hash("vector_id"), "blocks")


def _replicate_to_tiles(
    blocks: DataFrame, own_axis: str, other_axis: str, other_blocks: Column
) -> DataFrame:
    """Replicate each posting to the tiles that pair its block with ``other_blocks``.

    The partition count and join strategy are set explicitly because Spark would choose them by
    data size, while the cost here is dominated by comparisons.
    """
    tiled = blocks.withColumns(
        {own_axis: _hash_block_id(), other_axis: explode(other_blocks)}
    )
    return tiled.repartition(task_count(blocks.sparkSession), *_TILE).hint("merge")


def _join_postings(
    left: DataFrame, right: DataFrame, keys: list[str], condition: Column
) -> DataFrame:
    keys_match = [col(f"{key}_a") == col(f"{key}_b") for key in keys]
    # Skip pairs that also share the previous bucket, as they were already generated there.
    is_new_pair = coalesce(col("previous_a") != col("previous_b"), lit(True))
    joined = with_suffix(left, "_a").join(
        with_suffix(right, "_b"), [*keys_match, condition, is_new_pair]
    )
    return joined.select(*PAIR)
