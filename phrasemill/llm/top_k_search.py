"""Exact top-k inner product search: each query block is run against one M-tree per shard."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, desc, isnotnull, lit, size
from pyspark.sql.types import IntegralType

from phrasemill.llm.metric_tree import PAGE_ENTRIES, MetricTree
from phrasemill.llm.vectors import (
    compute_block_counts,
    explode_range,
    is_finite,
    to_matrix,
    with_block,
)
from phrasemill.operators.ranking import top_k
from phrasemill.session import distribute_package, task_count
from phrasemill.workspace import materialize_as_table

# Squared norms below these limits guarantee that inner products do not overflow the score type.
_MAX_SQUARED_NORM = {"long": 9e18, "double": 1e300}

_SEARCH_GROUP_KEYS = ("dimension", "shard", "block")


def find_top_k_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    page_entries: int = PAGE_ENTRIES,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are exact integers if both hold
    integer vectors, and doubles otherwise. Ranks start at 1, ties go to the smaller id, and a query
    never matches its own id. Each tree is built once, and a task holds one shard and one query
    block in memory at a time.

    A row is dropped if its id is null, or if its vector is null, is not finite or has a squared
    norm that would overflow the score type. Vectors of different dimensions are not compared. Rows
    are deduplicated, and queries with the same id share one result list. Other columns are ignored.
    The result is empty if either input is empty.
    """
    if k < 1 or page_entries < 2:
        raise ValueError("k must be at least 1 and page_entries at least 2.")
    spark = embeddings.sparkSession
    distribute_package(spark)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, embeddings)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    valid_queries = _filter_valid_vectors(queries, score_type)
    valid_embeddings = _filter_valid_vectors(embeddings, score_type)
    block_counts = compute_block_counts(
        valid_embeddings, ["dimension"], shard_rows, "shards"
    ).join(
        compute_block_counts(valid_queries, ["dimension"], block_rows, "blocks"),
        "dimension",
    )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = MetricTree(
            shard["id"].to_numpy(), to_matrix(shard["vector"]), page_entries
        )
        keys = shard.select(["dimension", "shard", "blocks"])[:1]
        return keys.append_column("tree", [[pickle.dumps(tree)]])

    shards = with_block(valid_embeddings, block_counts, ["dimension"], "shards")
    shards = shards.withColumnRenamed("block", "shard")
    trees = shards.groupBy("dimension", "shard").applyInArrow(
        build_tree, "dimension int, shard long, blocks long, tree binary"
    )
    query_blocks = with_block(valid_queries, block_counts, ["dimension"], "blocks")
    grouped_trees, grouped_queries = (
        df.repartition(task_count(spark), *_SEARCH_GROUP_KEYS).groupBy(
            *_SEARCH_GROUP_KEYS
        )
        for df in (
            trees.withColumn("block", explode_range("blocks")),
            query_blocks.withColumn("shard", explode_range("shards")),
        )
    )
    candidates = grouped_trees.cogroup(grouped_queries).applyInArrow(
        lambda tree, query_block: _search(tree, query_block, k, score_type),
        f"query_id long, vec_id long, score {score_type}",
    )
    ranked = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    vector = col("embedding")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    in_range = is_finite(vector) & (squared_norm < _MAX_SQUARED_NORM[score_type])
    valid_vectors = df.where(isnotnull("vec_id") & in_range).select(
        col("vec_id").cast("long").alias("id"),
        vector.cast(f"array<{score_type}>").alias("vector"),
        size(vector).alias("dimension"),
    )
    return materialize_as_table(valid_vectors.distinct())


def _search(tree: pa.Table, query_block: pa.Table, k: int, score_type: str) -> pa.Table:
    if not tree.num_rows or not query_block.num_rows:
        empty = np.zeros(0, np.int64)
        return pa.table(
            {"query_id": empty, "vec_id": empty, "score": empty.astype(score_type)}
        )
    query_ids = query_block["id"].to_numpy()
    neighbors = pickle.loads(tree["tree"][0].as_py()).search(
        query_ids, to_matrix(query_block["vector"]), k
    )
    is_filled = neighbors.filled()
    matches = {"vec_id": neighbors.ids[is_filled], "score": neighbors.scores[is_filled]}
    return pa.table(
        {"query_id": np.repeat(query_ids, is_filled.sum(axis=1)), **matches}
    )
