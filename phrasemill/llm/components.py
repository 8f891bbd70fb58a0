"""Distributed connected components of a duplicate graph. No component has to fit in one task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from phrasemill.llm.tasks import Batches, Columns, map_partitions
from phrasemill.llm.words import mix
from phrasemill.operators.joins import join_dimension, canonicalize_pair, with_suffix
from phrasemill.workspace import materialize_as_table

# A node represents all rows with identical content. ``least`` is the minimum row id known to be
# reachable from an edge.
EDGE_SCHEMA = "node_a long, node_b long, least long"

EDGES_PER_TASK = 500_000


def build_spanning_edges(
    nodes: np.ndarray, min_ids: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Columns:
    """Reduce the index pairs ``(a, b)`` to a spanning forest, emitting at most one edge per node."""
    return build_root_edges(nodes, min_ids, merge_roots(np.arange(len(nodes)), a, b))


def build_root_edges(
    nodes: np.ndarray, min_ids: np.ndarray, roots: np.ndarray
) -> Columns:
    """Build an edge from each non-root node to its root. ``roots`` holds indices into ``nodes``."""
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    edge_min_ids = np.minimum(min_ids[non_roots], min_ids[roots[non_roots]])
    return {
        "node_a": nodes[non_roots],
        "node_b": nodes[roots[non_roots]],
        "least": edge_min_ids,
    }


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the index pairs ``(a, b)`` and return the minimum index in each node's component."""
    roots = roots.copy()
    while True:
        a, b = roots[a], roots[b]
        roots_differ = a != b
        if not roots_differ.any():
            return roots
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its component's ``root`` and minimum id (``least``).

    Each iteration repartitions the edges, scaling the partition count with the edge count. A task
    contracts each local component into one node, chosen at random so that long chains also shrink,
    and the next iteration runs on the contracted graph. A node's edges are spread across
    partitions, so high-degree nodes do not cause skew.
    """
    edges = materialize_as_table(edges)
    root_mappings = []
    for salt in count():
        num_partitions = 1 + edges.count() // edges_per_task
        partitioned = (
            edges.repartition(num_partitions, "node_a", "node_b")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        components = map_partitions(
            partitioned,
            partial(_merge_partition_components, salt),
            "node long, root long, least long",
        )
        if num_partitions == 1:
            break
        selected_root = min_by("root", xxhash64(lit(salt), "root")).alias("root")
        components = components.groupBy("node").agg(
            selected_root, F.min("least").alias("least")
        )
        root_mappings.append(materialize_as_table(components))
        edges = materialize_as_table(_contract_edges(edges, root_mappings[-1]))

    for mapping in reversed(root_mappings):
        final_roots = components.select(
            col("node").alias("root"), col("root").alias("final")
        )
        resolved = join_dimension(mapping, final_roots, "root", "left")
        components = resolved.select(
            "node", coalesce("final", "root").alias("root"), "least"
        )
    if root_mappings:
        min_ids = components.groupBy("root").agg(F.min("least").alias("least"))
        components = join_dimension(components.drop("least"), min_ids, "root")
    return materialize_as_table(components)


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    for suffix in ("_a", "_b"):
        edges = join_dimension(
            edges,
            with_suffix(root_mapping.select("node", "root"), suffix),
            "node" + suffix,
        )
    by_root_pair = edges.where("root_a <> root_b").groupBy(
        *canonicalize_pair("root_a", "root_b")
    )
    return by_root_pair.agg(F.min("least")).toDF("node_a", "node_b", "least")


def _merge_partition_components(salt: int, batches: Batches) -> Iterator[Columns]:
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches)
    endpoints = np.concatenate([edges["node_a"], edges["node_b"]])
    priorities = mix(endpoints.view(np.uint64) + np.uint64(salt))
    _, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    a, b = np.split(node_indices, 2)
    roots = merge_roots(np.arange(len(first_indices)), a, b)
    min_ids = np.full(len(roots), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, roots[a], edges["least"].to_numpy())
    yield {
        "node": endpoints[first_indices],
        "root": endpoints[first_indices[roots]],
        "least": min_ids[roots],
    }
