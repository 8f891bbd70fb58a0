"""Connected components and PageRank on undirected graphs, using joins and aggregations."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from phrasemill.operators.joins import join_dimension, canonicalize_pair, with_suffix
from phrasemill.session import task_count, temporary_defaults
from phrasemill.workspace import cached, materialize_as_table

_STEPS_PER_CHECKPOINT = 4

# Cliques with more edges than this are salted across several ``home`` partition keys.
_HOME_FLOWS = 250_000

# Lets Spark join DataFrames co-partitioned on a subset of the join keys without another shuffle.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the two-column ``edges`` with its ``component``, the id of a member node.

    Each pass draws new random priorities and merges every node into the first-ranked node in its
    neighbourhood. A clique contracts in one pass and a path halves, so the number of passes is
    logarithmic regardless of diameter (Bögeholz, Brand and Todor, 2020). Nodes with only
    self-loops are excluded.
    """
    edge_columns = ("node_a", "node_b")
    edges = materialize_as_table(edges.toDF(*edge_columns).where("node_a <> node_b"))
    mappings = []
    for salt in count():
        mapping = _merge_neighbourhoods(edges, salt)
        mappings.append(mapping)
        for suffix in ("_a", "_b"):
            edges = join_dimension(edges, with_suffix(mapping, suffix), "node" + suffix)
        remaining = edges.where("component_a <> component_b")
        contracted = remaining.select(
            *canonicalize_pair("component_a", "component_b")
        ).distinct()
        edges = materialize_as_table(contracted.toDF(*edge_columns))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = join_dimension(
            mapping, components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _merge_neighbourhoods(edges: DataFrame, salt: int) -> DataFrame:
    priority_a, priority_b = (xxhash64(lit(salt), column) for column in edges.columns)
    merge_candidates = edges.select(
        explode(array(*edges.columns)).alias("node"),
        when(priority_a < priority_b, col("node_a"))
        .otherwise(col("node_b"))
        .alias("first"),
        least(priority_a, priority_b).alias("priority"),
    )
    return merge_candidates.groupBy("node").agg(
        min_by("first", "priority").alias("component")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Solve ``rank(node) = 1 - damping + damping * sum(share * rank(source))``.

    ``edges`` holds the transition matrix of a random walk on an undirected graph, as
    ``(node, source, share)`` rows. Its eigenvalues are real, so Chebyshev acceleration applies and
    needs about a third as many steps as power iteration. The loop ends once the maximum residual
    guarantees that every rank is within the relative ``tolerance``.

    A node's incoming edges are partitioned by ``home``, a key shared with nearby nodes. Each
    iteration shuffles only the ranks, sending each rank once per ``home`` that needs it.
    """
    edges = materialize_as_table(edges.select("node", "source", "share"))
    salt = pmod(xxhash64("node"), ceil(F.count("*") ** 2 / _HOME_FLOWS))
    partition_key = xxhash64(least("node", F.min("source")), salt).alias("home")
    node_partitions = materialize_as_table(edges.groupBy("node").agg(partition_key))
    # Self-loops carry each node's last two ranks forward, so an iteration needs no extra join.
    self_loops = node_partitions.selectExpr(
        "node", "node AS source", "NULL AS share", "home"
    )
    n_tasks = task_count(edges.sparkSession)
    partitioned_edges = (
        join_dimension(edges, node_partitions, "node")
        .unionByName(self_loops)
        .repartition(n_tasks, "home")
    )
    with temporary_defaults(edges.sparkSession, _JOIN_IN_PLACE), cached(
        partitioned_edges
    ):
        routing_table = materialize_as_table(
            partitioned_edges.select("home", "source").distinct()
        )
        initial_state = node_partitions.selectExpr(
            "node", "1D AS rank", "1D AS previous"
        )
        return _iterate_page_rank(
            partitioned_edges, routing_table, initial_state, damping, tolerance
        )


def _iterate_page_rank(
    edges: DataFrame,
    routing_table: DataFrame,
    state: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    is_state_row = isnull("share")
    n_tasks = task_count(edges.sparkSession)
    join_condition = [col("home") == col("to"), col("source").eqNullSafe(col("sender"))]
    momenta = _chebyshev_momenta(damping)
    while True:
        for momentum in islice(momenta, _STEPS_PER_CHECKPOINT):
            source_ranks = state.select(col("node").alias("source"), "rank", "previous")
            incoming_rank = F.sum(col("share") * col("rank"))
            messages = join_dimension(routing_table, source_ranks, "source").toDF(
                "to", "sender", "rank", "previous"
            )
            messages = messages.repartition(n_tasks, "to").hint("shuffle_hash")
            messages_by_node = edges.join(messages, join_condition).groupBy(
                "home", "node"
            )
            state = messages_by_node.agg(
                (1 - damping + damping * incoming_rank).alias("target"),
                F.max(when(is_state_row, col("rank"))).alias("rank"),
                F.max(when(is_state_row, col("previous"))).alias("previous"),
            ).select(
                "node",
                "target",
                (momentum * col("target") + (1 - momentum) * col("previous")).alias(
                    "rank"
                ),
                col("rank").alias("previous"),
            )
        state = materialize_as_table(state)
        residual = state.agg(F.max(F.abs(col("target") - col("previous")))).first()[0]
        if residual is None or not residual > tolerance * (1 - damping):
            return state.select("node", col("target").alias("rank"))


def _chebyshev_momenta(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield momentum
