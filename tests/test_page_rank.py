"""PageRank iterations shuffle the ranks without reshuffling the edges."""

import numpy as np
import pytest

from phrasemill.operators import graph
from tests.costs import measured


def test_edges_are_not_reshuffled_each_iteration(spark, monkeypatch):
    monkeypatch.setattr(graph, "_HOME_FLOWS", 20_000, raising=False)
    # A clique with a long chain attached, which takes many iterations to converge.
    n_nodes, n_clique = 230, 200
    adjacency = np.eye(n_nodes, k=1) + np.eye(n_nodes, k=-1)
    adjacency[:n_clique, :n_clique] = 1 - np.eye(n_clique)
    transition_matrix = adjacency / adjacency.sum(axis=0)
    rows = [
        (int(a), int(b), float(transition_matrix[a, b]))
        for a, b in np.argwhere(adjacency)
    ]
    edges = spark.createDataFrame(rows, "node long, source long, share double")
    with measured(spark) as metrics:
        ranks = dict(graph.page_rank(edges).collect())
    expected = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15)
    )
    assert ranks == pytest.approx(dict(enumerate(expected)), rel=5e-4)
    assert metrics["rows"] < 3 * len(rows)
