"""Minimum-cost binary labeling of a small graph, solved as a min cut with Dinic's max-flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise


def solve_min_cut(
    preferences: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the boolean node labels that minimize the total cost.

    A node costs ``abs(preference)`` if it is labeled false with a positive preference, or true with
    a negative one. An edge ``(a, b, weight)`` costs its weight if its endpoints have different
    labels. Ties are broken in favor of the labeling with the fewest true nodes.
    """
    source = len(preferences)
    sink = len(preferences) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for node, preference in enumerate(preferences):
        tail, head = (source, node) if preference > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(preference), 0
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight

    while sink in (levels := _compute_bfs_levels(residual, source, sink)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _compute_bfs_levels(
    residual: list[dict[int, int]], source: int, sink: int
) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        if node == sink:
            break
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    level_graph: dict[int, list[int]] = {}
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            flow = min(residual[a][b] for a, b in pairwise(path))
            for a, b in pairwise(path):
                residual[a][b] -= flow
                residual[b][a] += flow
            path = [source]
            continue
        if node not in level_graph:
            level_graph[node] = [
                neighbor
                for neighbor in residual[node]
                if levels.get(neighbor) == levels[node] + 1
            ]
        successors = level_graph[node]
        while successors and (
            not residual[node][successors[-1]] or level_graph.get(successors[-1]) == []
        ):
            successors.pop()
        if successors:
            path.append(successors[-1])
        else:
            path.pop()
