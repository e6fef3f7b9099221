"""Compute a minimum-cost binary labelling of a small graph's nodes using maximum flow."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the smallest source side.

    A positive terminal capacity connects a node to the source, and a negative one connects it to the sink.
    Edges are undirected `(u, v, capacity)` tuples. Each node's excess is pushed along shortest augmenting
    paths to nodes with remaining sink capacity. Nodes that cannot reach the sink are skipped in later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            queue = deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if queue:
                _augment(excess, residual, predecessors, queue[0])
            else:
                for node in predecessors:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    excess: list[int],
    residual: list[dict[int, int]],
    predecessors: dict[int, int],
    end: int,
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
    excess[start] -= flow
    excess[end] += flow
