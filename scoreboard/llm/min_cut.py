"""Minimum-cost binary labelling of a small graph, solved as a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive gain is a node's capacity from the source, and a negative gain its capacity to the
    sink. Each edge is two nodes and the cost of cutting it. Ties favor the smallest source side.
    The maximum flow is computed with shortest augmenting paths, using every available path in
    each breadth-first search tree.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        reachable = [node for node, gain in enumerate(excess) if gain > 0]
        parents = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        sinks = [node for node in reachable if excess[node] < 0]
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            _augment(sink, parents, residual, excess)


def _augment(
    sink: int,
    parents: dict[int, int | None],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    """Push the bottleneck flow along the tree path to `sink`, or prune the path if saturated."""
    path, node = [], sink
    while (parent := parents[node]) is not None and residual[parent][node]:
        path.append((parent, node))
        node = parent
    flow = min([excess[node], -excess[sink], *(residual[u][v] for u, v in path)])
    if flow <= 0:
        parents.update((v, None) for _, v in path)
        return
    excess[node] -= flow
    excess[sink] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
