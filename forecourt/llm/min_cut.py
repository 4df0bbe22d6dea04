"""Binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut.

    If several cuts have the same cost, the one with the smallest source side is chosen.

    A positive terminal capacity connects a node to the source and a negative one to the sink.
    Edges are undirected ``(u, v, cut_cost)`` tuples. Each iteration runs a breadth-first search
    from all nodes with excess flow and augments along every path that reaches the sink.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    def augment(end: int, parents: dict[int, int]) -> None:
        path, node, flow = [], end, -excess[end]
        while flow and parents[node] != node:
            path.append((parents[node], node))
            flow = min(flow, residual[parents[node]][node])
            node = parents[node]
        flow = min(flow, max(excess[node], 0))
        excess[node] -= flow
        excess[end] += flow
        for tail, head in path:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents = {node: node for node in queue}
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
        deficit_nodes = [node for node in queue if excess[node] < 0]
        if not deficit_nodes:
            return [node in parents for node in range(len(excess))]
        for end in deficit_nodes:
            augment(end, parents)
