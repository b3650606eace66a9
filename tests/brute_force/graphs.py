"""Reference implementations of standard graph algorithms, for small graphs."""

from collections import Counter

from tests.datasets import load


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[source] != labels[target] for source, target in edges):
        for source, target in edges:
            labels[source] = labels[target] = min(labels[source], labels[target])
    return labels


def compute_bfs_depths(edges):
    """Return each node with its nearest root and its depth, using breadth-first search."""
    nodes = {node for edge in edges for node in edge}
    frontier = {node: node for node in nodes - {target for _, target in edges}}
    visited = {}
    depth = 0
    while frontier:
        visited |= {node: (root, depth) for node, root in frontier.items()}
        candidates = sorted(
            (frontier[source], target)
            for source, target in edges
            if source in frontier and target not in visited
        )
        frontier = {target: root for root, target in reversed(candidates)}
        depth = depth + 1
    return [(node, *visited.get(node, (None, None))) for node in nodes]


def recommended_ids(attempt):
    return {entry["id"] for entry in attempt["recommendations"] or [] if entry}


def recommendation_rank(data_dir):
    attempts = sorted(
        load(data_dir, "source_records"),
        key=lambda row: (row["fetched_at"], row["record_id"]),
    )
    adjacency = {
        row["source_id"]: recommended_ids(row) - {None, "", row["source_id"]}
        for row in attempts
        if row["source"] in ("mal", "mal_api")
        and row["status"] == "ok"
        and row["source_id"]
    }
    edges = [
        (source, target) for source, targets in adjacency.items() for target in targets
    ]
    nodes = {node for edge in edges for node in edge}
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(ranks[node] for node in nodes if not adjacency.get(node))
        contributions = Counter()
        for source, target in edges:
            contributions[target] += ranks[source] / len(adjacency[source])
        ranks = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    in_degrees = Counter(target for _, target in edges)
    return [(node, in_degrees[node], ranks[node]) for node in nodes]
