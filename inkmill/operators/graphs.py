"""Graph algorithms implemented with joins and aggregations.

A node's neighbours are never collected into one task, so high-degree nodes don't cause skew. Each iteration is
materialized in the shared directory, which truncates lineage and lets a run survive executor loss.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from inkmill.functions.text import or_default
from inkmill.operators.columns import named, project
from inkmill.operators.keyed import lookup, union_all
from inkmill.operators.materialize import (
    checkpoint,
    checkpoint_with_metrics,
    save,
    save_with_metrics,
)

# Below this edge count, pruning converged components costs more than it saves.
EDGES_WORTH_THINNING = 100_000

# Approximate number of routes per block. Each block is searched locally by a single task.
BLOCK_ROUTES = 200_000


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add `least`, the smallest lower neighbour of `endpoint`, to edges directed from `high` to `low`."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return lookup(edges, min_neighbours, endpoint)


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step, and return the distinct edges with a `moved` flag."""
    # Large-star: replace each edge's low endpoint with that endpoint's smallest lower neighbour.
    large_star = _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )
    # Small-star: keep each node's edge to its smallest neighbour, and reattach its other lower neighbours there.
    small_star = _with_min_neighbour(large_star, "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, given `edges` between `source` and `target`.

    A component is identified by its smallest node, which is itself omitted from the result.

    Edges are rewired toward smaller nodes until every component is a star, as in Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations grows
    with the logarithm of a component's size rather than with its diameter.
    """
    oriented = project(
        edges, high=greatest("source", "target"), low=least("source", "target")
    )
    edges = save(oriented.filter("high != low").distinct())
    converged = []
    while True:
        edges, num_edges, num_moved = save_with_metrics(
            _rewire_edges(edges), count("*"), count_if("moved")
        )
        if not num_moved:
            return project(union_all([*converged, edges]), node="high", component="low")
        # Most components are small and converge early. Prune a star once no moved edge touches its centre.
        if num_edges >= max(EDGES_WORTH_THINNING, 4 * num_moved):
            active_nodes = (
                edges.filter("moved")
                .selectExpr("explode(array(high, low)) AS low")
                .distinct()
            )
            converged.append(lookup(edges, active_nodes, "low", "left_anti"))
            edges = save(lookup(edges, active_nodes, "low", "left_semi"))


def _compress_chains(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `anchor` at the head of its single-predecessor chain, with the distance in `steps`.

    Anchors are nodes with zero or multiple `predecessors`. Pointer jumping makes the number of iterations logarithmic
    in the chain length. Nodes whose chain leads back to a cycle without an anchor never become `anchored`.
    """
    endpoints = project(edges, node="target", before="source").union(
        project(edges, node="source", before=lit(None))
    )
    nodes = (
        endpoints.groupBy("node")
        .agg(*named(predecessors=count("before"), before=F.min("before")))
        .selectExpr(
            "node",
            "predecessors",
            "IF(predecessors = 1, before, node) AS anchor",
            "bigint(predecessors = 1) AS steps",
            "predecessors != 1 AS anchored",
        )
    )
    unanchored_metric = expr("count_if(NOT anchored)")
    prev_num_unanchored = 0
    nodes, num_unanchored = save_with_metrics(nodes, unanchored_metric)
    while num_unanchored not in (0, prev_num_unanchored):
        pointers = project(
            nodes,
            anchor="node",
            next="anchor",
            further_steps="steps",
            arrives="anchored",
        )
        updated = (
            nodes.filter("NOT anchored")
            .join(pointers, "anchor")
            .selectExpr(
                "node",
                "predecessors",
                "next AS anchor",
                "steps + further_steps AS steps",
                "arrives AS anchored",
            )
        )
        prev_num_unanchored = num_unanchored
        nodes, num_unanchored = save_with_metrics(
            nodes.filter("anchored").union(updated), unanchored_metric
        )
    return nodes


def _assign_blocks(routes: DataFrame) -> DataFrame:
    """Assign each route to a `block`. Small components share blocks; only components larger than a block are split."""
    components = connected_components(
        project(routes, "target", source="anchor")
    ).withColumnRenamed("node", "anchor")
    labelled = lookup(routes, components, "anchor").withColumn(
        "component", coalesce("component", "anchor")
    )
    labelled, num_routes = save_with_metrics(labelled, count("*"))
    split_counts = labelled.groupBy("component").agg(
        ceil(count("*") / BLOCK_ROUTES).alias("parts")
    )
    salt = pmod(xxhash64("anchor", "target"), col("parts"))
    block = pmod(
        xxhash64("component") % 2**32 + salt, lit(num_routes // BLOCK_ROUTES + 1)
    )
    return save(
        project(
            lookup(labelled, split_counts, "component"),
            "anchor",
            "target",
            "steps",
            block=block,
        )
    )


def _compute_junction_depths(routes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each junction reachable from `roots` via `routes`, as an `anchor` with its minimum (`depth`, `start`).

    A junction is a node with multiple predecessors. Each iteration runs Dijkstra's algorithm from the frontier within
    every block. Only paths that cross blocks need another iteration, and only improved results are written.
    """

    def run_dijkstra(seeds: pa.Table, block: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for anchor, target, steps, _ in (
            zip(*block.to_pydict().values()) if len(seeds) else ()
        ):
            adjacency[anchor].append((target, steps + 1))
        queue = sorted(
            zip(*seeds.select(["depth", "start", "anchor"]).to_pydict().values())
        )
        seed_entries, visited = set(queue), {}
        while queue:
            depth, root, node = entry = heapq.heappop(queue)
            if visited.setdefault(node, entry) is entry:
                for target, length in adjacency[node]:
                    heapq.heappush(queue, (depth + length, root, target))
        updates = [
            dict(zip(("depth", "start", "anchor"), entry))
            for entry in set(visited.values()) - seed_entries
        ]
        return pa.Table.from_pylist(
            updates, seeds.select(["anchor", "depth", "start"]).schema
        )

    routes = _assign_blocks(routes)
    anchor_blocks = save(routes.select("anchor", "block").distinct())

    def select_shortest(paths: DataFrame) -> DataFrame:
        return paths.groupBy("anchor").agg(
            F.min(struct("depth", "start")).alias("best")
        )

    improvements, frontier = [roots.limit(0)], roots
    while True:
        seeds = frontier.join(anchor_blocks, "anchor").groupBy("block")
        candidates = select_shortest(
            seeds.cogroup(routes.groupBy("block")).applyInArrow(
                run_dijkstra, roots.schema
            )
        )
        best_known = select_shortest(union_all(improvements)).withColumnRenamed(
            "best", "known"
        )
        improved = candidates.join(best_known, "anchor", "left").filter(
            "known IS NULL OR best < known"
        )
        frontier, num_improved = save_with_metrics(
            improved.select("anchor", "best.*"), count("*")
        )
        if not num_improved:
            return best_known.select("anchor", "known.*")
        improvements.append(frontier)


def compute_depths_from_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` of a directed graph with its nearest root (`start`) and its `depth` from that root.

    A root is a node without predecessors, and ties go to the smallest root. Both columns are null for nodes that are
    unreachable from any root. Single-predecessor chains are first contracted into weighted edges, called routes.
    """
    edges = checkpoint(edges.select("source", "target").distinct())
    nodes = _compress_chains(edges)
    junction_edges = edges.join(
        project(nodes.filter("predecessors > 1"), target="node"), "target", "left_semi"
    )
    routes = save(
        junction_edges.join(
            project(nodes.filter("anchored"), "anchor", "steps", source="node"),
            "source",
        )
    )
    roots = nodes.filter("predecessors = 0").selectExpr(
        "anchor", "0L AS depth", "node AS start"
    )
    anchor_depths = roots.union(_compute_junction_depths(routes, roots))
    return nodes.join(anchor_depths, "anchor", "left").selectExpr(
        "node", "start", "depth + steps AS depth"
    )


def page_rank(
    links: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each node's PageRank `score` and in-degree (`incoming`).

    `links` maps each `node` to its distinct `targets`. Dangling nodes distribute their score evenly over all nodes.
    Their mass is whatever was not propagated along a link, so it follows from a single sum observed while each
    iteration is checkpointed.
    """
    links = checkpoint(links.filter("size(targets) > 0"))
    # Partition by node and cache, so each iteration shuffles scores but not links.
    # Use at least two partitions, because a join never reuses a single-partition layout.
    links = links.repartition(max(links.rdd.getNumPartitions(), 2), "node").persist()
    endpoints = project(links, node=explode("targets"), incoming=lit(1)).union(
        links.selectExpr("node", "0")
    )
    nodes, num_nodes = checkpoint_with_metrics(
        endpoints.groupBy("node").agg(F.sum("incoming").alias("incoming")), count("*")
    )

    received = project(nodes, "node", received=lit(0.0))
    base_score = 1 / max(num_nodes, 1)
    link_score = or_default("received", 0.0) * damping
    total = F.sum("received")
    for _ in range(iterations if num_nodes else 0):
        sources = links.join(received.hint("shuffle_hash"), "node", "left").withColumn(
            "score", link_score + base_score
        )
        contributions = sources.selectExpr(
            "explode(targets) AS node", "score / size(targets) AS received"
        )
        received, link_mass = checkpoint_with_metrics(
            contributions.groupBy("node").agg(total.alias("received")), total
        )
        base_score = (1 - damping * link_mass) / num_nodes
    links.unpersist()
    return project(
        nodes.join(received, "node", "left"),
        "node",
        "incoming",
        score=link_score + base_score,
    )
