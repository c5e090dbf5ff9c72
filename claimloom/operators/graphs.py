"""Graph algorithms implemented with joins and aggregations.

Neighbours are always aggregated, never collected into lists, and nodes that share a link are
connected through that link instead of pairwise. A hub with a third of all edges is therefore just a
hot join key. Loops checkpoint to the shared scratch directory, so losing an executor costs only one
iteration.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from claimloom.functions.sql import exprs
from claimloom.operators.joins import semi_join, anti_join, lookup_join, skew_join
from claimloom.scratch import eager_checkpoint, checkpoint_and_count, spill_to_parquet

# Number of results chained or unioned in one plan before a checkpoint truncates its lineage.
_STEPS_PER_CHECKPOINT = 3
_LEVELS_PER_CHECKPOINT = 32


def build_star_edges(links: DataFrame) -> DataFrame:
    """Return edges ``a`` - ``b`` connecting each ``node`` to the smallest node on its ``link``."""
    hubs = links.groupBy("link").agg(*exprs("min(node) AS b", "max(node) AS last"))
    shared_links = hubs.filter("b < last").drop("last")
    return (
        skew_join(links, shared_links, ["link"])
        .filter("node <> b")
        .selectExpr("node AS a", "b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a`` - ``b`` with its ``component`` and that one's ``size``.

    A component is identified by its smallest node. Each iteration contracts every node into the
    lowest-ranked of itself and its neighbours. The first iteration ranks by value, which collapses
    stars immediately, and each later one ranks by a new hash. This shrinks the graph by a constant
    factor per iteration, regardless of path length (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020).
    """
    label_maps = []
    edges = spill_to_parquet(edges)
    while not label_maps or not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        rank = f"xxhash64(other, {len(label_maps)})" if label_maps else "other"
        min_labels = candidates.groupBy("node").agg(
            *exprs(f"min_by(other, {rank}) AS label")
        )
        label_maps.append(eager_checkpoint(min_labels))
        edges = spill_to_parquet(_contract_edges(edges, label_maps[-1]))

    labels = label_maps.pop()
    for step, label_map in enumerate(reversed(label_maps), start=1):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup_join(label_map, final_labels, ["label"])
        labels = labels.selectExpr("node", "coalesce(final, label) AS label")
        if step % _STEPS_PER_CHECKPOINT == 0 or step == len(label_maps):
            labels = eager_checkpoint(labels)
    components = labels.groupBy("label").agg(
        *exprs("min(node) AS component", "count(*) AS size")
    )
    return skew_join(labels, components, ["label"]).drop("label")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``nearest`` source and its distance in ``hops`` for each reachable ``node``.

    ``links`` has the columns ``node`` and ``link``; nodes that share a link are one hop apart.
    ``sources`` has the column ``node``. Ties go to the smallest source. The breadth-first search
    runs until a hop finds no new nodes. Each step's result is written to Parquet, so a small one is
    broadcast and the links are scanned without a shuffle.
    """
    links = links.distinct()
    links = spill_to_parquet(
        semi_join(links, links.groupBy("link").count().filter("count > 1"), ["link"])
    )
    frontier = spill_to_parquet(
        sources.selectExpr("node", "0 AS hops", "node AS nearest").distinct()
    )
    levels = [frontier]
    recently_visited = frontier
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        link_aggs = (f"{hops} AS hops", "min(nearest) AS nearest")
        frontier_links = (
            skew_join(links, frontier, ["node"]).groupBy("link").agg(*exprs(*link_aggs))
        )
        # Links are undirected, so any neighbour already visited is in the last two levels.
        next_frontier = spill_to_parquet(
            skew_join(links, spill_to_parquet(frontier_links), ["link"])
            .drop("link")
            .unionByName(recently_visited)
            .groupBy("node")
            .agg(*exprs("min(hops) AS hops", "min(nearest) AS nearest"))
            .filter(f"hops = {hops}")
        )
        frontier, recently_visited = next_frontier, next_frontier.union(frontier)
        levels.append(next_frontier)
        if len(levels) == _LEVELS_PER_CHECKPOINT:
            levels = [
                eager_checkpoint(reduce(DataFrame.union, levels).hint("rebalance"))
            ]
    return reduce(DataFrame.union, levels)


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute the personalised PageRank ``score`` of each ``node`` over fixed ``iterations``.

    ``edges`` holds each undirected edge ``a`` - ``b`` once. ``seeds`` gives some of the nodes their
    initial ``score``. In each iteration a node gets 1 - ``damping`` times its initial score, plus
    ``damping`` times each neighbour's score divided by that neighbour's degree.
    """
    directed_edges = spill_to_parquet(edges).selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    seed_scores = spill_to_parquet(seeds.selectExpr("node", "0 AS arcs", "score"))

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        """Sum messages per node. Each neighbour sends one, so the degree needs no extra join."""
        return messages.groupBy("node").agg(
            *exprs("sum(arcs) AS arcs", "sum(score) AS score")
        )

    scores = aggregate_messages(
        directed_edges.selectExpr("node", "1 AS arcs", "0D AS score").union(seed_scores)
    )
    restart_scores = seed_scores.selectExpr("node", "arcs", f"score * (1 - {damping}D)")
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr("node", f"score * {damping}D / arcs AS score")
        messages = skew_join(directed_edges, contributions, ["node"]).selectExpr(
            "other AS node", "1 AS arcs", "score"
        )
        scores = aggregate_messages(messages.union(restart_scores))
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = eager_checkpoint(scores)
    return scores.drop("arcs")


def find_k_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the largest subset of ``edges`` in which every node meets its minimum degree.

    ``min_degrees`` maps each endpoint column to the minimum degree of the nodes in that column.
    """
    edges, edge_count = checkpoint_and_count(edges)
    previous_count = None
    while edge_count not in (0, previous_count):
        for endpoint, min_degree in min_degrees.items():
            low_degree_nodes = (
                edges.groupBy(endpoint).count().filter(f"count < {min_degree}")
            )
            edges = anti_join(edges, low_degree_nodes, [endpoint])
        previous_count = edge_count
        edges, edge_count = checkpoint_and_count(edges)
    return edges


def _contract_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        labels = label_map.selectExpr(
            f"node AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = skew_join(edges, labels, [endpoint])
    endpoints = ("least(a_label, b_label) AS a", "greatest(a_label, b_label) AS b")
    return edges.filter("a_label <> b_label").selectExpr(*endpoints).distinct()
