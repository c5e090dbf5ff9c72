import random
from collections import Counter, defaultdict

import pytest

from claimloom.operators.graphs import (
    connected_components,
    find_k_core,
    find_nearest_sources,
    personalized_pagerank,
    build_star_edges,
)
from tests.builders import make_df, sort_nulls_first, collect_sorted


def search(links, sources):
    """Map each reachable node to (hop count, nearest source) using breadth-first search."""
    nodes_by_link = defaultdict(set)
    for node, link in links:
        nodes_by_link[link].add(node)
    visited = {source: (0, source) for source in sources}
    while True:
        candidates = defaultdict(list)
        for nodes in nodes_by_link.values():
            for node in nodes - visited.keys():
                candidates[node] += [
                    (visited[n][0] + 1, visited[n][1]) for n in nodes & visited.keys()
                ]
        frontier = {node: min(paths) for node, paths in candidates.items() if paths}
        if not frontier:
            return visited
        visited |= frontier


def make_chain_edges(nodes, prefix):
    return [
        (node, f"{prefix}{n + offset}")
        for n, node in enumerate(nodes)
        for offset in (0, 1)
    ]


def test_components_of_chain_hub_pair_and_isolated_node(spark):
    nodes = list(range(1000))
    random.Random(7).shuffle(nodes)
    chain = nodes[:300]
    hub = nodes[300:990]
    pair = nodes[990:992]
    isolated = nodes[992]
    links = (
        make_chain_edges(chain, "c")
        + [(node, "hub") for node in hub]
        + make_chain_edges(pair, "p") * 2
    )
    edges_df = build_star_edges(
        make_df(spark, "node bigint, link string", [*links, (isolated, "own")])
    )
    assert collect_sorted(
        connected_components(edges_df), "node", "component", "size"
    ) == sort_nulls_first(
        (node, min(component), len(component))
        for component in (chain, hub, pair)
        for node in component
    )


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).count() == 0


def test_nearest_sources_match_breadth_first_search(spark):
    rng = random.Random(8)
    links = [(rng.randrange(150), f"l{rng.randrange(90)}") for _ in range(230)]
    links += make_chain_edges(range(200, 240), "c")
    sources = [3, 50, 90, 120, 200, 999]
    result = find_nearest_sources(
        make_df(spark, "node int, link string", links),
        make_df(spark, "node int", zip(sources)),
    )
    assert collect_sorted(result) == sort_nulls_first(
        (node, *nearest) for node, nearest in search(links, sources).items()
    )


def test_personalized_pagerank_matches_power_iteration(spark):
    rng = random.Random(9)
    edges = {(rng.randrange(40), rng.randrange(40, 55)) for _ in range(80)} | {(90, 91)}
    directed_edges = [*edges, *((b, a) for a, b in edges)]
    degrees = Counter(node for node, _ in directed_edges)
    seed_scores = {node: 0.25 for node in sorted(degrees)[:4]}
    scores = {node: seed_scores.get(node, 0) for node in degrees}
    for _ in range(7):
        previous = scores
        scores = {node: 0.15 * seed_scores.get(node, 0) for node in degrees}
        for src, dst in directed_edges:
            scores[dst] += 0.85 * previous[src] / degrees[src]

    seeds_df = make_df(spark, "node int, score double", seed_scores.items())
    result = personalized_pagerank(
        make_df(spark, "a int, b int", edges), seeds_df, 0.85, 7
    )
    assert dict(collect_sorted(result)) == pytest.approx(scores)


def test_k_core_prunes_until_convergence(spark):
    cycle = [(a, b) for a in (0, 1) for b in (0, 1)]
    tail = [(n + offset, n) for n in range(1, 7) for offset in (0, 1)][1:]
    min_degrees = {"a": 2, "b": 2}
    assert (
        collect_sorted(
            find_k_core(make_df(spark, "a int, b int", cycle + tail), min_degrees)
        )
        == cycle
    )
    assert (
        collect_sorted(find_k_core(make_df(spark, "a int, b int", tail), min_degrees))
        == []
    )
