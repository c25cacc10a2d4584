"""Tests comparing the graph algorithms to a reference BFS on many small, disjoint random graphs."""

from collections import defaultdict
from random import Random

import pytest

from poolgauge.operators import graph
from tests.rows import frame, collect_rows


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = Random(7)
    random_edges = set()
    for base in range(0, 6000, 100):
        nodes = range(base, base + rng.randint(1, 14))
        random_edges |= {
            tuple(rng.choices(nodes, k=2)) for _ in range(rng.randint(1, 18))
        }
    long_chain = [(node, node + 1) for node in range(10_000, 10_300)]
    long_cycle = [(20_000 + i, 20_000 + (i + 1) % 200) for i in range(200)]
    star = [(30_000, 30_001 + i) for i in range(200)]
    return [*sorted(random_edges), *long_chain, *long_cycle, *star]


def search(edges):
    """Return a BFS function that finds all nodes reachable from its start nodes, inclusive."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)

    def find_reachable(*start_nodes):
        visited = frontier = frozenset(start_nodes)
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited |= frontier
        return visited

    return find_reachable


def make_edges_df(spark, edges):
    return frame(spark, "source long, target long", edges)


def test_connected_components(spark, edges):
    components = defaultdict(set)
    for node, component_id in collect_rows(
        graph.connected_components(make_edges_df(spark, edges))
    ):
        components[component_id].add(node)
    find_component = search(edges + [(target, source) for source, target in edges])
    assert set(map(frozenset, components.values())) == {
        find_component(a) for a, b in edges if a != b
    }


def test_find_unreachable_nodes(spark, edges):
    targets = {target for _, target in edges}
    roots = {node for node in targets if node % 100 == 3 and node < 10_100}
    result = graph.find_unreachable_nodes(
        make_edges_df(spark, edges), frame(spark, "node long", zip(roots))
    )
    assert sorted(collect_rows(result)) == sorted(zip(targets - search(edges)(*roots)))


def test_find_cycle_edges(spark, edges):
    find_reachable = search(edges)
    expected = [
        (source, target) for source, target in edges if source in find_reachable(target)
    ]
    assert sorted(
        collect_rows(graph.find_cycle_edges(make_edges_df(spark, edges)))
    ) == sorted(expected)
