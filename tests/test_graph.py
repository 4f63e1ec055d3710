"""Compare the graph algorithms with reference implementations based on breadth-first search."""

import random
from collections import defaultdict

import pytest

from cuadre.operators import graph
from tests.support.compare import collect_sorted_rows


def random_edges(seed, vertex_id_limit, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(-5, vertex_id_limit), rng.randrange(-5, vertex_id_limit))
        for _ in range(num_edges)
    ]


def distances(edges, start):
    hops_by_vertex, frontier, hops = {}, {start}, 0
    while frontier:
        hops_by_vertex |= dict.fromkeys(frontier, hops)
        frontier = {
            target for source, target in edges if source in frontier
        } - hops_by_vertex.keys()
        hops += 1
    return hops_by_vertex


def reference_strong_components(edges):
    reachable = {vertex: distances(edges, vertex) for edge in edges for vertex in edge}
    return {
        frozenset(v for v in reachable[vertex] if vertex in reachable[v])
        for vertex in reachable
    }


def to_component_sets(components_df):
    members = defaultdict(set)
    for vertex, component in components_df.collect():
        members[component].add(vertex)
    return set(map(frozenset, members.values()))


@pytest.fixture
def table(spark):
    return lambda edges: spark.createDataFrame(edges, "source bigint, target bigint")


def test_connected_components(table):
    edges = random_edges(1, 150, 90) + [(1000, leaf) for leaf in range(1001, 1060)]
    expected = reference_strong_components(edges + [(b, a) for a, b in edges])
    assert to_component_sets(graph.connected_components(table(edges))) == expected


def test_strong_components(table):
    linked_cycles = [
        (200, 201),
        (201, 200),
        (201, 202),
        (202, 203),
        (203, 204),
        (204, 203),
    ]
    edges = random_edges(2, 60, 90) + linked_cycles + [(300, 300)]
    expected = {
        component
        for component in reference_strong_components(edges)
        if len(component) > 1
    }
    assert to_component_sets(graph.strong_components(table(edges))) == expected


@pytest.mark.parametrize(
    "components", [graph.connected_components, graph.strong_components]
)
def test_long_cycle_converges_in_few_iterations(table, monkeypatch, components):
    calls = []
    materialize = graph.materialize_measured
    monkeypatch.setattr(
        graph,
        "materialize_measured",
        lambda *args: calls.append(args) or materialize(*args),
    )
    cycle_edges = [(n, (n + 1) % 1000) for n in range(1000)]
    assert to_component_sets(components(table(cycle_edges))) == {frozenset(range(1000))}
    assert len(calls) < 30


def test_nearest_origins_prefer_fewest_hops_then_lowest_label(spark, table):
    edges = random_edges(3, 60, 150)
    start_vertices = [4, 9, 17, 999]
    candidates_by_vertex = defaultdict(list)
    for start in start_vertices:
        for vertex, hops in distances(edges, start).items():
            candidates_by_vertex[vertex].append((hops, -start))
    origins_df = spark.createDataFrame(
        [(s, -s) for s in start_vertices], "vertex bigint, origin bigint"
    )
    expected = sorted(
        (vertex, *min(candidates))
        for vertex, candidates in candidates_by_vertex.items()
    )
    assert (
        collect_sorted_rows(graph.find_nearest_origins(table(edges), origins_df))
        == expected
    )
