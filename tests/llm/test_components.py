"""Test that connected components match a breadth-first search, regardless of edge partitioning."""

import random
from collections import defaultdict

import pytest

from vitalmart.limits import EDGES_PER_TASK
from vitalmart.llm.components import connected_components


def reference_components(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    components = set()
    while neighbors:
        component = set()
        frontier = {next(iter(neighbors))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbors.pop, frontier)) - component
        components.add(frozenset(component))
    return components


def components_from_labels(labels):
    members = defaultdict(list)
    for node, root in labels.collect():
        members[root].append(node)
    assert all(
        root in nodes and len(set(nodes)) == len(nodes)
        for root, nodes in members.items()
    )
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("kind, node", [("long", int), ("string", str)])
def test_path_star_and_random_graphs_with_small_partitions(spark, kind, node):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(400)] + [(-1, -i) for i in range(1, 400)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    edges = [(node(a), node(b)) for a, b in rng.sample(edges, len(edges))]
    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK.option, 100)
    edges_df = session.createDataFrame(edges, f"source {kind}, target {kind}")
    assert components_from_labels(
        connected_components(edges_df)
    ) == reference_components(edges)


def test_empty_graph_returns_no_nodes(spark):
    assert connected_components(
        spark.createDataFrame([], "source long, target long")
    ).isEmpty()
