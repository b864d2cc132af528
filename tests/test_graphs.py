"""Tests for BFS imputation, connected components and terminal nodes, checked in plain Python."""

import itertools
import random
from collections import defaultdict
from statistics import fmean

import pytest

from tests.compare import (
    assert_rows_equal,
    assert_rows_approx_equal,
    parametrize_query,
    run_sql_to_pandas,
)
from tests.rows import make_df, observations, table
from vitalmart.limits import EDGES_PER_TASK
from vitalmart.operators import graph, spatial
from vitalmart.queries import sql_parts as sql

REPORTED_MEANS_SQL = f"""
SELECT Topic, YearStart, LocationID, avg(DataValue) AS Mean
FROM observations
WHERE {sql.IS_CONDITION} AND StratificationCategory1 = 'Overall' AND DataValueUnit = '%'
    AND LocationID IS NOT NULL AND YearStart IS NOT NULL
GROUP BY ALL
"""


def build_adjacency(edges):
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    return neighbors


def bfs_levels(start_nodes, neighbors):
    visited, frontier = set(), set(start_nodes)
    while frontier:
        yield frontier
        visited |= frontier
        frontier = {
            neighbor for node in frontier for neighbor in neighbors[node]
        } - visited


@parametrize_query("spatial_gap_fill", "medium", "awkward")
def test_spatial_gap_fill_matches_bfs_reference(result, data, tables):
    neighbors = build_adjacency(
        run_sql_to_pandas("FROM borders", data[tables]).itertuples(index=False)
    )
    expected = []
    for key, reported in run_sql_to_pandas(REPORTED_MEANS_SQL, data[tables]).groupby(
        ["Topic", "YearStart"]
    ):
        values = dict(zip(reported.LocationID, reported.Mean))
        for depth, frontier in enumerate(bfs_levels(values, neighbors)):
            if depth:
                values = {
                    area: fmean(
                        values[neighbor] for neighbor in neighbors[area] & values.keys()
                    )
                    for area in frontier
                }
            expected += [(*key, area, depth, value) for area, value in values.items()]
    assert_rows_approx_equal(result, expected)


def test_imputation_has_no_hop_limit_and_skips_disconnected_areas(spark):
    edges = [*itertools.pairwise(range(1, 13)), (20, 21)]
    borders_df = table(
        spark, "borders", [{"LocationID": b, "NeighborID": a} for a, b in edges]
    )
    imputed_df = spatial.impute_from_neighbors(
        observations(spark, {"DataValue": 4.0}), borders_df
    )
    assert_rows_equal(
        imputed_df, [("Diabetes", 2020, area, area - 1, 4.0) for area in range(1, 13)]
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_per_layer_on_path_star_and_sparse_graphs(
    spark, edges_per_task
):
    rng = random.Random(0)
    edges_by_layer = {
        "path": list(itertools.pairwise(rng.sample(range(-300, 300), 600))),
        "hub": [(7, node) for node in range(500)],
        "sparse": [(rng.randrange(900), rng.randrange(900)) for _ in range(400)],
    }
    edges = [
        (layer, *pair) for layer, pairs in edges_by_layer.items() for pair in pairs
    ]
    neighbors = build_adjacency(
        ((layer, src), (layer, dst)) for layer, src, dst in edges
    )
    expected = {frozenset().union(*bfs_levels([node], neighbors)) for node in neighbors}

    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK.option, edges_per_task)
    edges_df = make_df(session, "Layer string, Source bigint, Target bigint", edges)
    labeled_nodes = graph.find_connected_components(edges_df).collect()
    components = defaultdict(set)
    for row in labeled_nodes:
        components[row.Layer, row.Root].add((row.Layer, row.Node))
    assert len(labeled_nodes) == len(neighbors)
    assert set(map(frozenset, components.values())) == expected


def test_terminal_nodes_resolve_for_long_chains_and_are_null_for_cycles(spark):
    chain = {node: node + 1 for node in range(100)}
    cyclic_graph = {200: 200, 201: 202, 202: 203, 203: 204, 204: 202}
    terminals_df = graph.find_terminal_nodes(
        make_df(spark, "Node bigint, Next bigint", (chain | cyclic_graph).items())
    )
    expected = [(node, 100, 100 - node) for node in chain]
    assert_rows_equal(
        terminals_df, expected + [(node, None, None) for node in cyclic_graph]
    )
